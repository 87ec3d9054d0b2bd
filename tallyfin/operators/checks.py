"""Data-quality checks on returned submissions. Every check returns findings rows:
(file_name, run_id, rule, severity, entity_id, time_step, name, line_no).

An error blocks its submission; a warning does not. A comparison with a NULL value never
produces a finding. All checks are joins, filters and aggregates keyed by file, so a
directory of any size is validated in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import clean_comment, msf_flag, ns_flag

ERROR = "error"
WARNING = "warning"


def _finding(
    df: DataFrame,
    rule: str,
    severity: str,
    entity: Column,
    name: Column,
    line_no: Column,
    time_step: Column | None = None,
    run_id: Column | None = None,
) -> DataFrame:
    return df.select(
        F.col("file_name"),
        (F.col("run_id") if run_id is None else run_id).cast("bigint").alias("run_id"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        entity.cast("bigint").alias("entity_id"),
        (F.lit(None) if time_step is None else time_step).cast("int").alias("time_step"),
        name.cast("string").alias("name"),
        line_no.cast("int").alias("line_no"),
    )


# ---- cleaning -----------------------------------------------------------------------------
# A submitted line without one of these fields is dropped.
FISHERY_LINE_KEYS = ["fishery_id", "time_step", "fishery_flag"]
STOCK_LINE_KEYS = ["stock_id", "escapement_flag"]


def clean_fishery_lines(rows: DataFrame) -> DataFrame:
    """Fishery rows with their key fields present, MSF catch defaulted to 0, clean comments."""
    return (
        rows.dropna(subset=FISHERY_LINE_KEYS)
        .withColumn("msf_catch", F.coalesce("msf_catch", F.lit(0.0)))
        .withColumn("comment_cnr", clean_comment("comment_cnr"))
        .withColumn("comment_catch", clean_comment("comment_catch"))
    )


def clean_stock_lines(rows: DataFrame) -> DataFrame:
    """Stock rows with id and flag present and a clean comment."""
    return rows.dropna(subset=STOCK_LINE_KEYS).withColumn("comment", clean_comment("comment"))


def clean_submission_rows(fishery: DataFrame, stock: DataFrame) -> DataFrame:
    f = clean_fishery_lines(fishery).select(
        "file_name", "line_no", F.lit("fishery").alias("kind"), F.col("fishery_id").alias("entity_id"),
        "time_step", F.col("fishery_flag").alias("flag"), "msf_catch", F.col("comment_catch").alias("comment"),
    )
    s = clean_stock_lines(stock).select(
        "file_name", "line_no", F.lit("stock").alias("kind"), F.col("stock_id").alias("entity_id"),
        F.lit(None).cast("int").alias("time_step"), F.col("escapement_flag").alias("flag"),
        F.lit(None).cast("double").alias("msf_catch"), "comment",
    )
    return f.unionByName(s)


# ---- fishery rows -------------------------------------------------------------------------
def decode_fishery_flags(fishery: DataFrame) -> DataFrame:
    flag = F.col("fishery_flag")
    return fishery.select(
        "file_name", "line_no", "fishery_id", "time_step", "fishery_flag",
        ns_flag(flag).alias("ns_flag"), msf_flag(flag).alias("msf_flag"),
    )


def catch_flag_check(fishery: DataFrame) -> DataFrame:
    """Catch entered where the flag cannot use it; once per file, rule and fishery."""
    flag = F.col("fishery_flag")
    ns = fishery.filter((F.col("nonselective_catch") > 0) & (ns_flag(flag) != 2)).withColumn(
        "rule", F.lit("nonselective_catch_flag")
    )
    ms = fishery.filter((F.col("msf_catch") > 0) & (msf_flag(flag) != 8)).withColumn("rule", F.lit("msf_catch_flag"))
    first = (
        ns.unionByName(ms)
        .groupBy("file_name", "run_id", "rule", "fishery_id")
        .agg(F.min(F.struct("line_no", "fishery_name")).alias("_first"))
    )
    out = None
    for rule in ("nonselective_catch_flag", "msf_catch_flag"):
        part = _finding(
            first.filter(F.col("rule") == rule), rule, ERROR, F.col("fishery_id"),
            F.col("_first.fishery_name"), F.col("_first.line_no"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def mark_rate_check(fishery: DataFrame) -> DataFrame:
    """Warn on MSF rows (flag units 7 or 8) whose four mark rates are all <= 0."""
    rates = ["mark_release_rate", "mark_misid_rate", "unmark_misid_rate", "mark_incidental_rate"]
    cond = msf_flag(F.col("fishery_flag")).isin(7, 8)
    for r in rates:
        cond = cond & (F.col(r) <= 0)
    first = (
        fishery.filter(cond)
        .groupBy("file_name", "run_id", "fishery_id", "time_step")
        .agg(F.min(F.struct("line_no", "fishery_name")).alias("_first"))
    )
    return _finding(
        first, "missing_mark_rates", WARNING, F.col("fishery_id"), F.col("_first.fishery_name"),
        F.col("_first.line_no"), time_step=F.col("time_step"),
    )


# ---- stock rows ---------------------------------------------------------------------------
def target_flag_check(stock: DataFrame) -> DataFrame:
    flag, target = F.col("escapement_flag"), F.col("target_escapement")
    warn = _finding(
        stock.filter((flag == 1) & (target == 0)), "zero_target", WARNING,
        F.col("stock_id"), F.col("stock_name"), F.col("line_no"),
    )
    err = _finding(
        stock.filter((flag == 0) & (target > 0)), "unused_flag_with_target", ERROR,
        F.col("stock_id"), F.col("stock_name"), F.col("line_no"),
    )
    return warn.unionByName(err)


def pair_stock_flags(stock: DataFrame) -> DataFrame:
    """Pair unmarked (odd id) and marked (next even id) rows of a file; share the marked flag.

    Keeps all stock-row columns and adds is_marked, pair_flag and twin_present.
    """
    sid = F.col("stock_id")
    latest = stock.groupBy("file_name", "stock_id").agg(F.max_by("escapement_flag", "line_no").alias("_latest"))
    marked = latest.filter(sid % 2 == 0).select(
        "file_name", ((sid + 1) / 2).cast("bigint").alias("_pair"), F.col("_latest").alias("_marked_flag")
    )
    present = latest.select("file_name", F.col("stock_id").alias("_twin"), F.lit(True).alias("_present"))
    rows = stock.withColumn("_pair", F.floor((sid + 1) / 2).cast("bigint")).withColumn(
        "_twin", F.when(sid % 2 == 0, sid - 1).otherwise(sid + 1)
    )
    j = rows.join(marked, ["file_name", "_pair"], "left").join(present, ["file_name", "_twin"], "left")
    return j.select(
        *stock.columns,
        (sid % 2 == 0).alias("is_marked"),
        F.coalesce("_marked_flag", "escapement_flag").alias("pair_flag"),
        F.coalesce("_present", F.lit(False)).alias("twin_present"),
    )


PAIR_COLUMNS = ["file_name", "line_no", "stock_id", "is_marked", "escapement_flag", "pair_flag", "twin_present"]


def pair_integrity_check(pairs: DataFrame) -> DataFrame:
    missing = _finding(
        pairs.filter(~F.col("twin_present")), "missing_twin", ERROR,
        F.col("stock_id"), F.col("stock_name"), F.col("line_no"),
    )
    split = _finding(
        pairs.filter(~F.col("is_marked") & (F.col("escapement_flag") == 2)), "unmarked_split_flag", ERROR,
        F.col("stock_id"), F.col("stock_name"), F.col("line_no"),
    )
    return missing.unionByName(split)


def split_flag_check(pairs: DataFrame) -> DataFrame:
    cond = (F.col("pair_flag") == 1) & (F.col("escapement_flag") == 0) & (F.col("recruit_scalar") > 0)
    return _finding(
        pairs.filter(cond), "split_flag_needed", ERROR, F.col("stock_id"), F.col("stock_name"), F.col("line_no")
    )


def recruit_overwrite_check(pairs: DataFrame, stock_inputs: DataFrame) -> DataFrame:
    """Flag-9 overwrite guards against the stored recruit scalar, and unflagged stored scalars."""
    stored = stock_inputs.select("run_id", "stock_id", F.col("recruit_scalar").alias("_stored")).dropDuplicates(
        ["run_id", "stock_id"]
    )
    j = pairs.join(stored, ["run_id", "stock_id"], "left")
    new, old = F.col("recruit_scalar"), F.col("_stored")
    nine = F.col("escapement_flag") == 9
    rules = [
        ("overwrite_zero_scalar", ERROR, nine & (new == 0)),
        ("overwrite_no_stored", ERROR, nine & old.isNull()),
        ("overwrite_with_target", ERROR, nine & (F.col("target_escapement") > 0)),
        ("overwrite_unchanged", WARNING, nine & (new == old)),
        (
            "unflagged_stored_scalar",
            WARNING,
            old.isNotNull() & (F.col("escapement_flag") == 0) & (F.col("pair_flag") != 2),
        ),
    ]
    out = None
    for rule, sev, cond in rules:
        part = _finding(j.filter(cond), rule, sev, F.col("stock_id"), F.col("stock_name"), F.col("line_no"))
        out = part if out is None else out.unionByName(part)
    return out


# ---- files --------------------------------------------------------------------------------
def run_identity_check(headers: DataFrame, runs: DataFrame) -> DataFrame:
    """The header's run name must match exactly one run whose id equals the header run id."""
    h = headers.filter(F.coalesce(F.col("parse_error"), F.lit("")) != "missing header").select(
        "file_name", F.col("run_id").alias("_hdr_id"), "run_name"
    )
    r = runs.select("run_name", F.col("run_id").alias("_rid"), F.col("run_year").alias("_year"))
    m = (
        h.join(r, "run_name", "left")
        .groupBy("file_name", "_hdr_id", "run_name")
        .agg(F.count("_rid").alias("_n"), F.min("_rid").alias("_rid"), F.min("_year").alias("_year"))
    )
    single = F.col("_n") == 1
    matched = F.when(single, F.col("_rid"))
    rules = [
        ("unknown_run", ERROR, F.col("_n") == 0),
        ("ambiguous_run", ERROR, F.col("_n") > 1),
        ("run_id_mismatch", ERROR, single & (F.col("_hdr_id").isNull() | (F.col("_hdr_id") != F.col("_rid")))),
        ("run_year_missing", WARNING, single & F.col("_year").isNull()),
    ]
    out = None
    for rule, sev, cond in rules:
        part = _finding(
            m.filter(cond), rule, sev, F.col("_hdr_id"), F.col("run_name"), F.lit(None), run_id=matched
        )
        out = part if out is None else out.unionByName(part)
    return out


def parse_findings(headers: DataFrame) -> DataFrame:
    """An error per file whose header or sections could not be parsed."""
    bad = headers.filter(F.col("parse_error").isNotNull())
    return _finding(bad, "parse_error", ERROR, F.col("run_id"), F.col("parse_error"), F.lit(None))


# ---- coverage -----------------------------------------------------------------------------
def _coverage(
    files: DataFrame,
    submitted: DataFrame,
    legal: DataFrame,
    owners: DataFrame,
    names: DataFrame,
    keys: list[str],
    unexpected_rule: str,
    missing_rule: str,
) -> DataFrame:
    """Submitted keys against the legal keys the submission's owner is responsible for.

    files: (file_name, run_id, owner); submitted: (file_name, *keys, line_no);
    legal: (run_id, *keys); owners: (id, owner) with id = keys[0].
    """
    everyone = files.filter(F.col("owner") == "ALL")
    named = files.filter(F.coalesce(F.col("owner"), F.lit("ALL")) != "ALL")
    owned_legal = legal.join(owners, keys[0]).select("run_id", *keys, "owner").distinct()
    expected = (
        everyone.join(legal.select("run_id", *keys).distinct(), "run_id")
        .select("file_name", "run_id", *keys)
        .unionByName(named.join(owned_legal, ["run_id", "owner"]).select("file_name", "run_id", *keys))
    )
    sub = (
        submitted.dropna(subset=keys)
        .groupBy("file_name", *keys)
        .agg(F.min("line_no").alias("line_no"))
        .join(files.select("file_name", "run_id"), "file_name")
    )
    unexpected = sub.join(expected, ["file_name", *keys], "left_anti").withColumn("rule", F.lit(unexpected_rule))
    missing = (
        expected.join(sub, ["file_name", *keys], "left_anti")
        .withColumn("line_no", F.lit(None).cast("int"))
        .withColumn("rule", F.lit(missing_rule))
    )
    both = unexpected.unionByName(missing).join(names, keys[0], "left")
    return both.select(
        "file_name", "run_id", "rule", F.lit(ERROR).alias("severity"), *keys, "name",
        F.col("line_no").cast("int").alias("line_no"),
    )


def fishery_coverage(
    files: DataFrame, fishery: DataFrame, legal_steps: DataFrame, fishery_owners: DataFrame, fishery_names: DataFrame
) -> DataFrame:
    return _coverage(
        files,
        fishery.select("file_name", "fishery_id", "time_step", "line_no"),
        legal_steps,
        fishery_owners,
        fishery_names.select("fishery_id", F.col("fishery_name").alias("name")),
        ["fishery_id", "time_step"],
        "unexpected_fishery",
        "missing_fishery",
    )


def stock_coverage(
    files: DataFrame, stock: DataFrame, legal_stocks: DataFrame, stock_owners: DataFrame, stock_names: DataFrame
) -> DataFrame:
    return _coverage(
        files,
        stock.select("file_name", "stock_id", "line_no"),
        legal_stocks,
        stock_owners,
        stock_names.select("stock_id", F.col("stock_name").alias("name")),
        ["stock_id"],
        "unexpected_stock",
        "missing_stock",
    )


def coverage_findings(fishery_cov: DataFrame, stock_cov: DataFrame) -> DataFrame:
    f = fishery_cov.select(
        "file_name", "run_id", "rule", "severity", F.col("fishery_id").alias("entity_id"),
        "time_step", "name", "line_no",
    )
    s = stock_cov.select(
        "file_name", "run_id", "rule", "severity", F.col("stock_id").alias("entity_id"),
        F.lit(None).cast("int").alias("time_step"), "name", "line_no",
    )
    return f.unionByName(s)


# ---- digest -------------------------------------------------------------------------------
def findings_digest(findings: DataFrame, k: int = 5) -> DataFrame:
    """Per file and rule: count and the first k 'name (id)' entries, with a '+N more' tail."""
    order = [F.col("line_no").asc_nulls_last(), F.col("entity_id").asc_nulls_last(), F.col("time_step").asc_nulls_last()]
    w = Window.partitionBy("file_name", "rule").orderBy(*order)
    text = F.concat(
        F.coalesce(F.col("name"), F.lit("")), F.lit(" ("), F.coalesce(F.col("entity_id").cast("string"), F.lit("")),
        F.lit(")"),
    )
    ranked = findings.select("file_name", "rule", "severity", F.row_number().over(w).alias("_rn"), text.alias("_text"))
    agg = ranked.groupBy("file_name", "rule").agg(
        F.min("severity").alias("severity"),
        F.count(F.lit(1)).alias("findings"),
        F.array_sort(F.collect_list(F.when(F.col("_rn") <= k, F.struct("_rn", "_text")))).alias("_top"),
    )
    head = F.array_join(F.transform("_top", lambda s: s.getField("_text")), ", ")
    tail = F.when(
        F.col("findings") > k, F.concat(F.lit(", ... +"), (F.col("findings") - k).cast("string"), F.lit(" more ..."))
    ).otherwise(F.lit(""))
    return agg.select("file_name", "rule", "severity", "findings", F.concat(head, tail).alias("digest"))

