"""Report tables: run pairs, forecast-vs-outcome tables, ER matrices, breakdowns and profiles.

Everything is computed in long form keyed by run (or year) and unit; wide layouts are a
final presentation step (``pivot`` with explicit values, so no label-discovery job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import (
    CANADA_REGION,
    US_REGION,
    count_text,
    percent_text,
    rate,
    title_case,
)
from tallyfin.schemas import MORTALITY_PARTS

# ---- run pairs --------------------------------------------------------------------------


def report_run_pairs(species_runs: DataFrame) -> DataFrame:
    """Per year, the latest forecast run and the latest outcome run (ties: larger run_id)."""
    r = species_runs.filter(F.col("run_year").isNotNull() & F.col("run_type").isin("forecast", "outcome"))
    best = r.groupBy("run_year", "run_type").agg(
        F.max(F.struct("run_time", "run_id")).getField("run_id").alias("run_id")
    )
    pre = best.filter(F.col("run_type") == "forecast").select("run_year", F.col("run_id").alias("pre_run_id"))
    post = best.filter(F.col("run_type") == "outcome").select("run_year", F.col("run_id").alias("post_run_id"))
    return pre.join(post, "run_year")


REPORT_RUN_PAIRS_SQL = """
WITH r AS (SELECT * FROM runs WHERE upper(species) = 'COHO' AND run_year IS NOT NULL
           AND run_type IN ('forecast', 'outcome')),
b AS (SELECT run_year, run_type, arg_max(run_id, (run_time, run_id)) AS run_id FROM r GROUP BY run_year, run_type)
SELECT p.run_year, p.run_id AS pre_run_id, o.run_id AS post_run_id
FROM b p JOIN b o ON p.run_year = o.run_year AND p.run_type = 'forecast' AND o.run_type = 'outcome'
"""


def _side(df: DataFrame, pairs: DataFrame, run_col: str, prefix: str, keep: list[str]) -> DataFrame:
    p = pairs.select("run_year", F.col(run_col).alias("run_id"))
    return df.join(p, "run_id").select(
        "run_year", "unit_id", *[F.col(c).alias(f"{prefix}{c}") for c in keep]
    )


def status_side_by_side(status: DataFrame, pairs: DataFrame) -> DataFrame:
    """Forecast and outcome status rows of each pair, matched on unit (full outer)."""
    keep = ["status", "cap", "er", "escapement", "cohort", "cap_method"]
    pre = _side(status, pairs, "pre_run_id", "pre_", keep)
    post = _side(status, pairs, "post_run_id", "post_", keep)
    return pre.join(post, ["run_year", "unit_id"], "full")


def forecast_outcome_status(side: DataFrame) -> DataFrame:
    """Report table 1: counts blanked where the forecast has no status."""
    no_status = F.col("pre_status").isNull()

    def blank(c: str) -> F.Column:
        return F.when(no_status, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)

    return side.select(
        "run_year",
        "unit_id",
        "pre_status",
        "pre_cap",
        "pre_er",
        blank("pre_escapement"),
        blank("pre_cohort"),
        "post_status",
        "post_cap",
        "post_er",
        blank("post_escapement"),
        blank("post_cohort"),
    )


def forecast_bias(side: DataFrame) -> DataFrame:
    both = side.filter(F.col("pre_cohort").isNotNull() & F.col("post_cohort").isNotNull())
    match = F.when(F.col("pre_status").isNull() | F.col("post_status").isNull(), F.lit(None)).otherwise(
        F.col("pre_status") == F.col("post_status")
    )
    return both.select(
        "run_year",
        "unit_id",
        "pre_er",
        "post_er",
        (F.col("post_er") - F.col("pre_er")).alias("er_error"),
        rate(F.col("post_cohort"), F.col("pre_cohort")).alias("cohort_ratio"),
        match.alias("status_match"),
    )


COUNTRY_FIELDS = ["canada_cap", "canada_er", "canada_unused", "us_cap", "us_er", "us_unused"]


def forecast_outcome_country(per_run: DataFrame, pairs: DataFrame) -> DataFrame:
    """Report table 2 from per-run (status, cap_method, transfer) rows of methods with caps."""
    keep = ["status", "cap_method", *COUNTRY_FIELDS]
    pre = _side(per_run, pairs, "pre_run_id", "pre_", keep)
    post = _side(per_run, pairs, "post_run_id", "post_", keep)
    j = pre.join(post, ["run_year", "unit_id"], "full")
    return j.select(
        "run_year",
        "unit_id",
        F.coalesce("pre_cap_method", "post_cap_method").alias("cap_method"),
        "pre_status",
        "post_status",
        *[f"pre_{c}" for c in COUNTRY_FIELDS],
        *[f"post_{c}" for c in COUNTRY_FIELDS],
    )


def cap_exceedance_history(country_table: DataFrame) -> DataFrame:
    def one(country: str, prefix: str) -> DataFrame:
        unused = F.col(f"post_{prefix}_unused")
        return country_table.filter(unused < 0).select(
            "run_year",
            "unit_id",
            F.lit(country).alias("country"),
            F.col(f"post_{prefix}_cap").alias("cap"),
            F.col(f"post_{prefix}_er").alias("er"),
            (-unused).alias("overrun"),
        )

    return one("CA", "canada").unionByName(one("US", "us"))


def unit_er_history(status: DataFrame, pairs: DataFrame) -> DataFrame:
    """Outcome-run status rows per paired year, with the ER change since the previous year."""
    p = pairs.select("run_year", F.col("post_run_id").alias("run_id"))
    h = status.join(p, "run_id")
    w = Window.partitionBy("unit_id").orderBy("run_year")
    return h.select(
        "run_year",
        "unit_id",
        "run_id",
        "cohort",
        "er",
        "status",
        "cap",
        (F.col("er") - F.lag("er").over(w)).alias("er_change"),
    )


# ---- group x unit views -----------------------------------------------------------------
def group_unit_matrix(group_rates: DataFrame, measure: str = "mortality") -> DataFrame:
    """Per run, every group x unit cell of groups and units present in the run."""
    if measure not in ("mortality", "er"):
        raise ValueError("measure must be 'mortality' or 'er'")
    groups = group_rates.select("run_id", "group_id").distinct()
    units = group_rates.select("run_id", "unit_id").distinct()
    cells = group_rates.select("run_id", "group_id", "unit_id", F.col(measure).alias("value"), F.lit(True).alias("_hit"))
    return (
        groups.join(units, "run_id")
        .join(cells, ["run_id", "group_id", "unit_id"], "left")
        .select(
            "run_id",
            "group_id",
            "unit_id",
            F.when(F.col("_hit"), F.col("value")).otherwise(F.lit(0.0)).alias("value"),
        )
    )


def pivot_by_unit(long: DataFrame, units: DataFrame, index: list[str], value: str = "value") -> DataFrame:
    """Wide layout with one column per unit, ordered by unit_order (labels from the lookup)."""
    order = [r["unit_id"] for r in units.select("unit_id", "unit_order").orderBy("unit_order").collect()]
    return long.groupBy(*index).pivot("unit_id", order).agg(F.first(value))


COUNT_ROWS = ("escapement", "cohort")


def er_matrix_display(matrix: DataFrame, units: DataFrame) -> DataFrame:
    """The ER matrix as report text, one column per unit in unit order, rows in row order.

    Rate rows are percentages with one decimal; the escapement and cohort rows are whole
    counts with thousands separators; NULL is blank.
    """
    text = F.when(F.col("row_label").isin(*COUNT_ROWS), count_text(F.col("value"))).otherwise(
        percent_text(F.col("value"))
    )
    wide = pivot_by_unit(matrix.withColumn("text", text), units, ["run_id", "row_order", "row_label"], "text")
    return wide.repartition("run_id").sortWithinPartitions("run_id", "row_order")


def _with_region(group_rates: DataFrame, group_info: DataFrame) -> DataFrame:
    return group_rates.join(group_info.select("group_id", "region"), "group_id", "left")


def region_subtotals(group_rates: DataFrame, group_info: DataFrame) -> DataFrame:
    g = _with_region(group_rates, group_info).filter(F.col("region").isNotNull() & (F.col("region") != ""))
    agg = g.groupBy("run_id", "unit_id", "region").agg(
        F.sum("mortality").alias("mortality"), F.max("cohort").alias("_cohort")
    )
    return agg.select("run_id", "unit_id", "region", "mortality", rate(F.col("mortality"), F.col("_cohort")).alias("er"))


def run_totals(group_rates: DataFrame) -> DataFrame:
    agg = group_rates.groupBy("run_id", "unit_id").agg(
        F.sum("mortality").alias("mortality"), F.max("cohort").alias("_cohort")
    )
    return agg.select(
        "run_id", "unit_id", F.lit("TOTAL").alias("label"), "mortality",
        rate(F.col("mortality"), F.col("_cohort")).alias("er"),
    )


REGION_LABELS = {"BC": "BC", "Southern U.S.": "SUSA"}
BLANK_REGION_LABEL = "SEAK"


def region_breakdown(group_rates: DataFrame, group_info: DataFrame, summary: DataFrame) -> DataFrame:
    """Unit summary with mortality and ER split into BC, SUSA and SEAK (blank region)."""
    g = _with_region(group_rates, group_info)
    region = F.col("region")
    label = (
        F.when(region.isNull() | (region == ""), F.lit(BLANK_REGION_LABEL))
        .when(region == "BC", F.lit("BC"))
        .when(region == "Southern U.S.", F.lit("SUSA"))
        .otherwise(region)
    )
    labels = ["BC", "SUSA", "SEAK"]
    wide = (
        g.withColumn("_label", label)
        .groupBy("run_id", "unit_id")
        .pivot("_label", labels)
        .agg(F.sum("mortality").alias("m"), F.sum("er").alias("e"))
    )
    s = summary.select("run_id", "unit_id", F.col("mortality").alias("mortality_total"), F.col("er").alias("er_total"))
    j = s.join(wide, ["run_id", "unit_id"], "left")
    return j.select(
        "run_id",
        "unit_id",
        "mortality_total",
        F.col("BC_m").alias("mortality_bc"),
        F.col("SUSA_m").alias("mortality_susa"),
        F.col("SEAK_m").alias("mortality_seak"),
        "er_total",
        F.col("BC_e").alias("er_bc"),
        F.col("SUSA_e").alias("er_susa"),
        F.col("SEAK_e").alias("er_seak"),
    )


def top_groups_per_unit(group_rates: DataFrame, k: int = 5) -> DataFrame:
    """The k groups with the highest mortality on each (run, unit); a top-k report."""
    w = Window.partitionBy("run_id", "unit_id").orderBy(F.col("mortality").desc_nulls_last(), F.col("group_id"))
    total = F.sum("mortality").over(Window.partitionBy("run_id", "unit_id"))
    ranked = group_rates.select("*", F.row_number().over(w).alias("rank"), total.alias("_unit_total"))
    return ranked.filter(F.col("rank") <= k).select(
        "run_id",
        "unit_id",
        F.col("rank").cast("int").alias("rank"),
        "group_id",
        "mortality",
        rate(F.col("mortality"), F.col("_unit_total")).alias("share"),
        "er",
    )


# ---- ER matrix ----------------------------------------------------------------------------
def mortality_levels(group_rates: DataFrame, group_info: DataFrame) -> DataFrame:
    """(run_id, unit_id, level, region_key, group_id, mortality) of groups, regions and whole units.

    ``level`` is 0 for a group, 1 for a region ('' if it has none) and 3 for the unit, all from one
    aggregate; columns that a level sums over are NULL.
    """
    keys = ["run_id", "unit_id", "region_key", "group_id"]
    rows = _with_region(group_rates, group_info).withColumn("region_key", F.coalesce("region", F.lit("")))
    sums = rows.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        F.grouping_id().alias("level"), F.sum("mortality").alias("mortality")
    )
    return sums.select("run_id", "unit_id", F.col("level").cast("int").alias("level"), "region_key", "group_id", "mortality")


def er_matrix(group_rates: DataFrame, summary: DataFrame, group_info: DataFrame) -> DataFrame:
    """Long ER matrix per run and unit: groups in region blocks with subtotals, TOTAL,
    escapement and cohort rows, numbered by ``row_order``.

    Group rows list the run's groups with detail rows, even if these add up to 0, blocked by region (blank regions
    form one block without subtotal), blocks ordered by their first group's order.
    """
    info = group_info.select(
        "group_id", "group_name", "group_order", F.coalesce(F.col("region"), F.lit("")).alias("region_key")
    )
    groups = group_rates.select("run_id", "group_id").distinct().join(info, "group_id", "left")
    block_first = F.min(F.struct("group_order", "group_id")).over(Window.partitionBy("run_id", "region_key"))
    groups = groups.withColumn("_block", block_first)

    group_rows = groups.select(
        "run_id", "_block", F.lit(0).alias("_kind"), "group_order", "group_id",
        F.col("group_name").alias("row_label"), F.lit("group").alias("_type"), "region_key",
    )
    subtotal_rows = (
        groups.filter(F.col("region_key") != "")
        .groupBy("run_id", "region_key")
        .agg(F.min("_block").alias("_block"))
        .select(
            "run_id", "_block", F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("group_order"),
            F.lit(None).cast("bigint").alias("group_id"), F.col("region_key").alias("row_label"),
            F.lit("subtotal").alias("_type"), "region_key",
        )
    )
    run_ids = summary.select("run_id").distinct()
    tail = []
    for i, label in enumerate(["TOTAL", "escapement", "cohort"]):
        tail.append(
            run_ids.select(
                "run_id",
                F.lit(None).cast(groups.schema["_block"].dataType).alias("_block"),
                F.lit(2 + i).alias("_kind"),
                F.lit(None).cast("int").alias("group_order"),
                F.lit(None).cast("bigint").alias("group_id"),
                F.lit(label).alias("row_label"),
                F.lit(label).alias("_type"),
                F.lit(None).cast("string").alias("region_key"),
            )
        )
    rows = group_rows.unionByName(subtotal_rows)
    for t in tail:
        rows = rows.unionByName(t)
    order = Window.partitionBy("run_id").orderBy(
        F.col("_block").asc_nulls_last(), "_kind", "group_order", "group_id"
    )
    rows = rows.withColumn("row_order", F.row_number().over(order).cast("int"))

    units = summary.select("run_id", "unit_id", "escapement", "cohort")
    cells = rows.join(units, "run_id")
    level = F.when(F.col("_type") == "group", 0).when(F.col("_type") == "subtotal", 1).when(F.col("_type") == "TOTAL", 3)
    sums = mortality_levels(group_rates, group_info).toDF("run_id", "unit_id", "_level", "_region", "_group", "_sum")
    same = (
        (cells["run_id"] == sums["run_id"]) & (cells["unit_id"] == sums["unit_id"]) & (level == F.col("_level"))
        & ((F.col("_level") != 1) | (F.col("region_key") == F.col("_region")))
        & F.when(F.col("_level") == 0, F.col("group_id")).eqNullSafe(F.col("_group"))
    )
    cells = cells.join(sums, same, "left").select(cells["*"], "_sum")
    t = F.col("_type")
    cohort = F.col("cohort")
    value = (
        F.when(level.isNotNull(), rate(F.coalesce("_sum", F.lit(0.0)), cohort))
        .when(t == "escapement", F.col("escapement"))
        .when(t == "cohort", cohort)
    )
    return cells.select("run_id", "unit_id", "row_order", "row_label", value.alias("value"))


# ---- stock views and profiles -----------------------------------------------------------------
def stock_country_er(detail: DataFrame, fishery_regions: DataFrame) -> DataFrame:
    d = detail.join(fishery_regions, "fishery_id", "left")
    region = F.col("region")
    cls = F.when(region == CANADA_REGION, "ca").when(region == US_REGION, "us").otherwise("other")
    d = d.withColumn("_cls", cls)
    agg = d.groupBy("run_id", "stock_id").agg(
        F.sum(F.when(F.col("_cls") == "ca", F.col("er"))).alias("_ca"),
        F.sum(F.when(F.col("_cls") == "us", F.col("er"))).alias("_us"),
        F.sum(F.when(F.col("_cls") == "other", F.col("er"))).alias("_ot"),
        F.max(F.col("stock_cohort").isNotNull().cast("int")).alias("_has_esc"),
    )
    has = F.col("_has_esc") == 1

    def val(c: str) -> F.Column:
        return F.when(has, F.coalesce(F.col(c), F.lit(0.0)))

    return agg.select(
        "run_id",
        "stock_id",
        val("_ca").alias("canada_er"),
        val("_us").alias("us_er"),
        val("_ot").alias("other_er"),
        (val("_ca") + val("_us") + val("_ot")).alias("total_er"),
    )


def detail_er_quantiles(detail: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stock: exact count and approximate 10th/50th/90th percentiles of detail ER.

    ``percentile_approx`` is a mergeable sketch (partial aggregation), so a stock with a
    large share of rows never gathers its values in one place.
    """
    d = detail.filter(F.col("er").isNotNull())
    return d.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("er", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "stock_id",
        "n",
        F.col("_p")[0].alias("p10"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p90"),
    )


def report_display_values(summary: DataFrame) -> DataFrame:
    return summary.select(
        "run_id",
        "unit_id",
        count_text(F.col("mortality")).alias("mortality_text"),
        count_text(F.col("escapement")).alias("escapement_text"),
        count_text(F.col("cohort")).alias("cohort_text"),
        percent_text(F.col("er")).alias("er_text"),
    )


def title_case_labels(species_fisheries: DataFrame, units: DataFrame) -> DataFrame:
    g = species_fisheries.select(F.lit("group").alias("kind"), F.col("group_name").alias("label"))
    u = units.select(F.lit("unit").alias("kind"), F.col("unit_name").alias("label"))
    labels = g.unionByName(u).filter(F.col("label").isNotNull()).distinct()
    return labels.select("kind", "label", title_case(F.col("label")).alias("title"))


def mortality_quality_profile(
    mortality: DataFrame,
    runs: DataFrame,
    stock_ids: DataFrame,
    fishery_ids: DataFrame,
    fishery_groups: DataFrame,
    stock_units: DataFrame,
) -> DataFrame:
    """Per mortality run id: rows that reports silently drop or double.

    Copies of a row meet in one partition, by its key, and are numbered after a sort, which
    starts with a hash so that few comparisons read whole rows. As most rows differ,
    grouping by all columns would keep nearly every row of a file split in memory.
    """
    from tallyfin.functions.columns import row_mortality

    cols = mortality.columns
    keys = [c for c in cols if c not in MORTALITY_PARTS]
    copies = Window.partitionBy(F.xxhash64(*cols), *cols).orderBy(F.lit(1))
    numbered = mortality.repartition(*keys).withColumn("_copy", F.row_number().over(copies))
    known_stock = stock_ids.select("stock_id", F.lit(True).alias("_ks")).distinct()
    known_fishery = fishery_ids.select("fishery_id", F.lit(True).alias("_kf")).distinct()
    grouped = fishery_groups.select("fishery_id", F.lit(True).alias("_g")).distinct()
    mapped = stock_units.select("stock_id", F.lit(True).alias("_u")).distinct()
    d = (
        numbered.join(known_stock, "stock_id", "left")
        .join(known_fishery, "fishery_id", "left")
        .join(grouped, "fishery_id", "left")
        .join(mapped, "stock_id", "left")
    )
    prof = d.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_copy") > 1).alias("repeated_rows"),
        F.count_if(row_mortality().isNull()).alias("null_component_rows"),
        F.count_if(F.col("time_step").isNull()).alias("null_step_rows"),
        F.count_if(F.col("_ks").isNull()).alias("unknown_stock_rows"),
        F.count_if(F.col("_kf").isNull()).alias("unknown_fishery_rows"),
        F.count_if(F.col("_g").isNull() | F.col("_u").isNull()).alias("unmapped_rows"),
    )
    known = runs.select("run_id", F.lit(True).alias("_known"))
    return prof.join(known, "run_id", "left").select(
        "run_id",
        F.coalesce("_known", F.lit(False)).alias("known_run"),
        "rows",
        "repeated_rows",
        "null_component_rows",
        "null_step_rows",
        "unknown_stock_rows",
        "unknown_fishery_rows",
        "unmapped_rows",
    )


# ---- causes of a missed forecast ----------------------------------------------------------
def er_change_causes(group_rates: DataFrame, summary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each group's part in the miss between a unit's forecast and outcome ER.

    catch_effect is the change had abundance been as forecast; abundance_effect is the rest.
    Over a unit's groups the changes add up to the unit's. Units need a cohort in both runs.
    """
    known = summary.filter("cohort > 0").select("run_id", "unit_id", "cohort")
    cohorts = _side(known, pairs, "pre_run_id", "pre_", ["cohort"]).join(
        _side(known, pairs, "post_run_id", "post_", ["cohort"]), ["run_year", "unit_id"]
    )

    def deaths(run_col: str, name: str) -> DataFrame:
        p = pairs.select("run_year", F.col(run_col).alias("run_id"))
        return group_rates.join(p, "run_id").select("run_year", "unit_id", "group_id", F.col("mortality").alias(name))

    both = deaths("pre_run_id", "_pre").join(deaths("post_run_id", "_post"), ["run_year", "unit_id", "group_id"], "full")
    before, after = F.coalesce("_pre", F.lit(0.0)), F.coalesce("_post", F.lit(0.0))
    return (
        both.join(cohorts, ["run_year", "unit_id"])
        .withColumn("pre_er", before / F.col("pre_cohort"))
        .withColumn("post_er", after / F.col("post_cohort"))
        .withColumn("er_change", F.col("post_er") - F.col("pre_er"))
        .withColumn("catch_effect", (after - before) / F.col("pre_cohort"))
        .withColumn("abundance_effect", F.col("er_change") - F.col("catch_effect"))
        .select("run_year", "unit_id", "group_id", "pre_er", "post_er", "er_change", "catch_effect", "abundance_effect")
    )
