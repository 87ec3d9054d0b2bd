"""Table updates as joins: each takes the stored table and the winning changes and returns the
next snapshot with an ``action`` per row (insert, update, delete, none).

Plain Parquet has no row-level writes, so an update is a join that produces a new version
of the table; with a catalog that supports MERGE the same rules fit ``mergeInto``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FISHERY_KEY = ["run_id", "fishery_id", "time_step"]
STOCK_KEY = ["run_id", "stock_id"]
RATES = ["mark_release_rate", "mark_misid_rate", "unmark_misid_rate", "mark_incidental_rate"]


def ensure_comment_column(df: DataFrame) -> DataFrame:
    """Add an empty ``comment`` column to a stored table that lacks one."""
    if "comment" in df.columns:
        return df
    return df.withColumn("comment", F.lit(None).cast("string"))


def latest_changes(lines: DataFrame, key: list[str]) -> DataFrame:
    """The winning line per key: highest (stamp, file_name, line_no); also the count of lines.

    ``lines`` holds the key, ``stamp``, ``file_name`` and ``line_no``. The winner is a max
    over a struct, a partial aggregate, so a hot key never gathers its lines in one place.
    """
    return lines.groupBy(*key).agg(
        F.max(F.struct("stamp", "file_name", "line_no")).alias("_win"),
        F.count(F.lit(1)).alias("changes"),
    ).select(*key, F.col("_win.file_name").alias("file_name"), F.col("_win.line_no").alias("line_no"), "changes")


def newest_lines(lines: DataFrame, key: list[str]) -> DataFrame:
    """The whole winning line per key: highest (stamp, file_name, line_no)."""
    won = F.max_by(F.struct(*lines.columns), F.struct("stamp", "file_name", "line_no"))
    return lines.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(won.alias("_line")).select("_line.*")


def update_fishery_scalers(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply winning fishery lines to matched stored rows only (msf_scale_factor untouched).

    ``changes``: one row per key with fishery_flag, nonselective_catch, msf_catch, the four
    rates and comment_catch (already cleaned).
    """
    c = changes.select(
        *FISHERY_KEY,
        F.lit(True).alias("_hit"),
        F.col("fishery_flag").alias("_flag"),
        F.col("nonselective_catch").alias("_quota"),
        F.col("msf_catch").alias("_msf_quota"),
        *[F.col(r).alias(f"_{r}") for r in RATES],
        F.coalesce(F.col("comment_catch"), F.lit("")).alias("_comment"),
    )
    j = ensure_comment_column(stored).join(c, FISHERY_KEY, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))

    def pick(new: str, old: str) -> F.Column:
        return F.when(hit, F.col(new)).otherwise(F.col(old)).alias(old)

    return j.select(
        *FISHERY_KEY,
        pick("_flag", "fishery_flag"),
        pick("_quota", "quota"),
        pick("_msf_quota", "msf_quota"),
        "msf_scale_factor",
        *[pick(f"_{r}", r) for r in RATES],
        pick("_comment", "comment"),
        F.when(hit, F.lit("update")).otherwise(F.lit("none")).alias("action"),
    )


def merge_non_retention(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert, update or delete non-retention rows from submitted values (NULL = delete)."""
    c = changes.select(
        *FISHERY_KEY,
        F.lit(True).alias("_sub"),
        F.col("cnr_mortalities").alias("_v"),
        F.coalesce(F.col("comment_cnr"), F.lit("")).alias("_comment"),
    )
    s = ensure_comment_column(stored).withColumn("_stored", F.lit(True))
    j = s.join(c, FISHERY_KEY, "full")
    sub = F.coalesce(F.col("_sub"), F.lit(False))
    has = F.coalesce(F.col("_stored"), F.lit(False))
    v = F.col("_v")
    action = (
        F.when(~sub, F.lit("none"))
        .when(v.isNull() & has, F.lit("delete"))
        .when(v.isNull(), F.lit(None))
        .when(~has, F.lit("insert"))
        .when(~v.eqNullSafe(F.col("cnr_input_1")), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    j = j.withColumn("action", action).filter(F.col("action").isNotNull())
    a = F.col("action")
    ins, upd = a == "insert", a == "update"
    zero = F.lit(0.0)
    return j.select(
        *FISHERY_KEY,
        F.when(ins | upd, F.lit(1)).otherwise(F.col("cnr_flag")).cast("int").alias("cnr_flag"),
        F.when(ins | upd, v).otherwise(F.col("cnr_input_1")).alias("cnr_input_1"),
        F.when(ins, zero).otherwise(F.col("cnr_input_2")).alias("cnr_input_2"),
        F.when(ins, zero).otherwise(F.col("cnr_input_3")).alias("cnr_input_3"),
        F.when(ins, zero).otherwise(F.col("cnr_input_4")).alias("cnr_input_4"),
        F.when(ins | upd, F.col("_comment")).otherwise(F.col("comment")).alias("comment"),
        "action",
    )


def update_recruit_scalars(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite a stored recruit scalar where the winning change flags 9 with a new value.

    A blank value in the change leaves the stored one as it is.
    """
    c = changes.select(*STOCK_KEY, F.col("escapement_flag").alias("_f"), F.col("recruit_scalar").alias("_new"))
    j = stored.join(c, STOCK_KEY, "left")
    old = F.col("recruit_scalar")
    hit = (F.col("_f") == 9) & (old != F.col("_new"))
    hit = F.coalesce(hit, F.lit(False))
    return j.select(
        *STOCK_KEY,
        F.when(hit, F.col("_new")).otherwise(old).alias("recruit_scalar"),
        F.when(hit, F.lit("update")).otherwise(F.lit("none")).alias("action"),
    )


def upsert_escapement_targets(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Write winning stock targets: update a stored target, insert one where none is stored."""
    f = F.col("escapement_flag")
    c = changes.select(
        *STOCK_KEY,
        F.lit(True).alias("_sub"),
        F.when(f == 9, F.lit(0)).otherwise(f).cast("int").alias("_flag"),
        F.coalesce(F.col("target_escapement"), F.lit(0.0)).alias("_target"),
        F.coalesce(F.col("comment"), F.lit("")).alias("_comment"),
    )
    s = ensure_comment_column(stored).withColumn("_stored", F.col("target_flag").isNotNull())
    j = s.join(c, STOCK_KEY, "full")
    sub = F.coalesce(F.col("_sub"), F.lit(False))
    has = F.coalesce(F.col("_stored"), F.lit(False))
    action = F.when(~sub, F.lit("none")).when(has, F.lit("update")).otherwise(F.lit("insert"))
    j = j.withColumn("action", action)
    a = F.col("action")
    changed = a != "none"
    ins = a == "insert"
    return j.select(
        *STOCK_KEY,
        F.when(changed, F.col("_flag")).otherwise(F.col("target_flag")).alias("target_flag"),
        F.when(changed, F.col("_target")).otherwise(F.col("target_age_3")).alias("target_age_3"),
        F.when(ins, F.lit(0.0)).otherwise(F.col("target_age_4")).alias("target_age_4"),
        F.when(ins, F.lit(0.0)).otherwise(F.col("target_age_5")).alias("target_age_5"),
        F.when(changed, F.col("_comment")).otherwise(F.col("comment")).alias("comment"),
        "action",
    )


def next_stock_inputs(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The next stock_inputs table: upserted targets with recruit-scalar overwrites."""
    scalars = update_recruit_scalars(stored, changes).select(*STOCK_KEY, "recruit_scalar")
    return upsert_escapement_targets(stored, changes).join(scalars, STOCK_KEY, "left").select(
        *STOCK_KEY, "recruit_scalar", "target_flag", "target_age_3", "target_age_4", "target_age_5", "comment"
    )


def delete_escapement_targets(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Clear the stored targets of the listed (run_id, stock_id) keys; scalars stay."""
    k = keys.select(*STOCK_KEY).distinct().withColumn("_listed", F.lit(True))
    j = stored.join(k, STOCK_KEY, "left")
    hit = F.coalesce(F.col("_listed"), F.lit(False)) & F.col("target_flag").isNotNull()

    def clear(c: str) -> F.Column:
        return F.when(hit, F.lit(None)).otherwise(F.col(c)).alias(c)

    return j.select(
        *STOCK_KEY,
        "recruit_scalar",
        clear("target_flag"),
        clear("target_age_3"),
        F.when(hit, F.lit("delete")).otherwise(F.lit("none")).alias("action"),
    )


def snapshot_diff(**tables: DataFrame) -> DataFrame:
    """Per run, table and action (other than none), how many rows an apply changed."""
    out = None
    for name, df in tables.items():
        part = (
            df.filter(F.col("action") != "none")
            .groupBy("run_id", "action")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("run_id", F.lit(name).alias("table_name"), "action", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
