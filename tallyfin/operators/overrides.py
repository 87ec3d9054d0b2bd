"""Side-workbook overrides: resolve cells to numbers and overlay them on model values.

An override row addresses a workbook cell (sheet, row, col) holding the value that
replaces a model value: annual mortality of (run, stock, fishery) when ``fishery_id`` is
set, the stock's escapement otherwise. A row without an address means zero. A run with
any cell that is not a plain unsigned decimal, or with two different values for one key,
is unusable and keeps no overrides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.functions.columns import OVERRIDE_NUMBER_PATTERN

OVERRIDE_KEYS = ["run_id", "stock_id", "fishery_id"]


def resolve_overrides(cells: DataFrame) -> DataFrame:
    """Numeric value and validity of each distinct override cell."""
    d = cells.select("run_id", "stock_id", "fishery_id", "sheet", "cell_row", "cell_col", "value").distinct()
    unaddressed = F.col("sheet").isNull() & F.col("cell_row").isNull() & F.col("cell_col").isNull()
    numeric = F.coalesce(F.col("value").rlike(OVERRIDE_NUMBER_PATTERN), F.lit(False))
    valid = unaddressed | numeric
    value_num = F.when(unaddressed, F.lit(0.0)).when(numeric, F.col("value").cast("double"))
    return d.select("*", valid.alias("valid"), value_num.alias("value_num"))


RESOLVE_OVERRIDES_SQL = """
SELECT run_id, stock_id, fishery_id, sheet, cell_row, cell_col, value,
       CASE WHEN sheet IS NULL AND cell_row IS NULL AND cell_col IS NULL THEN TRUE
            ELSE COALESCE(regexp_full_match(value, '[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?'), FALSE) END AS valid,
       CASE WHEN sheet IS NULL AND cell_row IS NULL AND cell_col IS NULL THEN 0.0
            WHEN regexp_full_match(value, '[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?') THEN CAST(value AS DOUBLE)
       END AS value_num
FROM (SELECT DISTINCT run_id, stock_id, fishery_id, sheet, cell_row, cell_col, value FROM override_values)
"""


def run_override_status(resolved: DataFrame) -> DataFrame:
    """Per run with override rows: invalid cell count, conflicting key count and ``usable``."""
    per_key = resolved.groupBy(*OVERRIDE_KEYS).agg(
        F.count_distinct("value_num").alias("_values"),
        F.min(F.col("valid").cast("int")).alias("_all_valid"),
    )
    return (
        per_key.groupBy("run_id")
        .agg(
            F.sum(1 - F.col("_all_valid")).alias("invalid_keys"),
            F.sum((F.col("_values") > 1).cast("int")).alias("conflicting_keys"),
        )
        .withColumn("usable", (F.col("invalid_keys") == 0) & (F.col("conflicting_keys") == 0))
    )


def usable_overrides(resolved: DataFrame) -> DataFrame:
    """One value per override key, for runs whose overrides are all valid and consistent."""
    ok = run_override_status(resolved).filter("usable").select("run_id")
    return (
        resolved.join(ok, "run_id", "left_semi")
        .groupBy(*OVERRIDE_KEYS)
        .agg(F.max("value_num").alias("override"))
    )


def overlay_mortality(annual: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace (run, fishery, stock) mortality where an override exists; never add keys."""
    o = overrides.filter(F.col("fishery_id").isNotNull())
    return (
        annual.join(o, ["run_id", "stock_id", "fishery_id"], "left")
        .withColumn("overridden", F.col("override").isNotNull())
        .withColumn("mortality", F.when(F.col("overridden"), F.col("override")).otherwise(F.col("mortality")))
        .drop("override")
    )


def overlay_step_mortality(steps: DataFrame, overrides: DataFrame, spread: str = "repeat") -> DataFrame:
    """Overlay annual overrides on per-step mortality.

    spread='repeat' gives every step of the (run, stock, fishery) the full override;
    spread='prorate' splits it in proportion to the steps' model mortality (evenly when
    their total is 0).
    """
    if spread not in ("repeat", "prorate"):
        raise ValueError("spread must be 'repeat' or 'prorate'")
    o = overrides.filter(F.col("fishery_id").isNotNull())
    j = steps.join(o, ["run_id", "stock_id", "fishery_id"], "left")
    if spread == "repeat":
        value = F.col("override")
    else:
        keys = ["run_id", "stock_id", "fishery_id"]
        totals = steps.groupBy(*keys).agg(
            F.sum(F.coalesce("mortality", F.lit(0.0))).alias("_tot"), F.count(F.lit(1)).alias("_n")
        )
        j = j.join(totals, keys, "left")
        share = F.when(F.col("_tot") != 0, F.coalesce("mortality", F.lit(0.0)) / F.col("_tot")).otherwise(
            1.0 / F.col("_n")
        )
        value = F.col("override") * share
    return (
        j.withColumn("overridden", F.col("override").isNotNull())
        .withColumn("mortality", F.when(F.col("overridden"), value).otherwise(F.col("mortality")))
        .select(*steps.columns, "overridden")
    )


def overlay_escapement(escapement: DataFrame, overrides: DataFrame) -> DataFrame:
    """Replace (run, stock) escapement where an escapement override exists."""
    o = overrides.filter(F.col("fishery_id").isNull()).drop("fishery_id")
    return (
        escapement.join(o, ["run_id", "stock_id"], "left")
        .withColumn("overridden", F.col("override").isNotNull())
        .withColumn("escapement", F.when(F.col("overridden"), F.col("override")).otherwise(F.col("escapement")))
        .drop("override")
    )


def overlay_overrides(annual: DataFrame, escapement: DataFrame, overrides: DataFrame) -> DataFrame:
    """Long table of overridden annual mortality and stock escapement values."""
    m = overlay_mortality(annual, overrides).select(
        F.lit("mortality").alias("kind"), "run_id", "stock_id", "fishery_id",
        F.col("mortality").alias("value"), "overridden",
    )
    e = overlay_escapement(escapement, overrides).select(
        F.lit("escapement").alias("kind"), "run_id", "stock_id",
        F.lit(None).cast("bigint").alias("fishery_id"), F.col("escapement").alias("value"), "overridden",
    )
    return m.unionByName(e)


OVERLAY_OVERRIDES_SQL = f"""
WITH res AS ({RESOLVE_OVERRIDES_SQL}),
keys AS (SELECT run_id, stock_id, fishery_id, COUNT(DISTINCT value_num) AS nv,
                MIN(CAST(valid AS INTEGER)) AS ok FROM res GROUP BY run_id, stock_id, fishery_id),
bad AS (SELECT DISTINCT run_id FROM keys WHERE ok = 0 OR nv > 1),
ov AS (SELECT run_id, stock_id, fishery_id, MAX(value_num) AS v FROM res
       WHERE run_id NOT IN (SELECT run_id FROM bad) GROUP BY run_id, stock_id, fishery_id),
am AS (SELECT m.run_id, m.fishery_id, m.stock_id,
              SUM(m.landed + m.non_retention + m.shaker + m.drop_off + m.msf_landed
                  + m.msf_non_retention + m.msf_shaker + m.msf_drop_off) AS mortality
       FROM mortality m WHERE m.run_id IN (SELECT run_id FROM runs)
       GROUP BY m.run_id, m.fishery_id, m.stock_id),
te AS (SELECT run_id, stock_id, SUM(escapement) AS escapement FROM escapement
       WHERE run_id IN (SELECT run_id FROM runs) GROUP BY run_id, stock_id)
SELECT 'mortality' AS kind, am.run_id, am.stock_id, am.fishery_id,
       CASE WHEN ov.v IS NOT NULL THEN ov.v ELSE am.mortality END AS value, ov.v IS NOT NULL AS overridden
FROM am LEFT JOIN ov ON ov.run_id = am.run_id AND ov.stock_id = am.stock_id AND ov.fishery_id = am.fishery_id
UNION ALL
SELECT 'escapement', te.run_id, te.stock_id, CAST(NULL AS BIGINT),
       CASE WHEN ov.v IS NOT NULL THEN ov.v ELSE te.escapement END, ov.v IS NOT NULL
FROM te LEFT JOIN ov ON ov.run_id = te.run_id AND ov.stock_id = te.stock_id AND ov.fishery_id IS NULL
"""
