"""Harvest accounting: fact aggregates, roll-ups to reporting groups and units, and ERs.

Every operator is keyed by ``run_id``, so one plan covers all runs. Facts are aggregated
before the lookups are joined (Catalyst does not move aggregates below joins), and the
lookups are small checked broadcasts, so the only shuffles are the partial/final
aggregations on the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import rate, row_mortality
from tallyfin.sources.tables import ModelTables

UNIT_PARAMS = [
    "lower_cohort",
    "upper_cohort",
    "low_cap",
    "moderate_cap",
    "abundant_cap",
    "lower_goal",
]

_ROW_MORTALITY_SQL = (
    "m.landed + m.non_retention + m.shaker + m.drop_off + m.msf_landed"
    " + m.msf_non_retention + m.msf_shaker + m.msf_drop_off"
)


# ---- fact scans -------------------------------------------------------------------------
def mortality_rows(t: ModelTables) -> DataFrame:
    """Mortality rows with their row total ``mortality`` (NULL if a part is)."""
    return t.mortality.select(
        "run_id", "fishery_id", "time_step", "stock_id", row_mortality().alias("mortality")
    )


def step_sums(t: ModelTables, runs: DataFrame | None = None) -> DataFrame:
    """Step mortality of ``runs`` (default: all cataloged runs), summed before runs are joined."""
    return _of_runs(step_mortality(mortality_rows(t)), t, runs)


def annual_sums(t: ModelTables, runs: DataFrame | None = None) -> DataFrame:
    """Annual mortality of ``runs``, summed before runs are joined."""
    return _of_runs(annual_mortality_of(mortality_rows(t)), t, runs)


def escapement_sums(t: ModelTables, runs: DataFrame | None = None) -> DataFrame:
    """Escapement of ``runs`` per stock, summed before runs are joined."""
    return _of_runs(stock_escapement(t.escapement), t, runs)


def _of_runs(sums: DataFrame, t: ModelTables, runs: DataFrame | None) -> DataFrame:
    return sums.join((t.run_years if runs is None else runs).select("run_id"), "run_id", "left_semi")


# ---- fact aggregates --------------------------------------------------------------------
def step_mortality(rows: DataFrame) -> DataFrame:
    """Sum row mortality per (run, fishery, step, stock); NULL step is its own group."""
    return rows.groupBy("run_id", "fishery_id", "time_step", "stock_id").agg(
        F.sum("mortality").alias("mortality")
    )


def annual_mortality_of(rows: DataFrame) -> DataFrame:
    """Sum row mortality per (run, fishery, stock) over steps and ages."""
    return rows.groupBy("run_id", "fishery_id", "stock_id").agg(F.sum("mortality").alias("mortality"))


def stock_escapement(rows: DataFrame) -> DataFrame:
    """Sum escapement per (run, stock); NULL values skipped, NULL when all are NULL."""
    return rows.groupBy("run_id", "stock_id").agg(F.sum("escapement").alias("escapement"))


def mortality_by_step(t: ModelTables) -> DataFrame:
    agg = step_mortality(mortality_rows(t))
    return agg.join(t.run_years, "run_id").select(
        "run_id", "run_year", "fishery_id", "time_step", "stock_id", "mortality"
    )


MORTALITY_BY_STEP_SQL = f"""
SELECT m.run_id, r.run_year, m.fishery_id, m.time_step, m.stock_id,
       SUM({_ROW_MORTALITY_SQL}) AS mortality
FROM mortality m JOIN runs r ON m.run_id = r.run_id
GROUP BY m.run_id, r.run_year, m.fishery_id, m.time_step, m.stock_id
"""


def annual_mortality(t: ModelTables) -> DataFrame:
    agg = annual_mortality_of(mortality_rows(t))
    return agg.join(t.run_years, "run_id").select(
        "run_id", "run_year", "fishery_id", "stock_id", "mortality"
    )


ANNUAL_MORTALITY_SQL = f"""
SELECT m.run_id, r.run_year, m.fishery_id, m.stock_id,
       SUM({_ROW_MORTALITY_SQL}) AS mortality
FROM mortality m JOIN runs r ON m.run_id = r.run_id
GROUP BY m.run_id, r.run_year, m.fishery_id, m.stock_id
"""


def total_escapement(t: ModelTables) -> DataFrame:
    agg = stock_escapement(t.escapement)
    return agg.join(t.run_years, "run_id").select("run_id", "run_year", "stock_id", "escapement")


TOTAL_ESCAPEMENT_SQL = """
SELECT e.run_id, r.run_year, e.stock_id, SUM(e.escapement) AS escapement
FROM escapement e JOIN runs r ON e.run_id = r.run_id
GROUP BY e.run_id, r.run_year, e.stock_id
"""


# ---- roll-ups ---------------------------------------------------------------------------
def roll_up_mortality(
    mortality: DataFrame, fishery_groups: DataFrame, stock_units: DataFrame
) -> DataFrame:
    """Sum mortality per (run, group, unit) through both maps; unmapped rows drop out.

    ``mortality`` holds (run_id, fishery_id, stock_id, mortality) at any grain finer than
    (run, group, unit): raw rows or annual sums. NULL mortality counts as 0.
    """
    return (
        mortality.join(fishery_groups, "fishery_id")
        .join(stock_units, "stock_id")
        .groupBy("run_id", "group_id", "unit_id")
        .agg(F.sum(F.coalesce(F.col("mortality"), F.lit(0.0))).alias("mortality"))
    )


def densify(sparse: DataFrame, fishery_groups: DataFrame, stock_units: DataFrame) -> DataFrame:
    """Every (group, unit) pair of mapped ids for each run present, 0 where absent.

    The group and unit ids are dimension labels (bounded by the lookups, like pivot
    values); each run row is expanded into the fixed cell list with ``explode``.
    """
    groups = sorted(r[0] for r in fishery_groups.select("group_id").distinct().collect())
    units = sorted(r[0] for r in stock_units.select("unit_id").distinct().collect())
    cells = F.array(
        *[F.struct(F.lit(g).cast("bigint").alias("group_id"), F.lit(u).cast("bigint").alias("unit_id")) for g in groups for u in units]
    )
    runs = sparse.select("run_id").distinct()
    grid = runs.select("run_id", F.explode(cells).alias("_cell")).select("run_id", "_cell.group_id", "_cell.unit_id")
    return (
        grid.join(sparse, ["run_id", "group_id", "unit_id"], "left")
        .select("run_id", "group_id", "unit_id", F.coalesce("mortality", F.lit(0.0)).alias("mortality"))
    )


def roll_up_escapement(escapement: DataFrame, stock_units: DataFrame) -> DataFrame:
    """Sum escapement per (run, unit) through the stock map; NULL counts as 0."""
    return (
        escapement.join(stock_units, "stock_id")
        .groupBy("run_id", "unit_id")
        .agg(F.sum(F.coalesce(F.col("escapement"), F.lit(0.0))).alias("escapement"))
    )


def group_unit_mortality(t: ModelTables, dense: bool = False) -> DataFrame:
    sparse = roll_up_mortality(annual_sums(t), t.fishery_groups, t.stock_units)
    return densify(sparse, t.fishery_groups, t.stock_units) if dense else sparse


_MAPS_SQL = """
fmap AS (SELECT DISTINCT fishery_id, group_id FROM fisheries
         WHERE upper(species) = 'COHO' AND group_id IS NOT NULL),
smap AS (SELECT DISTINCT s.stock_id, s.unit_id FROM stocks s
         WHERE upper(s.species) = 'COHO' AND s.unit_id IN (SELECT unit_id FROM report_units))
"""

GROUP_UNIT_MORTALITY_SQL = f"""
WITH {_MAPS_SQL},
annual AS (
  SELECT m.run_id, m.fishery_id, m.stock_id, SUM({_ROW_MORTALITY_SQL}) AS mortality
  FROM mortality m WHERE m.run_id IN (SELECT run_id FROM runs)
  GROUP BY m.run_id, m.fishery_id, m.stock_id)
SELECT a.run_id, f.group_id, s.unit_id, SUM(COALESCE(a.mortality, 0)) AS mortality
FROM annual a JOIN fmap f ON a.fishery_id = f.fishery_id JOIN smap s ON a.stock_id = s.stock_id
GROUP BY a.run_id, f.group_id, s.unit_id
"""


def unit_escapement(t: ModelTables) -> DataFrame:
    return roll_up_escapement(escapement_sums(t), t.stock_units)


UNIT_ESCAPEMENT_SQL = f"""
WITH {_MAPS_SQL},
tot AS (SELECT run_id, stock_id, SUM(escapement) AS escapement FROM escapement
        WHERE run_id IN (SELECT run_id FROM runs) GROUP BY run_id, stock_id)
SELECT t.run_id, s.unit_id, SUM(COALESCE(t.escapement, 0)) AS escapement
FROM tot t JOIN smap s ON t.stock_id = s.stock_id
GROUP BY t.run_id, s.unit_id
"""


def summarise_units(
    group_mortality: DataFrame, unit_esc: DataFrame, units: DataFrame, run_years: DataFrame
) -> DataFrame:
    """Per (run, unit) with escapement: mortality, escapement, cohort, ER and cap parameters.

    Units without an escapement row are absent; units without mortality get 0.
    """
    unit_mort = group_mortality.groupBy("run_id", "unit_id").agg(F.sum("mortality").alias("mortality"))
    s = (
        unit_esc.join(unit_mort, ["run_id", "unit_id"], "left")
        .withColumn("mortality", F.coalesce("mortality", F.lit(0.0)))
        .withColumn("cohort", F.col("mortality") + F.col("escapement"))
        .withColumn("er", rate(F.col("mortality"), F.col("cohort")))
    )
    return s.join(units, "unit_id").join(run_years, "run_id").select(
        "run_id",
        "run_year",
        "unit_id",
        "unit_name",
        "unit_order",
        "cap_method",
        "mortality",
        "escapement",
        "cohort",
        "er",
        *UNIT_PARAMS,
    )


def unit_summary(t: ModelTables) -> DataFrame:
    return summarise_units(group_unit_mortality(t), unit_escapement(t), t.units, t.run_years)


UNIT_SUMMARY_SQL = f"""
WITH gum AS ({GROUP_UNIT_MORTALITY_SQL}),
ue AS ({UNIT_ESCAPEMENT_SQL}),
um AS (SELECT run_id, unit_id, SUM(mortality) AS mortality FROM gum GROUP BY run_id, unit_id),
s AS (SELECT ue.run_id, ue.unit_id, COALESCE(um.mortality, 0) AS mortality, ue.escapement
      FROM ue LEFT JOIN um ON ue.run_id = um.run_id AND ue.unit_id = um.unit_id)
SELECT s.run_id, r.run_year, s.unit_id, u.unit_name, u.unit_order, u.cap_method,
       s.mortality, s.escapement, s.mortality + s.escapement AS cohort,
       CASE WHEN s.mortality + s.escapement = 0 THEN NULL
            ELSE s.mortality / (s.mortality + s.escapement) END AS er,
       u.lower_cohort, u.upper_cohort, u.low_cap, u.moderate_cap, u.abundant_cap, u.lower_goal
FROM s JOIN report_units u ON s.unit_id = u.unit_id JOIN runs r ON s.run_id = r.run_id
"""


# ---- exploitation rates -----------------------------------------------------------------
def stock_detail_er(steps: DataFrame, escapement: DataFrame) -> DataFrame:
    """ER of each (run, fishery, step, stock) over the stock's total mortality + escapement.

    ``steps``: (run_id, fishery_id, time_step, stock_id, mortality) step sums.
    ``escapement``: (run_id, stock_id, escapement) stock sums; a stock without a row has
    NULL cohort and ER. A window holds the step sums of one stock in one run, at most
    fisheries times steps rows, so the fact table is summed once and no stock is too large.
    """
    own = Window.partitionBy("run_id", "stock_id")
    held = escapement.select("run_id", "stock_id", F.coalesce("escapement", F.lit(0.0)).alias("_esc"))
    total = F.coalesce(F.sum("mortality").over(own), F.lit(0.0))
    return (
        steps.withColumn("_total", total)
        .join(held, ["run_id", "stock_id"], "left")
        .withColumn("stock_cohort", F.col("_total") + F.col("_esc"))
        .drop("_total", "_esc")
        .withColumn("er", rate(F.col("mortality"), F.col("stock_cohort")))
    )


def detail_er(t: ModelTables) -> DataFrame:
    steps = step_sums(t)
    esc = escapement_sums(t)
    d = stock_detail_er(steps, esc)
    return (
        d.join(t.fishery_names, "fishery_id", "left")
        .join(t.stock_names, "stock_id", "left")
        .select(
            "run_id",
            "fishery_id",
            "fishery_name",
            "time_step",
            "stock_id",
            "stock_name",
            "mortality",
            "stock_cohort",
            "er",
        )
    )


DETAIL_ER_SQL = f"""
WITH steps AS (
  SELECT m.run_id, m.fishery_id, m.time_step, m.stock_id, SUM({_ROW_MORTALITY_SQL}) AS mortality
  FROM mortality m WHERE m.run_id IN (SELECT run_id FROM runs)
  GROUP BY m.run_id, m.fishery_id, m.time_step, m.stock_id),
esc AS (SELECT run_id, stock_id, SUM(escapement) AS escapement FROM escapement
        WHERE run_id IN (SELECT run_id FROM runs) GROUP BY run_id, stock_id),
sm AS (SELECT run_id, stock_id, SUM(mortality) AS sm FROM steps GROUP BY run_id, stock_id),
tot AS (SELECT e.run_id, e.stock_id, COALESCE(sm.sm, 0) + COALESCE(e.escapement, 0) AS stock_cohort
        FROM esc e LEFT JOIN sm ON e.run_id = sm.run_id AND e.stock_id = sm.stock_id),
fn AS (SELECT fishery_id, MIN(fishery_name) AS fishery_name FROM fisheries
       WHERE upper(species) = 'COHO' GROUP BY fishery_id),
sn AS (SELECT stock_id, MIN(stock_name) AS stock_name FROM stocks
       WHERE upper(species) = 'COHO' GROUP BY stock_id)
SELECT s.run_id, s.fishery_id, fn.fishery_name, s.time_step, s.stock_id, sn.stock_name,
       s.mortality, t.stock_cohort,
       CASE WHEN t.stock_cohort = 0 THEN NULL ELSE s.mortality / t.stock_cohort END AS er
FROM steps s
LEFT JOIN tot t ON s.run_id = t.run_id AND s.stock_id = t.stock_id
LEFT JOIN fn ON s.fishery_id = fn.fishery_id
LEFT JOIN sn ON s.stock_id = sn.stock_id
"""


def group_rates(group_mortality: DataFrame, summary: DataFrame) -> DataFrame:
    """ER of each (run, group, unit): group mortality over the unit's cohort."""
    cohorts = summary.select("run_id", "unit_id", "cohort")
    return (
        group_mortality.join(cohorts, ["run_id", "unit_id"], "left")
        .withColumn("er", rate(F.col("mortality"), F.col("cohort")))
        .select("run_id", "group_id", "unit_id", "mortality", "cohort", "er")
    )


def group_er(t: ModelTables) -> DataFrame:
    gum = group_unit_mortality(t)
    summary = summarise_units(gum, unit_escapement(t), t.units, t.run_years)
    return group_rates(gum, summary)


GROUP_ER_SQL = f"""
WITH gum AS ({GROUP_UNIT_MORTALITY_SQL}),
us AS ({UNIT_SUMMARY_SQL})
SELECT g.run_id, g.group_id, g.unit_id, g.mortality, us.cohort,
       CASE WHEN us.cohort = 0 THEN NULL ELSE g.mortality / us.cohort END AS er
FROM gum g LEFT JOIN us ON g.run_id = us.run_id AND g.unit_id = us.unit_id
"""
