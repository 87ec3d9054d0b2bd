"""Catalog, dimension and run-input views, legal keys, and lookup/stored-value checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.functions.columns import CNR_FLAGS, FISHERY_FLAGS, TARGET_FLAGS, owner_key
from tallyfin.sources.tables import COHO, ModelTables, is_species


# ---- runs -------------------------------------------------------------------------------
def run_catalog(t: ModelTables, species: str = COHO, run_names: DataFrame | None = None) -> DataFrame:
    """Runs of one species; with ``run_names`` (a ``run_name`` column) only those names."""
    runs = t.runs.filter(is_species("species", species))
    if run_names is not None:
        runs = runs.join(run_names.select("run_name").distinct(), "run_name", "left_semi")
    return runs.select(
        "run_id", "species", "run_year", "run_name", "run_title", "run_time", "base_period_id", "run_type"
    )


RUN_CATALOG_SQL = """
SELECT run_id, species, run_year, run_name, run_title, run_time, base_period_id, run_type
FROM runs WHERE upper(species) = 'COHO'
"""


def run_year_check(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Check requested report years (``run_name``, ``requested_year``) against stored years.

    ok: equal; filled (warning): stored year NULL, the requested year is used;
    mismatch (error): stored year differs and is kept; unknown_run: no run has the name.
    """
    req = requests.select("run_name", "requested_year").distinct()
    r = runs.select("run_name", "run_id", "run_year")
    j = req.join(r, "run_name", "left")
    result = (
        F.when(F.col("run_id").isNull(), "unknown_run")
        .when(F.col("run_year").isNull(), "filled")
        .when(F.col("run_year") == F.col("requested_year"), "ok")
        .otherwise("mismatch")
    )
    return j.select(
        "run_name",
        "requested_year",
        "run_id",
        F.when(F.col("run_id").isNull(), F.lit(None).cast("int"))
        .otherwise(F.coalesce("run_year", "requested_year"))
        .alias("year"),
        result.alias("result"),
    )


# ---- dimensions -------------------------------------------------------------------------
def species_dimensions(t: ModelTables, species: str = COHO) -> DataFrame:
    stocks = t.stocks.filter(is_species("species", species)).select(
        F.lit("stock").alias("kind"),
        F.col("stock_id").alias("id"),
        F.col("stock_name").alias("name"),
        F.lit(None).cast("string").alias("title"),
    )
    fisheries = t.fisheries.filter(is_species("species", species)).select(
        F.lit("fishery").alias("kind"),
        F.col("fishery_id").alias("id"),
        F.col("fishery_name").alias("name"),
        F.col("fishery_title").alias("title"),
    )
    return stocks.unionByName(fisheries).distinct()


SPECIES_DIMENSIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'stock' AS kind, stock_id AS id, stock_name AS name, CAST(NULL AS VARCHAR) AS title
  FROM stocks WHERE upper(species) = 'COHO'
  UNION ALL
  SELECT 'fishery', fishery_id, fishery_name, fishery_title
  FROM fisheries WHERE upper(species) = 'COHO')
"""


def owner_assignments(t: ModelTables, owner: str | None = None) -> DataFrame:
    """Owner of each species fishery and stock (trimmed, upper-cased; NULL when blank)."""
    f = t.species_fisheries.select(
        F.lit("fishery").alias("kind"), F.col("fishery_id").alias("id"), owner_key("owner").alias("owner")
    )
    s = t.species_stocks.select(
        F.lit("stock").alias("kind"), F.col("stock_id").alias("id"), owner_key("owner").alias("owner")
    )
    out = f.unionByName(s).distinct()
    if owner is not None:
        out = out.filter(F.col("owner") == F.upper(F.lit(owner.strip())))
    return out


OWNER_ASSIGNMENTS_SQL = r"""
SELECT DISTINCT * FROM (
  SELECT 'fishery' AS kind, fishery_id AS id,
         NULLIF(upper(regexp_replace(owner, '^\s+|\s+$', '', 'g')), '') AS owner
  FROM fisheries WHERE upper(species) = 'COHO'
  UNION ALL
  SELECT 'stock', stock_id, NULLIF(upper(regexp_replace(owner, '^\s+|\s+$', '', 'g')), '')
  FROM stocks WHERE upper(species) = 'COHO')
"""


def reporting_crosswalk(t: ModelTables) -> DataFrame:
    """Fishery -> group rows (mapped fisheries) and stock <-> unit rows (full outer)."""
    f = t.species_fisheries.filter(F.col("group_id").isNotNull()).select(
        F.lit("fishery").alias("kind"),
        F.col("fishery_id").alias("entity_id"),
        F.col("fishery_name").alias("entity_name"),
        F.col("group_id").alias("target_id"),
        F.col("group_name").alias("target_name"),
        F.col("region"),
    )
    stocks = t.species_stocks.select("stock_id", "stock_name", F.col("unit_id").alias("s_unit"))
    units = t.units.select(F.col("unit_id").alias("u_unit"), "unit_name")
    s = stocks.join(units, stocks.s_unit == units.u_unit, "full").select(
        F.lit("stock").alias("kind"),
        F.col("stock_id").alias("entity_id"),
        F.col("stock_name").alias("entity_name"),
        F.coalesce("s_unit", "u_unit").alias("target_id"),
        F.col("unit_name").alias("target_name"),
        F.lit(None).cast("string").alias("region"),
    )
    return f.unionByName(s).distinct()


REPORTING_CROSSWALK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'fishery' AS kind, fishery_id AS entity_id, fishery_name AS entity_name,
         group_id AS target_id, group_name AS target_name, region
  FROM fisheries WHERE upper(species) = 'COHO' AND group_id IS NOT NULL
  UNION ALL
  SELECT 'stock', s.stock_id, s.stock_name, COALESCE(s.unit_id, u.unit_id), u.unit_name,
         CAST(NULL AS VARCHAR)
  FROM (SELECT * FROM stocks WHERE upper(species) = 'COHO') s
  FULL OUTER JOIN report_units u ON s.unit_id = u.unit_id)
"""


def lookup_key_check(t: ModelTables) -> DataFrame:
    """Keys that occur on more than one species lookup row (the lookups must be keyed)."""

    def dupes(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*df.columns)).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "rows", "distinct_rows")
        )

    return dupes(t.species_stocks, "stocks", "stock_id").unionByName(
        dupes(t.species_fisheries, "fisheries", "fishery_id")
    )


LOOKUP_KEY_CHECK_SQL = """
WITH s AS (SELECT * FROM stocks WHERE upper(species) = 'COHO'),
f AS (SELECT * FROM fisheries WHERE upper(species) = 'COHO')
SELECT 'stocks' AS table_name, stock_id AS key_value, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM s s2 WHERE s2.stock_id = s.stock_id)) AS distinct_rows
FROM s GROUP BY stock_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'fisheries', fishery_id, COUNT(*),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM f f2 WHERE f2.fishery_id = f.fishery_id))
FROM f GROUP BY fishery_id HAVING COUNT(*) > 1
"""


def value_domain_check(t: ModelTables) -> DataFrame:
    """Stored flag values outside their legal sets, with how many rows hold each."""

    def outside(df: DataFrame, col: str, legal: tuple[int, ...], null_ok: bool) -> DataFrame:
        c = F.col(col)
        bad = ~c.isin(*legal) if null_ok else (c.isNull() | ~c.isin(*legal))
        return (
            df.filter(bad)
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(col).alias("column_name"), "value", "rows")
        )

    return (
        outside(t.fishery_scalers, "fishery_flag", FISHERY_FLAGS, False)
        .unionByName(outside(t.non_retention, "cnr_flag", CNR_FLAGS, False))
        .unionByName(outside(t.stock_inputs, "target_flag", TARGET_FLAGS, True))
    )


VALUE_DOMAIN_CHECK_SQL = """
SELECT 'fishery_flag' AS column_name, fishery_flag AS value, COUNT(*) AS rows FROM fishery_scalers
WHERE fishery_flag IS NULL OR fishery_flag NOT IN (1, 2, 7, 8, 17, 18, 27, 28) GROUP BY fishery_flag
UNION ALL
SELECT 'cnr_flag', cnr_flag, COUNT(*) FROM non_retention
WHERE cnr_flag IS NULL OR cnr_flag NOT IN (1, 2, 3, 4) GROUP BY cnr_flag
UNION ALL
SELECT 'target_flag', target_flag, COUNT(*) FROM stock_inputs
WHERE target_flag NOT IN (0, 1, 2, 9) GROUP BY target_flag
"""


# ---- legal keys -------------------------------------------------------------------------
def legal_fishery_steps(t: ModelTables) -> DataFrame:
    """(run_id, fishery_id, time_step) legal for each species run, before names are joined.

    Many runs share one base period, so the runs are the streamed side and the base
    period's legal keys (a projection of the fixed base-rate table) are broadcast: each
    run partition expands its own runs, and no task receives every run of a period.
    """
    base = t.base_rates.select("base_period_id", "fishery_id", "time_step").distinct()
    runs = _species_run_periods(t)
    return runs.join(base, "base_period_id").select("run_id", "fishery_id", "time_step")


def _species_run_periods(t: ModelTables) -> DataFrame:
    return t.runs.filter(is_species("species", t.species)).select("run_id", "base_period_id")


def legal_fisheries(t: ModelTables) -> DataFrame:
    titles = t.species_fisheries.select("fishery_id", "fishery_title").distinct()
    return (
        legal_fishery_steps(t)
        .join(titles, "fishery_id")
        .select("run_id", "fishery_id", "fishery_title", "time_step")
        .distinct()
    )


LEGAL_FISHERIES_SQL = """
SELECT DISTINCT r.run_id, f.fishery_id, f.fishery_title, b.time_step
FROM runs r JOIN base_rates b ON b.base_period_id = r.base_period_id
JOIN fisheries f ON f.fishery_id = b.fishery_id AND upper(f.species) = 'COHO'
WHERE upper(r.species) = 'COHO'
"""


def legal_stock_ids(t: ModelTables) -> DataFrame:
    """(run_id, stock_id) legal for each species run; runs streamed, base keys broadcast."""
    base = t.base_rates.select("base_period_id", "stock_id").distinct()
    return _species_run_periods(t).join(base, "base_period_id").select("run_id", "stock_id")


def legal_stocks(t: ModelTables) -> DataFrame:
    names = t.species_stocks.select("stock_id", "stock_name").distinct()
    return legal_stock_ids(t).join(names, "stock_id").select("run_id", "stock_id", "stock_name").distinct()


LEGAL_STOCKS_SQL = """
SELECT DISTINCT r.run_id, s.stock_id, s.stock_name
FROM runs r JOIN base_rates b ON b.base_period_id = r.base_period_id
JOIN stocks s ON s.stock_id = b.stock_id AND upper(s.species) = 'COHO'
WHERE upper(r.species) = 'COHO'
"""


# ---- stored run inputs ------------------------------------------------------------------
FISHERY_PARAMETER_COLUMNS = [
    "fishery_flag",
    "nonselective_catch",
    "msf_catch",
    "cnr_mortalities",
    "mark_release_rate",
    "mark_misid_rate",
    "unmark_misid_rate",
    "mark_incidental_rate",
    "comment_cnr",
    "comment_catch",
]


def fishery_parameters(t: ModelTables) -> DataFrame:
    """Stored parameters of species runs and fisheries, with the optional non-retention input."""
    runs = t.species_runs.select("run_id", "run_name")
    nr = t.non_retention.select(
        "run_id", "fishery_id", "time_step",
        F.col("cnr_input_1").alias("cnr_mortalities"), F.col("comment").alias("comment_cnr"),
    )
    return (
        t.fishery_scalers.join(runs, "run_id")
        .join(t.fishery_names.select("fishery_id", "fishery_name"), "fishery_id")
        .join(nr, ["run_id", "fishery_id", "time_step"], "left")
        .select(
            "run_id",
            "run_name",
            "fishery_id",
            "fishery_name",
            "time_step",
            "fishery_flag",
            F.col("quota").alias("nonselective_catch"),
            F.col("msf_quota").alias("msf_catch"),
            "cnr_mortalities",
            "mark_release_rate",
            "mark_misid_rate",
            "unmark_misid_rate",
            "mark_incidental_rate",
            "comment_cnr",
            F.col("comment").alias("comment_catch"),
        )
    )


FISHERY_PARAMETER_VIEW_SQL = """
WITH fn AS (SELECT fishery_id, MIN(fishery_name) AS fishery_name FROM fisheries
            WHERE upper(species) = 'COHO' GROUP BY fishery_id)
SELECT s.run_id, r.run_name, s.fishery_id, fn.fishery_name, s.time_step, s.fishery_flag,
       s.quota AS nonselective_catch, s.msf_quota AS msf_catch, n.cnr_input_1 AS cnr_mortalities,
       s.mark_release_rate, s.mark_misid_rate, s.unmark_misid_rate, s.mark_incidental_rate,
       n.comment AS comment_cnr, s.comment AS comment_catch
FROM fishery_scalers s
JOIN runs r ON r.run_id = s.run_id AND upper(r.species) = 'COHO'
JOIN fn ON fn.fishery_id = s.fishery_id
LEFT JOIN non_retention n ON n.run_id = s.run_id AND n.fishery_id = s.fishery_id AND n.time_step = s.time_step
"""


def run_stock_inputs(t: ModelTables) -> DataFrame:
    has_target = F.col("target_flag").isNotNull()
    return t.stock_inputs.join(t.runs.select("run_id", "run_name"), "run_id").select(
        "run_id",
        "run_name",
        "stock_id",
        "recruit_scalar",
        has_target.alias("has_target"),
        "target_flag",
        F.when(has_target, F.col("target_age_3")).alias("target_age_3"),
        F.when(has_target, F.col("comment")).alias("comment"),
    )


RUN_STOCK_INPUTS_SQL = """
SELECT i.run_id, r.run_name, i.stock_id, i.recruit_scalar, i.target_flag IS NOT NULL AS has_target,
       i.target_flag, CASE WHEN i.target_flag IS NOT NULL THEN i.target_age_3 END AS target_age_3,
       CASE WHEN i.target_flag IS NOT NULL THEN i.comment END AS comment
FROM stock_inputs i JOIN runs r ON r.run_id = i.run_id
"""


def stored_msf_audit(t: ModelTables) -> DataFrame:
    """Stored mark-selective flags (7, 8) with neither an MSF scale factor nor an MSF quota."""
    runs = t.runs.filter(F.col("species") == COHO).select("run_id", "run_name")
    zero = F.lit(0.0)
    s = t.fishery_scalers.filter(
        F.col("fishery_flag").isin(7, 8)
        & (F.coalesce("msf_scale_factor", zero) == 0)
        & (F.coalesce("msf_quota", zero) == 0)
    )
    return (
        s.join(runs, "run_id")
        .join(t.fishery_names.select("fishery_id", "fishery_name"), "fishery_id")
        .select("run_id", "run_name", "fishery_id", "fishery_name", "time_step")
        .distinct()
    )


STORED_MSF_AUDIT_SQL = """
WITH fn AS (SELECT fishery_id, MIN(fishery_name) AS fishery_name FROM fisheries
            WHERE upper(species) = 'COHO' GROUP BY fishery_id)
SELECT DISTINCT s.run_id, r.run_name, s.fishery_id, fn.fishery_name, s.time_step
FROM fishery_scalers s JOIN runs r ON r.run_id = s.run_id AND r.species = 'COHO'
JOIN fn ON fn.fishery_id = s.fishery_id
WHERE s.fishery_flag IN (7, 8) AND COALESCE(s.msf_scale_factor, 0) = 0 AND COALESCE(s.msf_quota, 0) = 0
"""
