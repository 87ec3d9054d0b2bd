"""Catches compared with what the model stores for the same fishery and time step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import msf_flag, ns_flag
from tallyfin.sources.tables import ModelTables

# A submitted catch is an outlier beyond this multiple of the usual catch, or below that fraction of it.
OUTLIER_FACTOR = 10.0
STEP = ["run_id", "fishery_id", "time_step"]


def _measures(nonselective: dict[str, Column | str], msf: dict[str, Column | str]) -> Column:
    """One struct per measure with the given fields, to be exploded."""
    def one(name: str, fields: dict[str, Column | str]) -> Column:
        columns = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
        return F.struct(F.lit(name).alias("measure"), *columns)

    return F.explode(F.array(one("nonselective", nonselective), one("msf", msf))).alias("_m")


def species_scalers(t: ModelTables) -> DataFrame:
    """Stored fishery parameters of the species' runs."""
    return t.fishery_scalers.join(t.species_runs.select("run_id"), "run_id", "left_semi")


def quota_landings(t: ModelTables) -> DataFrame:
    """Stored quotas beside the catch that the run landed; they differ where inputs changed since the run.

    Only flags that set a quota count: 2 for the non-selective part, 8 for the mark-selective one.
    Landings are summed per fishery and step before they meet the quotas, so a large fishery is
    combined where its rows are read.
    """
    landed = t.mortality.filter("time_step IS NOT NULL").groupBy(*STEP).agg(
        F.sum("landed").alias("landed"), F.sum("msf_landed").alias("msf_landed")
    )
    quotas = species_scalers(t).join(t.species_fisheries.select("fishery_id"), "fishery_id", "left_semi")
    flag = F.col("fishery_flag")
    rows = quotas.join(landed, STEP, "left").select(*STEP, _measures(
        {"used": ns_flag(flag) == 2, "quota": "quota", "landed": "landed"},
        {"used": msf_flag(flag) == 8, "quota": "msf_quota", "landed": "msf_landed"},
    )).select(*STEP, "_m.*")
    total = F.coalesce("landed", F.lit(0.0))
    return rows.filter("used").select(*STEP, "measure", "quota", total.alias("landed"), (total - F.col("quota")).alias("difference"))


QUOTA_LANDINGS_SQL = """
WITH quotas AS (
    SELECT * FROM fishery_scalers
    WHERE run_id IN (SELECT run_id FROM runs WHERE upper(species) = 'COHO')
      AND fishery_id IN (SELECT fishery_id FROM fisheries WHERE upper(species) = 'COHO')
), used AS (
    SELECT run_id, fishery_id, time_step, 'nonselective' AS measure, quota FROM quotas WHERE fishery_flag IN (2, 27, 28)
    UNION ALL
    SELECT run_id, fishery_id, time_step, 'msf', msf_quota FROM quotas WHERE fishery_flag IN (8, 18, 28)
)
SELECT run_id, fishery_id, time_step, measure, quota, landed, landed - quota AS difference
FROM (
    SELECT u.*, coalesce((
        SELECT sum(CASE WHEN u.measure = 'msf' THEN m.msf_landed ELSE m.landed END) FROM mortality m
        WHERE m.run_id = u.run_id AND m.fishery_id = u.fishery_id AND m.time_step = u.time_step
    ), 0) AS landed
    FROM used u
)
"""


def catch_outliers(lines: DataFrame, scalers: DataFrame) -> DataFrame:
    """Submitted catches far from the median of what other runs store for the fishery and step.

    ``lines``: cleaned fishery lines with their file's run_id; ``scalers``: stored parameters, one
    row per run, fishery and step. The median must leave out the file's own run. So stored values
    are ranked once, only the few around the middle are kept, and a line picks two of them by the
    rank of its own run's value, instead of meeting the values of all runs.
    """
    key = ["fishery_id", "time_step", "measure"]
    stored = scalers.select(*STEP, _measures({"value": "quota"}, {"value": "msf_quota"})).select(*STEP, "_m.*").filter("value > 0")
    by_key = Window.partitionBy(*key)
    ranked = stored.withColumns({
        "rank": F.row_number().over(by_key.orderBy("value", "run_id")), "stored": F.count("*").over(by_key),
    })
    near_middle = F.abs(2 * F.col("rank") - F.col("stored") - 1) <= 3
    middles = ranked.filter(near_middle).groupBy(*key, "stored").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("middle")
    )
    sent = lines.select("file_name", "line_no", *STEP, _measures(
        {"submitted": "nonselective_catch"}, {"submitted": "msf_catch"}
    )).select("file_name", "line_no", *STEP, "_m.*").filter("submitted > 0")
    own = ranked.select("run_id", *key, F.col("rank").alias("own_rank"))
    others = F.col("stored") - F.when(F.col("own_rank").isNull(), 0).otherwise(1)

    def other_value(place: Column) -> Column:
        """The value at ``place`` among those of other runs."""
        return F.try_element_at("middle", (place + F.when(place >= F.col("own_rank"), 1).otherwise(0)).cast("int"))

    usual = (other_value(F.floor((others + 1) / 2)) + other_value(F.floor(others / 2) + 1)) / 2
    found = sent.join(middles, key).join(own, ["run_id", *key], "left").withColumns({"stored_runs": others, "usual": usual})
    far = (F.col("submitted") > OUTLIER_FACTOR * F.col("usual")) | (F.col("submitted") < F.col("usual") / OUTLIER_FACTOR)
    return found.filter((F.col("stored_runs") > 0) & far).select(
        "file_name", "line_no", "measure", *STEP, "submitted", "usual", "stored_runs"
    )
