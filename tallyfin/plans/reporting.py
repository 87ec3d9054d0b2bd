"""Compliance reporting plans: per-run policy frames, the annual report and forecast tables.

One plan compiles every needed run together; forecast/outcome pairing, the unit merge
and the cap policy are joins and windows keyed by run, so adding years adds rows, not jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.operators import merge, policy, reports
from tallyfin.plans.compile import CompiledRuns, compile_runs
from tallyfin.sources import sinks
from tallyfin.sources.tables import ModelTables
from tallyfin.session import cut_lineage


@dataclass
class PolicyFrames:
    status: DataFrame
    caps: DataFrame
    labels: DataFrame
    country_er: DataFrame
    transfer: DataFrame

    def per_run(self) -> DataFrame:
        """(run, unit) rows of methods with caps: status, method and the transfer columns."""
        return (
            self.status.filter(F.col("cap_method").isin(*policy.CAP_METHODS))
            .select("run_id", "unit_id", "status", "cap_method")
            .join(self.transfer, ["run_id", "unit_id"], "left")
        )


def policy_frames(summary: DataFrame, groups: DataFrame, group_info: DataFrame) -> PolicyFrames:
    """Status, caps, labels, country ERs and transfers for every (run, unit) of ``summary``."""
    status = policy.unit_status_cap(summary)
    caps = policy.country_caps(status)
    labels = policy.cap_labels(status)
    ers = policy.country_er(groups, group_info, summary)
    transfer = policy.country_cap_transfer(caps, ers)
    return PolicyFrames(status, caps, labels, ers, transfer)


def merged_compile(c: CompiledRuns, members=merge.DEFAULT_MEMBERS, from_year=merge.DEFAULT_FROM_YEAR) -> CompiledRuns:
    """The compile with member units merged in runs from ``from_year`` on."""
    summary = merge.merge_unit_summary(c.summary, members, from_year, keep_params=True)
    groups = merge.merged_group_detail(c.groups, c.summary, members, from_year)
    return CompiledRuns(summary=summary, groups=groups, run_info=c.run_info, rejected=c.rejected)


@dataclass
class PairedReport:
    pairs: DataFrame
    valid_pairs: DataFrame
    skipped_years: DataFrame
    compiled: CompiledRuns
    merged: CompiledRuns
    policy: PolicyFrames
    side: DataFrame


def paired_report(t: ModelTables, merge_units: bool = True) -> PairedReport:
    """Compile the runs of every forecast/outcome pair and put their status side by side.

    Years where either run is rejected (bad override cells) are left out and reported.
    """
    pairs = reports.report_run_pairs(t.species_runs)
    pair_runs = pairs.select(F.col("pre_run_id").alias("run_id")).unionByName(
        pairs.select(F.col("post_run_id").alias("run_id"))
    )
    runs = t.species_runs.join(pair_runs, "run_id", "left_semi")
    c = compile_runs(t, runs)
    bad = c.rejected.select("run_id")
    skipped = (
        pairs.join(bad.withColumnRenamed("run_id", "pre_run_id"), "pre_run_id", "left_semi")
        .unionByName(pairs.join(bad.withColumnRenamed("run_id", "post_run_id"), "post_run_id", "left_semi"))
        .distinct()
    )
    valid = pairs.join(skipped.select("run_year"), "run_year", "left_anti")
    m = merged_compile(c) if merge_units else c
    p = policy_frames(m.summary, m.groups, t.group_info)
    side = cut_lineage(reports.status_side_by_side(p.status, valid))
    return PairedReport(pairs, valid, skipped, c, m, p, side)


def annual_report(t: ModelTables, out_folder: str) -> DataFrame:
    """Build and write the yearly compliance report for every pair; return table 1.

    Written (each under a stamped, write-once folder): table 1 and table 2 per year, the
    ER matrix, unit summaries and group detail of each outcome run (every original unit once,
    and the merged unit), and the years skipped for bad overrides.
    """
    r = paired_report(t)
    table1 = reports.forecast_outcome_status(r.side)
    table2 = reports.forecast_outcome_country(cut_lineage(r.policy.per_run()), r.valid_pairs)
    outcome = r.valid_pairs.select(F.col("post_run_id").alias("run_id"), "run_year")
    matrix = reports.er_matrix(
        r.merged.groups.join(outcome.select("run_id"), "run_id", "left_semi"),
        r.merged.summary.join(outcome.select("run_id"), "run_id", "left_semi"),
        t.group_info,
    ).join(outcome, "run_id")
    compiled = r.compiled.summary.join(outcome.select("run_id"), "run_id", "left_semi")
    with_merged = merge.units_with_merged(compiled)
    combined = merge.merged_rows(compiled).select("run_id", "unit_id")
    detail = (
        r.merged.groups.join(combined, ["run_id", "unit_id"], "left_semi").withColumn("is_merged", F.lit(True))
        .unionByName(r.compiled.groups.withColumn("is_merged", F.lit(False)))
        .join(outcome.select("run_id"), "run_id", "left_semi")
    )
    sinks.write_parquet(r.skipped_years, f"{out_folder}/skipped_years")
    sinks.write_parquet(table2, f"{out_folder}/table2", partition_by=["run_year"])
    sinks.write_parquet(matrix, f"{out_folder}/table3", partition_by=["run_year"])
    sinks.write_parquet(with_merged, f"{out_folder}/unit_summaries")
    sinks.write_parquet(detail, f"{out_folder}/group_mortality")
    path = sinks.write_parquet(table1, f"{out_folder}/table1", partition_by=["run_year"])
    return sinks.read_back(t.spark, path, table1)


def forecast_compliance(t: ModelTables) -> tuple[DataFrame, CompiledRuns]:
    """Forecast-only compliance table per run and unit (methods with caps) and its compile."""
    runs = t.species_runs.filter(F.col("run_type") == "forecast")
    m = merged_compile(compile_runs(t, runs))
    p = policy_frames(m.summary, m.groups, t.group_info)
    table = (
        p.status.filter(F.col("cap_method").isin(*policy.CAP_METHODS))
        .join(p.transfer, ["run_id", "unit_id"], "left")
        .select(
            "run_id",
            "unit_id",
            "cap_method",
            "status",
            F.col("cap").alias("total_cap"),
            "canada_base_cap",
            "canada_cap",
            "canada_er",
            "canada_unused",
            "us_base_cap",
            "us_cap",
            "us_er",
            "us_unused",
            "escapement",
            "cohort",
        )
    )
    return table, m


def forecast_compliance_table(t: ModelTables, out_folder: str) -> DataFrame:
    """Write the forecast compliance table and each forecast run's ER matrix; return the table."""
    table, m = forecast_compliance(t)
    matrix = reports.er_matrix(m.groups, m.summary, t.group_info)
    sinks.write_parquet(matrix, f"{out_folder}/er_matrix", partition_by=["run_id"])
    path = sinks.write_parquet(table, f"{out_folder}/compliance", partition_by=["run_id"])
    return sinks.read_back(t.spark, path, table)
