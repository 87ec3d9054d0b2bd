"""Compile runs into reporting-unit summaries, with side-workbook overrides applied.

For every selected run at once: annual mortality per (run, fishery, stock) and escapement
per (run, stock) are summed from the facts, usable overrides replace model values, and the
result is rolled up to (run, group, unit) detail and a per-(run, unit) summary. Runs whose
override cells are invalid or contradictory are rejected as a whole and reported.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.operators import accounting, overrides
from tallyfin.sources import sinks
from tallyfin.sources.tables import ModelTables
from tallyfin.session import cut_lineage

RUN_INFO_COLUMNS = ["run_id", "run_name", "run_title", "run_year", "run_time", "run_type", "base_period_id"]


@dataclass
class CompiledRuns:
    """Outputs of one compile: unit summary, group detail, run info and rejected runs."""

    summary: DataFrame
    groups: DataFrame
    run_info: DataFrame
    rejected: DataFrame


def compile_runs(
    t: ModelTables,
    runs: DataFrame | None = None,
    apply_overrides: bool = True,
    steps: DataFrame | None = None,
) -> CompiledRuns:
    """Compile ``runs`` (default: every run of the species) in one plan.

    ``steps``, the runs' step mortality, spares another scan of the mortality rows.
    """
    runs = t.species_runs if runs is None else runs
    runs = runs.select(*RUN_INFO_COLUMNS)
    run_ids = runs.select("run_id")

    zero = F.coalesce("mortality", F.lit(0.0))
    annual = accounting.annual_sums(t, run_ids) if steps is None else accounting.annual_mortality_of(steps)
    annual = annual.withColumn("mortality", zero)
    esc = accounting.escapement_sums(t, run_ids).withColumn("escapement", F.coalesce("escapement", F.lit(0.0)))

    if apply_overrides:
        cells = overrides.resolve_overrides(t.override_values.join(run_ids, "run_id", "left_semi"))
        status = overrides.run_override_status(cells)
        rejected = status.filter(~F.col("usable")).select("run_id", "invalid_keys", "conflicting_keys")
        usable = overrides.usable_overrides(cells)
        annual = overrides.overlay_mortality(annual, usable).drop("overridden")
        esc = overrides.overlay_escapement(esc, usable).drop("overridden")
        keep = runs.join(rejected.select("run_id"), "run_id", "left_anti")
        annual = annual.join(keep.select("run_id"), "run_id", "left_semi")
        esc = esc.join(keep.select("run_id"), "run_id", "left_semi")
    else:
        rejected = t.spark.createDataFrame([], "run_id bigint, invalid_keys bigint, conflicting_keys bigint")
        keep = runs

    # The (run, group, unit) roll-up and the unit summary are small and feed many report
    # frames: each is saved once in the shared checkpoint folder, so the fact tables are
    # aggregated exactly once and downstream plans start from the saved copies.
    group_mort = cut_lineage(accounting.roll_up_mortality(annual, t.fishery_groups, t.stock_units))
    unit_esc = accounting.roll_up_escapement(esc, t.stock_units)
    summary = cut_lineage(
        accounting.summarise_units(group_mort, unit_esc, t.units, keep.select("run_id", "run_year"))
    )
    groups = accounting.group_rates(group_mort, summary)
    return CompiledRuns(summary=summary, groups=groups, run_info=keep, rejected=cut_lineage(rejected))


SUMMARY_OUTPUT = ["run_id", "run_year", "unit_id", "unit_name", "cap_method", "mortality", "escapement", "cohort", "er"]


def write_compile(c: CompiledRuns, folder: str) -> dict[str, str]:
    """Write findings, group detail, run info and the unit summary (partitioned by run)."""
    paths = {
        "rejected_runs": sinks.write_parquet(c.rejected, f"{folder}/rejected_runs"),
        "group_mortality": sinks.write_parquet(c.groups, f"{folder}/group_mortality"),
        "run_info": sinks.write_parquet(c.run_info, f"{folder}/run_info"),
        "unit_summary": sinks.write_parquet(c.summary, f"{folder}/unit_summary", partition_by=["run_id"]),
    }
    return paths


def compile_run_summaries(t: ModelTables, out_folder: str) -> DataFrame:
    """Compile every species run with overrides, write all outputs, return the unit summary."""
    c = compile_runs(t)
    paths = write_compile(c, out_folder)
    return sinks.read_back(t.spark, paths["unit_summary"], c.summary).select(*SUMMARY_OUTPUT)
