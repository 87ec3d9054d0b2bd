"""Named queries: one ``(spark, data_dir) -> DataFrame`` entry point per report or check.

``data_dir`` is the folder holding the model tables as ``<name>.parquet``. Each function
opens the tables, runs one operator or plan over all runs and files in them, and returns
the result lazily (plans that must write outputs do so before returning what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfin.operators import (
    accounting, checks, lookups, merge, overrides, policy, reports, returns, stored_catch,
    templates, text_losses, updates,
)
from tallyfin.plans import compile as compile_plan
from tallyfin.plans import exports as export_plan
from tallyfin.plans import import_requests, imports, reporting, requests
from tallyfin.plans import templates as template_plan
from tallyfin.sources import lookup_files, sheets, sinks, workbooks
from tallyfin.session import cut_lineage, output_dir
from tallyfin.streaming import ingest as stream_jobs
from tallyfin.sources.tables import load


# ---- accounting -------------------------------------------------------------------------
def mortality_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mortality per run, fishery, time step and stock."""
    return accounting.mortality_by_step(load(spark, data_dir))


def annual_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mortality per run, fishery and stock over all steps."""
    return accounting.annual_mortality(load(spark, data_dir))


def total_escapement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total escapement per run and stock."""
    return accounting.total_escapement(load(spark, data_dir))


def group_unit_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality rolled up to (run, reporting group, reporting unit), sparse."""
    return accounting.group_unit_mortality(load(spark, data_dir))


def unit_escapement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escapement rolled up to (run, reporting unit)."""
    return accounting.unit_escapement(load(spark, data_dir))


def unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and unit: mortality, escapement, cohort, ER and cap parameters."""
    return accounting.unit_summary(load(spark, data_dir))


def detail_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER of each fishery and step on each stock."""
    return accounting.detail_er(load(spark, data_dir))


def group_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER of each reporting group on each unit."""
    return accounting.group_er(load(spark, data_dir))


# ---- lookups and catalog ---------------------------------------------------------------
def reporting_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishery -> group and stock <-> unit mappings, with unmapped and dangling entries."""
    return lookups.reporting_crosswalk(load(spark, data_dir))


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model runs of the species."""
    return lookups.run_catalog(load(spark, data_dir))


def species_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and fishery ids with names of the species."""
    return lookups.species_dimensions(load(spark, data_dir))


def owner_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner of each species fishery and stock."""
    return lookups.owner_assignments(load(spark, data_dir))


def run_stock_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recruit scalars and escapement targets of each run's stocks."""
    return lookups.run_stock_inputs(load(spark, data_dir))


def lookup_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate keys in the stock and fishery lookups."""
    return lookups.lookup_key_check(load(spark, data_dir))


def value_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flag values outside their legal sets."""
    return lookups.value_domain_check(load(spark, data_dir))


def legal_fisheries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishery steps legal for each run."""
    return lookups.legal_fisheries(load(spark, data_dir))


def legal_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks legal for each run."""
    return lookups.legal_stocks(load(spark, data_dir))


def fishery_parameter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fishery parameters with the optional non-retention input."""
    return lookups.fishery_parameters(load(spark, data_dir))


def stored_msf_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored mark-selective flags without an MSF scale factor or quota."""
    return lookups.stored_msf_audit(load(spark, data_dir))


# ---- overrides, compile and merge -------------------------------------------------------
def resolve_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override cells as numbers, with their validity."""
    return overrides.resolve_overrides(load(spark, data_dir).override_values)


def overlay_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual mortality and stock escapement with usable overrides applied."""
    t = load(spark, data_dir)
    usable = overrides.usable_overrides(overrides.resolve_overrides(t.override_values))
    annual = accounting.annual_sums(t)
    esc = accounting.escapement_sums(t)
    return overrides.overlay_overrides(annual, esc, usable)


def compile_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compile every species run with overrides into unit summaries (written, then returned)."""
    t = load(spark, data_dir)
    return compile_plan.compile_run_summaries(t, sinks.version_folder(spark, "compile_run_summaries"))


def _plain(t):
    """Unit summary and group ERs of every cataloged run, without overrides, saved once."""
    gum = cut_lineage(accounting.group_unit_mortality(t))
    summary = cut_lineage(accounting.summarise_units(gum, accounting.unit_escapement(t), t.units, t.run_years))
    return summary, accounting.group_rates(gum, summary)


def merged_unit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit summary with the member units merged into one unit from the merge year on."""
    summary, _ = _plain(load(spark, data_dir))
    return merge.merge_unit_summary(summary).select(*merge.SUMMARY_COLUMNS)


def merged_group_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group x unit mortality and ER with member units merged."""
    summary, groups = _plain(load(spark, data_dir))
    return merge.merged_group_detail(groups, summary)


def units_with_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original unit summaries stacked with the merged rows."""
    summary, _ = _plain(load(spark, data_dir))
    return merge.units_with_merged(summary)


# ---- policy -----------------------------------------------------------------------------
def _policy(spark: SparkSession, data_dir: str):
    t = load(spark, data_dir)
    summary, groups = _plain(t)
    return reporting.policy_frames(summary, groups, t.group_info)


def unit_status_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abundance status and total ER cap of each run and unit."""
    return _policy(spark, data_dir).status


def country_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's cap split between Canada and the US."""
    return _policy(spark, data_dir).caps


def cap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal/composite labels of low and moderate statuses."""
    return _policy(spark, data_dir).labels


def country_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER on each unit by Canadian and US fisheries."""
    return _policy(spark, data_dir).country_er


def country_cap_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unused cap shares and their transfer to the receiving country."""
    return _policy(spark, data_dir).transfer


def country_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country of base cap, donor unused, cap, ER and unused."""
    p = _policy(spark, data_dir)
    return policy.country_views(p.transfer, p.status, p.labels)


# ---- reports ----------------------------------------------------------------------------
def report_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's forecast run paired with its outcome run."""
    return reports.report_run_pairs(load(spark, data_dir).species_runs)


def forecast_outcome_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table 1: forecast and outcome status side by side."""
    r = reporting.paired_report(load(spark, data_dir))
    return reports.forecast_outcome_status(r.side)


def forecast_outcome_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table 2: caps, ERs and unused shares per country, forecast and outcome."""
    r = reporting.paired_report(load(spark, data_dir))
    return reports.forecast_outcome_country(r.policy.per_run(), r.pairs)


def cap_exceedance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose outcome ER exceeded a country's cap after transfer."""
    r = reporting.paired_report(load(spark, data_dir))
    return reports.cap_exceedance_history(reports.forecast_outcome_country(r.policy.per_run(), r.pairs))


def unit_er_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome cohort, ER, status and cap of each unit across paired years."""
    t = load(spark, data_dir)
    r = reporting.paired_report(t, merge_units=False)
    return reports.unit_er_history(r.policy.status, r.pairs)


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast versus outcome ER error, cohort ratio and status agreement."""
    r = reporting.paired_report(load(spark, data_dir))
    return reports.forecast_bias(r.side)


def annual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly compliance report for every run pair (all tables written; table 1 returned)."""
    t = load(spark, data_dir)
    return reporting.annual_report(t, sinks.version_folder(spark, "annual_report"))


def forecast_compliance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast-only compliance table per run and unit (written and returned)."""
    t = load(spark, data_dir)
    return reporting.forecast_compliance_table(t, sinks.version_folder(spark, "forecast_compliance_table"))


def forecast_er_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast detail ER with overrides on every step, plus side tables (written)."""
    t = load(spark, data_dir)
    return export_plan.forecast_er_export(t, sinks.version_folder(spark, "forecast_er_export"))


def multi_run_detail_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail ER of every species run without overrides (written per run)."""
    t = load(spark, data_dir)
    return export_plan.multi_run_detail_er(t, sinks.version_folder(spark, "multi_run_detail_er"))


def multi_run_er_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER matrix of every species run without overrides, long form (written per run)."""
    t = load(spark, data_dir)
    return export_plan.multi_run_er_matrix(t, sinks.version_folder(spark, "multi_run_er_matrix"))


def er_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER matrix with overrides and merged units, per run (written per run)."""
    t = load(spark, data_dir)
    m = reporting.merged_compile(compile_plan.compile_runs(t))
    matrix = cut_lineage(reports.er_matrix(m.groups, m.summary, t.group_info))
    folder = sinks.version_folder(spark, "er_matrix")
    sinks.write_csv(reports.er_matrix_display(matrix, t.units), f"{folder}/wide", ["run_id"])
    path = sinks.write_parquet(matrix, f"{folder}/long", partition_by=["run_id"])
    return sinks.read_back(spark, path, matrix)


def group_unit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense group x unit mortality grid per run."""
    _, groups = _plain(load(spark, data_dir))
    return reports.group_unit_matrix(groups)


def region_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality and ER subtotals per region, run and unit."""
    t = load(spark, data_dir)
    _, groups = _plain(t)
    return reports.region_subtotals(groups, t.group_info)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grand total of group mortality and ER per run and unit."""
    _, groups = _plain(load(spark, data_dir))
    return reports.run_totals(groups)


def region_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit summaries with mortality and ER split into BC, SUSA and SEAK."""
    t = load(spark, data_dir)
    summary, groups = _plain(t)
    return reports.region_breakdown(groups, t.group_info, summary)


def top_groups_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five groups with the highest mortality on each run and unit."""
    _, groups = _plain(load(spark, data_dir))
    return reports.top_groups_per_unit(groups)


def report_display_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit summary numbers rendered for display."""
    summary, _ = _plain(load(spark, data_dir))
    return reports.report_display_values(summary)


def title_case_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-cased group and unit labels."""
    t = load(spark, data_dir)
    return reports.title_case_labels(t.species_fisheries, t.table("report_units"))


def detail_er_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th/50th/90th percentiles of detail ER per stock."""
    return reports.detail_er_quantiles(accounting.detail_er(load(spark, data_dir)))


def stock_country_er(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER of each stock by Canadian, US and other fisheries."""
    t = load(spark, data_dir)
    return reports.stock_country_er(accounting.detail_er(t), t.fishery_regions)


def mortality_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, raw mortality rows that reports drop or double."""
    t = load(spark, data_dir)
    return reports.mortality_quality_profile(
        t.mortality,
        t.table("runs"),
        t.species_stocks.select("stock_id"),
        t.species_fisheries.select("fishery_id"),
        t.fishery_groups,
        t.stock_units,
    )


# ---- submissions: parsing and checks ----------------------------------------------------
def _batch(spark: SparkSession, data_dir: str) -> imports.SubmissionBatch:
    return imports.SubmissionBatch(load(spark, data_dir))


def parse_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header and section layout of every submission file, with its parse error."""
    return _batch(spark, data_dir).parsed


def submission_fishery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishery-section data rows of all submissions."""
    return _batch(spark, data_dir).fishery_raw


def submission_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-section data rows of all submissions."""
    return _batch(spark, data_dir).stock_raw


def clean_submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission rows with key fields present, MSF catch defaulted and comments cleaned."""
    b = _batch(spark, data_dir)
    return checks.clean_submission_rows(b.fishery_raw, b.stock_raw)


def submission_text_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an import would silently drop, blank or misread in returned files, with the text concerned."""
    return text_losses.submission_text_losses(load(spark, data_dir).submissions)


def catch_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted catches far from what other runs store, such as those with a slipped decimal point."""
    b = _batch(spark, data_dir)
    return stored_catch.catch_outliers(b.fishery, stored_catch.species_scalers(b.t))


def quota_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch that each run landed beside the quotas stored for it."""
    return stored_catch.quota_landings(load(spark, data_dir))


def decode_fishery_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-selective and mark-selective parts of each submitted fishery flag."""
    return checks.decode_fishery_flags(_batch(spark, data_dir).fishery)


def catch_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch submitted under a flag that cannot use it."""
    return _batch(spark, data_dir).catch_flag()


def mark_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark-selective rows whose four mark rates are all zero or negative."""
    return _batch(spark, data_dir).mark_rate()


def target_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escapement targets that contradict their flags."""
    return _batch(spark, data_dir).target_flag()


def pair_stock_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmarked and marked twin stocks paired, with the pair's flag."""
    return _batch(spark, data_dir).pairs.select(*checks.PAIR_COLUMNS)


def pair_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing twins and unmarked twins carrying the split flag."""
    return _batch(spark, data_dir).pair_integrity()


def split_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stocks that need the split flag."""
    return _batch(spark, data_dir).split_flag()


def recruit_overwrite_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recruit-scalar overwrite guards and unflagged stored scalars."""
    return _batch(spark, data_dir).recruit_overwrite()


def run_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each submission must name exactly one known run with the header's run id."""
    return _batch(spark, data_dir).run_identity()


def fishery_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted fishery steps against the legal steps of the submission's owner."""
    return _batch(spark, data_dir).fishery_coverage()


def stock_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted stocks against the legal stocks of the submission's owner."""
    return _batch(spark, data_dir).stock_coverage()


def findings_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and rule: finding count and the first five entries."""
    return _batch(spark, data_dir).digest()


# ---- submissions: apply -----------------------------------------------------------------
def import_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every submission and apply the accepted ones as new snapshots (written).

    The import's state folder is stable per input folder, so a rerun after a stop resumes.
    """
    t = load(spark, data_dir)
    return imports.import_submissions(t, _state_folder(spark, "import_submissions", data_dir))


def latest_submitted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning change per run and fishery step, and per run and stock."""
    return _batch(spark, data_dir).latest


def update_fishery_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next fishery_scalers snapshot with an action per row."""
    return _batch(spark, data_dir).updated_fishery_scalers()


def merge_non_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-retention rows inserted, updated, deleted or left as they are."""
    return _batch(spark, data_dir).merged_non_retention()


def update_recruit_scalars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored recruit scalars with flag-9 overwrites applied."""
    return _batch(spark, data_dir).updated_recruit_scalars()


def upsert_escapement_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored escapement targets with submitted targets inserted or updated."""
    return _batch(spark, data_dir).upserted_targets()


def run_inputs_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, table and action, how many stored input rows an import changes."""
    return _batch(spark, data_dir).snapshot_diff()


# ---- templates --------------------------------------------------------------------------
def fishery_template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fishery-section rows of the data-entry templates."""
    return templates.fishery_template_rows(load(spark, data_dir))


def escapement_template_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escapement-section rows of the data-entry templates."""
    return templates.escapement_template_rows(load(spark, data_dir))


def owner_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template rows per run and document (ALL and each owner)."""
    t = load(spark, data_dir)
    return templates.owner_fanout(templates.fishery_template_rows(t), templates.escapement_template_rows(t))


def generate_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one data-entry document per run and owner (plus ALL); return row counts."""
    t = load(spark, data_dir)
    return template_plan.generate_templates(t, sinks.version_folder(spark, "generate_templates"))


# ---- streaming --------------------------------------------------------------------------
def _state_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """A stable state folder per job and input folder, so a rerun resumes the same stream."""
    import hashlib

    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_dir(spark)}/streams/{name}/{key}"


def submission_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions ingested as a stream: latest accepted version per run and owner."""
    t = load(spark, data_dir)
    return stream_jobs.submission_stream_ingest(spark, t, _state_folder(spark, "submission_stream_ingest", data_dir))


def continuous_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions imported as they arrive: every change to the stored model inputs."""
    t = load(spark, data_dir)
    return stream_jobs.continuous_import(spark, t, _state_folder(spark, "continuous_import", data_dir))


def mortality_stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group x unit mortality maintained from a stream of mortality rows."""
    t = load(spark, data_dir)
    return stream_jobs.mortality_stream_rollup(spark, t, _state_folder(spark, "mortality_stream_rollup", data_dir))


# ---- requests and workbooks -----------------------------------------------------------------
def run_year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the runs that report requests name are of the requested year."""
    asked = spark.read.parquet(f"{data_dir}/requests.parquet").filter("kind = 'report'")
    sides = F.explode(F.array(*[
        F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{x}_run_name").alias("run_name")) for x in ("pre", "post")
    ]))
    named = asked.select("requested_year", sides.alias("side")).filter("side.source = 'main' AND side.run_name IS NOT NULL")
    return lookups.run_year_check(load(spark, data_dir).runs, named.select("side.run_name", "requested_year"))


def delete_escapement_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored stock inputs without the escapement targets that requests remove."""
    asked = spark.read.parquet(f"{data_dir}/requests.parquet").filter("kind = 'delete_target'")
    keys = asked.select("run_id", "stock_id").distinct()
    return updates.delete_escapement_targets(load(spark, data_dir).stock_inputs, keys)


def sheet_grid_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the side workbooks' sheets, by row and column."""
    books = spark.read.parquet(f"{data_dir}/workbooks.parquet").select("workbook_id", F.explode("sheets").alias("_s"))
    return sheets.scan_sheets(books.select(F.col("workbook_id").alias("workbook"), "_s.sheet", "_s.content"))


# ---- requests, workbooks and lookup files -----------------------------------------------
def er_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miss between forecast and outcome ER per unit and group, split into catch and abundance."""
    t = load(spark, data_dir)
    summary, groups = _plain(t)
    return reports.er_change_causes(groups, summary, reports.report_run_pairs(t.species_runs))


def outstanding_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inputs that owners have not returned yet, per outcome run (missing keys are written)."""
    t = load(spark, data_dir)
    files, rows = returns.readable_returns(t)
    due = cut_lineage(returns.due_keys(t))
    folder = sinks.version_folder(spark, "outstanding_returns")
    missing = returns.missing_keys(due, files, rows)
    missing = sinks.read_back(spark, sinks.write_parquet(missing, f"{folder}/missing"), missing)
    return returns.outstanding_returns(due, missing, files)


def workbook_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override values in raw side workbooks (unreadable cells are written with their address)."""
    cells = cut_lineage(workbooks.referenced_cells(load(spark, data_dir).workbooks))
    folder = sinks.version_folder(spark, "workbook_overrides")
    sinks.write_parquet(cells.filter("value IS NULL"), f"{folder}/unreadable")
    return cells.select(*workbooks.WORKBOOK_OVERRIDE_COLUMNS)


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lookup files whose key columns identify their lines; write the others to quarantine."""
    files = load(spark, data_dir).lookup_files
    split = cut_lineage(lookup_files.split_files(files))
    repeated = cut_lineage(lookup_files.repeated_keys(split))
    status = cut_lineage(lookup_files.lookup_file_status(split, repeated))
    folder = sinks.version_folder(spark, "load_lookup_files")
    loaded = split.join(status.filter("status = 'loaded'"), "file_id", "left_semi")
    lookup_files.table_texts(loaded).write.partitionBy("file_id").text(f"{folder}/tables")
    refused = files.join(status.filter("status != 'loaded'").select("file_id", "status"), "file_id")
    sinks.write_parquet(refused, f"{folder}/quarantine")
    sinks.write_parquet(repeated, f"{folder}/repeated_keys")
    return status


def requested_matrix_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """ER matrices of the runs that export requests name, from either model database."""
    return requests.requested_matrix_exports(
        load(spark, data_dir), sinks.version_folder(spark, "requested_matrix_exports")
    )


def requested_annual_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance reports on request: caps and rates per country, forecast beside outcome."""
    return requests.requested_annual_reports(
        load(spark, data_dir), sinks.version_folder(spark, "requested_annual_reports")
    )


def requested_forecast_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortality and ER by region of the forecast runs that requests name, each with its own workbook."""
    return requests.requested_forecast_exports(
        load(spark, data_dir), sinks.version_folder(spark, "requested_forecast_exports")
    )


def requested_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the data-entry documents written for the runs that requests name."""
    return requests.requested_templates(load(spark, data_dir), sinks.version_folder(spark, "requested_templates"))


def import_requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the requested data-entry files, each with its own checks, as new snapshots."""
    return import_requests.import_requested_files(
        load(spark, data_dir), sinks.version_folder(spark, "import_requested_files")
    )
