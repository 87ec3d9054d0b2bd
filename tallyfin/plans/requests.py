"""Exports and compliance reports that users ask for, over the runs of two model databases.

Run ids repeat between the databases, and one run can be asked for with different side
workbooks, years and merges. So each use of a run becomes a run of its own with a new id, and
the usual compile, policy and matrix operators work on these. Facts are summed once per run
before they are handed to its uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfin.functions.columns import row_mortality
from tallyfin.operators import merge, policy, reports, templates
from tallyfin.plans import exports
from tallyfin.plans.compile import CompiledRuns, compile_runs
from tallyfin.plans.reporting import merged_compile, policy_frames
from tallyfin.schemas import MORTALITY_PARTS, TABLES
from tallyfin.session import cut_lineage
from tallyfin.sources import sinks
from tallyfin.sources.tables import ModelTables, is_species
from tallyfin.sources.workbooks import referenced_cells

MAIN, SECOND = "main", "second"
# First run years that merge every run, or none.
ALWAYS, NEVER = -(1 << 31), (1 << 31) - 1
VIEW_FIELDS = ("label", "base_cap", "donor_unused", "cap", "er", "unused")


def named_runs(t: ModelTables, asked: DataFrame | None = None) -> DataFrame:
    """(source, run_name, source_run_id, source_year) of names that stand for one run, of the species.

    With ``asked`` (source, run_name), results of the second database are read only for the names it
    holds; Spark skips their scan when there are none.
    """
    columns = ["run_id", "species", "run_year", "run_name"]
    main = t.runs.select(F.lit(MAIN).alias("source"), *columns)
    results = t.second_results
    if asked is not None:
        results = results.join(asked.filter(F.col("source") == SECOND).select("run_name"), "run_name", "left_semi")
    second = results.select(F.lit(SECOND).alias("source"), *columns).distinct()
    names = main.union(second).groupBy("source", "run_name").agg(
        F.count("*").alias("runs"), F.min("species").alias("species"),
        F.min("run_id").alias("source_run_id"), F.min("run_year").alias("source_year"),
    )
    return names.filter((F.col("runs") == 1) & is_species("species", t.species)).drop("runs", "species")


def tables_of(t: ModelTables, uses: DataFrame, cells: DataFrame | None = None) -> ModelTables:
    """The model tables with one run per row of ``uses``.

    ``uses``: run_id (the new id), source, source_run_id, run_year, run_name; ``cells``:
    override cells by the new run_id.
    """
    second = t.second_results
    keys = ["run_id", "fishery_id", "stock_id", "time_step"]
    deaths = [
        rows.select(F.lit(source).alias("source"), *keys, row_mortality().alias("landed"))
        for source, rows in ((MAIN, t.mortality), (SECOND, second.filter("fishery_id IS NOT NULL")))
    ]
    survivors = [
        rows.select(F.lit(source).alias("source"), "run_id", "stock_id", "escapement")
        for source, rows in ((MAIN, t.escapement), (SECOND, second.filter("fishery_id IS NULL")))
    ]
    mortality = deaths[0].union(deaths[1]).groupBy("source", *keys).agg(F.sum("landed").alias("landed"))
    escapement = survivors[0].union(survivors[1]).groupBy("source", "run_id", "stock_id").agg(
        F.sum("escapement").alias("escapement")
    )
    ids = uses.select("source", F.col("source_run_id").alias("run_id"), F.col("run_id").alias("_use"))

    def table(name: str, rows: DataFrame, **values) -> DataFrame:
        return rows.withColumns(values).select(*[
            (F.col(f.name) if f.name in rows.columns or f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in TABLES[name].fields
        ])

    def of_uses(rows: DataFrame) -> DataFrame:
        return rows.join(ids, ["source", "run_id"]).drop("run_id").withColumnRenamed("_use", "run_id")

    others = {part: F.lit(0.0) for part in MORTALITY_PARTS if part != "landed"}
    return t.with_tables({
        "runs": table("runs", uses, species=F.lit(t.species)),
        "mortality": cut_lineage(table("mortality", of_uses(mortality), **others)),
        "escapement": cut_lineage(table("escapement", of_uses(escapement))),
        "override_values": table("override_values", uses.select("run_id").limit(0) if cells is None else cells),
    })


def merge_chosen(c: CompiledRuns, uses: DataFrame) -> CompiledRuns:
    """``c`` with member units merged in the runs that ``uses`` marks with merge_units."""
    chosen = uses.filter("merge_units").select("run_id")

    def part(how: str) -> CompiledRuns:
        return CompiledRuns(
            c.summary.join(chosen, "run_id", how), c.groups.join(chosen, "run_id", how), c.run_info, c.rejected
        )

    merged, plain = merged_compile(part("left_semi"), from_year=ALWAYS), part("left_anti")
    return CompiledRuns(
        cut_lineage(merged.summary.unionByName(plain.summary)), cut_lineage(merged.groups.unionByName(plain.groups)),
        c.run_info, c.rejected,
    )


# ---- side workbooks ---------------------------------------------------------------------
def usable_workbooks(t: ModelTables, cells: DataFrame) -> DataFrame:
    """Ids of the workbooks whose referenced cells can all be read."""
    bad = cells.filter("NOT workbook_valid").select("workbook_id")
    return t.workbooks.select("workbook_id").join(bad, "workbook_id", "left_anti")


def with_side(asked: DataFrame, names: DataFrame, usable: DataFrame, side: str) -> DataFrame:
    """``asked`` with the run that its ``side`` (pre or post) names and whether that side's workbook is usable."""
    run = names.select(*[F.col(x).alias(f"{side}_{x}") for x in names.columns])
    book = usable.select(F.col("workbook_id").alias(f"{side}_workbook_id"), F.lit(True).alias(f"{side}_usable"))
    return asked.join(run, [f"{side}_source", f"{side}_run_name"], "left").join(book, f"{side}_workbook_id", "left")


def workbook_cells(uses: DataFrame, cells: DataFrame) -> DataFrame:
    """Override cells of each use's own workbook, by the use's run id."""
    addressed = F.col("sheet") != ""
    return uses.select("run_id", "workbook_id").join(cells, "workbook_id").select(
        "run_id", "stock_id", "fishery_id", F.col("cell_text").alias("value"),
        *[F.when(addressed, F.col(x)).alias(x) for x in ("sheet", "cell_row", "cell_col")],
    )


# ---- matrix exports ---------------------------------------------------------------------
def export_requests(t: ModelTables, source: str | None = None) -> DataFrame:
    """One row per export request and run name, with the run it names and whether all names are good.

    With ``source``, only requests for that database. All rows of an id are judged together, so an id
    that is also used for the other database keeps those rows.
    """
    by_request = Window.partitionBy("request_id")
    asked = t.requests.filter("kind = 'export'").select(
        "request_id", "source", F.coalesce("merge_units", F.lit(True)).alias("merge_units"),
        F.explode_outer(F.array_distinct("run_names")).alias("run_name"),
    )
    if source is not None:
        served = F.max(F.col("source") == source).over(by_request)
        asked = asked.withColumn("_served", served).filter("_served").drop("_served")
    found = asked.join(named_runs(t, asked), ["source", "run_name"], "left")
    good = F.min(F.col("source_run_id").isNotNull()).over(by_request)
    # A run is compiled once for all requests that merge it in the same way.
    use = 4 * F.col("source_run_id") + 2 * (F.col("source") == SECOND).cast("int") + F.col("merge_units").cast("int")
    return found.withColumns({"accepted": good, "use": use})


def rejected_names(asked: DataFrame) -> DataFrame:
    """Rejected export requests with the names that don't stand for exactly one run."""
    return asked.filter("NOT accepted").groupBy("request_id").agg(
        F.collect_set(F.when(F.col("source_run_id").isNull(), F.col("run_name"))).alias("names_without_one_run")
    )


def requested_matrix_exports(t: ModelTables, out_folder: str) -> DataFrame:
    """Write the ER matrices and detail ERs of the runs each request names; return the matrices.

    A request with a name that doesn't stand for exactly one run is rejected as a whole and
    listed with those names. Merging does not depend on a run's year here.
    """
    asked = cut_lineage(export_requests(t))
    accepted = asked.filter("accepted")
    uses = accepted.select(
        F.col("use").alias("run_id"), "source", "source_run_id", F.coalesce("source_year", F.lit(0)).alias("run_year"),
        "run_name", "merge_units",
    ).distinct()
    own = tables_of(t, uses)
    c = merge_chosen(compile_runs(own, apply_overrides=False), uses)
    matrix = cut_lineage(reports.er_matrix(c.groups, c.summary, t.group_info))
    requests = accepted.select("request_id", F.col("source_run_id").alias("_run"), F.col("use").alias("run_id"))

    def per_request(rows: DataFrame) -> DataFrame:
        return requests.join(rows, "run_id").drop("run_id").withColumnRenamed("_run", "run_id")

    years = accepted.groupBy("request_id").agg(
        F.min("source_year").alias("first_year"), F.max("source_year").alias("last_year")
    )
    by_run = ["request_id", "run_id"]
    sinks.write_parquet(rejected_names(asked), f"{out_folder}/rejected")
    sinks.write_parquet(years, f"{out_folder}/years")
    sinks.write_csv(per_request(reports.er_matrix_display(matrix, t.units)), f"{out_folder}/er_matrix", by_run)
    sinks.write_parquet(per_request(exports.multi_run_detail(own)), f"{out_folder}/detail_er", by_run)
    return per_request(matrix).select("request_id", "run_id", "unit_id", "row_order", "row_label", "value")


# ---- templates --------------------------------------------------------------------------
def requested_templates(t: ModelTables, out_folder: str, db_name: str | None = None) -> DataFrame:
    """Write the data-entry documents of the runs each request names; return their lines.

    Only the main database holds inputs, so only requests for it are served. Each run's lines
    are made once, however many requests name it. A request with a name that doesn't stand for
    exactly one run is rejected as a whole and listed with those names.
    """
    asked = cut_lineage(export_requests(t, MAIN).filter(F.col("source") == MAIN))
    accepted = asked.filter("accepted").select("request_id", F.col("source_run_id").alias("run_id"))
    chosen = t.with_tables({"runs": cut_lineage(t.species_runs.join(accepted, "run_id", "left_semi"))})
    fishery = cut_lineage(templates.document_lines(templates.fishery_template_rows(chosen)))
    stock = cut_lineage(templates.document_lines(templates.escapement_template_rows(chosen)))
    documents = templates.template_documents(fishery, stock, chosen.runs, db_name or t.folder)
    sinks.write_parquet(rejected_names(asked), f"{out_folder}/rejected")
    accepted.join(documents, "run_id").select("request_id", "run_id", "document", "content").write.mode(
        "errorifexists"
    ).partitionBy("request_id", "run_id", "document").text(f"{out_folder}/documents")
    lines = fishery.select(
        "run_id", "document", F.lit("fishery").alias("kind"), F.col("fishery_id").alias("entity_id"), "time_step",
        F.col("fishery_name").alias("name"), F.col("fishery_flag").alias("flag"), "nonselective_catch", "msf_catch",
        "cnr_mortalities",
    ).unionByName(stock.select(
        "run_id", "document", F.lit("stock").alias("kind"), F.col("stock_id").alias("entity_id"),
        F.col("stock_name").alias("name"), F.col("escapement_flag").alias("flag"), "target_escapement", "recruit_scalar",
    ), allowMissingColumns=True)
    return accepted.join(lines, "run_id").select("request_id", *lines.columns)


# ---- forecast exports -------------------------------------------------------------------
def forecast_requests(t: ModelTables, cells: DataFrame) -> DataFrame:
    """Report requests with the forecast run they name and the reason why one is rejected, if any."""
    asked = with_side(t.requests.filter("kind = 'report'"), named_runs(t), usable_workbooks(t, cells), "pre")
    reason = (
        F.when(F.col("pre_source_run_id").isNull(), "no single run of that name")
        .when(F.col("pre_workbook_id").isNotNull() & F.col("pre_usable").isNull(), "unusable workbook")
    )
    by_year = F.coalesce(F.col("pre_source_year") >= merge.DEFAULT_FROM_YEAR, F.lit(False))
    return asked.withColumns({"reason": reason, "merge_units": F.coalesce("merge_units", by_year)})


def requested_forecast_exports(t: ModelTables, out_folder: str) -> DataFrame:
    """Write the export bundle of every requested forecast; return each unit's mortality and ER by region.

    Each request compiles its run anew under the request's id, with values only from its own
    workbook. Step mortality is summed once for both the detail rates and the unit summary.
    """
    cells = cut_lineage(referenced_cells(t.workbooks))
    asked = cut_lineage(forecast_requests(t, cells))
    uses = asked.filter("reason IS NULL").select(
        F.col("request_id").alias("run_id"), F.col("pre_source").alias("source"),
        F.col("pre_source_run_id").alias("source_run_id"), F.coalesce("pre_source_year", F.lit(0)).alias("run_year"),
        F.col("pre_run_name").alias("run_name"), F.lit("forecast").alias("run_type"), "merge_units",
        F.col("pre_workbook_id").alias("workbook_id"),
    )
    own = tables_of(t, uses, workbook_cells(uses, cells))
    detail, good, steps = exports.forecast_detail_er(own)
    c = compile_runs(own, own.species_runs.join(good.select("run_id"), "run_id", "left_semi"), steps=steps)
    m = merge_chosen(c, uses)
    runs = asked.select("request_id", F.col("pre_source_run_id").alias("_run"), F.col("pre_source_year").alias("_year"))

    def per_request(rows: DataFrame) -> DataFrame:
        """``rows`` with the request's id, and the id and year that its run has in its database."""
        named = rows.withColumnRenamed("run_id", "request_id").join(runs, "request_id")
        named = named.withColumn("run_year", F.col("_year")) if "run_year" in rows.columns else named
        others = [x for x in rows.columns if x != "run_id"]
        return named.select("request_id", F.col("_run").alias("run_id"), *others)

    contradictory = uses.join(good, "run_id", "left_anti").select(
        F.col("run_id").alias("request_id"), F.lit("contradictory overrides").alias("reason")
    )
    rejected = asked.filter("reason IS NOT NULL").select("request_id", "reason").union(contradictory)
    breakdown = reports.region_breakdown(m.groups, t.group_info, m.summary)
    units = m.summary.select("run_id", "unit_id", "escapement", "cohort").join(breakdown, ["run_id", "unit_id"])
    sinks.write_parquet(rejected, f"{out_folder}/rejected")
    sinks.write_parquet(per_request(detail), f"{out_folder}/detail_er", ["request_id"])
    sinks.write_parquet(per_request(m.groups), f"{out_folder}/group_mortality", ["request_id"])
    sinks.write_parquet(
        per_request(uses.join(good.select("run_id"), "run_id", "left_semi")).drop("source_run_id", "run_type"), f"{out_folder}/run_info"
    )
    return per_request(units)


# ---- compliance reports -----------------------------------------------------------------
def report_requests(t: ModelTables, cells: DataFrame) -> DataFrame:
    """Report requests with the runs they name and the reason why one is rejected, if any."""
    names, usable = named_runs(t), usable_workbooks(t, cells)
    asked = t.requests.filter("kind = 'report'")
    for side in ("pre", "post"):
        asked = with_side(asked, names, usable, side)
    year = F.col("requested_year")
    pre, post = F.col("pre_workbook_id"), F.col("post_workbook_id")
    reason = (
        F.when(F.col("pre_source_run_id").isNull() | F.col("post_source_run_id").isNull(), "no single run of that name")
        .when(year.isNull() | (year != F.col("pre_source_year")) | (year != F.col("post_source_year")), "other year")
        .when(pre.isNull() != post.isNull(), "only one workbook")
        .when(pre.isNotNull() & (F.col("pre_usable").isNull() | F.col("post_usable").isNull()), "unusable workbook")
    )
    return asked.withColumns({"reason": reason, "merge_units": F.coalesce("merge_units", year >= merge.DEFAULT_FROM_YEAR)})


def requested_annual_reports(t: ModelTables, out_folder: str) -> DataFrame:
    """Write the report bundle of every accepted request; return each country's caps and rates.

    A forecast run gets the id 2 x request_id, its outcome run the next one.
    """
    cells = cut_lineage(referenced_cells(t.workbooks))
    asked = cut_lineage(report_requests(t, cells))
    accepted = asked.filter("reason IS NULL")
    forecast, outcome = [
        accepted.select(
            (2 * F.col("request_id") + number).alias("run_id"), F.col(f"{side}_source").alias("source"),
            F.col(f"{side}_source_run_id").alias("source_run_id"), F.col("requested_year").alias("run_year"),
            F.col(f"{side}_run_name").alias("run_name"), "merge_units", F.col(f"{side}_workbook_id").alias("workbook_id"),
        )
        for number, side in enumerate(("pre", "post"))
    ]
    uses = forecast.union(outcome)
    c = compile_runs(tables_of(t, uses, workbook_cells(uses, cells)))
    m = merge_chosen(c, uses)
    p = policy_frames(m.summary, m.groups, t.group_info)
    views = cut_lineage(policy.country_views(p.transfer, p.status, p.labels))

    def side_of(number: int, prefix: str) -> DataFrame:
        return views.filter(F.col("run_id") % 2 == number).select(
            F.expr("run_id div 2").alias("request_id"), "unit_id", "country",
            *[F.col(x).alias(f"{prefix}_{x}") for x in VIEW_FIELDS],
        )

    _write_bundle(t, out_folder, asked, uses, c, m, p.status)
    return side_of(0, "pre").join(side_of(1, "post"), ["request_id", "unit_id", "country"], "full")


def _write_bundle(
    t: ModelTables, folder: str, asked: DataFrame, uses: DataFrame, c: CompiledRuns, m: CompiledRuns, status: DataFrame
) -> None:
    request = F.expr("run_id div 2").alias("request_id")
    # Both runs of a request are put side by side as those of a year are.
    pairs = asked.filter("reason IS NULL").select(
        F.col("request_id").alias("run_year"), (2 * F.col("request_id")).alias("pre_run_id"),
        (2 * F.col("request_id") + 1).alias("post_run_id"),
    )
    table1 = reports.forecast_outcome_status(reports.status_side_by_side(status, pairs))
    matrix = reports.er_matrix(m.groups.filter("run_id % 2 = 1"), m.summary.filter("run_id % 2 = 1"), t.group_info)
    chosen = uses.filter("merge_units").select("run_id")
    units = merge.units_with_merged(c.summary.join(chosen, "run_id", "left_semi"), from_year=ALWAYS).unionByName(
        merge.units_with_merged(c.summary.join(chosen, "run_id", "left_anti"), from_year=NEVER)
    )
    combined = units.filter("is_merged").select("run_id", "unit_id")
    groups = m.groups.join(combined, ["run_id", "unit_id"], "left_semi").withColumn("is_merged", F.lit(True)).unionByName(
        c.groups.withColumn("is_merged", F.lit(False))
    )
    sinks.write_parquet(asked.filter("reason IS NOT NULL").select("request_id", "reason"), f"{folder}/rejected")
    sinks.write_parquet(table1.withColumnRenamed("run_year", "request_id"), f"{folder}/status", ["request_id"])
    sinks.write_parquet(matrix.select(request, "*"), f"{folder}/er_matrix", ["request_id"])
    sinks.write_parquet(units.select(request, "*"), f"{folder}/unit_summaries")
    sinks.write_parquet(groups.select(request, "*"), f"{folder}/group_mortality")
