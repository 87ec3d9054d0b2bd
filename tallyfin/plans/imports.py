"""Validate returned submissions in bulk and apply the accepted ones to the stored tables.

Every check adds findings keyed by file; files with an error are rejected (and quarantined), the
rest are reduced to one winning change per key (latest file stamp, then file name, then line) and
applied with one join per stored table. An import reads only files that it hasn't checked yet and
writes only the runs that they change. All tables of an import are published together.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.functions.columns import owner_key
from tallyfin.operators import checks, lookups, updates
from tallyfin.schemas import TABLES
from tallyfin.sources import submissions as subs
from tallyfin.sources.tables import ModelTables
from tallyfin.sources.versions import RunVersions
from tallyfin.session import cut_lineage

# What one submitted line changes.
CHANGE_KEY = ["run_id", "kind", "entity_id", "time_step"]


@dataclass
class SubmissionBatch:
    """Parsed submissions of one folder of model tables, with every derived frame."""

    t: ModelTables
    files: DataFrame | None = None

    @cached_property
    def layout(self) -> DataFrame:
        """The parsed files, saved once, as all checks start from them and their plan is long."""
        return cut_lineage(subs.file_layout(self.t.submissions if self.files is None else self.files))

    @cached_property
    def headers(self) -> DataFrame:
        return subs.submission_headers(self.layout)

    @cached_property
    def parsed(self) -> DataFrame:
        return self.layout.select(*subs.PARSED_COLUMNS)

    @cached_property
    def fishery_raw(self) -> DataFrame:
        return subs.fishery_rows(self.layout)

    @cached_property
    def stock_raw(self) -> DataFrame:
        return subs.stock_rows(self.layout)

    def _with_header(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.headers.select("file_name", "run_id", "owner", "stamp"), "file_name")

    @cached_property
    def fishery(self) -> DataFrame:
        """Cleaned fishery lines with the header run id, owner and stamp."""
        return cut_lineage(self._with_header(checks.clean_fishery_lines(self.fishery_raw)))

    @cached_property
    def stock(self) -> DataFrame:
        """Cleaned stock lines with the header run id, owner and stamp."""
        return cut_lineage(self._with_header(checks.clean_stock_lines(self.stock_raw)))

    @cached_property
    def pairs(self) -> DataFrame:
        return checks.pair_stock_flags(self.stock)

    # ---- checks -------------------------------------------------------------------------
    def catch_flag(self) -> DataFrame:
        return checks.catch_flag_check(self.fishery)

    def mark_rate(self) -> DataFrame:
        return checks.mark_rate_check(self.fishery)

    def target_flag(self) -> DataFrame:
        return checks.target_flag_check(self.stock)

    def pair_integrity(self) -> DataFrame:
        return checks.pair_integrity_check(self.pairs)

    def split_flag(self) -> DataFrame:
        return checks.split_flag_check(self.pairs)

    def recruit_overwrite(self) -> DataFrame:
        return checks.recruit_overwrite_check(self.pairs, self.t.stock_inputs)

    def run_identity(self) -> DataFrame:
        return checks.run_identity_check(self.headers, self.t.runs)

    def _section_files(self, sec: str) -> DataFrame:
        with_sec = self.layout.filter(F.col(sec).isNotNull()).select("file_name")
        return self.headers.join(with_sec, "file_name", "left_semi").select("file_name", "run_id", "owner")

    def fishery_coverage(self) -> DataFrame:
        t = self.t
        owners = t.species_fisheries.select("fishery_id", owner_key("owner").alias("owner")).filter("owner IS NOT NULL").distinct()
        return checks.fishery_coverage(
            self._section_files("_fish"), self.fishery,
            lookups.legal_fisheries(t).select("run_id", "fishery_id", "time_step").distinct(), owners, t.fishery_names
        )

    def stock_coverage(self) -> DataFrame:
        t = self.t
        owners = t.species_stocks.select("stock_id", owner_key("owner").alias("owner")).filter("owner IS NOT NULL").distinct()
        legal = lookups.legal_stocks(t).select("run_id", "stock_id").distinct()
        return checks.stock_coverage(self._section_files("_stock"), self.stock, legal, owners, t.stock_names)

    @cached_property
    def findings(self) -> DataFrame:
        """Every finding of every check, saved once (it drives acceptance and the digest)."""
        parts = [
            checks.parse_findings(self.headers),
            self.run_identity(),
            self.catch_flag(),
            self.mark_rate(),
            self.target_flag(),
            self.pair_integrity(),
            self.split_flag(),
            self.recruit_overwrite(),
            checks.coverage_findings(self.fishery_coverage(), self.stock_coverage()),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return cut_lineage(out)

    def digest(self) -> DataFrame:
        return checks.findings_digest(self.findings.filter(F.col("rule") != "parse_error"))

    @cached_property
    def status(self) -> DataFrame:
        """One row per file: run id, owner, accepted/rejected, distinct error and warning counts."""
        f = self.findings.distinct()
        counts = f.groupBy("file_name").agg(
            F.count(F.when(F.col("severity") == checks.ERROR, F.lit(1))).alias("errors"),
            F.count(F.when(F.col("severity") == checks.WARNING, F.lit(1))).alias("warnings"),
        )
        status = (
            self.headers.select("file_name", "run_id", "owner", "stamp")
            .join(counts, "file_name", "left")
            .select(
                "file_name",
                "run_id",
                "owner",
                F.when(F.coalesce("errors", F.lit(0)) == 0, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
                F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
                F.coalesce("warnings", F.lit(0)).cast("bigint").alias("warnings"),
                "stamp",
            )
        )
        return cut_lineage(status)

    # ---- changes ------------------------------------------------------------------------
    def _accepted(self, rows: DataFrame) -> DataFrame:
        ok = self.status.filter(F.col("status") == "accepted").select("file_name")
        return rows.join(ok, "file_name", "left_semi")

    def accepted_lines(self) -> tuple[DataFrame, DataFrame]:
        """Cleaned fishery and stock lines of the accepted files."""
        return self._accepted(self.fishery), self._accepted(self.stock)

    @cached_property
    def latest(self) -> DataFrame:
        """One winning line per (run, kind, entity, step) among accepted submissions."""
        fishery, stock = self.accepted_lines()
        f = fishery.select(
            "run_id", F.lit("fishery").alias("kind"), F.col("fishery_id").alias("entity_id"), "time_step",
            "stamp", "file_name", "line_no",
        )
        s = stock.select(
            "run_id", F.lit("stock").alias("kind"), F.col("stock_id").alias("entity_id"),
            F.lit(None).cast("int").alias("time_step"), "stamp", "file_name", "line_no",
        )
        return cut_lineage(updates.latest_changes(f.unionByName(s), CHANGE_KEY))

    def fishery_changes(self) -> DataFrame:
        w = self.latest.filter(F.col("kind") == "fishery").select("file_name", "line_no")
        return self.fishery.join(w, ["file_name", "line_no"], "left_semi")

    def stock_changes(self) -> DataFrame:
        w = self.latest.filter(F.col("kind") == "stock").select("file_name", "line_no")
        return self.stock.join(w, ["file_name", "line_no"], "left_semi")

    def updated_fishery_scalers(self) -> DataFrame:
        return updates.update_fishery_scalers(self.t.fishery_scalers, self.fishery_changes())

    def merged_non_retention(self) -> DataFrame:
        return updates.merge_non_retention(self.t.non_retention, self.fishery_changes())

    def updated_recruit_scalars(self) -> DataFrame:
        return updates.update_recruit_scalars(self.t.stock_inputs, self.stock_changes())

    def upserted_targets(self) -> DataFrame:
        return updates.upsert_escapement_targets(self.t.stock_inputs, self.stock_changes())

    def snapshot_diff(self) -> DataFrame:
        return updates.snapshot_diff(
            fishery_scalers=self.updated_fishery_scalers(),
            non_retention=self.merged_non_retention(),
            recruit_scalars=self.updated_recruit_scalars(),
            escapement_targets=self.upserted_targets(),
        )

    def next_stock_inputs(self) -> DataFrame:
        """Next stock_inputs snapshot."""
        return updates.next_stock_inputs(self.t.stock_inputs, self.stock_changes())


def _digest(*parts: DataFrame | str) -> str:
    """A short key of texts and tables. Equal tables count as equal in any order of their rows."""
    sums = [
        x.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*x.columns).cast("decimal(38,0)")).alias("h")).withColumn("at", F.lit(at))
        for at, x in enumerate(parts) if isinstance(x, DataFrame)
    ]
    found = [str(tuple(x)) for x in reduce(DataFrame.union, sums).orderBy("at").collect()]
    return hashlib.sha256("|".join([*found, *(x for x in parts if isinstance(x, str))]).encode()).hexdigest()[:24]


STATUS = ["file_name", "run_id", "owner", "status", "errors", "warnings"]
CHECKED = "file_name string, run_id bigint, owner string, status string, errors bigint, warnings bigint, text_key string, catalog string"
# The winning lines of all imports, with what the updates need of them.
FISHERY_LINES = (
    "run_id bigint, fishery_id bigint, time_step int, fishery_flag int, nonselective_catch double, msf_catch double, "
    "cnr_mortalities double, mark_release_rate double, mark_misid_rate double, unmark_misid_rate double, "
    "mark_incidental_rate double, comment_cnr string, comment_catch string, stamp timestamp, file_name string, line_no int"
)
STOCK_LINES = (
    "run_id bigint, stock_id bigint, escapement_flag int, target_escapement double, recruit_scalar double, "
    "comment string, stamp timestamp, file_name string, line_no int"
)
LINES = {"fishery_lines": (FISHERY_LINES, updates.FISHERY_KEY), "stock_lines": (STOCK_LINES, updates.STOCK_KEY)}
STORED = ("fishery_scalers", "non_retention", "stock_inputs")


class Imports:
    """Everything imported so far into the model tables ``t``, kept in ``folder``.

    ``t`` stays as it is. The winning lines of all accepted files are kept by run, and a run that gets
    new ones has its stored rows derived anew from the model's, so the order in which files are
    imported doesn't matter. A file is known by its name and text and is checked again only when the
    catalog of runs, stocks, fisheries and base rates has changed.
    """

    def __init__(self, t: ModelTables, folder: str):
        self.t = t
        self.versions = RunVersions(t.spark, folder)

    @cached_property
    def catalog(self) -> str:
        t = self.t
        return _digest(t.runs, t.stocks, t.fisheries, t.base_rates)

    def checked(self) -> DataFrame:
        """The status of every file checked against the current catalog."""
        return self.versions.all_rows("checked", CHECKED).filter(F.col("catalog") == self.catalog)

    def lines(self, name: str) -> DataFrame:
        """Winning lines of all imports: 'fishery_lines' or 'stock_lines'."""
        return self.versions.latest(name, LINES[name][0])

    def stored(self, name: str) -> DataFrame:
        """A stored table as it is now: imported runs as last published, all others from the model."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields)
        changed = self.versions.latest(name, schema)
        untouched = self.t.table(name).join(self.versions.runs_of(name), "run_id", "left_anti")
        return untouched.unionByName(changed, allowMissingColumns=True)

    def add(self, files: DataFrame) -> None:
        """Check those of ``files`` that are new and apply the accepted ones.

        After a stop, the same call resumes with the tables that were complete.
        """
        known = self.checked().select("file_name", "text_key")
        new = cut_lineage(files.withColumn("text_key", F.sha2("content", 256)).join(known, ["file_name", "text_key"], "left_anti"))
        if new.isEmpty():
            return
        v = self.versions
        step = _digest(new.select("file_name", "text_key"), self.catalog, v.last_step() or "first")
        b = SubmissionBatch(self.t, files=new.drop("text_key"))
        status = b.status.join(new.select("file_name", "text_key"), "file_name").withColumn("catalog", F.lit(self.catalog))
        done = v.written(step)

        def write(by_run: bool = False, **tables: DataFrame) -> dict[str, str]:
            return {name: done.get(name) or v.write(step, name, rows, by_run) for name, rows in tables.items()}

        rejected = b.status.filter("status = 'rejected'")
        whole = write(
            checked=status.select(*STATUS, "text_key", "catalog"), findings=b.findings,
            quarantine=new.drop("text_key").join(rejected, "file_name", "left_semi"),
        )
        fishery, stock = b.accepted_lines()
        runs = cut_lineage(fishery.select("run_id").union(stock.select("run_id")).distinct())
        fishery = cut_lineage(self._winning("fishery_lines", fishery, runs, new))
        stock = cut_lineage(self._winning("stock_lines", stock, runs, new))
        scalers, non_retention, inputs = (self.t.table(x).join(runs, "run_id", "left_semi") for x in STORED)
        by_run = write(
            by_run=True, fishery_lines=fishery, stock_lines=stock,
            fishery_scalers=updates.update_fishery_scalers(scalers, fishery).drop("action"),
            non_retention=updates.merge_non_retention(non_retention, fishery).filter("action <> 'delete'").drop("action"),
            stock_inputs=updates.next_stock_inputs(inputs, stock),
        )
        v.publish(step, whole, by_run, runs)

    def _winning(self, name: str, own: DataFrame, runs: DataFrame, files: DataFrame) -> DataFrame:
        """Newest line of each key in ``runs``; a file sent again replaces its earlier lines."""
        schema, key = LINES[name]
        earlier = self.lines(name).join(runs, "run_id", "left_semi").join(files.select("file_name"), "file_name", "left_anti")
        return updates.newest_lines(own.select(earlier.columns).unionByName(earlier), key)

    def changes(self) -> DataFrame:
        """What all imports changed in the model's tables, with the line that did it."""
        fishery, stock = self.lines("fishery_lines"), self.lines("stock_lines")
        t, step = self.t, F.lit(None).cast("int").alias("time_step")
        parts = [
            ("fishery_scalers", updates.update_fishery_scalers(t.fishery_scalers, fishery), "fishery_id", "quota", fishery),
            ("non_retention", updates.merge_non_retention(t.non_retention, fishery), "fishery_id", "cnr_input_1", fishery),
            ("recruit_scalars", updates.update_recruit_scalars(t.stock_inputs, stock), "stock_id", "recruit_scalar", stock),
            ("escapement_targets", updates.upsert_escapement_targets(t.stock_inputs, stock), "stock_id", "target_age_3", stock),
        ]
        found = []
        for name, rows, entity, amount, lines in parts:
            key = ["run_id", entity, *(["time_step"] if entity == "fishery_id" else [])]
            found.append(rows.filter("action <> 'none'").join(lines.select(*key, "file_name", "line_no"), key).select(
                F.lit(name).alias("table_name"), "run_id", F.col(entity).alias("entity_id"),
                "time_step" if entity == "fishery_id" else step, "action",
                F.when(F.col("action") != "delete", F.col(amount)).alias("amount"), "file_name", "line_no",
            ))
        return reduce(DataFrame.unionByName, found)


def import_submissions(t: ModelTables, state_folder: str) -> DataFrame:
    """Import the submissions that ``state_folder`` doesn't know yet; return the status of all.

    Findings, rejected files and the next stored tables are written there and published together. A
    stopped import resumes, and a repeated one changes nothing.
    """
    imports = Imports(t, state_folder)
    imports.add(t.submissions)
    texts = t.submissions.select("file_name", F.sha2("content", 256).alias("text_key"))
    return imports.checked().join(texts, ["file_name", "text_key"], "left_semi").select(*STATUS)
