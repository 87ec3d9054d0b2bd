"""Tables whose rows are replaced run by run, with all tables of a step published together.

    <folder>/<table>/version=<id>/[run_id=<run>/]   what one step wrote
    <folder>/published/                             which versions count, written last in a step

A step writes only the runs that it changes. Its versions count once its entry is published, so
readers see all of its tables change at once and a stopped step leaves nothing behind that counts.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfin.sources import sinks

PUBLISHED = "published_at timestamp, step string, table_name string, version string, run_id bigint"


class RunVersions:
    """The versioned tables in ``folder``. One step at a time may write there."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def published(self) -> DataFrame:
        """One row per published version, and per run where a table is kept by run."""
        return self._read("published", PUBLISHED)

    def last_step(self) -> str | None:
        return self.published().agg(F.max_by("step", "published_at")).first()[0]

    def all_rows(self, name: str, schema: str) -> DataFrame:
        """The rows that all published steps wrote to a table that isn't kept by run."""
        counts = self.published().filter(F.col("table_name") == name).select("version")
        return self._read(name, f"{schema}, version string").join(counts, "version", "left_semi").drop("version")

    def runs_of(self, name: str) -> DataFrame:
        """(run_id, version): the newest version of each run in a table kept by run."""
        kept = self.published().filter((F.col("table_name") == name) & F.col("run_id").isNotNull())
        return kept.groupBy("run_id").agg(F.max_by("version", "published_at").alias("version"))

    def latest(self, name: str, schema: str) -> DataFrame:
        """The newest rows of each run; ``schema`` includes run_id."""
        found = self._read(name, f"{schema}, version string")
        return found.join(self.runs_of(name), ["run_id", "version"], "left_semi").drop("version")

    def written(self, step: str) -> dict[str, str]:
        """Version of each table that ``step`` has completed; after a stop there may be some."""
        return {x["table_name"]: x["version"] for x in self._read(f"steps/{step}", "table_name string, version string").collect()}

    def write(self, step: str, name: str, rows: DataFrame, by_run: bool = False) -> str:
        """Write ``rows`` as a new version of a table and note it for ``step``."""
        version = f"v{uuid.uuid4().hex}"
        sinks.write_parquet(rows, f"{self.folder}/{name}/version={version}", ["run_id"] if by_run else None)
        entry = self.spark.createDataFrame([(name, version)], "table_name string, version string").coalesce(1)
        entry.write.mode("append").parquet(f"{self.folder}/steps/{step}")
        return version

    def publish(self, step: str, versions: dict[str, str], by_run: dict[str, str], runs: DataFrame) -> None:
        """Let the ``versions`` (table to version) of a step count, those ``by_run`` for each of ``runs``."""
        schema = "table_name string, version string"
        whole = self.spark.createDataFrame(list(versions.items()), schema).withColumn("run_id", F.lit(None).cast("bigint"))
        pairs = [F.struct(F.lit(name).alias("table_name"), F.lit(version).alias("version")) for name, version in by_run.items()]
        entries = whole.union(runs.select(F.inline(F.array(*pairs)), "run_id"))
        entries = entries.select(F.current_timestamp().alias("published_at"), F.lit(step).alias("step"), "*")
        entries.coalesce(1).write.mode("append").parquet(f"{self.folder}/published")
