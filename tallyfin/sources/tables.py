"""Model table scans (Parquet) with declared schemas and shared keyed lookups.

The stored tables of the harvest model are read as Parquet files ``<folder>/<name>.parquet``
(or any folder of Parquet parts under that name). Facts are read lazily so Catalyst can
prune columns and push run filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfin.schemas import TABLES

COHO = "COHO"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_species(col: str = "species", species: str = COHO) -> F.Column:
    """Species match as the model stores it: upper-cased, not trimmed."""
    return F.upper(F.col(col)) == F.upper(F.lit(species))


class ModelTables:
    """All stored tables of one model database folder, plus keyed lookups built from them.

    Lookups (maps from fishery to group, from stock to unit, names, owners) are projections
    of the dimension tables. Spark chooses how to join each one by its size in bytes; facts
    are summed before they meet the runs, whose number grows with the data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, species: str = COHO, replaced: dict[str, str | DataFrame] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.species = species
        self.replaced = dict(replaced or {})

    def table(self, name: str) -> DataFrame:
        if isinstance(self.replaced.get(name), DataFrame):
            return self.replaced[name]
        if name in self.replaced:
            return self.spark.read.schema(TABLES[name]).parquet(self.replaced[name])
        return read_table(self.spark, self.folder, name)

    def with_tables(self, replaced: dict[str, str | DataFrame]) -> ModelTables:
        """The same table set with some tables read from other paths (e.g. newer snapshots) or given."""
        return ModelTables(self.spark, self.folder, self.species, {**self.replaced, **replaced})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    # ---- runs -----------------------------------------------------------------------
    @cached_property
    def run_years(self) -> DataFrame:
        """(run_id, run_year) of every cataloged run, for filtering facts by known runs."""
        return self.table("runs").select("run_id", "run_year")

    @cached_property
    def species_runs(self) -> DataFrame:
        """Runs of the configured species (upper-cased match)."""
        return self.table("runs").filter(is_species("species", self.species))

    # ---- dimensions -----------------------------------------------------------------
    @cached_property
    def species_fisheries(self) -> DataFrame:
        return self.table("fisheries").filter(is_species("species", self.species))

    @cached_property
    def species_stocks(self) -> DataFrame:
        return self.table("stocks").filter(is_species("species", self.species))

    @cached_property
    def units(self) -> DataFrame:
        return self.table("report_units")

    @cached_property
    def fishery_groups(self) -> DataFrame:
        """Distinct (fishery_id, group_id) of species fisheries that belong to a group."""
        m = (
            self.species_fisheries.filter(F.col("group_id").isNotNull())
            .select("fishery_id", "group_id")
            .distinct()
        )
        return m

    @cached_property
    def group_info(self) -> DataFrame:
        """One row per reporting group: name, order and region (any one when repeated)."""
        g = (
            self.species_fisheries.filter(F.col("group_id").isNotNull())
            .groupBy("group_id")
            .agg(
                F.min("group_name").alias("group_name"),
                F.min("group_order").alias("group_order"),
                F.min("region").alias("region"),
            )
        )
        return g

    @cached_property
    def stock_units(self) -> DataFrame:
        """Distinct (stock_id, unit_id) of species stocks whose unit exists."""
        m = (
            self.species_stocks.join(self.units.select("unit_id"), "unit_id", "left_semi")
            .select("stock_id", "unit_id")
            .distinct()
        )
        return m

    @cached_property
    def fishery_names(self) -> DataFrame:
        """One name and title per species fishery id."""
        n = self.species_fisheries.groupBy("fishery_id").agg(
            F.min("fishery_name").alias("fishery_name"),
            F.min("fishery_title").alias("fishery_title"),
        )
        return n

    @cached_property
    def stock_names(self) -> DataFrame:
        """One name per species stock id."""
        n = self.species_stocks.groupBy("stock_id").agg(F.min("stock_name").alias("stock_name"))
        return n

    @cached_property
    def fishery_regions(self) -> DataFrame:
        """Region of each species fishery that has a group (NULL region kept)."""
        r = (
            self.species_fisheries.filter(F.col("group_id").isNotNull())
            .groupBy("fishery_id")
            .agg(F.min("region").alias("region"))
        )
        return r


def load(spark: SparkSession, folder: str, species: str = COHO) -> ModelTables:
    """Open the model tables stored under ``folder``."""
    return ModelTables(spark, folder, species)
