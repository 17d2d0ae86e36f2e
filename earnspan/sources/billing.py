"""Read source tables stored as ``<table>.parquet`` files or directories in a data directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnspan.sources.files import Location
from earnspan.sources.schemas import BILLING_TABLES, SCHEMAS
from earnspan.sources.staging import stage


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw source table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_staged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table and parse its date and amount columns."""
    return stage(read_source(spark, data_dir, table))


def read_weighted_rows(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read and parse the distinct combinations of ``columns``, with row counts as ``weight``.

    Grouping strings is cheaper than parsing them, and dates and prices have low cardinality. When
    no ID column is needed, aggregating first means each combination is parsed only once.
    """
    raw_df = read_source(spark, data_dir, table)
    return stage(raw_df.groupBy(*columns).agg(F.count("*").alias("weight")))


class Billing:
    """The five staged billing tables, each loaded lazily on first access."""

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        folder: Location | None = None,
        base: Billing | None = None,
    ) -> None:
        self._open_table = cache(load_table)
        self._folder = folder
        # The tables before any overrides. They are plain scans, so sample these for hot keys.
        self.base = base or self

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Billing:
        """Stage the Parquet tables in a data directory."""
        return cls(
            lambda table: read_staged(spark, data_dir, table), Location(spark, data_dir)
        )

    @classmethod
    def from_raw(cls, tables: Mapping[str, DataFrame]) -> Billing:
        """Stage raw, string-typed DataFrames from any source."""
        return cls(lambda table: stage(tables[table]))

    def replacing(self, **overrides: DataFrame) -> Billing:
        """Return a copy with the named tables overridden by the given staged DataFrames."""
        return Billing(
            lambda table: overrides[table] if table in overrides else self[table],
            base=self.base,
        )

    def stamp(self, tables: Iterable[str]) -> str | None:
        """Return a metadata-only fingerprint that changes when any of the tables is rewritten.

        Returns ``None`` unless the tables were loaded directly from a data directory.
        """
        if self._folder is None:
            return None
        return ";".join((self._folder / f"{table}.parquet").stamp() for table in tables)

    def publish_views(self, tables: Iterable[str] = BILLING_TABLES) -> list[str]:
        """Register tables as ``stg_<table>`` temporary views, without materializing them.

        Existing views with the same names are replaced. Returns the view names.
        """
        views = {f"stg_{table}": self[table] for table in tables}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    @property
    def spark(self) -> SparkSession:
        return self.invoices.sparkSession

    @property
    def invoices(self) -> DataFrame:
        return self["invoices"]

    @property
    def subscriptions(self) -> DataFrame:
        return self["subscriptions"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def schools(self) -> DataFrame:
        return self["schools"]

    @property
    def products(self) -> DataFrame:
        return self["products"]
