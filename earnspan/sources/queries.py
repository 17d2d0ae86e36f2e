"""Named queries that read and stage the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earnspan.operators.profile import profile_columns
from earnspan.sources.billing import Billing, read_source, read_staged
from earnspan.sources.scratch import create_scratch_folder
from earnspan.sources.tables import Table


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoices using their declared schema."""
    return read_source(spark, data_dir, "invoices")


def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all invoices and credit notes, parsing dates and amounts."""
    return read_staged(spark, data_dir, "invoices")


def stage_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all subscriptions, including cancelled ones, and parse their dates."""
    return read_staged(spark, data_dir, "subscriptions")


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers, the paying accounts used to attribute revenue to a country."""
    return read_staged(spark, data_dir, "customers")


def stage_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hosted schools, used to attribute revenue to a use case."""
    return read_staged(spark, data_dir, "schools")


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the product catalog, including each product's billing frequency."""
    return read_staged(spark, data_dir, "products")


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged invoices as a temporary view for SQL users and read it back."""
    (view,) = Billing.from_folder(spark, data_dir).publish_views(["invoices"])
    return spark.table(view)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the staged invoices as a table, so downstream jobs need not reparse them."""
    table = Table(spark, create_scratch_folder(spark, "invoices"))
    table.replace(read_staged(spark, data_dir, "invoices"))
    return table.read()


def publish_staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five staging views and profile every column they expose to SQL users."""
    views = Billing.from_folder(spark, data_dir).publish_views()
    profile = profile_columns({view: spark.table(view) for view in views})
    return profile.withColumnRenamed("table_name", "view_name").drop("n_chars")
