"""Queries that write and read back the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import use_utc
from quotelake.sources import bronze_store, tables
from quotelake.sources.workspace import Workspace


def bronze_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents written to the raw zone twice, read back: the second
    write finds every document stored and adds nothing."""
    use_utc(spark)
    root = Workspace.create(spark, "bronze_write").path("bronze")
    docs = tables.landings(spark, tables_dir)
    bronze_store.write(spark, root, docs)
    bronze_store.write(spark, root, docs)
    return bronze_store.scan(spark, root)


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone read back with an explicit schema: payload text and
    string date parts exactly as stored."""
    use_utc(spark)
    root = Workspace.create(spark, "bronze_scan").path("bronze")
    bronze_store.write(spark, root, tables.landings(spark, tables_dir))
    return bronze_store.scan(spark, root)
