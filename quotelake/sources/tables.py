"""Reading the pipeline's tables from a folder of Parquet files.

Each table is ``{root}/{name}.parquet`` (a file or a folder of part files)
and is read with its declared schema, so column pruning and filter pushdown
reach the Parquet scan and types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the pipeline's tables, typed by its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticker_landings")


def runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extraction_runs")


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tracked_pairs")


def history_base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_history_base")


def current_base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "current_quotes_base")


def change_base(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_change_base")
