"""Reading the landing zone as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import LANDINGS


def landing_stream(spark: SparkSession, landing_dir: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as they arrive in ``landing_dir`` (Parquet files with the
    landing schema).  Each file should hold whole delivery windows; files
    are taken oldest first."""
    reader = spark.readStream.schema(LANDINGS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)
