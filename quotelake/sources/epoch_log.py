"""Per-micro-batch outputs of a streaming job.

Each micro-batch writes its own folder ``epoch=<id>``, replacing it if the
micro-batch is run again after a failure, so every epoch is written exactly
once.  A result table is the merge of all epochs; merging is done by the
reader with an aggregation, so a micro-batch only ever writes what it
touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/epoch={epoch_id}")


def read_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], full)
        raise
