"""A run's private folder under the shared checkpoint root.

Intermediate results that feed several outputs are written here once and
read back, which both avoids recomputing them and cuts their lineage, so a
lost executor never forces a rerun of the whole job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quotelake.session import run_folder


@dataclass
class Workspace:
    spark: SparkSession
    root: str

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Workspace":
        return cls(spark, run_folder(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def persist(self, df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
        """``df`` as written; readers that filter on the columns ``by`` read
        only the folders they need."""
        path = self.path(f"_work/{name}")
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
