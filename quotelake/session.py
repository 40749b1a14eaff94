"""Session helpers: UTC time semantics and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "quotelake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  small_partitions: bool = False,
                  initial_partitions: int | None = None) -> SparkSession:
    """A session configured the way the pipeline expects.

    Adaptive execution is on so that shuffle partitions are coalesced or split
    at run time and skewed joins are rebalanced; the session time zone is UTC
    because every stored instant is UTC.  ``small_partitions`` lets adaptive
    execution keep many small shuffle partitions, which keeps all local
    threads busy when a small table is written into many folders.
    ``initial_partitions`` is the shuffle width adaptive execution starts
    from before coalescing; on a large cluster set it to a few times the
    number of cores so that no shuffle partition outgrows executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", UTC)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(initial_partitions))
    if small_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Text without a zone is read as UTC and dates are formatted in UTC, which
    is what the stored data means.  Expressions capture the zone when they are
    analysed, so this must run before a query is built.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that persist intermediate tables or streaming checkpoints put them
    under this folder so that any executor and a restarted driver can read
    them.  It is ``spark.checkpoint.dir`` as configured for the cluster, or
    the folder set on the context with ``setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "job state and checkpoints")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is set
    (local runs and tests); a cluster's own setting always wins."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
