"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_FILE = 500_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/shelfcast-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir`` if given, else a new scratch directory."""
    if out_dir:
        return str(out_dir).rstrip("/")
    scratch_dir = scratch_folder(spark)
    logger.info("no output folder given; writing to %s", scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once for reuse, as a reliable checkpoint that survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so that readers can prune columns and partitions.

    Rows per file are capped, so the files can be read in parallel even if one task wrote them all.
    """
    spark = rows.sparkSession
    scratch_dir = scratch_folder(spark)
    rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *partition_by
    ).parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
