import time
from pathlib import Path

from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    SHUFFLE_CLEANUP_CONF,
    join_aggregate,
    pack_columns,
    checkpoint_and_cleanup,
    unpack_columns,
    update_passthrough_column,
)
from tests.llm.corpus import physical_plan


def test_unpack_restores_passthrough_column_order_with_conflicting_names(spark):
    df = spark.sql(
        "SELECT 1 AS x, 2 AS x, 3 AS `a.b`, 4 AS Result, 5 AS gone, 6 AS text"
    )
    packed_df = update_passthrough_column(
        pack_columns(df, "gone", x=F.col("text") + 1), "text", F.col("x")
    )
    result_df = unpack_columns(packed_df, result=F.lit(8))
    assert (result_df.columns, tuple(result_df.first())) == (
        "x x a.b text result".split(),
        (1, 2, 3, 7, 8),
    )


def test_checkpoint_is_readable_after_shuffle_cleanup(spark):
    def list_shuffle_files():
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    existing_files = list_shuffle_files()
    df = spark.range(100).repartition(3, "id")
    checkpointed_df = checkpoint_and_cleanup(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - existing_files
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
    )
    assert checkpointed_df.count() == 100


def test_join_aggregate_splits_skewed_partitions(spark, configure, many_partitions):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = spark.range(0, 50_000, 1, 8).withColumn("key", F.least("id", F.lit(20)))
    joined_df = join_aggregate(df, df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 50_000 and "skew=true" in physical_plan(
        joined_df
    )
