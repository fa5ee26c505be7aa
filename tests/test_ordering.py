import random
from itertools import accumulate

from pyspark.sql import functions as F

from shelfcast.operators.ordering import (
    RANGE_COLUMN,
    SortedRanges,
    running_max,
    running_sum,
    with_row_number,
)
from tests.compare import assert_rows_equal


def test_running_aggregates_continue_across_range_partitions(spark, many_partitions):
    rng = random.Random(4)
    sizes = {"a": 3, "hot": 900, "m": 1, "z": 96}
    values = {
        group: [rng.randrange(1000) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, i, value) for group in values for i, value in enumerate(values[group])
    ]
    ranges = SortedRanges.of(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, at int, value long"
        ),
        ["at"],
        ["key"],
    )
    assert (
        ranges.rows.groupBy(RANGE_COLUMN).count().agg(F.max("count")).first()[0] < 250
    )

    running_sum_df = ranges.accumulate({"total": running_sum(F.col("value"))})
    assert_rows_equal(
        running_sum_df.select("key", "at", "total"),
        [
            (group, *pair)
            for group in values
            for pair in enumerate(accumulate(values[group]))
        ],
    )
    running_max_df = ranges.accumulate(
        {"best": running_max(F.col("value"))}, inclusive=False
    )
    assert_rows_equal(
        running_max_df.select("key", "at", "best"),
        [(group, i, max(values[group][:i], default=None)) for group, i, _ in rows],
    )


def test_global_row_numbers_follow_code_point_order(spark, many_partitions):
    codes = ["10", "9", "a", "B", " 9", "", "é", "１", "😀", *map(str, range(100, 200))]
    df = spark.createDataFrame([(code,) for code in codes], "code string")
    expected = [(code, row_number) for row_number, code in enumerate(sorted(codes), 1)]
    assert_rows_equal(with_row_number(df, "number", ["code"]), expected)
