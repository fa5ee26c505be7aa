import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.session import build_session
from tests.builders import LINE_FIELDS, TABLE_FIELDS, add_files
from tests.hostile import make_edge_case_tables

NULLABLE_FIELDS = {
    "invoice_lines": LINE_FIELDS,
    "line_batches": LINE_FIELDS,
    "daily_demand": TABLE_FIELDS["daily_demand"],
}
TABLES_ALLOWING_DUPLICATES = (*NULLABLE_FIELDS, "forecast_log", "challenger_reports")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving to expose accidental timestamp conversions.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_option(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs exercise cross-partition logic."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture(scope="session")
def odd_data(data_root, tmp_path_factory) -> Path:
    """Write the sf0.001 tables with extra nulls and duplicates, shuffled into three files each."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(5)
    for name in TABLE_FIELDS:
        rows = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").to_pylist()
        for column in NULLABLE_FIELDS.get(name, ()):
            for row in rng.sample(rows, len(rows) // 50):
                row[column] = None
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        for part in range(3):
            add_files(data_dir, **{name: rows[part::3]})
    return data_dir


@pytest.fixture(scope="session")
def hostile_data(tmp_path_factory) -> Path:
    return Path(
        add_files(tmp_path_factory.mktemp("hostile"), **make_edge_case_tables(seed=2))
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    add_files(data_dir, **dict.fromkeys(TABLE_FIELDS, ()))
    return data_dir
