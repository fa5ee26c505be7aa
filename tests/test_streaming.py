"""Tests that streaming output is independent of batch boundaries, arrival order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.storage.changes import AppendTable
from shelfcast.streaming import deliveries, lines, models
from shelfcast.streaming.runner import STATE_STORE_SETTING, TriggerConfig
from tests.builders import TABLE_FIELDS, add_files, batch_line
from tests.compare import assert_equals_sql, assert_rows_equal

STREAMED_TABLES = {
    lines.stream_staging: "line_batches",
    lines.stream_daily_sales: "line_batches",
    lines.stream_top_products: "invoice_lines",
    lines.stream_quality_monitor: "line_batches",
    models.stream_latest_features: "daily_demand",
    models.stream_forecast_errors: "forecast_log",
    models.stream_champions: "challenger_reports",
}
ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)


def drop_last_commit(output_dir: Path, batch_id: int) -> None:
    """Delete the last commit to simulate a crash between a micro-batch's writes and its commit."""
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    assert (commits_dir / str(batch_id)).exists() and not (
        commits_dir / str(batch_id + 1)
    ).exists()
    for name in (str(batch_id), f".{batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_micro_batch_replay_is_idempotent(spark, odd_data, tmp_path, job):
    source_table = STREAMED_TABLES[job]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    for name in TABLE_FIELDS.keys() - {source_table}:
        add_files(input_dir, **{name: pq.read_table(odd_data / f"{name}.parquet")})
    *initial_parts, last_part = map(
        pq.read_table, sorted((odd_data / f"{source_table}.parquet").iterdir())
    )
    for part in initial_parts:
        add_files(input_dir, **{source_table: part})
    job(spark, str(input_dir), str(output_dir), pace=ONE_FILE_PER_TRIGGER)
    drop_last_commit(output_dir, 1)

    add_files(input_dir, **{source_table: last_part})
    assert_equals_sql(
        job(spark, str(input_dir), str(output_dir), pace=ONE_FILE_PER_TRIGGER),
        job,
        odd_data,
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    data_dir = add_files(tmp_path / "data", line_batches=[batch_line(1)])
    add_files(tmp_path / "later", line_batches=[batch_line(2)])
    commits_dir = tmp_path / "out" / "stream_staging" / "checkpoint" / "commits"

    def wait_for_commit(batch_id):
        deadline = time.monotonic() + 120
        while not (commits_dir / str(batch_id)).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(interval="1 second")
        future = pool.submit(
            lines.stream_staging, spark, data_dir, f"{tmp_path}/out", pace=trigger
        )
        try:
            wait_for_commit(0)
            (new_file,) = tmp_path.glob("later/*/*.parquet")
            new_file.rename(Path(data_dir) / "line_batches.parquet" / "later.parquet")
            wait_for_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select("batch_id"), [(1,), (2,)])


def test_files_are_loaded_or_quarantined_exactly_once(spark, tmp_path):
    valid_csv = "Invoice,StockCode,Quantity,InvoiceDate,Price\n1,2,3,,4\n1,2,3,,4"
    # Synthetic CSV, truncated on purpose.
    truncated_csv = valid_csv[:-3]
    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir = add_files(
        input_dir, mirror_files=[(1, "a.csv", valid_csv), (2, "b.csv", truncated_csv)]
    )
    deliveries.stream_source_files(spark, data_dir, str(output_dir))
    drop_last_commit(output_dir, 0)
    add_files(input_dir, mirror_files=[(3, "c.csv", valid_csv)])

    ledger = deliveries.stream_source_files(spark, data_dir, str(output_dir)).drop(
        "first_ts", "last_ts"
    )
    assert_rows_equal(
        ledger, [(1, "loaded", 2), (2, "unreadable", 0), (3, "loaded", 2)]
    )
    tables_dir = output_dir / "stream_source_files"
    assert AppendTable.open(spark, str(tables_dir / "raw_lines")).read().count() == 4
    quarantined_df = AppendTable.open(
        spark, str(tables_dir / "quarantined_files")
    ).read()
    assert_rows_equal(
        quarantined_df.select("file_name", "content"), [("b.csv", truncated_csv)]
    )


def test_champion_state_persists_across_micro_batches(spark, tmp_path):
    def make_report(run_id, mae):
        return run_id, "m", f'{{"mae": {mae}, "trained_at": 0}}'

    input_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    data_dir = add_files(
        input_dir, champion_records=[("m", '{"mae": 10}'), ("idle", '{"mae": 1}')]
    )
    for reports in (
        [make_report(1, 9), make_report(2, "null")],
        [make_report(1, 9), make_report(2, "null"), make_report(3, 8.95)],
    ):
        add_files(input_dir, challenger_reports=reports)
        champions = models.stream_champions(spark, data_dir, str(output_dir))
    assert_rows_equal(champions, [("m", 1, 9.0, 2, 1), ("idle", None, 1.0, 0, 0)])
    quarantined_df = AppendTable.open(
        spark, f"{output_dir}/stream_champions/unusable_reports"
    ).read()
    assert_rows_equal(quarantined_df.select("run_id"), [(2,)])
