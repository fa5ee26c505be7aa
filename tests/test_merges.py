"""Check that merges match a full rebuild regardless of batch order, reruns or interruptions."""

import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.incremental.features import FeatureTable
from shelfcast.operators.features import rows_with_full_lags
from shelfcast.operators.marts import daily_units
from shelfcast.operators.staging import dated_sales
from shelfcast.plans import merges
from shelfcast.plans.inputs import read_all_lines
from shelfcast.storage.changes import KeyedTable
from tests.builders import add_files, batch_line, day, line, moment
from tests.compare import assert_equals_sql, assert_rows_equal
from tests.scans import recorded_scans

MERGES = [
    merges.merge_daily_sales,
    merges.merge_dim_product,
    merges.refresh_feature_frame,
]


@pytest.mark.parametrize("job", MERGES)
def test_interrupted_merge_resumes_and_rerun_is_noop(
    spark, odd_data, tmp_path, monkeypatch, job
):
    batches = pq.read_table(odd_data / "line_batches.parquet")
    is_early = pc.field("batch_id") <= 4
    is_late = pc.field("batch_id") > 8
    input_path = tmp_path / "data"
    out_dir = tmp_path / "out"
    history = pq.read_table(odd_data / "invoice_lines.parquet")
    data_dir = add_files(
        input_path, invoice_lines=history, line_batches=batches.filter(is_late)
    )
    job(spark, data_dir, str(out_dir))

    def raise_interrupted(*_):
        raise InterruptedError

    add_files(input_path, line_batches=batches.filter(is_early))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        job(spark, data_dir, str(out_dir))

    add_files(input_path, line_batches=batches.filter(~is_early & ~is_late))
    job(spark, data_dir, str(out_dir))
    written_paths = sorted(out_dir.rglob("*"))
    assert_equals_sql(job(spark, data_dir, str(out_dir)), job, odd_data)
    assert sorted(out_dir.rglob("*")) == written_paths


def test_order_count_deduplicates_invoices_across_batches(spark, tmp_path):
    data_dir = add_files(
        tmp_path,
        invoice_lines=[line()],
        line_batches=[
            batch_line(1),
            batch_line(1, invoice="2"),
            batch_line(2, invoice="2"),
        ],
    )
    assert_rows_equal(
        merges.merge_daily_sales(spark, data_dir),
        [("10001", day(0), 8.0, 12.0, 2, "updated")],
    )


def test_refreshed_feature_table_matches_rebuild(spark, odd_data, tmp_path):
    merges.refresh_feature_frame(spark, str(odd_data), str(tmp_path))
    rebuilt_df = rows_with_full_lags(
        daily_units(dated_sales(read_all_lines(spark, str(odd_data))))
    )
    stored_df = FeatureTable(spark, str(tmp_path / "feature_frame")).rows.read()
    assert_rows_equal(stored_df, rebuilt_df.collect())


@pytest.mark.parametrize("job", MERGES)
def test_batch_split_across_runs_matches_rebuild(spark, empty_data, tmp_path, job):
    shutil.copytree(empty_data, tmp_path / "data")
    history = [line(invoice_ts=moment(n), description=str(n)) for n in range(30)]
    duplicate_line = batch_line(1, invoice="2", invoice_ts=moment(29))
    data_dir = add_files(
        tmp_path / "data", invoice_lines=history, line_batches=[duplicate_line]
    )
    job(spark, data_dir, str(tmp_path))
    add_files(
        tmp_path / "data", line_batches=[duplicate_line, batch_line(1, invoice="3")]
    )
    assert_equals_sql(job(spark, data_dir, str(tmp_path)), job, data_dir)


def test_merge_with_late_arriving_line_scans_only_affected_month_partitions(
    spark, tmp_path
):
    history = [line(invoice_ts=moment(n)) for n in range(0, 360, 10)]
    data_dir = add_files(tmp_path / "data", invoice_lines=history, line_batches=[])
    merges.merge_daily_sales(spark, data_dir, str(tmp_path))
    batch = [batch_line(1), batch_line(1, invoice_ts=moment(350))]
    add_files(tmp_path / "data", line_batches=batch)
    with recorded_scans(spark, "/change=0/") as scans:
        merges.merge_daily_sales(spark, data_dir, str(tmp_path))
    assert [scan["number of partitions read"] for scan in scans] == ["2", "2"]
