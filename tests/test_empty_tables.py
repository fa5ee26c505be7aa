"""Test that every job handles empty input tables."""

import pytest

from shelfcast.jobs import JOBS

SUMMARY_ROW_COUNTS = {
    "weekly_retrain": 1,
    "retrain_from_sources": 1,
    "weekly_retrain_replay": 3,
    "replace_raw_table": 1,
    "build_marts": 4,
    "build_with_declared_checks": 7,
    "rebuild_marts_gated": 3,
    "quality_report": 13,
    "split_summary": 1,
}


@pytest.mark.parametrize("name", JOBS)
def test_only_summary_jobs_return_rows_for_empty_input(spark, empty_data, name):
    assert len(JOBS[name](spark, str(empty_data)).collect()) == SUMMARY_ROW_COUNTS.get(
        name, 0
    )
