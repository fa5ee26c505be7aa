import pytest

from shelfcast import cli
from shelfcast.jobs import JOBS
from shelfcast.storage import revisions
from tests.builders import add_files, line
from tests.compare import assert_rows_equal


def test_list_prints_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_run_applies_job_options_and_saves_result(spark, tmp_path):
    data_dir = add_files(
        tmp_path, invoice_lines=[line(), line(stock_code="20002", quantity=9)]
    )
    cli.main(
        [
            "run",
            "fct_daily_sales",
            data_dir,
            "--top-n",
            "1",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select("stock_code"), [("20002",)]
    )


def test_run_rejects_unsupported_job_option(tmp_path):
    with pytest.raises(SystemExit, match="top_n"):
        cli.main(["run", "split_summary", str(tmp_path), "--top-n", "5"])


def test_lists_only_superseded_revisions_for_expiry(spark, tmp_path, capsys):
    for table in ("raw/twice", "raw/twice", "once"):
        revisions.write_parquet(spark.range(1), f"{tmp_path}/{table}")
    (tmp_path / "once" / "revision=2").mkdir()
    assert cli.main(["superseded", str(tmp_path)]) == 0
    assert capsys.readouterr().out.split() == [f"file:{tmp_path}/raw/twice/revision=1"]
