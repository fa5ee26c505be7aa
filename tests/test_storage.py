from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.session import create_local_df
from shelfcast.storage import files, revisions
from shelfcast.storage.changes import AppendTable, Inbox, KeyedTable
from shelfcast.storage.progress import RunProgress
from shelfcast.storage.scratch import job_folder
from shelfcast.storage.warehouse import Warehouse
from tests.compare import assert_rows_equal

SCHEMA = "key string, value bigint"


def make_key_value_df(spark, mapping):
    return create_local_df(
        spark, [{"key": key, "value": value} for key, value in mapping.items()], SCHEMA
    )


def test_job_folder_defaults_to_unique_path_under_checkpoint_dir(spark):
    first = job_folder(spark, None)
    second = job_folder(spark, None)
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert job_folder(spark, "/somewhere/") == "/somewhere"


def test_default_job_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        job_folder(SimpleNamespace(sparkContext=context, conf={}), None)


def test_uncommitted_change_is_ignored_and_its_id_is_reused(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path), SCHEMA, "key")
    inbox.take_in(make_key_value_df(spark, {"a": 1}))
    inbox.take_in(make_key_value_df(spark, {"b": 2}))
    (tmp_path / "change=2" / "revision=1" / "_SUCCESS").unlink()
    assert_rows_equal(inbox.rows.read(), [("a", 1)])

    for _ in range(2):
        inbox.take_in(make_key_value_df(spark, {"a": 9, "c": 3}))
    assert inbox.rows.changes() == [1, 2]
    assert_rows_equal(inbox.rows.read(), [("a", 1), ("a", 9), ("c", 3)])


def test_compaction_supersedes_old_changes(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA, compact_every=2)
    for change_id in [*range(8), 7]:
        table.write(make_key_value_df(spark, {str(change_id): change_id}), change_id)
    table.remove(make_key_value_df(spark, {"2": 0, "7": 0}).select("key"))

    superseded = set(revisions.find_superseded(spark, str(tmp_path)))
    in_use = {Path(path).parent.parent.name for path in table.read().inputFiles()}
    assert in_use == {"change=0", "changes=1-4", "changes=5-6", "change=7"}
    assert {
        path.name for path in tmp_path.iterdir() if f"file:{path}" not in superseded
    } == in_use
    assert table.changes() == list(range(8))
    assert_rows_equal(table.read(before=4).select("value"), [(0,), (1,), (3,)])
    assert_rows_equal(
        table.read_changes([4, 5, 6, 7]), [("4", 4, 4), ("5", 5, 5), ("6", 6, 6)]
    )


def test_reader_lists_all_changes_regardless_of_compaction_interval(spark, tmp_path):
    for change_id in range(1, 4):
        AppendTable(spark, str(tmp_path), SCHEMA).write(
            make_key_value_df(spark, {"a": change_id}), change_id
        )
    assert AppendTable(spark, str(tmp_path), SCHEMA, compact_every=2).changes() == [
        1,
        2,
        3,
    ]


def test_snapshot_rewrites_only_modified_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], F.length("key"), snapshot_every=1
    )
    updates = [
        {"a": 0, "b": 0, "aa": 0, "aaa": 0},
        {"a": 1, "aa": 1},
        {},
        {"b": 3, "aaaa": 3},
    ]
    for change_id, update in enumerate(updates):
        table.upsert(make_key_value_df(spark, update), change_id)
    rewritten_partitions = {
        path.name for path in tmp_path.glob("snapshots/change=3/*/part=*")
    }
    assert rewritten_partitions == {"part=1", "part=4"}
    assert_rows_equal(
        table.read(), [("a", 1), ("b", 3), ("aa", 1), ("aaa", 0), ("aaaa", 3)]
    )
    keys_df = make_key_value_df(spark, {"b": 0, "aaa": 0}).select("key")
    assert_rows_equal(table.lookup(keys_df, before=4), [("b", 3), ("aaa", 0)])


def test_upserts_match_dict_semantics_across_snapshots_and_replays(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    updates = [
        {"a": 0, "b": 0, None: 0},
        {"a": 1},
        {"a": 2, None: 2},
        {"c": 3},
        {},
        {"b": 5},
    ]
    expected = {}
    for change_id, update in enumerate(updates):
        table.upsert(make_key_value_df(spark, update), change_id)
        assert_rows_equal(table.read(before=change_id), expected.items())
        keys_df = make_key_value_df(spark, {"a": 0, "c": 0}).select("key")
        expected_matches = [
            (key, value) for key, value in expected.items() if key in ("a", "c")
        ]
        assert_rows_equal(table.lookup(keys_df, before=change_id), expected_matches)
        expected |= update
    table.upsert(make_key_value_df(spark, updates[-1]), 5)

    assert_rows_equal(table.read(), expected.items())
    assert_rows_equal(table.written_after(2), [("b", 5), ("c", 3)])
    assert not any("upserts/change=0" in path for path in table.read().inputFiles())


def test_replaced_table_is_readable_after_catalog_entry_is_dropped(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    with pytest.raises(FileNotFoundError):
        warehouse.read("raw.numbers")
    warehouse.replace("raw.numbers", spark.range(5))
    warehouse.replace("raw.numbers", make_key_value_df(spark, {"a": 1}))
    Warehouse(spark, str(tmp_path / "other")).replace("raw.numbers", spark.range(2))
    assert_rows_equal(spark.table(warehouse.catalog_name("raw.numbers")), [("a", 1)])

    spark.sql(f"DROP TABLE {warehouse.catalog_name('raw.numbers')}")
    assert_rows_equal(warehouse.read("raw.numbers"), [("a", 1)])


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace("raw.numbers", spark.range(3))
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace("raw.numbers", failing_df)
    assert warehouse.read("raw.numbers").count() == 3
    assert spark.table(warehouse.catalog_name("raw.numbers")).count() == 3

    updated_df = warehouse.replace(
        "raw.numbers", warehouse.read("raw.numbers").union(spark.range(1))
    )
    assert updated_df.count() == 4


def test_writing_revision_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    first_revision = revisions.write_parquet(spark.range(2), str(tmp_path))
    (tmp_path / "revision=9").mkdir()
    revisions.write_parquet(spark.range(5), str(tmp_path))
    assert revisions.current_path(spark, str(tmp_path)).endswith("/revision=10")
    assert (
        first_revision.count(),
        revisions.read_parquet(spark, str(tmp_path)).count(),
    ) == (2, 5)
    assert (tmp_path / "notes.txt").exists()


def test_replace_refuses_to_overwrite_unrelated_managed_table(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs_raw")
    spark.range(2).write.saveAsTable("theirs_raw.numbers")
    with pytest.raises(ValueError, match="another catalog prefix"):
        Warehouse(spark, str(tmp_path), "theirs_").replace(
            "raw.numbers", spark.range(5)
        )
    assert spark.table("theirs_raw.numbers").count() == 2


def test_truncated_json_file_is_treated_as_missing(spark, tmp_path):
    # Synthetic JSON, truncated on purpose.
    (tmp_path / "cut.json").write_text('{"a": ')
    files.write_json(spark, f"{tmp_path}/new/whole.json", {"a": "é"})
    assert files.read_json(spark, f"{tmp_path}/new/whole.json") == {"a": "é"}
    assert files.read_json(spark, f"{tmp_path}/cut.json") is None
    assert files.read_json(spark, f"{tmp_path}/absent.json") is None


def test_rerunning_stage_invalidates_downstream_stages(spark, tmp_path):
    def run_stages(stage_names, restart_at=None):
        progress = RunProgress(spark, str(tmp_path), restart_at)
        executed = []
        for name in stage_names:
            progress.stage(name, lambda name=name: executed.append(name))
        return "".join(executed)

    assert run_stages("ab") == "ab"
    assert run_stages("abc") == "c"
    assert run_stages("ab", restart_at="b") == "b"
    assert run_stages("abc") == "c"
    assert run_stages("abc") == ""
