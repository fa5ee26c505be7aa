"""Idempotent appends and upserts on plain Parquet.

Parquet has no transactions, so each write goes to its own numbered directory, and readers only
see committed ones. Rewriting a change ID supersedes only that directory, which makes job retries
and micro-batch replays safe. A table supports one writer at a time.

A table can be partitioned, for example by month, on an integer expression of its key. A change
then reads and rewrites only the affected partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.broadcasts import broadcast_if_small, semi_join_keys
from shelfcast.operators.ordering import first_per_group
from shelfcast.session import create_local_df
from shelfcast.storage import files, revisions
from shelfcast.storage.scratch import materialize

COMPACT_EVERY = 16
SNAPSHOT_EVERY = 16
PARTITION_COLUMN = "part"


class AppendTable:
    """A table appended to in changes numbered from 1. Change 0 holds the initial load, if any.

    Every ``compact_every`` changes, older changes are compacted into one directory, and ranges of
    similar length are merged. The number of directories per read therefore grows logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_expr: Column | None = None,
        compact_every: int = COMPACT_EVERY,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.part = partition_expr
        self.compact_every = compact_every

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "AppendTable":
        """Open an existing unpartitioned table, inferring the schema from its files."""
        return cls(
            spark, path, revisions.read_parquet(spark, f"{path}/change=*").schema
        )

    def changes(self, before: int | None = None) -> list[int]:
        """Return the committed change IDs in ascending order."""
        return [
            n
            for id_range in self._folders()
            for n in id_range
            if before is None or n < before
        ]

    def next_change(self) -> int:
        """Return the next unused change ID, starting at 1."""
        return max(self.changes(), default=0) + 1

    def parts_of(self, df: DataFrame) -> list[int] | None:
        """Return the distinct partitions of the given rows or keys, or None if unpartitioned."""
        if self.part is None:
            return None
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def write(self, df: DataFrame, change_id: int, *, dealt: bool = False) -> DataFrame:
        """Write ``df`` as the next change, or rewrite the last one, and return the stored rows.

        Set ``dealt`` to skip the shuffle if ``df`` is already distributed by table partition.
        """
        self._compact(before=change_id)
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        return _write_partitions(
            typed_df, self.part, f"{self.path}/change={change_id}", dealt
        )

    def remove(self, keys_df: DataFrame) -> None:
        """Delete rows matching the materialized keys by rewriting the affected directories."""
        matched_df = (
            semi_join_keys(self.read_changes(self.changes()), keys_df)
            .select("change")
            .distinct()
        )
        affected_ids = {change_id for (change_id,) in matched_df.collect()}
        for id_range, revision_dir in self._folders().items():
            if not affected_ids.isdisjoint(id_range):
                remaining_df = self.read_changes(id_range).join(
                    broadcast_if_small(keys_df), keys_df.columns, "anti"
                )
                remaining_df = (
                    remaining_df if len(id_range) > 1 else remaining_df.drop("change")
                )
                _write_partitions(
                    remaining_df, self.part, revision_dir.rpartition("/")[0]
                )

    def read(
        self, before: int | None = None, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to earlier changes or to the given partitions."""
        return self.read_changes(self.changes(before), partitions).drop("change")

    def read_changes(
        self, change_ids: Sequence[int], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read consecutive changes, with each row's change ID in a ``change`` column."""
        schema = StructType(list(self.schema)).add("change", "long")
        if not change_ids:
            return create_local_df(self.spark, [], schema)
        first_id, last_id = change_ids[0], change_ids[-1]
        revision_dirs = [
            revision_dir
            for id_range, revision_dir in self._folders().items()
            if id_range.start <= last_id and first_id < id_range.stop
        ]
        df = _read_partitions(
            self.spark, schema, revision_dirs, self.part is not None, partitions
        )
        return df.filter(F.col("change").between(first_id, last_id)).select(
            *schema.names
        )

    def _folders(self) -> dict[range, str]:
        """Return the active revision directories, keyed and sorted by change ID range."""
        compacted_dirs = {
            revisions.parse_change_range(revision_dir): revision_dir
            for revision_dir in revisions.list_complete(
                self.spark, f"{self.path}/changes=*"
            )
        }
        active_dirs, next_id = {}, 1
        for id_range in sorted(compacted_dirs, key=lambda r: (r.start, -r.stop)):
            if id_range.start == next_id:
                active_dirs[id_range], next_id = compacted_dirs[id_range], id_range.stop
        # List only change 0 and the IDs after the compacted ranges, until one is missing.
        while True:
            id_pattern = ",".join(
                map(str, (0, *range(next_id, next_id + self.compact_every)))
            )
            for revision_dir in revisions.list_complete(
                self.spark, f"{self.path}/change={{{id_pattern}}}"
            ):
                active_dirs[revisions.parse_change_range(revision_dir)] = revision_dir
            next_id += self.compact_every
            if range(next_id - 1, next_id) not in active_dirs:
                return dict(sorted(active_dirs.items(), key=lambda item: item[0].start))

    def _compact(self, before: int) -> None:
        if before <= self.compact_every:
            return
        compacted_ranges = [
            id_range for id_range in self._folders() if len(id_range) > 1
        ]
        first_id = compacted_ranges[-1].stop if compacted_ranges else 1
        if before - first_id < self.compact_every:
            return
        while compacted_ranges and len(compacted_ranges[-1]) <= before - first_id:
            first_id = compacted_ranges.pop().start
        df = self.read_changes(range(first_id, before)).hint("rebalance")
        _write_partitions(df, self.part, f"{self.path}/changes={first_id}-{before - 1}")


def _write_partitions(
    df: DataFrame, partition_expr: Column | None, directory: str, dealt: bool = False
) -> DataFrame:
    if partition_expr is None:
        return revisions.write_parquet(df, directory)
    output_df = df.withColumn(PARTITION_COLUMN, partition_expr.cast("int"))
    # Rebalance to write one file per small partition and split large partitions across tasks.
    output_df = output_df if dealt else output_df.hint("rebalance", PARTITION_COLUMN)
    return revisions.write_parquet(output_df, directory, PARTITION_COLUMN).drop(
        PARTITION_COLUMN
    )


def _read_partitions(
    spark: SparkSession,
    schema: StructType,
    revision_dirs: Iterable[str],
    is_partitioned: bool,
    partitions: Sequence[int] | None,
) -> DataFrame:
    """Read revisions into one DataFrame, using a single scan per table and directory type."""
    schema = (
        StructType(list(schema)).add(PARTITION_COLUMN, "integer")
        if is_partitioned
        else schema
    )
    dirs_by_prefix = {}
    for revision_dir in revision_dirs:
        dirs_by_prefix.setdefault(revision_dir.rsplit("=", 2)[0], []).append(
            revision_dir
        )
    scans = [
        spark.read.schema(schema)
        .option("basePath", prefix.rpartition("/")[0])
        .parquet(*dirs)
        for prefix, dirs in dirs_by_prefix.items()
    ]
    df = reduce(DataFrame.union, [scan.select(*schema.names) for scan in scans])
    return (
        df
        if partitions is None
        else df.filter(F.col(PARTITION_COLUMN).isin(partitions))
    )


class Inbox:
    """An append table that ingests each row of a growing source once, however its batch arrives.

    A ledger records each stored batch's row count and order-independent checksum. A batch that no
    longer matches is compared row by row, counting duplicates, and only its new rows are appended.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType, id_column: str
    ):
        self.id_column = id_column
        self.rows = AppendTable(spark, path, schema)
        stats_schema = StructType.fromDDL("n_rows bigint, digest decimal(38,0)")
        self._ledger = AppendTable(
            spark,
            f"{path}/ledger",
            StructType([self.rows.schema[id_column], *stats_schema]),
        )

    def take_in(self, source_df: DataFrame) -> None:
        """Append any source rows that have not been ingested yet as the next change."""
        source_df = source_df.select(*self.rows.schema.names)
        if self.rows.changes():
            self._complete_ledger()
            stored_stats_df = (
                self._ledger.read().groupBy(self.id_column).sum("n_rows", "digest")
            )
            changed_ids_df = materialize(
                self._tally(source_df).subtract(stored_stats_df).select(self.id_column)
            )
            source_df = semi_join_keys(source_df, changed_ids_df)
            if not semi_join_keys(self._ledger.read(), changed_ids_df).isEmpty():
                source_df = materialize(
                    source_df.exceptAll(
                        semi_join_keys(self.rows.read(), changed_ids_df)
                    )
                )
            if changed_ids_df.isEmpty() or source_df.isEmpty():
                return
        self.rows.write(source_df, self.rows.next_change())
        self._complete_ledger()

    def _complete_ledger(self) -> None:
        """Backfill missing ledger entries, including any that an interrupted run failed to write."""
        for change_id in self.rows.changes()[len(self._ledger.changes()) :]:
            self._ledger.write(
                self._tally(self.rows.read_changes([change_id])), change_id
            )

    def _tally(self, df: DataFrame) -> DataFrame:
        row_hash = F.xxhash64(*self.rows.schema.names).cast("decimal(38,0)")
        return df.groupBy(self.id_column).agg(
            F.count("*").alias("n_rows"), F.sum(row_hash).alias("digest")
        )


class KeyedTable:
    """A merge-on-read table with the latest row per key. An upsert writes only its input rows.

    Every ``snapshot_every`` changes, the current rows of the affected partitions are also written
    as a snapshot, so a read never has to merge more than that many upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key_columns: Sequence[str],
        partition_expr: Column | None = None,
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.spark = spark
        self.keys = list(key_columns)
        self.part = partition_expr
        self.snapshot_every = snapshot_every
        self._upserts = AppendTable(spark, f"{path}/upserts", schema, partition_expr)
        self._snapshots = f"{path}/snapshots"

    def changes(self, before: int | None = None) -> list[int]:
        """Return the change IDs of committed upserts in ascending order."""
        return self._upserts.changes(before)

    def upsert(self, df: DataFrame, change_id: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the stored rows."""
        stored_df = self._upserts.write(df, change_id)
        if change_id and change_id % self.snapshot_every == 0:
            self._take_snapshot(change_id)
        return stored_df

    def read(
        self, before: int | None = None, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, as of now or as they were before the given change."""
        base_df, delta_ids = self._layers(before, partitions)
        base_df = base_df.drop("change")
        if not delta_ids:
            return base_df
        # The base is much larger than the deltas, so anti-join it instead of ranking its rows.
        updates_df = self._newest(
            self._upserts.read_changes(delta_ids, partitions), len(delta_ids)
        )
        join_condition = [base_df[key].eqNullSafe(updates_df[key]) for key in self.keys]
        return base_df.join(updates_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys_df`` on some or all key columns.

        Partitions are pruned and rows are filtered before the merge, so a small lookup never
        shuffles the table.
        """
        if not self.changes(before):
            return self._upserts.read(before)
        partitions = self._upserts.parts_of(keys_df)
        base_df, delta_ids = self._layers(before, partitions)
        combined_df = base_df.unionByName(
            self._upserts.read_changes(delta_ids, partitions)
        )
        return self._newest(semi_join_keys(combined_df, keys_df), 1 + len(delta_ids))

    def written_after(self, change_id: int) -> DataFrame:
        """Return the latest row for each key upserted after the given change."""
        delta_ids = [n for n in self.changes() if n > change_id]
        return self._newest(self._upserts.read_changes(delta_ids), len(delta_ids))

    def _take_snapshot(self, change_id: int) -> None:
        """Write the affected partitions, then the index of each partition's latest snapshot."""
        snapshot_id, index = self._last_snapshot(self.changes(before=change_id))
        affected_partitions = self._upserts.parts_of(
            self._upserts.read_changes(range(snapshot_id + 1, change_id + 1))
        )
        snapshot_dir = f"{self._snapshots}/change={change_id}"
        _write_partitions(
            self.read(change_id + 1, affected_partitions), self.part, snapshot_dir
        )
        index |= dict.fromkeys(affected_partitions or (), change_id)
        files.write_json(
            self.spark, f"{snapshot_dir}/index.json", {"parts": list(index.items())}
        )

    def _last_snapshot(self, change_ids: Sequence[int]) -> tuple[int, dict[int, int]]:
        """Return the ID and index of the last committed snapshot in ``change_ids``, or (0, {})."""
        for change_id in reversed(change_ids):
            if change_id and change_id % self.snapshot_every == 0:
                path = f"{self._snapshots}/change={change_id}/index.json"
                if index := files.read_json(self.spark, path):
                    return change_id, dict(index["parts"])
        return 0, {}

    def _layers(
        self, before: int | None, partitions: Sequence[int] | None
    ) -> tuple[DataFrame, list[int]]:
        """Return the base rows (latest snapshot, else first upsert) and the later change IDs."""
        change_ids = self.changes(before)
        snapshot_id, index = self._last_snapshot(change_ids)
        initial_df = self._upserts.read_changes(change_ids[:1], partitions)
        if not snapshot_id:
            return initial_df, change_ids[1:]

        snapshot_ids = sorted({snapshot_id, *index.values()})
        snapshot_dirs = [
            revisions.current_path(self.spark, f"{self._snapshots}/change={n}")
            for n in snapshot_ids
        ]
        base_df = _read_partitions(
            self.spark,
            initial_df.schema,
            snapshot_dirs,
            self.part is not None,
            partitions,
        )
        if self.part is not None:
            latest_versions = [
                f"{partition}@{change_id}" for partition, change_id in index.items()
            ]
            unchanged_df = initial_df.filter(~self.part.isin(list(index)))
            base_df = base_df.filter(
                F.concat_ws("@", PARTITION_COLUMN, "change").isin(latest_versions)
            )
            base_df = base_df.select(initial_df.columns).unionByName(unchanged_df)
        return base_df.select(initial_df.columns), [
            n for n in change_ids if n > snapshot_id
        ]

    def _newest(self, df: DataFrame, n_changes: int) -> DataFrame:
        if n_changes > 1:
            df = first_per_group(df, self.keys, [F.desc("change")])
        return df.drop("change")
