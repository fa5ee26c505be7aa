"""Synthetic text generators and shared helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable
from importlib.resources import files
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import create_local_df
from tests.compare import run_sql

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi nu pe ra si tu vo wé xü ze bra cho fli gno".split()
FUNCTION_WORDS = "the of and to in is".split()

# Column names that the operators use internally or that require escaping.
CONFLICTING_COLUMN_NAMES = (
    "_own0_61 doc variant key start count shard slot tie words bucket a.b `x`".split()
)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate a synthetic word sequence that differs for each seed."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from tuples, coalesced to at most three partitions."""
    columns = re.findall(r"(?:^|, )(\w+) ", schema)
    return create_local_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)
        ],
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.collect()
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def table_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def sql_rows(name: str, data_dir: Path) -> list[tuple]:
    """Run the named SQL file from `shelfcast.llm` against `data_dir` and return its rows."""
    statement = (files("shelfcast.llm") / "sql" / f"{name}.sql").read_text()
    return list(zip(*run_sql(statement, data_dir).to_pydict().values()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
