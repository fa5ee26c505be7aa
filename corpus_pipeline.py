"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage consumes the full output of the previous one. Its result is written to Parquet and read
back, so losing an executor recomputes at most part of one stage. This module belongs to
``shelfcast.llm``, whose operators define how edge-case rows are handled. Extra columns pass through
every stage, and an empty input produces an empty output.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import byte_bpe, jaccard_join, mixing, quality_rules, suffix_dedup
from shelfcast.llm.frames import pack_columns, unpack_columns, update_passthrough_column
from shelfcast.llm.inputs import repartition_small_table
from shelfcast.llm.queries import CURRICULUM
from shelfcast.sources.tables import read_table
from shelfcast.storage.scratch import job_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return unpack_columns(
        quality_rules.apply_quality_rules(_pack_columns(docs, "text")).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact or near duplicates."""
    return jaccard_join.drop_near_duplicates(repartition_small_table(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier 100-byte substrings, and drop documents that this leaves blank."""
    deduped = suffix_dedup.remove_duplicate_substrings(
        _pack_columns(docs, "doc_id", "text", "n_chars")
    )
    is_unchanged = F.col("n_removed") == 0
    text = F.col("kept_text")
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(text))
    filtered = deduped.filter(is_unchanged | text.rlike(r"\S"))
    return unpack_columns(
        update_passthrough_column(
            update_passthrough_column(filtered, "text", text), "n_chars", n_chars
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum, at most twice each, in training order."""
    plan = mixing.plan_mix(
        _pack_columns(docs, "doc_id", "text", "source"),
        mixing.round_robin_schedules(CURRICULUM),
    )
    return unpack_columns(mixing.expand_in_training_order(plan))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, and flag whether they decode to the original.

    ``mix_file`` and ``mix_row`` record the row's position in the stored mix, so sorting by them
    gives the training order. They are null for documents not read directly from Spark output files.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.xxhash64(text.cast("binary"))
    packed = pack_columns(
        docs, "text", text=text, digest=digest, **_file_position_columns(docs)
    )
    return unpack_columns(
        byte_bpe.encode(repartition_small_table(packed), round_trip=True),
        "mix_file",
        "mix_row",
        "ids",
        n_tokens=F.size("ids").cast("long"),
        round_trips=F.xxhash64("decoded") == F.col("digest"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table of a data folder and return the final output.

    Each stage writes to a new folder under ``out_dir``, by default in the shared checkpoint folder.
    """
    folder = job_folder(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _pack_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's required columns, and pack all columns under collision-free names."""
    return pack_columns(
        repartition_small_table(docs),
        **{name: F.col(name) for name in required_columns},
    )


def _file_position_columns(docs: DataFrame) -> dict[str, Column]:
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        metadata = F.lit(None).cast("struct<file_name: string, row_index: long>")
    part_number = F.regexp_extract(metadata["file_name"], r"^part-(\d+)", 1).try_cast(
        "int"
    )
    return {"mix_file": part_number, "mix_row": metadata["row_index"]}
