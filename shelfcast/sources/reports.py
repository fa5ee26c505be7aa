"""Parse JSON training reports containing a run's error metrics, row counts and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import is_finite
from shelfcast.schemas import REPORT_SCHEMA, REPORT_TYPES
from shelfcast.storage import revisions

RUN_SCHEMA = f"run_id bigint, model_key string, {REPORT_SCHEMA}, model_path string"

STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def _with_report_fields(df: DataFrame, *required_fields: str) -> DataFrame:
    """Parse the ``report`` JSON into typed columns and add a ``usable`` flag.

    A report is usable if it is a single valid JSON object with a finite number in each required
    field. Fields of the wrong type are null, as are all fields of an unusable report.
    """
    # Spark stops parsing after the first JSON value. To detect trailing content, wrap the report
    # in an array that ends with a sentinel the report cannot forge.
    sentinel = F.xxhash64("report").cast("string")
    wrapped = F.concat(F.lit("["), "report", F.lit(',"'), sentinel, F.lit('"]'))
    is_valid = F.slice(
        F.from_json(wrapped, "array<string>", STRICT_JSON), 2, 2
    ) == F.array(sentinel)
    fields = F.when(is_valid, F.from_json("report", REPORT_SCHEMA, STRICT_JSON))
    is_usable = F.lit(True)
    for name in required_fields:
        is_usable &= is_finite(F.col(name))
    # The generator blocks predicate pushdown, which would make later filters re-parse the JSON.
    return (
        df.select("*", F.inline(F.array(fields)))
        .withColumn("usable", is_usable)
        .withColumns(
            {name: F.when(F.col("usable"), F.col(name)) for name in REPORT_TYPES}
        )
    )


def parse_runs(reports: DataFrame) -> DataFrame:
    """Parse run reports into typed columns. Usable runs have finite ``mae`` and ``trained_at``."""
    return _with_report_fields(reports, "mae", "trained_at")


def parse_champions(records: DataFrame) -> DataFrame:
    """Return champion records with ``mae`` parsed from the report, or null if it has none."""
    return _with_report_fields(records, "mae").select(
        "model_key", "mae", "report", "model_path"
    )


def write_json_runs(runs: DataFrame, folder: str) -> None:
    """Write parsed runs as JSON Lines to a new revision in ``folder``."""
    revision_path = revisions.next_path(runs.sparkSession, folder)
    runs.select("run_id", "model_key", *REPORT_TYPES, "model_path").write.json(
        revision_path
    )
    revisions.mark_complete(runs.sparkSession, revision_path)


def read_json_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the runs written by ``write_json_runs``."""
    return spark.read.schema(RUN_SCHEMA).json(
        revisions.current_path(spark, folder), mode="FAILFAST"
    )
