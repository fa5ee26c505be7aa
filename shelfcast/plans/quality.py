"""Jobs that run data quality checks, report failures and quarantine invalid data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.lines import is_sale
from shelfcast.functions.values import null_as_false, nan_as_null
from shelfcast.operators import marts, quality
from shelfcast.operators.quality import Unique, UniqueCombination, standard_checks
from shelfcast.operators.rule_table import run_rule_table
from shelfcast.operators.staging import dropped_lines, stage_sales
from shelfcast.plans.inputs import read_all_lines, read_history, read_sales
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.session import run_concurrently, create_local_df
from shelfcast.sources.tables import read_table
from shelfcast.storage import files
from shelfcast.storage.changes import Inbox
from shelfcast.storage.scratch import job_folder, materialize
from shelfcast.storage.warehouse import REJECTED_LINES, Warehouse

# Tables that support analyst-defined rules.
RULE_RELATIONS = ("invoice_lines", "line_batches", "daily_demand")


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all standard checks on the history and the new batches, and count their failures.

    The overall result is written to ``verdict.json`` for the process that triggers training.
    With ``strict``, a failed result also raises a ``QualityError``.
    """
    lines = read_all_lines(spark, data_dir)
    validation, usage = quality.check_and_aggregate(lines)
    dimension, top_sales = marts.dimension_and_top_sales(stage_sales(lines), usage)
    fact = materialize(marts.daily_units(top_sales))
    validation |= quality.run_checks(
        {"dim_product": dimension, "fct_daily_sales": fact}
    )
    files.write_json(
        spark, f"{job_folder(spark, out_dir)}/verdict.json", validation.summary()
    )
    if strict:
        validation.require_passed()
    results = [
        {
            "relation_name": check.relation,
            "rule_kind": check.kind,
            "column_names": ",".join(check.columns),
            "failures": failure_count,
            "passed": failure_count == 0,
        }
        for check, failure_count in validation.failures.items()
    ]
    return create_local_df(
        spark,
        results,
        "relation_name string, rule_kind string, column_names string, "
        "failures bigint, passed boolean",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw lines with missing required values, with one row per value to fix."""
    failed_df = quality.failing_rows(
        read_all_lines(spark, data_dir), standard_checks("transactions")
    )
    return failed_df.select(
        "failed_column",
        "batch_id",
        "invoice",
        "stock_code",
        "quantity",
        "invoice_ts",
        "price",
    )


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-range raw quantities and prices, flagging those that still reach staging."""
    checks = standard_checks("stg_transactions")
    failed_value = F.coalesce(
        *[
            F.when(F.col("failed_column") == check.column, F.col(check.column))
            for check in checks
        ]
    )
    return quality.failing_rows(read_all_lines(spark, data_dir), checks).select(
        "failed_column",
        failed_value.cast("double").alias("failed_value"),
        "batch_id",
        "invoice",
        "stock_code",
        "invoice_ts",
        null_as_false(is_sale()).alias("reaches_staging"),
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that several products share, a sign of mistyped or duplicate codes."""
    dimension = marts.product_dimension(read_sales(spark, data_dir))
    duplicates = quality.find_duplicate_keys(
        dimension,
        Unique("dim_product", "description"),
        F.min("stock_code").alias("first_code"),
        F.max("stock_code").alias("last_code"),
    )
    return duplicates.withColumnRenamed("n_rows", "n_codes")


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product-day keys in depot-reported demand and count their distinct values."""
    has_null = F.bool_or(F.isnull("units_sold")).cast("int")
    return quality.find_duplicate_keys(
        read_table(spark, data_dir, "daily_demand"),
        UniqueCombination("daily_demand", PRODUCT_DAY),
        (F.count_distinct("units_sold") + has_null).alias("n_values"),
    )


def rule_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyst-defined rules in ``quality_rules`` and count failures per rule."""
    relations = {name: read_table(spark, data_dir, name) for name in RULE_RELATIONS}
    return run_rule_table(read_table(spark, data_dir, "quality_rules"), relations)


def batch_quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append valid batches to the raw table, quarantine invalid ones, and return check results.

    Writes are idempotent and batches are quarantined in full. If an invalid line arrives late for
    a previously accepted batch, the entire batch moves to quarantine.
    """
    folder = job_folder(spark, out_dir)
    batches = read_table(spark, data_dir, "line_batches")
    batch_results = materialize(quality.validate_batches(batches))
    accepted, rejected = quality.split_batches(batches, batch_results)
    raw = Inbox(spark, f"{folder}/raw_batches", batches.schema, "batch_id")
    quarantine = Inbox(
        spark, f"{folder}/quarantined_batches", batches.schema, "batch_id"
    )
    if raw.rows.changes():
        raw.rows.remove(batch_results.filter(~F.col("accepted")).select("batch_id"))
    run_concurrently(
        spark,
        [
            lambda: raw.take_in(nan_as_null(accepted)),
            lambda: quarantine.take_in(rejected),
        ],
    )
    return batch_results


def rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every line dropped during cleaning, along with all the rules it violates."""
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    lines = read_history(spark, data_dir)
    return warehouse.replace(REJECTED_LINES, dropped_lines(lines))
