"""Build and validate the warehouse: the raw table, the staging view and both marts."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators import marts, quality
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.quality import (
    AcceptedRange,
    Check,
    NotNull,
    Unique,
    UniqueCombination,
    Verdict,
    run_checks,
    standard_checks,
)
from shelfcast.operators.staging import stage_sales, staging_statement
from shelfcast.plans.inputs import read_history, read_sales
from shelfcast.schemas import LINE_COLUMNS, LINE_TYPES, PRODUCT_DAY, to_ddl
from shelfcast.session import run_concurrently, create_local_df
from shelfcast.sources.headers import normalise
from shelfcast.sources.tables import read_table, stack
from shelfcast.storage import files
from shelfcast.storage.scratch import job_folder, materialize
from shelfcast.storage.warehouse import (
    DIM_PRODUCT,
    FCT_ALL_DAILY_SALES,
    FCT_DAILY_SALES,
    RAW_TRANSACTIONS,
    STAGING_VIEW,
    STG_TRANSACTIONS,
    Warehouse,
    publish_view,
)

logger = logging.getLogger(__name__)

RELATIONS = ("transactions", "stg_transactions", "dim_product", "fct_daily_sales")

# Checks requested by the planners in addition to the standard ones, keyed by rule ID.
PLANNERS_CHECKS: Mapping[int, Check] = {
    1: AcceptedRange("transactions", "customer_id", min_value=1),
    2: AcceptedRange("stg_transactions", "revenue", min_value=0, inclusive=False),
    3: AcceptedRange("stg_transactions", "price", max_value=10_000),
    4: NotNull("dim_product", "description"),
    5: Unique("dim_product", "description"),
    6: AcceptedRange("fct_daily_sales", "units_sold", max_value=1_000),
    7: AcceptedRange("fct_daily_sales", "n_orders", min_value=1),
}


@dataclass(frozen=True)
class RelationOutcome:
    """Build result for one relation, with status 'passed', 'failed' or 'skipped'."""

    relation_name: str
    status: str = "skipped"
    n_rows: int | None = None
    failed_checks: int | None = None

    @classmethod
    def of(cls, name: str, verdict: Verdict) -> "RelationOutcome":
        """Extract the named relation's outcome from a build's check results."""
        if name not in verdict.n_rows:
            return cls(name)
        n_failed = len(verdict.problems(name))
        return cls(
            name, "failed" if n_failed else "passed", verdict.n_rows[name], n_failed
        )


def relation_schemas(spark: SparkSession) -> dict[str, StructType]:
    """Return the schema of each relation in ``RELATIONS``, for validating user-defined rules."""
    lines = create_local_df(spark, [], to_ddl(LINE_TYPES))
    sales = stage_sales(lines)
    relation_dfs = (
        lines,
        sales,
        marts.product_dimension(sales),
        marts.daily_sales(sales),
    )
    return {name: df.schema for name, df in zip(RELATIONS, relation_dfs)}


def raw_lines(
    lines: DataFrame, time_format: str | None = None, keep_extra_columns: bool = False
) -> DataFrame:
    """Normalise invoice lines from any source to the raw table schema, without filtering rows."""
    normalised = normalise(lines, time_format)
    return normalised if keep_extra_columns else normalised.select(*LINE_COLUMNS)


def load_raw(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the raw table with the eight invoice line columns and return the stored table."""
    return warehouse.replace(RAW_TRANSACTIONS, raw_lines(lines))


def build_from_stored(
    warehouse: Warehouse,
    raw_path: str,
    top_n: int = TOP_PRODUCTS,
    custom_checks: Sequence[Check] = (),
    checked: tuple[Verdict, DataFrame] | None = None,
) -> Verdict:
    """Build from a stored raw table revision and define a persistent staging view over it."""
    raw = warehouse.spark.read.parquet(raw_path)
    verdict = build_from_raw(warehouse, raw, top_n, custom_checks, checked)
    if "stg_transactions" in verdict.n_rows:
        warehouse.define_view(
            STG_TRANSACTIONS, staging_statement(f"parquet.`{raw_path}`")
        )
    return verdict


def build_from_raw(
    warehouse: Warehouse,
    raw: DataFrame,
    top_n: int = TOP_PRODUCTS,
    custom_checks: Sequence[Check] = (),
    checked: tuple[Verdict, DataFrame] | None = None,
) -> Verdict:
    """Validate the raw and staging data, then overwrite both marts and validate the stored tables.

    ``custom_checks`` can target any of ``RELATIONS`` and are enforced like the standard checks. A
    failure skips all downstream relations, so invalid input leaves the last good marts intact. The
    verdict covers the relations that were not skipped and is also written to the warehouse's
    ``last_build.json`` for downstream consumers. The input is scanned twice, or once if the caller
    passes a precomputed ``check_and_aggregate`` result as ``checked``.
    """
    if unknown := sorted({check.relation for check in custom_checks} - set(RELATIONS)):
        raise ValueError(f"a build has no relation {unknown[0]!r} to check")
    (verdict, usage), sales = checked or quality.check_and_aggregate(
        raw, custom_checks
    ), stage_sales(raw)
    if verdict.problems("transactions"):
        verdict = verdict.on("transactions")
    else:
        publish_view(STAGING_VIEW, sales)
    if verdict.passed:
        stored = _replace_marts(
            warehouse, *marts.dimension_and_top_sales(sales, usage, top_n)
        )
        mart_checks = [check for check in custom_checks if check.relation in stored]
        verdict |= run_checks(stored, standard_checks(*stored) + mart_checks)
    if not verdict.passed:
        logger.error("the build failed: %s", "; ".join(verdict.problems()))
    files.write_json(
        warehouse.spark, f"{warehouse.root}/last_build.json", verdict.summary()
    )
    return verdict


def _replace_marts(
    warehouse: Warehouse, products: DataFrame, top_sales: DataFrame
) -> dict[str, DataFrame]:
    dimension, fact = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(DIM_PRODUCT, products),
            lambda: warehouse.replace(FCT_DAILY_SALES, marts.daily_sales(top_sales)),
        ],
    )
    return {"dim_product": dimension, "fct_daily_sales": fact}


def _report_failures(verdict: Verdict, strict: bool) -> None:
    if strict:
        verdict.require_passed()
    for failure in verdict.problems():
        logger.warning("the stored table fails a check: %s", failure)


def replace_raw_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw table with the cached history and return summary statistics."""
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    return load_raw(warehouse, read_history(spark, data_dir)).agg(
        F.count("*").alias("stored_rows"),
        F.count("price").alias("priced_rows"),
        F.count("customer_id").alias("customer_rows"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the history to cleaned sale lines and publish them as the staging view."""
    return publish_view(STAGING_VIEW, read_sales(spark, data_dir))


def dim_product(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Overwrite and validate the dimension of sold products and their most common descriptions.

    Failed checks are logged, or raise a ``QualityError`` if ``strict`` is set.
    """
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    stored = warehouse.replace(DIM_PRODUCT, marts.product_dimension(sales))
    _report_failures(run_checks({"dim_product": stored}), strict)
    return stored


def fct_daily_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int = TOP_PRODUCTS,
    strict: bool = False,
) -> DataFrame:
    """Overwrite and validate the training mart: daily units, revenue and orders for top products.

    Failed checks are logged, or raise a ``QualityError`` if ``strict`` is set.
    """
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    stored = warehouse.replace(FCT_DAILY_SALES, marts.training_mart(sales, top_n))
    _report_failures(run_checks({"fct_daily_sales": stored}), strict)
    return stored


def daily_sales_all_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the daily sales fact table for all products and check that its key is unique."""
    sales = read_sales(spark, data_dir)
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    stored = warehouse.replace(FCT_ALL_DAILY_SALES, marts.daily_sales(sales))
    unique_key_check = UniqueCombination(FCT_ALL_DAILY_SALES, PRODUCT_DAY)
    run_checks({FCT_ALL_DAILY_SALES: stored}, [unique_key_check]).require_passed()
    return stored


def build_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int = TOP_PRODUCTS,
    strict: bool = False,
) -> DataFrame:
    """Build staging and both marts in dependency order, and return each relation's status.

    If ``strict`` is set, a failed build raises a ``QualityError``.
    """
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    verdict = build_from_raw(warehouse, normalise(read_history(spark, data_dir)), top_n)
    if strict:
        verdict.require_passed()
    return create_local_df(
        spark,
        [asdict(RelationOutcome.of(name, verdict)) for name in RELATIONS],
        "relation_name string, status string, n_rows bigint, failed_checks int",
    )


def build_with_declared_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    checks: Mapping[int, Check] = PLANNERS_CHECKS,
    top_n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Load and build with additional user-defined checks, and return the result of each.

    A check is skipped if any check failed upstream of its relation. ``may_train`` is true only if
    no standard or user-defined check failed.
    """
    warehouse = Warehouse(spark, job_folder(spark, out_dir))
    load_raw(warehouse, read_history(spark, data_dir))
    raw_path = warehouse.revision(RAW_TRANSACTIONS)
    verdict = build_from_stored(warehouse, raw_path, top_n, list(checks.values()))
    results = [
        {
            "rule_id": rule_id,
            "relation_name": check.relation,
            "status": {None: "skipped", 0: "passed"}.get(
                verdict.failures.get(check), "failed"
            ),
            "failures": verdict.failures.get(check),
            "may_train": verdict.passed,
        }
        for rule_id, check in checks.items()
    ]
    return create_local_df(
        spark,
        results,
        "rule_id bigint, relation_name string, status string, failures bigint, may_train boolean",
    )


def rebuild_marts_gated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int = TOP_PRODUCTS,
) -> DataFrame:
    """Run three builds: history only, history plus all new batches, and history plus valid ones.

    Each output row describes the stored marts after a build, showing that an invalid batch blocks
    the build without corrupting the marts and that excluding it recovers. The history is validated
    and aggregated once; later builds add their batch counts incrementally.
    """
    history = read_history(spark, data_dir)
    batches = read_table(spark, data_dir, "line_batches")
    valid_batches, _ = quality.split_batches(
        batches, materialize(quality.validate_batches(batches))
    )
    warehouse = Warehouse(spark, job_folder(spark, out_dir))

    builds = []
    loads = (history, stack(history, batches), stack(history, valid_batches))
    for lines, new_lines in zip(loads, (None, batches, valid_batches)):
        raw = load_raw(warehouse, lines)
        if new_lines is None:
            checked = checked_history = quality.check_and_aggregate(raw)
        else:
            checked = quality.check_and_aggregate_incremental(
                checked_history, raw_lines(new_lines)
            )
        raw_path = warehouse.revision(RAW_TRANSACTIONS)
        verdict = build_from_stored(warehouse, raw_path, top_n, checked=checked)
        builds.append(
            {
                "build_no": len(builds) + 1,
                "status": "built" if "fct_daily_sales" in verdict.n_rows else "blocked",
                "raw_rows": verdict.n_rows["transactions"],
                **_stored_mart_sizes(warehouse),
            }
        )
    return create_local_df(
        spark,
        builds,
        "build_no int, status string, raw_rows bigint, "
        "dim_rows bigint, fct_rows bigint, fct_units double",
    )


def _stored_mart_sizes(warehouse: Warehouse) -> dict[str, float]:
    if not (warehouse.has(DIM_PRODUCT) and warehouse.has(FCT_DAILY_SALES)):
        return {}
    fact_stats = warehouse.read(FCT_DAILY_SALES).agg(
        F.count("*").alias("fct_rows"),
        F.coalesce(F.sum("units_sold"), F.lit(0.0)).alias("fct_units"),
    )
    return {
        "dim_rows": warehouse.read(DIM_PRODUCT).count(),
        **fact_stats.first().asDict(),
    }
