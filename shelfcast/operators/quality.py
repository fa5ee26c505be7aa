"""Declarative data-quality checks. All checks treat NaN as null."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.lines import MIN_QUANTITY, is_sale, blocking_violations
from shelfcast.functions.values import null_as_false, nan_as_null
from shelfcast.operators.broadcasts import broadcast_if_small
from shelfcast.operators.grouping import aggregate_by
from shelfcast.operators.staging import stage_sales, staged_columns
from shelfcast.session import run_concurrently
from shelfcast.storage.scratch import materialize


class QualityError(RuntimeError):
    """Raised when data fails a blocking quality check."""


@dataclass(frozen=True)
class ColumnCheck:
    """An assertion about one column of a named relation."""

    relation: str
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)


@dataclass(frozen=True)
class NotNull(ColumnCheck):
    """Check that a column has no nulls. Empty strings pass."""

    kind: ClassVar[str] = "not_null"

    def is_broken_by(self, value: Column) -> Column:
        return F.isnull(value)


@dataclass(frozen=True)
class AcceptedRange(ColumnCheck):
    """Check that values are within bounds. Either bound is optional, and nulls pass."""

    kind: ClassVar[str] = "accepted_range"
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool = True

    def is_broken_by(self, value: Column) -> Column:
        out_of_range = F.lit(False)
        if self.min_value is not None:
            out_of_range |= (
                value < self.min_value if self.inclusive else value <= self.min_value
            )
        if self.max_value is not None:
            out_of_range |= (
                value > self.max_value if self.inclusive else value >= self.max_value
            )
        return null_as_false(out_of_range)


@dataclass(frozen=True)
class Unique(ColumnCheck):
    """Check that a column has no duplicates. Nulls are ignored."""

    kind: ClassVar[str] = "unique"


@dataclass(frozen=True)
class UniqueCombination:
    """Check that a composite key has no duplicates. Nulls compare as equal."""

    kind: ClassVar[str] = "unique_combination"
    relation: str
    columns: tuple[str, ...]


RowCheck = NotNull | AcceptedRange
KeyCheck = Unique | UniqueCombination
Check = RowCheck | KeyCheck

# Checks that the raw lines, staging and both marts must pass before training.
STANDARD_CHECKS: tuple[Check, ...] = (
    NotNull("transactions", "invoice"),
    NotNull("transactions", "quantity"),
    NotNull("transactions", "price"),
    NotNull("transactions", "invoice_ts"),
    AcceptedRange("stg_transactions", "quantity", min_value=MIN_QUANTITY),
    AcceptedRange("stg_transactions", "price", min_value=0, inclusive=False),
    NotNull("dim_product", "stock_code"),
    Unique("dim_product", "stock_code"),
    NotNull("fct_daily_sales", "stock_code"),
    NotNull("fct_daily_sales", "invoice_date"),
    NotNull("fct_daily_sales", "units_sold"),
    AcceptedRange("fct_daily_sales", "units_sold", min_value=MIN_QUANTITY),
    UniqueCombination("fct_daily_sales", ("stock_code", "invoice_date")),
)


def standard_checks(*relations: str) -> list[Check]:
    """Return the standard checks for the named relations."""
    return [check for check in STANDARD_CHECKS if check.relation in relations]


@dataclass(frozen=True)
class Verdict:
    """Validation results: the failure count per check and the row count per relation."""

    failures: Mapping[Check, int]
    n_rows: Mapping[str, int]

    def __or__(self, other: "Verdict") -> "Verdict":
        return Verdict(
            {**self.failures, **other.failures}, {**self.n_rows, **other.n_rows}
        )

    @property
    def passed(self) -> bool:
        return not any(self.failures.values())

    def problems(self, relation: str | None = None) -> list[str]:
        """Return one message per failed check, optionally filtered by relation."""
        return [
            f"{check.kind} on {check.relation}({', '.join(check.columns)}): {count} failing"
            for check, count in self.failures.items()
            if count and relation in (None, check.relation)
        ]

    def on(self, relation: str) -> "Verdict":
        """Return the results for a single relation."""
        relation_failures = {
            check: n for check, n in self.failures.items() if check.relation == relation
        }
        return Verdict(relation_failures, {relation: self.n_rows[relation]})

    def summary(self) -> dict[str, bool | list[str]]:
        """Return a JSON-serializable summary."""
        return {"passed": self.passed, "problems": self.problems()}

    def require_passed(self) -> None:
        """Raise ``QualityError`` if any check failed."""
        if not self.passed:
            raise QualityError("; ".join(self.problems()))


def failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and failed check, with the column name in ``failed_column``."""
    violations = [check.is_broken_by(F.col(check.column)) for check in checks]
    failed_columns = F.array(
        *[
            F.when(violation, check.column)
            for violation, check in zip(violations, checks)
        ]
    )
    return (
        nan_as_null(df)
        .filter(reduce(lambda left, right: left | right, violations))
        .withColumn("failed_column", F.explode(F.array_compact(failed_columns)))
    )


def find_duplicate_keys(
    df: DataFrame, check: KeyCheck, *extra_aggs: Column
) -> DataFrame:
    """Return one row per duplicate key, with ``n_rows`` and any extra aggregates."""
    df = nan_as_null(df)
    if isinstance(check, Unique):
        df = df.filter(F.col(check.column).isNotNull())
    counts = aggregate_by(df, check.columns, F.count("*").alias("n_rows"), *extra_aggs)
    return counts.filter(F.col("n_rows") > 1)


def run_checks(
    relations: Mapping[str, DataFrame], checks: Iterable[Check] | None = None
) -> Verdict:
    """Run checks on the named relations, defaulting to the standard checks.

    All row checks of a relation share one scan. Only one count per check is collected.
    """
    checks = list(
        dict.fromkeys(standard_checks(*relations) if checks is None else checks)
    )
    aliases = {key: f"count_{index}" for index, key in enumerate([*relations, *checks])}

    def count_duplicate_keys(df: DataFrame, check: KeyCheck) -> DataFrame:
        return find_duplicate_keys(df, check).agg(F.count("*").alias(aliases[check]))

    count_dfs = []
    for name, df in relations.items():
        count_exprs = [F.count("*").alias(aliases[name])]
        key_check_tasks = []
        for check in (check for check in checks if check.relation == name):
            if isinstance(check, RowCheck):
                is_violation = check.is_broken_by(F.col(check.column))
                count_exprs.append(F.count_if(is_violation).alias(aliases[check]))
            else:
                key_check_tasks.append(partial(count_duplicate_keys, df, check))
        count_dfs += run_concurrently(df.sparkSession, key_check_tasks)
        count_dfs.append(nan_as_null(df).agg(*count_exprs))
    unpivoted = [
        count_df.unpivot([], count_df.columns, "label", "count")
        for count_df in count_dfs
    ]
    counts = dict(reduce(DataFrame.union, unpivoted).collect()) if unpivoted else {}
    return Verdict(
        failures={check: counts[aliases[check]] for check in checks},
        n_rows={name: counts[aliases[name]] for name in relations},
    )


def check_lines(lines: DataFrame, extra_checks: Iterable[Check] = ()) -> Verdict:
    """Run the standard checks and any extra checks on the raw and staged lines."""
    return check_and_aggregate(lines, extra_checks)[0]


def check_and_aggregate(
    lines: DataFrame, extra_checks: Iterable[Check] = ()
) -> tuple[Verdict, DataFrame]:
    """Validate as in ``check_lines`` and total sale lines and units per product and description.

    Staging only filters and projects, so one scan computes the totals and all row checks for both
    relations. Only uniqueness checks in ``extra_checks`` require a separate scan.
    """
    relations = {"transactions": lines, "stg_transactions": stage_sales(lines)}
    checks = [
        c
        for c in dict.fromkeys((*STANDARD_CHECKS, *extra_checks))
        if c.relation in relations
    ]
    row_checks = [check for check in checks if isinstance(check, RowCheck)]

    columns = {f"transactions.{name}": F.col(f"`{name}`") for name in lines.columns}
    columns |= {
        f"stg_transactions.{name}": expr for name, expr in staged_columns().items()
    }
    # Select each line's raw and staged columns, plus a membership flag named after each relation.
    combined = lines.select(F.lit(True), is_sale(), *columns.values()).toDF(
        *relations, *columns
    )
    combined = nan_as_null(combined)

    def get_column(relation: str, column: str) -> Column:
        return F.when(F.col(relation), F.col(f"`{relation}.{column}`"))

    conditions = [
        F.col(check.relation)
        & check.is_broken_by(get_column(check.relation, check.column))
        for check in row_checks
    ] + [F.col(relation) for relation in relations]
    aliases = [f"count_{index}" for index in range(len(conditions))]
    keys = [
        get_column("stg_transactions", name).alias(name)
        for name in ("stock_code", "description")
    ]
    totals = materialize(
        combined.groupBy(*keys).agg(
            F.count("*").alias("n_lines"),
            F.sum(get_column("stg_transactions", "quantity")).alias("quantity"),
            *[
                F.count_if(condition).alias(alias)
                for condition, alias in zip(conditions, aliases)
            ],
        )
    )
    counts = totals.groupBy().sum(*aliases).fillna(0).first()
    row_counts = dict(zip(relations, counts[len(row_checks) :]))
    verdict = Verdict(dict(zip(row_checks, counts)), row_counts)
    if key_checks := [check for check in checks if check not in row_checks]:
        verdict |= run_checks(
            {c.relation: relations[c.relation] for c in key_checks}, key_checks
        )
    return verdict, totals.filter(F.col("stock_code").isNotNull()).drop(*aliases)


def check_and_aggregate_incremental(
    previous_result: tuple[Verdict, DataFrame], new_lines: DataFrame
) -> tuple[Verdict, DataFrame]:
    """Incrementally update a ``check_and_aggregate`` result, scanning only the new lines.

    This is valid because the standard checks on lines are row-level, so their counts are additive.
    """
    (old_verdict, old_totals), (new_verdict, new_totals) = (
        previous_result,
        check_and_aggregate(new_lines),
    )
    verdict = Verdict(
        {
            check: count + new_verdict.failures[check]
            for check, count in old_verdict.failures.items()
        },
        {
            name: count + new_verdict.n_rows[name]
            for name, count in old_verdict.n_rows.items()
        },
    )
    totals = (
        old_totals.unionByName(new_totals)
        .groupBy("stock_code", "description")
        .agg(*[F.sum(name).alias(name) for name in ("n_lines", "quantity")])
    )
    # Materialize for reuse by both marts, which are only built if validation passes.
    return verdict, materialize(totals) if verdict.passed else totals


def validate_batches(batches: DataFrame) -> DataFrame:
    """Count lines and each blocking violation per batch, accepting batches with no violations."""
    violations = blocking_violations()
    counts = batches.groupBy("batch_id").agg(
        F.count("*").alias("n_lines"),
        *[F.count_if(violation).alias(name) for name, violation in violations.items()],
    )
    return counts.withColumn("accepted", F.greatest(*violations) == 0)


def split_batches(
    batches: DataFrame, verdicts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(accepted, rejected)`` using the stored batch validation results."""
    rejected_ids = broadcast_if_small(
        verdicts.filter(~F.col("accepted")).select("batch_id")
    )
    return (
        batches.join(rejected_ids, "batch_id", "left_anti"),
        batches.join(rejected_ids, "batch_id", "left_semi"),
    )
