"""Quality rules that analysts declare in a table instead of in code."""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType, StructType

from shelfcast.functions.values import nan_as_null
from shelfcast.operators.quality import (
    AcceptedRange,
    Check,
    NotNull,
    Unique,
    UniqueCombination,
    run_checks,
)
from shelfcast.session import iter_row_batches, create_local_df

logger = logging.getLogger(__name__)

# Each rule adds to the query plan, so large rule tables are processed in batches.
RULES_PER_QUERY = 200


class InvalidRule(ValueError):
    """Raised when a declared rule cannot be run against the known tables."""


def check_from_rule(rule: Row, schemas: Mapping[str, StructType]) -> Check:
    """Build a check from a rule table row. Table and column names must match exactly."""
    relation = rule.relation_name
    columns = rule.column_names
    if relation not in schemas:
        raise InvalidRule(f"there is no table {relation!r}")
    unknown_columns = [name for name in columns if name not in schemas[relation].names]
    if unknown_columns:
        raise InvalidRule(f"{relation} has no column {unknown_columns[0]!r}")

    match rule.rule_kind, columns:
        case NotNull.kind, [column]:
            return NotNull(relation, column)
        case Unique.kind, [column]:
            return Unique(relation, column)
        case UniqueCombination.kind, [_, *_]:
            return UniqueCombination(relation, tuple(dict.fromkeys(columns)))
        case AcceptedRange.kind, [column]:
            if not isinstance(schemas[relation][column].dataType, NumericType):
                raise InvalidRule(f"{relation}.{column} is not numeric")
            inclusive = rule.is_inclusive is not False
            return AcceptedRange(
                relation, column, rule.min_value, rule.max_value, inclusive
            )
    raise InvalidRule(
        f"there is no {rule.rule_kind!r} check on {len(columns)} column(s)"
    )


def checks_from_json(text: str, schemas: Mapping[str, StructType]) -> dict[int, Check]:
    """Parse a JSON array of rule table records into checks keyed by rule ID."""
    defaults = dict.fromkeys(("min_value", "max_value", "is_inclusive"))
    return {
        rule["rule_id"]: check_from_rule(Row(**defaults | rule), schemas)
        for rule in json.loads(text)
    }


def run_rule_table(rules: DataFrame, relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's status and failure count. Invalid rules are reported without raising."""
    batches = iter_row_batches(nan_as_null(rules), RULES_PER_QUERY)
    results = [result for batch in batches for result in _run_rules(batch, relations)]
    schema = "rule_id bigint, status string, failures bigint"
    return create_local_df(rules.sparkSession, results, schema)


def _run_rules(
    rules: Sequence[Row], relations: Mapping[str, DataFrame]
) -> Iterator[dict]:
    schemas = {name: df.schema for name, df in relations.items()}
    checks = {}
    for rule in rules:
        try:
            checks[rule.rule_id] = check_from_rule(rule, schemas)
        except InvalidRule as error:
            logger.warning("rule %s is invalid: %s", rule.rule_id, error)
            yield {"rule_id": rule.rule_id, "status": "invalid"}

    target_relations = {
        check.relation: relations[check.relation] for check in checks.values()
    }
    verdict = run_checks(target_relations, checks.values())
    for rule_id, check in checks.items():
        failures = verdict.failures[check]
        status = "failed" if failures else "passed"
        yield {"rule_id": rule_id, "status": status, "failures": failures}
