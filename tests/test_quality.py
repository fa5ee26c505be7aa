import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import rule_table
from shelfcast.operators.quality import (
    AcceptedRange,
    NotNull,
    QualityError,
    Unique,
    UniqueCombination,
    run_checks,
)
from shelfcast.plans import quality
from shelfcast.storage.changes import AppendTable
from tests.builders import add_files, batch_line, line
from tests.compare import assert_rows_equal

NAN = float("nan")


def test_each_check_type_counts_violations(spark):
    df = spark.createDataFrame(
        [
            ("a", 1.0),
            ("a", 1.0),
            ("a", 5.0),
            ("A", 9.0),
            ("", 3.0),
            (None, NAN),
            (None, None),
        ],
        "key string, value double",
    )
    expected = {
        NotNull("t", "key"): 2,
        NotNull("t", "value"): 2,
        Unique("t", "key"): 1,
        Unique("t", "value"): 1,
        UniqueCombination("t", ("key",)): 2,
        UniqueCombination("t", ("key", "value")): 2,
        AcceptedRange("t", "value"): 0,
        AcceptedRange("t", "value", 1, 5): 1,
        AcceptedRange("t", "value", 1, 5, inclusive=False): 4,
    }
    result = run_checks({"t": df}, expected)
    assert result.failures == expected
    assert result.n_rows == {"t": 7} and not result.passed


def test_quality_report_persists_result_and_raises_on_failure_in_strict_mode(
    spark, tmp_path
):
    data_dir = add_files(tmp_path, invoice_lines=[line()], line_batches=[batch_line(1)])
    result_path = tmp_path / "out" / "verdict.json"
    assert (
        quality.quality_report(
            spark, data_dir, str(result_path.parent), strict=True
        ).count()
        == 13
    )
    assert json.loads(result_path.read_text())["passed"]

    add_files(tmp_path, line_batches=[batch_line(2, price=NAN)])
    with pytest.raises(
        QualityError, match=r"not_null on transactions\(price\): 1 failing"
    ):
        quality.quality_report(spark, data_dir, str(result_path.parent), strict=True)
    assert not json.loads(result_path.read_text())["passed"]


def test_batches_are_written_in_full_exactly_once(spark, tmp_path):
    credit_line = batch_line(1, invoice="C1", quantity=-0.5, stock_code=None)
    data_dir = add_files(
        tmp_path,
        line_batches=[
            credit_line,
            credit_line,
            batch_line(2),
            batch_line(2, quantity=0.5),
        ],
    )
    out_dir = tmp_path / "out"
    quality.batch_quality_gate(spark, data_dir, str(out_dir))
    add_files(tmp_path, line_batches=[batch_line(3)])
    result_df = quality.batch_quality_gate(spark, data_dir, str(out_dir))

    assert_rows_equal(
        result_df.select("batch_id", "accepted"), [(1, True), (2, False), (3, True)]
    )
    for name, row_counts in [
        ("raw_batches", [(1, 2), (3, 1)]),
        ("quarantined_batches", [(2, 2)]),
    ]:
        stored_df = AppendTable.open(spark, str(out_dir / name)).read()
        assert_rows_equal(stored_df.groupBy("batch_id").count(), row_counts)


def test_batch_split_across_runs_is_stored_in_exactly_one_table(spark, tmp_path):
    invalid_fields = {"quantity": 0.5}
    for lines in (
        [batch_line(1), batch_line(2), batch_line(3, **invalid_fields)],
        [batch_line(1), batch_line(2, **invalid_fields), batch_line(3)],
    ):
        data_dir = add_files(tmp_path, line_batches=lines)
        quality.batch_quality_gate(spark, data_dir, data_dir)
    for name, row_counts in [
        ("raw_batches", [(1, 2)]),
        ("quarantined_batches", [(2, 2), (3, 2)]),
    ]:
        stored_df = AppendTable.open(spark, f"{data_dir}/{name}").read()
        assert_rows_equal(stored_df.groupBy("batch_id").count(), row_counts)


def test_invalid_rules_do_not_block_valid_rules(spark, tmp_path):
    invalid_rules = [
        ("Invoice_Lines", "not_null", ["price"]),
        ("invoice_lines", "not_null", ["Price"]),
        ("invoice_lines", "not_null", [None]),
        ("invoice_lines", "not_null", ["price", "quantity"]),
        ("invoice_lines", "unique_combination", []),
        ("invoice_lines", "accepted_range", ["invoice_ts"], 0.0),
        ("invoice_lines", "freshness", ["invoice_ts"]),
    ]
    valid_rules = [
        (100, "invoice_lines", "unique_combination", ["price", "price"]),
        (101, "invoice_lines", "accepted_range", ["price"], NAN, 1.5),
    ]
    data_dir = add_files(
        tmp_path,
        quality_rules=[(rule_id, *rule) for rule_id, rule in enumerate(invalid_rules)]
        + valid_rules,
        invoice_lines=[line(), line()],
        line_batches=[],
        daily_demand=[],
    )
    expected_invalid = [
        (rule_id, "invalid", None) for rule_id in range(len(invalid_rules))
    ]
    assert_rows_equal(
        quality.rule_table_checks(spark, data_dir),
        [*expected_invalid, (100, "failed", 1), (101, "passed", 0)],
    )


def reference_violation_count(rule, rows):
    keys = [
        tuple(
            row[name] if row[name] == row[name] else None
            for name in rule["column_names"]
        )
        for row in rows
    ]
    non_null_values = [key[0] for key in keys if key[0] is not None]
    min_value = rule["min_value"]
    max_value = rule["max_value"]
    return {
        "not_null": lambda: len(keys) - len(non_null_values),
        "unique": lambda: sum(count > 1 for count in Counter(non_null_values).values()),
        "unique_combination": lambda: sum(
            count > 1 for count in Counter(keys).values()
        ),
        "accepted_range": lambda: sum(
            (min_value is not None and value < min_value)
            or (max_value is not None and value > max_value)
            or (rule["is_inclusive"] is False and value in (min_value, max_value))
            for value in non_null_values
        ),
    }[rule["rule_kind"]]()


@pytest.mark.parametrize("per_query", [7, rule_table.RULES_PER_QUERY])
def test_rule_table_checks_match_reference_implementation(
    spark, odd_data, monkeypatch, per_query
):
    monkeypatch.setattr(rule_table, "RULES_PER_QUERY", per_query)
    tables = {
        name: pq.read_table(odd_data / f"{name}.parquet").to_pylist()
        for name in (*quality.RULE_RELATIONS, "quality_rules")
    }
    expected = []
    for rule in tables["quality_rules"]:
        try:
            n_violations = reference_violation_count(
                rule, tables[rule["relation_name"]]
            )
            expected.append(
                (rule["rule_id"], "failed" if n_violations else "passed", n_violations)
            )
        except (KeyError, TypeError):
            expected.append((rule["rule_id"], "invalid", None))
    assert_rows_equal(quality.rule_table_checks(spark, str(odd_data)), expected)
