"""Clean raw invoice lines and split them into valid sales and rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.lines import (
    CREDIT_PREFIX,
    PRODUCT_CODE_PATTERN,
    rule_violations,
    is_sale,
)
from shelfcast.functions.values import (
    SPACE_SEPARATORS,
    null_as_false,
    nan_as_null,
    strip_spaces,
)
from shelfcast.schemas import LINE_COLUMNS


def staged_columns() -> dict[str, Column]:
    """Map each staging column name to its expression over the raw columns."""
    return {
        "invoice": F.col("invoice"),
        "stock_code": F.col("stock_code"),
        "description": strip_spaces(F.col("description")),
        "quantity": F.col("quantity"),
        "invoice_ts": F.col("invoice_ts"),
        "invoice_date": F.col("invoice_ts").cast("date"),
        "price": F.col("price"),
        "revenue": F.col("quantity") * F.col("price"),
        "customer_id": F.nanvl("customer_id", F.lit(None)),
        "country": F.col("country"),
    }


def stage_sales(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Filter to sale lines, trim the description, and add the invoice date and revenue.

    Cancellations are dropped rather than netted against sales, and duplicates are kept.
    ``passthrough_cols`` are extra columns to keep ahead of the staging columns.
    """
    staged_cols = [column.alias(name) for name, column in staged_columns().items()]
    return lines.filter(is_sale()).select(*passthrough_cols, *staged_cols)


def staging_statement(source_table: str) -> str:
    """Return the SQL equivalent of ``stage_sales``, since catalog views must be defined in SQL."""
    return f"""
        SELECT invoice, stock_code, btrim(description, '{SPACE_SEPARATORS}') AS description,
            quantity, invoice_ts, CAST(invoice_ts AS DATE) AS invoice_date, price,
            quantity * price AS revenue, nanvl(customer_id, NULL) AS customer_id, country
        FROM {source_table}
        WHERE quantity > 0 AND NOT isnan(quantity) AND price > 0 AND NOT isnan(price)
            AND NOT startswith(invoice, '{CREDIT_PREFIX}') AND stock_code RLIKE '{PRODUCT_CODE_PATTERN}'
    """


def dated_sales(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage the sale lines that have a non-null invoice timestamp."""
    return stage_sales(lines.filter(F.col("invoice_ts").isNotNull()), *passthrough_cols)


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Return exactly the lines ``stage_sales`` rejects, with the violated rules in ``reasons``."""
    reasons = [
        F.when(is_violated, name) for name, is_violated in rule_violations().items()
    ]
    return nan_as_null(
        lines.filter(~null_as_false(is_sale())).select(
            *LINE_COLUMNS, F.array_compact(F.array(*reasons)).alias("reasons")
        )
    )
