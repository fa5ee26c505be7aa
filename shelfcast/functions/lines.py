"""Predicates that classify invoice lines as sales, credits or invalid records."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import null_as_false, is_positive

# Credit notes carry this invoice prefix. Product codes start with five digits; other codes are
# postage, fees and adjustments.
CREDIT_PREFIX = "C"
PRODUCT_CODE_PATTERN = "^[0-9]{5}"

# A sale of less than one unit passes cleaning but is a data entry error.
MIN_QUANTITY = 1


def cleaning_rules() -> dict[str, Column]:
    """Return the predicates that a sale line must satisfy, keyed by the column they check."""
    return {
        "quantity": is_positive(F.col("quantity")),
        "price": is_positive(F.col("price")),
        "invoice": ~F.col("invoice").startswith(CREDIT_PREFIX),
        "stock_code": F.col("stock_code").rlike(PRODUCT_CODE_PATTERN),
    }


def rule_violations() -> dict[str, Column]:
    """Return a violation flag for each cleaning rule. A null value counts as a violation."""
    return {name: ~null_as_false(rule) for name, rule in cleaning_rules().items()}


def is_sale() -> Column:
    """Combine all cleaning rules into one plain conjunction to allow predicate pushdown."""
    return reduce(and_, cleaning_rules().values())


def is_credit() -> Column:
    """Match returns of priced products: a negative quantity on a credit note."""
    rules = cleaning_rules()
    return (
        (F.col("quantity") < 0)
        & rules["price"]
        & ~rules["invoice"]
        & rules["stock_code"]
    )


def blocking_violations() -> dict[str, Column]:
    """Return flags for raw line violations that would fail a quality check and block a build."""
    return {
        "null_invoice": F.isnull("invoice"),
        "null_quantity": F.isnull("quantity") | F.isnan("quantity"),
        "null_price": F.isnull("price") | F.isnan("price"),
        "null_invoice_ts": F.isnull("invoice_ts"),
        "small_quantity": null_as_false((F.col("quantity") < MIN_QUANTITY) & is_sale()),
    }


def has_blocking_violation() -> Column:
    """Return whether a raw line has any blocking violation."""
    return reduce(or_, blocking_violations().values())
