"""Column names and types of the input tables."""

from collections.abc import Mapping

LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "double",
    "invoice_ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "double",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)

# Columns required for an invoice line to count as a sale.
REQUIRED_COLUMNS = ("invoice", "stock_code", "quantity", "invoice_ts", "price")

# Composite key of every daily table.
PRODUCT_DAY = ("stock_code", "invoice_date")

# Training report fields; trained_at is in epoch seconds.
REPORT_TYPES = {
    "mae": "double",
    "rmse": "double",
    "baseline_mae": "double",
    "mae_improvement_pct": "double",
    "n_train": "bigint",
    "n_test": "bigint",
    "n_series": "bigint",
    "trained_at": "double",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


REPORT_SCHEMA = to_ddl(REPORT_TYPES)

# Streaming reads cannot infer a schema, so every streamable table declares one.
STREAM_SCHEMAS = {
    "invoice_lines": to_ddl({**LINE_TYPES, "quantity": "bigint"}),
    "line_batches": f"batch_id bigint, received_at timestamp_ntz, {to_ddl(LINE_TYPES)}",
    "mirror_files": "delivery_id bigint, file_name string, content string",
    "daily_demand": "stock_code string, invoice_date date, units_sold bigint",
    "forecast_log": (
        "eval_id bigint, stock_code string, invoice_date date, "
        "prediction double, champion_prediction double"
    ),
    "challenger_reports": "run_id bigint, model_key string, report string, model_path string",
}
