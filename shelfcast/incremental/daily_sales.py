"""Daily sales fact table for all products, updated incrementally with exact order counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import year_month
from shelfcast.operators.broadcasts import prefilter_by_key_hash
from shelfcast.operators.grouping import aggregate_by, aggregate_by_partition
from shelfcast.operators.staging import dated_sales
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.storage.changes import AppendTable, KeyedTable
from shelfcast.storage.scratch import materialize

ORDER_KEY = [*PRODUCT_DAY, "invoice"]
MEASURES = (
    "units_sold double, revenue double, n_orders bigint, "
    "last_received_at timestamp_ntz, in_history boolean"
)


class DailySalesTable:
    """Units, revenue and orders per product and day.

    Distinct counts are not additive, so each change first writes its totals per invoice, counting
    only invoices absent from earlier changes. Those totals are then added to the stored daily rows.
    Both tables are partitioned by month, and a change reads only the partitions that it affects.
    """

    def __init__(self, spark: SparkSession, folder: str):
        key_schema = "stock_code string, invoice_date date"
        month = year_month(F.col("invoice_date"))
        self.rows = KeyedTable(
            spark, f"{folder}/days", f"{key_schema}, {MEASURES}", PRODUCT_DAY, month
        )
        self._orders = AppendTable(
            spark,
            f"{folder}/orders",
            f"{key_schema}, invoice string, {MEASURES}",
            month,
        )

    def apply(self, lines: DataFrame, change: int) -> None:
        """Ingest raw lines with their ``received_at``, which is null for historical data."""
        sales = dated_sales(lines, "received_at")
        aggregations = (
            F.sum("quantity").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.max("received_at").alias("last_received_at"),
            F.bool_or(F.isnull("received_at")).alias("in_history"),
        )
        if self.rows.changes(before=change):
            orders = materialize(aggregate_by(sales, ORDER_KEY, *aggregations))
            partial_totals = self._with_stored_days(orders, change)
        else:
            monthly_counts = lines.groupBy(
                year_month(F.col("invoice_ts").cast("date"))
            ).count()
            partition_sizes = {
                month: n_lines
                for month, n_lines in monthly_counts.collect()
                if month is not None
            }
            orders = aggregate_by_partition(
                sales, self._orders.part, partition_sizes, ORDER_KEY, *aggregations
            )
            partial_totals = self._store_orders(
                orders.withColumn("n_orders", F.lit(1)), change, dealt=True
            )
        daily_totals = partial_totals.groupBy(*PRODUCT_DAY).agg(
            *[
                F.sum(name).alias(name)
                for name in ("units_sold", "revenue", "n_orders")
            ],
            F.max("last_received_at").alias("last_received_at"),
            F.bool_or("in_history").alias("in_history"),
        )
        self.rows.upsert(daily_totals, change)

    def _with_stored_days(self, orders: DataFrame, change: int) -> DataFrame:
        """Write invoice totals, counting only new orders, and union with matching daily rows."""
        counted_orders = self._orders.read(
            change, self._orders.parts_of(orders)
        ).filter("n_orders = 1")
        existing_orders = prefilter_by_key_hash(
            counted_orders, orders.select(*ORDER_KEY)
        ).select(*ORDER_KEY, "n_orders")
        is_new = F.isnull("n_orders").cast("int")
        appended_orders = self._store_orders(
            orders.join(existing_orders, ORDER_KEY, "left").withColumn(
                "n_orders", is_new
            ),
            change,
        )
        existing_totals = self.rows.lookup(
            appended_orders.select(*PRODUCT_DAY).distinct(), before=change
        )
        return existing_totals.unionByName(appended_orders)

    def _store_orders(
        self, orders: DataFrame, change: int, dealt: bool = False
    ) -> DataFrame:
        return self._orders.write(orders, change, dealt=dealt).drop("invoice")
