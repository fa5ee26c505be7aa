"""Product sales reports built from staged sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.operators import marts
from shelfcast.operators.marts import TOP_PRODUCTS
from shelfcast.operators.ordering import (
    SortedRanges,
    running_sum,
    top_per_group,
    with_row_number,
)
from shelfcast.storage.scratch import materialize


def rank_products(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank all products by units and compute the cumulative share of units at each rank."""
    totals = sales.groupBy("stock_code").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("revenue").alias("revenue")
    )
    ranges = SortedRanges.of(totals, marts.sales_order())
    total_units = ranges.rows.agg(F.sum("total_quantity")).scalar()
    ranked = ranges.accumulate(
        {
            "sales_rank": running_sum(F.lit(1)),
            "covered": running_sum(F.col("total_quantity")),
        }
    )
    return ranked.select(
        *totals.columns,
        "sales_rank",
        (F.col("covered") / total_units).alias("cumulative_share"),
        (F.col("sales_rank") <= top_n).alias("in_mart"),
    )


def rank_descriptions(sales: DataFrame) -> DataFrame:
    """Rank each product's descriptions by line count, with their first and last dates of use."""
    description_stats = sales.groupBy("stock_code", "description").agg(
        F.count("*").alias("n_lines"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    # Guard against skew: free text under a catch-all code can make one group as large as the table.
    ranked = with_row_number(
        description_stats, "frequency_rank", marts.description_order(), ["stock_code"]
    )
    return ranked.withColumn("frequency_rank", F.col("frequency_rank").cast("int"))


def weekly_report(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Report each best seller's description, weekly totals, prior-week units and revenue share."""
    # Materialize so that the fact and the dimension share one scan of the lines.
    daily_totals = materialize(
        marts.filter_best_sellers(sales, top_n)
        .groupBy("stock_code", "description", "invoice_date")
        .agg(
            F.count("*").alias("n_lines"),
            F.sum("quantity").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )
    descriptions = marts.most_frequent_descriptions(
        daily_totals.groupBy("stock_code", "description").agg(
            F.sum("n_lines").alias("n_lines")
        )
    )
    weekly_totals = (
        daily_totals.filter(F.col("invoice_date").isNotNull())
        .groupBy("stock_code", week_start(F.col("invoice_date")).alias("week_start"))
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.count_distinct("invoice_date").cast("int").alias("sale_days"),
        )
    )
    prev_week_window = (
        Window.partitionBy("stock_code")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    week_revenue = F.sum("revenue").over(Window.partitionBy("week_start"))
    return weekly_totals.join(descriptions, "stock_code").select(
        "stock_code",
        "week_start",
        "description",
        "units_sold",
        "revenue",
        "sale_days",
        F.coalesce(F.sum("units_sold").over(prev_week_window), F.lit(0)).alias(
            "previous_units"
        ),
        (F.col("revenue") / week_revenue).alias("revenue_share"),
    )


def best_sellers_by_week(sales: DataFrame, top_n: int = TOP_PRODUCTS) -> DataFrame:
    """Rank best sellers as of the Monday after each week with dated sales, with their prior rank.

    Cumulative totals never decrease, so a product in a run's top ``top_n`` was also in the top
    ``top_n`` of the products sold in the week of its latest sale. Only these weekly candidates
    are forward-filled until their next sale, which avoids a cross join of products and weeks.
    """
    weekly_units = sales.groupBy(
        "stock_code", F.date_add(week_start(F.col("invoice_date")), 7).alias("run_date")
    ).agg(F.sum("quantity").alias("units"))
    product_window = Window.partitionBy("stock_code").orderBy("run_date")
    running_totals = weekly_units.select(
        "stock_code",
        "run_date",
        F.sum("units").over(product_window).alias("total_quantity"),
        F.lead("run_date").over(product_window).alias("superseded_on"),
    )
    candidates = materialize(
        top_per_group(
            running_totals, ["run_date"], marts.sales_order(), top_n, "sales_rank"
        )
    )

    # A single array of all run dates. Its size is bounded by the number of weeks, not data volume.
    run_dates = candidates.agg(F.sort_array(F.collect_set("run_date"))).scalar()
    start_pos = F.array_position("run_dates", F.col("run_date"))
    end_pos = F.coalesce(
        F.array_position("run_dates", F.col("superseded_on")), F.size("run_dates") + 1
    )
    valid_run_dates = F.slice("run_dates", start_pos, end_pos - start_pos)
    forward_filled = (
        candidates.withColumn("run_dates", run_dates)
        .select(
            "stock_code",
            "total_quantity",
            start_pos.alias("first_run"),
            valid_run_dates.alias("runs_standing"),
        )
        .select("*", F.posexplode("runs_standing").alias("runs_later", "run_date"))
        .withColumn("run_no", F.col("first_run") + F.col("runs_later"))
    )
    rankings = top_per_group(
        forward_filled, ["run_date"], marts.sales_order(), top_n, "sales_rank"
    )
    prev_run_window = (
        Window.partitionBy("stock_code").orderBy("run_no").rangeBetween(-1, -1)
    )
    return rankings.select(
        "run_date",
        "stock_code",
        "total_quantity",
        "sales_rank",
        F.max("sales_rank").over(prev_run_window).alias("previous_rank"),
    )
