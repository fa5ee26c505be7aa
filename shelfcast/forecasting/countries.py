"""Train a separate challenger for each country, using its own best sellers and holdout."""

import hashlib
import re
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfcast.forecasting.model import FULL_FIT, Boosting
from shelfcast.forecasting.training import Holdout, train_and_save_each
from shelfcast.operators import splits
from shelfcast.operators.features import rows_with_full_lags
from shelfcast.session import iter_row_batches, create_local_df
from shelfcast.storage.scratch import materialize, materialize_as_parquet

# Number of countries trained in the same Spark jobs. Their models are held in memory together.
COUNTRIES_PER_BATCH = 16


def country_model_dir(models_dir: str, country: str) -> str:
    """Return a country's model directory. The hash distinguishes names that differ only in case."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", country)[:40]
    return f"{models_dir}/{slug}-{hashlib.sha256(country.encode()).hexdigest()[:12]}"


def train_per_country(
    mart: DataFrame, models_dir: str, boosting: Boosting = FULL_FIT
) -> DataFrame:
    """Train and save a model for each country with enough data in a best-seller mart.

    Returns every country's split sizes and, if it was trained, its unrounded error metrics. The
    mart holds only each country's best sellers, which bounds the size of the window partitions.
    """
    country_window = Window.partitionBy("country")
    series_id = F.dense_rank().over(country_window.orderBy("stock_code")) - 1
    # Partition by country so each fit reads only its rows. Hash the name; it may not be path-safe.
    indexed_mart = materialize_as_parquet(
        mart.withColumns({"series_id": series_id, "folder": F.xxhash64("country")}),
        "folder",
    )
    split = splits.split_label(F.max("invoice_date").over(country_window))
    features_df = materialize_as_parquet(
        rows_with_full_lags(indexed_mart, ["country"]).withColumn("split", split),
        "folder",
    )
    split_sizes = features_df.groupBy("country").agg(
        F.max("invoice_date").alias("end"), *splits.split_sizes()
    )
    country_stats = materialize(
        indexed_mart.select("country")
        .distinct()
        .join(split_sizes, "country", "left")
        .fillna(0)
        .withColumn("trained", splits.has_enough_data())
    )

    def build_holdout(row: Row) -> Holdout:
        country = F.lit(row.country)
        in_country = (F.col("folder") == F.xxhash64(country)) & (
            F.col("country") == country
        )
        series_ids = (
            indexed_mart.filter(in_country).select("stock_code", "series_id").distinct()
        )
        return Holdout(
            features_df.filter(in_country),
            series_ids,
            row.end,
            row.n_train,
            row.n_test,
            row.n_series,
        )

    spark = mart.sparkSession
    reports = []
    for batch in iter_row_batches(country_stats.filter("trained"), COUNTRIES_PER_BATCH):
        holdouts_by_dir = {
            country_model_dir(models_dir, row.country): build_holdout(row)
            for row in batch
        }
        batch_reports = train_and_save_each(holdouts_by_dir, boosting, rounded=False)
        reports += [
            {"country": row.country, **asdict(report)}
            for row, report in zip(batch, batch_reports, strict=True)
        ]
    metrics_df = create_local_df(
        spark, reports, "country string, baseline_mae double, mae double, rmse double"
    )
    return country_stats.select(
        "country", "trained", "n_train", "n_test", "n_series"
    ).join(metrics_df, "country", "left")
