"""Weekly forecast error metrics, stored as running sums to support incremental updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import week_start
from shelfcast.functions.metrics import absolute_error
from shelfcast.operators.broadcasts import prefilter_by_key_hash
from shelfcast.operators.features import BASELINE, with_features
from shelfcast.operators.series import TARGET
from shelfcast.schemas import PRODUCT_DAY
from shelfcast.storage.changes import KeyedTable
from shelfcast.storage.scratch import materialize

SUM_COLUMNS = ("n_rows", "error_sum", "squared_error_sum", "baseline_error_sum")


class WeeklyErrorTable:
    """Error metrics for logged predictions and the seasonal-naive baseline, by demand week."""

    def __init__(self, series_df: DataFrame, folder: str):
        self.rows = KeyedTable(
            series_df.sparkSession,
            folder,
            "week_start date, n_rows bigint, mae double, rmse double, baseline_mae double, "
            "alert boolean, error_sum double, squared_error_sum double, baseline_error_sum double",
            ["week_start"],
        )
        baseline_df = with_features(series_df).filter(F.col(BASELINE).isNotNull())
        self._actuals = materialize(baseline_df.select(*PRODUCT_DAY, TARGET, BASELINE))

    def apply(self, predictions_df: DataFrame, change_id: int) -> None:
        """Update the weekly metrics. Predictions must be clipped and not part of an earlier change."""
        predictions_df = materialize(predictions_df.select(*PRODUCT_DAY, "prediction"))
        actuals_df = prefilter_by_key_hash(
            self._actuals, predictions_df.select(*PRODUCT_DAY)
        )
        error = absolute_error("prediction")
        n_rows = F.col("n_rows")
        new_errors_df = predictions_df.join(actuals_df, list(PRODUCT_DAY)).select(
            week_start(F.col("invoice_date")).alias("week_start"),
            F.lit(1).alias("n_rows"),
            error.alias("error_sum"),
            (error * error).alias("squared_error_sum"),
            absolute_error(BASELINE).alias("baseline_error_sum"),
            F.lit(True).alias("touched"),
        )
        weekly_df = (
            new_errors_df.unionByName(
                self.rows.read(before=change_id), allowMissingColumns=True
            )
            .groupBy("week_start")
            .agg(
                *[F.sum(name).alias(name) for name in SUM_COLUMNS],
                F.bool_or("touched").alias("touched")
            )
            .filter("touched")
            .withColumns(
                {
                    "mae": F.col("error_sum") / n_rows,
                    "rmse": F.sqrt(F.col("squared_error_sum") / n_rows),
                    "baseline_mae": F.col("baseline_error_sum") / n_rows,
                    "alert": F.col("error_sum") > F.col("baseline_error_sum"),
                }
            )
        )
        self.rows.upsert(weekly_df, change_id)
