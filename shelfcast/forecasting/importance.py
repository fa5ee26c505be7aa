"""Permutation importance: the increase in forecast error when one feature is permuted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.model import Forecaster
from shelfcast.functions import metrics
from shelfcast.operators.ordering import with_row_number
from shelfcast.operators.series import TARGET
from shelfcast.schemas import PRODUCT_DAY


def permute_features(df: DataFrame, features: tuple[str, ...], seed: int) -> DataFrame:
    """Return one copy of the rows per ``feature``, with that feature permuted across all rows.

    The rows are numbered in key order and each feature's values in pseudo-random order, then the
    two are joined on row number. This permutes the whole table, not just each partition.
    """
    feature_values = df.select(
        *PRODUCT_DAY, *[F.col(name).cast("double") for name in features]
    ).unpivot(list(PRODUCT_DAY), list(features), "feature", "value")
    random_key = F.xxhash64(*PRODUCT_DAY, "feature", F.lit(seed))
    permuted_values = with_row_number(
        feature_values, "position", [random_key, *PRODUCT_DAY], ["feature"]
    )
    numbered_rows = with_row_number(df, "position", PRODUCT_DAY)
    permuted_columns = {
        name: F.when(F.col("feature") == name, F.col("value")).otherwise(F.col(name))
        for name in features
    }
    return (
        numbered_rows.join(
            permuted_values.select("position", "feature", "value"), "position"
        )
        .withColumns(permuted_columns)
        .drop("position", "value")
    )


def permutation_importance(
    forecaster: Forecaster, test_df: DataFrame, seed: int
) -> DataFrame:
    """Return the pooled MAE with and without permuting each feature, and the difference."""
    features_df = test_df.select(*PRODUCT_DAY, TARGET, *forecaster.features)
    permuted_df = permute_features(features_df, forecaster.features, seed)
    return (
        forecaster.predict(permuted_df)
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_test"),
            metrics.mae("prediction").alias("shuffled_mae"),
        )
        .withColumn(
            "mae",
            forecaster.predict(features_df).agg(metrics.mae("prediction")).scalar(),
        )
        .select(
            "feature",
            "n_test",
            "mae",
            "shuffled_mae",
            (F.col("shuffled_mae") - F.col("mae")).alias("importance"),
        )
    )
