"""Evaluate logged predictions against actual demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.dates import calendar_features
from shelfcast.functions.values import clip_at_zero, is_finite
from shelfcast.operators.features import BASELINE
from shelfcast.operators.promotion import MIN_GAIN_PCT, with_promotion_decision
from shelfcast.operators.series import TARGET
from shelfcast.schemas import PRODUCT_DAY

LOG_KEY = ("eval_id", *PRODUCT_DAY)

# 97.5% quantiles of Student's t for 1 to 30 degrees of freedom. These are the critical values
# for a two-sided test at the 5% significance level.
T_QUANTILES = (
    12.706,
    4.303,
    3.182,
    2.776,
    2.571,
    2.447,
    2.365,
    2.306,
    2.262,
    2.228,
    2.201,
    2.179,
    2.160,
    2.145,
    2.131,
    2.120,
    2.110,
    2.101,
    2.093,
    2.086,
    2.080,
    2.074,
    2.069,
    2.064,
    2.060,
    2.056,
    2.052,
    2.048,
    2.045,
    2.042,
)
NORMAL_QUANTILE = 1.960

# Identical daily differences have zero variance, so the t-statistic is undefined. A sign test
# reaches the same significance level after this many days (p = 2 / 2**6).
MIN_EQUAL_LEADS = 6


def clipped_predictions(prediction_log: DataFrame) -> DataFrame:
    """Keep finite predictions, clipped at zero, and set non-finite champion predictions to null."""
    champion = F.col("champion_prediction")
    return prediction_log.filter(is_finite(F.col("prediction"))).withColumns(
        {
            "prediction": clip_at_zero(F.col("prediction")),
            "champion_prediction": F.when(is_finite(champion), clip_at_zero(champion)),
        }
    )


def join_actuals(prediction_log: DataFrame, actuals: DataFrame) -> DataFrame:
    """Deduplicate logged predictions and join them to ``actuals`` by product and day.

    The join key can be skewed, since any number of evaluations can log the same product-day.
    Spark only splits skewed partitions when both sides are shuffled for the join, so a derived
    day number is used as a join key to force that shuffle.
    """
    day_number = {"day_number": F.unix_date("invoice_date")}
    predictions = (
        clipped_predictions(prediction_log)
        .dropDuplicates(list(LOG_KEY))
        .withColumns(day_number)
    )
    keyed_actuals = actuals.withColumns(day_number).drop("invoice_date")
    return predictions.join(keyed_actuals, ["stock_code", "day_number"]).drop(
        "day_number"
    )


def evaluation_metrics(scored: DataFrame) -> DataFrame:
    """Compute pooled error metrics per evaluation for the model and the seasonal-naive baseline."""
    return (
        scored.groupBy("eval_id")
        .agg(
            F.count("*").alias("n_test"),
            F.count_distinct("stock_code").alias("n_series"),
            metrics.mae("prediction").alias("mae"),
            metrics.rmse("prediction").alias("rmse"),
            metrics.mae(BASELINE).alias("baseline_mae"),
        )
        .withColumn(
            "mae_improvement_pct", metrics.gain_pct(F.col("mae"), F.col("baseline_mae"))
        )
    )


def error_breakdown(scored: DataFrame) -> DataFrame:
    """Compute pooled error metrics by product, weekday, month and overall in one aggregation."""
    dimensions = {
        "stock_code": F.col("stock_code"),
        **calendar_features(F.col("invoice_date")),
        "all": F.lit("all"),
    }
    total_error = F.sum(metrics.absolute_error("prediction"))
    return (
        scored.withColumns(
            {name: column.cast("string") for name, column in dimensions.items()}
        )
        .unpivot([TARGET, "prediction"], list(dimensions), "dimension", "member")
        .groupBy("dimension", "member")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(TARGET).alias("actual_units"),
            F.sum("prediction").alias("predicted_units"),
            metrics.mae("prediction").alias("mae"),
            metrics.rmse("prediction").alias("rmse"),
            F.try_divide(total_error, F.sum(F.abs(TARGET))).alias("wape"),
        )
    )


def gate_on_same_rows(
    scored: DataFrame, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Decide promotion for each evaluation using only the rows that both models predicted.

    An evaluation with no champion predictions uses all its rows and is promoted.
    """
    is_paired = F.col("champion_prediction").isNotNull()
    has_champion = F.bool_or(is_paired)
    error = metrics.absolute_error("prediction")
    errors = scored.groupBy("eval_id").agg(
        F.when(has_champion, F.count_if(is_paired))
        .otherwise(F.count("*"))
        .alias("n_rows"),
        F.coalesce(F.avg(F.when(is_paired, error)), F.avg(error)).alias(
            "challenger_mae"
        ),
        metrics.mae("champion_prediction").alias("champion_mae"),
    )
    return with_promotion_decision(errors, min_gain_pct)


def paired_comparison(
    scored: DataFrame, prediction_log: DataFrame, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Return the promotion decision and a paired significance test for each logged evaluation.

    Errors on the same day are correlated across products, so each day is one observation: the
    champion's total error minus the challenger's. ``lead`` is the t-statistic of these differences
    (Diebold and Mariano, "Comparing Predictive Accuracy", 1995) and ``lead_needed`` is its critical
    value. If the differences have no variance, ``lead`` is null and the number of days determines
    significance. An evaluation without a champion has zero days and is promoted; one without
    actuals has zero days and is not promoted.
    """
    is_paired = F.col("champion_prediction").isNotNull()
    daily_errors = scored.groupBy("eval_id", "invoice_date").agg(
        F.count_if(is_paired).alias("n_rows"),
        F.sum(F.when(is_paired, metrics.absolute_error("prediction"))).alias(
            "challenger_error"
        ),
        F.sum(metrics.absolute_error("champion_prediction")).alias("champion_error"),
    )
    error_diff = F.col("champion_error") - F.col("challenger_error")
    evaluations = daily_errors.groupBy("eval_id").agg(
        F.count(error_diff).alias("n_days"),
        F.avg(error_diff).alias("mean"),
        F.stddev(error_diff).alias("spread"),
        F.try_divide(F.sum("challenger_error"), F.sum("n_rows")).alias(
            "challenger_mae"
        ),
        F.try_divide(F.sum("champion_error"), F.sum("n_rows")).alias("champion_mae"),
    )
    n_days = F.col("n_days")
    mean = F.col("mean")
    stddev = F.col("spread")
    t_stat = F.when(stddev > 1e-9 * F.abs(mean), mean * F.sqrt(n_days) / stddev)
    t_critical = _t_quantile((n_days - 1).cast("int"))
    is_significant = F.coalesce(F.abs(t_stat) >= t_critical, n_days >= MIN_EQUAL_LEADS)
    better_model = F.when(mean > 0, "challenger").when(mean < 0, "champion")
    decisions = with_promotion_decision(evaluations, min_gain_pct).select(
        "eval_id",
        "n_days",
        "gain_pct",
        "promoted",
        t_stat.alias("lead"),
        t_critical.alias("lead_needed"),
        F.when(is_significant, better_model).alias("clearly_better"),
    )
    all_evaluations = (
        prediction_log.select("eval_id").distinct().join(decisions, "eval_id", "left")
    )
    return all_evaluations.fillna({"n_days": 0, "promoted": False})


def _t_quantile(dof: Column) -> Column:
    """Return the 97.5% t quantile for ``dof`` degrees of freedom.

    Beyond the lookup table, the distance to the normal quantile is scaled by ``1 / dof``.
    """
    max_dof = len(T_QUANTILES)
    extrapolated = NORMAL_QUANTILE + (T_QUANTILES[-1] - NORMAL_QUANTILE) * max_dof / dof
    return F.when(dof > max_dof, extrapolated).otherwise(
        F.get(F.lit([*T_QUANTILES]), dof - 1)
    )
