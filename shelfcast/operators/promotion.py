"""Model promotion: a challenger must outperform the champion by a minimum margin."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import gain_pct
from shelfcast.operators.ordering import first_per_group

# Minimum MAE improvement over the champion required for promotion, in percent.
MIN_GAIN_PCT = 1.0

FIRST = "first"
WIN = "win"
LOSS = "loss"
UNREADABLE = "unreadable"


def with_promotion_decision(
    pairs: DataFrame, min_gain_pct: float = MIN_GAIN_PCT
) -> DataFrame:
    """Add ``gain_pct`` and ``promoted``, given ``challenger_mae`` and ``champion_mae``.

    Without a champion, the gain is null and the challenger is promoted regardless of its MAE.
    """
    gain = gain_pct(F.col("challenger_mae"), F.col("champion_mae"))
    return pairs.withColumns(
        {
            "gain_pct": gain,
            "promoted": F.isnull("champion_mae") | (gain >= min_gain_pct),
        }
    )


def evaluate_challengers(
    challengers: DataFrame,
    champions: DataFrame,
    min_gain_pct: float = MIN_GAIN_PCT,
    *extra_cols: Column,
) -> DataFrame:
    """Compare each challenger independently to its champion, adding ``outcome`` and ``reason``.

    Both inputs require ``model_key`` and ``mae``. A champion with a null ``mae`` cannot be
    compared, so it is retained and the outcome is 'unreadable'. ``extra_cols`` are additional
    champion columns to include in the result.
    """
    champion_metrics = champions.select(
        "model_key",
        F.col("mae").alias("champion_mae"),
        F.isnull("mae").alias("unreadable"),
        *extra_cols,
    )
    pairs = challengers.withColumnRenamed("mae", "challenger_mae").join(
        champion_metrics, "model_key", "left"
    )
    outcome = (
        F.when(F.col("unreadable"), UNREADABLE)
        .when(F.isnull("champion_mae"), FIRST)
        .when(F.col("promoted"), WIN)
        .otherwise(LOSS)
    )
    return (
        with_promotion_decision(pairs, min_gain_pct)
        .withColumn("outcome", outcome)
        .withColumn("promoted", F.col("outcome").isin(FIRST, WIN))
        .withColumn("reason", _outcome_reason(min_gain_pct))
        .drop("unreadable")
    )


def _outcome_reason(min_gain_pct: float) -> Column:
    outcome = F.col("outcome")
    comparison = F.format_string(
        "The challenger's MAE of %s against the champion's %s is a gain of %.2f%%, "
        f"which %s the {float(min_gain_pct)}%% threshold.",
        "challenger_mae",
        "champion_mae",
        F.bround("gain_pct", 2),
        F.when(outcome == WIN, "meets").otherwise("misses"),
    )
    return (
        F.when(
            outcome == FIRST,
            "There is no champion on record, so this first model is promoted.",
        )
        .when(
            outcome == UNREADABLE,
            "The champion's record states no MAE to compare with.",
        )
        .otherwise(comparison)
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return each model's most recently trained run, breaking ties by highest ``run_id``."""
    return first_per_group(
        runs, ["model_key"], [F.desc("trained_at"), F.desc("run_id")]
    )
