"""Split conformal prediction intervals, since MLlib's trees have no quantile loss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.forecasting.model import FULL_FIT, Boosting, Examples
from shelfcast.forecasting.training import Holdout
from shelfcast.functions.values import clip_at_zero
from shelfcast.operators.series import TARGET
from shelfcast.schemas import PRODUCT_DAY

COVERAGE = 0.8
CALIBRATION_ONE_IN = 5


def predict_with_interval(
    holdout: Holdout, boosting: Boosting = FULL_FIT, coverage: float = COVERAGE
) -> DataFrame:
    """Return the test rows with ``low``, ``prediction`` and ``high``, fitted on train rows only.

    Some train rows are held out for calibration, and their residual quantiles set the interval.
    Variance grows with demand, so residuals are scaled by the square root of the prediction,
    as for count data (Lei et al., "Distribution-Free Predictive Inference for
    Regression", 2018).
    """
    is_calibration = (
        F.xxhash64(*PRODUCT_DAY, F.lit(boosting.seed)) % CALIBRATION_ONE_IN == 0
    )
    forecaster = Examples.of(
        holdout.train.filter(~is_calibration), holdout.n_train
    ).fit(boosting)
    prediction = F.col("prediction")
    scale = F.sqrt(prediction + 1)
    tail = (1 - coverage) / 2
    ((lower_quantile, upper_quantile),) = (
        forecaster.predict(holdout.train.filter(is_calibration))
        .agg(
            F.percentile_approx((F.col(TARGET) - prediction) / scale, [tail, 1 - tail])
        )
        .first()
    )
    return forecaster.predict(holdout.test).withColumns(
        {
            "low": clip_at_zero(prediction + min(lower_quantile, 0.0) * scale),
            "high": prediction + max(upper_quantile, 0.0) * scale,
        }
    )
