"""Lightweight models trained on historical picks to improve on raw win rates."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.functions.numbers import TOLERANCE, determinant, finite, total
from barframe.functions.series import BY_TICKER
from barframe.operators.backtest import get_historical_picks
from barframe.operators.clustering import k_means
from barframe.rules import DIAMOND, GOLDEN, HOLDING_DAYS, SILVER, STANDARD_RULES
from barframe.schemas import BAR_KEY_COLUMNS
from barframe.scratch import materialize

logger = logging.getLogger(__name__)

REGRESSOR_COEF_COLUMNS = {
    "rsi": "rsi_coef",
    "williams_r": "williams_coef",
    "cci": "cci_coef",
}
BEHAVIOUR_FEATURES = ("diamond_share", "win_share", "avg_return_pct")

# Regressors are treated as collinear if the determinant of their correlation matrix is below this value.
_SINGULARITY_THRESHOLD = 1e-12
# A small L2 penalty keeps the solution unique when a feature is constant or perfectly separates the classes.
_RIDGE_PENALTY = 1e-4
# Task results are summed in nondeterministic order. Rounding the coefficients hides the floating-point noise.
_COEFFICIENT_DECIMALS = 7
_FEATURE_LIMIT = 5.0


class PredictionMetrics(NamedTuple):
    """Out-of-sample evaluation metrics for predicted probabilities. Undefined metrics are None."""

    rows: int
    area_under_roc: float | None
    mean_squared_error: float | None
    mean_probability: float | None
    positive_share: float | None


def predict_upgrades(backtest_df: DataFrame, test_from: dt.date) -> DataFrame:
    """Predict the probability of a higher score on the next bar for Silver and Golden picks from ``test_from`` on."""
    labelled_df = backtest_df.withColumns(
        {
            "upgraded": BY_TICKER.following("score") > F.col("score"),
            "known_on": BY_TICKER.following("bar_date"),
        }
    )
    return _fit_and_predict(
        get_historical_picks(labelled_df).filter(F.col("tier").isin(SILVER, GOLDEN)),
        "upgraded",
        test_from,
    )


def predict_wins(
    backtest_df: DataFrame, test_from: dt.date, holding_days: int = HOLDING_DAYS
) -> DataFrame:
    """Predict the probability that each pick from ``test_from`` on trades above its close within the holding period."""
    label_columns = {
        "won": F.col("peak_return_pct") > 0,
        "known_on": F.date_add("bar_date", holding_days),
    }
    return _fit_and_predict(
        get_historical_picks(backtest_df).withColumns(label_columns), "won", test_from
    )


def evaluate_predictions(predictions: DataFrame, label_col: str) -> PredictionMetrics:
    """Evaluate the ``probability`` column against a boolean label column."""
    eval_df = predictions.select(
        "probability", F.col(label_col).cast("double").alias("label")
    )
    mse_expr = F.avg(F.pow(F.col("probability") - F.col("label"), 2))
    row_count, mse, mean_probability, positive_rate = eval_df.agg(
        F.count("*"), mse_expr, F.avg("probability"), F.avg("label")
    ).first()
    has_both_classes = positive_rate not in (None, 0, 1)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return PredictionMetrics(
        row_count,
        evaluator.evaluate(eval_df) if has_both_classes else None,
        mse,
        mean_probability,
        positive_rate,
    )


def regress_returns(picks: DataFrame) -> DataFrame:
    """Fit a per-tier least-squares regression of peak return on the indicators in ``REGRESSOR_COEF_COLUMNS``.

    A single aggregation computes the means and covariances for all tiers, then Cramer's rule solves the
    three normal equations in each tier's row. The fit is null if there is no unique solution.
    """
    target = "peak_return_pct"
    regressors = list(REGRESSOR_COEF_COLUMNS)
    variables = [*regressors, target]
    pairs = [
        (first, second)
        for first in variables
        for second in variables
        if first <= second
    ]
    moments_df = (
        picks.dropna(subset=variables)
        .groupBy("tier")
        .agg(
            F.count("*").alias("pick_count"),
            *(F.avg(name).alias(name) for name in variables),
            *(F.covar_pop(*pair).alias("_with_".join(pair)) for pair in pairs),
        )
    )

    def covariance(*pair: str) -> Column:
        return F.col("_with_".join(sorted(pair)))

    def cramer_determinant(replaced_regressor: str | None = None) -> Column:
        columns = [
            target if name == replaced_regressor else name for name in regressors
        ]
        return determinant(
            [[covariance(row, column) for column in columns] for row in regressors]
        )

    var_1, var_2, var_3 = variances = [covariance(name, name) for name in regressors]
    has_unique_solution = (
        (F.col("pick_count") > len(regressors))
        & (F.least(*variances) > TOLERANCE**2)
        & (cramer_determinant() > _SINGULARITY_THRESHOLD * var_1 * var_2 * var_3)
    )
    coefficients_df = moments_df.withColumns(
        {
            coef_col: F.when(
                has_unique_solution,
                F.try_divide(cramer_determinant(name), cramer_determinant()),
            )
            for name, coef_col in REGRESSOR_COEF_COLUMNS.items()
        }
    )
    intercept = F.col(target) - total(
        F.col(coef_col) * F.col(name)
        for name, coef_col in REGRESSOR_COEF_COLUMNS.items()
    )
    explained_variance = total(
        F.col(coef_col) * covariance(name, target)
        for name, coef_col in REGRESSOR_COEF_COLUMNS.items()
    )
    r_squared = F.try_divide(explained_variance, covariance(target, target))
    return coefficients_df.select(
        "tier",
        "pick_count",
        intercept.alias("intercept"),
        *REGRESSOR_COEF_COLUMNS.values(),
        r_squared.alias("r_squared"),
    )


def compute_behaviour_features(picks: DataFrame, min_picks: int = 20) -> DataFrame:
    """Compute ``BEHAVIOUR_FEATURES`` for each ticker that has at least ``min_picks`` picks with a known outcome."""
    peak_return = F.col("peak_return_pct")
    features_df = (
        picks.filter(peak_return.isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("picks"),
            F.avg((F.col("tier") == DIAMOND).cast("int")).alias("diamond_share"),
            F.avg((peak_return > 0).cast("int")).alias("win_share"),
            F.avg(peak_return).alias("avg_return_pct"),
        )
    )
    return features_df.filter(F.col("picks") >= min_picks).drop("picks")


def cluster_tickers(
    profiles: DataFrame,
    features: Sequence[str] = BEHAVIOUR_FEATURES,
    num_clusters: int = 4,
) -> DataFrame:
    """Add ``cluster_id`` using k-means on the standardised features. Cluster assignments are deterministic."""
    return k_means(profiles, features, num_clusters)


def _build_features() -> Column:
    """Build an array of features known as of the pick date, at roughly unit scale. Missing values become 0."""
    close = F.col("close_price")
    high = F.col("high_price")
    low = F.col("low_price")
    avg_abs_change = F.col("average_gain") + F.col("average_loss")
    margins = {
        "rsi_flag": (F.col("rsi") - STANDARD_RULES.rsi_min) / 10,
        "williams_flag": (F.col("williams_r") - STANDARD_RULES.williams_min) / 25,
        "macd_flag": F.try_divide(F.col("macd") - F.col("macd_signal"), avg_abs_change)
        * 4,
    }
    features = [
        F.try_divide(close - low, high - low),
        F.try_divide(avg_abs_change, close) * 50,
        F.try_divide(F.col("macd") - F.col("macd_prev"), avg_abs_change) * 10,
        (F.col("rsi") - F.col("rsi_prev")) / 5,
        F.col("cci") / 100,
        (F.col("mfi") - 50) / 25,
    ]
    for flag, margin in margins.items():
        features += [F.col(flag).cast("double"), margin, F.least(margin, F.lit(0.0))]
    limit = F.lit(_FEATURE_LIMIT)
    imputed_features = F.transform(
        F.array(*features), lambda value: F.coalesce(finite(value), F.lit(0.0))
    )
    return F.transform(
        imputed_features, lambda value: F.greatest(F.least(value, limit), -limit)
    )


def _fit_and_predict(picks: DataFrame, label_col: str, test_from: dt.date) -> DataFrame:
    """Train on labels known before ``test_from`` and return predictions for picks on or after that date."""
    labelled_df = picks.filter(F.col(label_col).isNotNull())
    features_df = materialize(
        labelled_df.select(
            *BAR_KEY_COLUMNS,
            "tier",
            label_col,
            "known_on",
            _build_features().alias("inputs"),
        )
    )
    train_df = features_df.filter(F.col("known_on") < test_from).select(
        F.col(label_col).cast("double").alias("label"),
        array_to_vector(F.col("inputs")).alias("features"),
    )
    probability = _fit_logistic(train_df, F.col("inputs")).alias("probability")
    predictions = features_df.filter(F.col("bar_date") >= test_from).select(
        *BAR_KEY_COLUMNS, "tier", label_col, probability
    )
    logger.info(
        "Predicted '%s' from %s on: %s",
        label_col,
        test_from,
        evaluate_predictions(predictions, label_col),
    )
    return predictions


def _fit_logistic(train_df: DataFrame, features: Column) -> Column:
    """Fit a logistic regression and return its probability expression, or a constant given fewer than two classes."""
    positive_rate = train_df.agg(F.avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    model = GeneralizedLinearRegression(family="binomial", regParam=_RIDGE_PENALTY).fit(
        train_df
    )
    intercept = round(model.intercept, _COEFFICIENT_DECIMALS)
    coefficients = model.coefficients.toArray().round(_COEFFICIENT_DECIMALS).tolist()
    log_odds = intercept + total(
        features[index] * coef for index, coef in enumerate(coefficients)
    )
    return 1 / (1 + F.exp(-log_odds))
