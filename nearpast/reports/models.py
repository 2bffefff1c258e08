"""Regression models fitted to topics and their join results."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    covar_pop,
    exp,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    sqrt,
    transform,
    var_pop,
    when,
    zip_with,
)

from nearpast.functions.arrival import EVENT_TIME, later_than
from nearpast.functions.times import HOUR, Duration, period_number
from nearpast.operators.latest_join import RIGHT, join_to_latest
from nearpast.operators.match import Match
from nearpast.plans.lineage import with_columns_computed_once, materialize

# Values a 32-bit sensor reports when a reading is out of range.
SATURATION_LIMITS = (-(2**31), 2**31 - 1)

_HOURS_PER_DAY = 24
_MAX_NEWTON_STEPS = 100


def fit_lateness_model(
    records: DataFrame, site_col: str, late_after: Duration, penalty: float = 0.0005
) -> DataFrame:
    """Estimate the late-arrival probability `p_late` per `site_col` and UTC `hour_of_day`.

    Fits an L2-regularized logistic regression on one-hot encoded sites and hours,
    minimizing the mean log loss plus `penalty` times the sum of squared weights.

    Records are aggregated into counts in one pass. Newton's method then optimizes only the 24
    hourly parameters, regardless of site count, because executors solve for each site's weight.
    """
    hour = pmod(period_number(EVENT_TIME, HOUR), _HOURS_PER_DAY).alias("hour")
    counts = (
        records.where(isnotnull(EVENT_TIME))
        .groupBy(site_col, hour)
        .agg(
            count("*").alias("n_records"),
            count_if(later_than(late_after)).alias("n_late"),
        )
    )
    hourly_counts = (
        array(
            *(expr(f"sum(IF(hour = {n}, {name}, 0))") for n in range(_HOURS_PER_DAY))
        ).alias(name)
        for name in ("n_records", "n_late")
    )
    sites = materialize(counts.groupBy(site_col).agg(*hourly_counts), "lateness")
    n_records, n_late = sites.agg(
        F.sum(_array_sum("n_records")), F.sum(_array_sum("n_late"))
    ).first()

    if n_late in (0, n_records):
        fitted = sites.withColumn(
            "p_late", array_repeat(lit(1.0 if n_late else 0.0), _HOURS_PER_DAY)
        )
    else:
        ridge = 2 * penalty * n_records
        base_log_odds = np.log(n_late / (n_records - n_late))
        fitted = _with_probabilities(
            sites, _fit_hourly_log_odds(sites, base_log_odds, ridge), ridge
        )
    hourly_stats = posexplode(arrays_zip("n_records", "n_late", "p_late")).alias(
        "hour_of_day", "cell"
    )
    return (
        fitted.select(site_col, hourly_stats)
        .select(site_col, "hour_of_day", "cell.*")
        .where("n_records > 0")
    )


def _fit_hourly_log_odds(
    sites: DataFrame, initial_log_odds: float, ridge: float
) -> np.ndarray:
    """Fit hourly log-odds (intercept plus hour weight). The unpenalized intercept is their mean."""
    log_odds = np.full(_HOURS_PER_DAY, initial_log_odds)
    penalty_matrix = ridge * (np.eye(_HOURS_PER_DAY) - 1 / _HOURS_PER_DAY)
    residuals = expr("transform(p_late, (p, h) -> n_records[h] * p - n_late[h])")
    variances = expr("transform(p_late, (p, h) -> n_records[h] * p * (1 - p))")
    # Site weights depend on the hourly log-odds, which reduces the Hessian (Schur complement).
    site_hessian = expr(
        "transform(v, (a, i) -> transform(v, (b, j) -> IF(i = j, a, 0) - a * b / stiffness))"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        fitted = with_columns_computed_once(
            _with_probabilities(sites, log_odds, ridge), v=variances
        )
        terms = fitted.withColumn("stiffness", _array_sum("v") + ridge).select(
            posexplode(concat(residuals, flatten(site_hessian)))
        )
        sums = np.array(
            [row[1] for row in sorted(terms.groupBy("pos").sum("col").collect())]
        )
        gradient = sums[:_HOURS_PER_DAY]
        hessian = sums[_HOURS_PER_DAY:].reshape(_HOURS_PER_DAY, _HOURS_PER_DAY)
        step = np.linalg.solve(
            hessian + penalty_matrix, gradient + penalty_matrix @ log_odds
        )
        step_norm = np.abs(step).max()
        log_odds -= step / max(1.0, step_norm)
        if step_norm < 1e-4:
            return log_odds
    raise ArithmeticError("the lateness model did not converge")


def _with_probabilities(
    sites: DataFrame, hourly_log_odds: np.ndarray, ridge: float
) -> DataFrame:
    """Add hourly `p_late`, bisecting for each site's optimal weight given `hourly_log_odds`."""
    log_odds = lit(hourly_log_odds)

    def predict(weight: Column) -> Column:
        return transform(log_odds, lambda logit: 1 / (1 + exp(-logit - weight)))

    def bisect_step(weight: Column, iteration: Column) -> Column:
        expected_late = _array_sum(
            zip_with("n_records", predict(weight), lambda n, p: n * p)
        )
        gradient = expected_late - _array_sum("n_late") + ridge * weight
        return weight - signum(gradient) * _array_sum("n_records") / ridge / F.pow(
            lit(2), iteration
        )

    iterations = sequence(lit(1), lit(50))
    return with_columns_computed_once(
        sites, p_late=aggregate(iterations, lit(0.0), bisect_step, predict)
    )


def _array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def fit_match_regression(
    left: DataFrame,
    right: DataFrame,
    match: Match,
    value_col: str,
    by: Sequence[str],
    min_pairs: int = 10,
) -> DataFrame:
    """Fit a least-squares regression of the left `value_col` on its matched value, per `by`.

    Null and saturated readings are excluded. `slope`, `intercept` and `rmse` are null
    unless the group has at least `min_pairs` pairs and two distinct right values.
    """
    joined = join_to_latest(left, right, match, fields=[value_col])
    target = col(value_col)
    predictor = col(RIGHT)[value_col]
    valid_pairs = joined.where(
        ~target.isin(*SATURATION_LIMITS) & ~predictor.isin(*SATURATION_LIMITS)
    )

    n_pairs = count("*")
    slope = regr_slope(target, predictor)
    residual_variance = var_pop(target) - slope * covar_pop(target, predictor)
    fit_stats = {
        "slope": slope,
        "intercept": regr_intercept(target, predictor),
        "rmse": sqrt(greatest(residual_variance, lit(0.0))),
    }
    can_fit = (n_pairs >= min_pairs) & (F.min(predictor) < F.max(predictor))
    fit_columns = (when(can_fit, stat).alias(name) for name, stat in fit_stats.items())
    return valid_pairs.groupBy(*by).agg(n_pairs.alias("n_pairs"), *fit_columns)
