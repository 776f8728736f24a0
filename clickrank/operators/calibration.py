"""Platt scaling: fit a slope and intercept that map scores to calibrated logits."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, least, stddev_pop, when

from clickrank.functions.scores import logistic_loss, sigmoid

_MAX_ITERATIONS = 200
# Newton's method converges quadratically, so the error after a step this small is negligible.
_STEP_TOLERANCE = 1e-7
_NOISE_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """Fitted coefficients and the mean loss before and after calibration.

    ``slope``, ``intercept`` and ``loss_after`` are None if there is no unique finite optimum.
    """

    samples: int
    slope: float | None
    intercept: float | None
    loss_before: float | None
    loss_after: float | None


def fit_calibration(scored_df: DataFrame) -> Calibration:
    """Minimise the logistic loss of ``slope * score + intercept`` against ``label``.

    Each Newton step aggregates the full input, so pass a stored or materialised DataFrame.
    """
    score, label = col("score"), col("label")
    by_class = [when(label == value, score) for value in (0, 1)]
    [stats] = scored_df.agg(
        count("*").alias("samples"),
        avg(label).alias("click_rate"),
        avg(logistic_loss(score, label)).alias("loss"),
        avg(score).alias("centre"),
        stddev_pop(score).alias("spread"),
        least(*(F.max(a) - F.min(b) for a, b in (by_class, by_class[::-1]))).alias(
            "overlap"
        ),
    ).collect()
    # If the classes are separable, a steeper slope is always at least as good.
    if stats.overlap is None or stats.overlap <= _NOISE_TOLERANCE:
        return Calibration(stats.samples, None, None, stats.loss, None)

    init_params = np.array([0.0, math.log(stats.click_rate / (1 - stats.click_rate))])
    (weight, bias), loss = _minimise_loss(
        scored_df, (score - stats.centre) / stats.spread, init_params
    )
    slope = weight / stats.spread
    intercept = bias - slope * stats.centre
    return Calibration(
        stats.samples, slope, intercept, stats.loss, min(loss, stats.loss)
    )


def _minimise_loss(
    df: DataFrame, feature: Column, params: np.ndarray
) -> tuple[list[float], float]:
    best_loss, step = math.inf, np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, feature, params + step
        )
        if loss > best_loss + _NOISE_TOLERANCE:
            step /= 2
            continue
        params, best_loss = params + step, loss
        step = -np.linalg.lstsq(hessian, gradient)[0]
        if np.abs(step).max() <= _STEP_TOLERANCE * max(1.0, np.abs(params).max()):
            return (params + step).tolist(), loss
    raise ArithmeticError(
        f"the calibration did not converge in {_MAX_ITERATIONS} passes"
    )


def _compute_loss_and_derivatives(
    df: DataFrame, feature: Column, params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    logit = float(params[0]) * feature + float(params[1])
    probability = sigmoid(logit)
    error = probability - col("label")
    curvature = probability * (1 - probability)
    terms = [
        logistic_loss(logit, col("label")),
        *(error * feature, error),
        *(curvature * feature * feature, curvature * feature, curvature),
    ]
    [(loss, *gradient, hess_ww, hess_wb, hess_bb)] = df.agg(*map(avg, terms)).collect()
    return loss, np.array(gradient), np.array([[hess_ww, hess_wb], [hess_wb, hess_bb]])
