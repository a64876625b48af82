"""Univariate logistic regression on counts of trials and successes.

MLlib's solvers use a looser convergence tolerance and return huge coefficients when no fit exists.
Here each Newton step is a single Spark aggregation, and separable data is detected up front.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp

from evenkeel.functions.columns import sql_double
from evenkeel.workspace import cached_for_iteration

_MAX_STEPS = 200
_STEP_TOLERANCE = 1e-7
_LIKELIHOOD_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticCurve:
    """A logistic model whose log-odds of success are ``intercept + slope * x``."""

    intercept: float
    slope: float

    def probability(self, x: str) -> Column:
        """Return the predicted probability of success for column ``x``."""
        return 1 / (1 + exp(-self.intercept - self.slope * col(x)))


def fit_logistic(
    counts: DataFrame, x: str, trials: str, successes: str
) -> LogisticCurve | None:
    """Return the unregularized maximum-likelihood fit, or None if no unique finite fit exists.

    A fit exists if and only if no threshold on ``x`` separates the successes from the failures.
    """
    renamed = counts.selectExpr(
        f"`{x}` AS x", f"`{trials}` AS n", f"`{successes}` AS y"
    )
    with cached_for_iteration(renamed) as df:
        classes_overlap, x_mean, success_rate = df.selectExpr(
            """min(if(y > 0, x, NULL)) < max(if(y < n, x, NULL))
               AND min(if(y < n, x, NULL)) < max(if(y > 0, x, NULL))""",
            "sum(x * n) / sum(n)",
            "sum(y) / sum(n)",
        ).first()
        if not classes_overlap:
            return None

        coefficients, best_loglik = (
            np.array([math.log(success_rate / (1 - success_rate)), 0.0]),
            -math.inf,
        )
        step = np.zeros(2)
        for _ in range(_MAX_STEPS):
            loglik, gradient, neg_hessian = _evaluate_log_likelihood(
                df, x_mean, coefficients + step
            )
            if loglik < best_loglik - _LIKELIHOOD_TOLERANCE * abs(best_loglik):
                step = step / 2
                continue
            coefficients, best_loglik = coefficients + step, loglik
            step = np.linalg.lstsq(neg_hessian, gradient)[0]
            if np.abs(step).max() < _STEP_TOLERANCE * (1 + np.abs(coefficients).max()):
                centred_intercept, slope = (coefficients + step).tolist()
                return LogisticCurve(centred_intercept - slope * x_mean, slope)
    raise ArithmeticError(f"the logistic fit did not converge in {_MAX_STEPS} steps")


def _evaluate_log_likelihood(
    df: DataFrame, x_mean: float, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, its gradient and its negative Hessian."""
    centred_intercept, slope = coefficients.tolist()
    terms = df.selectExpr(
        "n",
        "y",
        f"x - {sql_double(x_mean)} AS u",
        f"{sql_double(centred_intercept)} + {sql_double(slope)} * u AS z",
        "1 / (1 + exp(-z)) AS p",
        "n * p * (1 - p) AS w",
    )
    loglik, g0, g1, h00, h01, h11 = terms.selectExpr(
        "sum(y * z - n * (greatest(z, 0) + log1p(exp(-abs(z)))))",
        "sum(y - n * p)",
        "sum((y - n * p) * u)",
        "sum(w)",
        "sum(w * u)",
        "sum(w * u * u)",
    ).first()
    return loglik, np.array([g0, g1]), np.array([[h00, h01], [h01, h11]])
