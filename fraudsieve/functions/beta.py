"""Credible intervals for proportions. Spark has no Beta quantile function, so it is implemented in NumPy."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Quadrature panel edges, in standard deviations of the log-odds. The heaviest tail decays like
# exp(-z), so the mass beyond 40 is negligible at double precision.
_HALF_EDGES = np.array([1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 40], dtype=float)
_EDGES = np.concatenate([-_HALF_EDGES[::-1], [0.0], _HALF_EDGES])
_NODES, _NODE_WEIGHTS = np.polynomial.legendre.leggauss(16)
_NEWTON_STEPS = 8


def beta_quantile(level: float, alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Compute the ``level`` quantile of Beta(alpha, beta), for shape parameters of at least 1.

    On the log-odds scale the density is always smooth and unimodal. It is integrated
    numerically around its mode, so cost and accuracy do not depend on the sample size.
    """
    is_reflected = alpha > beta
    min_shape = np.minimum(alpha, beta)
    max_shape = np.maximum(alpha, beta)
    scale = np.sqrt(1 / min_shape + 1 / max_shape)
    peak = min_shape / (min_shape + max_shape)

    def density(z):
        shift = z * scale
        return np.exp(
            min_shape * shift
            - (min_shape + max_shape) * np.log1p(peak * np.expm1(shift))
        )

    def integrate(start, end):
        half_width = (end - start) / 2
        return half_width * (
            _NODE_WEIGHTS[:, None] * density(start + half_width * (_NODES[:, None] + 1))
        ).sum(axis=0)

    panel_mass = np.array(
        [integrate(start, end) for start, end in zip(_EDGES, _EDGES[1:])]
    )
    cumulative_mass = panel_mass.cumsum(axis=0)
    target_mass = np.where(is_reflected, 1 - level, level) * cumulative_mass[-1]
    panel = (cumulative_mass < target_mass).sum(axis=0)
    column = np.arange(len(min_shape))
    excess_mass = cumulative_mass[panel, column] - target_mass
    start, end = _EDGES[panel], _EDGES[panel + 1]

    z = end - (end - start) * excess_mass / panel_mass[panel, column]
    for _ in range(_NEWTON_STEPS):
        z = np.clip(z + (integrate(z, end) - excess_mass) / density(z), start, end)
    odds = min_shape / max_shape * np.exp(z * scale)
    return np.where(is_reflected, 1, odds) / (1 + odds)


def proportion_credible_interval(
    count: Column | str, total: Column | str, lower: float = 0.05, upper: float = 0.95
) -> Column:
    """Return a struct of the ``lower`` and ``upper`` quantiles of Beta(count + 1, total - count + 1).

    This is the credible interval for a proportion observed as ``count`` of ``total`` rows, under a uniform prior.
    """

    @pandas_udf("lower double, upper double")
    def compute_interval(counts: pd.Series, totals: pd.Series) -> pd.DataFrame:
        # Long-tailed data repeats the same few counts, so compute each distinct pair once per batch.
        shapes = np.array([counts + 1, totals - counts + 1], dtype=float)
        (alpha, beta), inverse_indices = np.unique(shapes, axis=1, return_inverse=True)
        return pd.DataFrame(
            {
                "lower": beta_quantile(lower, alpha, beta)[inverse_indices],
                "upper": beta_quantile(upper, alpha, beta)[inverse_indices],
            }
        )

    return compute_interval(count, total)
