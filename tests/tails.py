"""Pure-Python tail probabilities, used as an independent reference implementation.

The expansions follow Abramowitz and Stegun, Handbook of Mathematical Functions: 26.5.8 for the incomplete
beta, 6.5.29 and 6.5.31 for the incomplete gamma.
"""

import math

import numpy as np


def _max_iterations(shape: float) -> int:
    return 300 + int(12 * math.sqrt(shape))


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series for the ratio of the two large gammas to avoid catastrophic cancellation of their logs.
    log_ratio = (
        (large - 0.5) * math.log1p(small / large)
        + small * (math.log(a + b) - 1)
        - small / (12 * large * (a + b))
    )
    return math.lgamma(small) - log_ratio


def _incomplete_beta(a: float, b: float, odds: float) -> float:
    """Evaluate the regularised incomplete beta at x = 1 / (1 + odds), for x up to about the distribution's mean."""
    x, fraction = 1 / (1 + odds), 0.0
    for m in reversed(range(_max_iterations(min(a, b)))):
        even_term = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        fraction = odd_term / (1 + even_term / (1 + fraction))
    return math.exp(
        -a * math.log1p(odds) - b * math.log1p(1 / odds) - _log_beta(a, b)
    ) / (a * (1 + fraction))


def f_survival(statistic: float, dof_between: float, dof_within: float) -> float:
    """Return P(F >= statistic)."""
    a = dof_within / 2
    b = dof_between / 2
    odds = statistic * dof_between / dof_within
    if odds <= 0:
        return 1.0
    return (
        _incomplete_beta(a, b, odds)
        if odds > (b + 1) / (a + 1)
        else 1 - _incomplete_beta(b, a, 1 / odds)
    )


def chi_square_survival(statistic: float, dof: float) -> float:
    """Return P(chi-square >= statistic)."""
    a, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        return 1 - scale / x * np.cumprod(x / (a + np.arange(_max_iterations(a)))).sum()
    fraction = 0.0
    for m in range(_max_iterations(a), 0, -1):
        fraction = m * (a - m) / (x - a + 2 * m + 1 + fraction)
    return scale / (x - a + 1 + fraction)
