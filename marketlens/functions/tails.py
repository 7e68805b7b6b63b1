"""Tail probabilities for converting a test statistic computed in Spark to a p-value."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

MIN_P_VALUE = 1e-300
_TOLERANCE = 1e-15

# Above this many degrees of freedom, the continued fraction loses precision but the normal approximation does not.
_NORMAL_APPROX_DOF = 100_000


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the upper-tail probability of ``statistic`` under the chi-square distribution.

    Every two additional degrees of freedom add one Poisson-like term to the tail. The sum starts from the
    normal tail for odd ``dof`` and from zero for even ``dof``.
    """
    if statistic <= 0:
        return 1.0
    half_stat = statistic / 2
    base_tail = math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0
    shapes = (step / 2 for step in range(dof % 2, dof, 2))
    terms = (
        math.exp(shape * math.log(half_stat) - half_stat - math.lgamma(shape + 1))
        for shape in shapes
    )
    return _clamp_probability(base_tail + math.fsum(terms))


def student_two_sided_tail(statistic: float, dof: int) -> float:
    """Return the two-sided p-value of ``statistic`` under Student's t distribution."""
    t2_over_dof = statistic * statistic / dof
    if t2_over_dof == 0:
        return 1.0
    if dof > _NORMAL_APPROX_DOF:
        return _clamp_probability(math.erfc(_t_to_z(t2_over_dof, dof) / math.sqrt(2)))
    a, b, x = dof / 2, 0.5, 1 / (1 + t2_over_dof)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    log_scale = b * math.log(t2_over_dof) - (a + b) * math.log1p(t2_over_dof) - log_beta
    if x < (a + 1) / (a + b + 2):
        return _clamp_probability(
            math.exp(log_scale) / (a * _beta_continued_fraction(a, b, x))
        )
    return _clamp_probability(
        1 - math.exp(log_scale) / (b * _beta_continued_fraction(b, a, t2_over_dof * x))
    )


def _clamp_probability(value: float) -> float:
    return 0.0 if value < MIN_P_VALUE else min(value, 1.0)


def _t_to_z(t2_over_dof: float, dof: int) -> float:
    """Return the z-score with the same tail probability as a t statistic, using Hill's expansion (1970)."""
    adjusted_dof = dof - 0.5
    z = math.sqrt(adjusted_dof * math.log1p(t2_over_dof))
    return z + (z**3 + 3 * z) / (48 * adjusted_dof**2)


def _beta_numerators(a: float, b: float, x: float) -> Iterator[float]:
    for m in count():
        yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Evaluate the incomplete beta function's continued fraction 1 + d1/(1 + d2/(1 + ...)) using Lentz's method."""
    value, upper, lower = 1.0, 1.0, math.inf
    for i, numerator in enumerate(_beta_numerators(a, b, x)):
        upper = 1 + numerator / upper or MIN_P_VALUE
        lower = 1 + numerator / lower or MIN_P_VALUE
        value *= upper / lower
        if i % 2 == 0 and abs(upper / lower - 1) < _TOLERANCE:
            break
    return value
