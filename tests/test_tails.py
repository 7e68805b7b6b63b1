"""Tests of tail probabilities against closed-form expressions and published critical values."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketlens.functions.tails import chi_square_tail, student_two_sided_tail

STATISTICS = st.floats(1e-6, 200)


@given(STATISTICS)
def test_student_t_matches_closed_form_for_one_and_two_degrees_of_freedom(t):
    assert student_two_sided_tail(t, 1) == pytest.approx(
        2 / math.pi * math.atan(1 / t), rel=1e-10
    )
    assert student_two_sided_tail(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-9
    )


@given(st.floats(0, 8), st.integers(10**10, 10**13))
def test_student_t_converges_to_normal_for_large_degrees_of_freedom(t, degrees):
    assert student_two_sided_tail(t, degrees) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-5, abs=0
    )


@given(STATISTICS, st.integers(1, 300))
def test_chi_square_tail_increases_with_degrees_of_freedom(statistic, degrees):
    assert (
        0
        <= chi_square_tail(statistic, degrees)
        <= chi_square_tail(statistic, degrees + 1) + 1e-12
        <= 1 + 1e-12
    )


@pytest.mark.parametrize(
    ("statistic", "degrees"),
    [(3.841459, 1), (5.991465, 2), (11.070498, 5), (38.885139, 26)],
)
def test_chi_square_five_percent_critical_values(statistic, degrees):
    assert chi_square_tail(statistic, degrees) == pytest.approx(0.05, rel=1e-5)


@pytest.mark.parametrize(
    ("statistic", "degrees"), [(2.570582, 5), (2.042272, 30), (1.962339, 1000)]
)
def test_student_t_five_percent_critical_values(statistic, degrees):
    assert student_two_sided_tail(statistic, degrees) == pytest.approx(0.05, rel=1e-5)


def test_negligible_tail_probabilities_are_zero():
    assert chi_square_tail(1390, 2) == student_two_sided_tail(150, 100_000) == 0
    assert chi_square_tail(1370, 2) > 0


@pytest.mark.parametrize("t", [0.1, 2, 10, 30])
def test_student_t_is_smooth_across_algorithm_threshold(t):
    below, at_threshold, above = (
        student_two_sided_tail(t, degrees) for degrees in (99_999, 100_000, 100_001)
    )
    assert above / at_threshold == pytest.approx(at_threshold / below, rel=1e-8)
