"""Tests for row-level functions against closed forms, published statistical tables and the Python standard library."""

import math
import sys
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeway.functions import distributions
from ridgeway.functions.arrays import cumulative_sums
from ridgeway.functions.sql import literal, quoted
from ridgeway.functions.text import WHITE_SPACE


def evaluate(func, *args):
    return func(*(np.array([float(value)]) for value in args))[0]


@settings(database=None, deadline=None)
@given(st.floats(1e-6, 1e6))
def test_student_t_tails_with_one_degree_of_freedom(t):
    expected = 2 * math.atan(1 / t) / math.pi
    assert evaluate(distributions.t_two_sided, t, 1) == pytest.approx(
        expected, rel=1e-10
    )


@settings(database=None, deadline=None)
@given(st.floats(0, 40), st.integers(1, 10**8))
def test_f_tail_with_two_numerator_degrees_of_freedom(statistic, df):
    expected = math.exp(-df / 2 * math.log1p(2 * statistic / df))
    assert evaluate(distributions.f_tail, statistic, 2, df) == pytest.approx(
        expected, rel=1e-6
    )


@pytest.mark.parametrize(
    ("df", "critical"),
    [(1, 12.7062), (2, 4.3027), (10, 2.2281), (120, 1.9799), (1e7, 1.96), (1e11, 1.96)],
)
def test_student_t_critical_values(df, critical):
    assert evaluate(distributions.t_critical, 0.95, df) == pytest.approx(
        critical, abs=1e-4
    )


@pytest.mark.parametrize(
    ("df", "statistic"), [(1, 3.841459), (2, 5.991465), (7, 14.067140), (30, 43.772972)]
)
def test_chi_squared_tail_at_five_percent_critical_values(df, statistic):
    assert evaluate(distributions.chi_squared_tail, statistic, df) == pytest.approx(
        0.05, abs=1e-7
    )
    assert evaluate(distributions.chi_squared_tail, 0, df) == pytest.approx(1)


def test_normal_tails_at_five_percent_critical_value():
    assert evaluate(distributions.normal_two_sided, -1.959964) == pytest.approx(
        0.05, abs=1e-7
    )


def test_whitespace_matches_unicode_definition():
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_edge_case_literals_and_identifiers_round_trip_through_sql(spark):
    texts = ["it's", "back\\slash\\", "line\nbreak", '"', "100\\%", "${spark.app.name}"]
    expected = {
        f"a.b `{n}`": value for n, value in enumerate([*texts, -(2**63), 0.1, math.inf])
    }
    columns = (
        f"{literal(value)} AS {quoted(name)}" for name, value in expected.items()
    )
    assert spark.range(1).selectExpr(*columns).first().asDict() == expected


def test_cumulative_sums_for_varying_array_lengths(spark):
    arrays_df = spark.range(1, 70).selectExpr("sequence(1, id) AS items")
    for items, totals in arrays_df.selectExpr(
        "items", cumulative_sums("items")
    ).collect():
        assert totals == list(accumulate(items))
