"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from nearsay.plans import ingest, insight
from nearsay.plans.ingest_sql import DAILY_LAGS
from nearsay.plans.insight_sql import EXACT_AUTHOR_REACH, EXACT_EXPANSION_VOLUME
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["large enough to be estimated", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_last_column_is_close(result_df, statement, data_dir, mostly, always):
    """Assert that at least 95% of estimates are within `mostly` and all are within `always`.

    Each bound is a (relative, absolute) tolerance pair; the larger allowed error applies.
    """
    estimates = {row[:-1]: row[-1] for row in collect_sorted_rows(result_df)}
    exact = {
        row[:-1]: row[-1] for row in collect_sorted_rows(run_sql(statement, data_dir))
    }
    assert estimates.keys() == exact.keys()

    def check_tolerance(rel_tol, abs_tol):
        return [
            abs(estimates[key] - expected) <= max(rel_tol * expected, abs_tol)
            for key, expected in exact.items()
        ]

    assert np.mean(check_tolerance(*mostly)) >= 0.95
    assert all(check_tolerance(*always))
    assert all(estimates[key] == 0 for key, expected in exact.items() if expected == 0)


def test_expansion_volume(spark, data_dir):
    result_df = insight.approx_expansion_volume(spark, data_dir)
    assert_last_column_is_close(
        result_df, EXACT_EXPANSION_VOLUME, data_dir, mostly=(0.1, 2), always=(0.3, 5)
    )


def test_author_reach(spark, data_dir):
    result_df = insight.approx_query_reach(spark, data_dir)
    assert_last_column_is_close(
        result_df, EXACT_AUTHOR_REACH, data_dir, mostly=(0.05, 1), always=(0.2, 3)
    )


def test_arrival_lag(spark, data_dir):
    lags_by_day = dict(collect_sorted_rows(run_sql(DAILY_LAGS, data_dir)))
    actual_rows = collect_sorted_rows(ingest.approx_arrival_lag(spark, data_dir))
    assert actual_rows and sorted(row[0] for row in actual_rows) == sorted(lags_by_day)
    for day, message_count, slow_message_count, *quantiles in actual_rows:
        lags = lags_by_day[day]
        assert (message_count, slow_message_count) == (
            len(lags),
            sum(lag > 5000 for lag in lags),
        )
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(lags)
        rank_tol = 0.005 * message_count + 1
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            assert (
                bisect_left(lags, lag) + 1 - rank_tol
                <= probability * message_count
                <= bisect_right(lags, lag) + rank_tol
            )
