"""Compare the built-in queries with independent reference SQL."""

import pytest

from nearsay.plans.catalogue import all_queries
from nearsay.session import session_settings
from tests.statements import STATEMENTS
from tests.support import LARGE_DATA_CONF, assert_equals_sql, write_inputs


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_reference_sql_on_sample_data(request, side_by_side, sample_dir, query):
    def check(spark, query):
        assert_equals_sql(query(spark, sample_dir), STATEMENTS[query], sample_dir)

    side_by_side(request, check)


@pytest.mark.parametrize("query", STATEMENTS)
def test_edge_cases_without_broadcasts_in_non_utc_time_zone(
    request, side_by_side, awkward_dir, query
):
    def check(spark, query):
        with session_settings(
            spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
        ):
            assert_equals_sql(query(spark, awkward_dir), STATEMENTS[query], awkward_dir)

    side_by_side(request, check)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", all_queries().values())
def test_empty_inputs_return_no_rows(request, side_by_side, empty_dir, query):
    def check(spark, query):
        assert query(spark, empty_dir).collect() == []

    side_by_side(request, check)
