"""Test that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedbackmart.queries.catalog import QUERIES, equivalent_sql
from tests.support import assert_matches_sql, setting

# Broadcast threshold per dataset. Disabled for the edge-case dataset to force shuffle joins.
BROADCAST_LIMITS = {"sample_dir": "10m", "awkward_dir": "-1", "empty_dir": "10m"}


@pytest.fixture(scope="module", params=BROADCAST_LIMITS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, equivalent_sql(name)
        )

    with (
        setting(
            spark,
            "spark.sql.autoBroadcastJoinThreshold",
            BROADCAST_LIMITS[request.param],
        ),
        ThreadPoolExecutor(max_workers=6) as pool,
    ):
        query_names = sorted({item.callspec.params["name"] for item in selected_tests})
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name in QUERIES if equivalent_sql(name)])
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
