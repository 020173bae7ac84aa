"""Idempotency tests: rerunning an entry point on the same output folder changes no table."""

import pytest

from feedbackmart.queries.catalog import QUERIES
from feedbackmart.sources.store import Store
from tests.support import values


def collect_committed_tables(spark, out_dir):
    snapshots = [Store(spark, str(root)).snapshot() for root in out_dir.iterdir()]
    return {
        name: [values(spark.read.parquet(path)) for path in snapshot.paths(name)]
        for snapshot in snapshots
        for name in snapshot.folders
    }


@pytest.mark.parametrize(
    "name",
    [
        "feed_rule_violations",
        "raw_customer_merge",
        "cleaning_rejects",
        "date_dim_load",
        "product_dim_load",
        "feedback_fact_load",
        "star_flat_export",
        "stream_raw_load",
    ],
)
def test_query_is_idempotent(spark, awkward_dir, tmp_path, name):
    QUERIES[name](spark, awkward_dir, out_dir=str(tmp_path))
    first_run_tables = collect_committed_tables(spark, tmp_path)
    QUERIES[name](spark, awkward_dir, out_dir=str(tmp_path))
    assert collect_committed_tables(spark, tmp_path) == first_run_tables != {}
