"""Check that entry points expressible in SQL return exactly the results of their reference SQL."""

import pytest

from feedbackmart.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.similar_document_groups, queries.SIMILAR_DOCUMENT_GROUPS_SQL),
        (
            queries.documents_without_boilerplate,
            queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "boilerplate", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)
