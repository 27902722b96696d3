import pytest

from tests.llm.corpus import run_sql
from tests.support import assert_same_rows
from vitalspark.llm import queries, queries_sql

QUERY_SQL_PAIRS = [
    (queries.license_scan, queries_sql.BASE_LICENSE_PHRASES),
    (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
    (queries.jaccard_groups, queries_sql.JACCARD_GROUPS),
]


@pytest.mark.parametrize("data", ["medium_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize(
    "query, sql", QUERY_SQL_PAIRS, ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS]
)
def test_query_matches_reference_sql(spark, request, query, sql, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(sql, data_dir)
    actual = query(spark, data_dir).toArrow().select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query",
    [
        queries.feistel_shards,
        queries.temperature_mix,
        queries.language_id,
        queries.archive_round_trip,
        queries.repeated_substrings,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
