import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    get_shuffle_partitionings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, setting
from vitalspark.llm.frames import filter_by_keys
from vitalspark.llm.text import document_key


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_filter_by_keys_respects_broadcast_limit_and_returns_same_rows(
    spark, broadcast_bytes
):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    keys_df = create_documents_df(spark, EDGE_CASE_ROWS[:10]).select(document_key())
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for join_type, expected in (
            ("semi", EDGE_CASE_ROWS[:10]),
            ("anti", EDGE_CASE_ROWS[10:]),
        ):
            filtered_df = filter_by_keys(
                docs, document_key(), keys_df, join_type, broadcast_bytes
            )
            assert filtered_df.columns == docs.columns
            assert bool(get_shuffle_partitionings(filtered_df)) == (
                broadcast_bytes == 0
            )
            assert_same_rows(filtered_df.select("doc_id", "text"), expected)
