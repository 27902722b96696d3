import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from vitalspark.llm import exact_dedup
from vitalspark.llm.exact_dedup import (
    FILTER_BYTES,
    drop_exact_duplicates,
    mark_exact_duplicates,
)


@pytest.mark.parametrize(
    "filter_bytes, most_shuffled", [(FILTER_BYTES, 10_600), (8, 30_000)]
)
def test_shuffles_only_candidates_and_stays_correct_with_saturated_filter(
    spark, monkeypatch, filter_bytes, most_shuffled
):
    shuffled_counts = []
    original_with_leaders = exact_dedup.with_leaders

    def spy_with_leaders(candidates_df, *args, **kwargs):
        shuffled_counts.append(candidates_df.count())
        return original_with_leaders(candidates_df, *args, **kwargs)

    monkeypatch.setattr(exact_dedup, "with_leaders", spy_with_leaders)
    # A third of the rows share one hot key; 100 other texts are duplicated at the end of the table.
    text_col = F.expr("if(id % 3 = 0, 'hot', concat('text ', id % 29850))").alias(
        "text"
    )
    docs = spark.range(0, 30_000, numPartitions=2).select(
        F.col("id").alias("doc_id"), text_col
    )
    marked_df = mark_exact_duplicates(docs, filter_bytes, rows_per_shard=15_000)

    def build_expected_row(n):
        if n % 3 == 0:
            return n, 29_997, 10_000, n == 29_997
        return (
            (n, n % 29_850 + 29_850, 2, n >= 150)
            if n % 29_850 < 150
            else (n, n, 1, True)
        )

    assert_same_rows(
        marked_df.drop("text", "text_sha256"), map(build_expected_row, range(30_000))
    )
    assert 10_200 <= shuffled_counts[0] <= most_shuffled


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "Ab"),
        (2, "aB"),
        (2, "aB"),
        (3, "Ä"),
        (4, "ä"),
        (5, ""),
        (6, None),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, (None, "x")]), "kept", "group_size"
    )
    deduplicated_df = drop_exact_duplicates(docs).cache()
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [*rows[2:5], *rows[6:]])
    assert_columns_preserved(deduplicated_df, "kept", "group_size")
