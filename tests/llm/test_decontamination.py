import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    random_text,
    get_shuffle_partitionings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from vitalspark.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from vitalspark.runtime import create_local_dataframe

BENCHMARK_TEXT = random_text(1, 12)
NINE_WORDS = " ".join(BENCHMARK_TEXT.split()[:9])
ROWS = [
    (1, f'"Before: {BENCHMARK_TEXT.upper()}! Between, Short-Item. After'),
    (2, NINE_WORDS),
    (2, BENCHMARK_TEXT),
    (3, None),
    (None, ""),
]


@pytest.fixture
def benchmark(spark):
    return create_local_dataframe(
        spark, [(9, BENCHMARK_TEXT), (10, "short item")], "item_id long, text string"
    )


@pytest.fixture
def docs(spark):
    return with_conflicting_columns(
        create_documents_df(spark, ROWS), "found", "pieces", "spans", "item_id"
    )


def test_finds_contamination_in_multiple_passes_when_benchmark_exceeds_broadcast_limit(
    docs, benchmark
):
    contamination_df = find_contamination(docs, benchmark, index_bytes=400)
    expected_spans = [{"start": 1, "end": 13}, {"start": 14, "end": 16}]
    assert_same_rows(
        contamination_df.select("doc_id", "n_words", "n_hit", "spans", "item_ids"),
        [
            (1, 17, 14, expected_spans, ["10", "9"]),
            (2, 9, 0, [], []),
            (2, 12, 12, [{"start": 0, "end": 12}], ["9"]),
            (3, 0, 0, [], []),
            (None, 0, 0, [], []),
        ],
    )


def test_cut_contaminated_spans_removes_only_matched_words(docs, benchmark):
    cleaned_df = cut_contaminated_spans(docs, benchmark).cache()
    expected = [
        (1, '"Before: Between, After'),
        (2, NINE_WORDS),
        (2, ""),
        (3, None),
        (None, ""),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)
    assert_columns_preserved(cleaned_df, "found", "pieces", "spans", "item_id")


def test_drop_contaminated_keeps_clean_documents_with_duplicate_ids(docs, benchmark):
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(cleaned_df.select("doc_id", "text"), [ROWS[1], *ROWS[3:]])


def test_drop_contaminated_avoids_shuffle_when_few_documents_match(docs, benchmark):
    assert get_shuffle_partitionings(drop_contaminated(docs, benchmark)) == []
