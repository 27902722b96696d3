import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    replace_random_words,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from vitalspark.llm.queries import repeated_substrings
from vitalspark.llm.suffixes.buckets import iter_anchor_runs, compute_bucket_pointers
from vitalspark.llm.suffixes.dedup import remove_duplicate_substrings

small_alphabet_bytes = st.lists(
    st.sampled_from([0, 1, 255]), min_size=40, max_size=300
).map(bytes)


def brute_force_dedup(rows, length):
    """Yield each row's ID, removed spans and retained bytes by counting all sliding windows."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], kept_bytes


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 4), st.integers(1, 40))
def test_suffixes_share_bucket_pointer_iff_prefixes_match(chunk, num_repeats, length):
    data = chunk * num_repeats
    windows = [data[i : i + length] for i in range(len(data) - length + 1)]
    pointers = compute_bucket_pointers(data, length).tolist()[: len(windows)]
    assert len(set(zip(windows, pointers))) == len(set(windows)) == len(set(pointers))


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 20), st.integers(0, 20))
def test_equal_windows_get_the_same_anchor(chunk, ngram_length, extra_length):
    data = chunk * 2
    length = ngram_length + extra_length
    anchors, starts, counts, _ = np.array(
        [*iter_anchor_runs(data, length, ngram_length)]
    ).T
    assert (starts + counts).tolist() == [*starts[1:], len(data) - length + 1]
    window_anchor_pairs = {
        (data[i : i + length], anchor)
        for i, anchor in enumerate(anchors.repeat(counts))
    }
    assert len(window_anchor_pairs) == len(dict(window_anchor_pairs))


@pytest.mark.parametrize("length, bucket_bytes", [(200, 2**20), (200, 1500), (7, 40)])
def test_substring_deduplication_matches_brute_force(spark, length, bucket_bytes):
    shared_passage = random_text(1, 80)
    repeated_passage = random_text(2, 90)
    texts = [
        f"{random_text(10 + n, n)} {shared_passage} {random_text(50 + n, 30 - n)}"
        for n in range(30)
    ]
    texts += [
        f"{repeated_passage} in between {repeated_passage}",
        replace_random_words(shared_passage, 3, 1),
        *[
            "a" * 5000,
            "b" * 200,
            "c" * 201,
            "xy" * 101,
            "start " + "period" * 900 + " end",
        ],
        *[f"{delimiter}{random_text(4, 60)[:199]}{delimiter}" for delimiter in "12"],
        *[f"{delimiter}{random_text(5, 60)[:200]}{delimiter}" for delimiter in "34"],
        *[random_text(6, 60)[:150], random_text(6, 60)[150:300], random_text(6, 60)],
        *[random_text(7, 60) + letter for letter in "éè"],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "unique", "offset", "data"
    )
    result_df = remove_duplicate_substrings(docs, length, bucket_bytes).cache()
    assert_same_rows(
        result_df.select("doc_id", "removed_spans", "kept_bytes"),
        brute_force_dedup(rows, length),
    )
    assert_columns_preserved(result_df, "unique", "offset", "data")
    assert result_df.where(f"doc_id = {len(texts) - 1}").first().kept_text == "�"


def test_repeated_substrings_matches_brute_force_on_sample_corpus(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = []
    for (_, text), (doc_id, spans, kept_bytes) in zip(
        rows, brute_force_dedup(rows, 200)
    ):
        num_bytes = len(text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, num_bytes, num_bytes - len(kept_bytes), len(spans), digest)
        )
    assert_same_rows(repeated_substrings(spark, small_dir), expected)
