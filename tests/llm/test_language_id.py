import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    random_language_text,
    with_conflicting_columns,
)
from tests.support import to_rows, assert_same_rows
from vitalspark.llm.language_id import LanguageModel
from vitalspark.llm.queries import language_id
from vitalspark.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_language_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows += [(None, None, "cc"), (1, "123", "dd"), (1, "unlabelled", None), rows[1]]
    return LanguageModel.fit(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string"), 10
    )


def test_predicts_from_full_text_and_rejects_low_margin_predictions(spark, model):
    cases = {
        random_language_text(100, 50, "aa").upper(): ("aa", False),
        f"{random_language_text(101, 5000, 'aa')} {random_language_text(102, 40_000, 'bb')}": (
            "bb",
            False,
        ),
        random_language_text(103, 2, "aa"): ("aa", False),
        "日本語": ("bb", True),
        "12 + 3 → 15 😀": ("und", True),
        "": ("und", True),
        None: ("und", True),
    }
    assert list(model.dictionaries) == ["bb", "aa"]
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(cases)), "verdict", "score", "lang"
    )
    predictions = model.predict(docs).collect()
    assert {row.text: (row.lang_pred, row.rejected) for row in predictions} == cases
    assert all(0 <= row.score <= 1 for row in predictions)
    accepted_df = model.drop_rejected(docs.union(docs))
    assert_same_rows(accepted_df.select("doc_id"), [(0,), (1,), (2,)] * 2)
    assert_columns_preserved(accepted_df, "verdict", "score", "lang")


def test_fit_learns_words_after_long_shared_prefix(spark):
    # The prefix and both languages are synthetic.
    shared_prefix = "shared notice " * 1000
    labels = enumerate(["aa", "bb"] * 5)
    rows = [
        (n, shared_prefix + random_language_text(n, 200, lang), lang)
        for n, lang in labels
    ]
    model = LanguageModel.fit(
        create_local_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    for _, text, lang in rows:
        assert set(text.encode().split()) <= set(model.dictionaries[lang].split())
    docs = create_documents_df(
        spark,
        [
            (0, random_language_text(100, 50, "aa")),
            (1, random_language_text(101, 50, "bb")),
        ],
    )
    predictions_df = model.predict(docs).select("doc_id", "lang_pred", "rejected")
    assert_same_rows(predictions_df, [(0, "aa", False), (1, "bb", False)])


@pytest.mark.parametrize("size", [4, 7, 100])
def test_dictionary_ends_with_words_of_highest_distinct_document_frequency(spark, size):
    texts = ["a a a z é", "a a a z é", "a a a z é", "B z é c", "b, c d", "b"]
    rows = [(n, text, "aa") for n, text in enumerate(texts)]
    labelled_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    )
    model = LanguageModel.fit(labelled_df, dictionary_bytes=size)
    assert model.dictionaries == {"aa": " a d c z é b ".encode()[-size:]}


def test_drop_rejected_evaluates_classifier_udf_once(spark, model):
    accepted_df = model.drop_rejected(create_documents_df(spark, [(1, "abc")]))
    assert (
        accepted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "known, verdict", [({}, ("und", 0.0)), ({"aa": b" a b "}, ("aa", 1.0))]
)
def test_predicts_with_fewer_than_two_languages(spark, known, verdict):
    predictions_df = LanguageModel(known).predict(
        create_documents_df(spark, [(1, "abc")])
    )
    assert to_rows(predictions_df.select("lang_pred", "score")) == [verdict]


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    true_labels = dict(zip(table["doc_id"].to_pylist(), table["lang"].to_pylist()))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    labels = pa.array(
        [
            "leaked" if doc_id in held_out_ids else lang
            for doc_id, lang in true_labels.items()
        ]
    )
    relabelled = table.drop_columns("lang").append_column("lang", labels)
    pq.write_table(relabelled, tmp_path / "documents.parquet")
    predictions = language_id(spark, str(tmp_path)).where("held_out").collect()
    assert {row.doc_id for row in predictions} == held_out_ids
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(predictions)
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)
