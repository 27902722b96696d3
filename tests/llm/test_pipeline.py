import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    run_sql,
    random_language_text,
)
from tests.support import Stopped, to_rows, assert_same_rows, stop_before_completing
from vitalspark.llm.queries_sql import BENCHMARK_CONTAMINATION, JACCARD_GROUPS


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    languages = ["aa", "bb"] * 60
    clean_rows = [
        (n, random_language_text(n, 150, lang), lang)
        for n, lang in enumerate(languages)
    ]
    benchmark_text = random_language_text(500, 12, "aa")
    dirty_rows = [
        (200, clean_rows[0][1], "aa"),
        (201, replace_random_words(clean_rows[1][1], 1, 2), "bb"),
        (202, f"{random_language_text(501, 150, 'aa')} {benchmark_text}", "aa"),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
        clean_rows[2],
    ]
    sources = ["big", "big", "big", "big", "small", None]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "source": sources[n % 6],
            "score": "own",
        }
        for n, (doc_id, text, lang) in enumerate([*clean_rows, *dirty_rows])
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    sharded_pdf = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).toPandas()
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == list(rows[0]) for table in stage_outputs)
    identified_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in stage_outputs
    )

    def exclude_edge_case_ids(ids):
        return sorted(doc_id for doc_id in ids if doc_id in range(300))

    assert exclude_edge_case_ids(identified_ids) == sorted(
        [*range(120), 2, 200, 201, 202]
    )
    assert not {9001, 9002, 9003, 9004} & set(identified_ids)
    assert exclude_edge_case_ids(deduplicated_ids) == [*range(120), 202]
    assert exclude_edge_case_ids(decontaminated_ids) == [*range(120)]
    assert set(mixed_ids) < set(decontaminated_ids) and len(mixed_ids) > len(
        set(mixed_ids)
    )
    assert len(sharded_pdf.groupby(["shard", "slot"])) == len(mixed_ids)
    assert set(sharded_pdf.score) == {"own"}


@pytest.mark.parametrize(
    "stage, sql, condition",
    [
        (
            corpus_pipeline.remove_near_duplicates,
            JACCARD_GROUPS,
            "doc_id = component_id",
        ),
        (corpus_pipeline.decontaminate, BENCHMARK_CONTAMINATION, "NOT contaminated"),
    ],
    ids=["near_duplicates", "decontamination"],
)
def test_filter_stage_matches_reference_sql(spark, medium_dir, stage, sql, condition):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    retained_ids_sql = f"SELECT doc_id FROM ({sql}) WHERE {condition}"
    expected = run_sql(
        f"FROM documents WHERE doc_id IN ({retained_ids_sql})", medium_dir
    )
    assert 0 < expected.num_rows < docs.count()
    assert_same_rows(stage(spark, docs, medium_dir), expected)


def test_interrupted_pipeline_can_be_rerun_on_updated_corpus(
    spark, tmp_path, monkeypatch
):
    stages = [(name, lambda spark, docs, sf_dir: docs) for name in ("first", "second")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "documents.parquet")
    with stop_before_completing("second"), pytest.raises(Stopped):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out" / "second").exists()
    pq.write_table(pa.table({"doc_id": [2]}), tmp_path / "documents.parquet")
    assert to_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    ) == [(2,)]


def test_pipeline_handles_empty_corpus(spark, empty_corpus_dir):
    result_df = corpus_pipeline.run(spark, empty_corpus_dir)
    assert result_df.count() == 0 and result_df.columns[-2:] == ["shard", "slot"]
