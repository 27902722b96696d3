"""Test input scan counts and edge-case batches for the incremental summary and score stores."""

from tests.support import assert_same_rows, create_observations_df
from vitalspark.jobs.incremental import ScoreStore, SummaryStore
from vitalspark.models.catalog import StoredModel
from vitalspark.models.logistic import LogisticModel
from vitalspark.operators.patients import summarize

# The model and all patients in these tests are synthetic.
MODEL = StoredModel(
    "first", LogisticModel(-1.0, {"OBS_MEAN_HR": 0.01, "OBS_std_HR": 0.02})
)


def test_merge_computes_batch_patient_keys_once(spark, tmp_path):
    batch_df = create_observations_df(
        spark, [(patient, 70, "F", "HR", 60.0, 0) for patient in range(20)]
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    def count_merge_scans(batch_id: str) -> float:
        initial_count = rows_read.value
        SummaryStore(spark, str(tmp_path)).merge(
            batch_df.mapInArrow(count_rows, batch_df.schema), batch_id
        )
        return (rows_read.value - initial_count) / 20

    # Statistics and details each take one scan. A third finds the patients whose history is needed.
    assert [
        count_merge_scans(batch_id) for batch_id in ("first", "second", "second")
    ] == [2, 3, 0]


def test_incremental_scores_match_full_recompute_for_edge_case_batches(spark, tmp_path):
    valid_row = (1, 70, "F", "HR", 60.0, 0)
    batches = [
        [],
        [
            valid_row,
            valid_row,
            (2, None, None, "HR", 80.0, 0),
            (3, 40, "M", None, None, 0),
        ],
        [(None, 50, "M", "HR", 99.0, 0), (None, None, None, None, None, None)],
        # A new age must trigger rescoring for the patient, even if the row's code is null.
        [
            (1, 71, "F", None, None, 0),
            (3, 41, "", "HR", 90.0, 0),
            (4, 9, "F", "HR", None, 0),
        ],
        [],
        [(2, None, None, "HR", 80.0, 0), (2, None, None, "HR", float("nan"), 0)],
    ]
    score_store = ScoreStore(spark, str(tmp_path), lambda: MODEL)
    for batch_index, rows in enumerate(batches):
        score_store.rescore(create_observations_df(spark, rows), f"batch {batch_index}")
    combined_df = create_observations_df(
        spark, [row for rows in batches for row in rows]
    )
    expected_df = MODEL.predict(summarize(combined_df, labelled=False))
    assert_same_rows(score_store.read().drop("rescored"), expected_df)
    assert expected_df.count() == 5
