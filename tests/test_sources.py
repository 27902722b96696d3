import csv
import json
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.sample_data import HEADER
from tests.support import (
    to_rows,
    assert_matches_sql,
    assert_same_rows,
    create_observations_df,
    setting,
)
from vitalspark.errors import StorageError
from vitalspark.jobs.ingest import ingest
from vitalspark.operators.features import build_feature_rows
from vitalspark.operators.patients import summarize
from vitalspark.operators.uploads import MAX_PUSHDOWN_UPLOADS, parse_uploads
from vitalspark.plans.extracts import warehouse_table_replace
from vitalspark.plans.extracts_sql import WAREHOUSE_TABLE_REPLACE
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import TRAINING_COLUMNS
from vitalspark.sources import stored_table
from vitalspark.sources.payloads import write_payloads
from vitalspark.sources.stored_table import StoredTable
from vitalspark.sources.warehouse import CatalogTable, FolderTable, JdbcTable

LINE_SCHEMA = "upload_id bigint, line_no bigint, line_text string"
NULL_VALUES = (None,) * 6


def pairs(spark, *rows):
    return create_local_dataframe(spark, rows, "key string, number int")


def create_upload_lines_df(spark, *lines):
    return create_local_dataframe(
        spark, [(1, line_no, text) for line_no, text in enumerate(lines)], LINE_SCHEMA
    )


def test_parse_uploads_assigns_first_matching_status(spark):
    # Synthetic records, most of them deliberately malformed.
    cases = {
        '5000000000,70.0," F ",HR, 1.2E+02 ,+1': (
            "ok",
            5000000000,
            70,
            " F ",
            "HR",
            120.0,
            1,
        ),
        '1,NA,"a ""b"", c","x\ny",.5': ("ok", 1, None, 'a "b", c', "x\ny", 0.5, None),
        '1,2,"' + '""' * 20000 + '",a\\': ("ok", 1, 2, '"' * 20000, "a\\", None, None),
        ',"",None,"N/A",nan,NULL': ("ok", *NULL_VALUES),
        "1,2,F,HR,3,0,": ("bad_record", *NULL_VALUES),
        '1,2,F"x,HR,high,0': ("bad_record", *NULL_VALUES),
        '1,2,"F" ,HR,3,0': ("bad_record", *NULL_VALUES),
        '"': ("bad_record", *NULL_VALUES),
        "1,2147483648,F,HR,3,0": ("bad_number", *NULL_VALUES),
        "1,2.5,F,HR,3,0": ("bad_number", *NULL_VALUES),
        "1,2,F,HR,1e999,0": ("bad_number", *NULL_VALUES),
        "1,2,F,HR,3f,0": ("bad_number", *NULL_VALUES),
        "1,2,F,HR,\t3,0": ("bad_number", *NULL_VALUES),
        " ": ("bad_number", *NULL_VALUES),
        HEADER: ("bad_number", *NULL_VALUES),
    }
    parsed_df = parse_uploads(create_upload_lines_df(spark, HEADER, "", *cases))
    rows = to_rows(parsed_df.select("line_text", "status", *TRAINING_COLUMNS))
    assert {row[0]: row[1:] for row in rows} == cases


def test_parse_uploads_handles_all_short_quote_and_comma_combinations(spark):
    def generate_strings(max_length):
        return [
            "".join(t)
            for size in range(max_length + 1)
            for t in product('",a', repeat=size)
        ]

    # Map each CSV field encoding, then each valid line suffix of up to two fields, to its values.
    field_values = {
        '"' + text.replace('"', '""') + '"': text or None
        for text in generate_strings(4)
    }
    field_values |= {"a" * size: "a" * size or None for size in range(7)}
    suffix_values = {encoded: (text, None) for encoded, text in field_values.items()}
    suffix_values |= {
        f"{a},{b}": (field_values[a], field_values[b])
        for a, b in product(field_values, repeat=2)
    }

    header = "PATIENT_NUM,AGE,OBSV_VALUE_NUMERIC,GENDER_NAME,OBSERVATION_CODE"
    parsed_df = parse_uploads(
        create_upload_lines_df(
            spark, header, *(f"1,2,3,{suffix}" for suffix in generate_strings(6))
        )
    )
    rows = parsed_df.collect()
    assert len(rows) == len(generate_strings(6))
    for row in rows:
        expected_fields = suffix_values.get(row.line_text.removeprefix("1,2,3,"))
        expected = (
            ("ok", *expected_fields) if expected_fields else ("bad_record", None, None)
        )
        assert (
            row.status,
            row.gender_name,
            row.observation_code,
        ) == expected, row.line_text


def test_ingest_quarantines_rejects_and_rerun_overwrites_both_outputs(spark, tmp_path):
    first_run = ingest(
        create_upload_lines_df(spark, HEADER, "1,2,F,HR,3,0", "1,old,F,HR,3,0"),
        str(tmp_path),
    )
    assert to_rows(first_run.accepted) == [(1, 2, "F", "HR", 3.0, 0)]
    assert to_rows(first_run.rejected) == [(1, 2, "1,old,F,HR,3,0", "bad_number")]
    second_run = ingest(create_upload_lines_df(spark, "AGE", "7"), str(tmp_path))
    assert to_rows(second_run.accepted) == []
    assert to_rows(second_run.rejected) == [(1, 1, "7", "bad_header")]


@pytest.mark.parametrize("count", [0, 2, MAX_PUSHDOWN_UPLOADS + 1])
def test_only_requested_uploads_are_parsed_regardless_of_count(spark, count):
    upload_ids = range(MAX_PUSHDOWN_UPLOADS + 5)
    lines = [(n, 0, HEADER) for n in upload_ids] + [
        (n, 1, f"{n},2,F,HR,3,0") for n in upload_ids
    ]
    requested_ids_df = spark.range(count).toDF("upload_id")
    parsed_df = parse_uploads(
        create_local_dataframe(spark, lines, LINE_SCHEMA), requested_ids_df
    )
    assert_same_rows(parsed_df.select("patient_num"), requested_ids_df)


def test_payloads_are_json_lines_with_patient_id_outside_payload(spark, tmp_path):
    for patient_num in (8, 9):
        observations_df = create_observations_df(
            spark, [(patient_num, None, None, 'h"r', 1 / 3, None)]
        )
        write_payloads(build_feature_rows(summarize(observations_df)), str(tmp_path))
    lines = [
        line
        for part in tmp_path.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    features = {f'OBS_{name}_h"r': 0.3333333333 for name in ("MAX", "MEAN", "MIN")}
    payload = {"READMISSION_FLG": 0, "AGE": 0, "GENDER_NAME": "0", **features}
    assert list(map(json.loads, lines)) == [{"patient_num": 9, "payload": payload}]


def test_jdbc_table_is_replaced_and_scanned_in_parallel(spark, awkward_dir):
    url = "jdbc:derby:memory:warehouse;create=true"
    table = JdbcTable(
        spark, url, "measurements", split_column="patient_num", connections=3
    )
    result = warehouse_table_replace(spark, awkward_dir, table)
    assert result.rdd.getNumPartitions() == 3
    assert_matches_sql(result, WAREHOUSE_TABLE_REPLACE, awkward_dir)


def test_jdbc_table_repr_omits_credentials(spark):
    # Dummy password used only in this test.
    table = JdbcTable(
        spark, "jdbc:derby:x;password=made-up", "t", {"password": "made-up"}
    )
    assert "made-up" not in repr(table)


def test_upsert_replaces_all_rows_for_key_and_skips_duplicate_batch(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.add(pairs(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)), "first")
    snapshot_df = table.read()
    table.add(pairs(spark, ("a", 5), (None, 6), ("c", 7), ("c", 7)), "second")
    table.add(pairs(spark, ("a", 0)), "first")
    assert_same_rows(table.read(), [("a", 5), ("b", 3), (None, 6), ("c", 7), ("c", 7)])
    assert snapshot_df.count() == 4


def test_upsert_compaction_preserves_batch_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_PENDING_UPSERTS", 2)
    table = StoredTable(spark, str(tmp_path), key=["key"])
    for batch_id in (0, 1, 2, 1):
        table.add(
            pairs(spark, ("shared", batch_id), (str(batch_id), batch_id)),
            f"batch {batch_id}",
        )
    assert_same_rows(table.read(), [("shared", 2), ("0", 0), ("1", 1), ("2", 2)])
    assert (len(table.live_folders()), len(table.obsolete_folders())) == (1, 3)


def test_small_upserts_avoid_full_scan_and_rewrite_of_base_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_PENDING_UPSERTS", 2)
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.add(
        spark.range(0, 400_000, 1, 1).selectExpr("id * 7919 % 400000 AS id", "0 AS n"),
        "all",
    )
    base_folders = table.live_folders()
    keys_df = spark.range(123_456, 123_457)
    with setting(spark, "spark.sql.adaptive.enabled", False):
        matched_df = table.read(keys_df)
        assert matched_df.collect() == [(123_456, 0)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 20_000

    for batch_id in (1, 2, 3):
        table.add(keys_df.withColumn("n", F.lit(batch_id)), f"batch {batch_id}")
    assert table.live_folders()[1:] == base_folders
    assert table.read().agg(F.count("*"), F.sum("n")).first() == (400_000, 3)


@pytest.mark.parametrize("few_keys", [True, False])
def test_read_shuffles_base_data_only_when_keys_cannot_be_broadcast(
    spark, tmp_path, monkeypatch, few_keys
):
    table = StoredTable(spark, str(tmp_path), key=["id"])
    table.add(spark.range(0, 50_000, 1, 1).withColumn("n", F.lit(0)), "all")
    table.add(spark.range(100).withColumn("n", F.lit(1)), "some")
    if not few_keys:
        monkeypatch.setattr(stored_table, "fits_broadcast", lambda _: False)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", 3000):
        totals_df = table.read().agg(F.count("*"), F.sum("n"))
        assert totals_df.collect() == [(50_000, 100)]
    plan = (
        totals_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert ("BroadcastHashJoin" in plan) == few_keys
    assert ("hashpartitioning(coalesce(id" in plan) != few_keys


def test_folder_table_refuses_to_overwrite_unrelated_data(spark, tmp_path):
    pairs(spark, ("foreign", 1)).write.parquet(str(tmp_path / "results"))
    with pytest.raises(StorageError, match="earlier result"):
        FolderTable(spark, str(tmp_path), "results").replace(pairs(spark))


@pytest.mark.parametrize("kind", ["stored", "folder", "catalog", "located"])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind):
    table = {
        "stored": StoredTable(spark, str(tmp_path)),
        "folder": FolderTable(spark, str(tmp_path), "results"),
        "catalog": CatalogTable(spark, "failing_results"),
        "located": CatalogTable(
            spark, "failing_located", str(tmp_path / "a ward's 100%")
        ),
    }[kind]
    table.replace(pairs(spark, ("old", 1)))
    failing_df = spark.range(100).select(
        F.assert_true(F.col("id") < 99).cast("string").alias("key")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert to_rows(table.read()) == [("old", 1)]
    table.replace(table.read().withColumn("number", F.col("number") + 1))
    assert to_rows(table.read()) == [("old", 2)]


def test_catalog_table_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = CatalogTable(spark, "switched_results", str(tmp_path / "results"))
    table.replace(pairs(spark, ("old", 1)))
    snapshot_df = spark.sql("SELECT * FROM switched_results")
    table.replace(pairs(spark, ("new", 2)))
    assert to_rows(snapshot_df) == [("old", 1)]
    assert to_rows(spark.sql("SELECT * FROM switched_results")) == [("new", 2)]
    table.replace(spark.range(1))
    assert table.read().columns == ["id"] and to_rows(table.read()) == [(0,)]


def test_reading_missing_table_raises_storage_error(spark, tmp_path):
    with pytest.raises(StorageError, match="no table is stored"):
        StoredTable(spark, str(tmp_path)).read()
