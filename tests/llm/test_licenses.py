import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, setting
from vitalspark.llm.license_templates import LicenseTemplate
from vitalspark.llm.licenses import scan_licenses


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_labels_license_notices_and_ignores_isolated_keywords(spark):
    # Synthetic documents containing common licence notices.
    cases = {
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "It is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "General Public License, version 2": ["gpl", "gpl-2.0"],
        f"{random_text(1, 5000)}\n# Licensed under the Apache License,\n# Version 2.0": [
            "apache-2.0"
        ],
        "Licensed under the Apache License, Version 1.1": [],
        "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
        "Er kam mit dem Apache, under the license": [],
        None: [],
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, enumerate(cases)), "word", "label", "score"
    )
    scanned_df = scan_licenses(docs).cache()
    assert_same_rows(scanned_df.select("text", "labels"), cases.items())
    assert all(
        (0.5 <= row.score <= 1) == bool(row.labels) for row in scanned_df.collect()
    )
    assert_columns_preserved(scanned_df, "word", "label")


def test_weights_rare_words_higher_but_requires_key_phrase(spark):
    template = LicenseTemplate("own", "[use freely] if the zebra and quokka agree")
    cases = {
        "x use freely if the zebra and quokka agree": [1],
        "use freely when a zebra or quokka agree": [0],
        "use freely if the horse and rider wish": [],
        "use sparingly if the zebra and quokka agree": [],
    }
    docs = create_documents_df(spark, enumerate([*cases, *["if the and"] * 60]))
    scanned_df = scan_licenses(docs, [template], rare_words=5)
    assert_same_rows(
        scanned_df.where("doc_id < 4").select("text", "notices.start"), cases.items()
    )


def test_isolated_license_keywords_are_not_shuffled(spark):
    def measure_shuffled_rows(text: str) -> int:
        scanned_df = scan_licenses(create_documents_df(spark, enumerate([text] * 10)))
        assert not any(row.notices for row in scanned_df.collect())
        return count_shuffled_rows(scanned_df._jdf.queryExecution().executedPlan())

    with setting(spark, "spark.sql.adaptive.enabled", False):
        assert measure_shuffled_rows(
            "the license by all public under " * 200
        ) == measure_shuffled_rows("quokka")


def test_handles_edge_case_rows_and_notices_at_text_boundaries(spark):
    # Synthetic notice. Its words have equal document frequency, so each is worth 1/6 of the score.
    template = LicenseTemplate("own", "please [use freely] and [share] alike")
    full_notice = "please use freely and share alike"
    expected = [
        (1, full_notice, 6, [0], 1.0),
        (1, full_notice, 6, [0], 1.0),
        (1, f"{full_notice} {full_notice}", 12, [0, 6], 1.0),
        (None, f"share {full_notice}", 7, [1], 1.0),
        (2, "use freely and share alike please", 6, [-1], 0.833333),
        (3, "alike please use freely and share", 6, [1], 0.833333),
        (4, "share alike please use freely and", 6, [], 0.0),
        (5, "please use it and share alike freely", 7, [], 0.0),
        (6, "?!", 0, [], 0.0),
        (7, "", 0, [], 0.0),
        (8, None, 0, [], 0.0),
        (None, None, 0, [], 0.0),
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, [row[:2] for row in expected]), [template]
    )
    actual_df = scanned_df.select("doc_id", "text", "n_words", "notices.start", "score")
    assert_same_rows(actual_df, expected)
    assert scan_licenses(create_documents_df(spark, []), [template]).isEmpty()


def test_template_requires_key_phrase():
    with pytest.raises(ValueError, match="no key phrase"):
        LicenseTemplate("vague", "do as you like [!]").parse()
