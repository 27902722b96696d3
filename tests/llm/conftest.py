from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, replace_random_words, random_text

_TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def _write(data_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in _TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Synthetic tables with nulls, duplicates, short and overlapping items, and licence phrases."""
    benchmark_text = random_text(1, 30)
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            f"{random_text(2, 20)} {benchmark_text.upper()}, {random_text(3, 20)} {benchmark_text}",
        ),
        (
            1,
            f"{random_text(2, 20)} {benchmark_text.upper()}, {random_text(3, 20)} {benchmark_text}",
        ),
        (2, replace_random_words(benchmark_text, 2, 1)),
        (3, " ".join(benchmark_text.split()[:9])),
        (4, "Two-words TWO words two"),
        (5, "cc by; CC-BY cc cc by. All rights\nreserved: general public license"),
        (
            6,
            "by cc rights reserved all rights public license général public license ccby",
        ),
        (7, random_text(7, 200)),
        (8, replace_random_words(random_text(7, 200), 8, 2)),
    ]
    lang_source_pairs = zip(cycle(["aa", None]), cycle(["s", "t", None]))
    return _write(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[row + metadata for row, metadata in zip(rows, lang_source_pairs)],
        benchmark=[
            *[
                (2, benchmark_text),
                (2, benchmark_text),
                (10, benchmark_text[20:]),
                (3, "two words"),
                (4, ""),
                (5, None),
            ],
            *[(None, "one"), (6, "ΟΔΟΣ  ")],
        ],
        pages=[(doc_id, None, text) for doc_id, text in rows],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write(tmp_path_factory.mktemp("empty_corpus"))
