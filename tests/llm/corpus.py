"""Helpers for building and checking small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.runtime import create_local_dataframe


def random_text(seed: int | str, num_words: int) -> str:
    """Generate text from random words, nearly all of which are unique."""
    rng = Random(seed)
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=length)) for length in lengths
    )


def random_language_text(seed: int, num_words: int, language: str) -> str:
    """Generate text in a synthetic language with a vocabulary of 500 random words."""
    return " ".join(
        Random(seed).choices(random_text(language, 500).split(), k=num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new tokens."""
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "?!"),
    (9005, "ÄÖ Straße İstanbul ΟΔΟΣ   日本語 😀 nul\x00byte"),
    (9006, "äö straße İstanbul ΟΔΟΣ   日本語 😀 nul\x00byte"),
    (9007, random_text(9007, 40_000)),
    (9008, random_text(9008, 60)),
    (9008, random_text(9008, 60)),
    (9009, random_text(9009, 60)),
    (9009, random_text(9010, 60)),
    (None, random_text(9011, 60)),
    (None, random_text(9012, 60)),
    (9012, random_text(9012, 60).upper()),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, "ONE"),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with operators' internal columns, plus edge-case names and types."""
    column_names = (
        "key",
        "route",
        "salt",
        "words",
        "start",
        "Count",
        "a.b",
        "back`tick",
        *extra_columns,
    )
    extended_df = df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in column_names)
    )
    return extended_df.withColumn("tags", F.create_map(F.lit("kind"), F.lit("map")))


def assert_columns_preserved(df: DataFrame, *extra_columns: str) -> None:
    rows = df.collect()
    assert rows
    for name in (
        "key",
        "route",
        "salt",
        "words",
        "start",
        "Count",
        "a.b",
        "back`tick",
        *extra_columns,
    ):
        assert {row[name] for row in rows} == {f"own {name}"}


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan since the last checkpoint."""
    return re.findall(
        r"\bExchange (.*)", df._jdf.queryExecution().executedPlan().toString()
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
