"""Compression-based language identification: pick the dictionary that compresses a text best."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow import arrow_schema, iter_record_batches, iter_rows
from vitalspark.llm.frames import (
    unique_column_name,
    uniform_hash,
    restore_original_columns,
    alias_passthrough_columns,
)
from vitalspark.llm.text import has_letter
from vitalspark.operators.ordering import get_top_n_per_group
from vitalspark.runtime import collect_bounded, create_local_dataframe

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 1000

_COMPRESSION_LEVEL = 5
# Compress in independent chunks, or a long text would match itself rather than the dictionary.
_CHUNK_BYTES = 4096
_FRAME_OVERHEAD = 9
# zstandard skips matching in the last bytes and stores tiny inputs raw, so without padding all
# languages would tie on short texts.
_PADDING = b" " * 24
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
_PREDICTION_SCHEMA = "lang string, margin double"
_WORD_OCCURRENCE_SCHEMA = "lang string, word binary"


@dataclass(frozen=True)
class LanguageModel:
    """A zstandard raw-content dictionary for each language, the most common language first."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_documents: int = 500,
        dictionary_bytes: int = 64 * 1024,
    ) -> "LanguageModel":
        """Fit a model on the rows with a non-null ``lang`` and a ``text`` containing a letter.

        Each language's dictionary holds the words with the highest document frequency in its
        sample. Up to ``sample_documents`` per language are sampled by hash from all of its rows.
        Documents are not truncated, and each word is counted once per document.
        """

        def build_dictionary_row(words: pa.Table) -> pa.Table:
            content = _build_dictionary(
                iter_rows([words.select(["count", "word"])]), dictionary_bytes
            )
            return pa.table({"lang": words["lang"][:1], "content": [content]})

        valid_docs = labelled_docs.where(
            F.col("lang").isNotNull() & has_letter()
        ).select(
            F.col("lang").cast("string"),
            uniform_hash("doc_id", "text").alias("draw"),
            "text",
        )
        lang_counts = collect_bounded(
            valid_docs.groupBy("lang").count(), MAX_LANGUAGES, "languages"
        )
        lang_counts.sort(key=lambda row: (-row["count"], row.lang))
        # Pre-filter to the sample size plus a safety margin to keep the shuffle bounded.
        fractions = [
            (lang, (2 * sample_documents + 50) / count) for lang, count in lang_counts
        ]
        fractions_df = create_local_dataframe(
            labelled_docs.sparkSession, fractions, "lang string, share double"
        )
        oversampled = valid_docs.join(F.broadcast(fractions_df), "lang").where(
            F.col("draw") <= F.col("share")
        )
        sample = get_top_n_per_group(
            oversampled, ["lang"], ["draw"], sample_documents, "rank"
        )
        # A word and its separator take at least two bytes, which bounds how many words can fit.
        max_words = dictionary_bytes // 2 + 1
        frequency_order = [F.desc("count"), F.desc("word")]
        top_words = get_top_n_per_group(
            _compute_document_frequencies(sample),
            ["lang"],
            frequency_order,
            max_words,
            "rank",
        )
        dictionaries_df = top_words.groupBy("lang").applyInArrow(
            build_dictionary_row, "lang string, content binary"
        )
        dictionaries = dict(dictionaries_df.collect())
        return cls(
            {
                lang: bytes(dictionaries[lang])
                for lang, _ in lang_counts
                if lang in dictionaries
            }
        )

    def predict(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on the full ``text``.

        The score, from 0 to 1, is the fraction of bytes that the best language saves over the
        second best; a text is rejected if it scores below ``min_margin``. Ties go to the more
        common language, and a single-language model scores 1. A text that is null or has no letters
        is labelled ``und``, scores 0 and is rejected, as is every text if the model is empty.
        """
        broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
            dict(self.dictionaries)
        )
        prediction_type = pa.struct(arrow_schema(_PREDICTION_SCHEMA))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            languages = list(broadcast_dictionaries.value)
            compressors = [
                _build_compressor(content)
                for content in broadcast_dictionaries.value.values()
            ]
            for texts in batches:
                predictions = [
                    _predict_language(text.as_py(), languages, compressors)
                    for text in texts
                ]
                yield pa.array(predictions, prediction_type)

        temp_col = unique_column_name(docs, "verdict")
        prediction = F.col(temp_col)
        text_bytes = F.when(has_letter(), F.col("text").cast("binary"))
        output_columns = {
            "lang_pred": F.coalesce(prediction["lang"], F.lit(UNDETERMINED_LANGUAGE)),
            "score": prediction["margin"],
            "rejected": prediction["lang"].isNull()
            | (prediction["margin"] < min_margin),
        }
        # Wrapping the UDF in a generator blocks predicate pushdown, which would evaluate it twice.
        prediction_expr = F.explode(F.array(classify(text_bytes)))
        return (
            docs.withColumn(temp_col, prediction_expr)
            .withColumns(output_columns)
            .drop(temp_col)
        )

    def drop_rejected(self, docs: DataFrame, min_margin: float = 0.02) -> DataFrame:
        """Filter out the rows that ``predict`` rejects, preserving the original columns."""
        return restore_original_columns(
            self.predict(alias_passthrough_columns(docs), min_margin).where(
                ~F.col("rejected")
            ),
            docs,
        )


def _tokenize(text: str) -> list[bytes]:
    """Split into words, dropping case, ASCII digits and punctuation as weak language signals."""
    return text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Return the ``count`` of distinct texts containing each ``word``, per ``lang``."""
    schema = arrow_schema(_WORD_OCCURRENCE_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = (
            (lang, word)
            for lang, text in iter_rows(batches)
            for word in set(_tokenize(text))
        )
        return iter_record_batches(occurrences, schema)

    texts = sample.select("lang", F.make_valid_utf8("text").alias("text")).distinct()
    return (
        texts.mapInArrow(tokenize_batches, _WORD_OCCURRENCE_SCHEMA)
        .groupBy("lang", "word")
        .count()
    )


def _build_dictionary(
    word_counts: Iterable[tuple[int, bytes]], max_bytes: int
) -> bytes:
    """Build a dictionary with the most frequent words last, where matches are cheapest to encode."""
    return b" ".join([b"", *(word for _, word in sorted(word_counts)), b""])[
        -max_bytes:
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _predict_language(
    text: bytes | None,
    languages: Sequence[str],
    compressors: Sequence[zstandard.ZstdCompressor],
) -> tuple[str | None, float]:
    if text is None or not languages:
        return None, 0.0
    data = b" ".join([b"", *_tokenize(text.decode(errors="replace")), _PADDING])
    chunks = [
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    ]
    compressed_sizes = [
        sum(len(compressor.compress(chunk)) - _FRAME_OVERHEAD for chunk in chunks)
        for compressor in compressors
    ]
    best_size, second_best_size, *_ = sorted([*compressed_sizes, float("inf")])
    return (
        languages[compressed_sizes.index(best_size)],
        1 - best_size / second_best_size,
    )
