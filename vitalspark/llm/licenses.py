"""License notice detection using a positional inverted index of each template's rarest words."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.errors import SizeLimitError
from vitalspark.llm.frames import join_results
from vitalspark.llm.license_templates import TEMPLATES, LicenseTemplate
from vitalspark.llm.text import document_key, tokenize
from vitalspark.runtime import create_local_dataframe

# Bounds the size of the broadcast index, which holds at most two words per template word.
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

_POSTINGS_SCHEMA = (
    "word string, template int, label string, phrases int, offset int, weight double, "
    "verifies boolean, needed array<string>, needed_offset int"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 8,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``n_words``, the detected ``notices``, their sorted ``labels`` and the highest ``score``.

    Each template is indexed by its ``rare_words`` words with the highest corpus IDF, plus the
    rarest word of each key phrase, along with their positions. An indexed word in a document votes
    for the implied start position of its template. A position is reported as a notice if every key
    phrase matches verbatim and the votes total at least ``min_score`` of the template's indexed
    IDF. A key phrase cannot occur without its rarest word, so no notice is missed.

    Each notice has a ``start`` (zero-based word offset; negative if the text begins mid-notice),
    ``template`` index, ``label`` and ``score``. Null texts and texts without notices score 0.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise SizeLimitError(f"the templates hold more than {MAX_TEMPLATE_BYTES} bytes")
    vocabulary = sorted(
        {word for template in templates for word in template.parse()[0]}
    )
    idf = inverse_document_frequencies(docs, vocabulary)
    index = create_local_dataframe(
        docs.sparkSession, _postings(templates, idf, rare_words), _POSTINGS_SCHEMA
    )

    candidates = (
        _generate_template_votes(docs, index)
        .groupBy("key", "n_words", "start", "template", "label", "phrases")
        .agg(
            F.round(F.sum("weight"), 6).alias("score"),
            F.count_if("verifies").alias("verified"),
        )
    )
    is_notice = (F.col("verified") == F.col("phrases")) & (F.col("score") >= min_score)
    notice = F.when(is_notice, F.struct("start", "template", "label", "score"))
    notices = F.col("notices")
    results = (
        candidates.groupBy("key", "n_words")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
        .withColumn("labels", F.sort_array(F.array_distinct(notices["label"])))
        .withColumn("score", F.coalesce(F.array_max(notices["score"]), F.lit(0.0)))
    )
    return join_results(docs, document_key(), results)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Return the smoothed IDF (at least 1) of each vocabulary word across all documents."""
    vocabulary_df = create_local_dataframe(
        docs.sparkSession, zip(vocabulary), "word string"
    )
    doc_words = docs.select(F.explode(F.array_distinct(tokenize())).alias("word"))
    doc_frequencies = dict(
        doc_words.join(F.broadcast(vocabulary_df), "word")
        .groupBy("word")
        .count()
        .collect()
    )
    num_docs = docs.count()
    return {
        word: 1 + math.log((1 + num_docs) / (1 + doc_frequencies.get(word, 0)))
        for word in vocabulary
    }


def _postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], rare_words: int
) -> Iterator[tuple]:
    """Yield the index rows, each with the key phrase words ``needed`` for its vote to count.

    The rarest word of a key phrase is its anchor: it requires the whole phrase and therefore
    ``verifies`` it. Every other word requires the template's rarest anchor, without which the
    candidate position cannot be a notice.
    """
    for template_id, template in enumerate(templates):
        tokens, phrase_spans = template.parse()
        token_idfs = [idf[token] for token in tokens]
        spans_by_anchor = {
            max(span, key=token_idfs.__getitem__): span for span in phrase_spans
        }
        rarest_anchor = max(spans_by_anchor, key=token_idfs.__getitem__)
        ranked_offsets = sorted(
            range(len(tokens)), key=token_idfs.__getitem__, reverse=True
        )
        indexed_offsets = sorted({*ranked_offsets[:rare_words], *spans_by_anchor})
        total_idf = sum(token_idfs[offset] for offset in indexed_offsets)
        for offset in indexed_offsets:
            required_span = spans_by_anchor.get(
                offset, range(rarest_anchor, rarest_anchor + 1)
            )
            constraint = (
                offset in spans_by_anchor,
                tokens[required_span.start : required_span.stop],
                required_span.start,
            )
            weight = token_idfs[offset] / total_idf
            yield tokens[offset], template_id, template.label, len(
                phrase_spans
            ), offset, weight, *constraint


def _generate_template_votes(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Return one row per vote whose required words match, and at least one row per document.

    Short templates index even stop words like 'the'. Their spurious votes are filtered out here,
    before any shuffle.
    """
    tokens = docs.select(document_key().alias("key"), tokenize().alias("words")).select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    start = F.col("position") - F.col("offset")
    required_start = start + F.col("needed_offset")
    actual_words = F.when(
        required_start >= 0, F.slice("words", required_start + 1, F.size("needed"))
    )
    is_vote = (tokens["word"] == index["word"]) & (actual_words == F.col("needed"))
    return (
        tokens.join(F.broadcast(index), is_vote, "left")
        .where(F.col("template").isNotNull() | (F.zeroifnull("position") == 0))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            start.alias("start"),
            *("template", "label", "phrases", "offset", "weight", "verifies"),
        )
        # Later aggregations reuse this partitioning. Deduplicate so repeated rows vote only once.
        .repartition("key")
        .distinct()
    )
