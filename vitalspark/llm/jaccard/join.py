"""Near-duplicate document pairs and clusters, found by a metric-space join on Jaccard distance."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.components import connected_components
from vitalspark.llm.frames import (
    join_results,
    checkpoint_table,
    filter_by_keys,
    row_hash,
    skew_aware_join,
)
from vitalspark.llm.jaccard.neighbourhoods import (
    BLOCK_BYTES,
    build_candidate_regions,
    build_shingle_sets,
)
from vitalspark.llm.jaccard.regions import join_regions
from vitalspark.llm.jaccard.voronoi import JoinRule
from vitalspark.llm.text import text_or_empty
from vitalspark.schema import quoted


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. Null and blank texts have no shingles and never match. Shingles are
    compared by 64-bit hash; apart from hash collisions, the join is exact.

    Identical texts are deduplicated before the join. Pivots then recursively partition each
    neighbourhood into Voronoi regions, replicating texts near a boundary across it. Regions with
    more than ``task_shingles`` shingles are split by Spark, and smaller ones within a task. Neither
    that setting nor ``block_bytes``, the bytes of text a task shingles at once, affects the result.

    ``doc_id`` must be an integer. Rows with the same ID but different text are separate documents.
    A null ID is used as a component ID only if the component has no non-null ID.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    task_shingles: int = 1_000_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest ID in the connected component.

        Only enough edges to span each component are generated, which avoids comparing every pair
        of near-duplicates.
        """
        texts = self._grouped_texts(docs).select("key", "n_shingles", "component_id")
        component_id = F.when(F.col("n_shingles") > 0, F.col("component_id"))
        joined = join_results(docs, _text_digest(), texts)
        return joined.withColumn(
            "component_id", component_id.otherwise(F.col("doc_id"))
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per component, with the smallest ID, and all rows without words.

        A selected (ID, text) pair can match several rows only if the ID is duplicated. Only those
        rows are deduplicated, using map-side partial aggregation; the rest are just filtered.
        """
        canonical_texts = self._grouped_texts(docs).where(
            F.col("key") == F.col("first_key")
        )
        duplicate_ids = docs.groupBy("doc_id").count().where(F.col("count") > 1)
        keep_keys = checkpoint_table(
            canonical_texts.where(F.col("n_shingles") > 0)
            .join(
                duplicate_ids, F.col("component_id").eqNullSafe(F.col("doc_id")), "left"
            )
            .select(
                _row_key(F.col("component_id"), F.col("key")).alias("key"),
                F.col("count").isNotNull().alias("repeats"),
            )
        )
        key = _row_key(F.col("doc_id"), _text_digest())
        result = filter_by_keys(
            docs, key, keep_keys.where(~F.col("repeats")).select("key"), "semi"
        )
        ambiguous_keys = keep_keys.where("repeats").select("key")
        if not ambiguous_keys.isEmpty():
            min_row = F.min_by(
                F.struct(*map(quoted, docs.columns)), row_hash(docs)
            ).alias("row")
            duplicates = filter_by_keys(docs, key, ambiguous_keys, "semi")
            result = result.union(
                duplicates.groupBy(key.alias("key")).agg(min_row).select("row.*")
            )
        return result.union(docs.where(~text_or_empty().rlike(r"\S")))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of distinct texts, and the document-to-text mapping.

        Each text is identified by its smallest ``doc_id``. The first DataFrame has ``left_id``,
        ``right_id`` and ``similarity``, with one row per pair and the smaller ID on the left. The
        second is the input with ``text_id`` added; rows sharing a ``text_id`` also match each
        other, unless they have no words.
        """
        texts, edges = self._links(docs, spanning=False)
        ends = F.least("left", "right").alias("low"), F.greatest("left", "right").alias(
            "high"
        )
        edges = (
            edges.where(F.col("left") != F.col("right"))
            .select(*ends, "similarity")
            .distinct()
        )
        for node_col in ("low", "high"):
            ids = texts.select("node", "first_id").toDF(node_col, f"{node_col}_id")
            edges = skew_aware_join(edges, ids, node_col)
        ids = F.sort_array(F.array("low_id", "high_id"))
        pairs = edges.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
        )
        text_ids = texts.select("digest", "first_id").toDF("key", "text_id")
        return pairs, join_results(docs, _text_digest(), text_ids)

    def _links(self, docs: DataFrame, spanning: bool) -> tuple[DataFrame, DataFrame]:
        """Return the similarity graph's nodes (one per distinct text) and edges."""
        rule = JoinRule(Fraction(self.threshold).limit_denominator(1_000_000), spanning)
        texts = checkpoint_table(
            docs.groupBy(text_or_empty().alias("text"))
            .agg(F.min("doc_id").cast("long").alias("first_id"))
            .select(
                F.monotonically_increasing_id().alias("node"),
                "first_id",
                _text_digest().alias("digest"),
                F.col("text").cast("binary"),
            )
        )
        shingle_sets = checkpoint_table(
            build_shingle_sets(
                texts, self.shingle_words, rule.threshold, self.block_bytes
            )
        )
        edges = join_regions(
            checkpoint_table(build_candidate_regions(shingle_sets)),
            rule,
            self.task_shingles,
        )
        return shingle_sets.drop("prefix", "shingles"), edges

    def _grouped_texts(self, docs: DataFrame) -> DataFrame:
        """Return one row per text ``key``, with its component's smallest ID and that text's key."""
        texts, edges = self._links(docs, spanning=True)
        components = connected_components(edges.select("left", "right"))
        texts = texts.join(components, "node", "left").select(
            F.coalesce("component", "node").alias("component"),
            F.col("digest").alias("key"),
            "first_id",
            "n_shingles",
        )
        canonical = F.min(F.struct(F.col("first_id").isNull(), "first_id", "key"))
        canonical_texts = texts.groupBy("component").agg(
            canonical["first_id"].alias("component_id"),
            canonical["key"].alias("first_key"),
        )
        return checkpoint_table(skew_aware_join(texts, canonical_texts, "component"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _row_key(doc_id: Column, digest: Column) -> Column:
    return F.struct(doc_id.cast("long").alias("doc_id"), digest.alias("digest"))
