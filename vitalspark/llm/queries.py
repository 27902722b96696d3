"""Predefined reports, each applying one operator to a full table in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm import spans
from vitalspark.llm.decontamination import find_contamination
from vitalspark.llm.exact_dedup import mark_exact_duplicates
from vitalspark.llm.jaccard.join import JaccardJoin
from vitalspark.llm.language_id import LanguageModel
from vitalspark.llm.license_templates import BASE_PHRASES, NOTICES
from vitalspark.llm.licenses import scan_licenses
from vitalspark.llm.mixing import mix_sources
from vitalspark.llm.sharding import assign_shards
from vitalspark.llm.suffixes.dedup import remove_duplicate_substrings
from vitalspark.llm.text import text_or_empty
from vitalspark.llm.warc.reader import read_records, resolve_revisits
from vitalspark.llm.warc.writer import write_archives
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import DataFolder

NUM_SHARDS = 24
_ID_BYTES = 8


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return (
        DataFolder(spark, data_dir)
        .read("documents")
        .select("doc_id", "text", *extra_columns)
    )


def feistel_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shuffled shards balanced by row count, with document sizes and CRCs."""
    text_bytes = text_or_empty().cast("binary")
    manifest = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns,
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the count and positions of base phrase matches."""
    scanned = scan_licenses(_read_documents(spark, data_dir), [*BASE_PHRASES, *NOTICES])
    base_matches = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).cast("long").alias("first_word"),
        F.array_max(base_matches["start"]).cast("long").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct(base_matches["label"]))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources by temperature sampling, with a token budget equal to the corpus size."""
    return mix_sources(_read_documents(spark, data_dir, "source")).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of matched benchmark item IDs."""
    benchmark = DataFolder(spark, data_dir).read("benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    marked = mark_exact_duplicates(_read_documents(spark, data_dir))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one of four folds from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = LanguageModel.fit(docs.where(~F.col("held_out"))).predict(docs)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    grouped = JaccardJoin().groups(_read_documents(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id")


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read back the record metadata."""
    pages = DataFolder(spark, data_dir).read("pages")
    records = read_records(
        write_archives(pages, output or make_scratch_path(spark, "archives"))
    )
    with_sizes = records.withColumn(
        "payload_bytes", F.octet_length("payload").cast("long")
    )
    return resolve_revisits(
        with_sizes.drop("payload", "url", "date"), "payload_bytes"
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes per document in duplicate 200-byte substrings and a digest of retained bytes."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        spans.total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
