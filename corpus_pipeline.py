"""Five-stage pipeline that converts raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.llm.decontamination import drop_contaminated
from vitalspark.llm.jaccard.join import JaccardJoin
from vitalspark.llm.language_id import LanguageModel
from vitalspark.llm.mixing import resample
from vitalspark.llm.sharding import assign_shards
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.warehouse import FolderTable

SHARDS = 24


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no confident match to a labelled language."""
    return LanguageModel.fit(docs).drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near-duplicates. Rows with no words are always kept."""
    return JaccardJoin().drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, DataFolder(spark, sf_dir).read("benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones up to 2x. Null is a separate source."""
    return resample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shuffled ``shard`` and ``slot``; duplicate rows get distinct slots."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet as the next stage's input.

    A stage's output directory only appears once its write completes. Rerunning with the same
    ``output`` overwrites it.
    """
    output_dir = output or make_scratch_path(spark, "corpus")
    docs = DataFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        stage_table = FolderTable(spark, output_dir, name)
        stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
