"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input table directory.
Stages preserve all input columns, and the last adds ``shard`` and ``slot``. Null or empty text is treated as
clean, matches no other text and has zero words. Long texts are not truncated, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from foldwise.llm import mixing, queries
from foldwise.llm.decontamination import Contamination
from foldwise.llm.jaccard_join import JaccardJoin, JaccardSettings
from foldwise.session import ScratchTable, apply_defaults
from foldwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model for ``sf_dir`` scores at 0.3 or more, including duplicate rows."""
    return queries.toxicity_model(spark, sf_dir).clean_documents(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per cluster linked by word 5-gram Jaccard similarity >= 0.8."""
    apply_defaults(spark)
    return JaccardJoin(docs, JaccardSettings(width=5, threshold=0.8)).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, including duplicate rows."""
    return Contamination(docs, read_table(spark, sf_dir, "benchmark")).clean_documents()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times so that every source, including null, approaches its target word count."""
    apply_defaults(spark)
    word_count = mixing.word_count(docs["text"])
    quality = mixing.prose_quality(docs["text"])
    return queries.standard_mixture(docs, word_count, quality).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique slot in one of eight shards balanced by byte size."""
    apply_defaults(spark)
    return queries.standard_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
