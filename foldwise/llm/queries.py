"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import mixing, sharding, top_k, url_filter, warc
from foldwise.llm.decontamination import Contamination
from foldwise.llm.jaccard_join import JaccardJoin, JaccardSettings
from foldwise.llm.language_id import fit_language_model
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.toxicity.classifier import ToxicityModel, fit_toxicity_model
from foldwise.session import new_scratch_path, materialize_to_storage
from foldwise.sources.tables import read_table

URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 8


def held_out() -> Column:
    """Return whether a ``doc_id`` is in the 25% holdout set that is excluded from all model training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents and labels in ``data_dir``, excluding the holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name).filter(~held_out())
        for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels)


def standard_mixture(docs: DataFrame, size: Column, quality: Column) -> mixing.Mixture:
    """Build a mixture 1.5 times the corpus size, with source weights cycling 5, 2, 1 and at most two epochs."""
    return mixing.Mixture(
        docs, mixing.cyclic_weights(5, 2, 1), size, quality, budget=1.5, max_epochs=2
    )


def standard_shards(docs: DataFrame) -> DataFrame:
    """Shuffle documents by text hash and assign them to shards balanced by byte size."""
    text, doc_id = docs["text"], docs["doc_id"]
    return sharding.assign_shards(
        docs,
        N_SHARDS,
        sharding.content_key(text, doc_id),
        sharding.stored_size(text),
        [doc_id],
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its host and path."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.create_rules_df(spark, URL_RULES)
    ).drop("url")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~held_out())).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by benchmark 10-grams, and hash the matching item ids."""
    report = Contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    ).report()
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from all documents, keeping the first occurrence in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the standard mixture, with its source's size and target."""
    text = F.col("text")
    metrics = mixing.word_count(text).alias("size"), mixing.prose_quality(text).alias(
        "quality"
    )
    docs = materialize_to_storage(
        read_table(spark, data_dir, "documents").select("doc_id", "source", *metrics)
    )
    decisions_df = standard_mixture(docs, F.col("size"), F.col("quality")).decisions()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"),
        JaccardSettings(width=4, threshold=0.85),
    ).components()


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisits, and read record metadata back via the index."""
    archive = warc.WarcArchive(spark, out_dir or new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read(archive.index()).withColumn(
        "n_bytes", F.length("payload").cast("long")
    )
    metadata_df = materialize_to_storage(records.drop("payload", "target_uri"))
    return warc.resolve_revisits(metadata_df, ["page_id", "n_bytes"]).select(
        "page_id",
        F.coalesce("n_bytes", "original.n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the holdout set."""
    score = toxicity_model(spark, data_dir).score(F.col("text"))
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, and return each document's shard, slot and checksum."""
    return standard_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        sharding.stored_size(F.col("text")).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other vectors by exact inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
