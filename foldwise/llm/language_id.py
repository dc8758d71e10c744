"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Each language is clustered
with spherical k-means, since one language can have several registers. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if it is unusually far from that centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import to_matrix
from foldwise.llm import text
from foldwise.llm.rows import uniform
from foldwise.operators.skew import top_rows

UNDETERMINED = "und"
_LETTER_TRANSLATION = text.make_translation_table(
    text.ASCII_NON_ALPHANUMERIC + b"0123456789"
)
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction and training settings for the language model.

    Features are byte n-grams of the lengths in ``orders`` (at most four), hashed to ``feature_bits`` bits.
    Up to ``centroids`` centroids per language are fitted on at most ``sample_per_language`` distinct texts.
    Document frequencies and rejection radii are computed from all labelled texts. A radius is the mean cosine
    distance of a centroid's texts plus the larger of ``spread`` standard deviations and ``margin``.
    The model is serialized to every task, so more than ``max_languages`` distinct labels raise an error.
    """

    orders: tuple[int, ...] = (2, 3, 4)
    feature_bits: int = 14
    centroids: int = 4
    sample_per_language: int = 1000
    iterations: int = 10
    spread: float = 4.0
    margin: float = 0.2
    max_languages: int = 400


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: inverse document frequencies, plus a language and a rejection radius for each centroid."""

    settings: LanguageSettings
    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred``, its cosine similarity ``score`` and a ``rejected`` flag.

        Null texts and texts without letters are labelled ``und``, scored 0 and rejected, as is every text
        if the model had no training data. Texts are not truncated, and ties are broken alphabetically by
        language. Existing columns with these three names are overwritten; all rows and other columns
        are preserved.
        """
        nearest = self.nearest(docs[text_col])
        centroid = nearest["centroid"]
        cosine = nearest["cosine"]
        language = F.get(F.lit(list(self.languages)).cast("array<string>"), centroid)
        radius = F.get(F.lit(self.radii.tolist()).cast("array<double>"), centroid)
        return docs.withColumns(
            {
                "lang_pred": F.coalesce(language, F.lit(UNDETERMINED)),
                "score": cosine,
                "rejected": F.coalesce(1 - cosine > radius, F.lit(True)),
            }
        )

    def nearest(self, texts: Column) -> Column:
        """Return a struct of each text's nearest ``centroid`` index (-1 if none) and its ``cosine`` similarity."""

        @F.arrow_udf("centroid int, cosine double")
        def find_nearest_centroid(batch: pa.Array) -> pa.Array:
            centroid = np.full(len(batch), -1, np.int32)
            cosine = np.zeros(len(batch))
            for rows in _iter_batch_slices(batch) if self.languages else ():
                cosines = (
                    _compute_tfidf_vectors(batch[rows], self.idf, self.settings)
                    @ self.centroids.T
                )
                is_valid = batch[rows].is_valid().to_numpy(zero_copy_only=False)
                centroid[rows], cosine[rows] = np.where(
                    is_valid, cosines.argmax(axis=1), -1
                ), cosines.max(axis=1)
            return pa.StructArray.from_arrays(
                [centroid, cosine.round(5).clip(0, 1)], ["centroid", "cosine"]
            )

        return find_nearest_centroid(_null_if_no_letters(texts))


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on the rows with a language label and at least one letter, ignoring other rows and columns.

    Duplicate texts all count towards frequencies and radii, but are deduplicated for clustering. If there
    are no usable rows, the model has no languages.
    """
    labelled = docs.select(
        docs[lang_col].cast("string").alias("lang"),
        _null_if_no_letters(docs[text_col]).alias("text"),
    )
    labelled = labelled.dropna()
    idf = _compute_idf(labelled, settings)
    clusters = _fit_centroids(_sample_per_language(labelled, settings), idf, settings)
    if not len(clusters):
        return LanguageModel(
            settings, idf, np.zeros((0, len(idf)), np.float32), (), np.zeros(0)
        )
    centroids = to_matrix(clusters["centroid"]).astype(np.float32)
    languages = tuple(clusters["lang"].to_pylist())
    return _calibrate_model(
        LanguageModel(settings, idf, centroids, languages, np.ones(len(languages))),
        labelled,
    )


def _null_if_no_letters(texts: Column) -> Column:
    return F.when(
        texts.cast("string").rlike(r"\p{L}"), F.make_valid_utf8(texts.cast("string"))
    )


def _iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    return text.iter_batch_slices(texts, max_bytes=1 << 17, max_rows=16)


def _count_features(texts: pa.Array, settings: LanguageSettings) -> np.ndarray:
    """Return the feature counts of each text. Runs of digits, punctuation and whitespace collapse to one space."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), " "
    )
    data, offsets = text.collapse_spaces(
        *text.concat_text_bytes(padded, _LETTER_TRANSLATION), keep_first=True
    )
    windows = text.sliding_uint64(data).astype(np.uint32)
    n_bins = len(texts) << settings.feature_bits
    bin_offsets = text.offsets_to_run_ids(offsets) << settings.feature_bits
    bins = np.empty((len(settings.orders), len(data)), np.int64)
    for row, order in zip(bins, settings.orders):
        hashes = (windows & np.uint32(text.LOW_BYTE_MASKS[order])) * np.uint32(
            _HASH_MULTIPLIERS[order - 1]
        )
        np.add(bin_offsets, hashes >> (32 - settings.feature_bits), out=row)
        # The last n-grams of a text would cross into the next text, so send them to an extra bin that is discarded.
        row[(offsets[1:, None] - np.arange(1, order)).clip(0)] = n_bins
    return np.bincount(bins.ravel(), minlength=n_bins + 1)[:-1].reshape(len(texts), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)[:, None]
    )


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    return _l2_normalize(
        np.sqrt(_count_features(texts, settings).astype(np.float32)) * idf
    )


def _compute_idf(labelled: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute the smoothed IDF over all texts. An extra feature present in every text gives the document count."""
    n_features = 1 << settings.feature_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for rows in _iter_batch_slices(batch["text"]):
                doc_freqs[:-1] += (
                    _count_features(batch["text"][rows], settings) > 0
                ).sum(axis=0, dtype=np.uint8)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), n_features + 1
    )
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_per_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, prefiltering to avoid shuffling the rest."""
    hashed = labelled.withColumn("draw", uniform(F.col("text")))
    cutoff = F.min("draw") + (
        2 * settings.sample_per_language + 50
    ) / F.approx_count_distinct("draw")
    cutoffs = (
        hashed.groupBy("lang").agg(cutoff).limit(settings.max_languages + 1).collect()
    )
    if len(cutoffs) > settings.max_languages:
        raise ValueError(
            f"The labels name more than {settings.max_languages} languages."
        )
    cutoff_by_lang = F.create_map(
        *[F.lit(value) for row in cutoffs for value in row]
    ).cast("map<string, double>")
    candidates = hashed.filter(
        F.col("draw") <= cutoff_by_lang[F.col("lang")]
    ).dropDuplicates(["lang", "draw"])
    return top_rows(candidates, ["lang"], ["draw"], settings.sample_per_language)


def _fit_centroids(
    sample: DataFrame, idf: np.ndarray, settings: LanguageSettings
) -> pa.Table:
    def cluster_language(table: pa.Table) -> pa.Table:
        texts = table.sort_by("draw")["text"].combine_chunks()
        vectors = np.empty((len(texts), len(idf)), np.float32)
        for rows in _iter_batch_slices(texts):
            vectors[rows] = _compute_tfidf_vectors(texts[rows], idf, settings)
        centroids = spherical_k_means(vectors, settings.centroids, settings.iterations)
        return pa.table(
            {
                "lang": table["lang"][: len(centroids)],
                "number": np.arange(len(centroids)),
                "centroid": list(centroids),
            }
        )

    clusters = sample.groupBy("lang").applyInArrow(
        cluster_language, "lang string, number long, centroid array<float>"
    )
    return clusters.toArrow().sort_by([("lang", "ascending"), ("number", "ascending")])


def spherical_k_means(vectors: np.ndarray, k: int, iterations: int) -> np.ndarray:
    """Cluster unit vectors and return at most ``k`` unit centroids, starting from a round-robin assignment."""
    assignments = np.arange(len(vectors)) % k
    for _ in range(max(iterations, 1)):
        centroids = _l2_normalize(
            (np.unique(assignments)[:, None] == assignments).astype(vectors.dtype)
            @ vectors
        )
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _calibrate_model(model: LanguageModel, labelled: DataFrame) -> LanguageModel:
    """Compute the rejection radii from all labelled texts, and drop centroids formed by mislabelled texts.

    A centroid is dropped if its assigned texts are mostly in other languages, or if it lies within the radius
    of a larger cluster of another language and is closer to that cluster than to its own language's primary
    centroid. The primary (largest) centroid of each language is always kept.
    """
    settings = model.settings
    languages = np.array(model.languages)
    assignments = labelled.select(
        "lang", model.nearest(F.col("text")).alias("nearest")
    ).select("lang", "nearest.*")
    distance = F.when(
        F.get(F.lit(list(model.languages)), "centroid") == F.col("lang"),
        1 - F.col("cosine"),
    )
    radius_expr = F.avg(distance) + F.greatest(
        settings.spread * F.stddev_pop(distance), F.lit(settings.margin)
    )
    (n_correct, n_assigned), radii = np.zeros((2, len(languages))), np.full(
        len(languages), settings.margin
    )
    centroid_stats = assignments.groupBy("centroid").agg(
        F.count(distance), F.count("*"), radius_expr
    )
    for centroid, correct, assigned, radius in centroid_stats.collect():
        n_correct[centroid], n_assigned[centroid], radii[centroid] = (
            correct,
            assigned,
            radius or settings.margin,
        )

    centroid_distances = 1 - model.centroids @ model.centroids.T
    is_other_lang = languages[:, None] != languages
    indices = np.arange(len(languages))
    primary = np.where(is_other_lang, -1, n_correct).argmax(axis=1)
    conflicts = (
        is_other_lang
        & (n_correct > n_correct[:, None])
        & (
            centroid_distances
            < np.minimum(radii, centroid_distances[indices, primary][:, None])
        )
    )
    keep_mask = (indices == primary) | (
        (2 * n_correct > n_assigned) & ~conflicts.any(axis=1)
    )
    return replace(
        model,
        centroids=model.centroids[keep_mask],
        languages=tuple(languages[keep_mask].tolist()),
        radii=radii[keep_mask],
    )
