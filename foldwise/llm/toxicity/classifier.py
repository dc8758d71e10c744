"""Toxicity classifier: the label model assigns soft labels to the corpus, and a linear model is trained on them."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.batches import flatten_with_row_indices
from foldwise.llm import text
from foldwise.llm.rows import select_keyed_texts, get_column_type, uniform
from foldwise.llm.toxicity.label_model import LabelModel, fit_label_model
from foldwise.llm.toxicity.mining import MINED_TERM_LENGTHS, mine_lexicons
from foldwise.llm.toxicity.voters import (
    WINDOW_WORDS,
    WORDS_PER_HIT,
    Lexicon,
    VoterEnsemble,
    RegexVoter,
    find_densest_windows,
    count_max_window_hits,
    standard_voters,
)
from foldwise.operators.skew import size_aware_lookup_join
from foldwise.session import materialize_to_storage

# The label model is fitted on one row per vote combination, so this caps the combinations at 2 ** 20.
MAX_VOTERS = 20
_WORD_BITS = 15


@dataclass(frozen=True)
class ToxicitySettings:
    """Sample size limits and the classifier's L2 ``penalty``. The label model always uses the full corpus.

    Lexicons are mined from at most ``mining_rows`` hand-labelled texts per class, using ``mining_terms``
    candidate terms. The classifier is trained on at most ``training_rows`` texts per predicted class.
    """

    mining_rows: int = 4000
    mining_terms: int = 2000
    training_rows: int = 4000
    penalty: float = 0.3
    iterations: int = 150


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on voter hits and hashed words, with the label model that produced its training labels."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: Column) -> Column:
        """Return the probability that each text is toxic. Nulls are scored as empty, and texts are never truncated."""

        @F.arrow_udf("double")
        def score(batch: pa.Array) -> pa.Array:
            margins = np.zeros(len(batch))
            for row_slice in text.iter_batch_slices(batch):
                row_indices, feature_indices, values = _extract_features(
                    batch[row_slice], self.panel
                )
                margins[row_slice] = np.bincount(
                    row_indices, values * self.weights[feature_indices]
                )
            return pa.array(_sigmoid(margins).round(9))

        return score(texts.cast("string"))

    def clean_documents(
        self, docs: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns and duplicates."""
        return docs.filter(self.score(docs[text_col]) < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Lexicon | RegexVoter] | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using ``voters`` (the built-in ones by default) and any ``labels``.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. Conflicting labels
    resolve to toxic, and ``labels`` may be empty. Duplicate rows all count towards the label model but are
    deduplicated in the samples. Other columns are ignored. If ``docs`` is empty, every text scores near 0.
    """
    base_voters = list(standard_voters() if voters is None else voters)
    if not 0 < len(base_voters) <= MAX_VOTERS - len(MINED_TERM_LENGTHS):
        raise ValueError(
            f"Give between 1 and {MAX_VOTERS - len(MINED_TERM_LENGTHS)} voters."
        )
    texts = select_keyed_texts(docs, id_col, text_col).withColumn("id", F.col("key.id"))
    non_null_labels = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("double").alias("label")
    ).dropna()
    gold_labels = materialize_to_storage(
        non_null_labels.filter("label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )

    mining_sample = materialize_to_storage(
        _sample_texts(texts, gold_labels, "id", settings.mining_rows)
    )
    ensemble = VoterEnsemble(
        [*base_voters, *mine_lexicons(mining_sample, settings.mining_terms)]
    )

    votes_df = materialize_to_storage(
        _compute_votes(texts, ensemble)
        .withColumn("id", F.col("key.id"))
        .join(gold_labels, "id", "left")
    )
    vote_counts = (
        votes_df.groupBy("votes", "label").count().orderBy("votes", "label").toArrow()
    )
    n_voters = len(ensemble.voters)
    label_model = fit_label_model(
        _unpack_votes(vote_counts["votes"], n_voters),
        vote_counts["label"].to_numpy(),
        vote_counts["count"].to_numpy(),
    )

    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(votes, n_voters)))

    soft_labels = materialize_to_storage(
        votes_df.select("key", F.coalesce("label", posterior("votes")).alias("label"))
    )
    examples = _sample_texts(texts, soft_labels, "key", settings.training_rows)
    return ToxicityModel(
        ensemble,
        label_model,
        _fit_logistic(
            _featurise_examples(examples, ensemble), _n_features(ensemble), settings
        ),
    )


def _sample_texts(
    texts: DataFrame, labels: DataFrame, join_key: str, rows_per_class: int
) -> DataFrame:
    """Return ``text``, ``label``, ``draw`` and ``weight`` for a hash-ordered sample stratified by most likely class."""
    labels_with_draw = labels.withColumn("draw", uniform(F.col(join_key)))
    class_filters = [F.col("label") < 0.5, F.col("label") >= 0.5]
    class_sizes = labels_with_draw.agg(*map(F.count_if, class_filters)).first()

    def sample_class(class_filter: Column, class_size: int) -> DataFrame:
        """Sample one class, pre-filtering so that the number of rows to sort does not grow with the table."""
        prefiltered = labels_with_draw.filter(
            class_filter & (F.col("draw") * class_size <= 3 * rows_per_class + 50)
        )
        return (
            prefiltered.orderBy("draw")
            .limit(rows_per_class)
            .withColumn("weight", F.lit(max(1.0, class_size / rows_per_class)))
        )

    clean_sample, toxic_sample = map(sample_class, class_filters, class_sizes)
    sampled_texts = size_aware_lookup_join(
        texts, clean_sample.union(toxic_sample), [join_key], 2 * rows_per_class
    )
    return sampled_texts.dropDuplicates(["key"]).select(
        "text", "label", "draw", "weight"
    )


def _compute_votes(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    """Return each row's ``key`` and a ``votes`` bitmask with one bit per voter."""

    def apply_voters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches):
            words = text.split_words(chunk["text"], text.PUNCTUATION_TRANSLATION)
            votes = ensemble.votes(
                ensemble.hits(chunk["text"], words), np.diff(words.offsets)
            )
            yield pa.record_batch(
                {"key": chunk["key"], "votes": votes @ (1 << np.arange(votes.shape[1]))}
            )

    return texts.select("key", "text").mapInArrow(
        apply_voters, f"key {get_column_type(texts, 'key')}, votes long"
    )


def _unpack_votes(votes: pa.Array | pa.ChunkedArray, n_voters: int) -> np.ndarray:
    return (votes.to_numpy()[:, None] >> np.arange(n_voters)) & 1 == 1


def _n_features(ensemble: VoterEnsemble) -> int:
    return 1 + 2 * len(ensemble.voters) + (1 << _WORD_BITS)


def _extract_features(
    texts: pa.Array, ensemble: VoterEnsemble
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, feature, value) arrays: an intercept, each voter's vote and hit density, and hashed words.

    A word is weighted by its relative frequency in the text or in the window with the most hits, whichever is greater.
    """
    words = text.split_words(texts, text.PUNCTUATION_TRANSLATION)
    n_words = np.diff(words.offsets)
    hit_positions = ensemble.spots(texts, words)
    hits = count_max_window_hits(hit_positions, len(texts))
    window_sizes = np.minimum(n_words, WINDOW_WORDS)
    density = (
        np.minimum(
            hits * WORDS_PER_HIT / (window_sizes[:, None] + WORDS_PER_HIT / 2), 4
        )
        / 2
    )
    dense = np.column_stack(
        [np.ones(len(texts)), ensemble.votes(hits, n_words), density]
    )
    rows, columns = np.nonzero(dense)

    word_keys = (text.offsets_to_run_ids(words.offsets) << _WORD_BITS) + (
        words.hashes >> (64 - _WORD_BITS)
    ).view(np.int64)
    unique_keys, counts = np.unique(word_keys, return_counts=True)
    word_rows, buckets = np.divmod(unique_keys, 1 << _WORD_BITS)
    frequencies = counts / n_words[word_rows]

    n_hits, window_positions = find_densest_windows(
        np.unique(np.concatenate(hit_positions)), len(texts)
    )
    starts = (
        words.offsets[:-1] + np.minimum(window_positions, n_words - window_sizes)
    )[(n_hits > 0) & (n_words > window_sizes)]
    window_keys, counts = np.unique(
        word_keys[starts[:, None] + np.arange(WINDOW_WORDS)], return_counts=True
    )
    np.maximum.at(
        frequencies, np.searchsorted(unique_keys, window_keys), counts / WINDOW_WORDS
    )
    feature_indices = np.append(columns, dense.shape[1] + buckets)
    return (
        np.append(rows, word_rows),
        feature_indices,
        np.append(dense[rows, columns], np.sqrt(frequencies)),
    )


def _featurise_examples(examples: DataFrame, ensemble: VoterEnsemble) -> pa.Table:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text.pieces(batches):
            row_indices, feature_indices, values = _extract_features(
                chunk["text"], ensemble
            )
            order = np.argsort(row_indices, kind="stable")
            offsets = text.lengths_to_offsets(np.bincount(row_indices))
            feature_batch = chunk.drop_columns("text").append_column(
                "features",
                text.to_list_array(feature_indices[order].astype(np.int32), offsets),
            )
            yield feature_batch.append_column(
                "values", text.to_list_array(values[order].astype(np.float32), offsets)
            )

    schema = "label double, draw double, weight double, features array<int>, values array<float>"
    return examples.mapInArrow(featurise, schema).toArrow().sort_by("draw")


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_logistic(
    examples: pa.Table, n_features: int, settings: ToxicitySettings
) -> np.ndarray:
    """Minimise L2-regularised weighted cross-entropy on soft labels using accelerated gradient descent.

    The penalty shrinks towards a prior that predicts every text as clean. Each feature's step size is
    the inverse of a diagonal bound on the curvature, so no line search is needed.
    """
    row_indices, feature_indices = flatten_with_row_indices(examples["features"])
    feature_indices, values = (
        feature_indices.to_numpy().astype(np.intp),
        flatten_with_row_indices(examples["values"])[1].to_numpy(),
    )
    labels = examples["label"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sample_weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)

    def sum_by_feature(per_example: np.ndarray) -> np.ndarray:
        return np.bincount(
            feature_indices, per_example[row_indices] * values, n_features
        )

    is_word = feature_indices >= n_features - (1 << _WORD_BITS)
    group_l1_norms = np.bincount(2 * row_indices + is_word, values, 2 * len(labels))[
        2 * row_indices + is_word
    ]
    curvature = (
        np.bincount(
            feature_indices,
            sample_weights[row_indices] * values * group_l1_norms / 2,
            n_features,
        )
        + settings.penalty
    )
    prior_coef = np.append(-3.0, np.zeros(n_features - 1))
    coef = lookahead = prior_coef
    for step in range(settings.iterations):
        errors = (
            _sigmoid(
                np.bincount(
                    row_indices, values * lookahead[feature_indices], len(labels)
                )
            )
            - labels
        )
        gradient = sum_by_feature(sample_weights * errors) + settings.penalty * (
            lookahead - prior_coef
        )
        coef, previous_coef = lookahead - gradient / curvature, coef
        lookahead = coef + step / (step + 3) * (coef - previous_coef)
    return coef
