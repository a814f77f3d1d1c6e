"""A fastText-style toxicity classifier (Joulin et al., 2017), trained in NumPy.

Each text is represented by the mean of its character n-gram embeddings, which a linear softmax layer maps
to a probability. The embeddings and the softmax layer are trained jointly. A misspelling not seen in
training still shares most n-grams with the correct spelling, so it gets a similar vector.

A few words can make a whole text toxic, while the rest are noise that the model would overfit on a small
training set. Only the n-grams most associated with toxic texts therefore get an embedding, scaled by the
strength of that association; all others contribute zero vectors to the mean.

N-gram counting and feature extraction are distributed and run on a bounded sample. The training task
receives only the bags of n-grams, so long texts cannot exhaust its memory. The model has a fixed size,
and inference needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, xxhash64

from feedmend.llm.batches import to_list_array, map_texts, cache_per_worker
from feedmend.llm.frames import materialize, sample_per_label
from feedmend.llm.subwords import SubwordHasher
from feedmend.operators.joins import lookup

NGRAM_SIZES = (3, 4, 5, 6)
NGRAM_HASH_BITS = 20
EMBEDDING_DIM = 8

# Zero vectors added to each mean as smoothing, so that one syllable cannot dominate a short text's score.
_PADDING_NGRAMS = 300
# Frequencies are per thousand n-grams, which keeps embedding magnitudes near 1.
_FREQUENCY_SCALE = 1000
# Cap on the frequency that a single text contributes to an n-gram's feature selection score.
_FREQUENCY_CEILING = 0.5
# Fixed-point unit for summing frequencies, so that totals do not depend on summation order.
_FREQUENCY_UNIT = 2.0**-32
_COMMONNESS_PENALTY = 30
_STEPS = 200
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 3e-4


class ToxicityModel(NamedTuple):
    """The selected n-gram ``buckets``, their ``embeddings``, and the clean/toxic softmax parameters."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 5000,
    vocabulary: int = 4096,
) -> ToxicityModel:
    """Train a model with ``vocabulary`` n-gram embeddings on up to ``texts_per_class`` distinct texts per class.

    ``labels`` maps ``doc_id`` to ``toxic`` (1 for toxic, 0 for clean). Rows with any other label, or a null
    label, id or text, are ignored. If either class is missing, the model returns a constant score, which
    is high only if all labels are toxic.
    """
    texts = documents.select(
        "doc_id", "text", xxhash64("text").alias("text_hash")
    ).dropna()
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    labelled = materialize(
        lookup(texts.drop("text"), valid_labels.distinct(), ["doc_id"], "inner")
    )
    sample = broadcast(sample_per_label(labelled, "text_hash", texts_per_class))
    train_df = materialize(
        texts.join(sample, "text_hash").select("label", "text_hash", "text").distinct()
    )
    class_sizes = np.array(
        train_df.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    if not class_sizes.all():
        return _build_constant_model(class_sizes)
    ngram_scores = _score_ngrams(train_df, class_sizes)
    buckets = np.argsort(-ngram_scores, kind="stable")[:vocabulary]
    scales = ngram_scores[buckets, None] / (ngram_scores.max() or 1)

    def fit(bags: pa.Table) -> pa.Table:
        parameters = _fit(
            bags.sort_by([("label", "ascending"), ("text_hash", "ascending")]), scales
        )
        return pa.table(
            [[param.ravel()] for param in parameters],
            names=["embeddings", "weights", "bias"],
        )

    schema = "embeddings array<double>, weights array<double>, bias array<double>"
    embeddings, weights, bias = map(
        np.array,
        _build_ngram_bags(train_df, buckets)
        .groupBy()
        .applyInArrow(fit, schema)
        .collect()[0],
    )
    return ToxicityModel(
        buckets, embeddings.reshape(-1, EMBEDDING_DIM), weights.reshape(-1, 2), bias
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with ``score``, the probability that it is toxic assuming equal class priors.

    Texts that are null, empty or have no letters are scored from the softmax bias alone. Long texts are
    not truncated, and each row is scored independently. Other columns are preserved, except an existing
    ``score`` column. Empty input returns no rows.
    """
    get_scorer = cache_per_worker(documents.sparkSession, _Scorer, *model)
    return map_texts(
        documents, lambda texts: {"score": get_scorer().scores(texts)}, "score double"
    )


class _Scorer:
    def __init__(
        self,
        buckets: np.ndarray,
        embeddings: np.ndarray,
        weights: np.ndarray,
        bias: np.ndarray,
    ):
        self._embeddings = embeddings
        self._weights = weights
        self._bias = bias
        self._subwords = SubwordHasher(NGRAM_SIZES, NGRAM_HASH_BITS)
        self._rows = _build_bucket_index(buckets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        bags = (
            _build_ngram_bag(self._subwords.buckets(text), self._rows)
            for text in texts.to_pylist()
        )
        mean_embeddings = np.array(
            [frequencies @ self._embeddings[rows] for rows, frequencies in bags]
        )
        return _softmax(mean_embeddings @ self._weights + self._bias)[:, 1]


def _build_ngram_bags(examples: DataFrame, buckets: np.ndarray) -> DataFrame:
    """Replace ``text`` with a bag of n-grams: embedding ``rows`` and ``frequencies``, at most one per bucket."""
    spark = examples.sparkSession
    get_hasher = cache_per_worker(spark, SubwordHasher, NGRAM_SIZES, NGRAM_HASH_BITS)
    get_index = cache_per_worker(spark, _build_bucket_index, buckets)

    def build_bags(texts: pa.Array) -> dict:
        rows, frequencies = zip(
            *(
                _build_ngram_bag(get_hasher().buckets(text), get_index())
                for text in texts.to_pylist()
            )
        )
        return {"rows": to_list_array(rows), "frequencies": to_list_array(frequencies)}

    return map_texts(examples, build_bags, "rows array<int>, frequencies array<double>")


def _fit(
    bags: pa.Table, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the embeddings, weights and bias by minimizing class-balanced cross-entropy with full-batch Adam."""
    labels = bags["label"].to_numpy()
    example_indices = pc.list_parent_indices(bags["rows"]).to_numpy()
    rows, frequencies = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("rows", "frequencies")
    )
    rows = rows.astype(np.intp)
    class_sizes = np.bincount(labels)

    def sparse_matmul(
        values: np.ndarray, gather_idx: np.ndarray, scatter_idx: np.ndarray, size: int
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(scatter_idx, frequencies * column[gather_idx], size)
                for column in values.T
            ],
            axis=1,
        )

    unscaled = np.zeros((len(scales), EMBEDDING_DIM))
    bias = np.zeros(2)
    weights = np.random.default_rng(0).normal(0, 0.5, (EMBEDDING_DIM, 2))
    optimiser = _Adam([unscaled, weights, bias])
    for _ in range(_STEPS):
        embeddings = unscaled * scales
        probabilities = _softmax(
            sparse_matmul(embeddings @ weights, rows, example_indices, len(bags)) + bias
        )
        logit_grads = (probabilities - np.eye(2)[labels]) / (
            2 * class_sizes[labels, None]
        )
        ngram_grads = sparse_matmul(logit_grads, example_indices, rows, len(scales))
        optimiser.step(
            ngram_grads @ weights.T * scales + _WEIGHT_DECAY * unscaled,
            embeddings.T @ ngram_grads + _WEIGHT_DECAY * weights,
            logit_grads.sum(axis=0),
        )
    return unscaled * scales, weights, bias


def _build_constant_model(class_sizes: np.ndarray) -> ToxicityModel:
    bias = np.log(class_sizes + [1, 0.01])
    return ToxicityModel(
        np.zeros(1, int),
        np.zeros((1, EMBEDDING_DIM)),
        np.zeros((EMBEDDING_DIM, 2)),
        bias,
    )


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Map each hash bucket to its row in the embedding matrix, or -1 if it has no embedding."""
    bucket_index = np.full(1 << NGRAM_HASH_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _build_ngram_bag(
    buckets: np.ndarray, bucket_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding rows of a text's n-grams and the weight of each in the mean embedding."""
    rows = bucket_index[buckets]
    rows, counts = np.unique(rows[rows >= 0], return_counts=True)
    return rows, counts * _FREQUENCY_SCALE / (len(buckets) + _PADDING_NGRAMS)


def _score_ngrams(examples: DataFrame, class_sizes: np.ndarray) -> np.ndarray:
    """Score n-grams by their contribution to the toxic/clean divergence, penalizing those common in clean texts."""
    shape = (2, 1 << NGRAM_HASH_BITS)

    def sum_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubwordHasher(NGRAM_SIZES, NGRAM_HASH_BITS)
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                buckets, counts = hasher.counts(text.as_py())
                frequencies = np.minimum(
                    counts * _FREQUENCY_SCALE / (counts.sum() + _PADDING_NGRAMS),
                    _FREQUENCY_CEILING,
                )
                sums[label, buckets] += (frequencies / _FREQUENCY_UNIT).astype(np.int64)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "units": sums[sums > 0]})

    partial_sums = examples.select("label", "text").mapInArrow(
        sum_frequencies, "cell long, units long"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["units"].to_numpy() * _FREQUENCY_UNIT
    (clean_freq, toxic_freq), smoothing = (
        sums / class_sizes[:, None],
        _FREQUENCY_CEILING / class_sizes[1],
    )
    divergence = np.maximum(toxic_freq - clean_freq, 0) * np.log(
        (toxic_freq + smoothing) / (clean_freq + smoothing)
    )
    return divergence / (1 + _COMMONNESS_PENALTY * clean_freq)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Adam:
    """Adam optimiser that updates its parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-9
            param -= (
                _LEARNING_RATE * first_moment / (1 - 0.9**self._steps) / denominator
            )
