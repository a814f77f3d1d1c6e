"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's
training texts are clustered with spherical k-means, so a language with several variants or scripts
gets a centroid for each. A text is assigned to the centroid with the highest cosine similarity.

Document frequencies are computed over all training texts. Each language is clustered in its own task,
which receives only the vectors of a bounded sample, not the raw text. Model size depends only on the
number of languages, and inference needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from feedmend.llm.batches import to_list_array, map_texts, cache_per_worker
from feedmend.llm.frames import materialize, sample_per_label
from feedmend.llm.subwords import SubwordHasher

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
NGRAM_HASH_BITS = 16

_KMEANS_ITERATIONS = 8
# Short texts are less similar to every centroid, so median similarities are binned by log2 of the n-gram count.
_SIZE_CLASSES = np.arange(NGRAM_HASH_BITS + 1)


class LanguageModel(NamedTuple):
    """IDF weights and ``centroids`` (one per column), with each one's language and that language's median cosine by size class."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    typical_cosines: np.ndarray


def train_language_model(
    training_data: DataFrame,
    centroids: int = 4,
    texts_per_language: int = 2000,
    max_centroids: int = 1024,
) -> LanguageModel:
    """Fit up to ``centroids`` centroids per ``lang`` on at most ``texts_per_language`` distinct values of ``text``.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no languages.
    The model is collected and broadcast at 256 KB per centroid, so a ``ValueError`` is raised before training
    if it could exceed ``max_centroids``. Languages are never dropped to meet the limit.
    """
    has_letter = col("text").rlike(r"\p{L}")
    examples = training_data.select(col("lang").alias("label"), "text").filter(
        col("label").isNotNull() & has_letter
    )
    if (
        required_centroids := centroids * examples.select("label").distinct().count()
    ) > max_centroids:
        raise ValueError(
            f"These languages need up to {required_centroids} centroids: raise max_centroids, or use fewer for each"
        )
    idf = _compute_idf(examples)

    def fit_centroids(vectors: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(vectors, centroids)

    vectors_by_language = _vectorize(
        sample_per_label(examples, "text", texts_per_language), idf
    ).groupBy("label")
    schema = "label string, no int, centre array<float>, typical array<float>"
    clusters = (
        vectors_by_language.applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by([("label", "ascending"), ("no", "ascending")])
    )
    centroid_matrix = (
        pc.list_flatten(clusters["centre"]).to_numpy().reshape(-1, len(idf))
    )
    median_cosines = (
        pc.list_flatten(clusters["typical"]).to_numpy().reshape(-1, len(_SIZE_CLASSES))
    )
    return LanguageModel(
        idf,
        clusters["label"].to_pylist(),
        np.ascontiguousarray(centroid_matrix.T),
        median_cosines,
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_similarity_ratio: float = 0.6
) -> DataFrame:
    """Replace ``text`` with ``lang_pred`` (the nearest centroid's language), ``score`` and ``rejected``.

    The score is the cosine similarity to that centroid. A text is rejected as an unknown language if
    its score is below ``min_similarity_ratio`` times the median for training texts of the same size in
    the predicted language.

    If a text is null or has no letters, or the model has no languages, the text is labelled ``und``, scores 0
    and is rejected. Texts are never truncated, ties go to the language that sorts first, and rows are
    classified independently. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """
    spark = documents.sparkSession
    output_columns = ("lang_pred", "score", "rejected")
    get_model = cache_per_worker(spark, LanguageModel, *model)
    get_hasher = cache_per_worker(spark, SubwordHasher, NGRAM_SIZES, NGRAM_HASH_BITS)

    def predict_batch(texts: pa.Array) -> dict:
        predictions = (
            _nearest(get_model(), *get_hasher().counts(text), min_similarity_ratio)
            for text in texts.to_pylist()
        )
        return dict(zip(output_columns, zip(*predictions)))

    return map_texts(
        documents, predict_batch, "lang_pred string, score double, rejected boolean"
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-task bucket counts. An extra final bucket holds the document count."""
    num_buckets = 1 << NGRAM_HASH_BITS

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = SubwordHasher(NGRAM_SIZES, NGRAM_HASH_BITS)
        counts = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            counts[num_buckets] += len(batch)
            for text in batch["text"]:
                # NumPy increments a repeated index only once, so each document counts once per bucket.
                counts[hasher.buckets(text.as_py())] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_document_frequencies, "bucket long, texts long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(num_buckets + 1)
    frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return (
        1 + np.log((1 + frequencies[num_buckets]) / (1 + frequencies[:num_buckets]))
    ).astype(np.float32)


def _compute_normalized_tfidf(
    buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return weights / (np.linalg.norm(weights) or 1)


def _vectorize(examples: DataFrame, idf: np.ndarray) -> DataFrame:
    """Replace ``text`` with ``text_hash`` and its sparse, normalized TF-IDF vector (``buckets`` and ``weights``)."""
    get_hasher = cache_per_worker(
        examples.sparkSession, SubwordHasher, NGRAM_SIZES, NGRAM_HASH_BITS
    )

    def vectorize_batch(texts: pa.Array) -> dict:
        ngram_counts = [get_hasher().counts(text) for text in texts.to_pylist()]
        weights = [
            _compute_normalized_tfidf(buckets, counts, idf)
            for buckets, counts in ngram_counts
        ]
        return {
            "buckets": to_list_array([buckets for buckets, _ in ngram_counts]),
            "weights": to_list_array(weights),
        }

    hashed_examples = examples.withColumn("text_hash", xxhash64("text"))
    return map_texts(
        hashed_examples, vectorize_batch, "buckets array<int>, weights array<float>"
    )


def _fit_spherical_kmeans(examples: pa.Table, num_clusters: int) -> pa.Table:
    """Run spherical k-means on one language's vectors, starting from a seeded random cluster assignment."""
    order = pc.sort_indices(examples["text_hash"]).to_pylist()
    vectors = [
        [examples[name][i].values.to_numpy() for name in ("buckets", "weights")]
        for i in order
    ]
    assignments = np.random.default_rng(0).permutation(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        nonempty_clusters, assignments = np.unique(assignments, return_inverse=True)
        centroids = np.zeros((1 << NGRAM_HASH_BITS, len(nonempty_clusters)), np.float32)
        for (buckets, weights), cluster in zip(vectors, assignments):
            centroids[buckets, cluster] += weights
        centroids /= np.maximum(np.linalg.norm(centroids, axis=0), 1e-9)
        cosines = np.array(
            [weights @ centroids.take(buckets, axis=0) for buckets, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    median_cosines = _compute_median_cosines(
        np.array([len(buckets) for buckets, _ in vectors]), cosines.max(axis=1)
    )
    return pa.table(
        {
            "label": examples["label"][: len(nonempty_clusters)],
            "no": np.arange(len(nonempty_clusters), dtype=np.int32),
            "centre": list(centroids.T),
            "typical": [median_cosines.astype(np.float32)] * len(nonempty_clusters),
        }
    )


def _compute_median_cosines(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Return the median cosine similarity per size class, interpolating classes missing from the sample."""
    size_classes = np.rint(np.log2(np.maximum(sizes, 2)))
    observed_classes = np.unique(size_classes)
    return np.interp(
        _SIZE_CLASSES,
        [0, *observed_classes],
        [
            0,
            *(
                np.median(cosines[size_classes == size_class])
                for size_class in observed_classes
            ),
        ],
    )


def _nearest(
    model: LanguageModel,
    buckets: np.ndarray,
    counts: np.ndarray,
    min_similarity_ratio: float,
) -> tuple:
    if not len(buckets) or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = _compute_normalized_tfidf(
        buckets, counts, model.idf
    ) @ model.centroids.take(buckets, axis=0)
    best_index = cosines.argmax()
    median_cosine = np.interp(
        np.log2(len(buckets)), _SIZE_CLASSES, model.typical_cosines[best_index]
    )
    return (
        model.languages[best_index],
        min(1.0, float(cosines[best_index])),
        bool(cosines[best_index] < min_similarity_ratio * median_cosine),
    )
