"""Multinomial naive Bayes over hashed features, with distributed training and batch scoring via a broadcast model."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.llm.batches import chunks, segment_sums
from ledgerloom.llm.columns import sanitize_text

BUCKET_BITS = 17
MAX_BUCKETS = 1 << BUCKET_BITS
# At four bytes per (class, bucket) cell, this caps the broadcast matrix at 64 MiB.
MAX_CELLS = 1 << 24
MIN_BUCKETS = 1 << 12
MAX_CLASSES = MAX_CELLS // MIN_BUCKETS
SMOOTHING = 0.1

# Maps texts to CSR-style sparse matrices that sum to their feature counts. Each matrix is a pair of arrays: the bucket
# index of each feature occurrence, and the offsets that delimit each text's occurrences.
FeatureExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


def _bucket_count(num_classes: int) -> int:
    """Return ``MAX_BUCKETS`` for up to 128 classes, halving it each time the class count doubles beyond that."""
    return min(MAX_CELLS >> (num_classes - 1).bit_length(), MAX_BUCKETS)


def _rebucket_features(
    extractor: FeatureExtractor, num_buckets: int
) -> FeatureExtractor:
    """Return an extractor that hashes the same features into ``num_buckets`` buckets."""
    if num_buckets == MAX_BUCKETS:
        return extractor
    return lambda texts: (
        (buckets // (MAX_BUCKETS // num_buckets), offsets)
        for buckets, offsets in extractor(texts)
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model. ``log_likelihoods`` holds a matrix with a row per class and a column per bucket."""

    classes: tuple[str, ...]
    features: FeatureExtractor
    log_priors: np.ndarray
    log_likelihoods: Broadcast

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature count and a row of class probabilities for each non-null text.

        Features are correlated, so the raw posterior saturates at 0 or 1 on real text. Dividing the log scores by the
        square root of the feature count preserves the class ranking and keeps confidence low for short or mixed texts.
        """
        feature_counts = np.zeros(len(texts), np.int64)
        log_likelihood_sums = np.zeros((len(texts), len(self.classes)))
        for buckets, offsets in self.features(texts):
            feature_counts += np.diff(offsets)
            for class_idx, row in enumerate(self.log_likelihoods.value):
                log_likelihood_sums[:, class_idx] += segment_sums(
                    row.take(buckets).astype(float), offsets
                )
        scores = (log_likelihood_sums + self.log_priors) / np.sqrt(
            np.maximum(feature_counts, 1)
        )[:, None]
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        return feature_counts, exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _count_features(
    train_df: DataFrame,
    extractor: FeatureExtractor,
    classes: tuple[str, ...],
    num_buckets: int,
) -> np.ndarray:
    """Count feature occurrences per class and bucket, pre-aggregating within each partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for buckets, _ in chain.from_iterable(
                    extractor(texts[rows]) for rows in chunks(texts)
                ):
                    counts_by_label[label.as_py()] += np.bincount(
                        buckets, minlength=num_buckets
                    )
        for label, bucket_counts in counts_by_label.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "cell": classes.index(label) * num_buckets + nonzero,
                    "n": bucket_counts[nonzero],
                }
            )

    cells = (
        train_df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(classes), num_buckets))
    counts.flat[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    return counts


def fit_naive_bayes(
    labelled_df: DataFrame,
    label_col: str,
    extractor: FeatureExtractor,
    smoothing: float = SMOOTHING,
) -> NaiveBayes:
    """Train on the rows with non-null ``text`` and ``label_col``. If there are none, the model has no classes."""
    train_df = labelled_df.select(
        col(label_col).cast("string").alias("label"), "text"
    ).dropna()
    class_counts = dict(sorted(train_df.groupBy("label").count().take(MAX_CLASSES + 1)))
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"The column {label_col} has more than {MAX_CLASSES} classes.")
    num_buckets = _bucket_count(len(class_counts))
    extractor = _rebucket_features(extractor, num_buckets)
    counts = _count_features(
        train_df.withColumn("text", sanitize_text()),
        extractor,
        tuple(class_counts),
        num_buckets,
    )
    smoothed = counts + smoothing
    # Zero out features unseen in training: they carry no signal, and smoothing alone would favour the smallest class.
    log_likelihoods = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    ) * counts.any(axis=0)
    broadcast_matrix = labelled_df.sparkSession.sparkContext.broadcast(
        log_likelihoods.astype(np.float32)
    )
    return NaiveBayes(
        tuple(class_counts),
        extractor,
        np.log([n / sum(class_counts.values()) for n in class_counts.values()]),
        broadcast_matrix,
    )
