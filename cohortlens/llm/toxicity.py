"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlens.llm.batches import distinct, iter_text_slices
from cohortlens.llm.frames import broadcast_with_code
from cohortlens.llm.words import WordHasher
from cohortlens.runtime import create_local_df
from cohortlens.storage import materialize, scratch_folder

SHORTEST, LONGEST = 3, 6
HASH_BITS = 22
THRESHOLD = 0.7

_SLICE_BYTES = 1024**2
_PRIOR_COUNT = 2
# An n-gram is selected if its likelihood-ratio statistic is significant at the 1% level.
_MIN_CHI_SQUARE = 6.63
# Frequencies are per _UNIT_LETTERS letters. _EXTRA_LETTERS smooths the length so one word cannot dominate a short text.
_UNIT_LETTERS, _EXTRA_LETTERS = 1000, 200


class CharacterNgrams:
    """Extracts hashed character n-grams from case-folded words, including the leading and trailing word boundaries."""

    def __init__(self):
        self._hasher = WordHasher()

    def _scan(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash bucket at each position and a mask of n-grams within one word."""
        in_word = chars != 0
        hashes = chars
        is_valid = np.ones(len(chars), bool)
        for length in range(2, min(LONGEST, len(chars)) + 1):
            hashes = (hashes[:-1] + np.uint32(length)) * np.uint32(0x9E3779B1)
            hashes = (hashes ^ (hashes >> 15)) + chars[length - 1 :]
            is_valid = (
                is_valid[:-1] & in_word[length - 2 : -1]
                if length > 2
                else is_valid[:-1]
            )
            if length >= SHORTEST:
                yield hashes >> (32 - HASH_BITS), is_valid

    def present(self, text: str) -> np.ndarray:
        """Return the distinct hash buckets that occur in a text."""
        chars, _ = self._hasher.characters([text])
        return distinct(
            np.concatenate(
                [
                    chars[:0],
                    *(buckets[is_valid] for buckets, is_valid in self._scan(chars)),
                ]
            )
        )

    def frequencies(
        self, texts: Sequence[str], feature_map: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, feature index, square root of relative frequency) arrays, sorted by text and feature.

        ``feature_map`` maps each bucket to its feature index, or to -1 if the bucket is unused.
        """
        chars, text_starts = self._hasher.characters(texts)
        matches = [np.zeros(0, np.int64)]
        for buckets, is_valid in self._scan(chars):
            feature_ids = feature_map.take(buckets, mode="wrap")
            positions = np.flatnonzero(is_valid & (feature_ids >= 0))
            matches.append(
                (np.searchsorted(text_starts, positions + 1, "right") - 1) << 32
                | feature_ids[positions]
            )
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        letter_counts = np.add.reduceat(chars != 0, text_starts[:-1], dtype=np.int64)[
            pairs >> 32
        ]
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.sqrt(counts * _UNIT_LETTERS / (letter_counts + _EXTRA_LETTERS)),
        )


class _ScaledFeatures:
    """Computes the frequencies of the selected n-grams, scaled by their log-count ratios."""

    def __init__(self, buckets: Sequence[int], ratios: Sequence[float]):
        self._ngrams = CharacterNgrams()
        self._ratios = np.array(ratios, float)
        self._features = np.full(1 << HASH_BITS, -1, np.int32)
        self._features[np.array(buckets, int)] = np.arange(len(buckets))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, features, frequencies = self._ngrams.frequencies(
            texts.to_pylist(), self._features
        )
        return rows, features, frequencies * self._ratios[features]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier with a hash bucket, log-count ratio and learned weight for each feature."""

    buckets: list[int]
    ratios: list[float]
    weights: list[float]
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        schema = "buckets array<int>, ratios array<double>, weights array<double>, intercept double"
        create_local_df(
            spark, [(self.buckets, self.ratios, self.weights, self.intercept)], schema
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        return cls(**spark.read.parquet(path).first().asDict())

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic, assuming equal class priors."""
        featurizer = broadcast_with_code(
            spark, _ScaledFeatures(self.buckets, self.ratios)
        )
        weights = np.array(self.weights, float)
        intercept = self.intercept

        def compute_logits(texts: pa.Array) -> np.ndarray:
            rows, features, values = featurizer.value.of(texts)
            return intercept + np.bincount(rows, values * weights[features], len(texts))

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            logit_chunks = map(compute_logits, iter_text_slices(texts, _SLICE_BYTES))
            return pa.array(
                np.exp(-np.logaddexp(0, -np.concatenate([np.zeros(0), *logit_chunks])))
            )

        return predict_proba(text)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int, scratch_dir: str
) -> DataFrame:
    """Return ``(toxic, text)`` rows for the ids with the smallest hashes in each class.

    The number of sampled ids is bounded, so they are safe to broadcast.
    """
    labeled = (
        labels.dropna()
        .join(docs.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic, harmless = (
        labeled.where(condition).orderBy(F.xxhash64("id")).limit(max_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sampled = materialize(toxic.union(harmless), scratch_dir)
    return materialize(
        docs.where("text <> ''")
        .join(F.broadcast(sampled), "id")
        .select("toxic", "text"),
        scratch_dir,
    )


def _count_ngrams(examples: DataFrame) -> DataFrame:
    """Compute each bucket's document frequency per class, pre-aggregating each partition in a fixed-size array."""
    ngrams = broadcast_with_code(examples.sparkSession, CharacterNgrams())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int32)
        for batch in batches:
            for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"]):
                counts[int(toxic), ngrams.value.present(text.as_py())] += 1
        buckets = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [buckets, *counts[:, buckets]], ["bucket", "harmless", "toxic"]
        )

    counts = examples.mapInArrow(
        count_partition, "bucket bigint, harmless int, toxic int"
    ).groupBy("bucket")
    return counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")
    )


def _log_count_ratios(
    counts: DataFrame, max_features: int
) -> tuple[list[int], list[float]]:
    """Return the top buckets by likelihood-ratio (G-test) statistic, and their smoothed log-count ratios."""
    totals = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return [], []
    shares = {name: total / sum(totals.values()) for name, total in totals.items()}
    bucket_total = F.col("toxic") + F.col("harmless")
    g_stat = sum(
        2
        * F.col(name)
        * F.ln(F.greatest(name, F.lit(1)) / (bucket_total * shares[name]))
        for name in shares
    )
    log_toxic, log_harmless = (
        F.ln(F.col(name) / shares[name] + _PRIOR_COUNT)
        for name in ("toxic", "harmless")
    )
    top_buckets = (
        counts.where(g_stat > _MIN_CHI_SQUARE)
        .orderBy(g_stat.desc(), "bucket")
        .limit(max_features)
    )
    selected = top_buckets.select(
        "bucket", (log_toxic - log_harmless).alias("ratio")
    ).toArrow()
    return selected["bucket"].to_pylist(), selected["ratio"].to_pylist()


def _vectorize_examples(
    examples: DataFrame, buckets: list[int], ratios: list[float]
) -> DataFrame:
    featurizer = broadcast_with_code(
        examples.sparkSession, _ScaledFeatures(buckets, ratios)
    )
    size = len(buckets)
    schema = StructType().add("toxic", "boolean").add("features", VectorUDT())
    arrow_schema = to_arrow_schema(schema)

    def iter_sparse_vectors(texts: pa.Array) -> Iterator[dict]:
        rows, features, values = featurizer.value.of(texts)
        row_offsets = np.searchsorted(rows, np.arange(1, len(texts)))
        for indices, row_values in zip(
            np.split(features.astype(np.int32), row_offsets),
            np.split(values, row_offsets),
        ):
            yield {"type": 0, "size": size, "indices": indices, "values": row_values}

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = iter(batch["toxic"].to_pylist())
            for chunk in iter_text_slices(batch["text"], _SLICE_BYTES):
                rows = [
                    {"toxic": next(labels), "features": vector}
                    for vector in iter_sparse_vectors(chunk)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return examples.mapInArrow(vectorize, schema)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 20_000,
    max_features: int = 20_000,
    penalty: float = 0.002,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit logistic regression on full labeled texts, with an L2 ``penalty`` and balanced class weights.

    Training uses at most ``max_examples_per_class`` ids per class, sampled by hash for reproducibility.
    The model keeps the ``max_features`` most discriminative n-grams. Counting and fitting run on the
    executors, and unlabeled texts are never shuffled.

    A positive label means toxic, and an id with conflicting labels is treated as toxic. Null ids, null labels
    and empty texts are ignored. Documents are not deduplicated. If either class has no examples, or no n-gram
    is significant, the model has no features and scores every text 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    binary_labels = labels.select(
        F.col(id_col).alias("id"), (F.col(label_col).cast("double") > 0).alias("toxic")
    )
    with scratch_folder(docs.sparkSession, "toxicity") as scratch_dir:
        examples = _sample_per_class(
            texts, binary_labels, max_examples_per_class, scratch_dir
        )
        buckets, ratios = _log_count_ratios(
            materialize(_count_ngrams(examples), scratch_dir), max_features
        )
        if not buckets:
            return ToxicityModel([], [], [], 0.0)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        weight = F.when(
            F.col("toxic"), class_counts[False] / class_counts[True]
        ).otherwise(1.0)
        vectors = materialize(
            _vectorize_examples(examples, buckets, ratios), scratch_dir
        )
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, weightCol="weight", tol=1e-4
        )
        lr_model = estimator.fit(
            vectors.withColumns(
                {"label": F.col("toxic").cast("double"), "weight": weight}
            )
        )
    return ToxicityModel(
        buckets, ratios, lr_model.coefficients.toArray().tolist(), lr_model.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns without a shuffle. ``predicted`` is 1 when ``score >= threshold``.

    The score depends only on the full text, so identical texts get the same score. Null or empty text is
    scored like a text with no known n-grams.
    """
    scored = docs.withColumn("score", model.score(docs.sparkSession, F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
