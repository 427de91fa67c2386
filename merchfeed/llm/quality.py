"""A text quality classifier: logistic regression on hashed word n-grams.

Weights are learned by FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the
trenches", KDD 2013). Shards are trained in parallel and their optimizer states are averaged after
every round (McDonald, Hall and Mann, NAACL 2010). The model has a fixed size, so scoring needs no
shuffle.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchfeed.llm.frames import sample_by_hash, iter_chunks, map_chunks
from merchfeed.llm.shingles import (
    PUNCTUATION_SPLIT_TABLE,
    Ragged,
    ngrams,
    concat_ranges,
    count_values,
    words,
)
from merchfeed.sources.workspace import materialize, workspace

NGRAM_ORDERS = (1, 2)
# Each order has slots for its hashed n-grams, then one per 10% step of the duplicate n-gram ratio.
NGRAM_SLOTS, REPEAT_SLOTS = 1 << 18, 10
BIAS_SLOT = len(NGRAM_ORDERS) * (NGRAM_SLOTS + REPEAT_SLOTS)
NUM_SLOTS = BIAS_SLOT + 1
# Target amount of training text per task.
SHARD_BYTES = 8 << 20
# Shard updates are quantized to multiples of this, so their sum is independent of addition order.
STEP_UNIT = 2.0**-30


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most `max_examples` labelled documents are used, untruncated."""

    max_examples: int = 30_000
    rounds: int = 2
    passes_per_round: int = 3
    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulated adjusted gradients `z` and squared gradients `n`."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight for each of the `NUM_SLOTS` features."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone, treating null as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            margins = sum(
                np.bincount(
                    slots.owners, self.weights[slots.values] * values, len(texts)
                )
                for slots, values in _extract_features(texts)
            )
            return pa.array(_sigmoid(margins))

        return map_chunks(text, score_batch, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the non-zero weights to a new Parquet table."""
        slots = np.flatnonzero(self.weights)
        table = pa.table({"slot": slots, "weight": self.weights[slots]})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow()
        weights = np.zeros(NUM_SLOTS)
        weights[table["slot"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a binary classifier on document text. Training is deterministic for the same rows.

    Null ids, labels other than 0 or 1, and all other columns are ignored. Duplicate ids use their
    mean label and the text that sorts last. Null text is treated as empty. With no training
    examples, every text scores 0.5.
    """
    with workspace(docs.sparkSession):
        raw_labels = labels.select(id_col, F.col(label_col).cast("double")).toDF(
            "id", "label"
        )
        valid_labels = raw_labels.filter("id IS NOT NULL AND label IN (0, 1)")
        mean_labels = materialize(
            valid_labels.groupBy("id").agg(F.avg("label").alias("label"))
        )
        sample = sample_by_hash(
            mean_labels, "id", mean_labels.count(), config.max_examples
        )
        labelled = (
            docs.select(id_col, text_col)
            .toDF("id", "text")
            .join(F.broadcast(sample), "id")
        )
        examples = materialize(
            labelled.groupBy("id", "label").agg(F.max("text").alias("text"))
        )
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        z, n = np.zeros(NUM_SLOTS), np.zeros(NUM_SLOTS)
        for seed in range(config.rounds):
            z, n = _run_training_round(
                examples, ceil(total_bytes / SHARD_BYTES), z, n, config, seed
            )
        return QualityModel(config.weights(z, n))


def _run_training_round(
    examples: DataFrame,
    num_shards: int,
    z: np.ndarray,
    n: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Train each shard from the optimizer state `z`, `n` and return the averaged state."""

    def compute_deltas(shard: pa.Table) -> pa.Table:
        new_z, new_n = _train_shard(shard.sort_by("draw"), z.copy(), n.copy(), config)
        slots = np.flatnonzero(new_z != z)
        deltas = np.rint(np.array([new_z - z, new_n - n])[:, slots] / STEP_UNIT).astype(
            np.int64
        )
        return pa.table([slots, *deltas], ["slot", "z", "n"])

    hashed = examples.withColumn("draw", F.xxhash64("id", F.lit(seed)))
    grouped = hashed.withColumn("shard", F.pmod("draw", F.lit(num_shards))).groupBy(
        "shard"
    )
    deltas = grouped.applyInArrow(compute_deltas, "slot long, z long, n long")
    slots, *sums = map(
        np.asarray, deltas.groupBy("slot").sum("z", "n").toArrow().columns
    )
    z_delta, n_delta = (
        np.bincount(slots, total, NUM_SLOTS) * STEP_UNIT / num_shards for total in sums
    )
    return z + z_delta, n + n_delta


def _train_shard(
    shard: pa.Table, z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Apply one FTRL-Proximal update per example in each of `passes_per_round` passes."""
    vectors = [
        row
        for texts in iter_chunks(shard["text"].combine_chunks())
        for row in _build_sparse_vectors(texts)
    ]
    examples = list(zip(vectors, shard["label"].to_pylist()))
    for (slots, values), label in examples * config.passes_per_round:
        old_z, old_n = z[slots], n[slots]
        weights = config.weights(old_z, old_n)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = old_n + gradient**2
        z[slots] = (
            old_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
        )
        n[slots] = new_n
    return z, n


def _extract_features(texts: pa.Array) -> list[tuple[Ragged, np.ndarray]]:
    """Return feature groups, each a pair of per-text slot indices and their values.

    An n-gram's value is the square root of its relative frequency, so the vector norm is
    independent of text length. Runs of punctuation count as words. The duplicate n-gram ratio lets
    the model reject repetitive text regardless of its vocabulary.
    """
    tokens = words(texts, PUNCTUATION_SPLIT_TABLE)
    ones = np.ones(len(texts), np.int64)
    groups = [(Ragged(ones * BIAS_SLOT, ones), ones)]
    for i, order in enumerate(NGRAM_ORDERS):
        slot_offset = i * (NGRAM_SLOTS + REPEAT_SLOTS)
        grams = ngrams(tokens, order)
        hashed = slot_offset + (grams.values & (NGRAM_SLOTS - 1)).astype(np.int32)
        slots, frequencies = count_values(Ragged(hashed, grams.counts))
        groups.append(
            (slots, np.sqrt(frequencies / np.repeat(grams.counts, slots.counts)))
        )
        repeats = grams.counts - count_values(grams)[0].counts
        buckets = repeats * REPEAT_SLOTS // np.maximum(grams.counts, 1)
        active_slots = concat_ranges(ones * (slot_offset + NGRAM_SLOTS), buckets)
        groups.append(
            (
                Ragged(active_slots, buckets),
                np.full(len(active_slots), REPEAT_SLOTS**-0.5),
            )
        )
    return groups


def _build_sparse_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return one sparse feature vector per text, as slot indices and values."""
    groups = _extract_features(texts)
    slots = zip(*(slots.lists() for slots, _ in groups))
    values = zip(*(Ragged(values, slots.counts).lists() for slots, values in groups))
    return list(zip(map(np.concatenate, slots), map(np.concatenate, values)))


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
