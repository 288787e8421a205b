"""Document quality classifier using attention-based multiple-instance learning.

Labels are per document, but the defect behind a label may be confined to a few passages. Each
document is therefore treated as a bag of passages by the attention network in ``attention``.
Passage features use only the passage's own bytes: character class bigrams, hashed word
frequencies and word repetition rates.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm import attention
from frostline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    unpack_binary_array,
    sliding_uint64_view,
    list_array,
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    expand_groups,
    struct_array,
)
from frostline.llm.corpus import is_held_out, read_table, unique_column_name
from frostline.llm.texts import Words, map_texts
from frostline.operators.ordered import running_frame
from frostline.sources.scratch import materialize, temporary_tables

PASSAGE_WORDS = 64

# Byte classes. Unlisted bytes (control characters) form one additional class.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"-()",
    b"|<>/\\=[]{}_",
    b"#$%&*+@^`~",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (idx for idx, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
_WORD_BUCKETS = 64
_NUM_FEATURES = _NUM_BYTE_CLASSES**2 + _NUM_BYTE_CLASSES + _WORD_BUCKETS + 4


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the mean feature vector used to centre the inputs."""

    weights: attention.Weights
    centre: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row from its full ``text`` only, adding ``score`` (0 to 1, higher is better),
        ``predicted`` (1 if the score is at least 0.5) and ``attention`` (per-passage weights).

        A text that is null or has no words counts as one empty passage. Existing columns with these
        names are overwritten. Duplicate rows get the same score, and empty input gives empty
        output. Each task needs memory for at least one full text plus about 20 times its size.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features, bag_sizes = encode_passages(texts)
            outputs = attention.forward(self.weights, features - self.centre, bag_sizes)
            attention_weights = list_array(
                outputs["attention"], sizes_to_offsets(bag_sizes)
            )
            return struct_array(score=outputs["score"], attention=attention_weights)

        prediction = map_texts(
            score_batch, F.col("text"), "score double, attention array<float>"
        )
        temp_col = unique_column_name(docs, "verdict")
        return (
            docs.withColumn(temp_col, prediction)
            .withColumns(
                {name: F.col(temp_col)[name] for name in ("score", "attention")}
            )
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
            .drop(temp_col)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows predicted to be high quality, leaving their columns unchanged."""
        scored = self.score(docs.select("text", F.struct("*").alias("row")))
        return scored.filter("predicted = 1").select("row.*")


@temporary_tables()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    max_bytes: int = 32 << 20,
    training: attention.TrainingConfig = attention.TrainingConfig(),
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``quality`` label of 0 or 1.

    Training runs on the driver, on a deterministic sample of at most ``max_documents`` whole
    documents and ``max_bytes`` of text. Null ids and labels are ignored. For duplicate ids, labels
    are averaged and the first text in byte order is used. With no labelled text, the model scores
    every document 0.5 and so rejects nothing.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    examples = materialize(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .filter(F.octet_length("text") <= max_bytes),
        "examples",
    )
    cumulative_bytes = F.sum("bytes").over(running_frame(Window.orderBy(*sample_order)))
    sample_ids = (
        examples.select("doc_id", F.octet_length("text").alias("bytes"))
        .select("doc_id", (cumulative_bytes <= max_bytes).alias("fits"))
        .filter("fits")
    )
    passages = map_texts(_pack_passage_features, F.col("text"), "binary").alias(
        "passages"
    )
    sample = examples.join(F.broadcast(sample_ids), "doc_id").select(
        "doc_id", "label", passages
    )
    bags = sample.toArrow().sort_by("doc_id")

    data, offsets = unpack_binary_array(
        bags["passages"].cast(pa.binary()).combine_chunks()
    )
    features = data.view(np.float16).reshape(-1, _NUM_FEATURES).astype(np.float32)
    feature_mean = features.sum(axis=0) / max(len(features), 1)
    features -= feature_mean
    bag_sizes = np.diff(offsets) // (2 * _NUM_FEATURES)
    weights = attention.train(features, bag_sizes, bags["label"].to_numpy(), training)
    return QualityModel(weights, feature_mean)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of at most ``PASSAGE_WORDS`` words. Return a feature
    matrix with one row per passage, and the number of passages in each text."""
    words = Words.of(texts)
    bag_sizes = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    doc_idx, passage_idx = expand_groups(bag_sizes)
    first_word = (
        words.offsets[doc_idx]
        + words.counts[doc_idx] * passage_idx // bag_sizes[doc_idx]
    )
    first_byte = np.where(
        passage_idx > 0, np.r_[words.starts, 0][first_word], words.text_offsets[doc_idx]
    )
    n_words = np.diff(first_word, append=len(words.starts))
    n_bytes = np.diff(first_byte, append=len(words.data))

    def histogram(values: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(doc_idx)) * bins, counts) + values
        bin_counts = np.bincount(flat_idx, minlength=len(doc_idx) * bins).reshape(
            -1, bins
        )
        return (
            bin_counts.astype(np.float32)
            / np.maximum(counts, 1, dtype=np.float32)[:, None]
        )

    classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8
    )
    bigram_freqs = histogram(
        np.roll(classes, 1) * np.uint8(_NUM_BYTE_CLASSES) + classes,
        n_bytes,
        _NUM_BYTE_CLASSES**2,
    )
    hashes = _hash_words(words)
    word_freqs = histogram(
        (hashes % np.uint64(_WORD_BUCKETS)).astype(int), n_words, _WORD_BUCKETS
    )
    word_keys = expand_groups(n_words)[0] << 32 | (hashes >> np.uint64(32)).astype(
        np.int64
    )
    adjacent_repeat_rate = histogram(~mark_run_starts(word_keys), n_words, 2)[:, 1]
    repeat_rate = histogram(~mark_run_starts(np.sort(word_keys)), n_words, 2)[:, 1]
    features = np.column_stack(
        [
            2 * np.sqrt(bigram_freqs),
            2
            * np.sqrt(
                bigram_freqs.reshape(-1, _NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES).sum(
                    axis=1
                )
            ),
            word_freqs,
            2 * adjacent_repeat_rate,
            2 * repeat_rate,
            np.log(n_bytes / np.maximum(n_words, 1)) / 2,
            np.log1p(n_words) / 8,
        ]
    )
    return features.astype(np.float32), bag_sizes


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word by its length and its first and last 8 bytes."""
    padded = sliding_uint64_view(np.r_[words.data, np.zeros(8, np.uint8)])
    lengths = (words.ends - words.starts).astype(np.uint64)
    unused_bits = np.uint64(8) * (np.uint64(8) - np.minimum(lengths, np.uint64(8)))
    head = padded[words.starts] << unused_bits
    tail = padded[np.maximum(words.ends - 8, words.starts)] << unused_bits
    return mix64(mix64((head >> unused_bits) * GOLDEN_RATIO_64 + tail) + lengths)


def _pack_passage_features(texts: pa.Array) -> pa.Array:
    features, bag_sizes = encode_passages(texts)
    data = features.astype(np.float16).reshape(-1).view(np.uint8)
    return binary_array(data, 2 * _NUM_FEATURES * sizes_to_offsets(bag_sizes))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(F.col("doc_id"), 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.size("attention").alias("n_passages"),
    )
