"""Language identification with a convolutional network over UTF-8 bytes.

Filters of several widths are convolved over a window of bytes, followed by max pooling, a ReLU and
a softmax layer (Kim, "Convolutional Neural Networks for Sentence Classification", 2014). Each text
is split into overlapping windows, whose predictions are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from kithgraph.functions.ids import uniform_hash
from kithgraph.llm.arrays import from_binary, parent_indices, concat_ranges
from kithgraph.llm.corpus import with_struct_fields
from kithgraph.llm.optimizer import Adam
from kithgraph.llm.tasks import ship_package
from kithgraph.operators.skew import lookup_join_ids

UNDETERMINED = "und"

# Windows per forward pass, sized so that the feature maps fit in the CPU cache.
_BATCH_SIZE = 64
# Pads a window before and after the text. This byte never occurs in valid UTF-8.
_PADDING = 0xFF
_TRAINING_WINDOWS_PER_TEXT = 8


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN. Each bank in `filters` has shape (filter width, byte values, filters)."""

    languages: Sequence[str]
    window: int
    filters: Sequence[np.ndarray]
    filter_bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.filter_bias, self.dense, self.dense_bias]

    def forward(
        self, windows: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return feature maps, pooled features and log-probabilities for (length, batch) bytes."""
        feature_maps = []
        for bank in self.filters:
            output_length = len(windows) - len(bank) + 1
            feature_map = bank[0].take(windows[:output_length], axis=0)
            for shift in range(1, len(bank)):
                feature_map += bank[shift].take(
                    windows[shift : shift + output_length], axis=0
                )
            feature_maps.append(feature_map)
        max_activations = np.hstack(
            [feature_map.max(axis=0) for feature_map in feature_maps]
        )
        pooled = np.maximum(max_activations + self.filter_bias, 0)
        return feature_maps, pooled, _log_softmax(pooled @ self.dense + self.dense_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        feature_maps, pooled, log_probs = self.forward(windows)
        rows = np.arange(len(labels))
        logit_grad = np.exp(log_probs)
        logit_grad[rows, labels] -= 1
        logit_grad /= len(labels)
        pooled_grad = (logit_grad @ self.dense.T) * (pooled > 0)
        bank_grads = []
        upstream_grads = np.hsplit(pooled_grad, len(self.filters))
        for bank, feature_map, upstream_grad in zip(
            self.filters, feature_maps, upstream_grads, strict=True
        ):
            bank_grad = np.zeros_like(bank)
            max_positions = feature_map.argmax(axis=0)
            for shift in range(len(bank)):
                input_bytes = windows[max_positions + shift, rows[:, None]]
                np.add.at(
                    bank_grad[shift],
                    (input_bytes, np.arange(bank.shape[2])),
                    upstream_grad,
                )
            bank_grads.append(bank_grad)
        return [
            *bank_grads,
            pooled_grad.sum(axis=0),
            pooled.T @ logit_grad,
            logit_grad.sum(axis=0),
        ]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and probability of the most likely language for each text."""
        content, offsets = from_binary(texts, np.uint8)
        stride = self.window - max(map(len, self.filters))
        window_counts = -(-np.diff(offsets) // stride)
        text_indices = parent_indices(window_counts)
        starts = offsets[text_indices] + stride * concat_ranges(0, window_counts)
        scores = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(starts), _BATCH_SIZE):
            batch_indices = text_indices[i : i + _BATCH_SIZE]
            batch_starts = starts[i : i + _BATCH_SIZE]
            windows = _extract_windows(
                content,
                batch_starts - 1,
                offsets[batch_indices],
                offsets[batch_indices + 1],
                self.window,
            )
            weights = np.minimum(offsets[batch_indices + 1] - batch_starts, stride)
            np.add.at(
                scores, batch_indices, self.forward(windows)[2] * weights[:, None]
            )
        log_probs = _log_softmax(scores / np.maximum(np.diff(offsets), 1)[:, None])
        return log_probs.argmax(axis=1), np.exp(log_probs.max(axis=1))


def train_language_network(
    docs: DataFrame,
    *,
    sample_windows: int = 60_000,
    window: int = 128,
    widths: Sequence[int] = (2, 3, 5),
    filters_per_width: int = 16,
    steps: int = 1_000,
    seed: int = 0,
) -> ByteNetwork | None:
    """Train a `lang` classifier on at most `sample_windows` `text` windows, stratified by language.

    Rows with a null language or no letters are ignored, and duplicate windows count once. The
    result is deterministic regardless of partitioning. Returns None if there is no training data.
    """
    sample = _sample_windows(docs, sample_windows, window)
    if not sample.num_rows:
        return None
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    content, offsets = from_binary(sample["bytes"], np.uint8)
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    num_features = len(widths) * filters_per_width
    network = ByteNetwork(
        languages=list(languages),
        window=window,
        filters=[init_weights(width, 256, filters_per_width) for width in widths],
        filter_bias=init_weights(num_features),
        dense=init_weights(num_features, len(languages)),
        dense_bias=init_weights(len(languages)),
    )
    optimizer = Adam(network.parameters, rate=0.03, steps=steps)
    for step in range(steps):
        # Truncate the windows in every other batch so the model also learns one- or two-word texts.
        length = window if step % 2 else int(rng.integers(2 * max(widths), window // 2))
        batch_indices = rng.integers(len(labels), size=_BATCH_SIZE * window // length)
        starts = offsets[batch_indices]
        ends = np.minimum(
            offsets[batch_indices + 1], starts + length - rng.integers(2 * max(widths))
        )
        windows = _extract_windows(content, starts - 1, starts, ends, length)
        optimizer.step(network.gradients(windows, labels[batch_indices]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Add `lang_pred` and its probability `score`, predicted from the full `text` alone.

    A text that is null or has no letters gets `und` and 0, as do all texts if `network` is None.
    Ties go to the language that sorts first. Rows are scored independently, in small batches of
    windows.
    """
    undetermined = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if network is None:
        return with_struct_fields(docs, undetermined)
    ship_package(docs.sparkSession)

    @arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        lang_indices, probs = network.predict(texts)
        languages = pa.array(network.languages, pa.string()).take(lang_indices)
        return pa.StructArray.from_arrays(
            [languages, pa.array(probs)], ["lang_pred", "score"]
        )

    return with_struct_fields(
        docs, when(_has_letter(), predict("text")).otherwise(undetermined)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_windows(docs: DataFrame, max_windows: int, window: int) -> pa.Table:
    """Sample up to `max_windows` rows of `lang` and `bytes` at hash-based offsets in the texts."""
    labelled = docs.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    lang_counts = labelled.groupBy("lang").agg(count("*").alias("texts"))
    texts_per_language = (
        max_windows / _TRAINING_WINDOWS_PER_TEXT / max(lang_counts.count(), 1)
    )
    content = col("text").cast("binary")
    num_starts = greatest(octet_length("text") - window // 2, lit(1))
    windows = [
        substring(
            content,
            (pmod(xxhash64("draw", lit(n)), num_starts) + 1).cast("int"),
            window,
        )
        for n in range(_TRAINING_WINDOWS_PER_TEXT)
    ]
    return (
        lookup_join_ids(labelled, lang_counts, ["lang"], "inner")
        .withColumn("draw", uniform_hash("text"))
        .where((col("draw") * col("texts") < texts_per_language) & _has_letter())
        .select("lang", explode(array(*windows)).alias("bytes"))
        .distinct()
        .orderBy(xxhash64("bytes"), "lang")
        .limit(max_windows)
        .toArrow()
    )


def _extract_windows(
    content: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return (length, batch) windows from `starts`, padded outside `text_starts:text_ends`."""
    positions = starts + np.arange(length)[:, None]
    in_bounds = (positions >= text_starts) & (positions < text_ends)
    return np.where(in_bounds, content.take(positions, mode="clip"), _PADDING).astype(
        np.intp
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
