"""Toxicity scoring with weak supervision.

1. Mine words and stems that indicate toxicity from labelled documents and build lexicons from them.
2. Apply the mined and standard voters to every training document and count vote patterns in Spark.
3. Fit a label model to the counts to estimate the voters' accuracies and correlations.
4. Train a logistic regression on the signals, using the label model's posteriors as soft labels.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    xxhash64,
)

from kithgraph.functions.ids import uniform_hash
from kithgraph.llm import arrays
from kithgraph.llm.label_model import LabelModel
from kithgraph.llm.optimizer import Adam
from kithgraph.llm.tasks import map_batches, ship_package, slices_by_bytes
from kithgraph.llm.voters import (
    HIGH_DENSITY_FLAG,
    STANDARD_VOTERS,
    VoterEnsemble,
    Voter,
    extract_signals,
)
from kithgraph.operators.skew import lookup_join_ids
from kithgraph.storage.scratch import materialize, save_scratch_table, temporary_tables

# Limits the size of the vote pattern table that the label model is fitted to.
MAX_VOTERS = 20

_MINED_LEXICONS = 4
_MIN_PRECISION = 0.75
_TRAINING_STEPS = 400
# L1 and L2 regularization strengths, relative to the loss summed over documents.
_SPARSITY, _SHRINKAGE = 0.1, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression on voter ensemble features, and the label model used to train it."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        extracted = self.panel.examine(texts)
        weight_sums = np.bincount(
            extracted.texts, self.weights[extracted.features], len(texts)
        )
        return _sigmoid(self.bias + weight_sums)


@temporary_tables()
def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    voters: Sequence[Voter] = STANDARD_VOTERS,
    sample_documents: int = 40_000,
    most_signs: int = 2_000,
) -> ToxicityModel:
    """Train a model on `docs`, given `labels` with a `toxic` value (0 or 1) for some `doc_id`s.

    At most `most_signs` signals are mined from at most `sample_documents` labelled documents. The
    classifier is fitted on at most `sample_documents` documents, labelled or not, and the label
    model on all of `docs`. Null labels and ids are ignored, and conflicting labels resolve to
    toxic. With no labels, only the standard voters supervise; with no documents, all scores are low.
    """
    if not 0 < len(voters) <= MAX_VOTERS - _MINED_LEXICONS - 1:
        raise ValueError(f"give from 1 to {MAX_VOTERS - _MINED_LEXICONS - 1} voters")
    docs = docs.selectExpr("bigint(doc_id)", "ifnull(string(text), '') AS text")
    valid_labels = materialize(
        labels.selectExpr("bigint(doc_id)", "int(toxic)")
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs, "doc_id", "left_semi")
    )
    label_sample = save_scratch_table(
        valid_labels.orderBy(xxhash64("doc_id")).limit(sample_documents),
        share=avg("toxic"),
    )
    labelled_docs = docs.join(broadcast(label_sample.frame), "doc_id")
    signals = _mine_signals(labelled_docs, label_sample.figures["share"], most_signs)
    ensemble = VoterEnsemble(
        [*voters, *_mine_lexicon_voters(labelled_docs, signals, sample_documents)],
        signals,
    )

    featurized = save_scratch_table(
        _extract_features(docs, ensemble).join(valid_labels, "doc_id", "left")
    )
    vote_patterns = featurized.frame.groupBy("votes", "toxic").count().toArrow()
    vote_patterns = vote_patterns.sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    label_model = LabelModel.fit(
        _vote_matrix(vote_patterns, ensemble),
        vote_patterns["count"].to_numpy(),
        _known_labels(vote_patterns),
        np.array([voter.argues_for for voter in ensemble.voters]),
    )
    presampled = featurized.frame.where(
        uniform_hash("digest") * featurized.rows < 2 * sample_documents
    )
    sample = _sample_distinct_texts(presampled, sample_documents)
    known_labels = _known_labels(sample)
    posterior = np.where(
        np.isnan(known_labels),
        label_model.posterior(_vote_matrix(sample, ensemble)),
        known_labels,
    )
    weights, bias = _fit_logistic(sample["features"], posterior, ensemble.feature_count)
    return ToxicityModel(ensemble, label_model, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column from 0 to 1 that depends only on the row's full `text`.

    A null or empty text scores the same as a text with no features. Rows are scored independently.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    return docs.where(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(model.scores(texts[chunk]) for chunk in slices_by_bytes(texts))]
            )
        )

    return score(col("text").cast("string"))


def _mine_signals(
    labelled_docs: DataFrame, toxic_rate: float | None, max_signals: int
) -> list[int]:
    """Return signals that are significantly more often toxic than `toxic_rate`, strongest first."""
    if toxic_rate in (None, 0, 1):
        return []

    def count_signals(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_indices, signals = extract_signals(batch["text"])
        codes, unique_signals = pd.factorize(signals)
        toxic_counts = np.bincount(
            codes[batch["toxic"].to_numpy()[text_indices] == 1],
            minlength=len(unique_signals),
        )
        yield pa.record_batch(
            {"sign": unique_signals, "texts": np.bincount(codes), "toxic": toxic_counts}
        )

    counts = materialize(
        map_batches(
            labelled_docs, count_signals, "sign long, texts long, toxic long", "text"
        )
        .groupBy("sign")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
    ).withColumn("kind", col("sign").bitwiseAND(HIGH_DENSITY_FLAG))
    # Correct for multiple comparisons: the likelihood ratio must exceed the number of signals
    # with the same kind and document frequency.
    comparison_counts = counts.groupBy("kind", "texts").count()
    text_count = col("texts")
    toxic_count = col("toxic")
    log_likelihood_ratio = sum(
        count * log(greatest(count, lit(1)) / (text_count * expected_rate))
        for count, expected_rate in [
            (toxic_count, toxic_rate),
            (text_count - toxic_count, 1 - toxic_rate),
        ]
    )
    high_precision = counts.where(
        toxic_count >= max(_MIN_PRECISION, toxic_rate) * text_count
    )
    significant = lookup_join_ids(
        high_precision, comparison_counts, ["kind", "texts"], "inner"
    ).where(log_likelihood_ratio > log("count"))
    return [
        row.sign
        for row in significant.orderBy(-log_likelihood_ratio, "sign").take(max_signals)
    ]


def _mine_lexicon_voters(
    labelled_docs: DataFrame, signals: list[int], max_documents: int
) -> list[Voter]:
    """Build lexicon voters, each a greedy set cover of the toxic documents from unused signals."""
    if not signals:
        return []
    sample = _sample_distinct_texts(
        _extract_features(labelled_docs, VoterEnsemble([], signals)), max_documents
    )
    features, offsets = arrays.from_list_array(sample["features"])
    text_indices = arrays.parent_indices(np.diff(offsets))
    unused = np.ones(len(signals), bool)
    voters = []
    for lexicon_number in range(1, _MINED_LEXICONS + 1):
        text_weights, selected = np.where(_known_labels(sample) == 1, 1.0, -1.0), []
        while (
            gains := np.bincount(features, text_weights[text_indices], len(signals))
            * unused
        ).max() > 1:
            selected.append(best := int(gains.argmax()))
            unused[best] = False
            text_weights[text_indices[features == best]] = 0
        voters.append(
            Voter(
                f"mined lexicon {lexicon_number}",
                tuple(signals[index] for index in selected),
            )
        )
    pooled_signals = tuple(signal for voter in voters for signal in voter.signs)
    return [
        voter
        for voter in [*voters, Voter("piled-up mined terms", pooled_signals, 2)]
        if voter.signs
    ]


def _extract_features(docs: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
    """Replace `text` with its `digest`, a `votes` bitmask and a `features` array of indices."""

    def featurize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        extracted = ensemble.examine(batch["text"])
        offsets = np.searchsorted(extracted.texts, np.arange(len(batch) + 1))
        votes = pa.array(
            extracted.votes @ (1 << np.arange(len(ensemble.voters))), pa.int64()
        )
        with_votes = batch.drop_columns("text").append_column("votes", votes)
        yield with_votes.append_column(
            "features", arrays.to_list_array(extracted.features, offsets)
        )

    docs = docs.withColumn("digest", xxhash64("text"))
    passthrough_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in docs.drop("text").dtypes
    )
    return map_batches(
        docs,
        featurize_batch,
        f"{passthrough_schema}, votes long, features array<long>",
        "text",
    )


def _sample_distinct_texts(featurized: DataFrame, max_texts: int) -> pa.Table:
    """Deduplicate the featurized texts and sample at most `max_texts` of them by hash."""
    distinct = featurized.groupBy("digest", "votes", "features").agg(
        F.max("toxic").alias("toxic")
    )
    return distinct.orderBy("digest").limit(max_texts).toArrow()


def _vote_matrix(table: pa.Table, ensemble: VoterEnsemble) -> np.ndarray:
    return (
        table["votes"].to_numpy()[:, None] >> np.arange(len(ensemble.voters)) & 1 == 1
    )


def _known_labels(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).fill_null(np.nan).to_numpy()


def _fit_logistic(
    feature_lists: pa.ChunkedArray, targets: np.ndarray, feature_count: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by minimising the cross-entropy with soft targets.

    Weights are constrained to be non-negative, so no feature can lower a score. One non-toxic
    example with no features is appended, so the bias is low even if the sample is empty.
    """
    features, offsets = arrays.from_list_array(feature_lists)
    text_indices = arrays.parent_indices(np.diff(offsets))
    targets = np.r_[targets, 0]
    weights = np.zeros(feature_count)
    bias = np.zeros(1)
    optimizer = Adam([weights, bias], rate=0.3, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = (
            _sigmoid(bias + np.bincount(text_indices, weights[features], len(targets)))
            - targets
        )
        gradients = (
            np.bincount(features, errors[text_indices], feature_count)
            + _SPARSITY
            + _SHRINKAGE * weights
        )
        optimizer.step([gradients, errors.sum(keepdims=True)])
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
