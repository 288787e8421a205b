"""Detects and redacts personal data (PII) using weak supervision (Ratner et al., 2016).

Addresses and numbers that pass strict validation are always accepted. For less certain cases,
high-recall patterns generate candidates and noisy labelers vote on them. Expectation-maximisation
estimates each labeler's reliability from the votes across the corpus, without ground-truth labels.
The resulting probabilistic labels train a span classifier, which makes the final decision.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import list_array, struct_array
from frostline.llm.attention import sigmoid
from frostline.llm.corpus import read_table, unique_column_name
from frostline.llm.pii_labelers import (
    FEATURE_BUCKETS,
    LABELERS,
    Candidate,
    Labeler,
    extract_features,
)
from frostline.llm.pii_spans import BASE_KINDS, KINDS, scan
from frostline.llm.texts import map_texts
from frostline.sources.scratch import materialize, temporary_tables

_SPAN_FIELDS = "kind: string, start: long, end: long, base: boolean"
_SPANS_TYPE = f"array<struct<{_SPAN_FIELDS}>>"
_SPAN_VOTES_TYPE = (
    f"array<struct<{_SPAN_FIELDS}, votes: array<byte>, features: array<int>>>"
)
_SPAN_VOTES_ARROW_STRUCT = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "base": pa.bool_()}
    | {"votes": pa.list_(pa.int8()), "features": pa.list_(pa.int32())}
)

# Prior pseudo-counts: each labeler is correct in 16 of 20 votes, and each kind is PII in two of
# four vote patterns.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
_PRIOR_PATTERNS = 4
_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class PiiModel:
    """A fitted PII model: the ``labelers`` and their estimated ``reliability``, the estimated
    ``prior`` probability that each kind is PII, and the span classifier's ``weights``.
    """

    labelers: Sequence[Labeler]
    reliability: dict[str, float]
    prior: dict[str, float]
    weights: np.ndarray

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the full text, sorted by start and then kind.

        Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``base`` flag.
        All base spans are kept, even if they overlap; spans added by the classifier never overlap
        another span. A null text has no spans.
        """
        return self.accepted(_extract_span_votes(text, self.labelers))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's kind. Texts without spans, null texts
        and all other columns are unchanged.
        """
        spans_col = unique_column_name(docs, "_spans")
        return _redact_spans(
            docs.withColumn(spans_col, self.spans(F.col("text"))), spans_col
        )

    def accepted(self, ballots: Column) -> Column:
        """Filter the candidates in ``ballots`` to base spans and those the classifier accepts."""

        @F.arrow_udf(_SPANS_TYPE)
        def filter_spans(span_lists: pa.Array) -> pa.Array:
            *span_fields, _, features = span_lists.flatten().flatten()
            weights = self.weights[features.flatten().to_numpy()]
            scores = np.bincount(
                pc.list_parent_indices(features), weights, len(features)
            )
            is_accepted = np.asarray(span_fields[-1]) | (scores > 0)
            text_indices = pc.list_parent_indices(span_lists).to_numpy()
            last_end = (0, 0)
            starts = span_fields[1].to_numpy()
            ends = span_fields[2].to_numpy()
            for i in np.flatnonzero(is_accepted & ~np.asarray(span_fields[-1])):
                is_accepted[i] = (text_indices[i], starts[i]) >= last_end
                last_end = (text_indices[i], ends[i]) if is_accepted[i] else last_end
            spans = struct_array(
                **dict(zip(_SPAN_VOTES_ARROW_STRUCT.names, span_fields))
            ).filter(is_accepted)
            return list_array(
                spans,
                np.searchsorted(
                    text_indices[is_accepted], np.arange(len(span_lists) + 1)
                ),
            )

        return filter_spans.asNondeterministic()(ballots)


def fit_pii_model(
    docs: DataFrame,
    examples_per_pattern: int = 200,
    labelers: Sequence[Labeler] = LABELERS,
) -> PiiModel:
    """Fit a PII model on all rows, reading only ``text`` and treating null texts as empty.

    Labeler reliability is estimated from the votes on every span in the corpus, so duplicate rows
    count once per occurrence. The classifier is trained on the driver, using about
    ``examples_per_pattern`` distinct spans per kind and vote pattern. A corpus with no spans or no
    rows gives a model that detects only base spans. A task needs memory for at least one full text
    and its spans.
    """
    ballots = docs.select(F.inline(_extract_span_votes(F.col("text"), labelers)))
    return _fit_from_votes(ballots, examples_per_pattern, labelers)


def find_personal_data(
    docs: DataFrame, output_col: str = "spans", with_text: bool = True
) -> DataFrame:
    """Fit a model as in :func:`fit_pii_model` and add the detected spans as ``output_col``.

    The texts are scanned once. The intermediate rows are materialized, and keep their ``text`` only
    if ``with_text`` is true.
    """
    docs_with_votes = docs.withColumn(
        output_col, _extract_span_votes(F.col("text"), LABELERS)
    )
    docs_with_votes = materialize(
        docs_with_votes if with_text else docs_with_votes.drop("text"), "votes", "zstd"
    )
    return docs_with_votes.withColumn(
        output_col,
        _fit_from_votes(docs_with_votes.select(F.inline(output_col))).accepted(
            F.col(output_col)
        ),
    )


def redact_corpus(docs: DataFrame) -> DataFrame:
    """Fit a model on ``docs`` and redact them as in :meth:`PiiModel.redact`, in a single scan."""
    spans_col = unique_column_name(docs, "_spans")
    return _redact_spans(find_personal_data(docs, spans_col), spans_col)


@temporary_tables()
def _fit_from_votes(
    ballots: DataFrame,
    examples_per_pattern: int = 200,
    labelers: Sequence[Labeler] = LABELERS,
) -> PiiModel:
    ballots = materialize(
        ballots.groupBy("kind", "votes", "features").count(), "ballots"
    )
    # Each labeler has three possible outputs, which bounds the number of vote patterns for each of
    # the ten kinds.
    patterns = ballots.groupBy("kind", "votes").agg(
        F.sum("count").alias("spans"), F.count("*").alias("variety")
    )
    patterns = materialize(patterns, "patterns")
    pattern_counts = patterns.orderBy("kind", "votes").toArrow()
    reliability, prior = fit_label_model(
        *_extract_votes_and_kinds(pattern_counts, labelers),
        pattern_counts["spans"].to_numpy(),
    )

    is_sampled = F.pmod(F.xxhash64("features"), "variety") < examples_per_pattern
    sample = ballots.join(F.broadcast(patterns), ["kind", "votes"]).filter(is_sampled)
    examples = sample.orderBy("kind", "votes", "features").toArrow()
    soft_labels = _compute_posterior(
        *_extract_votes_and_kinds(examples, labelers), reliability, prior
    )
    return PiiModel(
        labelers,
        {
            labeler.__name__: accuracy
            for labeler, accuracy in zip(labelers, reliability.tolist())
        },
        dict(zip(KINDS, prior.tolist())),
        _fit_classifier(examples["features"].combine_chunks(), soft_labels),
    )


def fit_label_model(
    votes: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy when it does not abstain, and each kind's prior probability
    of being PII, by expectation-maximisation.

    ``votes`` has one row per vote pattern, with its frequency in ``counts`` and its kind index in
    ``kinds``. As in Dawid and Skene (1979), labeler errors are assumed independent. Accuracy can
    only be inferred from agreement, so patterns with a single vote do not contribute to it. Each
    pattern counts once towards its kind's prior; otherwise the millions of false positives from
    the high-recall search would outweigh every vote.
    """
    votes_per_pattern = np.count_nonzero(votes, axis=1)
    weights = np.where(votes_per_pattern > 1, counts, 0)
    votes_per_labeler = weights @ (votes != 0)
    patterns_per_kind = np.bincount(kinds, votes_per_pattern > 0, len(KINDS))
    params = np.r_[
        np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES), np.full(len(KINDS), 0.5)
    ]
    for _ in range(_MAX_ITERATIONS):
        reliability, prior = np.split(params, [votes.shape[1]])
        posterior = _compute_posterior(votes, kinds, reliability, prior)
        expected_correct = (weights * posterior) @ (votes > 0) + (
            weights * (1 - posterior)
        ) @ (votes < 0)
        expected_positive = np.bincount(kinds, posterior, len(KINDS))
        prev_params = params
        params = np.r_[
            (expected_correct + _PRIOR_RIGHT) / (votes_per_labeler + _PRIOR_VOTES),
            (expected_positive + _PRIOR_PATTERNS / 2)
            / (patterns_per_kind + _PRIOR_PATTERNS),
        ]
        if np.abs(params - prev_params).max() < 1e-6:
            return reliability, prior
    raise RuntimeError(
        f"the label model has not settled after {_MAX_ITERATIONS} iterations"
    )


def _compute_posterior(
    votes: np.ndarray, kinds: np.ndarray, reliability: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Return the posterior probability that each span is PII, or 0 if all labelers abstained."""
    log_odds = (
        votes @ np.log(reliability / (1 - reliability))
        + np.log(prior / (1 - prior))[kinds]
    )
    return sigmoid(log_odds) * votes.any(axis=1)


def _extract_votes_and_kinds(
    table: pa.Table, labelers: Sequence[Labeler]
) -> tuple[np.ndarray, np.ndarray]:
    votes = (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(labelers))
    )
    return votes, pc.index_in(table["kind"], pa.array(KINDS)).to_numpy()


def _fit_classifier(features: pa.Array, soft_labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using Nesterov's accelerated gradient.

    Steps are scaled by an upper bound on the curvature to keep them stable.
    """
    columns = features.flatten().to_numpy()
    rows = pc.list_parent_indices(features).to_numpy()
    l2_penalty = 0.5
    weights = np.zeros(FEATURE_BUCKETS)
    curvature = (
        np.bincount(columns, np.bincount(rows)[rows] / 4, FEATURE_BUCKETS) + l2_penalty
    )
    prev_weights = weights
    for step in range(400):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        errors = (
            sigmoid(np.bincount(rows, lookahead[columns], len(soft_labels)))
            - soft_labels
        )
        gradient = (
            np.bincount(columns, errors[rows], FEATURE_BUCKETS) + l2_penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - gradient / curvature
    return weights


def _extract_span_votes(text: Column, labelers: Sequence[Labeler]) -> Column:
    """Return every candidate span in a text, with its labeler votes and features."""

    def apply_labelers(texts: pa.Array) -> pa.Array:
        span_lists = [[] for _ in range(len(texts))]
        for text_index, content, spans in scan(texts):
            for span in spans:
                candidate = Candidate.of(content, span)
                votes = [int(labeler(candidate)) for labeler in labelers]
                vote_fields = {
                    "votes": votes,
                    "features": extract_features(candidate, votes),
                }
                span_lists[text_index].append(span._asdict() | vote_fields)
        return pa.array(span_lists, pa.list_(_SPAN_VOTES_ARROW_STRUCT))

    return map_texts(apply_labelers, text, _SPAN_VOTES_TYPE)


def _redact_spans(docs: DataFrame, spans_col: str) -> DataFrame:
    """Redact the spans in ``spans_col`` from ``text``. Only texts with spans are sent to Python."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        redacted = (
            text and _replace(text.decode(errors="replace"), spans)
            for text, spans in pairs
        )
        return pa.array(redacted, pa.string())

    text_to_redact = F.when(F.size(spans_col) > 0, F.col("text").cast("binary"))
    return docs.withColumn(
        "text", F.coalesce(redact_batch(text_to_redact, spans_col), "text")
    ).drop(spans_col)


def _replace(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, a hash of its base spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_spans = find_personal_data(
        docs.select("doc_id", "text"), "found", with_text=False
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs_with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col("found")).alias("spans"),
    )
