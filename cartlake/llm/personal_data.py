"""Detect personal data (PII) using weak supervision (Ratner, De Sa, Wu, Selsam and Ré, 2016).

Email addresses, IP addresses, card numbers and international phone numbers are identified by format alone. For names,
street addresses, birth dates and similar entities, three labelers vote on each candidate, with no manual labeling:

1. Spark counts the vote patterns across the whole corpus.
2. Expectation-maximization (Dawid and Skene, 1979) estimates each labeler's accuracy from how often they agree.
3. The resulting soft labels train a classifier that also uses the span's shape and surrounding words as features.
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, pmod, struct, xxhash64

from cartlake.llm import logistic
from cartlake.llm.personal_labelers import (
    ENTITY_TYPES,
    PREFILTER_PATTERN,
    Candidate,
    find_base_spans,
    find_candidates,
)
from cartlake.llm.spans import SPANS_TYPE, coverage_mask, iter_matching_texts
from cartlake.llm.storage import materialize
from cartlake.llm.tasks import annotate, stateless_task, map_chunks, text_or_empty

LABELERS = ("pattern", "gazetteer", "context")
# Priors for labeler accuracy and the fraction of spans that are PII, and their weight as a pseudocount of spans.
PRIOR_ACCURACY = 0.9
PRIOR_POSITIVE_RATE = 0.3
PRIOR_PSEUDOCOUNT = 20
EM_ITERATIONS = 200
MAX_FEATURES = 256

type Votes = tuple[int, ...]

_VOTE_COMBINATIONS = list(product((-1, 0, 1), repeat=len(LABELERS)))


@dataclass(frozen=True)
class Reliabilities:
    """Label model: each labeler's accuracy when it votes, and the PII rate (``share``) among spans with a vote."""

    share: float
    accuracies: np.ndarray

    @classmethod
    def estimate(cls, counts: dict[Votes, int]) -> "Reliabilities":
        """Compute the MAP estimate from vote pattern counts using EM. Accuracies are floored at 0.5."""
        votes = np.array(_VOTE_COMBINATIONS)
        n_spans = np.array(
            [counts.get(pattern, 0) for pattern in _VOTE_COMBINATIONS]
        ) * votes.any(axis=1)
        estimate = cls(PRIOR_POSITIVE_RATE, np.full(len(LABELERS), PRIOR_ACCURACY))
        for _ in range(EM_ITERATIONS):
            positives = n_spans * estimate.chances(_VOTE_COMBINATIONS)
            correct = (
                positives @ (votes > 0)
                + (n_spans - positives) @ (votes < 0)
                + PRIOR_PSEUDOCOUNT * PRIOR_ACCURACY
            )
            positive_rate = (
                positives.sum() + PRIOR_PSEUDOCOUNT * PRIOR_POSITIVE_RATE
            ) / (n_spans.sum() + PRIOR_PSEUDOCOUNT)
            estimate = cls(
                positive_rate,
                np.maximum(correct / (n_spans @ (votes != 0) + PRIOR_PSEUDOCOUNT), 0.5),
            )
        return estimate

    def chances(self, patterns: list[Votes]) -> np.ndarray:
        """Return the probability that a span is PII for each vote pattern."""
        log_likelihood_ratio = np.array(patterns) @ np.log(
            self.accuracies / (1 - self.accuracies)
        )
        return logistic.sigmoid(
            log_likelihood_ratio + np.log(self.share / (1 - self.share))
        )


@dataclass(frozen=True)
class SpanClassifier:
    """The final logistic regression classifier for one entity type."""

    reliabilities: Reliabilities
    coefficients: dict[str, float]

    @classmethod
    def train(
        cls, reliabilities: Reliabilities, examples: list[tuple[Votes, list[str]]]
    ) -> "SpanClassifier":
        """Fit the classifier to the soft labels. Spans with no positive vote are treated as negatives.

        Every vote pattern is added as an example so that patterns absent from the corpus fall back to the label model.
        """
        examples = [*examples, *((votes, []) for votes in _VOTE_COMBINATIONS)]
        feature_lists = [_build_feature_names(*example) for example in examples]
        frequency = Counter(
            feature for features in feature_lists for feature in features
        )
        names = sorted(
            frequency,
            key=lambda name: (not name.startswith("vote"), -frequency[name], name),
        )
        columns = {
            name: column
            for column, name in enumerate(names[:MAX_FEATURES])
            if frequency[name] > 1
        }
        feature_matrix = np.zeros((len(examples), len(columns)))
        for row, features in enumerate(feature_lists):
            feature_matrix[
                row, [columns[feature] for feature in features if feature in columns]
            ] = 1
        targets = reliabilities.chances([votes for votes, _ in examples]) * [
            1 in votes for votes, _ in examples
        ]
        coefficients = logistic.fit(
            feature_matrix,
            targets,
            np.ones(len(examples)),
            np.zeros(len(columns)),
            pull=0.2,
        )
        return cls(reliabilities, dict(zip(columns, coefficients.tolist())))

    def chance(self, candidate: Candidate) -> float:
        features = _build_feature_names(candidate.votes, candidate.features)
        return float(
            logistic.sigmoid(
                sum(self.coefficients.get(feature, 0) for feature in features)
            )
        )


def train_span_classifiers(
    docs: DataFrame, max_examples: int = 20_000
) -> dict[str, SpanClassifier]:
    """Train one classifier per entity type.

    The label model uses all candidates from all documents. Each classifier is fitted on at most ``max_examples``
    distinct candidates, sampled by hashing them into that many buckets and taking the minimum hash in each.
    """
    schema = "kind string, votes array<int>, features array<string>, spans long"
    candidate_counts = materialize(
        map_chunks(
            docs.select(text_or_empty()), stateless_task(_count_candidates), schema
        )
    )
    pattern_counts = (
        candidate_counts.groupBy("kind", "votes")
        .agg(F.sum("spans").alias("spans"))
        .collect()
    )
    sample_hash = xxhash64("votes", "features")
    examples = sorted(
        candidate_counts.groupBy("kind", pmod(sample_hash, lit(max_examples)))
        .agg(min_by(struct("votes", "features"), sample_hash).alias("example"))
        .select("kind", "example.*")
        .collect()
    )
    return {
        entity.name: SpanClassifier.train(
            Reliabilities.estimate(
                {
                    tuple(row.votes): row.spans
                    for row in pattern_counts
                    if row.kind == entity.name
                }
            ),
            [
                (tuple(row.votes), row.features)
                for row in examples
                if row.kind == entity.name
            ],
        )
        for entity in ENTITY_TYPES
    }


def find_personal_data(
    docs: DataFrame,
    classifiers: dict[str, SpanClassifier] | None = None,
    min_chance: float = 0.5,
) -> DataFrame:
    """Add a ``personal_data`` column of ``kind, start, end, score`` spans, ordered by entity type and then start.

    Spans identified by format alone come first with a score of 1; the rest are scored by predicted probability.
    If ``classifiers`` is omitted, they are trained on ``docs``.

    Null or empty texts have no spans. Each row is scanned independently and in full, regardless of its id. Other
    columns pass through, except an existing ``personal_data`` column. Empty input produces empty output.
    """
    task = stateless_task(
        partial(_scan, classifiers or train_span_classifiers(docs), min_chance)
    )
    return annotate(docs, task, f"personal_data {SPANS_TYPE}")


def _count_candidates(chunk: pa.RecordBatch) -> list:
    counts = Counter(
        (candidate.span.kind, candidate.votes, tuple(candidate.features))
        for _, text in iter_matching_texts(chunk, PREFILTER_PATTERN)
        for candidate in find_candidates(
            text, coverage_mask(text, find_base_spans(text))
        )
    )
    return [*([key[i] for key in counts] for i in range(3)), list(counts.values())]


def _build_feature_names(votes: Votes, features: list[str]) -> list[str]:
    return [
        *(f"vote {labeler}={vote}" for labeler, vote in zip(LABELERS, votes)),
        *features,
    ]


def _scan(
    classifiers: dict[str, SpanClassifier], min_chance: float, chunk: pa.RecordBatch
) -> list:
    spans_by_row = [[] for _ in range(len(chunk))]
    for row, text in iter_matching_texts(chunk, PREFILTER_PATTERN):
        spans_by_row[row] = find_base_spans(text)
        for candidate in find_candidates(text, coverage_mask(text, spans_by_row[row])):
            probability = classifiers[candidate.span.kind].chance(candidate)
            if probability >= min_chance:
                spans_by_row[row].append(candidate.span._replace(score=probability))
    return [spans_by_row]
