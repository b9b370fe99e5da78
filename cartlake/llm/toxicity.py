"""Detect toxic passages as maximal scoring segments of per-word log-odds.

1. Spark counts each word's document frequency in the toxic and clean classes. A word's weight is its log-odds under
   a mixture of two Dirichlet priors: it either inherits its stem's toxic probability or has its own. A stem in turn
   is either equally frequent in both classes or has its own probability. This smooths out sampling noise in rare
   words, while rare variants of the same insult pool their evidence and generalize to unseen variants.
2. A linear scan finds all maximal scoring segments of a text, regardless of text or passage length.
3. In clean text of ``n`` words, about ``K * n * exp(-lambda * s)`` segments reach a score of ``s`` (Karlin and
   Altschul, 1990). Both parameters are fitted on the clean examples and determine each segment's significance.
   Logistic calibration maps a document's total significance to the probability that it is toxic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_valid_utf8,
    max_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartlake.llm import logistic
from cartlake.llm.arrays import HashTable, offsets_to_run_ids
from cartlake.llm.segments import maximal_segments
from cartlake.llm.storage import materialize
from cartlake.llm.tasks import annotate, stateless_task, map_chunks, text_or_empty
from cartlake.llm.words import PUNCTUATION_TRANSLATION, Words
from cartlake.operators.skew import HotKeys

# Prior fraction of terms that discriminate between the classes.
INFORMATIVE_TERM_PRIOR = 0.002
# Stems are fixed-length prefixes, which keeps stemming language-independent.
STEM_LENGTH = 5
# Per-word penalty, so that a passage ends where toxic word density drops to about one in two hundred.
COST_PER_WORD = 0.02
# Segments above this score form the tail used to fit the extreme-value distribution.
TAIL_SCORE = 1.0
# Fixed-point scale. Scores are summed as integers so that they do not depend on neighbouring rows.
SCORE_SCALE = 10_000
# Prior intercept and slope of the logistic curve that maps evidence to probability.
CALIBRATION_PRIOR = np.array([-3.0, 2.0])

_TERM_COUNT_SCHEMA = "term long, stem long, clean long, toxic long"
_PASSAGES_TYPE = (
    "array<struct<start: long, end: long, log_odds: double, p_value: double>>"
)
# The Unicode blocks of Latin-1, general and CJK punctuation.
_TYPOGRAPHIC_MARKS = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Weight matrix columns: all examples, then leave-one-out for a clean and for a toxic example containing the word.
_ALL_EXAMPLES, _WITHOUT_OWN = 0, 1


@dataclass(frozen=True)
class Lexicon:
    """``rows`` maps informative terms to rows of ``weights``. Other words fall back to their stem, then to row 0."""

    rows: HashTable
    weights: np.ndarray

    def segments(
        self, words: Words, column: int | np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        word_rows = self.rows.get(words.hashes)
        stem_rows = self.rows.get(words.stem_hashes(STEM_LENGTH))
        return maximal_segments(
            self.weights[np.where(word_rows > 0, word_rows, stem_rows), column],
            words.offsets,
        )


@dataclass(frozen=True)
class ExtremeValues:
    """Extreme-value distribution of segment scores in clean text: ``rate`` is K and ``decay`` is lambda."""

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, num_segments: int, total_excess: float, num_words: int
    ) -> "ExtremeValues":
        """Fit from the tail's size and total excess. A pseudocount shrinks the decay towards 1, as for log-odds."""
        pseudocount = 3
        decay = round((num_segments + pseudocount) / (total_excess + pseudocount), 6)
        return cls(
            min(
                1.0,
                (num_segments + pseudocount)
                * math.exp(decay * TAIL_SCORE)
                / (num_words + 1),
            ),
            decay,
        )

    def p_values(self, scores: np.ndarray, num_words: int) -> np.ndarray:
        """Return the probability that a clean text of this length has a segment scoring at least as high."""
        return -np.expm1(-self.rate * num_words * np.exp(-self.decay * scores))

    def evidence(self, scores: list[float], num_words: int) -> float:
        """Sum the best normalized segment score and all other positive ones, compressing extremes with asinh."""
        expected = math.log1p(self.rate * num_words)
        *others, best = sorted(self.decay * score - expected for score in [0, *scores])
        return math.asinh(best + sum(excess for excess in others if excess > 0))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    extremes: ExtremeValues
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 1 << 18,
) -> ToxicityModel:
    """Train a model on the documents for which ``labels`` has ``doc_id, toxic`` (0 or 1).

    At most ``max_examples`` labels are used, sampled by a hash of the id, and the lexicon keeps at most the
    ``max_terms`` most informative words and stems. These limits bound all broadcast and collected data. Duplicates
    and near-duplicates count as one example, since they add no information about a word.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. Without
    examples of both classes the model predicts nothing as toxic.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", _valid_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        annotate(
            labelled_docs, stateless_task(_hash_near_duplicate_groups), "family long"
        )
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .select("text", "toxic")
    )
    return _calibrate(examples, _learn_lexicon(examples, max_terms))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, max_p_value: float = 0.05
) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic), ``predicted`` and significant ``toxic_passages``.

    The score depends only on the text. A null or empty text has no passages and a low score. Every row is scored
    independently and without truncation, regardless of its id. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    task = stateless_task(
        partial(
            _score_chunk, docs.sparkSession.sparkContext.broadcast(model), max_p_value
        )
    )
    scored = annotate(
        docs, task, f"score double, toxic_passages {_PASSAGES_TYPE}", [_valid_text()]
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty()).alias("text")


def _words(chunk: pa.RecordBatch) -> Words:
    """Split Unicode-lowercased text into words. Each typographic mark becomes one space to keep code point offsets."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunk["text"]), _TYPOGRAPHIC_MARKS, " "
    )
    return Words(
        normalized.cast(pa.large_binary()).to_pylist(), PUNCTUATION_TRANSLATION
    )


def _hash_near_duplicate_groups(chunk: pa.RecordBatch) -> list:
    """Combine each text's word-trigram MinHash and length bucket into a key that near-duplicates likely share."""
    words = _words(chunk)
    starts, stops, offsets = words.windows(3)
    minhash = np.minimum.reduceat(
        np.append(words.phrase_hashes(starts, stops), ~np.uint64(0)), offsets[:-1]
    )
    return [
        np.where(
            words.counts > 0,
            minhash.view(np.int64) ^ (4 * np.log1p(words.counts)).astype(np.int64),
            0,
        )
    ]


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    counts = materialize(
        map_chunks(
            examples,
            stateless_task(_count_terms),
            _TERM_COUNT_SCHEMA,
            chunk_bytes=2 << 20,
        )
        .groupBy("term", "stem")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    # Prune terms whose difference from their fallback weights would hardly exceed the per-word penalty.
    max_delta = array_max(
        zip_with(
            "weights", "inherited", lambda weight, inherited: F.abs(weight - inherited)
        )
    )
    term_weights = _compute_term_weights(counts).select(
        "term", "weights", max_delta.alias("weightiest")
    )
    informative = term_weights.filter(col("weightiest") > 2 * COST_PER_WORD).orderBy(
        desc("weightiest"), "term"
    )
    top_terms = informative.limit(max_terms).toArrow()
    weights = np.append(
        np.zeros(3), pc.list_flatten(top_terms["weights"]).to_numpy()
    ).reshape(-1, 3)
    rows = HashTable.of(
        top_terms["term"].to_numpy().view(np.uint64),
        np.arange(1, len(weights), dtype=np.int32),
        room=4,
    )
    return Lexicon(
        rows, np.round((weights - COST_PER_WORD) * SCORE_SCALE).astype(np.int32)
    )


def _count_terms(chunk: pa.RecordBatch) -> list:
    """Count the clean and toxic document frequency of each word and stem. A stem is listed as its own stem."""
    words = _words(chunk)
    stems = words.stem_hashes(STEM_LENGTH)
    terms, term_ids = np.unique(np.append(words.hashes, stems), return_inverse=True)
    term_stems = np.empty_like(terms)
    term_stems[term_ids] = np.tile(stems, 2)
    term_doc_keys = np.sort(
        term_ids * len(chunk) + np.tile(offsets_to_run_ids(words.offsets), 2)
    )
    term_ids, rows = np.divmod(
        term_doc_keys[np.diff(term_doc_keys, prepend=-1) > 0], len(chunk)
    )
    counts = np.bincount(
        2 * term_ids + chunk["toxic"].to_numpy()[rows], minlength=2 * len(terms)
    )
    return [terms.view(np.int64), term_stems.view(np.int64), counts[::2], counts[1::2]]


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    """Return ``term, weights, inherited``, where ``inherited`` is the fallback if the lexicon omits the term.

    A stem's counts exclude texts containing its most frequent word, so that a single insult does not raise the
    weight of harmless words with the same prefix.
    """
    clean = col("clean")
    toxic = col("toxic")
    is_stem = col("term") == col("stem")
    total_clean, total_toxic, word_count = (
        counts.filter(~is_stem).agg(F.sum(clean), F.sum(toxic), F.count("*")).first()
    )
    if not total_clean or not total_toxic:
        counts = counts.limit(0)
        total_clean = 1
        total_toxic = 1
    base_rate = total_toxic / (total_clean + total_toxic)
    base_priors = array_repeat(lit(base_rate), 3)

    def exclude_top_word(count: Column) -> Column:
        return F.max(when(is_stem, count)) - max_by(
            count, struct(~is_stem, clean + toxic, "term")
        )

    def to_log_odds(column: str) -> Column:
        return transform(
            column, lambda p: log(p / (1 - p)) - math.log(base_rate / (1 - base_rate))
        )

    stems = counts.groupBy("stem").agg(
        exclude_top_word(clean).alias("clean"), exclude_top_word(toxic).alias("toxic")
    )
    stems = materialize(
        stems.filter(clean + toxic > 1).select(
            "stem", _toxic_probabilities(base_priors).alias("priors")
        )
    )
    words = counts.filter(~is_stem & (clean + toxic > 1))
    words = HotKeys.find(words, ["stem"], at_most=word_count).join(
        words, stems, ["stem"], "left"
    )
    words = words.withColumn("priors", coalesce("priors", base_priors))
    terms = words.select(
        "term", _toxic_probabilities(col("priors")).alias("shares"), "priors"
    )
    terms = terms.union(stems.select("stem", "priors", base_priors))
    return terms.select(
        "term",
        to_log_odds("shares").alias("weights"),
        to_log_odds("priors").alias("inherited"),
    )


def _toxic_probabilities(priors: Column) -> Column:
    """Return `_toxic_probability` for all examples, leaving out one clean example, and leaving out one toxic one."""
    clean, toxic = col("clean"), col("toxic")
    counts = [
        (clean, toxic),
        (greatest(clean - 1, lit(0)), toxic),
        (clean, greatest(toxic - 1, lit(0))),
    ]
    return array(
        *(_toxic_probability(*pair, priors[index]) for index, pair in enumerate(counts))
    )


def _toxic_probability(clean: Column, toxic: Column, prior: Column) -> Column:
    """Return the posterior probability that a new document containing this term is toxic.

    An informative term has a Dirichlet prior with mean ``prior`` and a pseudocount of one document. The odds of
    being informative follow from the log-likelihood ratio of its counts, minus a BIC penalty for the fitted rate.
    """
    term_rate = (toxic + prior) / (clean + toxic + 1)
    log_likelihood_ratio = toxic * log(term_rate / prior) + clean * log(
        (1 - term_rate) / (1 - prior)
    )
    log_odds = (
        log_likelihood_ratio
        - log1p(clean + toxic) / 2
        + math.log(INFORMATIVE_TERM_PRIOR)
    )
    return prior + (term_rate - prior) / (1 + exp(-log_odds))


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> ToxicityModel:
    """Fit the extreme-value distribution and the logistic calibration on leave-one-out scores."""
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)

    def score_held_out(chunk: pa.RecordBatch) -> list:
        words = _words(chunk)
        scores = [np.zeros(0)] * len(chunk)
        columns = _WITHOUT_OWN + np.repeat(chunk["toxic"].to_numpy(), words.counts)
        for row, segments in broadcast_lexicon.value.segments(words, columns):
            scores[row] = segments[:, 2] / SCORE_SCALE
        return [scores, words.counts, chunk["toxic"]]

    scored = materialize(
        map_chunks(
            examples,
            stateless_task(score_held_out),
            "scores array<double>, words long, toxic int",
        )
    )
    tail = F.filter("scores", lambda score: score > TAIL_SCORE)
    excess = aggregate(tail, lit(0.0), lambda acc, score: acc + score - TAIL_SCORE)
    totals = (
        scored.filter(col("toxic") == 0)
        .agg(F.sum(size(tail)), F.sum(excess), F.sum("words"))
        .first()
    )
    extremes = ExtremeValues.fit(*(total or 0 for total in totals))

    def compute_evidence(chunk: pa.RecordBatch) -> list:
        rows = zip(chunk["scores"].to_pylist(), chunk["words"].to_pylist())
        return [chunk["toxic"], [round(extremes.evidence(*row), 2) for row in rows]]

    histogram = (
        map_chunks(
            scored, stateless_task(compute_evidence), "toxic int, evidence double"
        )
        .groupBy("toxic", "evidence")
        .count()
    )
    labels, evidence, counts = (
        np.array(sorted(map(tuple, histogram.collect()))).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones(len(evidence)), evidence])
    weights = counts * (len(set(labels)) == 2)
    return ToxicityModel(
        lexicon, extremes, *logistic.fit(features, labels, weights, CALIBRATION_PRIOR)
    )


def _score_chunk(
    broadcast: Broadcast, max_p_value: float, chunk: pa.RecordBatch
) -> list:
    model, words = broadcast.value, _words(chunk)
    evidence = np.array(
        [model.extremes.evidence([], num_words) for num_words in words.counts.tolist()]
    )
    passages = [[] for _ in evidence]
    for row, segments in model.lexicon.segments(words, _ALL_EXAMPLES):
        scores, num_words = segments[:, 2] / SCORE_SCALE, words.counts[row]
        evidence[row] = model.extremes.evidence(scores.tolist(), num_words)
        p_values = model.extremes.p_values(scores, num_words)
        significant = (scores > TAIL_SCORE) & (p_values <= max_p_value)
        if significant.any():
            spans = words.code_point_spans(row, *segments[significant, :2].T)
            passages[row] = [
                (*span, *stats)
                for span, *stats in zip(
                    spans, scores[significant], p_values[significant]
                )
            ]
    return [logistic.sigmoid(model.intercept + model.slope * evidence), passages]
