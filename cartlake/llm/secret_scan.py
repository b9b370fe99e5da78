"""Credential detection using known patterns and a compression-based novelty score.

A candidate is a string that appears shortly after a sensitive keyword. Its context is compressed with and without
it, using Zstandard with a dictionary of the identifiers found near such keywords in the corpus. Names, paths and
placeholders repeat content from the dictionary or the context, so they add few compressed bytes. A secret has high
entropy and adds nearly one byte per character.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cartlake.llm.spans import SPANS_TYPE, Span, coverage_mask, iter_matching_texts
from cartlake.llm.tasks import annotate, stateless_task, map_chunks, text_or_empty

NOVEL = "novel"

# Known credential formats. An assignment's span runs from its name to the end of its value.
SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
MIN_ASSIGNED_VALUE_LENGTH = 8

# Keywords that may precede a credential.
SENSITIVE_WORDS = "passw|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie|private"
# Common code and configuration terms, included in the dictionary even if they are absent from the corpus.
COMMON_IDENTIFIERS = """
    access account address admin algorithm application authentication authorization bucket cache callback certificate
    change client config configuration connection context controller create credentials current database default
    delete development directory encryption endpoint environment example exception expiration factory file function
    generate handler header here identifier implementation initialize insert instance invalid length local localhost
    management manager message name number object options parameter password path placeholder private production
    properties provider public refresh replace repository request required resource response secret security server
    service session settings signature storage string system timeout token update user username validation value
    variable verification version with your
""".split()
COMPRESSION_LEVEL = 15

_SENSITIVE = re.compile(f"(?ai){SENSITIVE_WORDS}")
_CANDIDATE_STRING = re.compile(r"[A-Za-z0-9+/_.~!@#$%^&*-]+={0,2}")
_IDENTIFIER_PART = re.compile(
    r"(?<![A-Za-z0-9])(?:[a-z]{4,20}|[A-Z]{4,20})(?![a-z0-9])|[A-Z][a-z]{3,19}(?![a-z0-9])"
)
_PREFILTER_PATTERN = f"(?i:{SENSITIVE_WORDS})|AKIA|[0-9a-f]{{32}}"


@dataclass(frozen=True)
class NoveltyConfig:
    """Thresholds for flagging a string as incompressible. ``reach`` and ``context`` are in characters."""

    min_length: int = 12
    min_bytes_per_character: float = 0.7
    reach: int = 48
    context: int = 512

    def least_bytes(self, length: int) -> float:
        """Return the minimum compressed bytes that a string of this length must add to be flagged.

        The threshold is capped because long strings get their own entropy coding table, in which random hex digits
        still take half a byte each.
        """
        return min(self.min_bytes_per_character * length, self.min_length + length / 2)


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] | None = None,
    novelty: NoveltyConfig = NoveltyConfig(),
) -> DataFrame:
    """Add a ``secrets`` column of ``kind, start, end, score`` spans, sorted by start and then by kind.

    The kind is a key of `SECRET_PATTERNS`, or `NOVEL` for incompressible strings that those patterns do not cover.
    A novel span's score is its added compressed bytes per character. ``identifiers`` defaults to the result of
    `learn_identifiers` on the same documents.

    Null or empty text produces no spans. Each row is scanned independently and without truncation, regardless of its
    id. Other columns are preserved, but an existing ``secrets`` column is replaced. Empty input gives empty output.
    """
    words = [
        *reversed(
            learn_identifiers(docs, novelty) if identifiers is None else identifiers
        ),
        *COMMON_IDENTIFIERS,
    ]
    # Matches near the end of a dictionary are the cheapest to encode, so the most frequent words come last.
    dictionary = "".join(
        f"{word.upper()}_{word.capitalize()}_{word}_" for word in words
    ).encode()
    return annotate(docs, partial(_scan, dictionary, novelty), f"secrets {SPANS_TYPE}")


def learn_identifiers(
    docs: DataFrame,
    novelty: NoveltyConfig = NoveltyConfig(),
    max_identifiers: int = 2000,
) -> list[str]:
    """Return the most common identifier parts near sensitive keywords, by descending document frequency.

    A part must occur in at least two documents. Only single-case or capitalized runs of letters are counted, which
    keeps even widely duplicated secrets out of the dictionary.
    """

    def count_identifiers(chunk: pa.RecordBatch) -> list:
        doc_counts = Counter()
        for _, text in iter_matching_texts(chunk, f"(?i){SENSITIVE_WORDS}"):
            windows = _find_sensitive_windows(text, novelty.context, novelty.context)
            doc_counts.update(
                {
                    part.lower()
                    for window in windows
                    for part in _IDENTIFIER_PART.findall(text, *window)
                }
            )
        return [list(doc_counts), list(doc_counts.values())]

    counts_df = map_chunks(
        docs.select(text_or_empty()),
        stateless_task(count_identifiers),
        "word string, documents long",
    )
    totals_df = (
        counts_df.groupBy("word")
        .agg(F.sum("documents").alias("documents"))
        .filter(col("documents") > 1)
    )
    return [
        row.word
        for row in totals_df.orderBy(desc("documents"), "word")
        .limit(max_identifiers)
        .collect()
    ]


def _scan(
    dictionary: bytes, novelty: NoveltyConfig, chunks: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(level=COMPRESSION_LEVEL)
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_content_size=False
    )
    for chunk in chunks:
        spans_by_row = [[] for _ in range(len(chunk))]
        for row, text in iter_matching_texts(chunk, _PREFILTER_PATTERN):
            pattern_spans = list(_find_pattern_spans(text))
            spans_by_row[row] = sorted(
                [
                    *pattern_spans,
                    *_find_novel_spans(text, pattern_spans, compressor, novelty),
                ],
                key=lambda span: span.start,
            )
        yield [spans_by_row]


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH:
                yield Span(kind, *match.span())


def _find_novel_spans(
    text: str,
    pattern_spans: list[Span],
    compressor: zstandard.ZstdCompressor,
    novelty: NoveltyConfig,
) -> Iterator[Span]:
    covered = coverage_mask(text, pattern_spans)
    for match in _candidates(text, novelty):
        (start, end), candidate = match.span(), match[0]
        if covered.count(0, start, end) < novelty.min_length:
            continue
        # Remove other copies of the candidate, or a repeated secret would compress against itself and be missed.
        context = (
            text[end : end + novelty.context]
            + text[max(0, start - novelty.context) : start]
        )
        context = context.replace(candidate, "").encode()
        added_bytes = len(compressor.compress(context + candidate.encode())) - len(
            compressor.compress(context)
        )
        if added_bytes >= novelty.least_bytes(len(candidate)):
            yield Span(NOVEL, start, end, added_bytes / len(candidate))


def _candidates(text: str, novelty: NoveltyConfig) -> Iterator[re.Match]:
    """Yield long strings starting shortly after a sensitive keyword, excluding plain words, names and numbers."""
    windows = _find_sensitive_windows(text, 0, novelty.reach)
    in_window = coverage_mask(
        text, [Span("reach", start + 1, min(end, len(text))) for start, end in windows]
    )
    for match in _CANDIDATE_STRING.finditer(text):
        if (
            in_window[match.start()]
            and len(match[0]) >= novelty.min_length
            and _has_mixed_character_classes(match[0])
        ):
            yield match


def _has_mixed_character_classes(candidate: str) -> bool:
    """Return whether the string mixes letters and digits, or mixes cases with more capitals than typical camelCase."""
    n_digits, n_lower, n_upper = (
        sum(map(check, candidate)) for check in (str.isdigit, str.islower, str.isupper)
    )
    return (
        n_lower + n_upper > 0
        if n_digits
        else n_lower > 0 and 4 * n_upper > len(candidate)
    )


def _find_sensitive_windows(
    text: str, chars_before: int, chars_after: int
) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` windows around sensitive keywords, merging any that overlap."""
    windows = []
    for match in _SENSITIVE.finditer(text):
        start = max(0, match.start() - chars_before)
        if windows and start <= windows[-1][1]:
            start = windows.pop()[0]
        windows.append((start, match.end() + chars_after))
    return windows
