"""Text spans reported by the scanners. Offsets are in code points and the end is exclusive."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from cartlake.llm.tasks import annotate, stateless_task

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float = 1.0


def iter_matching_texts(
    chunk: pa.RecordBatch, pattern: str
) -> Iterator[tuple[int, str]]:
    """Iterate over the index and text of rows matching an RE2 pattern. Other rows are never decoded in Python."""
    row_indices = pc.indices_nonzero(pc.match_substring_regex(chunk["text"], pattern))
    texts = chunk["text"].take(row_indices).cast(pa.large_binary()).to_pylist()
    return zip(
        row_indices.to_pylist(), (text.decode(errors="replace") for text in texts)
    )


def coverage_mask(text: str, spans: list[Span]) -> bytearray:
    """Return a mask with 1 for each code point covered by a span and 0 elsewhere."""
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    return covered


def replace_spans(
    docs: DataFrame, spans_column: str, replacement: str = ""
) -> DataFrame:
    """Replace each range of ``text`` listed in ``spans_column``, merging overlapping spans.

    Texts without spans, including null texts, are left unchanged.
    """

    def replace_in_text(text: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for start, end in sorted((span["start"], span["end"]) for span in spans):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def replace_in_chunk(chunk: pa.RecordBatch) -> list:
        rows = zip(chunk["text"].to_pylist(), chunk["spans"].to_pylist())
        return [
            [
                replace_in_text(text, spans) if text and spans else text
                for text, spans in rows
            ]
        ]

    inputs = [
        make_valid_utf8(col("text").cast("string")).alias("text"),
        col(spans_column).alias("spans"),
    ]
    return annotate(docs, stateless_task(replace_in_chunk), "text string", inputs)
