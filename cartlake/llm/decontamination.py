"""Detect and remove benchmark contamination in training documents.

Hashes of the benchmark's word n-grams are broadcast, and each task scans its documents with a sliding window. Hash
matches are verified word for word against the benchmark item to rule out collisions. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, octet_length, pmod, xxhash64

from cartlake.llm.arrays import (
    HashTable,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
)
from cartlake.llm.spans import replace_spans
from cartlake.llm.tasks import (
    annotate,
    stateless_task,
    unique_column_name,
    to_utf8_bytes,
    text_or_empty,
)
from cartlake.llm.words import PUNCTUATION_TRANSLATION, Words
from cartlake.scratch import IterationState

_RESULT_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_text: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, hit_spans, contaminated`` by matching against a benchmark of ``item_id, text``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. An n-gram is ``ngram_size``
    consecutive words of an item, or the whole item if it is shorter. A document word is a hit if it is part of a
    matching n-gram. A document is contaminated if it has hits and they cover at least ``min_hit_percent`` of its words.

    A benchmark with more than ``max_broadcast_text`` bytes of text is hash-partitioned into shards of about that
    size, and the documents are scanned once per shard. Sharding does not affect the result.

    Null and empty texts have no words in either input. Items with a null id can match but are omitted from
    ``item_ids``, and duplicate ids are listed once. Each row is evaluated independently on its full text, regardless
    of its id. Other columns pass through unless they share a name with a result column. Empty input returns an empty
    result, and an empty benchmark matches nothing.
    """
    items_df = benchmark_df.select(col("item_id").cast("string"), text_or_empty())
    num_shards = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / max_broadcast_text
        ),
    )
    hits_col = unique_column_name(docs_df, "hit_words")
    iteration_state = IterationState()
    scanned_df = docs_df.withColumns(
        {
            hits_col: array().cast("array<int>"),
            "item_ids": array().cast("array<string>"),
        }
    )
    for shard in range(num_shards):
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).distinct()
        broadcast_index = docs_df.sparkSession.sparkContext.broadcast(
            _Windows.of(shard_df.toArrow(), ngram_size)
        )
        scanned_df = annotate(
            iteration_state.advance(scanned_df) if shard else scanned_df,
            stateless_task(partial(_scan, broadcast_index)),
            f"{_RESULT_SCHEMA}, {hits_col} array<int>",
            [text_or_empty(), col(hits_col).alias("hit_words"), col("item_ids")],
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_hit_percent * col("n_words")
    )
    return scanned_df.drop(hits_col).withColumn("contaminated", is_contaminated)


def drop_contaminated(findings_df: DataFrame) -> DataFrame:
    """Return the uncontaminated rows of a `find_contamination` result, unchanged."""
    return findings_df.filter(~col("contaminated"))


def remove_contaminated_spans(findings_df: DataFrame) -> DataFrame:
    """Remove every matched span from ``text`` in a `find_contamination` result, keeping all rows."""
    return replace_spans(findings_df, "hit_spans")


@dataclass(frozen=True)
class _Windows:
    """Index of benchmark n-grams, sorted by hash. Each n-gram is stored as a byte range in ``normalised``."""

    item_ids: list[str | None]
    normalised: bytes
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    widths: list[int]
    # Maps a hash to a 1-based group id. The group's n-grams span ``group_bounds[id - 1]`` to ``group_bounds[id]``.
    groups: HashTable
    group_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, ngram_size: int) -> "_Windows":
        words = Words(
            [
                b" ".join(text.translate(PUNCTUATION_TRANSLATION).split())
                for text in to_utf8_bytes(items)
            ],
            PUNCTUATION_TRANSLATION,
        )
        starts, stops, offsets = words.windows(ngram_size)
        hashes = words.phrase_hashes(starts, stops)
        distinct_hashes, counts = np.unique(hashes | 1, return_counts=True)
        order = np.argsort(hashes)
        return cls(
            item_ids=items["item_id"].to_pylist(),
            normalised=words.data,
            starts=words.starts[starts[order]].astype(np.uint32),
            ends=words.ends[stops[order] - 1].astype(np.uint32),
            items=offsets_to_run_ids(offsets)[order].astype(np.uint32),
            widths=np.unique(stops - starts).tolist(),
            groups=HashTable.of(
                distinct_hashes,
                np.arange(1, len(distinct_hashes) + 1, dtype=np.uint32),
                room=2,
            ),
            group_bounds=lengths_to_offsets(counts).astype(np.uint32),
        )

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, list[int]]]:
        """Yield the row, start and stop word indices, and item indices of each verified n-gram match."""
        num_words = len(words.hashes)
        for width in (width for width in self.widths if width <= num_words):
            group_ids = self.groups.get(
                words.phrase_hashes(
                    slice(num_words - width + 1), slice(width, num_words + 1)
                )
            )
            starts = np.flatnonzero(group_ids)
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            within_row = starts + width <= words.offsets[rows + 1]
            items_by_phrase: dict[bytes, list[int]] = {}
            for row, start in zip(
                rows[within_row].tolist(), starts[within_row].tolist()
            ):
                phrase = words.phrase(start, start + width)
                if phrase not in items_by_phrase:
                    items_by_phrase[phrase] = self._items_with(phrase, group_ids[start])
                if items_by_phrase[phrase]:
                    yield row, start, start + width, items_by_phrase[phrase]

    def _items_with(self, phrase: bytes, group_id: int) -> list[int]:
        group_slice = slice(
            self.group_bounds[group_id - 1], self.group_bounds[group_id]
        )
        ngrams = zip(
            self.items[group_slice].tolist(),
            self.starts[group_slice].tolist(),
            self.ends[group_slice].tolist(),
        )
        return list(
            {
                item
                for item, start, end in ngrams
                if self.normalised[start:end] == phrase
            }
        )


def _scan(broadcast: Broadcast, chunk: pa.RecordBatch) -> list:
    """Match a chunk against one benchmark shard and merge the hits with those from previous shards."""
    ngram_index = broadcast.value
    words = Words(to_utf8_bytes(chunk), PUNCTUATION_TRANSLATION)
    hit_mask = np.zeros(len(words.hashes), bool)
    for row_offset, previous_hits in zip(words.offsets, chunk["hit_words"].to_pylist()):
        if previous_hits:
            hit_mask[row_offset + np.array(previous_hits)] = True
    item_ids = [set(previous_ids) for previous_ids in chunk["item_ids"].to_pylist()]
    for row, start, stop, items in ngram_index.occurrences(words):
        hit_mask[start:stop] = True
        item_ids[row].update(ngram_index.item_ids[item] for item in items)

    hit_counts = run_sums(hit_mask, words.offsets)
    spans = [[] for _ in hit_counts]
    hit_words = [[] for _ in hit_counts]
    for row in np.flatnonzero(hit_counts):
        row_mask = hit_mask[words.offsets[row] : words.offsets[row + 1]]
        edges = words.offsets[row] + np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        )
        spans[row], hit_words[row] = (
            words.code_point_spans(row, edges[::2], edges[1::2]),
            np.flatnonzero(row_mask).tolist(),
        )
    return [
        words.counts,
        hit_counts,
        [sorted(ids - {None}) for ids in item_ids],
        spans,
        hit_words,
    ]
