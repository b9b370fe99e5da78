"""Compute exact token counts without shuffling the text or running the tokenizer on most of it.

A document's token count is the sum of its pre-tokens' counts. These use a two-tier lookup: a compact broadcast table
for frequent pre-tokens and a per-worker cache for the rest, which falls back to the tokenizer library on a miss.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cartlake.llm.arrays import HashTable, run_sums
from cartlake.llm.pretokens import PretokenCache, cut
from cartlake.llm.tasks import (
    annotate,
    stateless_task,
    kept_on_worker,
    map_chunks,
    to_utf8_bytes,
    text_or_empty,
)
from cartlake.llm.vocabularies import JsonTokenizer, PieceTokenizer, TokenizerFile
from cartlake.scratch import materialize, scope

# Aggregate this many chunks at a time to bound each task's memory use.
CHUNKS_PER_AGGREGATION = 12
MAX_LOOKUP_PRETOKEN_LENGTH = 32


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 4096, table_size: int = 1 << 16
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (whether the token count exceeds ``limit``).

    Counts match the tokenizer library's, without added special tokens or truncation. The broadcast lookup
    table holds at most ``table_size`` pre-tokens, at 36 bytes each.

    Null or empty texts have zero bytes and tokens. Each row is counted independently and in full, regardless of id.
    Other columns pass through unless they share a name with an output column. Empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_file = sc.broadcast(TokenizerFile.read(tokenizer_path))
    lookup_table = sc.broadcast(
        _build_token_count_lookup(docs, tokenizer_file, table_size)
    )
    counted = annotate(
        docs,
        stateless_task(partial(_count, tokenizer_file, lookup_table)),
        "n_bytes long, n_tokens long",
    )
    return counted.withColumn("over_limit", col("n_tokens") > limit)


def _build_token_count_lookup(
    docs: DataFrame, file: Broadcast, top_k: int
) -> HashTable:
    """Build a token count lookup for the ``top_k`` most frequent short pre-tokens, collecting only those.

    Like the cache, the table stores each count plus one, because 0 indicates a miss.
    """

    def count_pretokens(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        tokenizer, _ = _worker_state(file.value)
        for chunk_group in batched(chunks, CHUNKS_PER_AGGREGATION):
            pretokens, _ = tokenizer.cut(
                [text for chunk in chunk_group for text in to_utf8_bytes(chunk)]
            )
            short_pretokens = pretokens[
                pretokens.ends - pretokens.starts <= MAX_LOOKUP_PRETOKEN_LENGTH
            ]
            _, first_indices, counts = np.unique(
                short_pretokens.hashes, return_index=True, return_counts=True
            )
            yield [short_pretokens[first_indices].spelled(), counts]

    def build_entries(chunk: pa.RecordBatch) -> list:
        (tokenizer, _), pretoken_bytes = (
            _worker_state(file.value),
            chunk["pretoken"].to_pylist(),
        )
        return [
            cut(pretoken_bytes, at_spaces=False)[0].hashes.view(np.int64),
            tokenizer.encode(pretoken_bytes)[1],
        ]

    partial_counts = map_chunks(
        docs.select(text_or_empty()),
        count_pretokens,
        "pretoken binary, occurrences long",
    )
    with scope(docs.sparkSession):
        totals = materialize(
            partial_counts.groupBy("pretoken").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
        entries = map_chunks(
            _select_most_frequent(totals, top_k),
            stateless_task(build_entries),
            "hash long, tokens long",
        )
        table = entries.filter(col("tokens") < 255).toArrow()
    lengths = table["tokens"].to_numpy().astype(np.uint8) + 1
    return HashTable.of(table["hash"].to_numpy().view(np.uint64), lengths, room=2)


def _select_most_frequent(totals: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` most frequent pre-tokens.

    The frequency cutoff is computed first; otherwise every partition would send ``top_k`` rows to a single task.
    """
    histogram = (
        totals.groupBy("occurrences").count().orderBy(desc("occurrences")).take(top_k)
    )
    cumulative_counts = accumulate(row["count"] for row in histogram)
    cutoff = next(
        (
            row.occurrences
            for row, cumulative in zip(histogram, cumulative_counts)
            if cumulative >= top_k
        ),
        0,
    )
    return (
        totals.filter(col("occurrences") >= cutoff)
        .orderBy(desc("occurrences"), "pretoken")
        .limit(top_k)
    )


def _count(file: Broadcast, table: Broadcast, chunk: pa.RecordBatch) -> list:
    (tokenizer, cache), texts = _worker_state(file.value), to_utf8_bytes(chunk)
    pretokens, offsets = tokenizer.cut(texts)
    lengths = table.value.get(pretokens.hashes).astype(np.int32)
    misses = np.flatnonzero(lengths == 0)
    lengths[misses] = cache.get(
        pretokens[misses], lambda uncached: tokenizer.encode(uncached)[1] + 1
    )
    return [
        [len(text) for text in texts],
        run_sums(lengths, offsets) - np.diff(offsets),
    ]


@kept_on_worker
def _worker_state(
    file: TokenizerFile,
) -> tuple[JsonTokenizer | PieceTokenizer, PretokenCache]:
    return file.open(), PretokenCache(np.int32)
