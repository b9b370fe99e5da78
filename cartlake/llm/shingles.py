"""Word shingle sets for similarity joins, ordered by ascending frequency for prefix filtering."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, octet_length, pmod, xxhash64

from cartlake.llm.arrays import lengths_to_offsets, pack, run_sums, unpack
from cartlake.llm.exchange import PartitionResponses, exchange_fingerprints
from cartlake.llm.prefix_filter import min_overlap_ratio, ceil_fraction
from cartlake.llm.storage import choose_partition_count
from cartlake.llm.tasks import (
    IDENTITY_FIELD,
    map_chunks,
    row_identity,
    to_utf8_bytes,
    text_or_empty,
)
from cartlake.llm.words import WHITE_SPACE_TRANSLATION, Words

# Bit width of a shingle hash. The sort key stores the shingle's log-scaled frequency in the remaining high byte.
HASH_BITS = 56
STEPS_PER_DOUBLING = 7
BYTES_PER_WORD = 6
SHINGLES_PER_BLOCK = 1 << 19
SHINGLES_PER_BUCKET = 1 << 15
# Minimum load per set, in shingles: smaller sets cost just as much to process.
MIN_BUCKET_LOAD = 256

_SCREENED_SCHEMA = (
    f"{IDENTITY_FIELD}, n_shingles long, set_digest binary, shared binary"
)
_MESSAGE_SCHEMA = "block int, owner int, content binary"
_ORDERED_SCHEMA = "node long, copies long, n_shingles long, keys binary, prefix_buckets array<int>, indexed_length long"
_COUNT_DTYPE = np.dtype([("hash", "u8"), ("sets", "u4"), ("anchor", "u4")])
_TOTAL_DTYPE = np.dtype([("frequency", "u1"), ("bucket", "i4")])


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets."""
    words = Words(texts, WHITE_SPACE_TRANSLATION)
    window_starts, window_ends, offsets = words.windows(width)
    hashes = words.phrase_hashes(window_starts, window_ends) >> (64 - HASH_BITS)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def screen_candidates(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``identity, n_shingles`` for every row, plus ``set_digest, shared`` for join candidates.

    Shingles that occur once in the corpus are the rarest, so they sort first. A text whose prefix contains only
    unique shingles cannot match another and needs no further work. Candidates keep their possibly shared shingles.
    """
    total_bytes = docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0
    exchange = exchange_fingerprints(
        docs,
        lambda chunk: shingle_sets(to_utf8_bytes(chunk), width)[0],
        total_bytes // BYTES_PER_WORD,
    )

    def screen_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        responses = PartitionResponses(exchange)
        for chunk in chunks:
            hashes, offsets = shingle_sets(to_utf8_bytes(chunk), width)
            sizes = np.diff(offsets)
            may_be_shared = ~responses.proven_unique(hashes)
            digests = [None] * len(sizes)
            shared = [None] * len(sizes)
            for row in np.flatnonzero(
                run_sums(may_be_shared, offsets)
                >= np.maximum(1, ceil_fraction(sizes, threshold))
            ):
                row_slice = slice(offsets[row], offsets[row + 1])
                digests[row] = xxhash.xxh3_128_digest(hashes[row_slice])
                shared[row] = hashes[row_slice][may_be_shared[row_slice]].tobytes()
            yield [chunk["identity"], sizes, digests, shared]

    return map_chunks(
        docs.select(text_or_empty(), row_identity().alias("identity")),
        screen_partition,
        _SCREENED_SCHEMA,
    )


def order_by_frequency(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute sorted ``keys`` and ``prefix_buckets`` for distinct sets given as ``node, copies, n_shingles, shared``.

    Each block of sets pre-aggregates its shingle counts and sends them to each shingle's owner partition, which
    returns the global total, so a frequent shingle costs only one entry per block. The response also includes the
    shingle's join bucket, derived from its anchor: the minimum hash of the sets that contain it. The many shingles
    shared by near-duplicates therefore map to the same few buckets, and a set is shuffled to each bucket only once.
    """
    total_load = (
        sets.agg(F.sum(greatest("n_shingles", lit(MIN_BUCKET_LOAD)))).first()[0] or 0
    )
    n_blocks, n_buckets = (
        choose_partition_count(sets, total_load, size)
        for size in (SHINGLES_PER_BLOCK, SHINGLES_PER_BUCKET)
    )
    block = pmod(xxhash64("node"), lit(n_blocks)).cast("int").alias("block")
    totals = (
        sets.select(block, F.hash("node").alias("anchor"), "shared")
        .groupBy("block")
        .applyInArrow(
            lambda block_sets: _count(block_sets, owners=n_blocks), _MESSAGE_SCHEMA
        )
        .groupBy("owner")
        .applyInArrow(
            lambda counts: _aggregate_shingle_counts(counts, n_buckets), _MESSAGE_SCHEMA
        )
    )
    return (
        sets.select(block, "node", "copies", "n_shingles", "shared")
        .groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block_sets, responses: _sort_block_shingles(
                block_sets, responses, threshold
            ),
            _ORDERED_SCHEMA,
        )
    )


def _count(block_sets: pa.Table, owners: int) -> pa.Table:
    hashes, offsets = unpack(block_sets["shared"], np.uint64)
    counts, _ = _merge(
        hashes,
        None,
        np.repeat(block_sets["anchor"].to_numpy().view(np.uint32), np.diff(offsets)),
    )
    owner_ids, starts = np.unique(
        counts["hash"] // ((1 << HASH_BITS) // owners + 1), return_index=True
    )
    return pa.table(
        {
            "block": pa.repeat(block_sets["block"][0], len(owner_ids)),
            "owner": owner_ids.astype(np.int32),
            "content": pack(counts, np.append(starts, len(counts))),
        }
    )


def _aggregate_shingle_counts(messages: pa.Table, n_buckets: int) -> pa.Table:
    partial_counts, offsets = unpack(messages["content"], _COUNT_DTYPE)
    counts, inverse = _merge(
        partial_counts["hash"], partial_counts["sets"], partial_counts["anchor"]
    )
    totals = np.empty(len(counts), _TOTAL_DTYPE)
    totals["frequency"] = np.round(STEPS_PER_DOUBLING * np.log2(counts["sets"]))
    totals["bucket"] = counts["anchor"] % n_buckets
    return messages.select(["block", "owner"]).append_column(
        "content", pack(totals[inverse], offsets)
    )


def _merge(
    hashes: np.ndarray, set_counts: np.ndarray | None, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one count record per distinct hash, sorted by hash, and each input hash's index into those records."""
    distinct, inverse = np.unique(hashes, return_inverse=True)
    uint32_max = np.iinfo(np.uint32).max
    min_anchors = np.full(len(distinct), uint32_max, np.uint32)
    np.minimum.at(min_anchors, inverse, anchors)
    return (
        np.rec.fromarrays(
            [
                distinct,
                np.bincount(inverse, set_counts).clip(max=uint32_max),
                min_anchors,
            ],
            _COUNT_DTYPE,
        ),
        inverse,
    )


def _sort_block_shingles(
    block_sets: pa.Table, responses: pa.Table, threshold: Fraction
) -> pa.Table:
    hashes, offsets = unpack(block_sets["shared"], np.uint64)
    totals = unpack(responses.sort_by("owner")["content"], _TOTAL_DTYPE)[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    is_shared = totals["frequency"] > 0
    keys = (hashes | totals["frequency"].astype(np.uint64) << HASH_BITS)[is_shared]
    buckets, offsets = (
        totals["bucket"][is_shared],
        lengths_to_offsets(is_shared)[offsets],
    )
    prefix_lengths, indexed_lengths = (
        np.diff(offsets) - ceil_fraction(block_sets["n_shingles"].to_numpy(), ratio) + 1
        for ratio in (threshold, min_overlap_ratio(threshold))
    )
    rows = np.flatnonzero(prefix_lengths > 0)
    sorted_keys = []
    prefix_buckets = []
    for row in rows:
        order = offsets[row] + np.argsort(keys[offsets[row] : offsets[row + 1]])
        sorted_keys.append(keys[order].tobytes())
        prefix_buckets.append(buckets[order[: prefix_lengths[row]]])
    return (
        block_sets.select(["node", "copies", "n_shingles"])
        .take(rows)
        .append_column("keys", pa.array(sorted_keys, pa.binary()))
        .append_column("prefix_buckets", pa.array(prefix_buckets, pa.list_(pa.int32())))
        .append_column("indexed_length", pa.array(indexed_lengths[rows]))
    )
