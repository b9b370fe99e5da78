"""Identify hashes that are unique in a corpus while shuffling only a few bits per hash.

Implements the distributed duplicate detection of Sanders, Schlag and Müller (2013). Each partition reduces its hashes
to fingerprints, sorts them and sends a Golomb-coded request to the owner of each fingerprint range. Owners respond
with one bit per fingerprint indicating whether they received it more than once. Responses are written to shared
storage and read by the sending partition on its next scan, so no text is shuffled to join with them.

With a very large number of owners, each request would be nearly empty. In that case requests are routed through
relays, which merge the requests of many senders for one wide range and forward them split into narrower ranges.

Responses are only used to prove that a fingerprint is unique. If the next scan partitions the rows differently,
fewer hashes are proven unique, but correctness is unaffected.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cartlake.llm import golomb
from cartlake.llm.arrays import isin_sorted
from cartlake.llm.storage import (
    choose_partition_count,
    read_folder,
    materialize,
    write_table,
)
from cartlake.llm.tasks import map_chunks, text_or_empty

# Fingerprints that a partition sorts and sends per request batch (``mailing``). Each owner receives about as many.
FINGERPRINT_BATCH_SIZE = 1 << 21
# About 1 in 2**SPARE_BITS unique hashes has a fingerprint collision and cannot be proven unique.
SPARE_BITS = 8
MOST_MESSAGES_PER_MAILING = 4096

_REQUEST_SCHEMA = "sender long, mailing long, owner long, count long, code binary"
_RESPONSE_SCHEMA = (
    "sender long, mailing long, owner long, count long, duplicates binary"
)


@dataclass(frozen=True)
class _FingerprintRanges:
    """Partitioning of the fingerprint space into ``owners`` ranges of ``span`` consecutive values each."""

    owners: int
    span: int

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.owners * self.span)).view(np.int64)


class _RequestBatchCounter:
    """Assigns each chunk of a partition to a request batch."""

    def __init__(self, batch_size: int) -> None:
        self._size, self._seen = batch_size, 0

    def __call__(self, hashes: np.ndarray) -> int:
        self._seen += len(hashes)
        return (self._seen - len(hashes)) // self._size


@dataclass(frozen=True)
class Exchange:
    """Metadata for a completed exchange, including the paths of its request and response tables."""

    ranges: _FingerprintRanges
    mailing_size: int
    messages: str
    answers: str


class PartitionResponses:
    """Exchange responses for the current task's partition. Chunks must be queried in their original order."""

    def __init__(self, exchange: Exchange) -> None:
        requests, responses = (
            read_folder(
                f"{path}/sender={TaskContext.get().partitionId()}", missing_ok=True
            )
            for path in (exchange.messages, exchange.answers)
        )
        self._ranges = exchange.ranges
        self._messages = sorted(requests, key=lambda request: request["owner"])
        self._answers = {
            (response["mailing"], response["owner"]): response for response in responses
        }
        self._mailing_of = _RequestBatchCounter(exchange.mailing_size)
        self._mailing, self._unique = None, None

    def proven_unique(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the chunk's hashes that are guaranteed to occur only once in the corpus."""
        batch_id = self._mailing_of(hashes)
        if batch_id != self._mailing:
            unique_arrays = [
                self._unique_in(request)
                for request in self._messages
                if request["mailing"] == batch_id
            ]
            self._mailing, self._unique = batch_id, np.concatenate(
                [np.zeros(0, np.int64), *unique_arrays]
            )
        fingerprints = self._ranges.fingerprints(hashes)
        order = np.argsort(fingerprints)
        is_unique = np.empty(len(hashes), bool)
        is_unique[order] = isin_sorted(fingerprints[order], self._unique)
        return is_unique

    def _unique_in(self, request: dict) -> np.ndarray:
        fingerprints = golomb.decode(
            request["code"], request["count"], self._ranges.span
        )
        is_duplicate = _unpack_duplicate_bitmap(
            self._answers[request["mailing"], request["owner"]]
        )
        return fingerprints[~is_duplicate] + request["owner"] * self._ranges.span


def exchange_fingerprints(
    docs_df: DataFrame,
    hash_chunk: Callable[[pa.RecordBatch], np.ndarray],
    expected: int,
    at_once: int = FINGERPRINT_BATCH_SIZE,
) -> Exchange:
    """Exchange the 64-bit hashes that ``hash_chunk`` computes for each chunk. ``expected`` is their estimated count."""
    num_partitions = choose_partition_count(docs_df, expected, at_once)
    num_hops = max(1, math.ceil(math.log(num_partitions, MOST_MESSAGES_PER_MAILING)))
    num_owners = math.ceil(num_partitions ** (1 / num_hops))
    num_relays = num_owners ** (num_hops - 1)
    ranges = _FingerprintRanges(
        num_owners,
        span=num_relays * (expected // (num_owners * num_relays) + 1) << SPARE_BITS,
    )

    def build_requests(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch_id, hash_arrays in groupby(
            map(hash_chunk, chunks), _RequestBatchCounter(at_once)
        ):
            fingerprints = _merge_fingerprints(
                [ranges.fingerprints(hashes) for hashes in hash_arrays]
            )
            yield _messages(
                fingerprints, ranges, TaskContext.get().partitionId(), batch_id
            ).columns

    requests_path = write_table(
        map_chunks(docs_df.select(text_or_empty()), build_requests, _REQUEST_SCHEMA),
        ["sender"],
    )
    responses_df = _compute_responses(
        docs_df.sparkSession.read.schema(_REQUEST_SCHEMA).parquet(requests_path),
        ranges,
        num_relays,
    )
    return Exchange(
        ranges,
        at_once,
        requests_path,
        write_table(responses_df.repartition("sender"), ["sender"]),
    )


def _compute_responses(
    requests_df: DataFrame, ranges: _FingerprintRanges, num_relays: int
) -> DataFrame:
    """Compute a response to each request, spreading the requests for each range across ``num_relays`` tasks."""
    subranges = _FingerprintRanges(ranges.owners, ranges.span // ranges.owners)

    def build_responses(requests: pa.Table) -> pa.Table:
        decoded = _decode_requests(requests, ranges)
        merged = _merge_fingerprints(decoded)
        return _answers(
            requests, decoded, repeated=merged[1:][merged[1:] == merged[:-1]]
        )

    def relay_requests(requests: pa.Table) -> pa.Table:
        owner = requests["owner"][0].as_py()
        relay = requests["relay"][0].as_py()
        return pa.table(
            _messages(
                _merge_fingerprints(_decode_requests(requests, ranges)),
                subranges,
                owner,
                relay,
                owner * ranges.owners,
            )
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        decoded = _decode_requests(requests, ranges)
        is_duplicate = np.concatenate(
            [
                _unpack_duplicate_bitmap(response)
                for response in responses.sort_by("owner").to_pylist()
            ]
        )
        return _answers(
            requests, decoded, repeated=_merge_fingerprints(decoded)[is_duplicate]
        )

    if num_relays == 1:
        return requests_df.groupBy("owner").applyInArrow(
            build_responses, _RESPONSE_SCHEMA
        )
    routed_df = requests_df.withColumn(
        "relay", pmod(xxhash64("sender", "mailing"), lit(num_relays))
    )
    relay_groups = routed_df.groupBy("owner", "relay")
    responses_df = _compute_responses(
        materialize(relay_groups.applyInArrow(relay_requests, _REQUEST_SCHEMA)),
        subranges,
        num_relays // ranges.owners,
    )
    return relay_groups.cogroup(responses_df.groupBy("sender", "mailing")).applyInArrow(
        relay_responses, _RESPONSE_SCHEMA
    )


def _merge_fingerprints(arrays: list[np.ndarray]) -> np.ndarray:
    """Merge and sort fingerprints, keeping at most two of each: enough to detect duplicates without hot-key skew."""
    fingerprints = np.sort(np.concatenate(arrays))
    return np.delete(
        fingerprints, np.flatnonzero(fingerprints[2:] == fingerprints[:-2])
    )


def _messages(
    sorted_fingerprints: np.ndarray,
    ranges: _FingerprintRanges,
    sender: int,
    mailing: int,
    first_owner: int = 0,
) -> pa.RecordBatch:
    bounds = np.searchsorted(
        sorted_fingerprints, np.arange(ranges.owners + 1) * ranges.span
    )
    span = ranges.span
    owners = np.flatnonzero(np.diff(bounds))
    payloads = [
        golomb.encode(
            sorted_fingerprints[bounds[owner] : bounds[owner + 1]] - owner * span, span
        )
        for owner in owners
    ]
    return pa.record_batch(
        {
            "sender": np.full(len(owners), sender),
            "mailing": np.full(len(owners), mailing),
            "owner": first_owner + owners,
            "count": np.diff(bounds)[owners],
            "code": pa.array(payloads, pa.binary()),
        }
    )


def _decode_requests(
    requests: pa.Table, ranges: _FingerprintRanges
) -> list[np.ndarray]:
    payloads = zip(requests["code"].to_pylist(), requests["count"].to_pylist())
    return [golomb.decode(payload, count, ranges.span) for payload, count in payloads]


def _answers(
    requests: pa.Table, decoded: list[np.ndarray], repeated: np.ndarray
) -> pa.Table:
    bitmaps = pa.array(
        [
            np.packbits(isin_sorted(fingerprints, repeated)).tobytes()
            for fingerprints in decoded
        ]
    )
    return requests.select(["sender", "mailing", "owner", "count"]).append_column(
        "duplicates", bitmaps
    )


def _unpack_duplicate_bitmap(response: dict) -> np.ndarray:
    return np.unpackbits(
        np.frombuffer(response["duplicates"], np.uint8), count=response["count"]
    ).view(bool)
