"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Each shard maps its distinct line hashes to slots with a perfect hash and stores three arrays indexed by slot: the
fingerprint, the document count and the smallest document id. This costs 20.5 bytes per repeated line. Lines unique
to one document are not stored; the fingerprint check rejects them on lookup.

If the index fits within the configured size limit, each worker loads it from shared storage and probes it without a
shuffle. Otherwise the probes (128-bit hashes) are shuffled to their shards. Both strategies produce the same result,
and neither joins on line text.
"""

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cartlake.llm.arrays import lengths_to_offsets, offsets_to_run_ids, run_sums
from cartlake.llm.perfect_hash import PerfectHash
from cartlake.llm.storage import (
    choose_partition_count,
    read_folder,
    materialize,
    write_table,
)
from cartlake.llm.tasks import (
    IDENTITY_FIELD,
    annotate,
    stateless_task,
    kept_on_worker,
    map_chunks,
    row_identity,
    unique_column_name,
    to_utf8_bytes,
    text_or_empty,
)

KEYS_PER_SHARD = 1 << 20
BYTES_PER_KEY = 21
PROBES_PER_LANE = 1 << 20

_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_KEY_SCHEMA = "high long, low long, holder long"
_SHARD_SCHEMA = "shard long, level_sizes array<long>, bits binary, fingerprints binary, counts binary, holders binary"
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


def dedup_lines(
    docs: DataFrame,
    min_length: int = 10,
    min_documents: int = 2,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove repeated lines from ``text`` and add ``n_lines`` (the original line count) and ``n_dropped``.

    A line's key is the line with surrounding whitespace stripped and A-Z lowercased. If a key has at least
    ``min_length`` code points and occurs in at least ``min_documents`` rows, only the smallest id keeps its lines.

    A null or empty text counts as one empty line and is returned empty. Rows sharing an id are treated alike, so
    duplicate rows do not remove lines from each other. Null ids sort last. Texts and lines are never truncated.
    Other columns pass through unless an output column has the same name. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A line repeats only if two documents hold it at least.")
    repeated = materialize(_find_repeated_keys(docs, min_length))
    key_count = repeated.count()
    shard_count = choose_partition_count(docs, key_count, KEYS_PER_SHARD)
    repeated = repeated.withColumn("shard", pmod("high", lit(shard_count)))
    index_path = write_table(
        repeated.groupBy("shard").applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    prober = _ShardProber(index_path, shard_count, min_length, min_documents)
    return (
        prober.in_place(docs)
        if key_count * BYTES_PER_KEY <= max_loaded_bytes
        else prober.at_shards(docs)
    )


@dataclass(frozen=True)
class _Shard:
    perfect_hash: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @classmethod
    def load(cls, row: dict) -> "_Shard":
        return cls(
            PerfectHash(row["level_sizes"], row["bits"]),
            np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["counts"], np.uint32),
            np.frombuffer(row["holders"], np.int64),
        )

    def drops(
        self, keys: np.ndarray, holders: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given their hashed ``keys`` and document ids (``holders``)."""
        slots = self.perfect_hash.slots(keys)
        in_index = (slots >= 0) & (self.fingerprints[slots] == keys[:, 1])
        return (
            in_index
            & (self.counts[slots] >= min_documents)
            & (self.holders[slots] != holders)
        )


class _ChunkLines:
    """A chunk's lines, with the indices (``places``), ``rows`` and hashed ``keys`` of those meeting ``min_length``."""

    def __init__(self, chunk: pa.RecordBatch, min_length: int) -> None:
        self.texts = to_utf8_bytes(chunk)
        self.offsets = _line_offsets(self.texts)
        keys = [line.strip() for line in b"\n".join(self.texts).lower().split(b"\n")]
        long_enough = [
            len(key) >= 4 * min_length
            or len(key.decode(errors="replace")) >= min_length
            for key in keys
        ]
        digests = b"".join(map(xxhash.xxh3_128_digest, compress(keys, long_enough)))
        self.keys = np.frombuffer(digests, np.uint64).reshape(-1, 2)
        self.places = np.flatnonzero(long_enough)
        self.rows = offsets_to_run_ids(self.offsets)[self.places]
        self.holders = chunk["holder"].to_numpy()[self.rows]


@dataclass(frozen=True)
class _ShardProber:
    index: str
    shard_count: int
    min_length: int
    min_documents: int

    def in_place(self, docs: DataFrame) -> DataFrame:
        return annotate(
            docs,
            stateless_task(self._probe_loaded),
            _RESULT_SCHEMA,
            [text_or_empty(), _owner_doc_id()],
        )

    def at_shards(self, docs: DataFrame) -> DataFrame:
        """Shuffle probes to their shards. Shards skewed by frequent lines are replicated, with ``lane`` as the salt."""
        texts = docs.select(
            text_or_empty(), _owner_doc_id(), row_identity().alias("identity")
        )
        probes = map_chunks(
            texts,
            stateless_task(self._probes),
            f"{_KEY_SCHEMA}, {IDENTITY_FIELD}, line long",
        )
        probes = materialize(
            probes.withColumn("shard", pmod("high", lit(self.shard_count)))
        )
        salt_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(F.count("*") / PROBES_PER_LANE).alias("lanes")
            )
        )
        salt = pmod(xxhash64("identity", "line", spark_partition_id()), col("lanes"))
        shards = (
            docs.sparkSession.read.schema(_SHARD_SCHEMA)
            .parquet(self.index)
            .join(salt_counts, "shard")
        )
        shards = shards.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        ).drop("lanes")
        identity_col = unique_column_name(docs, "identity")
        lines_col = unique_column_name(docs, "lines")
        lines_to_drop = materialize(
            probes.join(salt_counts, "shard")
            .withColumn("lane", salt)
            .drop("lanes")
            .groupBy("shard", "lane")
            .cogroup(shards.groupBy("shard", "lane"))
            .applyInArrow(
                lambda shard_probes, shard: self._answer(shard_probes, shard),
                f"{IDENTITY_FIELD}, line long",
            )
            .groupBy(col("identity").alias(identity_col))
            .agg(collect_set("line").alias(lines_col))
        )
        joined = docs.withColumn(identity_col, row_identity()).join(
            lines_to_drop, identity_col, "left"
        )
        inputs = [text_or_empty(), col(lines_col).alias("lines")]
        return annotate(
            joined, stateless_task(_drop_listed_lines), _RESULT_SCHEMA, inputs
        ).drop(identity_col, lines_col)

    def _probe_loaded(self, chunk: pa.RecordBatch) -> list:
        lines = _ChunkLines(chunk, self.min_length)
        shards = _load_index(self.index)
        shard_ids = lines.keys[:, 0].view(np.int64) % self.shard_count
        drop_mask = np.zeros(lines.offsets[-1], bool)
        for shard_id in shards.keys() & set(shard_ids.tolist()):
            idx = np.flatnonzero(shard_ids == shard_id)
            drop_mask[lines.places[idx]] = shards[shard_id].drops(
                lines.keys[idx], lines.holders[idx], self.min_documents
            )
        return _remove_lines(lines.texts, drop_mask, lines.offsets)

    def _probes(self, chunk: pa.RecordBatch) -> list:
        lines = _ChunkLines(chunk, self.min_length)
        line_numbers = lines.places - lines.offsets[lines.rows]
        return [
            *lines.keys.view(np.int64).T,
            lines.holders,
            chunk["identity"].take(lines.rows),
            line_numbers,
        ]

    def _answer(self, probes: pa.Table, shard: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probes), bool)
        for row in shard.to_pylist():
            drop_mask = _Shard.load(row).drops(
                _extract_keys(probes), probes["holder"].to_numpy(), self.min_documents
            )
        return probes.select(["identity", "line"]).filter(drop_mask)


def _owner_doc_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("holder")


def _find_repeated_keys(docs: DataFrame, min_length: int) -> DataFrame:
    def get_distinct_keys_per_row(chunk: pa.RecordBatch) -> list:
        lines = _ChunkLines(chunk, min_length)
        order = np.lexsort([*lines.keys.T, lines.rows])
        is_first = np.ones(len(order), bool)
        is_first[1:] = np.diff(lines.keys[order], axis=0).any(axis=1) | (
            np.diff(lines.rows[order]) != 0
        )
        return [
            *lines.keys[order[is_first]].view(np.int64).T,
            lines.holders[order[is_first]],
        ]

    return (
        map_chunks(
            docs.select(text_or_empty(), _owner_doc_id()),
            stateless_task(get_distinct_keys_per_row),
            _KEY_SCHEMA,
        )
        .groupBy("high", "low")
        .agg(F.count("*").alias("documents"), F.min("holder").alias("holder"))
        .filter(col("documents") > 1)
    )


def _build_shard(repeated: pa.Table) -> pa.Table:
    keys = _extract_keys(repeated)
    perfect_hash = PerfectHash.build(keys)
    order = np.argsort(perfect_hash.slots(keys))
    counts = (
        repeated["documents"]
        .to_numpy()
        .clip(max=np.iinfo(np.uint32).max)
        .astype(np.uint32)
    )
    return pa.table(
        {
            "shard": repeated["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "fingerprints": [keys[order, 1].tobytes()],
            "counts": [counts[order].tobytes()],
            "holders": [repeated["holder"].to_numpy()[order].tobytes()],
        }
    )


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["high"].to_numpy(), table["low"].to_numpy()]).view(
        np.uint64
    )


@kept_on_worker
def _load_index(folder: str) -> dict[int, _Shard]:
    """Load the index shards, cached once per worker."""
    return {row["shard"]: _Shard.load(row) for row in read_folder(folder)}


def _line_offsets(texts: list[bytes]) -> np.ndarray:
    return lengths_to_offsets([text.count(b"\n") + 1 for text in texts])


def _drop_listed_lines(chunk: pa.RecordBatch) -> list:
    texts = to_utf8_bytes(chunk)
    offsets = _line_offsets(texts)
    drop_mask = np.zeros(offsets[-1], bool)
    for start, line_numbers in zip(offsets, chunk["lines"].to_pylist()):
        drop_mask[start + np.array(line_numbers or [], np.int64)] = True
    return _remove_lines(texts, drop_mask, offsets)


def _remove_lines(
    texts: list[bytes], drop_mask: np.ndarray, offsets: np.ndarray
) -> list:
    drop_counts = run_sums(drop_mask, offsets)
    cleaned_texts = [
        (
            b"\n".join(compress(text.split(b"\n"), ~drop_mask[start:end]))
            if count
            else text
        )
        for text, count, (start, end) in zip(texts, drop_counts, pairwise(offsets))
    ]
    return [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        np.diff(offsets),
        drop_counts,
    ]
