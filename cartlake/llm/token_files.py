"""Store token ids as fixed-length sequences in Arrow stream files that training jobs can memory-map.

An output folder contains shards in ascending ``doc_id`` order and a Parquet ``manifest``, which is written last:

- ``tokens-N.arrows``: batches of fixed-size lists. ``input_ids`` holds the concatenated documents. ``attention_mask``
  is false for padding in the shard's last sequence, and ``document_start`` marks the first token of each document.
- ``documents-N.arrows``: ``doc_id, n_tokens`` in the same order.

The manifest stores each batch's byte offset, allowing random access to a sequence without reading or copying others.
"""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, spark_partition_id, xxhash64

from cartlake import files
from cartlake.llm.arrays import lengths_to_offsets, pack
from cartlake.llm.pretokens import CachedEncoder
from cartlake.llm.storage import resolve_arrow_path, qualify_path, read_folder
from cartlake.llm.tasks import kept_on_worker, map_chunks, to_utf8_bytes, text_or_empty
from cartlake.llm.vocabularies import JsonTokenizer, PieceTokenizer, TokenizerFile
from cartlake.operators.skew import get_shuffle_partitions

_SHARD_SCHEMA = (
    "shard int, n_documents long, n_tokens long, n_sequences long, sequence_length int, sequences_per_batch int, "
    "batch_offsets array<long>"
)
_DOCUMENT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. ``end_id`` is appended to every document and is also the padding token."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    layout: SequenceLayout,
    shards: int | None = None,
) -> None:
    """Tokenize all documents into a new ``folder`` on shared storage, by default one shard per shuffle partition.

    A null or empty text encodes to just the end token. Long texts span multiple sequences. Duplicate rows are all
    written; ties on id are broken by text hash, and null ids sort last. Other columns are ignored, and empty input
    produces an empty manifest. Task retries are idempotent, and each file is written atomically.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    tokenizer_file = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer_path))
    sort_keys = [asc_nulls_last("doc_id"), "text_hash"]
    sorted_docs = (
        docs.select(
            text_or_empty(),
            col("doc_id").cast("long"),
            spark_partition_id().alias("source"),
        )
        .withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(
            shards or get_shuffle_partitions(docs), *sort_keys, "source"
        )
        .sortWithinPartitions(*sort_keys)
    )
    manifest = map_chunks(
        sorted_docs,
        partial(_write_shard, qualify_path(spark, folder), tokenizer_file, layout),
        _SHARD_SCHEMA,
    )
    # The unpartitioned window is safe because it processes only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` from the token files, using one task per shard.

    ``start`` is the document's global token offset, excluding padding. ``ids`` are little-endian 32-bit integers.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    shards = manifest.repartitionById(n_partitions, "shard").select(
        lit(qualify_path(spark, folder)).alias("folder"), "*"
    )

    def read_shards(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for row in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
            yield from _Shard(**row).documents()

    return map_chunks(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenSequences:
    """Random access to a folder's sequences without Spark. On local disk, ids are views of memory-mapped files."""

    def __init__(self, folder: str) -> None:
        rows = sorted(read_folder(f"{folder}/manifest"), key=lambda row: row["shard"])
        self._shards = [_Shard(folder, **row) for row in rows]
        self._firsts = [0, *accumulate(shard.n_sequences for shard in self._shards)]

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, index: int) -> dict[str, np.ndarray]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard_index = bisect_right(self._firsts, index) - 1
        return self._shards[shard_index].sequence(index - self._firsts[shard_index])


@dataclass(frozen=True)
class _Shard:
    folder: str
    shard: int
    n_documents: int
    n_tokens: int
    n_sequences: int
    sequence_length: int
    sequences_per_batch: int
    batch_offsets: list[int]
    start: int

    def sequence(self, index: int) -> dict[str, np.ndarray]:
        batch_index, row = divmod(index, self.sequences_per_batch)
        with self._open("tokens") as source:
            schema = pa.ipc.open_stream(source).schema
            source.seek(self.batch_offsets[batch_index])
            batch = pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)
        return {
            name: batch[name][row].values.to_numpy(zero_copy_only=False)
            for name in schema.names
        }

    def documents(self) -> Iterator[list]:
        with (
            self._open("documents") as doc_source,
            self._open("tokens") as token_source,
        ):
            token_batches = (
                batch["input_ids"].flatten().to_numpy()
                for batch in pa.ipc.open_stream(token_source)
            )
            start, buffered_ids = self.start, np.zeros(0, "<u4")
            for doc_batch in pa.ipc.open_stream(doc_source):
                offsets, parts = lengths_to_offsets(doc_batch["n_tokens"].to_numpy()), [
                    buffered_ids
                ]
                n_missing = offsets[-1] - len(buffered_ids)
                while n_missing > 0:
                    parts.append(next(token_batches))
                    n_missing -= len(parts[-1])
                ids, buffered_ids = np.split(np.concatenate(parts), offsets[-1:])
                yield [
                    doc_batch["doc_id"],
                    start + offsets[:-1],
                    doc_batch["n_tokens"],
                    pack(ids, offsets),
                ]
                start += offsets[-1]

    def _open(self, kind: str) -> pa.NativeFile:
        filesystem, folder = resolve_arrow_path(self.folder)
        return filesystem.open_input_file(f"{folder}/{_file_name(kind, self.shard)}")


class _SequenceWriter:
    """Packs a stream of token ids into fixed-length sequences and writes them in batches."""

    def __init__(
        self, sink: pa.NativeFile, layout: SequenceLayout, dtype: np.dtype
    ) -> None:
        self._sink, self._layout = sink, layout
        self._ids = np.zeros(0, dtype)
        self._is_start = np.zeros(0, bool)
        # Write an empty batch to emit the schema first, so every recorded offset points to a record batch.
        empty_batch = self._batch(0)
        self._stream = pa.ipc.new_stream(sink, empty_batch.schema)
        self._stream.write_batch(empty_batch)
        self.batch_offsets: list[int] = []

    def add(self, ids: np.ndarray, document_starts: np.ndarray) -> None:
        is_start = np.zeros(len(ids), bool)
        is_start[document_starts] = True
        self._ids, self._is_start = np.concatenate([self._ids, ids]), np.concatenate(
            [self._is_start, is_start]
        )
        tokens_per_batch = (
            self._layout.sequence_length * self._layout.sequences_per_batch
        )
        while len(self._ids) >= tokens_per_batch:
            self._write(tokens_per_batch)

    def close(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._stream.close()

    def _write(self, n_tokens: int) -> None:
        self.batch_offsets.append(self._sink.tell())
        self._stream.write_batch(self._batch(n_tokens))
        self._ids, self._is_start = self._ids[n_tokens:], self._is_start[n_tokens:]

    def _batch(self, n_tokens: int) -> pa.RecordBatch:
        length = self._layout.sequence_length
        padding = (0, -n_tokens % length)
        columns = {
            "input_ids": np.pad(
                self._ids[:n_tokens], padding, constant_values=self._layout.end_id
            ),
            "attention_mask": np.pad(np.ones(n_tokens, bool), padding),
            "document_start": np.pad(self._is_start[:n_tokens], padding),
        }
        return pa.record_batch(
            {
                name: pa.FixedSizeListArray.from_arrays(columns[name], length)
                for name in columns
            }
        )


def _write_shard(
    folder: str,
    file: Broadcast,
    layout: SequenceLayout,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    shard = TaskContext.get().partitionId()
    n_documents = 0
    n_tokens = 0
    tokenizer, encoder, dtype = _worker_state(file.value, layout.end_id)
    with (
        _open_atomic_output(folder, _file_name("tokens", shard)) as token_sink,
        _open_atomic_output(folder, _file_name("documents", shard)) as doc_sink,
        pa.ipc.new_stream(doc_sink, _DOCUMENT_SCHEMA) as doc_writer,
    ):
        sequence_writer = _SequenceWriter(token_sink, layout, dtype)
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder(*tokenizer.cut(to_utf8_bytes(chunk)))
            lengths = np.diff(offsets) + 1
            sequence_writer.add(
                np.insert(ids, offsets[1:], layout.end_id),
                lengths_to_offsets(lengths)[:-1],
            )
            doc_writer.write_batch(
                pa.record_batch([chunk["doc_id"], lengths], schema=_DOCUMENT_SCHEMA)
            )
            n_documents, n_tokens = n_documents + len(lengths), n_tokens + int(
                lengths.sum()
            )
        sequence_writer.close()
    counts = n_documents, n_tokens, -(-n_tokens // layout.sequence_length)
    manifest_row = (
        shard,
        *counts,
        layout.sequence_length,
        layout.sequences_per_batch,
        sequence_writer.batch_offsets,
    )
    yield [[value] for value in manifest_row]


@contextmanager
def _open_atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to ``name`` on success."""
    filesystem, folder = resolve_arrow_path(folder)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        yield sink
    filesystem.move(temp_path, f"{folder}/{name}")


def _file_name(kind: str, shard: int) -> str:
    return f"{kind}-{shard:06d}.arrows"


@kept_on_worker
def _worker_state(
    file: TokenizerFile, end_id: int
) -> tuple[JsonTokenizer | PieceTokenizer, CachedEncoder, np.dtype]:
    tokenizer = file.open()
    dtype = np.dtype("<u2" if max(tokenizer.size, end_id + 1) <= 1 << 16 else "<u4")
    return tokenizer, CachedEncoder(tokenizer.encode, dtype), dtype
