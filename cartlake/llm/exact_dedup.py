"""Exact deduplication using a Golomb-coded fingerprint exchange.

The exchange proves most texts unique at a cost of a few bytes each. Only the remaining duplicate candidates are
shuffled. They are grouped by their normalised bytes, so fingerprint collisions never produce false duplicates.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, struct

from cartlake.llm.exchange import PartitionResponses, exchange_fingerprints
from cartlake.llm.keeping import filter_kept_rows
from cartlake.llm.storage import materialize
from cartlake.llm.tasks import (
    IDENTITY_FIELD,
    map_chunks,
    row_identity,
    to_utf8_bytes,
    text_or_empty,
)
from cartlake.llm.words import WHITE_SPACE
from cartlake.operators.skew import HotKeys

_SCREENED_SCHEMA = f"{IDENTITY_FIELD}, length long, text_sha256 string, suspect binary"


def find_exact_duplicates(
    docs_df: DataFrame, ignored_chars: bytes = WHITE_SPACE
) -> DataFrame:
    """Group exact duplicates and return ``doc_id, keep_id, group_size, kept, text_sha256`` for each input row.

    Texts are duplicates if they are identical after removing the ASCII characters in ``ignored_chars``;
    ``text_sha256`` is the hash of that normalised text. Each group keeps the row with the most code points, breaking
    ties by smallest id, nulls last.

    Null and empty texts are equal. Identical rows are treated like any other duplicates: each is counted, and exactly
    one row per group is ``kept``. Texts are compared in full regardless of length. Other columns are ignored, and
    empty input returns an empty result.
    """
    return _verdicts(docs_df, ignored_chars).select(
        "identity.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, ignored_chars: bytes = WHITE_SPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as ``kept``, with all their columns."""
    return filter_kept_rows(docs_df, _verdicts(docs_df, ignored_chars))


def _verdicts(docs_df: DataFrame, ignored_chars: bytes) -> DataFrame:
    row_count = docs_df.count()
    screened_df = materialize(
        _screen_duplicates(docs_df, ignored_chars, row_count).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    doc_id = col("identity.doc_id")
    is_candidate = col("is_suspect")
    candidates_df = screened_df.filter(is_candidate)
    best_row = F.min(
        struct(
            -col("length"),
            doc_id.isNull(),
            doc_id.alias("doc_id"),
            "identity.text_hash",
            "row",
        )
    )
    groups_df = (
        candidates_df.groupBy("text_sha256", "suspect")
        .agg(best_row.alias("best"), count("*").alias("group_size"))
        .drop("suspect")
    )
    members_df = candidates_df.select("identity", "row", "text_sha256")
    verified_df = HotKeys.find(members_df, ["text_sha256"], at_most=row_count).join(
        members_df, groups_df, ["text_sha256"]
    )
    is_kept = col("row") == col("best.row")
    return verified_df.select(
        "identity",
        col("best.doc_id").alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    ).union(
        screened_df.filter(~is_candidate).select(
            "identity", doc_id, lit(1), lit(True), "text_sha256"
        )
    )


def _screen_duplicates(
    docs_df: DataFrame, ignored_chars: bytes, row_count: int
) -> DataFrame:
    """Hash each row and flag duplicate candidates. ``suspect`` holds the normalised text, or null if proven unique."""

    def normalise_and_hash(
        chunk: pa.RecordBatch,
    ) -> tuple[list[bytes], list[bytes], np.ndarray]:
        texts = [text.translate(None, ignored_chars) for text in to_utf8_bytes(chunk)]
        digests = [hashlib.sha256(text).digest() for text in texts]
        return (
            texts,
            digests,
            np.frombuffer(b"".join(digest[:8] for digest in digests), np.uint64),
        )

    exchange = exchange_fingerprints(
        docs_df, lambda chunk: normalise_and_hash(chunk)[2], row_count
    )

    def screen_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[list]:
        responses = PartitionResponses(exchange)
        for chunk in chunks:
            texts, digests, hashes = normalise_and_hash(chunk)
            candidates = [
                None if is_unique else text
                for text, is_unique in zip(texts, responses.proven_unique(hashes))
            ]
            yield [
                chunk["identity"],
                pc.utf8_length(chunk["text"]),
                [digest.hex() for digest in digests],
                candidates,
            ]

    screened_df = map_chunks(
        docs_df.select(text_or_empty(), row_identity().alias("identity")),
        screen_partition,
        _SCREENED_SCHEMA,
    )
    return screened_df.withColumn("is_suspect", col("suspect").isNotNull())
