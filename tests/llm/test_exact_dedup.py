import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, length, lpad, when

from cartlake.llm import exchange
from cartlake.llm.arrays import mix64
from cartlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cartlake.llm.tasks import annotate
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, nulls_last, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id, 8)) for doc_id in range(100)),
    *((doc_id, "the same text") for doc_id in range(100, 160)),
    (200, "the\x0bsame  text\n"),
    (199, " thesame\ttext\r\n"),
    (201, "The same text"),
    (202, "the\N{NO-BREAK SPACE}same text"),
    (203, "ééé"),
    (204, "é é é"),
]


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    expected = []
    for key, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), nulls_last(row[0])))
        digest = hashlib.sha256(key.encode()).hexdigest()
        expected += [
            (*row, group[0][0], len(group), rank == 0, digest)
            for rank, row in enumerate(group)
        ]
    return expected


@pytest.mark.parametrize("spare_bits", [0, exchange.SPARE_BITS])
def test_finds_exact_duplicates_despite_fingerprint_collisions(
    spark, tiny_lanes, monkeypatch, spare_bits
):
    monkeypatch.setattr(exchange, "SPARE_BITS", spare_bits)
    expected = [
        (doc_id, *dedup_fields) for doc_id, _, *dedup_fields in brute_force(ROWS)
    ]
    assert (100, 199, 62, False) in [row[:4] for row in expected]
    assert_same_rows(find_exact_duplicates(documents(spark, ROWS)), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "identity"),
        [(*r[:2], "theirs") for r in brute_force(ROWS) if r[4]],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_exact_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "fan_out",
    [exchange.MOST_MESSAGES_PER_MAILING, 3],
    ids=["directly", "by two relays"],
)
def test_exchange_is_compact_and_finds_most_unique_hashes_without_false_positives(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(exchange, "MOST_MESSAGES_PER_MAILING", fan_out)

    def compute_hashes(batch):
        return mix64(batch["text"].cast("uint64").to_numpy())

    def flag_unique(batches):
        responses = exchange.PartitionResponses(exchange_result)
        return ([responses.proven_unique(compute_hashes(batch))] for batch in batches)

    def count_proven_unique(docs) -> dict:
        is_duplicate = col("text").cast("long") < 30_000
        return dict(
            collect_rows(
                annotate(docs, flag_unique, "proven boolean")
                .groupBy(is_duplicate)
                .agg(count_if("proven"))
            )
        )

    key = (
        when(col("id") < 20_000, 0)
        .when(col("id") < 30_000, col("id") % 5000)
        .otherwise(col("id"))
    )
    docs = spark.range(90_000, numPartitions=3).select(
        lpad(key.cast("string"), 60, "0").alias("text")
    )
    exchange_result = exchange.exchange_fingerprints(
        docs, compute_hashes, expected=90_000, at_once=5000
    )
    sent_totals = np.array(
        collect_rows(
            spark.read.parquet(exchange_result.messages).select("count", length("code"))
        )
    ).sum(axis=0)
    assert sent_totals[0] < 70_010 and sent_totals[1] < 2 * sent_totals[0]

    original_counts = count_proven_unique(docs)
    repartitioned_counts = count_proven_unique(docs.repartition(3))
    assert original_counts[True] == repartitioned_counts[True] == 0
    assert repartitioned_counts[False] < 59_500 < original_counts[False]
