"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Row = tuple[int | None, str | None]

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)

# Output and intermediate column names that could collide with columns in a caller's DataFrame.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "count",
    "document",
    "hit_words",
    "holder",
    "identity",
    "ids",
    "item_ids",
    "kept",
    "lines",
    "n_tokens",
    "N_Words",
    "predicted",
    "result",
    "_result",
    "row",
    "score",
    "secrets",
    "shard",
    "source",
    "toxic",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join(
        ("ba", "de", "fi", "go", "hu", "ka", "lé", "mi", "no", "ru")[int(digit)]
        for digit in str(word_id)
    )


EDGE_CASE_ROWS: list[Row] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, generate_text(904, 30)),
    (904, generate_text(904, 30)),
    (905, generate_text(905, 30)),
    (905, generate_text(906, 30)),
    (None, generate_text(905, 30)),
    (None, generate_text(907, 30)),
    (None, None),
    (
        -(2**63),
        "\0 nul \N{GRINNING FACE} \N{NO-BREAK SPACE}ÄÖ \N{IDEOGRAPHIC SPACE} end ",
    ),
    (2**62, generate_text(908, 150_000)),
    (909, "a" * 200_000),
]


def documents(
    spark: SparkSession, rows: Iterable[Row], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``rows``, adding a sentinel column for each conflicting column name."""
    rows = list(rows)
    columns = pa.array([row[0] for row in rows], pa.int64()), pa.array(
        [row[1] for row in rows], pa.string()
    )
    df = spark.createDataFrame(
        pa.table(list(columns), names=["doc_id", "text"])
    ).repartition(num_partitions)
    return df.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def nulls_last(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
