import re
from dataclasses import replace

import pyarrow as pa
import pytest

from cartlake.llm import decontamination
from cartlake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from cartlake.llm.words import PUNCTUATION_TRANSLATION, Words
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

LONG_ITEM = generate_text(1, 20)
BENCHMARK_ITEMS = [
    (10, LONG_ITEM),
    (9, LONG_ITEM.upper().replace("É", "é")),
    (9, "Short, item!"),
    (9, "short item"),
    (2, "single"),
    (None, "an item without an id"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Ça: {LONG_ITEM.replace(' ', ' -- ')}. Fin"),
    (2, " ".join(LONG_ITEM.split()[:12])),
    (3, " ".join(LONG_ITEM.split()[12:])),
    (4, f"{generate_text(4, 247)} {' '.join(LONG_ITEM.split()[5:18])}"),
    (5, f"{generate_text(5, 248)} {' '.join(LONG_ITEM.split()[5:18])}"),
    (6, "a SHORT\nitem, a single singles; an item without an id"),
    (7, f"{generate_text(7, 200_000)} single"),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    hits = set()
    item_ids = set()
    ngram_index = {}
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for pos in range(max(len(item_words) - 12, bool(item_words))):
            ngram_index.setdefault(item_words[pos], []).append(
                (item_id, item_words[pos : pos + 13])
            )
    for pos, word in enumerate(words):
        for item_id, ngram in ngram_index.get(word, ()):
            if words[pos : pos + len(ngram)] == ngram:
                hits.update(range(pos, pos + len(ngram)))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hits),
        sorted(map(str, item_ids - {None})),
        bool(hits) and 20 * len(hits) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*BENCHMARK_ITEMS))), names=["item_id", "text"])
    )


@pytest.mark.parametrize("parts", [{}, {"max_broadcast_text": 160}])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(
    spark, benchmark, parts
):
    contamination_df = find_contamination(documents(spark, ROWS), benchmark, **parts)
    expected = [brute_force(*row) for row in ROWS]
    assert (4, 260, 13, ["10", "9"], True) in expected and (
        5,
        261,
        13,
        ["10", "9"],
        False,
    ) in expected
    actual_df = contamination_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "hit_words"
    )
    assert_same_rows(actual_df, [(*row, "theirs") for row in expected])


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    contamination_df = find_contamination(
        documents(spark, [row for row in ROWS if row[0] in (1, 2, 3, 6, 901)], 1),
        benchmark,
    )
    texts = dict(ROWS)
    expected = [
        (1, "Ça: . Fin"),
        (2, texts[2]),
        (3, texts[3]),
        (6, "a , a  singles; "),
        (901, None),
    ]
    assert_same_rows(
        remove_contaminated_spans(contamination_df).select("doc_id", "text"), expected
    )
    assert_same_rows(
        drop_contaminated(contamination_df).select("doc_id"), [(2,), (3,), (901,)]
    )


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert (
        collect_rows(
            find_contamination(documents(spark, []), benchmark).select("n_hit")
        )
        == []
    )
    assert collect_rows(
        find_contamination(
            documents(spark, [(1, "single")]), benchmark.limit(0)
        ).select("n_hit")
    ) == [(0,)]


def test_ngram_matching_ignores_hash_collisions_and_cross_document_matches():
    ngram_index = decontamination._Windows.of(
        pa.table({"item_id": ["1"], "text": ["short item"]}), 13
    )
    words = Words([b"short", b"item short item"], PUNCTUATION_TRANSLATION)
    assert list(ngram_index.occurrences(words)) == [(1, 2, 4, [0])]
    assert (
        list(
            replace(
                ngram_index, normalised=ngram_index.normalised.replace(b"item", b"text")
            ).occurrences(words)
        )
        == []
    )
