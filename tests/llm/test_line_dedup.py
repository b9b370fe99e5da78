import random
from collections import defaultdict

import pytest

from cartlake.llm import line_dedup
from cartlake.llm.line_dedup import dedup_lines
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, nulls_last, generate_text

LOADED, SENT = {}, {"max_loaded_bytes": -1}
RNG = random.Random(0)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            "\n".join(
                [
                    "a line in all texts",
                    *(generate_text(RNG.randrange(300), 3) for _ in range(5)),
                ]
            ),
        )
        for n in range(80)
    ),
    (
        101,
        "Ten points\nnine only\néééééééééé\nééééééééé\nonly repeated here\nonly repeated here\n",
    ),
    (100, " \tTEN POINTS\r\nten points\nnine only\néééééééééé\nééééééééé"),
    (
        102,
        "\n\nÉÉÉÉÉÉÉÉÉÉ\n\x0bten points\x0c\n\N{NO-BREAK SPACE}ten points\nten points",
    ),
    (103, "a" * 200_000),
]


def brute_force(rows, min_documents=2) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ids_by_line[key].append(doc_id)
    duplicate_keys = [
        key
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 10 and len(ids) >= min_documents
    ]
    min_doc_ids = {
        key: min(doc_ids_by_line[key], key=nulls_last) for key in duplicate_keys
    }
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if min_doc_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
                "theirs",
                "theirs",
            )
        )
    return expected


@pytest.mark.parametrize(
    ("way", "min_documents"), [(LOADED, 2), (SENT, 2), (LOADED, 3)]
)
def test_keeps_duplicate_lines_only_in_lowest_doc_id(
    spark, monkeypatch, way, min_documents
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_LANE", 20)
    docs = documents(spark, ROWS)
    deduplicated_df = dedup_lines(docs, min_documents=min_documents, **way)
    assert deduplicated_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    expected = brute_force(ROWS, min_documents)
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "text", "n_lines", "n_dropped", "lines", "identity"
        ),
        expected,
    )


def test_brute_force_matches_known_results():
    expected = {row[0]: row[1:4] for row in brute_force(ROWS)}
    assert expected[101] == (
        "nine only\nééééééééé\nonly repeated here\nonly repeated here\n",
        7,
        2,
    )
    assert (
        expected[901] == ("", 1, 0)
        and expected[909] == ("", 1, 1)
        and expected[904][2] == 0
    )


@pytest.mark.parametrize("way", [LOADED, SENT])
@pytest.mark.parametrize("rows", [[], [(1, "nothing here is repeated")]])
def test_empty_index_drops_no_lines(spark, rows, way):
    assert (
        collect_rows(
            dedup_lines(documents(spark, rows), **way).select("doc_id", "text")
        )
        == rows
    )
