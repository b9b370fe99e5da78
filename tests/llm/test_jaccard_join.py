import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm.arrays import lengths_to_offsets
from cartlake.llm.jaccard_join import JaccardJoin, SimilarityConfig
from cartlake.llm.prefix_filter import Cell, ceil_fraction
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_last,
    generate_text,
    deterministic_settings,
)


def generate_near_duplicates(seed: int, num_texts: int, num_words: int) -> list[str]:
    """Generate near duplicates, each by substituting, deleting or inserting a word in an earlier text."""
    rng = random.Random(seed)
    texts = [generate_text(seed, num_words).split()]
    while len(texts) < num_texts:
        text, pos = rng.choice(texts), rng.randrange(num_words)
        texts.append(
            [
                *text[:pos],
                *[f"new{rng.randrange(5)}"] * rng.randrange(3),
                *text[pos + 1 :],
            ]
        )
    return [" ".join(text) for text in texts]


NUMBERS = [str(number) for number in range(400)]
TEXTS = [
    *generate_near_duplicates(1, 90, 60),
    *(
        text
        for seed in range(2, 12)
        for text in generate_near_duplicates(seed, 5, 20 * seed)
    ),
    *(
        f"{generate_text(0, 40)} {generate_text(seed, seed % 9)}"
        for seed in range(100, 130)
    ),
    *(" ".join(NUMBERS[start : start + 60]) for start in range(100, 300, 4)),
    *(" ".join(NUMBERS[:num_words]) for num_words in (23, 20, 19)),
    *["one and the same text in many rows"] * 40,
    *(
        "short text",
        "SHORT\x0b text ",
        "short",
        "text short",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
    ),
]
ROWS = [*zip(random.Random(0).sample(range(900), len(TEXTS)), TEXTS), *EDGE_CASE_ROWS]


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force(shingle_size: int, threshold: Fraction):
    rows = sorted(ROWS, key=lambda row: nulls_last(row[0]))
    sets, roots, edges = (
        [shingles(text, shingle_size) for _, text in rows],
        list(range(len(rows))),
        {},
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap) >= threshold
        ):
            edges[a, b] = overlap / (len(sets[a]) + len(sets[b]) - overlap)
            merged_roots = {roots[a], roots[b]}
            roots = [
                min(merged_roots) if root in merged_roots else root for root in roots
            ]
    first_seen = [
        sets.index(shingle_set) if shingle_set else row
        for row, shingle_set in enumerate(sets)
    ]
    ids = [doc_id for doc_id, _ in rows]
    components = [
        (ids[row], len(sets[row]), ids[roots[row]], ids[first_seen[row]])
        for row in range(len(rows))
    ]
    degrees = [
        (ids[row], sum(row in edge for edge in edges)) for row in range(len(rows))
    ]
    pairs = [
        (ids[a], ids[b], jaccard)
        for (a, b), jaccard in edges.items()
        if (first_seen[a], first_seen[b]) == (a, b)
    ]
    return components, degrees, pairs, [rows[row] for row in set(roots)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 0.85, sets_per_strip=4), SimilarityConfig()]
)
def test_components_pairs_and_deduplicated_rows_match_brute_force(spark, similarity):
    components, degrees, pairs, expected_rows = brute_force(
        similarity.shingle_words, similarity.fraction
    )
    docs = documents(spark, ROWS)
    join = JaccardJoin(docs, similarity)
    assert similarity.threshold in [jaccard for _, _, jaccard in pairs]
    assert_same_rows(join.pairs(), pairs)
    assert_same_rows(join.link_counts(), degrees)
    assert_same_rows(join.components(), components)
    deduplicated_df = join.without_near_copies()
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_avoids_all_pairs_comparison_for_large_clusters_and_templated_pages(
    spark, configure
):
    """The cluster has 50 million edges. The templated pages share 37 of 43 shingles, just below the threshold."""
    configure("spark.cartlake.rowsPerLane", "2000")
    duplicate_expr = f"concat('{generate_text(0, 40)} ', least(id, 10000))"
    template_expr = f"concat('{generate_text(1, 40)}', repeat(' x ' || id, 4))"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"if(id < 20000, {duplicate_expr}, {template_expr}) AS text"
    )
    components_df = (
        JaccardJoin(docs, SimilarityConfig(sets_per_strip=50))
        .components()
        .drop("n_shingles")
    )
    expected = [
        (n, 0, min(n, 10_000)) if n < 20_000 else (n, n, n) for n in range(30_000)
    ]
    assert sorted(collect_rows(components_df)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, generate_text(2, 50))]])
def test_unmatched_rows_form_singleton_components(spark, rows):
    components_df = (
        JaccardJoin(documents(spark, rows))
        .components()
        .select("doc_id", "component_id", "set_id")
    )
    assert_same_rows(components_df, [(doc_id,) * 3 for doc_id, _ in rows])


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 13), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
def test_filters_emit_each_matching_pair_exactly_once_across_cells(sets, threshold):
    """Each set is represented as (elements that other sets may share, count of elements unique to it)."""
    sets = sorted(sets, key=lambda entry: len(entry[0]) + entry[1])
    sizes = np.array([len(shared) + num_unique for shared, num_unique in sets])
    offsets = lengths_to_offsets([len(entry[0]) for entry in sets])
    keys = np.array([key for shared, _ in sets for key in sorted(shared)])
    ends = offsets[1:] - ceil_fraction(sizes, threshold) + 1
    prefixes = np.concatenate(
        [np.arange(start, end) for start, end in zip(offsets, ends)]
    )
    actual = [
        (match_index, set_index, overlap)
        for bucket in range(3)
        for set_index, *matches in Cell(keys, offsets, sizes, threshold).links(
            prefixes[keys[prefixes] % 3 == bucket]
        )
        for match_index, overlap in zip(*matches)
    ]
    overlaps = [
        (a, b, len(sets[a][0] & sets[b][0]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    assert sorted(actual) == [
        (a, b, n)
        for a, b, n in overlaps
        if n >= threshold * int(sizes[a] + sizes[b] - n)
    ]
