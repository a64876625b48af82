import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from evenkeel.llm import tiles
from evenkeel.llm.jaccard import JaccardJoin
from evenkeel.llm.shingles import bitmap, fold_bitmaps, overlap, shingle_sets
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, prose

WORDS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "a\0",
    "abcdefgh",
    "abcdefghi",
    "abcdefgh" * 3,
    " ",
    "\n",
    "\x0b",
]
TEXTS = st.lists(st.sampled_from(WORDS), max_size=25).map(" ".join)


def get_shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent=75):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(rows):
    sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if components[left] is not components[right] and meets_jaccard_threshold(
            sets[left], sets[right]
        ):
            merged = components[left] | components[right]
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
    member_ids = [{rows[i][0] for i in component} - {None} for component in components]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, sets, member_ids)
    ]


def make_near_duplicates():
    """Generate near-duplicates around the threshold, similarity chains and shared-prefix texts."""
    rng, texts = random.Random(5), []
    for cluster, (n_words, n_copies) in enumerate(
        [(12, 10), (60, 70), (150, 30), (700, 8)]
    ):
        for _ in range(n_copies):
            words = prose(10 + cluster, n_words).split()
            for _ in range(rng.randrange(2 + n_words // 30)):
                words[rng.randrange(n_words)] = f"edit{rng.randrange(5)}"
            texts.append(" ".join(words[rng.choice([0, 0, 1, n_words // 8]) :]))
    stream = prose(20, 500).split()
    texts += [" ".join(stream[start : start + 100]) for start in range(0, 400, 13)]
    texts += [" ".join(prose(21, 300).split()[: int(8 * 1.17**n)]) for n in range(22)]
    texts += [f"{prose(22, 80)} {prose(100 + n, n)}" for n in range(1, 40)]
    rng.shuffle(texts)
    return list(enumerate(texts, start=1000))


@given(TEXTS, TEXTS, st.integers(1, 5))
def test_hashing_preserves_overlap_and_bitmaps_bound_difference(left, right, width):
    expected = [get_shingles(text, width) for text in (left, right)]
    hashed = list(shingle_sets(pa.array(["skipped", left, right])[1:], width))
    assert list(map(len, hashed)) == list(map(len, expected))
    if all(expected):
        assert overlap(*hashed) == len(expected[0] & expected[1])
    first, second = fold_bitmaps([bitmap(shingles) for shingles in hashed])
    assert np.bitwise_count(first ^ second).sum() <= len(expected[0] ^ expected[1])


def test_bitmaps_of_different_widths_tightly_bound_difference():
    hashes = np.random.default_rng(0).integers(1 << 63, size=1100, dtype=np.uint64)
    signatures = [bitmap(hashes), bitmap(hashes[:1000])]
    first, second = fold_bitmaps(signatures)
    assert len(signatures[0]) == 2 * len(signatures[1])
    assert 80 < np.bitwise_count(first ^ second).sum() <= 100


@pytest.mark.parametrize(
    ("session_name", "join"),
    [
        ("spark", JaccardJoin()),
        ("splitting", JaccardJoin(tile_shingles=400, sketch_bits=4)),
    ],
)
def test_components_match_brute_force(request, session_name, join):
    rows = [*edge_case_rows(), *make_near_duplicates()]
    actual = join.components(
        documents(request.getfixturevalue(session_name), rows)
    ).toArrow()
    expected = brute_force_components(rows)
    assert_same_rows(actual.select(["doc_id", "n_shingles", "component_id"]), expected)
    representatives = [row for row in actual.to_pylist() if row["kept"]]
    assert all(row["doc_id"] == row["component_id"] for row in representatives)
    # One doc_id has two unrelated texts, so two components share a component_id.
    assert len(representatives) == len({component for _, _, component in expected}) + 1


@pytest.mark.parametrize(("width", "percent"), [(5, 75), (2, 40)])
def test_links_between_distinct_shingle_sets_appear_once(spark, width, percent):
    rows = [(0, None), *make_near_duplicates()]
    first_ids = {}
    for doc_id, text in rows[1:]:
        first_ids.setdefault(get_shingles(text, width), doc_id)
    expected = [
        (first_ids[left], first_ids[right], len(left & right) / len(left | right))
        for left, right in combinations(first_ids, 2)
        if meets_jaccard_threshold(left, right, percent)
    ]
    links, members = JaccardJoin(width, percent, tile_shingles=900).links(
        documents(spark, rows)
    )
    assert_same_rows(links, expected)
    assert_same_rows(
        members, [(n, first_ids.get(get_shingles(text, width))) for n, text in rows]
    )


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    text_specs = [(1, 404), (1, 304), (2, 404), (2, 303)]
    rows = [(n, prose(seed, n_words)) for n, (seed, n_words) in enumerate(text_specs)]
    actual = (
        JaccardJoin()
        .components(documents(spark, rows))
        .select("n_shingles", "component_id")
    )
    assert_same_rows(actual, [(400, 0), (300, 0), (400, 2), (299, 3)])


def test_large_component_is_paired_only_with_other_components_in_cell(spark):
    members_df = spark.range(10_000).selectExpr(
        "0L AS block",
        "0 AS band",
        "id AS node",
        "least(id, 5) AS label",
        "0.01D AS weight",
    )
    tile_sizes_df = (
        tiles.build_cross_slice_tiles(members_df).groupBy("down", "across").count()
    )
    ((total_rows, max_tile_rows),) = collect_rows(
        tile_sizes_df.agg(F.sum("count"), F.max("count"))
    )
    assert total_rows < 11_000 and max_tile_rows < 200


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).isEmpty()
