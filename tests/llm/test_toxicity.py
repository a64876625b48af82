import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm import queries
from evenkeel.llm.block_max import BlockMaxIndex, SparseVector
from evenkeel.llm.terms import term_counts
from evenkeel.llm.toxicity import score_toxicity
from tests.llm.corpus import (
    documents,
    create_df,
    edge_case_rows,
    prose,
    read_parquet_rows,
    with_clashing_columns,
)

# Synthetic insults used as test data.
INSULTS = ["grobnax", "grobnik", "zwarf", "quibbet"]


def scores(session, rows, labels, **options):
    labels_df = with_clashing_columns(
        create_df(session, labels, "doc_id bigint, toxic int")
    )
    return score_toxicity(documents(session, rows), labels_df, **options).collect()


def sparse(row):
    return SparseVector(np.flatnonzero(row), row[row > 0])


@pytest.mark.parametrize("k", [1, 7, 2000])
def test_index_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (1100, 30)) * (rng.random((1100, 30)) < 0.1)
    matrix = matrix[matrix.any(axis=1)].astype(float)
    matrix[::3] = matrix[0]
    indexed = matrix[100:]
    query_vectors = matrix[:100]
    index = BlockMaxIndex.build(list(map(sparse, indexed)), 30, block_size=8)
    for query in query_vectors:
        cosines = (
            indexed @ query / np.linalg.norm(indexed, axis=1) / np.linalg.norm(query)
        )
        top_k = np.argsort(-cosines.round(12), kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        indices, similarities = index.search(sparse(query), k)
        assert indices.tolist() == top_k.tolist()
        assert similarities == pytest.approx(cosines[top_k])


def test_search_prunes_blocks_with_low_upper_bound():
    vectors = [sparse(np.array([1.0, n])) for n in range(1000)]
    index = BlockMaxIndex.build(vectors, 2, block_size=10)
    corrupted_index = index._replace(
        weights=np.where(index.owners < 50, index.weights, 99.0)
    )
    assert corrupted_index.search(sparse(np.array([1.0, 0.0])), 3)[0].tolist() == [
        0,
        1,
        2,
    ]


def test_term_counts_extracts_lowercase_words_and_stems():
    vocabulary, *triples = term_counts(
        pa.array(["“ÉTÉS—étés” x_y", "", "!?", "Abcdef x"])
    )
    actual = {
        (row, vocabulary[term].as_py()): count for row, term, count in zip(*triples)
    }
    last_doc_counts = Counter((3, term) for term in ("abcdef", "abcd*", "abcde*", "x"))
    assert actual == {(0, "étés"): 2, (0, "x"): 1, (0, "y"): 1, **last_doc_counts}


def test_detects_insults_at_any_position_using_only_text(session):
    def make_text(n):
        return " ".join(
            [prose(n, 50), *random.Random(n).choices(INSULTS, k=0 if n % 5 else 3)]
        )

    unseen = [
        (1, f"{prose(1, 50_000)} Zwarf, QUIBBET!"),
        (2, "you grobnoodle"),
        (3, make_text(1000)),
    ]
    rows = [*((n, make_text(n)) for n in range(1000, 1500)), *unseen]
    rows += [(None, text) for _, text in edge_case_rows()]
    labels = [(n, int(n % 5 == 0)) for n in range(1000, 1400)]
    labels += [(1000, 0), (1001, 0), (1002, None), (None, 1), (9999, 1)]
    scored_rows = scores(session, rows, labels, max_examples=300)
    assert Counter(row.doc_id for row in scored_rows) == Counter(n for n, _ in rows)
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == {
        1,
        2,
        3,
        *range(1000, 1500, 5),
    }

    by_id = {row.doc_id: row for row in scored_rows}
    assert by_id[3][1:] == by_id[1000][1:]
    assert by_id[2].evidence_terms == ["grob*", "grobn*"]
    assert [(n.example_id % 5, n.toxic) for n in by_id[1].neighbours] == [(0, True)] * 5
    assert by_id[None].score < 0.05 and not by_id[None].neighbours


@pytest.mark.parametrize("labels", [[], [(3, 0), (4, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    assert [row.score for row in scores(spark, edge_case_rows(), labels)] == [0] * len(
        edge_case_rows()
    )


def test_scores_are_constant_without_non_toxic_examples(spark):
    (score,) = {row.score for row in scores(spark, edge_case_rows(), [(3, 1), (4, 1)])}
    assert 0.5 < score < 1


def test_empty_input_returns_no_scores(spark):
    assert scores(spark, [], [(1, 1)]) == []


def test_held_out_scores_on_sample_corpus_are_accurate_and_calibrated(
    spark, large_tables
):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(large_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, large_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic = np.array([labels[row.doc_id] for row in held_out])
    predicted, score = np.array([(row.predicted, row.score) for row in held_out]).T
    assert predicted[toxic == 1].mean() > 0.8 and toxic[predicted == 1].mean() > 0.95
    assert (
        np.mean((score - toxic) ** 2) < 0.02
        and abs(score.mean() - toxic.mean()) < 0.015
    )
