import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import queries
from evenkeel.llm.packing import assemble_sequences, pack
from evenkeel.llm.patterns import enumerate_patterns, fit_patterns, plan_packing
from evenkeel.llm.stages import PACKING_TOKENIZER
from evenkeel.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    create_df,
    edge_case_rows,
    read_parquet_rows,
    with_clashing_columns,
)


def count_sequences(placements, capacity):
    """Count the sequences in a list of ``(sequence, offset, length)`` placements.

    Also assert that each sequence is contiguous and fits within ``capacity``.
    """
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity):
    placements, ranks = [], defaultdict(list)
    for run in plan_packing(
        np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    ):
        for i in range(run.n_pieces):
            sequence, position = divmod(i, run.per_sequence)
            offset = run.first_offset + position * run.length
            placements.append((run.first_sequence + sequence, offset, run.length))
            ranks[run.length].append(run.first_rank + i)
    assert ranks == {length: list(range(n)) for length, n in Counter(lengths).items()}
    return count_sequences(placements, capacity)


def expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 40).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_plan_assigns_each_chunk_once(case):
    lengths, capacity = case
    assert count_planned_sequences(lengths * 5, capacity) <= 2 * math.ceil(
        5 * sum(lengths) / capacity
    )


def test_fit_patterns_reaches_least_squares_optimum():
    histogram = np.array([0, *np.random.default_rng(0).integers(1, 1000, 24)], float)
    patterns, repeats = fit_patterns(histogram)
    residuals = (
        (histogram - np.bincount(patterns.ravel(), repeats.repeat(3), 25))
        * np.arange(25)
        / 24
    )
    assert residuals[enumerate_patterns(24)].sum(axis=1).max() < 0.1
    assert np.abs(residuals[patterns].sum(axis=1)).max() < 0.1


def test_pattern_packing_outperforms_best_fit():
    # Best-fit packing would pair the longest chunks and need 1,167 sequences.
    assert count_planned_sequences([44, 30, 26] * 1000, 100) <= 1001


@pytest.mark.parametrize("capacity", [2048, 5000])
def test_realistic_lengths_need_minimal_padding(capacity):
    samples = np.random.default_rng(0).lognormal(math.log(capacity / 3), 0.9, 30_000)
    lengths = (samples.astype(int) % capacity + 1).tolist()
    assert count_planned_sequences(lengths, capacity) < 1.003 * sum(lengths) / capacity


def test_edge_case_documents_round_trip_through_packing(session):
    rows = edge_case_rows()
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    packed_df = pack(
        tokenize_into_pieces(documents(session, rows), tokenizer_path, 0, 64), 64
    )
    expected = list(expected_chunks(rows, 64))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    count_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length")), 64
    )
    unpacked = [
        (doc_id, chunk.tobytes())
        for _, doc_ids, lengths, ids in assemble_sequences(packed_df).collect()
        for doc_id, chunk in zip(
            doc_ids, np.split(np.frombuffer(ids, "<u4"), np.cumsum(lengths))
        )
    ]
    assert Counter(unpacked) == Counter((chunk[0], chunk[-1]) for chunk in expected)


def test_sample_corpus_packing_is_near_optimal(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_tables, "documents")
    ]
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in expected_chunks(rows, 2048)
    ]
    actual = queries.packed_pieces(spark, medium_tables).toArrow()
    assert_same_rows(actual.drop_columns(["sequence_id", "offset"]), expected)
    n_sequences = count_sequences(
        collect_rows(actual.select(["sequence_id", "offset", "length"])), 2048
    )
    assert n_sequences <= math.ceil(sum(chunk[3] for chunk in expected) / 2048) + 1


def test_pack_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    def build_packed_df(partitions):
        df = with_clashing_columns(
            create_df(spark, zip(range(300)), "doc_id bigint", partitions)
        )
        return pack(df.withColumn("length", df.doc_id % 7 + 1), 10)

    assert build_packed_df(1).filter("row = 'extra' AND `a.b` = 'extra'").count() == 300
    assert_same_rows(build_packed_df(2), collect_rows(build_packed_df(5)))


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack(
            create_df(spark, [(1, 0, length)], "doc_id bigint, piece int, length int"),
            10,
        )


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        create_df(spark, [], "doc_id bigint, piece int, length int"), 10
    ).isEmpty()
