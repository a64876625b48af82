from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenkeel.llm import queries
from evenkeel.llm.feistel import Permutation
from evenkeel.llm.queries import SHARD_END_ID, SHARD_TOKENIZER
from evenkeel.llm.token_shards import TokenShards
from evenkeel.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows


def write(docs, output_dir, **options):
    options = {"sequence_length": 100, "sequences_per_shard": 64, "key": 3} | options
    tokenizer_path = resolve_tokenizer_path(SHARD_TOKENIZER)
    return TokenShards.write(
        docs, str(output_dir), tokenizer_path, SHARD_END_ID, **options
    )


def read_shard_bytes(shard_dir):
    return [file.read_bytes() for file in sorted(shard_dir.glob("shard-*.bin"))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("shards") / "with space"
    write(documents(spark, edge_case_rows()), path)
    return path


@given(st.integers(0, 600), st.integers())
def test_permutation_is_bijective_and_round_trips(size, key):
    slots = Permutation(size, key).forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert Permutation(size, key).backward(slots).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations_on_large_domain():
    indices = np.arange(10_000)
    slots = [Permutation(5 * 10**12, key).forward(indices) for key in (1, 2)]
    correlations = np.corrcoef([indices, *slots, np.roll(slots[0], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_raw_shard_files_contain_all_documents(spark, folder):
    shards = TokenShards.open(spark, str(folder))
    layout = shards.layout
    files = read_shard_bytes(folder)
    assert len(files) > 16 and {len(file) for file in files[:-1]} == {64 * 100 * 2}
    by_slot = np.frombuffer(b"".join(files), "<u2").reshape(-1, 100)
    stream = by_slot[layout.permutation.forward(np.arange(len(by_slot)))].ravel()
    assert set(stream[layout.n_tokens - 1 :]) == {SHARD_END_ID}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(SHARD_TOKENIZER))
    tokenizer.encode_special_tokens = True
    doc_spans = shards.documents().collect()
    assert sum(span.n_tokens for span in doc_spans) == layout.n_tokens
    assert Counter(
        (n, *stream[start : start + size]) for n, start, size in doc_spans
    ) == Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, SHARD_END_ID)
        for n, text in edge_case_rows()
    )


@pytest.mark.parametrize("slot", [0, 64, 100, 10**9])
def test_reading_resumes_at_any_slot(spark, folder, slot):
    shards = TokenShards.open(spark, str(folder))
    files = read_shard_bytes(folder)
    rows = shards.sequences(slot).collect()
    assert [row.slot for row in rows] == list(range(slot, shards.layout.n_sequences))
    assert all(row.ids == files[row.shard][row.byte_offset :][:200] for row in rows)


def test_shards_are_independent_of_row_order_partitioning_and_waves(
    splitting, folder, tmp_path
):
    write(documents(splitting, edge_case_rows()[::-1], partitions=5), tmp_path, waves=1)
    assert read_shard_bytes(tmp_path) == read_shard_bytes(folder)


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(ValueError, match="not empty"):
        write(documents(spark, []), folder)


def test_detects_truncated_shard(spark, tmp_path):
    shards = write(documents(spark, [(1, "some words")]), tmp_path)
    (tmp_path / shards.layout.file_of(0)).write_bytes(b"cut")
    with pytest.raises(Exception, match="does not have the size"):
        shards.sequences().collect()


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write(documents(spark, []), tmp_path).sequences().isEmpty()
    assert not read_shard_bytes(tmp_path)


def test_every_sample_corpus_sequence_is_assigned_a_slot(spark, small_tables):
    rows = queries.training_shards(spark, small_tables).collect()
    sequence_ids = [row.sequence_id for row in rows]
    assert [row.slot for row in rows] == sorted(sequence_ids) != sequence_ids
    assert sum(row.n_tokens != 2048 for row in rows) <= 1
