import hashlib
import re
from collections import defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from evenkeel.llm.digest_index import DigestIndex, text_digest
from tests.compare import assert_same_rows
from tests.inspection import physical_plan, count_shuffles
from tests.llm.corpus import documents, edge_case_rows


def run_deduplication(index, rows, **options):
    return index.deduplicate(documents(index.spark, rows), **options).drop("row_key")


def test_edge_case_deduplication_matches_python_reference(session, tmp_path):
    rows = [*edge_case_rows(), *((n, "the  hot\ntext") for n in range(200, 260))]
    ids_by_digest = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        normalised = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalised.encode()).hexdigest()].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(ids)
    ]
    assert_same_rows(
        run_deduplication(DigestIndex.open(session, str(tmp_path)), rows, steps=3),
        expected,
    )


def test_earlier_batch_takes_precedence_and_replay_is_idempotent(spark, tmp_path):
    run_deduplication(
        DigestIndex.open(spark, str(tmp_path), buckets=3), [(5, "old"), (6, "other")]
    )
    reopened = DigestIndex.open(spark.newSession(), str(tmp_path), buckets=99)
    assert reopened.buckets == 3
    for _ in range(2):
        actual = run_deduplication(reopened, [(1, "old"), (3, "new"), (2, "new")]).drop(
            "text_sha256"
        )
        assert_same_rows(actual, [(1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)])
        assert_same_rows(reopened.entries().select("keep_id"), [(2,), (5,), (6,)])


def test_index_is_sorted_and_not_shuffled_in_anti_join(spark, tmp_path):
    index = DigestIndex.open(spark, str(tmp_path), buckets=2)
    run_deduplication(index, [(n, str(n)) for n in range(50)])
    tables = [pq.read_table(urlparse(uri).path) for uri in index.entries().inputFiles()]
    assert len(tables) == 2 and all(
        table == table.sort_by("digest") for table in tables
    )

    texts_df = spark.range(40, 60).selectExpr("string(id) AS text")
    unseen_df = index.unseen(texts_df.select("text", text_digest().alias("digest")))
    assert re.search("SortMergeJoin.*LeftAnti", physical_plan(unseen_df))
    assert count_shuffles(unseen_df) == 1
    assert_same_rows(unseen_df.select("text"), [(str(n),) for n in range(50, 60)])


def test_compaction_writes_one_file_per_bucket_and_preserves_results(spark, tmp_path):
    index = DigestIndex.open(spark, f"{tmp_path}/grown", buckets=2)
    run_deduplication(index, [(n, str(n)) for n in range(90)], steps=3)
    for buckets in (2, 5):
        compacted = index.compacted(f"{tmp_path}/in-{buckets}", buckets)
        assert len(compacted.entries().inputFiles()) == buckets
        assert_same_rows(
            compacted.entries().select("keep_id"), [(n,) for n in range(90)]
        )
    actual = run_deduplication(compacted, [(100, "7"), (101, "new")]).select(
        "keep_id", "kept"
    )
    assert_same_rows(actual, [(7, False), (101, True)])
    assert len(index.entries().inputFiles()) == 6
    with pytest.raises(ValueError, match="not empty"):
        index.compacted(f"{tmp_path}/grown")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_deduplication(
        DigestIndex.open(spark, str(tmp_path)), [], steps=2
    ).isEmpty()
