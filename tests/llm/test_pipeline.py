from collections import Counter

import pytest

import corpus_pipeline
from evenkeel.llm import stages
from evenkeel.sources.tables import table_path
from evenkeel.workspace import materialize
from tests.llm.corpus import documents, edge_case_rows, prose

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ei ber tz"}


def count_doc_ids(docs):
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_processes_previous_stage_output(spark):
    langs = enumerate(list(SYLLABLES) * 30)
    valid_rows = [
        (n, prose(n, 120, SYLLABLES[lang]), lang, f"s{n % 4}") for n, lang in langs
    ]
    undetermined_rows = [(100, None, "aa", "s0"), (101, "12 34 !?", None, None)]
    duplicates = [
        (102, valid_rows[0][1].replace(" ", "\n "), "aa", "s1"),
        valid_rows[1],
    ]
    near_duplicates = [
        (103, f"{valid_rows[2][1]} kalo", "aa", None),
        (104, valid_rows[3][1].upper(), "bb", "s2"),
    ]
    docs = documents(
        spark, [*valid_rows, *undetermined_rows, *duplicates, *near_duplicates]
    )

    outputs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused"), name))
    _, lang_filtered_df, exact_deduped_df, near_deduped_df, mixed_df, packed_df = (
        outputs
    )
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    assert count_doc_ids(lang_filtered_df) == Counter([*range(60), 1, 102, 103, 104])
    assert count_doc_ids(exact_deduped_df) == Counter([*range(60), 103, 104])
    assert count_doc_ids(near_deduped_df) == Counter(range(60))
    assert (
        count_doc_ids(mixed_df).total() == 90
        and max(count_doc_ids(mixed_df).values()) == 2
    )
    assert count_doc_ids(packed_df.filter("piece = 0")) == count_doc_ids(mixed_df)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (stages.drop_exact_copies, [1, 100, None]),
        (stages.drop_near_copies, [5, 6, 100, None]),
    ],
)
def test_deduplication_stages_keep_one_row_per_group(spark, stage, dropped):
    docs = documents(spark, edge_case_rows())
    assert count_doc_ids(stage(spark, docs, "unused")) == count_doc_ids(docs) - Counter(
        dropped
    )


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    report = corpus_pipeline.prepare(spark, str(tmp_path), f"{tmp_path}/pieces")
    packed_df = spark.read.parquet(f"{tmp_path}/pieces")
    assert report.figures["sequences"] == len(
        {row.sequence_id for row in packed_df.collect()}
    )
    assert set(count_doc_ids(packed_df)) == (
        {3, 4, 7, *range(9, 15), 100, None} if rows else set()
    )
