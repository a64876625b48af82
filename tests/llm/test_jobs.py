import numpy as np
import pytest
from tokenizers import Tokenizer

from evenkeel.catalog import get_public_functions
from evenkeel.llm import jobs
from evenkeel.llm.__main__ import main
from evenkeel.llm.tokens import resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, create_df, prose


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, rows, schema=DOCUMENT_SCHEMA):
        create_df(spark, rows, schema).write.parquet(f"{tmp_path}/{name}")
        return f"{tmp_path}/{name}"

    return write_table


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.mark.parametrize("job", get_public_functions([jobs.__name__]))
def test_every_job_has_cli_command_with_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "usage: evenkeel.llm" in capsys.readouterr().out


def test_restores_filtered_pages_from_archive_and_extracts_text(
    spark, stored, tmp_path, output
):
    article = prose(0, 60)
    html = f"<nav><a href='/'>Home</a></nav><article><p>{article}</p></article>"
    rows = [(n, f"https://example.org/{n}", html) for n in range(3)]
    pages_path = stored("pages", rows, "page_id bigint, url string, html string")
    archive_path = f"{tmp_path}/archive"
    restored_path = f"{tmp_path}/restored"
    assert jobs.archive_pages(spark, pages_path, archive_path).figures == {
        "records": 3,
        "revisits": 2,
    }
    assert (
        main(
            ["restore-pages", archive_path, restored_path, "--where", "url LIKE '%/2'"]
        )
        == 0
    )
    texts_df = jobs.extract_text(spark, restored_path, output).rows
    assert_same_rows(texts_df.select("page_id", "text"), [(2, article)])


def test_removes_indexed_and_near_duplicates_from_new_batch(
    spark, stored, tmp_path, output
):
    index_path = f"{tmp_path}/index"
    deduped_path = f"{tmp_path}/fresh"
    jobs.drop_known_copies(
        spark, stored("first", [(9, "old text")]), index_path, deduped_path
    )
    compacted_path = f"{tmp_path}/compact"
    assert jobs.compact_index(spark, index_path, compacted_path).figures == {
        "digests": 1
    }
    second_batch_path = stored(
        "second", [(1, "old  text"), (2, prose(0, 50)), (3, prose(0, 51))]
    )
    report = jobs.drop_known_copies(
        spark, second_batch_path, compacted_path, deduped_path
    )
    assert report.figures == {"documents": 3, "kept": 2}
    assert_same_rows(
        jobs.drop_near_copies(spark, deduped_path, output).rows.select("doc_id"), [(2,)]
    )


def test_models_train_on_one_table_and_score_another(spark, stored, output):
    syllables = {"aa": "ka lo mi ne su", "bb": "sch ung ei ber tz"}
    # "grobnax" is a made-up toxic word.
    rows = [
        (n, prose(n, 40, syllables[lang]) + ("" if n % 5 else " grobnax"), lang)
        for n, lang in enumerate(list(syllables) * 100)
    ]
    labelled_path = stored("labelled", rows)
    unlabelled_path = stored(
        "unlabelled", [(1, prose(-999, 40, syllables["bb"])), (2, "42")]
    )
    languages_df = jobs.identify_languages(
        spark, unlabelled_path, labelled_path, output
    ).rows
    assert_same_rows(
        languages_df.select("doc_id", "lang_pred"), [(1, "bb"), (2, "und")]
    )

    label_rows = [(n, int(n % 5 == 0)) for n in range(150)]
    labels_path = stored("labels", label_rows, "doc_id bigint, toxic int")
    toxic_df = jobs.rate_toxicity(
        spark, labelled_path, labels_path, output
    ).rows.filter("score > 0.5")
    assert_same_rows(toxic_df.select("doc_id"), [(n,) for n in range(0, 200, 5)])


def test_vector_search_selects_queries_by_predicate(spark, stored, output):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])]
    vectors_path = stored("vectors", rows, "vec_id bigint, embedding array<float>")
    actual = jobs.search_vectors(spark, vectors_path, "vec_id = 1", output, k=1).rows
    assert_same_rows(actual, [(1, 1, 2, 256 * 128)])


def test_schedule_moves_source_to_end_of_output(spark, stored, output):
    rows = [(n, prose(n, 10), None, "books" if n < 20 else None) for n in range(40)]
    docs_path = stored("documents", rows)
    mixed_df = jobs.mix_sources(spark, docs_path, output, '{"books": [0, 0, 4]}').rows
    in_file_order = mixed_df.orderBy(
        "_metadata.file_name", "_metadata.row_index"
    ).collect()
    assert sorted(row.doc_id for row in in_file_order) == list(range(40))
    assert {row.source for row in in_file_order[:10]} == {None}
    for invalid_schedule in ("[1]", '{"books": 1}', '{"books": ["1", "2"]}', "{"):
        with pytest.raises(ValueError, match="JSON object"):
            jobs.mix_sources(spark, docs_path, output, invalid_schedule)


def test_packed_sequences_and_shards_contain_all_tokens(
    spark, stored, tmp_path, output
):
    rows = [(n, prose(n, 3 * n)) for n in range(12)]
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text for _, text in rows]
    )
    expected = sorted(
        token for encoding in encodings for token in (*encoding.ids, 50256)
    )
    docs_path = stored("documents", rows)
    sequences = jobs.pack_sequences(
        spark, docs_path, tokenizer_path, 50256, output, length=64
    ).rows.collect()
    assert (
        sorted(np.frombuffer(b"".join(row.ids for row in sequences), "<u4")) == expected
    )
    report = jobs.write_shards(
        spark, docs_path, tokenizer_path, 50256, f"{tmp_path}/shards", length=64
    )
    assert report.figures == {"tokens": len(expected), "shards": 1}
