import gzip
import hashlib
import re
import zlib

import pytest
from pyspark import TaskContext

from evenkeel.llm.files import resolve_folder
from evenkeel.llm.warc import Archive, coalesce_ranges
from tests.compare import assert_same_rows
from tests.llm.corpus import create_df, prose, with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
HOT = "<p>hot</p>" * 20
JUST_LARGE = "é" * 50
JUST_SMALL = "x" * 99
# The header-injection URL and the page that mimics a WARC record are synthetic test data.
PAGES = [
    *((n, f"http://example.com/{n}", HOT) for n in range(20, 50)),
    *(
        (n, "http://example.com/é", html)
        for n, html in enumerate([JUST_LARGE, JUST_SMALL] * 2)
    ),
    (4, None, None),
    (5, "", ""),
    (6, "http://example.com/a b\r\nWARC-Type: revisit", "WARC/1.1\r\n\r\n\x00\r\n\r\n"),
    (7, "http://example.com/long", prose(0, 500_000)),
    (20, "http://example.com/20", HOT),
    (None, "http://example.com/anonymous", HOT),
]
REFERS_TO = {2: 0, None: 20} | dict.fromkeys(range(21, 50), 20)


@pytest.fixture(scope="module")
def folder(splitting, tmp_path_factory):
    path = tmp_path_factory.mktemp("archive")
    pages = with_clashing_columns(create_df(splitting, PAGES, SCHEMA))
    Archive.write(pages, str(path), max_file_bytes=1500)
    return path


def test_pages_round_trip(session, folder):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(Archive(session, str(folder)).pages(), expected)


def test_duplicates_of_at_least_100_bytes_are_revisits_without_payload(spark, folder):
    def build_expected_record(page_id, html):
        digest = hashlib.sha256(html.encode()).hexdigest()
        if page_id in REFERS_TO:
            return page_id, "revisit", digest, REFERS_TO[page_id], None
        return page_id, "response", digest, None, html.encode()

    expected = [
        build_expected_record(page_id, html or "") for page_id, _, html in PAGES
    ]
    assert_same_rows(Archive(spark, str(folder)).records().drop("url"), expected)


def test_revisit_resolves_payload_from_filtered_out_response(spark, folder):
    selected = Archive(spark, str(folder)).pages("url LIKE '%/33'")
    assert_same_rows(selected, [(33, "http://example.com/33", HOT)])


def test_files_are_valid_warc_and_index_covers_every_byte(spark, folder):
    headers, end_offsets = [], {}
    for entry in (
        Archive(spark, str(folder)).index().orderBy("file", "offset").collect()
    ):
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        member = (folder / "records" / entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
        assert header.startswith(b"WARC/1.1\r\n") and body.startswith(
            b"HTTP/1.1 200 OK\r\n"
        )
        assert body[int(headers[-1]["Content-Length"]) :] == b"\r\n\r\n"
    assert end_offsets == {
        file.name: file.stat().st_size for file in (folder / "records").iterdir()
    }
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids


def test_coalesce_ranges_respects_max_gap_and_max_span():
    entries = [
        {"offset": offset, "length": 10}
        for offset in (0, 10, 10, 25, 41, 51, 61, 71, 81)
    ]
    groups = coalesce_ranges(entries, max_gap=5, max_span=40)
    offsets = [[entry["offset"] for entry in group] for group in groups]
    assert offsets == [[0, 10, 10, 25], [41, 51, 61, 71], [81]]


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    pages = create_df(spark, [(1, "http://example.com/", "honest")], SCHEMA)
    archive = Archive.write(pages, str(tmp_path), compression_level=0)
    (file,) = (tmp_path / "records").iterdir()
    # Simulate payload corruption.
    corrupted = gzip.decompress(file.read_bytes()).replace(b"honest", b"forged")
    file.write_bytes(zlib.compress(corrupted, 0, 31))
    with pytest.raises(Exception, match="does not match its digest"):
        archive.records().collect()


def test_failed_task_attempt_leaves_no_visible_file(spark, tmp_path):
    target = resolve_folder(spark, str(tmp_path))

    def write(batches):
        attempt = TaskContext.get().attemptNumber()
        with target.create(f"attempt-{attempt}") as file:
            file.write(b"begun")
            if not attempt:
                raise OSError("lost")
        yield from batches

    spark.range(1, numPartitions=1).mapInArrow(write, "id bigint").collect()
    assert [file.name for file in tmp_path.glob("attempt-*")] == ["attempt-1"]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert Archive.write(create_df(spark, [], SCHEMA), str(tmp_path)).pages().isEmpty()
