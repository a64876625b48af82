"""Read and write indexed web archives (WARC 1.1).

Each record is a separate gzip member, and its offset, length, URL and digest are added to a Parquet
index as it is written. Readers filter the index, sort the matching entries by file and offset, and
fetch nearby records with a single byte-range read.

A file belongs to the archive only if the index references it. Spark commits index output only from
successful task attempts, so orphaned files from a lost executor are never read.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenkeel.llm.arrays import iter_rows
from evenkeel.llm.files import Folder, resolve_folder, create_output_folder
from evenkeel.operators.joins import lookup_join
from evenkeel.operators.topk import bottom_k_per_key
from evenkeel.sizing import task_count
from evenkeel.workspace import materialize

_METADATA_SCHEMA = "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint"
_INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"
_RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"
_LOCATION_COLUMNS = ("file", "offset", "length")

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_HEADER_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")
_UNKNOWN_URL = "about:invalid"
_GZIP_WBITS = 31
_MAX_RECORDS_PER_FILE = 100_000
_MAX_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class Archive:
    """A folder with WARC files in ``records`` and their index in ``index``."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
        max_file_bytes: int = 1 << 30,
        compression_level: int = 1,
    ) -> "Archive":
        """Write a record for each row of ``page_id``, ``url`` and ``html`` to an empty folder.

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of
        at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a
        response record and the rest become revisit records that refer to it. Null ids sort last,
        and all rows tied for the smallest id are responses. Spaces and control characters in a URL
        are percent-encoded in the record but not in the index.
        """
        spark = pages.sparkSession
        create_output_folder(spark, path)
        folder = create_output_folder(spark, f"{path}/records")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            captures = iter_rows(batches)
            for first_capture in captures:
                filename = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                entries = []
                with folder.create(filename) as file:
                    for capture in chain([first_capture], captures):
                        record = _format_record(capture, capture.pop("payload"), date)
                        offset = file.tell()
                        length = file.write(
                            zlib.compress(record, compression_level, _GZIP_WBITS)
                        )
                        entries.append(
                            capture
                            | {"file": filename, "offset": offset, "length": length}
                        )
                        if (
                            file.tell() >= max_file_bytes
                            or len(entries) == _MAX_RECORDS_PER_FILE
                        ):
                            break
                yield pa.RecordBatch.from_pylist(entries, index_schema)

        index = _build_captures(pages, min_revisit_bytes).mapInArrow(
            write_files, _INDEX_SCHEMA
        )
        index.write.parquet(f"{path}/index")
        return cls(spark, path)

    def index(self) -> DataFrame:
        """Return each record's metadata and location without reading the WARC files."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def records(self, condition: Column | str = "true") -> DataFrame:
        """Read and parse the records whose index entries satisfy ``condition``.

        Revisit records have no payload. A payload that does not match its digest raises an error.
        """
        return self._read(self.index().where(condition).select(*_LOCATION_COLUMNS))

    def pages(self, condition: Column | str = "true") -> DataFrame:
        """Read the matching pages as written, resolving each revisit to its response's HTML."""
        resolved = resolve_revisits(
            self.index().where(condition), self.index(), _LOCATION_COLUMNS
        )
        records = self._read(resolved.select("page_id", "url", *_LOCATION_COLUMNS))
        return records.selectExpr("page_id", "url", "string(payload) AS html")

    def _read(self, entries: DataFrame) -> DataFrame:
        """Fetch the record at each entry's location. Entry columns override the parsed values."""
        folder = resolve_folder(self.spark, f"{self.path}/records")
        schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            records, buffered_bytes = [], 0
            for entry, gzip_member in _fetch_records(folder, iter_rows(batches)):
                record = zlib.decompress(gzip_member, _GZIP_WBITS)
                records.append(_parse_record(record) | entry)
                buffered_bytes += len(record)
                if buffered_bytes >= _MAX_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

        # Salt with a row hash to avoid skew when many revisits refer to the same response.
        partition_keys = ["file", "offset", xxhash64(*entries.columns)]
        partitioned = entries.repartitionByRange(task_count(entries), *partition_keys)
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_records, _RECORD_SCHEMA
        )


def resolve_revisits(
    records: DataFrame, originals: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each revisit's ``columns`` with those of its response record in ``originals``."""
    responses = originals.where("record_type = 'response'").select(
        col("page_id").alias("refers_to"), "payload_digest", *columns
    )
    join_keys = ["refers_to", "payload_digest"]
    lookup = bottom_k_per_key(responses, join_keys, columns, 1).drop("place")
    revisits = records.where("record_type = 'revisit'").drop(*columns)
    resolved = lookup_join(revisits, lookup, join_keys, "left")
    return records.where("record_type = 'response'").unionByName(resolved)


def coalesce_ranges(
    entries: Iterable[dict], max_gap: int = 64 << 10, max_span: int = 4 << 20
) -> Iterator[list[dict]]:
    """Group one file's entries, sorted by offset, so that each group needs one byte-range read.

    Reading through a gap of up to ``max_gap`` bytes is assumed to be cheaper than another request.
    """
    group, end = [], 0
    for entry in entries:
        new_end = entry["offset"] + entry["length"]
        exceeds_gap = entry["offset"] - end > max_gap
        is_full = len(group) == _MAX_RECORDS_PER_FILE
        if group and (
            exceeds_gap or is_full or new_end - group[0]["offset"] > max_span
        ):
            yield group
            group = []
        group.append(entry)
        end = new_end
    if group:
        yield group


def _fetch_records(
    folder: Folder, entries: Iterable[dict]
) -> Iterator[tuple[dict, memoryview]]:
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with folder.open(filename) as file:
            for group in coalesce_ranges(file_entries):
                start, last = group[0]["offset"], group[-1]
                buffer = memoryview(
                    file.read_at(last["offset"] + last["length"] - start, start)
                )
                for entry in group:
                    yield entry, buffer[entry["offset"] - start :][: entry["length"]]


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, payload digest and WARC record type."""
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    ).withColumn("payload_digest", sha2("payload", 256))
    by_digest = payloads.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    digest_stats = by_digest.agg(
        F.min("page_id").alias("first_id"), count("*").alias("copies")
    )
    duplicates = materialize(
        digest_stats.where("copies > 1").drop("copies"), "repeated-payloads"
    )
    return lookup_join(payloads, duplicates, ["payload_digest"], "left").selectExpr(
        "* EXCEPT (first_id)",
        "if(page_id <=> first_id, NULL, first_id) AS refers_to",
        "if(refers_to IS NULL, 'response', 'revisit') AS record_type",
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_record(capture: dict, payload: bytes, date: str) -> bytes:
    page_id = capture["page_id"]
    url = capture["url"]
    digest = capture["payload_digest"]
    target_uri = (
        _UNKNOWN_URL
        if url is None
        else _UNSAFE_HEADER_CHAR_PATTERN.sub(lambda m: quote(m[0]), url)
    )
    fields = {
        "WARC-Type": capture["record_type"],
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if capture["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(capture["refers_to"], digest)
        fields["Refers-To-Page-ID"] = capture["refers_to"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == _UNKNOWN_URL
            else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }
