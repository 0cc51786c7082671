"""Write web pages to WARC 1.1 archives, and read archives into a DataFrame of records."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, octet_length, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm import files
from fitloom.llm.batches import SLICE_BYTES, slice_text_batches
from fitloom.llm.rows import left_join_unique, deduplicate_by_key, with_group_totals
from fitloom.runtime import ScratchSpace, qualified

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("start_line", pa.string()),
        (
            "fields",
            pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
        ),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)

_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


@dataclass(frozen=True)
class CrawlConfig:
    """Settings for archiving pages. Record ids derive from `name` and page ids, so reruns write identical records."""

    name: str
    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    max_file_bytes: int = 2**30
    compression_level: int = 1

    def record_id(self, page_id: int, record_type: str) -> str:
        """Return the id of a page's "request", "response" or "metadata" record."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.name}/{page_id}/{record_type}').urn}>"


def write_archives(pages: DataFrame, output_dir: str, config: CrawlConfig) -> DataFrame:
    """Archive each page as a request, a response and a metadata record, and return the file manifest.

    Each record is a separate gzip member. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the smallest `page_id` gets the response record and the others get revisit records
    that refer to it. This step shuffles digests rather than payloads.

    A null `html` becomes an empty payload, long payloads are not truncated, and a null `url` becomes
    `urn:page:<page_id>`. `deduplicate_by_key` drops rows with a null id and keeps one row per id.
    Other columns are ignored, and empty input produces no files.
    """
    spark = pages.sparkSession
    output_dir = qualified(spark, output_dir)
    normalized = pages.selectExpr(
        "CAST(page_id AS long) AS page_id",
        "make_valid_utf8(coalesce(url, concat('urn:page:', page_id))) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    )
    hashed = deduplicate_by_key(normalized, "page_id").withColumn(
        "digest", sha2("payload", 256)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches, "payload")
        )
        for first_row in rows:
            yield pa.RecordBatch.from_pylist(
                [_write_file(output_dir, chain([first_row], rows), config)]
            )

    with ScratchSpace(spark) as scratch:
        candidates = scratch.stage(
            hashed.where(octet_length("payload") >= config.min_revisit_bytes).drop(
                "payload"
            )
        )
        grouped = with_group_totals(
            candidates,
            ["digest"],
            "page_id",
            original=(F.min, struct("page_id", "url")),
        )
        revisits = scratch.stage(
            grouped.where("page_id != original.page_id").select("page_id", "original")
        )
        joined = left_join_unique(hashed, revisits, "page_id")
        return files.commit_manifest(
            joined.mapInArrow(
                write_partition, "name string, n_pages long, n_bytes long"
            ),
            output_dir,
        )


def read_records(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per record from the archives in a directory's manifest, falling back to all `*.warc[.gz]`.

    Files are streamed, one per task. `fields` holds a record's HTTP headers or WARC fields, and
    `payload_digest` is the SHA-256 of the payload as read. A truncated or malformed file yields the
    records before the error, followed by a "damaged" record with the error message in `start_line`.
    If `with_payloads` is false, the `payload` column is omitted but its size and digest are kept.
    """
    schema = (
        RECORD_SCHEMA
        if with_payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    input_dir = qualified(spark, input_dir)
    if files.has_manifest(spark, input_dir):
        archives = files.read_manifest(spark, input_dir).select(
            concat(lit(f"{input_dir}/"), "name").alias("path")
        )
    else:
        archives = spark.read.load(
            input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
        ).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        records, buffered_bytes = [], 0
        for record in chain.from_iterable(map(_read_file, paths)):
            records.append(record)
            buffered_bytes += 1024 + record.get("payload_bytes", 0)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return files.repartition_by_file(archives).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _write_file(output_dir: str, pages: Iterable[dict], config: CrawlConfig) -> dict:
    name = f"{files.new_file_name()}.warc.gz"
    n_pages = 0
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>",
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    with files.create_file(output_dir, name) as sink:
        n_bytes = sink.write(
            _record(
                headers,
                _encode_fields({"software": "fitloom", "isPartOf": config.name}),
                config,
            )
        )
        for page in pages:
            n_bytes += sink.write(_build_page_records(page, config))
            n_pages += 1
            if n_bytes >= config.max_file_bytes:
                break
    return {"name": name, "n_pages": n_pages, "n_bytes": n_bytes}


def _build_page_records(page: dict, config: CrawlConfig) -> bytes:
    """Serialize a page's three records. The request and metadata link to the response via `WARC-Concurrent-To`."""
    page_id = page["page_id"]
    payload = page["payload"]
    uri = quote(page["url"], _URI_PUNCTUATION)
    response_id = config.record_id(page_id, "response")
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": response_id,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _encode_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    if original := page["original"]:
        payload = b""
        response_headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": config.record_id(original["page_id"], "response"),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
        }

    def build_concurrent_record(
        warc_type: str, content_type: str, block: bytes
    ) -> bytes:
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": config.record_id(page_id, warc_type),
            "WARC-Target-URI": uri,
        }
        return _record(
            headers | {"WARC-Concurrent-To": response_id, "Content-Type": content_type},
            block,
            config,
        )

    return (
        build_concurrent_record(
            "request",
            "application/http; msgtype=request",
            f"GET {uri} HTTP/1.1\r\n\r\n".encode(),
        )
        + _record(
            response_headers,
            b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n" + payload,
            config,
        )
        + build_concurrent_record(
            "metadata", "application/warc-fields", _encode_fields({"page-id": page_id})
        )
    )


def _record(headers: Mapping[str, str], block: bytes, config: CrawlConfig) -> bytes:
    header = _encode_fields(
        {**headers, "WARC-Date": config.date, "Content-Length": len(block)}
    )
    return zlib.compress(
        b"WARC/1.1\r\n" + header + b"\r\n" + block + b"\r\n\r\n",
        config.compression_level,
        wbits=31,
    )


def _encode_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


class _GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members lazily, so corruption raises an error only after the preceding data is read."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._member = None
        self._waiting = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (compressed := self._waiting or self._source.read(2**14)) or self._member:
            member = self._member or zlib.decompressobj(wbits=31)
            data = member.decompress(compressed, len(buffer))
            self._member, self._waiting = (
                (None, member.unused_data)
                if member.eof
                else (member, member.unconsumed_tail)
            )
            if data:
                buffer[: len(data)] = data
                return len(data)
            if self._member and not compressed:
                raise ValueError("the file ends inside a gzip member")
        return 0


def _read_file(path: str) -> Iterator[dict]:
    record_index = 0
    with files.open_stream(path) as stream:
        source = io.BufferedReader(
            _GzipMemberReader(stream) if path.endswith(".gz") else stream, 2**16
        )
        try:
            while line := source.readline():
                if line.strip():
                    yield _read_record(line, source, f"{path}#{record_index}")
                    record_index += 1
        # Storage errors are not caught. They must fail the task so that Spark retries it.
        except (ValueError, zlib.error) as error:
            yield {
                "record_id": f"{path}#{record_index}",
                "record_type": "damaged",
                "start_line": str(error),
            }


def _read_record(version_line: bytes, source: BinaryIO, default_id: str) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with its WARC version")
    header_items = [(name.lower(), value) for name, value in _read_fields(source)]
    headers = dict(header_items)
    body = _read_block(source, int(headers.get("content-length", -1)))
    content_type = headers.get("content-type", "").lower()
    is_http = content_type.startswith("application/http")
    start_line = body.readline().decode(errors="replace").strip() if is_http else None
    fields = (
        _read_fields(body)
        if is_http or content_type.startswith("application/warc-fields")
        else []
    )
    payload = body.read()
    return {
        "record_id": headers.get("warc-record-id", default_id),
        "record_type": headers.get("warc-type", "unknown").lower(),
        "concurrent_to": [
            value for name, value in header_items if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "start_line": start_line,
        "fields": fields,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def _read_block(source: BinaryIO, length: int) -> BinaryIO:
    """Read a content block in chunks, so a corrupt `length` cannot allocate more memory than the file's size."""
    block = io.BytesIO()
    while block.tell() < length and (
        chunk := source.read(min(SLICE_BYTES, length - block.tell()))
    ):
        block.write(chunk)
    if block.tell() != length:
        raise ValueError("a record is not as long as its Content-Length")
    block.seek(0)
    return block


def _read_fields(source: BinaryIO) -> list[tuple[str, str]]:
    """Parse `name: value` lines up to the first empty line. An indented line continues the previous value."""
    fields = []
    while line := source.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}".strip()))
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields
