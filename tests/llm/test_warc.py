import gzip
import random
import zlib
from itertools import accumulate

import pytest

from fitloom.llm import jobs, warc
from fitloom.llm.captures import assemble_captures, resolve_revisits
from fitloom.llm.sql import load_statement
from fitloom.llm.warc import CrawlConfig, read_records, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, documents, duck, store
from tests.support.compare import assert_same_rows, column, fetch

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_type, record_id, *concurrent_to, block=b""):
    """Build a minimal synthetic WARC record."""
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n  {record_id}",
        f"Content-Length: {len(block)}",
    ]
    headers += [f"WARC-Concurrent-To: {linked_id}" for linked_id in concurrent_to]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_sample_pages_round_trip_matches_reference_sql(spark, given):
    expected = duck(given.dir, "pages", load_statement("archived_captures"))
    assert_same_rows(fetch(jobs.archived_captures(spark, given.dir)), expected)


def test_edge_case_and_duplicate_pages_round_trip_matches_reference_sql(
    spark, tmp_path
):
    fake_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    payloads = [
        *EDGE_CASE_TEXTS,
        fake_headers,
        "x" * 99,
        "é" * 50,
        "long " * 1_000_000,
    ] * 2 + ["é" * 50] * 30
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Type: forged",
        "https://example.org/ü",
    ]
    pages = [(20 - i, urls[i % 3], html) for i, html in enumerate(payloads)]
    data_dir = store(documents(spark, pages, PAGES_SCHEMA), tmp_path, "pages")
    actual = fetch(jobs.archived_captures(spark, data_dir))
    assert_same_rows(
        actual, duck(data_dir, "pages", load_statement("archived_captures"))
    )
    assert column(actual, "record_type").count("revisit") == 34


def test_writes_one_gzip_member_per_record_and_resolves_revisit_payloads(
    spark, tmp_path
):
    body = "<p>" + "same " * 30
    pages_df = documents(
        spark,
        [(1, "u", body), (2, "v", body), (2, "v", body), (None, "w", "no id")],
        PAGES_SCHEMA,
    )
    manifest = fetch(
        write_archives(pages_df, str(tmp_path), CrawlConfig("test", max_file_bytes=1))
    )
    assert column(manifest, "n_pages") == [1, 1]
    data = (tmp_path / manifest[0]["name"]).read_bytes()
    members = []
    while data:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(data))
        data = decompressor.unused_data
    assert len(members) == 4 and all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(
        gzip.compress(record("response", "stray"))
    )
    captures = fetch(
        resolve_revisits(assemble_captures(read_records(spark, str(tmp_path))))
    )
    payloads = [
        (
            c["response"]["payload"],
            c["original"] and c["original"]["response"]["payload"],
        )
        for c in captures
    ]
    assert sorted(payloads) == [(b"", body.encode()), (body.encode(), None)]


def test_concurrent_to_links_resolve_bidirectionally_transitively_and_across_files(
    spark, tmp_path
):
    hot_key_records = [record("metadata", f"m{i:02d}", "busy") for i in range(30)]
    first_file = [
        record("response", "a", "a-request"),
        record("metadata", "a-note", "a-request"),
        record("warcinfo", "i"),
    ]
    second_file = [
        record("request", "a-request"),
        record("request", "lonely", "gone"),
        record("response", "busy"),
        *hot_key_records,
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file * 2))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(second_file)))
    captures = fetch(
        assemble_captures(read_records(spark, str(tmp_path)), part_records=10)
    )

    def get_record_ids(capture):
        response_id = capture["response"] and capture["response"]["record_id"]
        return (
            response_id,
            column(capture["requests"], "record_id"),
            column(capture["metadata"], "record_id"),
        )

    unsplit = {
        capture["capture_id"]: get_record_ids(capture)
        for capture in captures
        if capture["capture_id"] != "busy"
    }
    assert unsplit == {
        "a": ("a", ["a-request"], ["a-note"]),
        "lonely": (None, ["lonely"], []),
    }
    parts = [
        get_record_ids(capture)[2]
        for capture in captures
        if capture["capture_id"] == "busy"
    ]
    assert (
        len(parts) == 4
        and sum(map(len, parts)) == 30
        and all(part == sorted(part) for part in parts)
    )


def test_corrupt_archive_yields_valid_records_and_damaged_marker(spark, tmp_path):
    # These archives are intentionally corrupt.
    (tmp_path / "short.warc").write_bytes(
        record("request", "a") + record("response", "b", block=b"12345678")[:-9]
    )
    (tmp_path / "junk.warc.gz").write_bytes(b"not gzip at all")
    record_types = column(fetch(read_records(spark, str(tmp_path))), "record_type")
    assert sorted(record_types) == ["damaged", "damaged", "request"]


def test_empty_input_returns_no_captures(spark, tmp_path):
    assert (
        jobs.archived_captures(
            spark, store(documents(spark, [], PAGES_SCHEMA), tmp_path, "pages")
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [10**15, 10**30])
def test_oversized_content_length_marks_file_as_damaged(spark, tmp_path, length):
    # The second record of this synthetic archive is intentionally corrupt.
    records = [
        f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {n}\r\n\r\nabc\r\n\r\n"
        for n in (3, length)
    ]
    (tmp_path / "corrupt.warc").write_bytes("".join(records).encode())
    result_df = read_records(spark, str(tmp_path)).select(
        "record_type", "payload_bytes"
    )
    assert result_df.collect() == [("resource", 3), ("damaged", None)]


def test_gzip_archive_truncated_at_any_offset_yields_all_complete_records(tmp_path):
    # This synthetic archive is intentionally truncated.
    members = [
        gzip.compress(record("resource", i, block=b"payload" * i)) for i in range(5)
    ]
    boundaries = list(accumulate(map(len, members), initial=0))
    path = tmp_path / "cut.warc.gz"
    for size in range(boundaries[-1] + 1):
        path.write_bytes(b"".join(members)[:size])
        records = list(warc._read_file(path.as_uri()))
        if size not in boundaries:
            assert records.pop()["record_type"] == "damaged"
        assert len(records) >= sum(end <= size for end in boundaries[1:])
        assert column(records, "payload") == [
            b"payload" * i for i in range(len(records))
        ]


def test_assembly_matches_graph_traversal_on_random_links_with_missing_records(
    spark, tmp_path
):
    rng = random.Random(4)
    type_by_id = {
        f"r{i:02d}": rng.choice(["response", "request", "metadata", "metadata"])
        for i in range(40)
    }
    links = {
        rec_id: [
            *rng.sample(sorted(type_by_id), rng.randint(0, 1)),
            f"gone{rec_id}",
            "gone",
        ]
        for rec_id in type_by_id
    }
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            record(type_by_id[rec_id], rec_id, *links[rec_id]) for rec_id in type_by_id
        )
    )
    expected = {
        rec_id: rec_id for rec_id in type_by_id if type_by_id[rec_id] == "response"
    }
    for _step in type_by_id:
        candidates = {
            a: [expected[b] for b in expected if a in links[b] or b in links[a]]
            for a in type_by_id
        }
        expected = {
            rec_id: min(captures) for rec_id, captures in candidates.items() if captures
        } | expected

    captures = fetch(assemble_captures(read_records(spark, str(tmp_path))))
    members = (
        (row["capture_id"], [row["response"], *row["requests"], *row["metadata"]])
        for row in captures
    )
    actual = {
        member["record_id"]: capture_id
        for capture_id, records in members
        for member in records
        if member
    }
    assert actual == {rec_id: expected.get(rec_id, rec_id) for rec_id in type_by_id}
