import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from pyspark.sql import functions as F

from quayside.llm import jobs, warc
from quayside.llm.warc_format import Chunk, read_records, write_records
from quayside.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, run_reference_sql
from tests.support import assert_tables_equal, collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. One mimics a WARC record boundary, and one URL attempts header injection.
HTMLS = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    "é" * 100_000,
    "x" * 65_536,
    *["hot"] * 30,
]
URLS = [
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: revisit",
    "http://example.org/ü",
]
ROWS = [(100 - n, URLS[n % len(URLS)], html) for n, html in enumerate(HTMLS)]


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_archived_pages_matches_reference_sql(
    spark, tmp_path, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    pages = make_dataframe(spark, ROWS, PAGE_SCHEMA)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    actual = jobs.archived_pages(spark, str(tmp_path), f"{tmp_path}/out put")
    assert_tables_equal(
        actual,
        run_reference_sql("archived_pages", pages=pages.toArrow().select([0, 2])),
    )

    files = (tmp_path / "out put" / "warc").iterdir()
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.count(b"\r\nWARC-Type: revisit\r\n") == 30
    assert content.count(b"\r\n\r\nhot\r\n\r\n") == 1


def test_out_of_order_chunks_round_trip_with_running_digests(spark, tmp_path):
    chunks = warc.pages_to_chunks(
        make_dataframe(spark, ROWS, PAGE_SCHEMA), min_revisit_bytes=4, chunk_bytes=999
    )
    reordered_chunks = chunks.union(chunks.where("chunk_no = 1")).orderBy(
        F.desc("chunk_no")
    )
    assert warc.write_archives(reordered_chunks, str(tmp_path)) == len(ROWS)

    payloads = {}
    for chunk in (
        warc.read_chunks(spark, str(tmp_path), 4096).orderBy("chunk_no").collect()
    ):
        page_id = int(chunk.headers[warc.PAGE_ID_FIELD])
        prefix = payloads[page_id] = payloads.get(page_id, b"") + chunk.data
        assert len(chunk.data) == 4096 or chunk.is_last
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(prefix),
            digest(prefix),
        )
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in ROWS}
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, str(tmp_path))


def test_null_ids_sort_last_and_duplicate_rows_are_preserved(spark, tmp_path):
    rows = [(None, "u", "a"), (5, "u", "a"), (5, "u", "a"), (None, "u", "b")]
    warc.write_archives(
        warc.pages_to_chunks(make_dataframe(spark, rows, PAGE_SCHEMA)),
        str(tmp_path),
        in_order=True,
    )
    index = warc.build_record_index(warc.read_chunks(spark, str(tmp_path)))
    assert collect_sorted_rows(index, "page_id", "record_type", "refers_to") == [
        (None, "response", None),
        (None, "revisit", "5"),
        *[("5", "response", None)] * 2,
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_dataframe(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert jobs.archived_pages(spark, str(tmp_path)).collect() == []


def test_reads_third_party_archive_and_detects_digest_mismatch(spark, tmp_path):
    # A record with a deliberately wrong digest, and the temporary file a failed task would leave.
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: resource\r\nwarc-record-id: <urn:x>\r\nWARC-Payload-Digest:\r\n"
        b" sha1:WRONG\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / ".pages-000000.warc.gz.17").write_bytes(b"cut off")
    index = warc.build_record_index(warc.read_chunks(spark, str(tmp_path)))
    assert collect_sorted_rows(index) == [
        ("<urn:x>", None, None, "resource", 2, digest(b"hi"), None, False)
    ]


def test_streams_large_record_with_bounded_memory():
    data = b"0123456789abcdef" * 4096
    num_chunks = 1000
    buffer = io.BytesIO()
    headers = {
        "WARC-Record-ID": "<urn:x>",
        "Content-Length": str(len(data) * num_chunks),
    }
    tracemalloc.start()
    write_records(
        (Chunk("<urn:x>", n, headers, b"", data) for n in range(num_chunks)), buffer, 1
    )
    buffer.seek(0)
    *_, final_progress = (
        progress for _, progress in read_records(gzip.GzipFile(fileobj=buffer), 100_000)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert final_progress == (len(data) * num_chunks, digest(data * num_chunks), True)
    assert peak_bytes < len(data) * num_chunks / 20


def test_malformed_records_raise_value_error():
    headers = {"WARC-Record-ID": "<urn:x>", "Content-Length": "4"}
    for chunk_numbers in ([1, 0], [0], [0, 1, 2]):
        with pytest.raises(ValueError, match="urn:x"):
            chunks = [Chunk("<urn:x>", n, headers, b"", b"ab") for n in chunk_numbers]
            write_records(chunks, io.BytesIO(), 1)
    truncated_record = (
        b"WARC/1.1\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 4\r\n\r\nab"
    )
    for content in (truncated_record, b"no archive"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(content), 10))
