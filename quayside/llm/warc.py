"""Read and write WARC archives as DataFrames of payload chunks.

Each row is one chunk of a record's payload, keyed by ``record_id`` and ``chunk_no``. Reads and
writes stream one chunk at a time, so a record can be far larger than a task's memory.

Executors open files through PyArrow, so the directory must be on a PyArrow-supported file system
accessible to every executor, such as HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.arrays import MAX_SLICE_BYTES, slice_batches
from quayside.llm.warc_format import Chunk, PayloadProgress, read_records, write_records
from quayside.operators.joins import lookup_join
from quayside.sources.storage import qualify_path, glob_paths, write_scratch

CHUNK_BYTES = 64 * 1024

PAGE_ID_FIELD = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_READ_SCHEMA = (
    "record_id string, chunk_no bigint, headers map<string, string>, http_header binary, "
    "data binary, payload_bytes bigint, payload_digest string, is_last boolean"
)

# Estimated memory overhead per chunk, excluding its payload data.
_ROW_BYTES = 2048

# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_NUMERIC_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def pages_to_chunks(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each page to a chunked WARC record with a UTF-8 HTML payload, in write order.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id (nulls last) becomes a response record, and the rest become revisit records that reference it
    and store no payload. Null HTML becomes an empty payload, a null URL becomes ``about:blank``,
    and whitespace in a URL becomes ``%20``. Rows with the same id, URL and HTML produce identical
    records, including the record id. Empty input produces no chunks.
    """
    payload = F.coalesce(pages[html_column].cast("binary"), F.lit(b""))
    uri = F.coalesce(
        F.regexp_replace(pages[url_column], r"\s", "%20"), F.lit("about:blank")
    )
    captures = (
        pages.select(
            pages[id_column].alias("id"), uri.alias("uri"), payload.alias("payload")
        )
        .withColumns({"size": F.octet_length("payload"), "sha1": F.sha1("payload")})
        .withColumn(
            "record_id", _name_based_urn(F.to_json(F.struct("id", "uri", "sha1")))
        )
    )
    first_capture = F.min(F.struct(F.isnull("id"), "id", "record_id", "uri")).alias(
        "original"
    )
    originals = (
        captures.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(first_capture, F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n",
        "size",
    )
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = (
        lookup_join(captures, originals, ["sha1"])
        .withColumn(
            "payload", F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
        )
        .withColumn("http_header", http_header.cast("binary"))
        .withColumn("headers", _build_warc_headers(is_revisit, F.lit(warc_date)))
    )
    last_chunk_no = F.greatest(
        F.floor((F.octet_length("payload") - 1) / chunk_bytes), F.lit(0)
    )
    chunk_data = F.substring(
        "payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    chunks = records.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    return chunks.withColumn("data", chunk_data).select(*Chunk._fields)


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    compression_level: int = 1,
) -> int:
    """Write chunks as ``.warc.gz`` files to a new or empty directory and return the record count.

    Chunks are first repartitioned by record, deduplicated and sorted. Set ``in_order`` to skip this
    shuffle when they come directly from ``pages_to_chunks`` or ``read_chunks``. Each task writes
    one hidden temporary file and renames it on completion, so failed or retried tasks do not
    produce duplicate output. Empty input produces an empty directory.
    """
    spark = chunks.sparkSession
    if glob_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} is not empty")
    location = qualify_path(spark, output_dir)
    file_system, path = _resolve_filesystem(location)
    file_system.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_iter = _batches_to_chunks(batches)
        if (first_chunk := next(chunk_iter, None)) is None:
            return
        task = TaskContext.get()
        file_system, path = _resolve_filesystem(location)
        filename = f"pages-{task.partitionId():06d}.warc.gz"
        temp_path = f"{path}/.{filename}.{task.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            num_records = write_records(
                chain([first_chunk], chunk_iter), file, compression_level
            )
        file_system.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"records": [num_records]})

    keys = ["record_id", "chunk_no"]
    chunks = chunks.select(*Chunk._fields)
    if not in_order:
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(keys)
            .sortWithinPartitions(*keys)
        )
    return (
        chunks.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory or glob as record chunks.

    ``payload_bytes`` and ``payload_digest`` are cumulative within a record, so they cover the full
    payload on the chunk where ``is_last`` is true. A corrupt archive raises an error.
    """
    schema = StructType.fromDDL(_READ_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for location in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            file_system, file_path = _resolve_filesystem(location)
            with file_system.open_input_stream(
                file_path, compression=None
            ) as raw_stream:
                file = io.BufferedReader(raw_stream)
                file = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if file_path.endswith(".gz")
                    else file
                )
                yield from _chunks_to_batches(
                    read_records(file, chunk_bytes), arrow_schema
                )

    # With the content column pruned, Spark only lists the files and partitions them by size.
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")
    return files.mapInArrow(read_partition, schema)


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per record, using its final chunk from ``read_chunks``.

    The columns are ``record_id``, ``page_id`` (a string), ``url``, ``record_type``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``is_intact`` (whether the computed
    digest matches the declared one). A revisit record reports the payload size and digest of the
    original response, with that response's page id in ``refers_to``. These are null if the
    response is missing.
    """
    lowercase_headers = F.transform_keys(
        "headers", lambda name, _: F.lower(name)
    ).alias("field")
    records = write_scratch(
        chunks.where("is_last")
        .select(
            "record_id",
            lowercase_headers,
            F.struct("payload_bytes", "payload_digest").alias("payload"),
        )
        .select(
            "record_id",
            F.col("field")[PAGE_ID_FIELD.lower()].alias("page_id"),
            F.col("field")["warc-target-uri"].alias("url"),
            F.col("field")["warc-type"].alias("record_type"),
            F.col("field")["warc-refers-to"].alias("original_id"),
            F.col("field")["warc-payload-digest"].alias("declared"),
            "payload",
        )
    )
    referenced_ids = (
        records.select(F.col("original_id").alias("record_id")).dropna().distinct()
    )
    originals = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.min(F.struct("page_id", "payload")).alias("original"))
    )
    is_revisit = F.col("record_type") == "revisit"
    payload = F.when(is_revisit, F.col("original.payload")).otherwise(F.col("payload"))
    digest = payload["payload_digest"]
    return lookup_join(records, originals, ["original_id"]).select(
        "record_id",
        "page_id",
        "url",
        "record_type",
        payload["payload_bytes"].alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.col("original.page_id").alias("refers_to"),
        (F.col("declared") == F.concat(F.lit("sha1:"), digest)).alias("is_intact"),
    )


def _build_warc_headers(is_revisit: Column, warc_date: Column) -> Column:
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _sha1_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID_FIELD: F.col("id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("http_header")
        + F.octet_length("payload").cast("bigint"),
    }
    entries = ((F.lit(name), value.cast("string")) for name, value in fields.items())
    return F.map_filter(
        F.create_map(*chain(*entries)), lambda _, value: value.isNotNull()
    )


def _name_based_urn(name: Column) -> Column:
    """Build a deterministic record id formatted as a UUIDv3 URN, stable across task retries."""
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(F.md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32, mapping every ten hex digits to eight characters."""
    groups = (
        F.conv(F.substring(sha1, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.translate(digits, _NUMERIC_DIGITS, _BASE32_DIGITS)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", location), safe="/:@")
    )


def _batches_to_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in slice_batches(batches):
        for row in batch.to_pylist(maps_as_pydicts="strict"):
            yield Chunk(**row)


def _chunks_to_batches(
    chunks: Iterable[tuple[Chunk, PayloadProgress]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for chunk, progress in chunks:
        rows.append((*chunk, *progress))
        batch_bytes += len(chunk.data) + _ROW_BYTES
        if batch_bytes >= MAX_SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
