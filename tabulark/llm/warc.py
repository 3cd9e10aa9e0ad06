"""Write pages to WARC 1.1 archives, with revisit records for duplicate payloads, and read records by byte range."""

import zlib
from collections.abc import Iterator
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.llm.batches import map_rows
from tabulark.llm.exact_dedup import KEEP_AGGREGATES
from tabulark.llm.storage import materialize, task_count
from tabulark.llm.task_files import open_for_ranges, replacing
from tabulark.llm.text import or_empty
from tabulark.llm.urls import percent_encode_whitespace
from tabulark.llm.wide_joins import wide_join
from tabulark.operators.joins import skewed_join
from tabulark.runtime import repartition_if_needed
from tabulark.sources.files import qualify_path

FILE_BYTES = 1 << 30
MAX_RECORD_BYTES = 1 << 28
READ_BYTES = 1 << 17
GZIP_WBITS = 31
COMPRESSION_LEVEL = 3
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "about:blank"

CAPTURE_SCHEMA = "page_id bigint, url string, record_id string, filename string, offset bigint, length bigint"
RECORD_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, payload_digest string, "
    "refers_to_url string, refers_to_record string, payload binary"
)
# Values defined by the WARC standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archives(
    pages: DataFrame,
    folder: str,
    keep: str = "smallest",
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one gzipped record per (`page_id`, `url`, `html`) row to a new `folder` and return the capture index.

    Among identical payloads of at least `min_revisit_bytes`, the page selected by `keep` ("smallest" or "largest" id)
    is written as a response and the rest as revisits. Null html is treated as empty and a null URL as `UNKNOWN_URL`;
    spaces and control characters in URLs are percent-encoded. A row with a null id is never the original for another
    id. Every row produces a record, and exact duplicate rows produce identical records. Extra columns are ignored, and
    empty input produces no archive. Pages are never split across records, so a file may exceed `file_bytes`.

    Duplicates are detected by hash, so most pages are written by the task that read them, without a shuffle. A task's
    output depends only on its rows, so retries are idempotent. The index is also saved as the `captures` table in the
    folder, which Spark commits only after all archives are complete.
    """
    folder = qualify_path(pages.sparkSession, folder)
    payload = or_empty("html").cast("binary").alias("payload")
    url = percent_encode_whitespace(F.coalesce("url", F.lit(UNKNOWN_URL))).alias("url")
    rows = repartition_if_needed(
        pages.select(F.col("page_id").cast("bigint"), url, payload)
    )
    rows = rows.withColumn("content", F.sha2("payload", 256))
    rows = rows.withColumn(
        "record_id", _urn(F.concat_ws(" ", "page_id", "url", "content"))
    )
    payload_hashes = materialize(
        rows.withColumn("size", F.length("payload")).drop("payload"), "payload-hashes"
    )

    candidate = F.when(
        F.col("page_id").isNotNull(), F.struct("page_id", "record_id", "url")
    )
    eligible_hashes = payload_hashes.where(F.col("size") >= min_revisit_bytes)
    originals = eligible_hashes.groupBy("content").agg(
        KEEP_AGGREGATES[keep](candidate).alias("original")
    )
    revisits = skewed_join(eligible_hashes, originals, "content").where(
        "record_id != original.record_id"
    )
    revisits = materialize(
        revisits.select("record_id", "original").distinct(), "revisits"
    )

    records = wide_join(rows.drop("content"), revisits, "record_id", "left")
    records = records.sortWithinPartitions("record_id").withColumn(
        "digest", payload_digest(F.col("payload"))
    )

    def write_partition(partition_rows: Iterator[dict]) -> Iterator[dict]:
        for file_index, first_row in zip(count(), partition_rows):
            filename = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
            )
            with replacing(f"{folder}/archives/{filename}") as archive:
                for row in chain([first_row], partition_rows):
                    offset = archive.tell()
                    length = archive.write(
                        zlib.compress(
                            _format_record(row, date), COMPRESSION_LEVEL, GZIP_WBITS
                        )
                    )
                    yield row | {
                        "filename": filename,
                        "offset": offset,
                        "length": length,
                    }
                    if offset + length >= file_bytes:
                        break

    map_rows(records, write_partition, CAPTURE_SCHEMA).write.parquet(
        f"{folder}/captures"
    )
    return pages.sparkSession.read.schema(CAPTURE_SCHEMA).parquet(f"{folder}/captures")


def list_captures(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """The responses and revisits in `archives/*.warc.gz` of the folder, so that a crawler's archives can be indexed.

    Each file is streamed by one task. Its name must hold no blank, and each record must be a gzip member of its own, as
    is the custom. A file that is cut short, or has a record of more than `max_record_bytes`, is an error.
    """
    folder = qualify_path(spark, folder)

    def scan_archives(files: Iterator[dict]) -> Iterator[dict]:
        for file in files:
            with open_for_ranges(f"{folder}/archives/{file['filename']}") as archive:
                for offset, length, member in _gzip_members(archive, max_record_bytes):
                    if (record := _parse_record(member))["record_type"] in (
                        "response",
                        "revisit",
                    ):
                        yield record | file | {
                            "offset": offset,
                            "length": length,
                            "payload": None,
                        }

    listing = spark.read.load(
        f"{folder}/archives", "binaryFile", pathGlobFilter="*.warc.gz"
    )
    return materialize(
        map_rows(
            listing.selectExpr("_metadata.file_name AS filename"),
            scan_archives,
            CAPTURE_SCHEMA,
        ),
        "captures",
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the record at each (`filename`, `offset`, `length`) using range reads in file order.

    Revisit records have a null payload.
    """
    folder = qualify_path(captures.sparkSession, folder)

    def read_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
        for filename, file_ranges in groupby(ranges, itemgetter("filename")):
            with open_for_ranges(f"{folder}/archives/{filename}") as archive:
                for span in file_ranges:
                    yield _parse_record(
                        zlib.decompress(
                            archive.read_at(span["length"], span["offset"]), GZIP_WBITS
                        )
                    )

    ranges = captures.select("filename", "offset", "length")
    partitioned_ranges = ranges.repartition(
        task_count(ranges), "filename", F.shiftright("offset", 20)
    )
    return map_rows(
        partitioned_ranges.sortWithinPartitions("filename", "offset"),
        read_ranges,
        RECORD_SCHEMA,
    )


def payload_digest(payload: Column) -> Column:
    """Return the base32-encoded SHA-1 digest used in WARC headers. Every 10 hex digits map to 8 base32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def _urn(name: Column) -> Column:
    """Return a deterministic version 3 UUID URN derived from `name`."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def _format_record(row: dict, date: str) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(row["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if row["original"] else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": row["url"],
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
    }
    if row["original"]:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{row['original']['record_id']}>",
            "WARC-Refers-To-Target-URI": row["original"]["url"],
            "WARC-Refers-To-Date": date,
        }
    fields |= {"Content-Type": HTTP_RESPONSE, "Content-Length": len(block)}
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _gzip_members(
    archive: pa.NativeFile, max_bytes: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        length = 0
        while not decompressor.eof:
            if not (chunk := buffer or archive.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            content += decompressor.decompress(chunk, max_bytes + 1 - len(content))
            if len(content) > max_bytes:
                raise ValueError(f"a record has more than {max_bytes:,} bytes")
            buffer = decompressor.unused_data
            length += len(chunk) - len(buffer)
        yield offset, length, bytes(content)
        offset += length


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(fields["content-length"]):
        raise ValueError("the range does not hold a whole WARC record")
    block = body[: int(fields["content-length"])]
    if body[len(block) :].strip():
        raise ValueError("records must be compressed one by one")
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")
        or None,
        "refers_to_url": fields.get("warc-refers-to-target-uri"),
        "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": None if fields["warc-type"] == "revisit" else block,
    }
