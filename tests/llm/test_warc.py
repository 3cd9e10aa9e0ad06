import base64
import gzip
import hashlib
import json
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from tabulark.llm import sql
from tabulark.llm.capture_index import fetch_pages, find_captures, write_index
from tabulark.llm.queries import archived_pages
from tabulark.llm.task_files import open_for_ranges
from tabulark.llm.urls import url_key
from tabulark.llm.warc import list_captures, read_records, write_archives
from tabulark.runtime import create_local_df
from tabulark.sources.files import qualify_path
from tests.llm.support import pages, prose
from tests.support import assert_matches_sql, rows

# The third page is crafted to mimic a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "no scheme", ""),
    (
        3,
        "http://a.test/x y\r\nWARC-Type: forged",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://long.test/", "<p>" * 200_000),
    (5, "http://twice.test/", "repeated row"),
    (5, "http://twice.test/", "repeated row"),
    (None, "http://nameless.test/", "repeated row"),
]
HOT_KEY_PAGES = [
    (100 + n, "https://www.hot.test/same", prose(n % 40, 30)) for n in range(60)
]
OTHER_PAGES = [
    (200 + n, f"http://s{n % 7}.cold.test/{n}?q=1#top", prose(1000 + n, 30))
    for n in range(100)
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("archive"))
    captures = write_archives(
        pages(spark, EDGE_CASE_PAGES + HOT_KEY_PAGES + OTHER_PAGES),
        folder,
        file_bytes=4000,
    )
    write_index(captures, folder, block_lines=4)
    return folder


def prefixes(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "prefix string")


def read_index_lines(folder: str) -> list[str]:
    parts = sorted(Path(folder).glob("index/*.cdx.gz"))
    return [
        line
        for part in parts
        for line in gzip.decompress(part.read_bytes()).decode().splitlines()
    ]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(archived_pages(spark, data_dir), sql.ARCHIVED_PAYLOADS, data_dir)


def test_job_matches_reference_sql_with_revisits(spark, tmp_path):
    pages(spark, EDGE_CASE_PAGES[:5] + HOT_KEY_PAGES).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), sql.ARCHIVED_PAYLOADS, str(tmp_path)
    )


def test_job_matches_python_reference(spark, tmp_path):
    page_rows = EDGE_CASE_PAGES[:5] + HOT_KEY_PAGES
    pages(spark, page_rows).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = {page_id: (html or "").encode() for page_id, _, html in page_rows}
    expected = []
    for page_id, payload in payloads.items():
        original_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert rows(archived_pages(spark, str(tmp_path))) == expected


def test_open_for_ranges_requires_qualified_path(spark, archive):
    unqualified_path = str(next(Path(archive).glob("archives/*.warc.gz")))
    assert qualify_path(spark, unqualified_path) == f"file:{unqualified_path}"
    assert open_for_ranges(qualify_path(spark, unqualified_path)).size() > 0
    with pytest.raises(ValueError, match="names no file system"):
        open_for_ranges(unqualified_path)


def test_all_payloads_round_trip(spark, archive):
    written = [
        (page_id, (html or "").encode())
        for page_id, _, html in EDGE_CASE_PAGES + HOT_KEY_PAGES + OTHER_PAGES
    ]
    expected = [
        (*row, base64.b32encode(hashlib.sha1(row[1]).digest()).decode())
        for row in written
    ]
    actual = rows(
        fetch_pages(prefixes(spark, ""), archive),
        "page_id",
        "payload",
        "payload_digest",
    )
    assert actual == sorted(expected, key=lambda row: row[0] or 0)


def test_revisit_resolves_to_original_outside_prefix(spark, archive):
    actual = fetch_pages(prefixes(spark, "test,nameless)"), archive)
    assert rows(actual, "record_type", "refers_to", "payload") == [
        ("revisit", 5, b"repeated row")
    ]


def test_prefix_lookups_match_full_index_scan(spark, archive):
    queries = [
        "test,hot,www)/same ",
        "test,cold,",
        "test,cold,s3)",
        "test,cold,s1)/8?q=1 ",
        ")/ ",
        "a",
        "zzz",
        "test,d",
    ]
    expected = [
        (p, line.split()[1])
        for p in queries
        for line in read_index_lines(archive)
        if line.startswith(p)
    ]
    actual = find_captures(prefixes(spark, *queries, queries[0], None), archive)
    assert len(expected) > 170
    assert rows(actual, "prefix", "record_id") == sorted(expected)


def test_index_is_sorted_with_sparse_block_directory(archive):
    lines = read_index_lines(archive)
    directories = [
        json.loads(path.read_text()) for path in Path(archive).glob("index/*.json")
    ]
    assert lines == sorted(lines)
    assert len(lines) / 4 <= sum(map(len, directories)) < len(lines) / 3
    assert (
        sum(
            any(block["first"].startswith("test,hot") for block in blocks)
            for blocks in directories
        )
        > 1
    )


def test_archives_are_standard_gzipped_warc_files(archive):
    n_records = 0
    for path in Path(archive).glob("archives/*"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            version, *lines = header.split(b"\r\n")
            fields = dict(line.split(b": ", 1) for line in lines)
            assert version == b"WARC/1.1" and fields[b"WARC-Type"] in (
                b"response",
                b"revisit",
            )
            assert remaining[int(fields[b"Content-Length"]) :].startswith(b"\r\n\r\n")
            remaining = remaining[int(fields[b"Content-Length"]) + 4 :]
            n_records = n_records + 1
    assert n_records == len(EDGE_CASE_PAGES + HOT_KEY_PAGES + OTHER_PAGES)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    duplicate_pages = pages(
        spark, [(n, f"http://a.test/{n}", "abc"[: 2 + n // 2]) for n in range(4)]
    )
    actual = read_records(
        write_archives(duplicate_pages, out, "largest", min_revisit_bytes=3), out
    )
    assert rows(
        actual.where("record_type = 'revisit'"), "page_id", "refers_to_url"
    ) == [(2, "http://a.test/3")]


def make_warc_record(record_type: str, number: int, payload: bytes) -> bytes:
    """Build a synthetic WARC record with no page ID, as an external crawler would write it."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <urn:test:{number}>\r\nContent-Type: application/http\r\n"
        f"WARC-Target-URI: http://crawl.test/{number}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def write_crawl_folder(folder: Path, content: bytes) -> str:
    (folder / "archives").mkdir()
    (folder / "archives" / "crawl.warc.gz").write_bytes(content)
    return str(folder)


def test_archive_scan_matches_written_captures(spark, archive):
    columns = "filename", "offset", "length", "record_id", "url", "page_id"
    assert rows(list_captures(spark, archive), *columns) == rows(
        spark.read.parquet(f"{archive}/captures"), *columns
    )


def test_indexes_external_crawler_archives(spark, tmp_path):
    large_payload = Random(0).randbytes(500_000)
    records = [
        ("warcinfo", 0, b""),
        ("request", 1, b""),
        ("response", 2, large_payload),
        ("response", 3, b"<p>"),
    ]
    folder = write_crawl_folder(
        tmp_path,
        b"".join(gzip.compress(make_warc_record(*record)) for record in records),
    )
    write_index(list_captures(spark, folder), folder)
    actual = rows(fetch_pages(prefixes(spark, "test,crawl)"), folder), "url", "payload")
    assert actual == [
        ("http://crawl.test/2", large_payload),
        ("http://crawl.test/3", b"<p>"),
    ]


# These archives are deliberately malformed or oversized.
@pytest.mark.parametrize(
    ("content", "message"),
    [
        (
            gzip.compress(make_warc_record("response", 1, b"a"))[:-5],
            "ends within a record",
        ),
        (gzip.compress(make_warc_record("response", 1, b"a") * 2), "one by one"),
        (
            gzip.compress(make_warc_record("response", 1, b"a" * 1000)),
            "more than 1,000 bytes",
        ),
    ],
    ids=["cut_short", "compressed_as_a_whole", "too_large"],
)
def test_rejects_unreadable_archives(spark, tmp_path, content, message):
    with pytest.raises(PythonException, match=message):
        list_captures(
            spark, write_crawl_folder(tmp_path, content), max_record_bytes=1000
        )


def test_url_key_reverses_host_labels(spark):
    urls = [
        (1, "https://A.Example.com/B?c#d"),
        (2, "ftp://x.org"),
        (3, None),
        (4, "http://x.org/a b\n\U0001f600"),
    ]
    keys = create_local_df(spark, urls, "n int, url string").select("n", url_key("url"))
    assert [key for _, key in rows(keys)] == [
        "com,example,a)/B?c",
        "org,x)/",
        ")/",
        "org,x)/a%20b%0A\U0001f600",
    ]
