"""A two-level index for looking up archived captures by page, host or domain without scanning the archives.

Each index line is `<url key> <record id> <filename> <offset> <length>`. Lines are globally sorted across part files
and gzipped in blocks. Each part file has a sidecar sparse index with the first and last line of every block. A lookup
binary-searches the parts, then the sparse index, then the matching block, which it fetches with a range read.
"""

import json
import math
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.batches import map_rows
from tabulark.llm.storage import materialize, task_count
from tabulark.llm.task_files import open_for_ranges, replacing
from tabulark.llm.urls import url_key
from tabulark.llm.warc import COMPRESSION_LEVEL, GZIP_WBITS, read_records
from tabulark.operators.joins import skewed_join
from tabulark.runtime import collect_bounded
from tabulark.sources.files import qualify_path

BLOCK_LINES = 1000
PART_LINES = 2_000_000
MAX_PARTS = 50_000
_PARTS_SCHEMA = "name string, first string, last string"


def write_index(
    captures: DataFrame, archive_dir: str, block_lines: int = BLOCK_LINES
) -> None:
    """Index the captures that `write_archives` returned for `archive_dir`.

    The index is range-partitioned on the full line, so a host or URL with very many captures spans several parts.
    """
    archive_dir = qualify_path(captures.sparkSession, archive_dir)
    line = F.concat_ws(
        " ", url_key("url"), "record_id", "filename", "offset", "length"
    ).alias("line")
    n_parts = min(
        max(task_count(captures), math.ceil(captures.count() / PART_LINES)), MAX_PARTS
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        lines = map(itemgetter("line"), rows)
        blocks = iter(lambda: list(islice(lines, block_lines)), [])
        if (first_block := next(blocks, None)) is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}"
        block_index = []
        with replacing(f"{archive_dir}/index/{name}.cdx.gz") as part:
            for block in chain([first_block], blocks):
                offset = part.tell()
                length = part.write(
                    zlib.compress(
                        "\n".join([*block, ""]).encode(), COMPRESSION_LEVEL, GZIP_WBITS
                    )
                )
                block_index.append(
                    {
                        "first": block[0],
                        "last": block[-1],
                        "offset": offset,
                        "length": length,
                    }
                )
        with replacing(f"{archive_dir}/index/{name}.json") as file:
            file.write(json.dumps(block_index).encode())
        yield {
            "name": name,
            "first": block_index[0]["first"],
            "last": block_index[-1]["last"],
        }

    sorted_lines = (
        captures.select(line)
        .repartitionByRange(n_parts, "line")
        .sortWithinPartitions("line")
    )
    map_rows(sorted_lines, write_partition, _PARTS_SCHEMA).write.parquet(
        f"{archive_dir}/index_parts"
    )


def capture_prefix(url: Column | str, record_id: Column | str | None = None) -> Column:
    """Build the index prefix that matches all captures of a URL, or only the one with the given record id."""
    return F.concat_ws(
        " ", url_key(url), *([] if record_id is None else [record_id]), F.lit("")
    )


def find_captures(prefixes: DataFrame, archive_dir: str) -> DataFrame:
    """Return (`prefix`, `record_id`, `filename`, `offset`, `length`) for every index line that starts with a `prefix`.

    `com,example)` matches a host and `com,example,` its subdomains. Prefixes are deduplicated, and null or unmatched
    prefixes return no rows. Block reads for a broad prefix are distributed across tasks.
    """
    spark = prefixes.sparkSession
    archive_dir = qualify_path(spark, archive_dir)
    manifest = collect_bounded(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{archive_dir}/index_parts"),
        MAX_PARTS,
        "index parts",
    )
    parts = spark.sparkContext.broadcast(
        sorted((row.asDict() for row in manifest), key=itemgetter("first"))
    )

    def find_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        candidates = (
            (part["name"], row)
            for row in rows
            for part in _find_overlapping_ranges(parts.value, row["prefix"])
        )
        for name, part_candidates in groupby(candidates, itemgetter(0)):
            with open_for_ranges(f"{archive_dir}/index/{name}.json") as file:
                block_index = json.loads(file.read())
            for _, row in part_candidates:
                yield from (
                    row | block | {"part": name}
                    for block in _find_overlapping_ranges(block_index, row["prefix"])
                )

    def search_blocks(rows: Iterator[dict]) -> Iterator[dict]:
        for (name, offset, length), block_rows in groupby(
            rows, itemgetter("part", "offset", "length")
        ):
            with open_for_ranges(f"{archive_dir}/index/{name}.cdx.gz") as part:
                lines = (
                    zlib.decompress(part.read_at(length, offset), GZIP_WBITS)
                    .decode()
                    .split("\n")[:-1]
                )
            for row in block_rows:
                i = bisect_left(lines, row["prefix"])
                while i < len(lines) and lines[i].startswith(row["prefix"]):
                    yield row | {"line": lines[i]}
                    i += 1

    n_tasks = task_count(prefixes)
    distinct_prefixes = materialize(
        prefixes.select("prefix").dropna().distinct(), "prefixes"
    )
    sorted_prefixes = distinct_prefixes.repartitionByRange(
        n_tasks, "prefix"
    ).sortWithinPartitions("prefix")
    blocks = map_rows(
        sorted_prefixes,
        find_blocks,
        "prefix string, part string, offset bigint, length bigint",
    )
    by_block = blocks.repartition(n_tasks, "part", "offset").sortWithinPartitions(
        "part", "offset"
    )
    matches = map_rows(
        by_block, search_blocks, "prefix string, line string"
    ).withColumn("field", F.split("line", " "))
    return matches.selectExpr(
        "prefix",
        "field[1] record_id",
        "field[2] filename",
        "bigint(field[3]) offset",
        "bigint(field[4]) length",
    )


def fetch_pages(prefixes: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records matching the prefixes. Revisits get their original's payload and, as `refers_to`, its page id."""
    records = materialize(
        read_records(find_captures(prefixes, archive_dir), archive_dir), "records"
    )
    references = records.where("record_type = 'revisit'")
    references = references.select(
        capture_prefix("refers_to_url", "refers_to_record").alias("prefix")
    )
    originals = read_records(
        find_captures(references, archive_dir).dropDuplicates(["record_id"]),
        archive_dir,
    )
    return resolve_revisits(records, originals, ["payload"])


def resolve_revisits(
    records: DataFrame, originals: DataFrame, inherited_columns: Sequence[str]
) -> DataFrame:
    """Left-join revisits to `originals` to fill in `inherited_columns` and `refers_to`, the original's page id."""
    is_revisit = F.col("record_type") == "revisit"
    targets = originals.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *inherited_columns
    )
    revisits = records.where(is_revisit).drop(*inherited_columns)
    resolved = skewed_join(
        revisits,
        targets.dropDuplicates(["refers_to_record"]),
        "refers_to_record",
        how="left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_overlapping_ranges(ranges: Sequence[dict], prefix: str) -> Iterator[dict]:
    """Yield the ranges that may contain a line starting with `prefix`. `ranges` must be sorted."""
    i = bisect_left(ranges, prefix, key=itemgetter("last"))
    while i < len(ranges) and ranges[i]["first"][: len(prefix)] <= prefix:
        yield ranges[i]
        i += 1
