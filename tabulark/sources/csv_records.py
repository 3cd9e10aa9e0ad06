"""Parallel CSV reader for files of any size, with one task per split and records numbered in file order.

Spark reads a multiline CSV file in a single task, because a split may start inside a quoted field. This reader uses two
passes instead. The first scans each split from both possible quote states and records the end state of each. A prefix
scan over those summaries resolves every split's actual start state and first record number. The second pass then parses
each split in place. Only the records at split boundaries are shuffled, and the dataset is never copied.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.functions.arrow import arrow_schema
from tabulark.runtime import checkpoint
from tabulark.sources.csv_dialect import LineBuffer, compute_quote_states

# A record's source file, 1-based global record number and 1-based number within the file. Headers are not counted.
POSITION_COLUMNS = FILE, RECORD_NO, NO_IN_FILE = "_file", "_record_no", "_no_in_file"
# The split plan takes 25 bytes per split. At Spark's default split size, this limit allows 128 TB of input.
MAX_SPLITS = 1 << 20
# With the wrong quote state a whole split can look like one record, so longer fragments need a resolved state.
MAX_GUESSED_BYTES = 1 << 16

_SPLIT_SUMMARY_SCHEMA = (
    "split_id bigint, file string, start bigint, starts_inside boolean, ends_inside boolean, n_records bigint, "
    "head binary, tail binary"
)
_SPLIT_START_COLUMNS = ["split_id", "starts_inside", "record_no", "no_in_file"]


class MalformedCsvError(ValueError):
    """Raised when a file is not valid CSV."""


class CsvRecords(NamedTuple):
    """Parsed CSV data: the `headings`, and `rows` with one string column per heading followed by `POSITION_COLUMNS`."""

    headings: list[str]
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read the CSV files at `path` in file name order. All files must have the same header.

    Records end with LF or CRLF, and blank lines between them are skipped. Missing and unquoted empty fields are null,
    while `""` is an empty string. An unclosed quote fails eagerly; extra fields fail when the rows are evaluated.
    """
    lines = _read_lines(spark, path)
    summaries = checkpoint(_scan_both_quote_states(lines))
    plan = _resolve_split_states(summaries)
    if (
        incomplete := plan.filter(pc.invert(plan["is_complete"]))
        .select(["split_id", "starts_inside"])
        .to_pylist()
    ):
        summaries = checkpoint(
            _scan_both_quote_states(
                lines, frozenset(tuple(row.values()) for row in incomplete)
            )
        )
    fragments = _extract_fragments(summaries, plan)

    first_file = plan.filter(pc.field("n_records") > 0)["file"][:1].to_pylist()
    header_fragments = fragments.where(
        F.col("file").isin(first_file) & (F.col("no_in_file") == 0)
    ).toArrow()
    headers = LineBuffer(_concat_fragments(header_fragments)).fields().to_pylist()
    parser = _RecordParser(headers[0] if headers else [])
    rows = _parse_inner_records(lines, plan, parser).union(
        _parse_boundary_records(fragments, parser)
    )
    casts = (
        f"make_valid_utf8(string({name})) AS {name}"
        for name in rows.columns[: len(parser.header)]
    )
    return CsvRecords(
        [(name or b"").decode(errors="replace") for name in parser.header],
        rows.selectExpr(*casts, *POSITION_COLUMNS),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    columns = (
        "binary(value || '\n') line",
        "binary(_metadata.file_path) file",
        "_metadata.file_block_start start",
    )
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        *columns, "monotonically_increasing_id() AS line_id"
    )
    # Pin the splits with an RDD. Otherwise each query would recompute them from the cores available at that time.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, str, int], Iterator[bytes]]]:
    """Yield each split's (id, file, start offset) and its chunks of lines. The split id is the id of its first line."""

    def iter_chunks() -> Iterator[tuple[tuple[int, str, int], bytes]]:
        split = (0, "", 0)
        for batch in filter(len, batches):
            changes = (
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("file", "start")
            )
            offsets = [0, *np.flatnonzero(pc.or_(*changes)) + 1, len(batch)]
            for offset, chunk in zip(
                offsets,
                pc.binary_join(pa.ListArray.from_arrays(offsets, batch["line"]), b""),
            ):
                if (
                    location := (
                        batch["file"][offset].as_py().decode(),
                        batch["start"][offset].as_py(),
                    )
                ) != split[1:]:
                    split = batch["line_id"][offset].as_py(), *location
                yield split, chunk.as_py()

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


class _SplitScan:
    """Scans a split from one quote state, buffering its `head` (to the first record end) and `tail` (after the last).

    Each buffer becomes None once it exceeds `max_bytes`.
    """

    def __init__(self, starts_inside: bool, max_bytes: float = math.inf):
        self.is_inside = starts_inside
        self.max_bytes = max_bytes
        self.n_records = 0
        self.head, self.tail = bytearray(), bytearray()

    def advance(self, text: bytes) -> bytearray | None:
        """Consume the next chunk and return the records it completes, excluding the head."""
        lines = LineBuffer(text, self.is_inside)
        inner_records = None
        consumed = 0
        if len(ends := lines.record_ends()):
            if not self.n_records:
                self.head, self.tail, consumed = (
                    self._extended(text[: ends[0]]),
                    bytearray(),
                    ends[0],
                )
            inner_records, self.tail, consumed = (
                self._extended(text[consumed : ends[-1]]),
                bytearray(),
                ends[-1],
            )
        self.tail, self.is_inside = self._extended(text[consumed:]), lines.ends_inside
        self.n_records += len(ends)
        return inner_records

    def _extended(self, text: bytes) -> bytearray | None:
        if self.tail is None or len(self.tail) + len(text) > self.max_bytes:
            return None
        self.tail += text
        return self.tail


def _scan_both_quote_states(
    lines: DataFrame, resolved: frozenset[tuple[int, bool]] = frozenset()
) -> DataFrame:
    """Return a summary row per (split, start state) pair. Pairs in `resolved` have no size limit on head and tail."""

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            limits = {
                state: math.inf if (split[0], state) in resolved else MAX_GUESSED_BYTES
                for state in (False, True)
            }
            scans = {state: _SplitScan(state, limit) for state, limit in limits.items()}
            for chunk in chunks:
                for scan in scans.values():
                    scan.advance(chunk)
            rows = [
                (*split, state, s.is_inside, s.n_records, s.head, s.tail)
                for state, s in scans.items()
            ]
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    schema = arrow_schema(_SPLIT_SUMMARY_SCHEMA)
    return lines.mapInArrow(summarize_splits, _SPLIT_SUMMARY_SCHEMA)


def _resolve_split_states(summaries: DataFrame) -> pa.Table:
    """Select each split's summary for its actual start state, adding its head record's `record_no` and `no_in_file`."""
    metadata = summaries.withColumn(
        "is_complete", F.expr("head IS NOT NULL AND tail IS NOT NULL")
    ).drop("head", "tail")
    if len(candidates := metadata.limit(2 * MAX_SPLITS + 1).toArrow()) > 2 * MAX_SPLITS:
        raise ValueError(
            f"more than {MAX_SPLITS:,} splits; raise spark.sql.files.maxPartitionBytes"
        )
    candidates = candidates.sort_by(
        [(name, "ascending") for name in ("file", "start", "starts_inside")]
    )
    file_ids = (
        pc.rank(candidates["file"], tiebreaker="dense").to_numpy()[::2].astype(np.int64)
    )
    is_first_split = np.diff(file_ids, prepend=0) > 0
    from_outside, from_inside = (
        candidates["ends_inside"].to_numpy().astype(bool).reshape(-1, 2).T
    )
    ends_inside = compute_quote_states(
        is_first_split | (from_outside == from_inside), from_outside
    )
    if len(unclosed := np.flatnonzero(ends_inside & np.roll(is_first_split, -1))):
        raise MalformedCsvError(
            f"{candidates['file'][2 * unclosed[0]]} has an unclosed quote"
        )

    plan = candidates.take(2 * np.arange(len(file_ids)) + np.roll(ends_inside, 1))
    counts = plan["n_records"].to_numpy()
    records_before = np.cumsum(counts) - counts
    no_in_file = records_before - np.maximum.accumulate(records_before * is_first_split)
    has_header = (no_in_file == 0) & (counts > 0)
    positions = {
        "record_no": records_before + 1 - np.cumsum(has_header),
        "no_in_file": no_in_file,
    }
    return pa.table(dict(zip(plan.column_names, plan.columns)) | positions)


def _extract_fragments(summaries: DataFrame, plan: pa.Table) -> DataFrame:
    """Return each split's resolved head and tail as `text`, with the position of the record they belong to."""
    starts = summaries.sparkSession.createDataFrame(plan.select(_SPLIT_START_COLUMNS))
    unpivot = "stack(2, head, no_in_file, record_no, tail, no_in_file + n_records, NULL) AS (text, no_in_file, record_no)"
    return (
        summaries.join(starts, ["split_id", "starts_inside"])
        .selectExpr("file", "start", unpivot)
        .where("len(text) > 0")
    )


def _concat_fragments(fragments: pa.Table) -> bytes:
    return b"".join(fragments.sort_by("start")["text"].to_pylist())


class _RecordParser:
    """Parses complete records into rows, using the first file's header for the schema."""

    def __init__(self, header: Sequence[bytes | None]):
        self.header = header
        columns = "".join(f"field_{i} binary, " for i in range(len(header)))
        self.ddl = f"{columns}{FILE} string, {RECORD_NO} bigint, {NO_IN_FILE} bigint"
        self.schema = arrow_schema(self.ddl)

    def parse(
        self, text: bytes, file: str, record_no: int, no_in_file: int
    ) -> pa.RecordBatch:
        records = LineBuffer(text).fields()
        offsets = records.offsets.to_numpy()[:-1]
        n_fields = records.value_lengths().to_numpy()
        if len(malformed := np.flatnonzero(n_fields > len(self.header))):
            reason = f"has {n_fields[malformed[0]]} fields, but the header has {len(self.header)}"
            raise MalformedCsvError(
                f"record {no_in_file + malformed[0]} of {file} {reason}"
            )
        columns = (
            records.values.take(pa.array(offsets + i, mask=n_fields <= i))
            for i in range(len(self.header))
        )
        positions = (
            start + np.arange(len(records)) for start in (record_no, no_in_file)
        )
        return pa.record_batch(
            [*columns, pa.repeat(file, len(records)), *positions], schema=self.schema
        )


def _parse_inner_records(
    lines: DataFrame, plan: pa.Table, parser: _RecordParser
) -> DataFrame:
    starts = plan.sort_by("split_id").select(_SPLIT_START_COLUMNS)
    broadcast_starts = lines.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in starts.columns]
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (split_id, file, _), chunks in _group_by_split(batches):
            index = np.searchsorted(broadcast_starts.value[0], split_id)
            starts_inside, record_no, no_in_file = (
                column[index] for column in broadcast_starts.value[1:]
            )
            scan = _SplitScan(starts_inside)
            for chunk in chunks:
                record_offset = max(scan.n_records, 1)
                if inner_records := scan.advance(chunk):
                    yield parser.parse(
                        inner_records,
                        file,
                        record_no + record_offset,
                        no_in_file + record_offset,
                    )

    return lines.mapInArrow(parse_partition, parser.ddl)


def _parse_boundary_records(fragments: DataFrame, parser: _RecordParser) -> DataFrame:
    def parse_group(group: pa.Table) -> pa.Table:
        text = _concat_fragments(group)
        file = group["file"][0].as_py()
        no_in_file = group["no_in_file"][0].as_py()
        if no_in_file:
            return pa.table(
                parser.parse(
                    text, file, pc.max(group["record_no"]).as_py() or 0, no_in_file
                )
            )
        if LineBuffer(text).fields().to_pylist() not in ([], [parser.header]):
            raise MalformedCsvError(f"{file} has another header than the first file")
        return parser.schema.empty_table()

    return fragments.groupBy("file", "no_in_file").applyInArrow(parse_group, parser.ddl)
