"""Read labelled images stored as fixed-length binary records: an id field, a label field and the pixel data."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.runtime import collect_bounded, create_local_df
from tabulark.sources.files import glob_paths
from tabulark.sources.schemas import SCHEMAS, ddl
from tabulark.sources.tables import load

VALID_STATUS = "ok"
SPLIT_BYTES = 16 << 20
MAX_RECORD_FILES = 1_000_000


@dataclass(frozen=True)
class RecordLayout:
    """Record field sizes in bytes. The label is the last byte of its field; pixel order is (channel, row, column)."""

    id_bytes: int = 4
    label_bytes: int = 4
    channels: int = 3
    height: int = 64
    width: int = 64
    classes: int = 10

    @property
    def shape(self) -> tuple[int, int, int]:
        return self.channels, self.height, self.width

    @property
    def header_bytes(self) -> int:
        return self.id_bytes + self.label_bytes

    @property
    def record_bytes(self) -> int:
        return self.header_bytes + math.prod(self.shape)

    def label(self, payload: Column) -> Column:
        """Return the unsigned label byte, even if out of range, or null if the record has the wrong length."""
        label_byte = F.conv(
            F.hex(F.substring(payload, self.header_bytes, 1)), 16, 10
        ).cast("int")
        return F.when(F.length(payload) == self.record_bytes, label_byte)


def load_records(
    spark: SparkSession, data_dir: str, layout: RecordLayout = RecordLayout()
) -> DataFrame:
    """Load raw records from the `image_records*.bin` files in `data_dir`, falling back to its `image_records` table."""
    pattern = f"{data_dir}/image_records*.bin"
    if glob_paths(spark, pattern):
        return read_record_files(spark, pattern, layout.record_bytes)
    return load(spark, data_dir, "image_records")


def read_record_files(
    spark: SparkSession, pattern: str, record_bytes: int, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read fixed-length record files into (`record_no`, `payload`) rows, numbered from 1 in file name order.

    Each task reads one byte range, so files can be of any size. A truncated file yields a short final payload,
    whereas Spark's built-in fixed-length reader would fail the job.
    """
    listing = (
        spark.read.format("binaryFile")
        .load(pattern)
        .select("path", "length")
        .where("length > 0")
    )
    files = sorted(collect_bounded(listing, MAX_RECORD_FILES, "record files"))
    first_record_nos = accumulate(
        (math.ceil(length / record_bytes) for _, length in files), initial=1
    )
    rows = [
        (path, length, first_no)
        for (path, length), first_no in zip(files, first_record_nos)
    ]
    stride = max(split_bytes // record_bytes, 1) * record_bytes
    splits = (
        create_local_df(spark, rows, "path string, length bigint, first_no bigint")
        .select(
            "path",
            "first_no",
            F.expr(f"explode(sequence(0L, length - 1, {stride}L)) AS offset"),
        )
        .repartition(max(sum(math.ceil(length / stride) for _, length in files), 1))
    )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            data = _read_range(split["path"], split["offset"], stride)
            payloads = [
                data[start : start + record_bytes]
                for start in range(0, len(data), record_bytes)
            ]
            first_no = split["first_no"] + split["offset"] // record_bytes
            yield pa.record_batch(
                {
                    "record_no": range(first_no, first_no + len(payloads)),
                    "payload": payloads,
                }
            )

    return splits.mapInArrow(read_splits, ddl(SCHEMAS["image_records"]))


def decode_records(
    records: DataFrame, layout: RecordLayout = RecordLayout()
) -> DataFrame:
    """Add `status` ('missing', 'bad_length', 'bad_label' or 'ok') and, if valid, `image_id`, `label` and `pixels`."""
    payload, label = F.col("payload"), F.col("label")
    status = (
        F.when(payload.isNull(), "missing")
        .when(label.isNull(), "bad_length")
        .when(label >= layout.classes, "bad_label")
        .otherwise(VALID_STATUS)
    )
    fields = {
        "image_id": F.lower(F.hex(F.substring(payload, 1, layout.id_bytes))),
        "label": label,
        "pixels": F.substring(
            payload, layout.header_bytes + 1, math.prod(layout.shape)
        ),
    }
    validated = records.withColumn("label", layout.label(payload)).withColumn(
        "status", status
    )
    return validated.withColumns(
        {
            name: F.when(F.col("status") == VALID_STATUS, field)
            for name, field in fields.items()
        }
    )


def get_valid_images(
    records: DataFrame, layout: RecordLayout = RecordLayout()
) -> DataFrame:
    """Return `record_no`, `label` and `pixels` for records with a valid length and label."""
    return (
        decode_records(records, layout)
        .where(F.col("status") == VALID_STATUS)
        .select("record_no", "label", "pixels")
    )


def get_invalid_records(
    records: DataFrame, layout: RecordLayout = RecordLayout()
) -> DataFrame:
    """Return `record_no`, `status` and the raw `payload` for records that fail validation."""
    return (
        decode_records(records, layout)
        .where(F.col("status") != VALID_STATUS)
        .select("record_no", "status", "payload")
    )


def _read_range(uri: str, offset: int, length: int) -> bytes:
    fs, path = FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
    with fs.open_input_file(path) as file:
        return file.read_at(length, offset)
