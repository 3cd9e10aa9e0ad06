"""Join wide rows, such as full documents, to a narrow table that matches only some of them.

A regular join shuffles every wide row once the narrow table is too large to broadcast. A Bloom filter (a bitmap of its
hashed join keys) is bounded in size and can always be broadcast. Rows whose bit is unset cannot match and stay in their
input partition; only the rest are shuffled. A saturated filter has more false positives but does not affect the result.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.storage import materialize
from tabulark.runtime import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, measure_size

BITS_PER_KEY = 32
# Size of the bitmaps built by Spark's `bitmap_construct_agg`.
BLOCK_BITS = 1 << 15
MAX_BLOCKS = MAX_BROADCAST_BYTES * 8 // BLOCK_BITS


def wide_join(
    wide: DataFrame,
    narrow: DataFrame,
    key: str,
    how: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform a null-safe "semi", "anti" or "left" join. The join key must have the same type on both sides.

    `narrow` is read several times and `wide` up to twice, so both should be plain table scans.
    """
    if how not in ("semi", "anti", "left"):
        raise ValueError(f"how must be semi, anti or left, not {how!r}")
    added_fields = [
        field for field in narrow.schema if field.name != key and how == "left"
    ]

    def join_null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        join_condition = F.col(f"wide.{key}").eqNullSafe(F.col(f"narrow.{key}"))
        joined = left.alias("wide").join(right.alias("narrow"), join_condition, how)
        return joined.select(
            "wide.*", *(f"narrow.{field.name}" for field in added_fields)
        )

    n_rows, n_bytes = measure_size(narrow)
    if n_rows <= max_broadcast_rows and n_bytes <= MAX_BROADCAST_BYTES:
        return join_null_safe(wide, F.broadcast(narrow))
    candidates, unmatched = split_by_bloom_filter(
        wide,
        narrow,
        key,
        min(math.ceil(n_rows * BITS_PER_KEY / BLOCK_BITS), MAX_BLOCKS),
    )
    if how == "semi":
        return join_null_safe(candidates, narrow)
    null_columns = (F.lit(None).cast(field.dataType) for field in added_fields)
    return join_null_safe(candidates, narrow).union(
        unmatched.select("*", *null_columns)
    )


def split_by_bloom_filter(
    wide: DataFrame, narrow: DataFrame, key: str, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `wide`, without shuffling it, into rows whose key may be in `narrow` and rows that cannot match."""

    def hash_to_position(column: str) -> tuple[Column, Column]:
        position = F.pmod(F.xxhash64(column), F.lit(n_blocks * BLOCK_BITS))
        return F.floor(position / BLOCK_BITS), (position % BLOCK_BITS).cast("int")

    block, bit = hash_to_position(key)
    blocks = narrow.groupBy(block.alias("block")).agg(
        F.bitmap_construct_agg(bit).alias("bits")
    )
    bitmap = F.broadcast(materialize(blocks, "key-bitmap")).alias("bitmap")

    block, bit = hash_to_position(f"rows.{key}")
    byte = F.conv(
        F.hex(F.substring("bitmap.bits", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_set = (F.col("bitmap.block") == block) & (F.getbit(byte, bit % 8) == 1)
    rows = wide.alias("rows")
    return rows.join(bitmap, is_set, "semi"), rows.join(bitmap, is_set, "anti")
