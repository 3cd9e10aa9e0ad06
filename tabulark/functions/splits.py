"""Repeatable holdouts, folds and draws. A row's side depends on its key alone, never on order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5
HOLDOUT_ONE_IN = 5


def split_hash(key: str, seed: int = 1) -> Column:
    """The first 32 bits of MD5('<seed>:<key>'), which any other tool can reproduce."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(digest.substr(1, 8), 16, 10).cast("long")


def is_held_out(key: str, seed: int = 1, one_in: int = HOLDOUT_ONE_IN) -> Column:
    """True for the test side of a split, which gets about one row in `one_in`."""
    return split_hash(key, seed) % one_in == 0


def training_fold(key: str, seed: int = 1, folds: int = FOLDS) -> Column:
    """A fold from 0, independent of the side that `is_held_out` gives the row for the same seed."""
    return (F.floor(split_hash(key, seed) / HOLDOUT_ONE_IN) % folds).cast("int")


def cross_validation_fold(key: str, seed: int = 1, folds: int = FOLDS) -> Column:
    """A fold from 0, for cross-validation without a holdout."""
    return (split_hash(key, seed) % folds).cast("int")


def uniform_draw(*columns: Column | str, seed: int = 0) -> Column:
    """A number in (0, 1) that looks random and is fixed by the values, so that a retried task draws it again."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
