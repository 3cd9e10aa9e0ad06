"""Size-limited stratified sampling in which duplicate texts count only once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.functions.splits import uniform_draw
from tabulark.llm.storage import materialize
from tabulark.operators.joins import skewed_join

_SAMPLE_KEY_COLUMNS = ["stratum", "draw", "n_bytes"]


def sample_texts(
    texts: DataFrame, stratum: Column, max_rows: int, seed: int
) -> tuple[pa.Table, DataFrame]:
    """Sample up to `max_rows` distinct values of `text`, evenly across strata. Texts and strata must be non-null.

    Returns an Arrow table with the `stratum` and `n_bytes` of each sampled text, sorted by stratum, and a DataFrame of
    the distinct matching rows of `texts`, where `sample_no` is the index into that table. The lowest hashes in each
    stratum are selected, so duplicates and row order do not affect the sample. Only hashes are shuffled until the
    returned DataFrame is evaluated.
    """
    keyed = texts.withColumns(
        dict(
            zip(
                _SAMPLE_KEY_COLUMNS,
                (stratum, uniform_draw("text", seed=seed), F.octet_length("text")),
            )
        )
    )
    keys = materialize(keyed.select(_SAMPLE_KEY_COLUMNS).distinct(), "text-hashes")
    # Draws are uniform, so this prefilter keeps far more rows per stratum than needed, but few enough for one task.
    candidates = skewed_join(keys, keys.groupBy("stratum").count(), "stratum").where(
        f"draw * count < {2 * max_rows + 100}"
    )
    ranked = candidates.withColumn(
        "turn",
        F.row_number().over(
            Window.partitionBy("stratum").orderBy(*_SAMPLE_KEY_COLUMNS[1:])
        ),
    )
    sample = (
        ranked.orderBy("turn", "stratum")
        .limit(max_rows)
        .select(_SAMPLE_KEY_COLUMNS)
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in _SAMPLE_KEY_COLUMNS])
    sample_df = texts.sparkSession.createDataFrame(
        sample.append_column("sample_no", [np.arange(len(sample))])
    )
    return (
        sample,
        keyed.join(F.broadcast(sample_df), _SAMPLE_KEY_COLUMNS)
        .select("sample_no", *texts.columns)
        .distinct(),
    )
