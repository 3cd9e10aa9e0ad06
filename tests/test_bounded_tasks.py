"""Test that per-task memory usage and job shuffle volume stay bounded as tables grow."""

import re
import tracemalloc
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from tabulark.functions.arrow import to_lists
from tabulark.operators.neighbors import set_postings, weight_postings
from tabulark.operators.neighbors.deviations import nearest_by_products
from tabulark.operators.neighbors.postings import Work
from tabulark.plans.transactions import repeats
from tests.support import make_transaction, get_executed_plan, rows


def measure_peak_memory(func) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_set_indexing_memory_is_bounded_on_full_shard(spark):
    ids = np.arange(120_000)
    items = to_lists(ids[:, None] % 30_000 * 20 + np.arange(20))
    sets = pa.table(
        {
            "id": ids,
            "n_copies": np.ones_like(ids),
            "bucket": np.zeros_like(ids),
            "items": items,
        }
    )
    options = {"least": Fraction(1, 2), "n_shards": 1, "work": Work.counter(spark)}
    pairs, peak = measure_peak_memory(
        lambda: set_postings.similar_in_shard(sets[-1:], sets, **options)
    )
    assert (
        sorted(pairs["b"].to_pylist()) == [29_999, 59_999, 89_999]
        and peak < 3 * sets.nbytes
    )


@pytest.mark.parametrize("metric", ["jaccard", "euclidean", "cosine"])
def test_nearest_neighbor_search_memory_is_bounded_on_full_shard(spark, metric):
    ids = np.arange(120_000)
    items = ids[:, None] % 30_000 * 25 + np.arange(25)
    shard, search = (
        pa.table({"id": ids, "items": to_lists(items)}),
        set_postings.nearest_in_shard,
    )
    if metric != "jaccard":
        shard = shard.append_column("weights", to_lists(np.full(items.shape, 0.2)))
        search = partial(weight_postings.nearest_in_shard, metric=metric)
    actual, peak = measure_peak_memory(
        lambda: search(shard[59_999:60_000], shard, k=5, work=Work.counter(spark))
    )
    assert (
        actual["neighbor"].to_pylist() == [29_999, 89_999, 119_999, 0, 1]
        and peak < 3 * shard.nbytes
    )


def test_transaction_dedup_partition_count_scales_with_input(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(repeats, "IDS_PER_TASK", 2)
    n_ids = spark.sparkContext.defaultParallelism + 5
    folder = tables(
        card_transactions=[make_transaction(i, 3_600 + i) for i in range(n_ids)] * 2
    )
    counts = repeats.fraud_by_time_of_day(spark, folder).where("n_transactions > 0")
    assert re.search(
        rf"hashpartitioning\(txn_id#\w+, {n_ids}\), REPARTITION_BY_NUM",
        get_executed_plan(counts),
    )
    assert rows(counts) == [
        ("all", False, "midnight", n_ids),
        ("repeats", False, "midnight", n_ids - 1),
    ]


def test_distance_computation_memory_is_bounded_on_full_tile():
    ids = np.arange(4_096)
    vectors = np.random.default_rng(0).normal(size=(len(ids), 4))
    zeros = np.zeros_like(ids)
    squared_norms = (vectors**2).sum(axis=1)
    dot_products = vectors[:512] @ vectors.T
    columns = {
        "id": ids,
        "bucket": zeros,
        "group": zeros,
        "square": squared_norms,
        "length": np.sqrt(squared_norms),
    }
    tile = pa.table(columns | {"pulls": to_lists(np.zeros((len(ids), 1)))})
    args = tile[:512], tile, dot_products, np.zeros((1, 1)), 1, ["euclidean", "cosine"]
    actual, peak = measure_peak_memory(lambda: nearest_by_products(*args))
    assert (
        actual["neighbor"][:512].to_pylist()
        == np.argsort(squared_norms - 2 * dot_products)[:, 1].tolist()
    )
    assert peak < 4 * dot_products.nbytes
