import pytest
from pyspark.sql import functions as F

from tabulark.operators.joins import skewed_join
from tests.support import get_executed_plan, rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_partition_is_split_when_other_side_is_aggregated_on_join_key(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    facts = spark.range(0, 9_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id % 500, 1))")
    )
    key_counts = facts.where("key != 2").groupBy("key").count()
    baseline_df = facts.join(key_counts, "key", how)
    skew_join_df = skewed_join(facts, key_counts, "key", how=how)
    assert "skew=true" not in get_executed_plan(baseline_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert rows(skew_join_df) == rows(baseline_df)
