import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, spark_partition_id

from feedbackmart.operators.keyed import (
    first_per_key,
    compute_key_ranges,
    find_new_rows,
)
from feedbackmart.operators.lookup import estimate_hot_key_slices, join_dimensions
from tests.support import executed_plan, setting, values

ROW_COUNT = 30_000


@pytest.fixture
def facts(spark):
    """Return skewed facts: a third with key 0, a third with null keys, a third with unique keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(ROW_COUNT).select(col("id").alias("feedback_id"), key.alias("k"))


@pytest.fixture
def dimension(spark):
    return spark.range(0, ROW_COUNT, 2).select(
        col("id").alias("k"), (col("id") + 1).alias("v")
    )


@pytest.mark.parametrize("kind, how", [("required", "inner"), ("optional", "left")])
def test_salting_does_not_change_the_result(facts, dimension, no_broadcast, kind, how):
    salted_df = join_dimensions(facts, **{kind: {"k": dimension}})
    assert "_salt" in executed_plan(salted_df)
    assert values(salted_df, "feedback_id", "v") == values(
        facts.join(dimension, "k", how), "feedback_id", "v"
    )


def test_join_supports_different_key_types(facts, dimension, no_broadcast):
    int_key_df = dimension.withColumn("k", col("k").cast("int"))
    assert (
        join_dimensions(facts, {"k": int_key_df}).count()
        == facts.join(int_key_df, "k").count()
    )


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, facts, dimension, no_broadcast
):
    def max_partition_fraction(df):
        sizes_df = df.groupBy(spark_partition_id()).agg(
            count("*").alias("n"), F.max("v")
        )
        return max(row.n for row in sizes_df.collect()) / ROW_COUNT

    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        assert max_partition_fraction(facts.join(dimension, "k", "left")) > 1 / 3
        assert (
            max_partition_fraction(join_dimensions(facts, optional={"k": dimension}))
            < 0.1
        )


def test_uniformly_distributed_keys_are_not_salted(facts):
    assert estimate_hot_key_slices(facts, ["feedback_id"]) == {}


def test_small_dimension_is_broadcast_without_salting(facts, dimension):
    plan = executed_plan(join_dimensions(facts, optional={"k": dimension}))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_deduplication_keeps_entire_first_row_regardless_of_partitioning(spark):
    rows = [(1, 9, "late"), (1, 2, None), (2, 5, "only"), (None, 1, "keyless")]
    batch_df = spark.createDataFrame(rows, "k long, place long, v string")
    for num_partitions in (1, 3):
        deduplicated_df = first_per_key(
            batch_df.repartition(num_partitions), "k", "place"
        )
        assert values(deduplicated_df) == [(1, 2, None), (2, 5, "only")]


def test_hot_key_is_partially_aggregated_before_anti_join(
    facts, dimension, no_broadcast
):
    plan = executed_plan(find_new_rows(facts, dimension, "k", "feedback_id"))
    assert (
        plan.index("LeftAnti") < plan.index("Exchange") < plan.index("partial_min_by")
    )


def test_small_batch_does_not_shuffle_existing_table(spark):
    existing_df = spark.range(5_000_000).toDF("k")
    batch_df = spark.range(4_999_998, 5_000_002).select(col("id").alias("k"), "id")
    new_df = find_new_rows(batch_df, existing_df, "k", "id")
    assert values(new_df, "k") == [5_000_000, 5_000_001]
    assert "LeftSemi, BuildRight" in executed_plan(new_df)


def test_key_ranges_are_computed_per_column_with_nulls_and_duplicates(spark):
    max_long = 2**63 - 1
    rows = [
        (5, None, None, "x"),
        (5, -max_long, None, "y"),
        (max_long, 0, None, None),
        (None,) * 4,
    ]
    df = spark.createDataFrame(rows, "a long, b long, c int, text string")
    filters = {"rows": lit(True), "with_a": isnotnull("a")}
    ranges = compute_key_ranges(df, df.columns, **filters)
    assert ranges.by_key == {
        "a": [(5, 5), (max_long, max_long)],
        "b": [(-max_long, -max_long), (0, 0)],
        "c": [],
    }
    assert (
        ranges.counts
        == compute_key_ranges(df, [], **filters).counts
        == {"rows": 4, "with_a": 3}
    )
    empty_ranges = compute_key_ranges(df.limit(0), ["a"], **filters)
    assert (empty_ranges.by_key, empty_ranges.counts) == (
        {"a": []},
        {"rows": 0, "with_a": 0},
    )
