"""Tests for physical plans and the distribution of skewed keys across tasks."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from gridtally import queries
from gridtally.operators.joins import overlap_join
from gridtally.operators.skew import (
    LARGE_GROUP_SETTING,
    SALT,
    salt_skewed_keys,
    with_slices,
)
from gridtally.plans.enrichment import enrich_from_inputs, get_enriched_values
from gridtally.plans.readings import get_current_values
from gridtally.sources.inputs import Inputs
from tests.comparing import collect_rows
from tests.settings import NO_BROADCAST_CONF


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def one_third_hot(spark, configure):
    configure({**NO_BROADCAST_CONF, LARGE_GROUP_SETTING: "2000"})
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    return spark.range(90_000, numPartitions=30).withColumn("key", key)


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_enrichment_without_broadcast_scans_input_twice(spark, odd_dir, configure):
    configure({**NO_BROADCAST_CONF, LARGE_GROUP_SETTING: "100"})
    inputs = Inputs(spark, odd_dir)
    deliveries, rows_read = with_read_counter(inputs.deliveries())
    enrich_from_inputs(get_current_values(deliveries), inputs).toArrow()
    assert rows_read.value == 2 * inputs.deliveries().count()


def test_current_values_use_one_shuffle_and_prune_columns(spark, small_dir, plan_of):
    plan = plan_of(get_current_values(Inputs(spark, small_dir).deliveries()))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    assert "reading_type" not in plan
    assert "IsNotNull(meter_id)" in plan


def test_both_enrichment_joins_share_one_shuffle(spark, small_dir, configure, plan_of):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(get_enriched_values(Inputs(spark, small_dir)))
    assert plan.count("SortMergeJoin") == 2
    assert plan[: plan.index("SortAggregate")].count("Exchange") == 1


def test_top_meters_apply_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(queries.top_meters_per_region(spark, small_dir))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)


@pytest.mark.parametrize("query", [queries.audit_sample, queries.newest_rows_preview])
def test_top_n_queries_avoid_global_sort(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_reports_avoid_cartesian_products_forced_broadcasts_and_python_udfs(
    spark, small_dir, configure, plan_of
):
    configure(NO_BROADCAST_CONF)
    for query in (getattr(queries, name) for name in queries.__all__):
        if query.__module__.startswith("gridtally.reports"):
            plan = plan_of(query(spark, small_dir))
            assert not re.search(
                "CartesianProduct|Broadcast|EvalPython", plan
            ), query.__name__


@pytest.mark.parametrize("row_key", [["id"], []])
def test_salting_distributes_only_the_hot_key(spark, one_third_hot, row_key):
    dimension = spark.range(-1, 1_000).select(col("id").cast("int").alias("key"))
    facts, salted_dim = salt_skewed_keys(one_third_hot, [dimension], ["key"], row_key)
    assert facts.groupBy("key", SALT).count().agg(F.max("count")).first()[0] <= 3_000
    assert collect_rows(salted_dim.filter(col(SALT) > 0).select("key").distinct()) == [
        (-1,)
    ]
    assert facts.join(salted_dim, ["key", SALT]).count() == 90_000


def test_salt_count_scales_with_rows_per_key(spark, configure):
    configure({**NO_BROADCAST_CONF, LARGE_GROUP_SETTING: "2"})
    facts, dimension = (
        spark.range(count).withColumn("key", lit(1)) for count in (20_000, 1)
    )
    assert salt_skewed_keys(facts, [dimension], ["key"], ["id"])[1].count() == 10_000


def test_overlap_join_avoids_cartesian_product_within_key(spark, configure):
    def make_intervals(count, width):
        return spark.range(count).selectExpr(
            "1 AS key", f"id * {width} AS a", f"a + {width} AS b"
        )

    large_join = overlap_join(
        make_intervals(300_000, 2), make_intervals(200_000, 3), ["key"], "a", "b"
    )
    assert tuple(large_join.selectExpr("count(*)", "sum(b - a)").first()) == (
        400_000,
        600_000,
    )

    configure({LARGE_GROUP_SETTING: "3"})
    left = make_intervals(9, 7).union(make_intervals(2, 40))
    right = make_intervals(20, 3).union(make_intervals(3, 25))
    pairs = product(left.collect(), right.collect())
    bounds = [(max(lhs.a, rhs.a), min(lhs.b, rhs.b)) for lhs, rhs in pairs]
    actual = collect_rows(overlap_join(left, right, ["key"], "a", "b"), "a", "b")
    assert actual == sorted((start, end) for start, end in bounds if start < end)


def test_hot_key_slices_are_bounded_and_ordered(one_third_hot):
    sliced = with_slices(one_third_hot, ["key"], ["id"]).filter(isnotnull("_slice"))
    slices = collect_rows(
        sliced.groupBy("key", "_slice").agg(F.min("id"), F.max("id"), F.count("*"))
    )
    keys, _, min_ids, max_ids, sizes = zip(*slices, strict=True)
    assert set(keys) == {-1} and sum(sizes) == 30_000 and max(sizes) <= 2_000
    assert all(
        prev_max < next_min
        for prev_max, next_min in zip(max_ids, min_ids[1:], strict=False)
    )
