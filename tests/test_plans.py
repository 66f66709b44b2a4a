"""Tests for skew joins, ordered row numbering, row replication and scratch storage."""

import itertools
import os
import time
from collections import Counter
from functools import partial
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from cellweave.plans import skew
from cellweave.plans.iteration import iteration
from cellweave.plans.ordering import top_n_per_group, with_running_totals
from cellweave.plans.parallelism import run_concurrently, replicate_rows
from cellweave.plans.scratch import checkpointed, scratch_scope, shared_folder, staged
from cellweave.plans.sizes import (
    broadcast_limit,
    estimate_size_from_row_counts,
    estimate_size_from_plan,
)
from cellweave.plans.skew import HotKeys, skew_safe_lookup_join
from cellweave.session import session_settings
from tests.support import (
    Stopped,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

LEFT_ROWS = (
    [(1, x) for x in range(60)] + [(2, 0), (2, 0), (3, 0), (None, 0)] + [(4, 7)] * 30
)
RIGHT_ROWS = (
    [(1, y) for y in range(40)] + [(2, y) for y in range(50)] + [(5, 0), (None, 0)]
)


@pytest.fixture
def left(spark):
    return create_df(spark, LEFT_ROWS, "key long, x long")


@pytest.fixture
def right(spark):
    return create_df(spark, RIGHT_ROWS, "key long, y long")


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_salted_join_matches_each_pair_once(
    left, right, tiny_pieces, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    expected = [
        (key, x, y)
        for key, x in LEFT_ROWS
        for right_key, y in RIGHT_ROWS
        if key is not None and key == right_key
    ]
    assert collect_sorted_rows(
        HotKeys.find(["key"], left, right).join(left, right)
    ) == sorted(expected)


def test_salted_join_distributes_key_skewed_on_both_sides(left, right, tiny_pieces):
    joined = HotKeys.find(["key"], left, right).join(left, right)
    partition_sizes = Counter(collect_sorted_rows(joined.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.5 * partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_lookup_join_matches_plain_join(spark, left, tiny_pieces, how):
    lookup_df = create_df(spark, [(1, 10), (3, 30), (9, 90)], "key long, y long")
    assert collect_sorted_rows(
        skew_safe_lookup_join(left, lookup_df, ["key"], how)
    ) == collect_sorted_rows(left.join(lookup_df, "key", how))


def test_broadcasts_only_side_known_to_be_small(spark):
    huge, small = (
        spark.range(num_rows).selectExpr("id % 3 AS key") for num_rows in (10**12, 6)
    )
    plan = get_executed_plan(HotKeys.find(["key"], huge, small).join(huge, small))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    exploded = small.withColumn("copy", explode(sequence(lit(1), lit(5))))
    assert not HotKeys.find(["key"], small, exploded).small_right


def test_large_operand_is_not_broadcast_despite_small_compressed_size(spark):
    def create_staged_df(num_rows):
        return staged(
            spark.range(num_rows).selectExpr("id div 2000 AS key", "id % 2000 AS x")
        )

    def get_broadcast_sides(joined):
        plan = get_executed_plan(joined)
        return [side for side in ("BuildLeft", "BuildRight") if side in plan]

    small = create_staged_df(100)
    large = create_staged_df(1_000_000)
    other_large = create_staged_df(1_000_000)
    assert (
        estimate_size_from_plan(large)
        < broadcast_limit(spark)
        < estimate_size_from_row_counts(large)
    )
    for left, right, expected in [
        (small, large, ["BuildLeft"]),
        (large, small, ["BuildRight"]),
        (other_large, large, []),
    ]:
        with session_settings(spark, {skew.SPLIT_ROWS_SETTING: str(10**8)}):
            assert (
                get_broadcast_sides(
                    HotKeys.find(["key"], left, right).join(left, right)
                )
                == expected
            )
    assert "BuildRight" not in get_broadcast_sides(
        skew_safe_lookup_join(small, large, ["key"], "left")
    )
    assert HotKeys.find(["key"], other_large, large).splits is not None


def test_many_to_many_join_rejects_outer_join(left, right):
    with pytest.raises(ValueError, match="inner join"):
        HotKeys.find(["key"], left, right).join(left, right, "left")


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_carry_across_range_partitions(spark, tiny_pieces, by):
    keys = [1] * 200 + [None] * 90 + [2, 3, 3]
    rows = [(key, pos, pos % 7 - 3) for pos, key in enumerate(keys)]
    result = with_running_totals(
        create_df(spark, rows, "key long, at long, x long"),
        by,
        [desc("at")],
        total=col("x"),
    )
    expected = [
        (
            key,
            pos,
            x,
            sum(
                y
                for other_key, other_pos, y in rows
                if other_pos >= pos and (other_key == key or not by)
            ),
        )
        for key, pos, x in rows
    ]
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS key", "id")
    result = top_n_per_group(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in get_executed_plan(result)
    assert collect_sorted_rows(result) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_replicate_rows_indexes_all_replicas_and_partitions_large_counts(spark):
    counts = create_df(spark, [(0,), (1,), (8192,), (8193,), (400_000,)], "size long")
    replicas = replicate_rows(counts, col("size"), "at").withColumn(
        "task", spark_partition_id()
    )
    summary = replicas.groupBy("size").agg(
        count("*"), count_distinct("at"), F.max("at")
    )
    assert collect_sorted_rows(summary) == [
        (n, n, n, n - 1) for n in (1, 8192, 8193, 400_000)
    ]
    assert replicas.filter("size = 400000").select("task").distinct().count() == 4


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    def fail():
        raise Stopped

    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(Stopped):
        run_concurrently(spark, [spark.range(1).count, fail])


def test_iteration_step_shuffles_only_for_aggregation(spark):
    cells = create_df(
        spark, [(i, j, 1) for i, j in itertools.product(range(5), repeat=2)]
    )
    with iteration(spark, 25) as loop:
        matrix = loop.pin(cells)
        ones = spark.range(5).selectExpr("id AS idx", "1 AS x")
        step = matrix.times(checkpointed(matrix.times(ones)))
        assert get_executed_plan(step).count("ENSURE_REQUIREMENTS") == 1
        assert collect_sorted_rows(step) == [(idx, 25) for idx in range(5)]


def test_iteration_restores_session_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped), iteration(spark, 1) as loop:
        cached_matrix = loop.pin(create_df(spark, [(1, 1, 1)]))
        raise Stopped
    assert spark.conf.getAll == original_conf
    assert not cached_matrix.links.storageLevel.useMemory


def test_concurrent_iterations_do_not_modify_session_config(spark):
    def run_iteration(seconds):
        with iteration(spark, 1):
            time.sleep(seconds)
            assert spark.conf.getAll == original_conf
            assert "AdaptiveSparkPlan" in get_executed_plan(
                spark.range(9).groupBy().count()
            )

    original_conf = spark.conf.getAll
    run_concurrently(
        spark, [partial(run_iteration, 0.1 * i) for i in (1, 2, 3)], at_once=2
    )
    assert spark.conf.getAll == original_conf


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_first_file_path(df):
        return urlparse(df.inputFiles()[0]).path

    unscoped_path = get_first_file_path(staged(spark.range(3)))
    with scratch_scope(spark):
        scoped_path = get_first_file_path(staged(spark.range(3)))
        assert os.path.exists(scoped_path)
    assert unscoped_path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
