import random

import pytest

from cellweave.llm import induced_sorting, near_duplicates, repeated_passages
from cellweave.llm.line_dedup import drop_shared_lines
from cellweave.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cellweave.llm.repeated_passages import ShardLimits, remove_repeated_passages
from cellweave.llm.run_files import LocalRunStore, RemoteRunStore
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    replace_random_words,
    create_documents_df,
    random_text,
)


def test_shared_lines_are_kept_only_in_first_document(spark):
    rows = [
        (2, " A SHARED line\r\nnine char\n0123456789\nééééééééé\nÉcoles et lycées\n"),
        (1, "a shared line\nnine char\na shared line\nééééééééé\nécoles et lycées"),
        (3, "0123456789"),
        (4, "only here, but twice\nonly here, but twice"),
        (5, random_text(5, 40_000, 4)),
        (6, random_text(5, 20_000, 4) + "\nand its own end"),
        *(
            (i, f"{random_text(i, 5)}\n" + "the very frequent line\n" * 200)
            for i in range(10, 200)
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = drop_shared_lines(
        create_documents_df(spark, rows), lines_per_shard=3000
    )
    assert_rows_equal(result_df, plain.remove_shared_lines(rows))


def test_groups_match_brute_force_near_similarity_threshold(spark):
    words = random_text(1, 300).split()
    long_text = random_text(2, 30_000)
    rows = [
        *(
            (i, replace_random_words(random_text(i % 3, 120), i, i % 4 + 1))
            for i in range(150)
        ),
        *((200 + i, " ".join(words[100 + 8 * i : 184 + 8 * i])) for i in range(12)),
        *((300 + size, random_text(3, size + 4)) for size in (3, 4, 5, 7, 40, 50, 63)),
        (400, long_text),
        (401, replace_random_words(long_text, 1, 500)),
        (402, replace_random_words(long_text, 2, 900)),
        *EDGE_CASE_ROWS,
    ]
    result_df = near_duplicate_groups(create_documents_df(spark, rows), tile_sets=16)
    assert_rows_equal(result_df, plain.find_near_duplicate_groups(rows))


def test_groups_match_brute_force_when_all_sets_overlap(spark):
    rng = random.Random(0)
    words = [str(number) for number in range(40)]
    rows = [(i, " ".join(rng.sample(words, rng.randint(2, 20)))) for i in range(200)]
    result_df = near_duplicate_groups(
        create_documents_df(spark, rows), shingle_words=1, percent=55
    )
    assert_rows_equal(result_df, plain.find_near_duplicate_groups(rows, 1, 55))


def test_large_cluster_deduplicates_to_one_row_with_few_comparisons(spark, monkeypatch):
    original_verify = near_duplicates._verified
    pair_counts = []

    def counting_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", counting_verify)
    cluster_rows = [
        (i, replace_random_words(random_text(0, 200), i, 1), "a") for i in range(600)
    ]
    other_rows = [
        (700, "twice", "b"),
        (700, "twice", "a"),
        (None, "twice"),
        (701, ""),
        (702, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, cluster_rows + other_rows), keep=["source"]
    )
    assert_rows_equal(
        deduplicated_df,
        [cluster_rows[0], other_rows[1], (701, "", None), (702, "", None)],
    )
    assert sum(pair_counts) < 2 * len(cluster_rows)


def test_repeated_passages_match_brute_force(spark):
    digit_text = "".join(f"{i:03}" for i in range(100))
    long_text = random_text(9, 12_000)
    rows = [
        (1, f"<{digit_text[:200]}>"),
        (2, f"[{digit_text[:200]}]"),
        (3, f"({digit_text[:199]})"),
        (4, "z" * 200),
        (5, "y" * 201),
        (6, f"{random_text(6, 50)} {'again ' * 3000}{random_text(7, 50)}"),
        (7, digit_text[:100]),
        (8, digit_text[100:]),
        (9, long_text),
        (10, replace_random_words(long_text, 1, 300)),
        *(
            (
                i,
                f"{random_text(i, 30)} {random_text(0, 25 + i % 9)} {random_text(-i - 99, 9)}",
            )
            for i in range(20, 60)
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows)),
        plain.remove_repeated_spans(rows, 200),
    )


@pytest.mark.parametrize("window", [13, 40])
def test_skewed_anchors_and_spilling_do_not_affect_results(spark, window):
    rng = random.Random(window)
    rows = [
        (i, "".join(rng.choices(["a" * (window // 7), "b"], k=60))) for i in range(60)
    ]
    limits = ShardLimits(pieces_per_shard=200, pieces_per_anchor=2, memory_items=2000)
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, limits=limits
    )
    assert_rows_equal(result_df, plain.remove_repeated_spans(rows, window))


@pytest.mark.parametrize("runs", [LocalRunStore, RemoteRunStore])
def test_shards_exceeding_memory_limit_spill_and_recurse(spark, monkeypatch, runs):
    def count_executor_calls(target, name):
        original = getattr(target, name)
        call_count = spark.sparkContext.accumulator(0)

        def counting_wrapper(*args):
            call_count.add(1)
            return original(*args)

        monkeypatch.setattr(target, name, counting_wrapper)
        return call_count

    shard_count = count_executor_calls(repeated_passages, "_search_shard")
    spill_count = count_executor_calls(runs, "add")
    recursion_levels = count_executor_calls(induced_sorting, "_name_stretches")
    if runs is RemoteRunStore:
        # Use Arrow's in-memory file system to mock an object store.
        monkeypatch.setattr(
            repeated_passages, "shared_folder", lambda _: "mock:///shared"
        )
    rows = [(i, replace_random_words(random_text(0, 1500), i, 40)) for i in range(8)]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), limits=ShardLimits(memory_items=1000)
    )
    assert_rows_equal(result_df, plain.remove_repeated_spans(rows, 200))
    assert (
        recursion_levels.value >= 3 * shard_count.value > 0
        and spill_count.value > 50 * shard_count.value
    )


@pytest.mark.parametrize(
    "operator", [drop_shared_lines, near_duplicate_groups, remove_repeated_passages]
)
def test_handles_empty_table_and_null_text(spark, operator):
    assert_rows_equal(operator(create_documents_df(spark, [])), [])
    assert len(operator(create_documents_df(spark, [(1, None)])).collect()) == 1
