"""Tests that the second-level pigeonhole filter has full recall and scales on templated pages."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellweave.llm import sketch_search
from cellweave.llm.near_duplicates import near_duplicate_groups
from cellweave.llm.parity_sketches import (
    ShingleSets,
    folded_sketch,
    build_sketch_matrix,
)
from cellweave.llm.sketch_search import SketchTile, covering_keys
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_equal, create_documents_df


def make_templated_pages(num_pages, slots=24, values=6):
    """Generate pages that differ only in every twelfth word, drawn from a small set of values."""
    rng = random.Random(0)
    words = [f"w{i}" for i in range(12 * slots + 12)]
    pages = []
    for _ in range(num_pages):
        words[12::12] = [f"value{rng.randrange(values)}" for _ in range(slots)]
        pages.append(" ".join(words))
    return pages


def build_sketch_tile(pages):
    shingle_sets = ShingleSets.of(pa.array(pages), 5)
    row_indices = np.arange(len(pages))
    return SketchTile(
        build_sketch_matrix([*map(folded_sketch, shingle_sets.each())]),
        shingle_sets.sizes,
        row_indices,
        row_indices,
    )


def collect_pairs(batches):
    return {pair for batch in batches for pair in zip(batch.seekers, batch.partners)}


def find_all_similar_pairs(tile, threshold_pct):
    pairs = set()
    for i, (sketch, size) in enumerate(zip(tile.sketches, tile.sizes)):
        distance = np.bitwise_count(tile.sketches[:i] ^ sketch).sum(axis=1, dtype=int)
        distance = np.maximum(distance, abs(tile.sizes[:i] - size))
        is_similar = (100 + threshold_pct) * distance <= (100 - threshold_pct) * (
            tile.sizes[:i] + size
        )
        pairs.update((i, j) for j in np.flatnonzero(is_similar))
    return pairs


@settings(deadline=None, database=None)
@given(
    st.data(), st.lists(st.integers(1, 6), min_size=1, max_size=20), st.integers(1, 4)
)
def test_sketches_within_hamming_radius_share_a_key(data, depths, num_words):
    bit_positions = st.sets(
        st.integers(0, 64 * num_words - 1), max_size=sum(depths) - 1
    )
    bits = np.tile(
        np.random.default_rng(num_words).integers(2, size=64 * num_words), (2, 1)
    )
    bits[1, list(data.draw(bit_positions))] ^= 1
    sketches = np.packbits(bits, axis=1).view(np.uint64)
    assert any(
        left_key == right_key for left_key, right_key in covering_keys(sketches, depths)
    )


@pytest.mark.parametrize(
    "count, values, percent", [(1, 2, 80), (60, 2, 80), (4000, 3, 85)]
)
def test_close_pairs_match_brute_force(count, values, percent):
    tile = build_sketch_tile(
        make_templated_pages(count, values=values)
        + make_templated_pages(1, values=values)
    )
    assert (
        collect_pairs(tile.close_pairs(percent))
        == find_all_similar_pairs(tile, percent)
        != set()
    )


def test_close_pairs_yields_bounded_batches_or_nearest_neighbors(monkeypatch):
    monkeypatch.setattr(sketch_search, "_PAIRS_HELD", 4000)
    tile = build_sketch_tile(make_templated_pages(300, values=2))
    batches = list(tile.close_pairs(60))
    expected = find_all_similar_pairs(tile, 60)
    assert collect_pairs(batches) == expected and not any(
        batch.has_more for batch in batches
    )
    assert max(len(batch.seekers) for batch in batches) < len(expected) / 3

    (nearest,) = tile.close_pairs(60, most=1)
    assert nearest.has_more and len(nearest.seekers) == len({i for i, _ in expected})
    for i, distance in zip(
        nearest.seekers, tile.distances(nearest.seekers, nearest.partners)
    ):
        assert distance == tile.distances(np.full(i, i), np.arange(i)).min()


def test_groups_from_pooled_buckets_match_brute_force(spark):
    pages = make_templated_pages(700, slots=12, values=4) + make_templated_pages(
        200, slots=14, values=3
    )
    rows = [*enumerate(pages, 1000), *EDGE_CASE_ROWS]
    expected = plain.find_near_duplicate_groups(rows)
    assert 100 < len({group for *_, group in expected}) < 800
    assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows), tile_sets=16), expected
    )


def test_comparison_count_grows_subquadratically(spark, monkeypatch, record_property):
    comparison_counter = spark.sparkContext.accumulator(0)

    class CountingTile(SketchTile):
        def distances(self, left, right):
            comparison_counter.add(len(left))
            return super().distances(left, right)

    def count_comparisons(num_pages):
        initial_count = comparison_counter.value
        pages = make_templated_pages(num_pages)
        # This near-duplicate is at the threshold, so only the oversized-bucket search can find it.
        words = pages[7].split()
        words[12:84:12] = ["other"] * 6
        groups_df = near_duplicate_groups(
            create_documents_df(spark, [*enumerate([*pages, " ".join(words)])])
        )
        assert_rows_equal(
            groups_df.filter(f"doc_id = {num_pages}"), [(num_pages, 296, 7)]
        )
        return comparison_counter.value - initial_count

    monkeypatch.setattr("cellweave.llm.near_duplicates.SketchTile", CountingTile)
    small_run_count = count_comparisons(2000)
    large_run_count = count_comparisons(8000)
    record_property("comparisons", (small_run_count, large_run_count))
    assert (
        0 < large_run_count < 8 * small_run_count and large_run_count < 8000**2 / 2 / 5
    )
