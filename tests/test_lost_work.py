"""Tests that results stay correct after executor loss drops shuffle outputs and cached blocks."""

from cellweave.queries import cells
from tests.support import assert_matches_sql, simulate_executor_loss


def test_row_numbering_and_salted_joins_recompute_deterministically(
    spark, awkward_dir, tiny_pieces
):
    reindexed = cells.compact_indices(spark, awkward_dir)
    for _ in range(2):
        assert_matches_sql(reindexed, cells.COMPACT_INDICES_SQL, awkward_dir)
        simulate_executor_loss(spark)
