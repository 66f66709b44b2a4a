"""Tests for compaction with concurrent writers, size tiers and long write histories."""

import random
import shutil
import threading
from functools import partial
from pathlib import Path

import pytest
from cellweave.jobs.accumulating import get_accumulator_table
from cellweave.plans.parallelism import run_concurrently
from cellweave.sources.listing import TableListing
from cellweave.sources.schemas import ENTRY_SCHEMA
from cellweave.sources.stored import StoredTable
from tests.support import Stopped, create_df, collect_sorted_rows


def remove_retired_folders(table):
    for folder in table.retired_folders():
        shutil.rmtree(folder)


def replicate_write(table, folder, labels):
    """Copy a folder as a new append for each label, which is much faster than a Spark write."""
    next_seq = 1 + max(int(child.name[:8]) for child in Path(table.location).iterdir())
    for seq, label in enumerate(labels, next_seq):
        shutil.copytree(folder, f"{table.location}/{seq:08d}-append-{label}")


@pytest.fixture
def during_save(monkeypatch):
    """Register a callback to run once between planning and saving a write of the given kind."""

    def register_callback(kind, callback):
        original_save = StoredTable._save
        pending = [callback]

        def save_with_callback(table, df, listing, write):
            if write.kind == kind and pending:
                pending.pop()()
            original_save(table, df, listing, write)

        monkeypatch.setattr(StoredTable, "_save", save_with_callback)

    return register_callback


def test_concurrent_writers_count_each_row_exactly_once(spark, workspace):
    barrier = threading.Barrier(3)

    def run_writer(writer):
        table = get_accumulator_table(workspace, "total")
        for step in range(3):
            barrier.wait(60)
            table.append(
                create_df(spark, [(0, 0, 1), (writer, step, 1)]), f"{writer}-{step}"
            )
            table.compact()

    run_concurrently(spark, [partial(run_writer, writer) for writer in (1, 2, 3)])
    table = get_accumulator_table(workspace, "total")
    remove_retired_folders(table)
    per_writer_cells = [(writer, step, 1) for writer in (1, 2, 3) for step in range(3)]
    assert collect_sorted_rows(table.read()) == [(0, 0, 9), *per_writer_cells]


@pytest.mark.parametrize("seed", range(4))
def test_interleaved_stale_writers_include_each_append_exactly_once(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    location = str(tmp_path)
    committed_appends = []
    pending = []
    listings = [TableListing(spark, location) for _ in range(3)]
    for step in range(50):
        idx = rng.randrange(len(listings))
        listing = listings[idx]
        action = rng.choice(["append", "merge", "finish", "finish", "look"])
        if action == "append":
            pending.append((listing, listing.begin("append", str(step))))
        elif action == "merge" and len(current := listing.current()) > 1:
            pending.append((listing, listing.begin_merge(rng.sample(current, 2))))
        elif action == "finish" and pending:
            listing, write = pending.pop(rng.randrange(len(pending)))
            Path(listing.folder(write)).mkdir(exist_ok=True)
            Path(listing.folder(write), "_SUCCESS").touch()
            listing.finish(write)
            committed_appends += [write] * (write.kind == "append")
        latest = TableListing(spark, location)
        included = [
            source for write in latest.current() for source in latest.holdings(write)
        ]
        assert sorted(write for write in included if write.kind == "append") == sorted(
            committed_appends
        )
        if action == "look":
            listings[idx] = latest


@pytest.mark.parametrize("ends_last", ["merged", "full"])
def test_concurrent_compaction_does_not_restore_replaced_rows(
    spark, workspace, during_save, ends_last
):
    table = workspace.table("cells", ENTRY_SCHEMA)
    for val in (1, 2):
        table.append(create_df(spark, [(1, 1, val)]))
    replace = partial(table.replace, create_df(spark, [(9, 9, 9)]))

    def append_and_compact():
        for _ in range(2):
            table.append(create_df(spark, []))
        table.compact()

    if ends_last == "merged":
        during_save("merged", replace)
        table.compact()
    else:
        during_save("full", append_and_compact)
        replace()
    assert collect_sorted_rows(table.read()) == [(9, 9, 9)]


def test_interrupted_compaction_leaves_table_unchanged(spark, workspace, during_save):
    def interrupt():
        raise Stopped

    table = workspace.table("cells", ENTRY_SCHEMA, partition_by=("row_idx",))
    for val in (1, 2):
        table.append(create_df(spark, [(1, 1, val)]), f"label{val}")
    original_folders = table.current_folders()
    during_save("merged", interrupt)
    with pytest.raises(Stopped):
        table.compact()
    assert table.current_folders() == original_folders
    table.compact()
    assert collect_sorted_rows(table.read_labelled()) == [
        (1, 1, 1, "label1"),
        (1, 1, 2, "label2"),
    ]


def test_read_raises_if_folders_were_deleted_during_compaction(spark, workspace):
    table = get_accumulator_table(workspace, "total")
    for val in (1, 2, 3):
        table.append(create_df(spark, [(1, 1, val)]))
    listing = TableListing(spark, table.location)
    writes = listing.current()
    table._merge(listing, writes[:2])
    shutil.rmtree(listing.folder(writes[0]))
    table._merge(listing, writes[1:])
    with pytest.raises(FileNotFoundError, match="were removed"):
        table.read()


def test_tiered_compaction_of_small_batches_does_not_rewrite_large_product(
    spark, workspace
):
    table = get_accumulator_table(workspace, "product")
    table.replace(
        spark.range(50_000).selectExpr("id row_idx", "xxhash64(id) col_idx", "1 val")
    )
    (base_folder,) = table.current_folders()
    for batch in range(17):
        batch_df = spark.range(10 * batch, 10 * batch + 10, numPartitions=1)
        table.append(
            batch_df.selectExpr("id row_idx", "xxhash64(id) col_idx", "-1 val")
        )
        table.compact_tiers()
        assert (
            table.current_folders()[0] == base_folder
            and len(table.current_folders()) <= 9
        )
    merged_folders = [str(folder) for folder in Path(table.location).glob("*-merged-*")]
    assert 0 < spark.read.parquet(*merged_folders).count() <= 2 * 170
    assert table.read().count() == 50_000 - 170

    replicate_write(table, base_folder, range(7))
    table.compact_tiers()
    assert base_folder in table.retired_folders()
    assert table.read().groupBy().sum("val").first()[0] == 8 * 50_000 - 170
