import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc, xxhash64
from tokenizers import Tokenizer

from cellweave.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    place_pieces,
)
from cellweave.llm.queries import get_word_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_equal,
    create_documents_df,
    random_text,
)
from tests.support import get_executed_plan


def get_sequence_usage(packed_df, capacity):
    tokens_by_sequence = defaultdict(int)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == tokens_by_sequence[chunk.sequence_id]
        tokens_by_sequence[chunk.sequence_id] += chunk.length
    assert max(tokens_by_sequence.values()) <= capacity
    return tokens_by_sequence


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_contain_each_token_exactly_once(spark, tokenizer_dir, vocabulary):
    tokenizer_path = os.path.join(tokenizer_dir, vocabulary)
    edge_case_text = "It's ΟΔΟΣ ΟΔΟΣ's é ́a <|endoftext|>x <|end oftext|> 12 3 ' s"
    rows = [
        (1, random_text(1, 20_000, 9)),
        (2, edge_case_text),
        (3, "a " * 63),
        (4, "a " * 64),
        *EDGE_CASE_ROWS,
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 64):
            chunk = ids[start : start + 64]
            expected.append((doc_id, start, len(chunk), len(ids), chunk.tobytes()))
    packed_df = pack_documents(
        create_documents_df(spark, rows), tokenizer_path, end_id=1, capacity=64
    )
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    get_sequence_usage(packed_df, 64)


def test_packing_is_near_optimal_and_independent_of_partitioning(spark):
    chunks_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "id * id % 701 + 1 AS length"
    )
    packed_df = place_pieces(chunks_df, groups=3)
    tokens_by_sequence = get_sequence_usage(packed_df, 2048)
    assert len(tokens_by_sequence) <= sum(tokens_by_sequence.values()) / 2048 + 4
    assert_rows_equal(
        place_pieces(chunks_df.repartition(5), groups=3), packed_df.collect()
    )


def test_token_ids_are_placed_without_passing_through_python(spark):
    chunks_df = spark.range(600, numPartitions=3).selectExpr(
        "nullif(id % 400, 7) AS doc_id",
        "id % 400 + 1 AS length",
        "binary(string(id % 400)) AS ids",
    )
    bins = OpenBins(2048)
    sorted_chunks = chunks_df.orderBy(
        desc("length"), xxhash64(*chunks_df.columns)
    ).collect()
    packed_df = place_pieces(chunks_df, groups=1)
    python_nodes = [
        node
        for node in get_executed_plan(packed_df).splitlines()
        if "MapInArrow" in node
    ]
    assert len(python_nodes) == 1 and "ids#" not in python_nodes[0]
    assert_rows_equal(
        packed_df, [(*chunk, *bins.place(chunk.length)) for chunk in sorted_chunks]
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    def serialize_ids(*ids):
        return np.array(ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, serialize_ids(7)),
        (0, 0, 2, serialize_ids(5, 6)),
        (1, 0, 2, serialize_ids(8, 9)),
    ]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    expected = [
        (0, 3, [2, 1], serialize_ids(5, 6, 7, 300, 300)),
        (1, 2, [2], serialize_ids(8, 9)),
    ]
    assert_rows_equal(assemble_sequences(packed_df, pad_id=300, capacity=5), expected)


def test_empty_table(spark, tokenizer_dir):
    assert_rows_equal(
        pack_documents(
            create_documents_df(spark, []),
            get_word_tokenizer_path(tokenizer_dir),
            end_id=1,
        ),
        [],
    )
