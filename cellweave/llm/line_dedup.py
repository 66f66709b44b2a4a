"""Cross-document line deduplication using a sharded minimal perfect hash.

The index stores neither lines nor their hashes. For each distinct line it has three bits of hash
function, a fingerprint, a document count and the smallest document id. Shards are never collected
in one place: line hashes are shuffled to them, and only the line numbers to drop are joined back.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    size,
    split,
    xxhash64,
)

from cellweave.llm.corpus import (
    skew_join,
    carrying,
    with_row_key,
    map_texts,
    materialize_and_count,
    remove_lines,
)
from cellweave.llm.perfect_hash import NO_SLOT, PerfectHash
from cellweave.plans.parallelism import get_shuffle_partitions

# Target number of lines that a task indexes or looks up at a time.
LINES_PER_SHARD = 500_000

_MAX_DOC_ID = 2**63 - 1
_LINE_SCHEMA = "row_key long, holder long, number int, high long, low long"
_SHARD_SCHEMA = """shard long, level_sizes array<long>, bits binary, fingerprints binary,
    counts binary, first_holders binary"""


@carrying
def drop_shared_lines(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    keep: Sequence[str] = (),
    lines_per_shard: int = LINES_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines``, and ``n_dropped``.

    A line's key is the line with surrounding ASCII whitespace trimmed and A to Z lower-cased. If a
    key has at least ``min_chars`` code points and occurs in at least ``min_documents`` documents,
    it is dropped from all but the document with the smallest id, which keeps every occurrence.

    A null or empty text counts as one empty line. Rows with the same id form one document, so
    duplicate rows are not deduplicated against each other. Rows with a null id form one document
    that sorts last.
    """
    docs = with_row_key(docs, keep)
    texts_df = docs.select(
        "row_key", coalesce("doc_id", lit(_MAX_DOC_ID)).alias("holder"), "text"
    )
    lines_df, num_lines = materialize_and_count(
        map_texts(texts_df, partial(_hash_lines, min_chars), _LINE_SCHEMA)
    )
    num_shards = max(
        math.ceil(num_lines / lines_per_shard),
        get_shuffle_partitions(docs.sparkSession),
    )
    lines_df = lines_df.withColumn("shard", pmod("high", lit(num_shards)))
    dropped_df = _probe_index(
        lines_df,
        _build_index(lines_df),
        2 * math.ceil((num_lines + 1) / num_shards),
        min_documents,
    )
    dropped_per_row_df = dropped_df.groupBy("row_key").agg(
        collect_set("number").alias("dropped")
    )
    return skew_join(docs, dropped_per_row_df, "row_key", how="left").select(
        "doc_id",
        remove_lines(col("text"), col("dropped")).alias("text"),
        *keep,
        size(split("text", "\n")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _hash_lines(min_chars: int, batch: pa.RecordBatch) -> list:
    rows, line_numbers, digests = [], [], []
    for row, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
        for line_number, line in enumerate(text.lower().split(b"\n")):
            key = line.strip()
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                rows.append(row)
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(key))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    rows = pa.array(rows, pa.int64())
    return [
        batch["row_key"].take(rows),
        batch["holder"].take(rows),
        line_numbers,
        high,
        low,
    ]


def _get_hash_halves(lines: pa.Table) -> list[np.ndarray]:
    return [lines[half].to_numpy().view(np.uint64) for half in ("high", "low")]


def _build_index(lines_df: DataFrame) -> DataFrame:
    """Build one row per shard, containing its perfect hash function and the arrays it indexes."""

    def build_shard(keys: pa.Table) -> pa.Table:
        high, low = _get_hash_halves(keys)
        perfect_hash = PerfectHash.build(high, low)
        slot_order = np.argsort(perfect_hash.slots(high, low))
        doc_counts = np.minimum(keys["documents"].to_numpy(), np.iinfo(np.uint32).max)
        shard = {
            "shard": keys["shard"][0].as_py(),
            "level_sizes": perfect_hash.level_sizes,
            "bits": perfect_hash.bits.words.tobytes(),
            "fingerprints": low[slot_order].astype("<u2").tobytes(),
            "counts": doc_counts[slot_order].astype("<u4").tobytes(),
            "first_holders": keys["first_holder"]
            .to_numpy()[slot_order]
            .astype("<i8")
            .tobytes(),
        }
        return pa.Table.from_pylist([shard])

    return (
        lines_df.groupBy("shard", "high", "low")
        .agg(
            count_distinct("holder").alias("documents"),
            F.min("holder").alias("first_holder"),
        )
        .groupBy("shard")
        .applyInArrow(build_shard, _SHARD_SCHEMA)
    )


def _probe_index(
    lines_df: DataFrame, index_df: DataFrame, lines_per_salt: int, min_documents: int
) -> DataFrame:
    """Return the ``row_key`` and line ``number`` of each line to drop.

    To handle skew from frequent lines, probes are salted (the ``lane`` column) and each hot shard
    is replicated once per salt value.
    """

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        def read_array(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(shard[name][0].as_py(), dtype)

        high, low = _get_hash_halves(probes)
        slots = PerfectHash(
            shard["level_sizes"][0].as_py(), read_array("bits", "<u8")
        ).slots(high, low)
        is_indexed = (slots != NO_SLOT) & (
            read_array("fingerprints", "<u2")[slots] == low.astype("<u2")
        )
        is_shared = read_array("counts", "<u4")[slots] >= min_documents
        is_later_doc = (
            read_array("first_holders", "<i8")[slots] != probes["holder"].to_numpy()
        )
        return probes.select(["row_key", "number"]).filter(
            is_indexed & is_shared & is_later_doc
        )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts_df, "shard").withColumn("lane", salt).drop("lanes")

    salt_counts_df, _ = materialize_and_count(
        lines_df.groupBy("shard").agg(ceil(count("*") / lines_per_salt).alias("lanes"))
    )
    probes_df = add_salt(lines_df, pmod(xxhash64("row_key", "number"), col("lanes")))
    replicas_df = add_salt(
        materialize_and_count(index_df)[0], explode(sequence(lit(0), col("lanes") - 1))
    )
    return (
        probes_df.groupBy("shard", "lane")
        .cogroup(replicas_df.groupBy("shard", "lane"))
        .applyInArrow(probe_shard, "row_key long, number int")
    )
