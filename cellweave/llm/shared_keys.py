"""Find the hashed keys that occur more than once in a corpus with a very large number of keys.

Nearly all keys are unique, so they are packed into arrays for the shuffle and only the duplicate
keys are expanded into rows.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc
from pyspark.sql.types import StructType

from cellweave.llm.arrays import run_start_mask, mix64, stable_sort
from cellweave.llm.corpus import map_texts
from cellweave.plans.parallelism import get_shuffle_partitions
from cellweave.plans.scratch import write_with_metrics, staged

KEYS_PER_SHARD = 1_000_000

# A document sample determines the shard count and the hot keys, but not which rows are returned.
_SAMPLE_FRACTION = 0.02
_HOT_KEY_MIN_SAMPLE_COUNT = 8
_HOT_KEY_SHARD_FRACTION = 0.01
# A key beyond this limit accounts for less than 1 / _MAX_HOT_KEYS of all entries and is not salted.
_MAX_HOT_KEYS = 100_000

Emitter = Callable[[pa.RecordBatch], list[np.ndarray]]


def find_shared_keys(docs: DataFrame, emit: Emitter, extra_schema: str) -> DataFrame:
    """Return the entries whose key occurs more than once, along with the key's ``frequency``.

    ``emit`` maps a batch of ``row_key`` and ``text`` to entries: a uniformly distributed long
    ``key``, the source ``row_key``, and the integer columns declared in ``extra_schema``. Hot keys
    are salted across all shards, and every entry of a hot key gets the same estimated frequency.
    """
    docs = docs.select("row_key", "text")
    schema = f"key long, row_key long, {extra_schema}"
    fields = StructType.fromDDL(schema)
    num_shards, hot_keys, hot_counts = _plan_shards(
        map_texts(docs.sample(_SAMPLE_FRACTION, 0), emit, schema)
    )

    def pack_by_shard(batch: pa.RecordBatch) -> list:
        keys, row_keys, *extra_cols = emit(batch)
        is_hot = pc.is_in(keys, hot_keys).to_numpy(zero_copy_only=False)
        shard_ids = mix64((keys ^ (row_keys * is_hot)).view(np.uint64)) % num_shards
        shard_ids, order = stable_sort(shard_ids)
        shard_starts = np.flatnonzero(run_start_mask(shard_ids))
        offsets = np.append(shard_starts, len(shard_ids)).astype(np.int32)
        columns = (values[order] for values in (keys, row_keys, *extra_cols))
        return [
            shard_ids[shard_starts],
            *(pa.ListArray.from_arrays(offsets, values) for values in columns),
        ]

    def filter_shared_keys(packed: pa.Table) -> pa.Table:
        entries = pa.table(
            {name: pc.list_flatten(packed[name]) for name in fields.names}
        )
        encoded_keys = entries["key"].combine_chunks().dictionary_encode()
        exact_counts = pa.array(np.bincount(encoded_keys.indices))
        estimated_counts = hot_counts.take(
            pc.index_in(encoded_keys.dictionary, hot_keys)
        )
        frequency = pc.coalesce(estimated_counts, exact_counts).take(
            encoded_keys.indices
        )
        return entries.append_column("frequency", frequency).filter(
            pc.greater(frequency, 1)
        )

    array_schema = ", ".join(
        f"{field.name} array<{field.dataType.simpleString()}>" for field in fields
    )
    return (
        map_texts(docs, pack_by_shard, f"shard int, {array_schema}")
        .repartitionById(num_shards, col("shard"))
        .groupBy("shard")
        .applyInArrow(filter_shared_keys, f"{schema}, frequency long")
    )


def _plan_shards(sample: DataFrame) -> tuple[int, pa.Array, pa.Array]:
    """Estimate the shard count, the hot keys and their frequencies from a sample of entries."""
    frequent_keys, metrics = write_with_metrics(
        lambda key_counts: staged(
            key_counts.filter(col("count") >= _HOT_KEY_MIN_SAMPLE_COUNT)
        ),
        sample.groupBy("key").count(),
        entries=F.sum("count"),
    )
    estimated_entries = (metrics["entries"] or 0) / _SAMPLE_FRACTION
    num_shards = max(
        math.ceil(estimated_entries / KEYS_PER_SHARD),
        get_shuffle_partitions(sample.sparkSession),
    )
    hot_key_rows = (
        frequent_keys.select(
            "key", ceil(col("count") / _SAMPLE_FRACTION).alias("frequency")
        )
        .filter(
            col("frequency") > _HOT_KEY_SHARD_FRACTION * estimated_entries / num_shards
        )
        .orderBy(desc("frequency"))
        .take(_MAX_HOT_KEYS)
    )
    keys, frequencies = (
        pa.array([row[column] for row in hot_key_rows], pa.int64()) for column in (0, 1)
    )
    return num_shards, keys, frequencies
