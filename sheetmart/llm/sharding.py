"""Assign rows to shards with Maglev consistent hashing.

The lookup table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load
Balancer" (2016). Slot counts differ by at most one between shards, and adding or removing a shard
reassigns few rows other than that shard's own.
"""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.documents import unique_column_name

# Must be prime. With at least 100 slots per shard, the imbalance between shards is under 1%.
TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**23


def build_lookup_table(
    shards: int | Iterable[int], table_size: int = TABLE_SIZE
) -> np.ndarray:
    """Build the slot-to-shard table. `shards` is a shard count, or shard ids in any order.

    Each shard has its own permutation of the slots, defined by an offset and a stride hashed from
    its id. Shards fill the table round-robin, each taking the next free slot in its permutation.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 <= len(shard_ids) <= table_size or shard_ids[0] < 0:
        raise ValueError(
            f"there must be 1 to {table_size} shards, with ids of 0 or more"
        )
    if table_size > MAX_TABLE_SIZE or not _is_prime(table_size):
        raise ValueError(
            f"the table size must be a prime up to {MAX_TABLE_SIZE}, not {table_size}"
        )
    next_slots = [
        xxhash.xxh64_intdigest(b"offset %d" % shard) % table_size for shard in shard_ids
    ]
    strides = [
        xxhash.xxh64_intdigest(b"stride %d" % shard) % (table_size - 1) + 1
        for shard in shard_ids
    ]
    table = [None] * table_size
    for i in range(table_size):
        shard_idx = i % len(shard_ids)
        while table[next_slots[shard_idx]] is not None:
            next_slots[shard_idx] = (
                next_slots[shard_idx] + strides[shard_idx]
            ) % table_size
        table[next_slots[shard_idx]] = shard_ids[shard_idx]
    return np.array(table, np.int32)


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add a `shard` column, replacing any existing column of that name.

    Each key is hashed to a slot of the broadcast lookup table, so there is no shuffle. Equal keys
    map to the same shard, as do all null keys. Keep `table_size` fixed when the shards change.
    """
    slot_col = unique_column_name(df, "slot")
    shard_col = unique_column_name(df, "owner")
    lookup = pa.table(
        {
            slot_col: np.arange(table_size),
            shard_col: build_lookup_table(shards, table_size),
        }
    )
    lookup = F.broadcast(df.sparkSession.createDataFrame(lookup))
    sharded_df = df.join(
        lookup, F.pmod(F.xxhash64(key), F.lit(table_size)) == F.col(slot_col)
    )
    return sharded_df.withColumn("shard", F.col(shard_col)).drop(slot_col, shard_col)


def rebalance_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Colocate the rows of each shard. Spark splits shards that are too large for one task."""
    return sharded_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def shard_preserving_order(df: DataFrame, shards: int | Iterable[int]) -> DataFrame:
    """Add a `shard` column and sort by it, preserving the input order within each shard.

    A large shard is spread over consecutive partitions, so no task has to sort all of it.
    """
    order_col = unique_column_name(df, "place")
    sharded_df = assign_shards(df.withColumn(order_col, _row_order_key(df)), shards)
    return sharded_df.orderBy("shard", order_col).drop(order_col)


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the rows to a new folder as Parquet partitioned by `shard`, and read them back."""
    rebalance_by_shard(sharded_df).write.partitionBy("shard").parquet(folder)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _row_order_key(df: DataFrame) -> Column:
    """Return a sort key that reproduces the input row order.

    Spark reads a table's files largest first, so file scans are ordered by numbered file name.
    """
    row_id = F.monotonically_increasing_id()
    if not (
        df._jdf.queryExecution().analyzed().children().isEmpty() and df.inputFiles()
    ):
        return row_id
    metadata = df.metadataColumn("_metadata")
    return F.struct(
        F.length(metadata.file_name),
        metadata.file_name,
        metadata.file_block_start,
        row_id,
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
