"""Document sharding by consistent hashing with a permutation-based lookup table.

Implements Maglev hashing (Eisenbud et al., NSDI 2016). Slot counts per shard differ by at most one,
and changing the number of shards reassigns close to the minimum number of documents. The table
depends only on the settings; per-row work is limited to Spark's built-in hash and a broadcast join.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    split,
    xxhash64,
)

from tremorlake.llm.rows import unwrap_row, wrap_row
from tremorlake.sources.storage import materialize

NUM_SLOTS = 65_537
# Caps the broadcast size while still supporting 20,000 shards balanced to within 1%.
MAX_SLOTS = 2**21


def _iter_slot_preferences(shard: int, slots: int, seed: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. Any stride covers a prime-sized table."""
    digest = hashlib.sha256(f"{seed}/{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def build_lookup_table(shards: int, slots: int = NUM_SLOTS, seed: int = 0) -> list[int]:
    """Build the slot-to-shard table, giving each shard its next preferred free slot round-robin."""
    if not 1 <= shards <= slots <= MAX_SLOTS:
        raise ValueError(f"expected 1 <= shards <= slots <= {MAX_SLOTS}")
    if slots < 2 or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"the number of slots must be a prime, not {slots}")
    preferences = [
        _iter_slot_preferences(shard, slots, seed) for shard in range(shards)
    ]
    slot_to_shard = [-1] * slots
    for i in range(slots):
        shard = i % shards
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot_to_shard[slot] < 0)
        ] = shard
    return slot_to_shard


def assign_shards(
    docs_df: DataFrame,
    shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    slots: int = NUM_SLOTS,
    seed: int = 0,
) -> DataFrame:
    """Add zero-based `slot` and `shard` columns without a shuffle.

    Assignment depends only on `key_cols`, so texts may be null, empty or of any length. Rows with
    equal keys, including null, go to the same shard and are not deduplicated. Existing `slot` and
    `shard` columns are overwritten.
    """
    slot_to_shard = split(
        lit(",".join(map(str, build_lookup_table(shards, slots, seed)))), ","
    )
    lookup_df = docs_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(slot_to_shard.cast("array<int>")).alias("slot", "shard")
    )
    # Materialize the table so that it is broadcast once, not shipped as a literal with every task.
    lookup_df = broadcast(materialize(lookup_df))
    slot = pmod(xxhash64(lit(seed), *key_cols), lit(slots)).cast("int")
    return unwrap_row(
        wrap_row(docs_df, slot=slot).join(lookup_df, "slot"), "slot", "shard"
    )


def range_partition_shards(sharded_df: DataFrame) -> DataFrame:
    """Range-partition and sort by shard and slot, splitting large shards and hot keys evenly."""
    partitioned_df = sharded_df.repartitionByRange(
        "shard", "slot", spark_partition_id()
    )
    return partitioned_df.sortWithinPartitions("shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, partitioned by shard."""
    range_partition_shards(sharded_df).write.partitionBy("shard").parquet(path)
