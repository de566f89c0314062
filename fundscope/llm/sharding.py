"""Places documents on shards through a lookup table that shards fill in turn.

Each shard has its own preference order of the table's slots: a permutation given by a start and a
stride hashed from its name. Shards take turns, each claiming its most preferred free slot, until
the table is full. Every shard then holds nearly the same number of slots, and when a shard is added
or removed few slots of the others change hands. A document's key is hashed to a slot, and the slot
names the shard.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.shared import hash_without_key, unused


def is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_owners(shards: list[str], size: int) -> list[int]:
    """The position in ``shards`` of the owner of each slot. ``size`` has to be prime, so that every
    stride visits all slots."""
    if not is_prime(size) or not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("the table size has to be prime, with distinct shards and no more of them than slots")
    at = [xxhash.xxh64_intdigest(s, 1) % size for s in shards]
    stride = [xxhash.xxh64_intdigest(s, 2) % (size - 1) + 1 for s in shards]
    owners, free = [-1] * size, size
    while free:
        for i in range(min(len(shards), free)):
            while owners[at[i]] >= 0:
                at[i] = (at[i] + stride[i]) % size
            owners[at[i]] = i
            free -= 1
    return owners


def assign_shards(docs: DataFrame, shards: list[str], size: int = 65537, key: str = "doc_id",
                  column: str = "shard") -> DataFrame:
    """Every row of ``docs`` with the name of its shard in ``column`` (which replaces a column of
    that name).

    Rows with equal keys share a shard. Rows without a key are spread by their other columns. The
    table has ``size`` rows and is broadcast: rows are placed without a shuffle.
    """
    slot, owner = unused(docs, "slot", "owner")
    table = docs.sparkSession.createDataFrame(
        pd.DataFrame({slot: range(size), owner: [shards[i] for i in slot_owners(shards, size)]}),
        f"`{slot}` long, `{owner}` string")
    hashed = F.coalesce(hash_without_key(docs, key), F.xxhash64(key))
    placed = docs.withColumn(slot, F.pmod(hashed, F.lit(size))).join(F.broadcast(table), slot, "left")
    return placed.withColumn(column, F.col(owner)).drop(slot, owner)
