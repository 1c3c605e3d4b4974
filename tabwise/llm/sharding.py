"""Placing documents on shards with a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own,
given by an offset and a step. The shards take turns claiming their next free
slot until the table is full. Slots are thus shared evenly, and when a shard
comes or goes few of the others' slots move. A document's hash names its
slot, and the broadcast table its shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime well above a hundred times the number of shards keeps them even.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot; ``size`` must be a prime above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names and no more of them than slots")
    at = [zlib.crc32(f"offset {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    table, free = [-1] * size, size
    while free:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % size
            table[at[i]], free = i, free - 1
            if not free:
                break
    return table


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with the name of each row's ``shard`` as an added column (replacing one of that name).

    Rows with equal keys share a shard; rows without a key are spread by
    their text. The broadcast table has ``size`` rows whatever the input.
    """
    spark = docs.sparkSession
    owners = ",".join(map(str, lookup_table(shards, size)))
    names = F.array(*[F.lit(s) for s in shards])
    slots = (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("_slot", "_owner"))
             .select("_slot", F.get(names, F.col("_owner").cast("int")).alias("shard")))
    hashed = F.when(F.col(key).isNull(), F.xxhash64("text")).otherwise(F.xxhash64(key))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"),
                       F.pmod(hashed, F.lit(size)).cast("int").alias("_slot"))
    return rows.join(F.broadcast(slots), "_slot").select("row.*", "shard")
