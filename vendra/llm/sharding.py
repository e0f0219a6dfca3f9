"""Placing rows on shards through a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of prime
size: a start and a step, both from a hash of its name, visit each slot once.
The shards take turns, and each claims the first slot of its order that is still
free. So shards get equal parts, and when one is added or removed most slots
keep their shard. A row's key picks a slot by its hash.

The table has a fixed size, whatever the number of rows, and is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def _number(name: str, salt: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{salt}:{name}".encode(), digest_size=8).digest(), "big")


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that claimed it.

    The result depends on the names alone, not on their order: shards take
    their turns by name.
    """
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and at least one slot each")
    turns = sorted(range(len(shards)), key=lambda i: shards[i])
    at = {i: _number(shards[i], "start") % slots for i in turns}
    step = {i: _number(shards[i], "step") % (slots - 1) + 1 for i in turns}
    table, free = [-1] * slots, slots
    while free:
        for i in turns[:free]:
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
    return table


def assign_shards(docs: DataFrame, shards: Sequence[str], key_col: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of those names.

    Rows with equal keys share a shard; a null key counts as one more key. The
    rows are not shuffled: each looks its slot up in the broadcast table.
    """
    spark = docs.sparkSession
    table = [(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, slots))]
    lookup = spark.createDataFrame(table, "slot int, shard string")
    rows = docs.drop("slot", "shard") if key_col not in ("slot", "shard") else docs
    slot = F.pmod(F.xxhash64(F.col(key_col)), F.lit(slots)).cast("int")
    if key_col in ("slot", "shard"):
        rows = rows.withColumn("_slot", slot).drop("slot", "shard").withColumnRenamed("_slot", "slot")
    else:
        rows = rows.withColumn("slot", slot)
    return rows.join(F.broadcast(lookup), "slot", "left").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")


def write_shards(docs: DataFrame, shards: Sequence[str], path: str, key_col: str = "doc_id") -> None:
    """Write the rows as Parquet with one folder per shard, ``path/shard=<name>``; ``path`` must not exist yet."""
    assign_shards(docs, shards, key_col).write.partitionBy("shard").parquet(path)
