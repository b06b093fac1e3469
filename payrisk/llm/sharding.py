"""Cut a corpus into shards of nearly equal bytes, keeping equal texts together.

Minimax contiguous partition: documents are put in the order of a hash of their
text, so equal texts are neighbours. Texts that share the leading bits of the
hash form one atomic group. The smallest capacity that still fits the ordered
groups into the wanted number of shards is found by binary search, each
candidate checked greedily, and the cuts are made under that capacity.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table, with_slots


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... begin in a list of ordered group sizes.

    No partition into ``shards`` contiguous parts has a smaller largest part.
    Among those partitions each cut is put as near to an even split of what is
    left as the capacity allows.
    """
    ends = [0, *accumulate(sizes)]
    total, n = ends[-1], len(sizes)

    def reach(start: int, capacity: int) -> int:
        return bisect_right(ends, ends[start] + capacity) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = reach(at, capacity)
        return at == n

    low, high = max([*sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    # The earliest begin of each shard from which the rest still fits.
    earliest = [n]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for k in range(1, shards):
        even = ends[at] + (total - ends[at]) / (shards - k + 1)
        near = bisect_left(ends, even)
        if near > at and even - ends[near - 1] <= ends[min(near, n)] - even:
            near -= 1
        at = min(max(near, earliest[shards - k], at), reach(at, low))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 40, row_bytes: int = 16,
                    atom_bits: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; a null text counts as
    empty. Shard sizes are as equal as the atomic groups allow (law ``bytes``);
    a group larger than an even share fills a shard of its own. ``slot`` numbers
    a shard's documents from 0. An empty table gives no rows; a repeated row
    gets a slot of its own. The driver sees at most 2**atom_bits group sizes,
    whatever the table holds. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(text), 64 - atom_bits).alias("atom"))
    groups = sorted((r.atom, r.bytes) for r in
                    rows.groupBy("atom").agg(F.sum("size").alias("bytes")).collect())
    starts = [groups[i][0] if i < len(groups) else 1 << atom_bits
              for i in minimax_cuts([size for _, size in groups], shards)]
    shard = reduce(lambda a, b: a + b, [(F.col("atom") >= F.lit(start)).cast("int")
                                        for start in starts], F.lit(0))
    placed = with_slots(rows.withColumn("shard", shard), "shard", ["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes."""
    return shard_documents(table(spark, sf_dir, "documents"))
