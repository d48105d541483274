"""Assign documents to shards by a weighted hash tree of regions, racks and shards.

Every shard draws an exponential waiting time from the document's hash, with
its weight as the rate. A subtree's draw is the shortest of its shards',
which is distributed like a single draw with the subtree's total weight. The
document descends from the top into the child with the shortest draw. If a
weight changes or a shard is added, other draws stay as they were: documents
move only out of or into the subtrees whose weights changed, and a new shard
takes documents only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.columns import free_names, whole_id, whole_text


@dataclass(frozen=True)
class Shard:
    region: int
    rack: int
    number: int
    weight: float = 1.0


def shard_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0, 1, 2, ... of equal weight, filling one rack and one region after the other."""
    racks = [n // per_rack for n in range(shards)]
    return [Shard(rack // racks_per_region, rack, n) for n, rack in enumerate(racks)]


def _draw(key: Column, shard: Shard) -> Column:
    """Minus the logarithm of a hash in (0, 1), by the weight. Shards with the shortest draw win."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard.number), key), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / shard.weight


def _shortest(children: list[Column]) -> Column:
    return F.least(*children) if len(children) > 1 else children[0]


def choose_shard(key: Column, tree: list[Shard]) -> Column:
    """``region``, ``rack`` and ``shard`` of a key, as a struct that also has the winning ``draw``.

    Shards without weight get nothing.
    """
    if len({s.number for s in tree}) < len(tree) or not any(s.weight > 0 for s in tree):
        raise ValueError("a tree needs a shard with a weight, and numbers that differ")
    ordered = sorted((s for s in tree if s.weight > 0), key=lambda s: (s.region, s.rack, s.number))
    regions = []
    for _, region in groupby(ordered, key=lambda s: s.region):
        racks = []
        for _, rack in groupby(region, key=lambda s: s.rack):
            racks.append(_shortest([
                F.struct(_draw(key, s).alias("draw"), F.lit(s.region).alias("region"), F.lit(s.rack).alias("rack"), F.lit(s.number).alias("shard"))
                for s in rack
            ]))
        regions.append(_shortest(racks))
    return _shortest(regions)


def assign_shards(docs: DataFrame, tree: list[Shard], id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``region``, ``rack`` and ``shard``, decided by the id and the tree alone.

    A null id is the smallest id, and rows with the same id share a shard.
    Columns of those names are replaced.
    """
    (place,) = free_names(docs, "place")
    placed = docs.withColumn(place, choose_shard(whole_id(id_col), tree))
    return placed.withColumns({c: F.col(f"{place}.{c}") for c in ("region", "rack", "shard")}).drop(place)


def number_slots(rows: DataFrame, blocks: int = 256) -> DataFrame:
    """``rows`` with ``slot``, which numbers the rows of each ``shard`` from 0 without gaps.

    Each shard is split by a hash of the row into ``blocks``, which are
    numbered in separate tasks; a small table of block sizes has each block's
    first slot.
    """
    block, first = free_names(rows, "block", "first")
    split = rows.withColumn(block, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("shard", block).agg(F.count(F.lit(1)).alias(first))
    starts = sizes.withColumn(first, F.coalesce(F.sum(first).over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("shard", block).orderBy(*[F.col(f"`{c}`") for c in rows.columns]))
    numbered = split.withColumn("slot", within - 1).join(starts, ["shard", block])
    return numbered.withColumn("slot", (F.col("slot") + F.col(first)).cast("long")).select(*rows.columns, "slot")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``docs`` reduced to the id, its ``size`` (UTF-8 bytes of the text plus ``overhead``) and the text's ``text_crc32``."""
    text = whole_text(text_col)
    return docs.select(id_col, (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
