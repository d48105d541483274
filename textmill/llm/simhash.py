"""Near-duplicate documents by SimHash, found with a table of distances to pivots.

A pivot is a fixed reference fingerprint. The Hamming distance of a
fingerprint to a pivot changes by at most one for every bit that changes,
so two fingerprints within ``max_bits`` bits of each other differ by at most
``max_bits`` in every coordinate of the table. The pivots of one group
differ only inside one region of bits. There are ``max_bits + 2`` regions,
so close fingerprints have equal coordinates in at least two whole groups,
and those equal coordinates are the keys on which candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.columns import free_names, whole_id, whole_text
from textmill.llm.components import connected_components
from textmill.session import reliable_checkpoint

BITS = 64
#: Fingerprints compared pair by pair under one key; more go through their one-bit variants.
PAIRWISE = 64


def fingerprint(text: str, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of the word shingles of ``text``, repeats included.

    A-Z are lower-cased; words are runs without ASCII white space. A text
    with fewer words than a shingle has is one shingle; without words the
    fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = len(words) - words_per_shingle + 1
    if n < 2:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], seed) for a, b in zip(starts, ends[words_per_shingle - 1 :].tolist())], "<u8"
    )
    ones = np.zeros(BITS, np.int64)
    for part in range(0, n, 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3) -> DataFrame:
    """``doc`` (the id) and ``fingerprint`` (a long) of every document; a null text is the empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, words_per_shingle) for t in batch.column(1).to_pylist()]
            signed = np.array(prints, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc", "fingerprint"])

    texts = docs.select(whole_id(id_col).alias("doc"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(run, "doc long, fingerprint long")


def pivots(regions: int) -> list[list[int]]:
    """For each region of bits, its pivots: square waves over that region, and zero elsewhere.

    Wave ``w`` is set at the bits whose number within the region shares an
    odd number of binary digits with ``w``.
    """
    edges = [BITS * r // regions for r in range(regions + 1)]
    return [
        [
            sum(1 << bit for bit in range(low, high) if ((bit - low + 1) & wave).bit_count() % 2)
            for wave in range(1, 1 << (high - low).bit_length())
        ]
        for low, high in zip(edges, edges[1:])
    ]


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _flipped(fingerprint: Column, mask: int) -> Column:
    signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
    return fingerprint.bitwiseXOR(F.lit(signed).cast("long"))


def pivot_table(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``near`` (its distances to all pivots) and ``keys`` (one per pair of regions).

    The distance to a pivot less the distance to zero depends on the bits of
    the pivot's region alone; a key hashes those of two regions.
    """
    of = F.col("fingerprint")
    near = [F.array(*[F.bit_count(_flipped(of, p)).cast("byte") for p in group]) for group in pivots(max_bits + 2)]
    table = prints.select(of, F.array(*near).alias("near"), F.bit_count(of).alias("ones"))
    local = [F.transform(F.col("near")[r], lambda d: d - F.col("ones")) for r in range(max_bits + 2)]
    keys = [F.xxhash64(F.lit(a), F.lit(b), local[a], local[b]) for a, b in combinations(range(max_bits + 2), 2)]
    return table.select("fingerprint", F.flatten("near").alias("near"), F.array(*keys).alias("keys"))


def similar_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``fingerprint`` values at most ``max_bits`` bits apart.

    Any two such values are linked, directly or through values that are as
    close to both. ``max_bits`` is even.
    """
    if max_bits % 2 or max_bits < 2:
        raise ValueError("max_bits must be even and at least 2")
    table = reliable_checkpoint(pivot_table(prints, max_bits))
    keyed = table.select("fingerprint", "near", F.explode("keys").alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > PAIRWISE).select("key")
    one, other = keyed.join(crowded, "key", "left_anti").alias("one"), keyed.alias("other")
    apart = F.zip_with("one.near", "other.near", lambda x, y: F.abs(x - y))
    pairs = one.join(
        other,
        (F.col("one.key") == F.col("other.key"))
        & (F.col("one.fingerprint") < F.col("other.fingerprint"))
        & (F.array_max(apart) <= max_bits)
        & (_distance(F.col("one.fingerprint"), F.col("other.fingerprint")) <= max_bits),
    ).select(F.col("one.fingerprint").alias("a"), F.col("other.fingerprint").alias("b"))
    many = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(_links_by_variants(many, max_bits // 2))


def _links_by_variants(prints: DataFrame, flips: int) -> DataFrame:
    """The same links for values too crowded to compare pair by pair: they meet halfway.

    All that reach a value by flipping ``flips`` bits are within twice as
    many of each other, and are linked to the smallest of them: the links
    grow with the values, not with their square.
    """
    masks = {0}
    for _ in range(flips):
        masks |= {m ^ (1 << b) for m in masks for b in range(BITS)}
    variants = F.explode(F.array(*[_flipped(F.col("fingerprint"), m) for m in sorted(masks)]))
    met = prints.select(F.col("fingerprint").alias("b"), variants.alias("value"))
    groups = met.groupBy("value").agg(F.min("b").alias("a"), F.collect_list("b").alias("b")).where(F.size("b") > 1)
    return groups.select("a", F.explode("b").alias("b")).where("a != b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words_per_shingle: int = 3, max_bits: int = 2,
) -> DataFrame:
    """The group of each document: documents joined by links of at most ``max_bits`` differing bits.

    Returns ``doc`` (the id), ``fingerprint`` and ``component`` (the smallest
    id in the group), one row for each row of ``docs``. A null text is the
    empty text, with fingerprint zero; a null id is the smallest id.
    """
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, words_per_shingle))
    distinct = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc").alias("low")))
    roots = connected_components(similar_fingerprints(distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component")
    return prints.join(groups, "fingerprint").select("doc", "fingerprint", "component")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words_per_shingle: int = 3, max_bits: int = 2,
) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of near duplicates.

    Rows that share that id all stay, as parts of one document.
    """
    found = near_duplicates(docs, id_col, text_col, words_per_shingle, max_bits)
    (doc,) = free_names(docs, "doc")
    gone = found.where("doc != component").select(F.col("doc").alias(doc)).distinct()
    return docs.withColumn(doc, whole_id(id_col)).join(gone, doc, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
