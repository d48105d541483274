"""Find benchmark items inside training documents.

An item is short and a document may be long, so their Jaccard similarity is
close to zero even where the item is contained whole. Items are therefore
partitioned by size, and for each size class documents are cut into
overlapping windows twice as long as its largest item. A contained item then
makes up a fair share of some window, and MinHash signatures of windows and
items meet. The candidates are verified by exact containment of the item's
word shingles in the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.columns import free_names, whole_id, whole_text
from textmill.session import reliable_checkpoint

HASHES = 64
#: Bits of the filter that keeps signatures and shingles no item has from being shuffled.
FILTER_BITS = 1 << 22
TEXTS_AT_ONCE = 200

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, HASHES, np.uint64)
_PLACES = _RANDOM.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str, words_per_shingle: int) -> np.ndarray:
    """A 64-bit hash of every run of words, in order; none where there are fewer words.

    A-Z are lower-cased; words are runs without ASCII white space.
    """
    words = text.encode().lower().split()
    n = len(words) - words_per_shingle + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for k in range(words_per_shingle):
        mixed += hashes[k : k + n] * _PLACES[k]
    return mixed ^ (mixed >> np.uint64(29))


def _size_class(shingles: int) -> int:
    """The power of two that is the upper size of the class."""
    return (shingles - 1).bit_length()


def _salt(function: int, size_class: int) -> np.uint64:
    """Makes keys of different hash functions and size classes different."""
    return np.uint64((HASHES * size_class + function + 1) * 0x9E3779B97F4A7C15 % 2**64)


def _wanted(keys: np.ndarray, key_filter: np.ndarray) -> np.ndarray:
    """Low bits pick the place: those of a minimum are as good as random, unlike its high ones."""
    return key_filter[keys & np.uint64(len(key_filter) - 1)]


def _starts(sizes: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Of texts that stand one after another: where each block of ``step`` shingles begins, and its text."""
    blocks = -(-sizes // step)
    owner = np.repeat(np.arange(len(sizes)), blocks)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(np.cumsum(sizes) - sizes, blocks) + within * step, owner


def window_keys(hashes: np.ndarray, sizes: np.ndarray, size_classes: list[int], key_filter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash keys of all windows that pass the filter, and the number of the text of each.

    ``hashes`` has the shingles of texts one after another, ``sizes`` how many
    each has (none has zero). For size class c, windows span two blocks of
    ``2 ** c`` shingles and overlap by one.
    """
    starts, _ = _starts(sizes, 1 << size_classes[0])
    levels = []
    for size_class in size_classes:
        own, owner = _starts(sizes, 1 << size_class)
        levels.append((size_class, np.searchsorted(starts, own), owner, owner[:-1] == owner[1:]))
    texts, keys = [], []
    for h in range(HASHES):
        least = np.minimum.reduceat(hashes * _FACTORS[h] + _SHIFTS[h], starts)
        for size_class, at, owner, goes_on in levels:
            blocks = np.minimum.reduceat(least, at)
            np.minimum(blocks[:-1], blocks[1:], out=blocks[:-1], where=goes_on)
            blocks ^= _salt(h, size_class)
            found = np.flatnonzero(_wanted(blocks, key_filter))
            texts.append(owner[found])
            keys.append(blocks[found])
    return np.concatenate(texts), np.concatenate(keys)


def item_keys(items: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """For each item its size in distinct ``shingles``, its ``size_class``, and one row per ``key``.

    ``signature`` tells keys of the MinHash signature from those of shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = np.unique(shingle_hashes(text, words_per_shingle))
                if len(hashes):
                    size_class = _size_class(len(hashes))
                    minima = (hashes * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1)
                    signature = np.unique(minima ^ np.array([_salt(h, size_class) for h in range(HASHES)]))
                    rows.append((item, len(hashes), size_class, signature.view(np.int64), hashes.view(np.int64)))
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["item", "shingles", "size_class", "signature", "text"]
            )

    texts = items.select(whole_id(id_col).alias("item"), whole_text(text_col).alias("text"))
    sets = texts.mapInArrow(run, "item long, shingles long, size_class int, signature array<long>, text array<long>")
    keys = [sets.select("item", "shingles", "size_class", F.lit(c == "signature").alias("signature"), F.explode(c).alias("key"))
            for c in ("signature", "text")]
    return keys[0].unionByName(keys[1]).distinct()


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each hash slot that a key of the items has; at most ``FILTER_BITS / 64`` rows are collected."""
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for row in words.collect():
        bits[row.word] = row.bits
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def _document_keys(key_filter: np.ndarray, size_classes: list[int], words_per_shingle: int):
    """A function that yields for each document its signature and shingle keys that pass the filter."""
    packed = np.packbits(key_filter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(packed).view(bool)
        lists = pa.list_(pa.int64())
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(first, TEXTS_AT_ONCE)
                hashes = [shingle_hashes(text, words_per_shingle) for text in part.column(1).to_pylist()]
                long = [i for i, h in enumerate(hashes) if len(h)]
                if not long or not size_classes:
                    continue
                sizes = np.array([len(hashes[i]) for i in long])
                owner, keys = window_keys(np.concatenate([hashes[i] for i in long]), sizes, size_classes, wanted)
                order = np.argsort(owner, kind="stable")
                texts, begin = np.unique(owner[order], return_index=True)
                docs = [long[t] for t in texts]
                signatures = [np.unique(k).view(np.int64) for k in np.split(keys[order], begin[1:])][: len(docs)]
                shingles = [np.unique(hashes[i][_wanted(hashes[i], wanted)]).view(np.int64) for i in docs]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(docs, pa.int32())), pa.array(signatures, lists), pa.array(shingles, lists)],
                    ["doc", "signature", "text"],
                )

    return run


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", words_per_shingle: int = 5, containment: float = 0.8,
) -> DataFrame:
    """Every document that holds at least the share ``containment`` of an item's distinct word shingles.

    Returns ``doc`` and ``item`` (the ids), ``shingles`` (the item's) and
    ``containment``. Null texts are empty; an item or a document with fewer
    words than a shingle has none and matches nothing; rows with the same id
    count as one text, and a null id is the smallest id.
    """
    keys = reliable_checkpoint(item_keys(items, item_id_col, item_text_col, words_per_shingle))
    sizes = keys.where("!signature").groupBy("item").agg(F.countDistinct("key").alias("shingles"))
    classes = sorted(r.size_class for r in keys.select("size_class").distinct().collect())
    texts = docs.select(whole_id(id_col).alias("doc"), whole_text(text_col).alias("text"))
    find = _document_keys(_key_filter(keys), classes, words_per_shingle)
    hits = reliable_checkpoint(texts.mapInArrow(find, "doc long, signature array<long>, text array<long>"))
    met = hits.select("doc", F.explode("signature").alias("key")).join(keys.where("signature").select("key", "item"), "key")
    candidates = met.select("doc", "item").distinct()
    # Only candidates are paired with their item's shingles: a phrase that most items and documents have adds no pairs.
    asked = candidates.join(keys.where("!signature").select("item", "key").distinct(), "item")
    present = hits.select("doc", F.explode("text").alias("key")).distinct()
    counts = asked.join(present, ["doc", "key"]).groupBy("doc", "item").agg(F.count(F.lit(1)).alias("shared"))
    found = counts.join(sizes, "item")
    share = F.col("shared") / F.col("shingles")
    return found.where(share >= containment).select("doc", "item", "shingles", share.alias("containment"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", words_per_shingle: int = 5, containment: float = 0.8,
) -> DataFrame:
    """``docs`` without those in which ``contained_items`` finds an item."""
    (doc,) = free_names(docs, "doc")
    found = contained_items(docs, items, id_col, text_col, item_id_col, item_text_col, words_per_shingle, containment)
    gone = found.select(F.col("doc").alias(doc)).distinct()
    return docs.withColumn(doc, whole_id(id_col)).join(gone, doc, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
