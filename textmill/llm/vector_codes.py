"""Compressed vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined in rounds, in whole numbers, so that the result
is the same however the rows are spread. Each part's values are sorted
along a Hilbert curve inside the task that reads them and cut into flat
blocks. A block stores its members, their smallest and largest values (a
box) and their sum. In each round, distances between the box and the
entries leave a short list of entries that can be nearest to a member. With
one entry on the list, the stored sum stands for the whole block;
otherwise an integer kernel compares the members with the listed entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.vectors import usable_vectors, whole_numbers
from textmill.session import reliable_checkpoint

#: Members of a block.
BLOCK = 32
#: Components that place a value on the curve; further ones don't change results, only how tight boxes are.
CURVE_COMPONENTS = 16


class Codes(NamedTuple):
    """``rows``: ``id, label, code`` (a byte for each part) and ``error``; ``codebooks``: part, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray


def curve_positions(values: np.ndarray) -> np.ndarray:
    """The place of each row of ``values`` on a Hilbert curve through the box that holds all of them."""
    values = values[:, :CURVE_COMPONENTS]
    size = values.shape[1]
    bits = min(8, 63 // size)
    low = values.min(axis=0)
    cell = (values.max(axis=0) - low) // (1 << bits) + 1
    axes = ((values - low) // cell).T.copy()
    # Turn and mirror each smaller cube so that the curve enters where it left the one before.
    for level in range(bits - 1, 0, -1):
        inner = (1 << level) - 1
        for axis in range(size):
            upper = (axes[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & inner)
            axes[0] ^= np.where(upper, inner, swap)
            axes[axis] ^= swap
    # Gray code over the axes, then interleave their bits.
    for axis in range(1, size):
        axes[axis] ^= axes[axis - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    position = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in range(size):
            position = position << 1 | (axes[axis] >> level) & 1
    return position


class Blocks(NamedTuple):
    """Blocks of one part: members (block, member, component), how many of them count, box and sum."""

    members: np.ndarray
    filled: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def cut_blocks(values: np.ndarray) -> tuple[Blocks, np.ndarray]:
    """The blocks of ``values``, and the row that each member was. The last block is filled up with its last member."""
    order = np.argsort(curve_positions(values), kind="stable")
    n_blocks = -(-len(order) // BLOCK)
    filled = np.full(n_blocks, BLOCK)
    filled[-1] = len(order) - BLOCK * (n_blocks - 1)
    order = np.append(order, np.repeat(order[-1:], n_blocks * BLOCK - len(order)))
    members = values[order].reshape(n_blocks, BLOCK, -1)
    total = members.sum(axis=1)
    total[-1] = members[-1, : filled[-1]].sum(axis=0)
    return Blocks(members, filled, members.min(axis=1), members.max(axis=1), total), order


def short_lists(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """For each block and entry: whether the entry can be nearest to a point of the block's box."""
    below, above = blocks.low[:, None] - book, book - blocks.high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest_entries(members: np.ndarray, listed: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest listed entry of every member and its squared distance; ties go to the lower entry."""
    which = np.zeros(members.shape[:2], np.int64)
    best = np.full(members.shape[:2], np.iinfo(np.int64).max)
    for entry, values in enumerate(book):
        rows = np.flatnonzero(listed[:, entry])
        apart = members[rows] - values
        distance = np.einsum("bmc,bmc->bm", apart, apart)
        closer = distance < best[rows]
        best[rows] = np.where(closer, distance, best[rows])
        which[rows] = np.where(closer, entry, which[rows])
    return which, best


def entry_sums(blocks: Blocks, book: np.ndarray) -> np.ndarray:
    """For each entry, the sum of the members nearest to it and, in the last column, their number."""
    sums = np.zeros((len(book), book.shape[1] + 1), np.int64)
    listed = short_lists(blocks, book)
    alone = listed.sum(axis=1) == 1
    np.add.at(sums, listed[alone].argmax(axis=1), np.column_stack([blocks.total[alone], blocks.filled[alone]]))
    members = blocks.members[~alone]
    which, _ = nearest_entries(members, listed[~alone], book)
    counted = np.arange(BLOCK) < blocks.filled[~alone][:, None]
    for entry in range(len(book)):
        own = members[(which == entry) & counted]
        sums[entry, :-1] += own.sum(axis=0)
        sums[entry, -1] += len(own)
    return sums


def _block_table(rows: DataFrame, size: int, parts: int, scale: int) -> DataFrame:
    """One row per block: its part, how many members count, and box, sum and members as packed integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            for part, values in enumerate(_parts(whole_numbers(batch.column(0), size, scale), parts)):
                blocks, _ = cut_blocks(values)
                packed = np.concatenate([blocks.low, blocks.high, blocks.total, blocks.members.reshape(len(blocks.low), -1)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(packed), part)), pa.array(blocks.filled), pa.array([row.tobytes() for row in packed], pa.binary())],
                    ["part", "filled", "packed"],
                )

    return rows.select("vector").mapInArrow(run, "part long, filled long, packed binary")


def _parts(values: np.ndarray, parts: int) -> list[np.ndarray]:
    """Equal consecutive parts; zeros fill up the last one if the length can't be divided."""
    width = -(-values.shape[1] // parts)
    padded = np.pad(values, ((0, 0), (0, width * parts - values.shape[1])))
    return [padded[:, width * part : width * (part + 1)] for part in range(parts)]


def _refined(table: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            part, filled = (batch.column(c).to_numpy() for c in (0, 1))
            packed = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.int64).reshape(len(part), -1)
            for p in np.unique(part):
                low, high, total, members = np.split(packed[part == p], [width, 2 * width, 3 * width], axis=1)
                sums[p] += entry_sums(Blocks(members.reshape(-1, BLOCK, width), filled[part == p], low, high, total), books[p])
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells])], ["cell", "amount"])

    summed = table.mapInArrow(run, "cell long, amount long").groupBy("cell").agg(F.sum(F.col("amount").cast("decimal(38,0)")))
    sums = np.zeros(parts * entries * (width + 1), object)
    for cell, amount in summed.collect():
        sums[cell] = int(amount)
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books).astype(np.int64)


def compress_vectors(
    df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> Codes:
    """Codes and codebooks of all whole vectors of ``df``; see :class:`Codes`.

    Each component x counts as ``floor(scale * x)``. Codebooks start as the
    parts of the ``entries`` smallest ids (at most 256) and are refined in
    ``rounds`` passes; with fewer vectors than entries they are shorter.
    ``error`` is the squared distance between a vector and its code. Rows
    without a whole vector are left out, see :func:`usable_vectors`; other
    columns are not read. Only codebooks and their sums reach the driver.
    """
    rows, size = usable_vectors(df, id_col, vector_col, label_col)
    first = rows.orderBy("id", "vector").limit(entries).select("vector").toArrow().column(0).combine_chunks()
    if not len(first):
        empty = rows.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
        return Codes(empty, np.zeros((parts, 0, 0), np.int64))
    books = np.stack(_parts(whole_numbers(first, size, scale), parts))
    if rounds:
        table = reliable_checkpoint(_block_table(rows, size, parts, scale))
        for _ in range(rounds):
            books = _refined(table, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.empty((batch.num_rows, parts), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for part, values in enumerate(_parts(whole_numbers(batch.column(2), size, scale), parts)):
                blocks, order = cut_blocks(values)
                which, distance = nearest_entries(blocks.members, short_lists(blocks, books[part]), books[part])
                row = order[: len(error)]
                codes[row, part] = which.ravel()[: len(error)]
                error[row] += distance.ravel()[: len(error)]
            packed = pa.array([code.tobytes() for code in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed, pa.array(error)], ["id", "label", "code", "error"])

    return Codes(rows.mapInArrow(run, "id long, label long, code binary, error long"), books)


def with_label_error(rows: DataFrame) -> DataFrame:
    """``rows`` with ``label_error``, the error summed over equal labels (nulls together)."""
    rows = reliable_checkpoint(rows)
    per_label = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")
