"""Remove lines that an earlier document already has.

Every line becomes a 128-bit hash with its document and position. The
hashes are range-partitioned and sorted by (hash, document, position), so a
line found in a third of all documents spreads over many tasks, and each
task finds first occurrences in one pass over its rows. Only what is
dropped travels back: one compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from textmill.llm.columns import BLANKS, ascii_lower, free_names, whole_id, whole_text
from textmill.session import reliable_checkpoint


def _line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    text = whole_text(text_col)
    lines = docs.select(
        whole_id(id_col).alias("doc"),
        F.xxhash64(text).alias("version"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
    )
    key = F.btrim("line", F.lit(BLANKS))
    return (
        lines.select("doc", "version", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc", "version", "pos", ascii_lower(F.col("key")).alias("key"))
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc", "version", "pos")
    )


def _first_documents(ordered: DataFrame) -> dict[tuple[int, int], int]:
    """The first document of every hash whose rows lie in more than one partition.

    Such a hash is the first or the last of each partition that has it, so
    there are at most two candidates per partition.
    """
    head = F.min(F.struct("h1", "h2", "doc"))
    tail = F.max(F.struct("h1", "h2", F.bitwise_not("doc").alias("doc")))
    ends = (
        ordered.groupBy(F.spark_partition_id().alias("part"))
        .agg(head.alias("head"), tail.alias("tail"))
        .withColumn("tail", F.col("tail").withField("doc", F.bitwise_not("tail.doc")))
        .select("part", F.explode(F.array("head", "tail")).alias("end"))
    )
    spread = ends.groupBy("end.h1", "end.h2").agg(
        F.min("end.doc").alias("doc"), F.min("part").alias("low"), F.max("part").alias("high")
    ).where("low < high")
    return {(r.h1, r.h2): r.doc for r in spread.collect()}


def _later_occurrences(first_docs: dict[tuple[int, int], int]):
    """A function over sorted rows that yields those whose hash has an earlier document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            h1, h2, doc, version, pos = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            new = np.ones(len(h1), bool)
            new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
            starts = np.flatnonzero(new)
            firsts = doc[starts]
            head = (int(h1[0]), int(h2[0]))
            if head == key:
                firsts[0] = first
            elif key is None:
                firsts[0] = first_docs.get(head, firsts[0])
            key, first = (int(h1[-1]), int(h2[-1])), firsts[-1]
            late = doc != np.repeat(firsts, np.diff(np.append(starts, len(h1))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[late]), pa.array(version[late]), pa.array(pos[late])], ["doc", "version", "pos"]
            )

    return run


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones(int(max(positions)) // 8 * 8 + 8, bool)
        keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes(), 1)

    return dropped.map(pack)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def keep(value: str, packed: bytes | None) -> str:
        if packed is None:
            return value
        lines = value.split("\n")
        kept = np.ones(len(lines), bool)
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[: len(lines)]
        kept[: len(bits)] = bits
        return "\n".join([line for line, stays in zip(lines, kept.tolist()) if stays])

    return pd.Series([keep(t, b) for t, b in zip(text, bitmap)], dtype=object)


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10) -> DataFrame:
    """Which lines of which documents stay, as one bitmap for each document that loses some.

    Lines are compared without outer white space and with A-Z lower-cased.
    A line of at least ``min_chars`` characters that several documents have
    stays in the one with the smallest id, there with all its repeats.

    Returns ``doc`` (the id), ``version`` (hash of the text, which tells rows
    with the same id apart), ``n_dropped`` and ``keep``: a zlib-compressed
    bitmap, first line in the highest bit of the first byte; lines past its
    end stay. Rows that share an id count as one document, a null id as the
    smallest id, a null text as one empty line. No documents: no rows.
    """
    hashes = _line_hashes(docs, id_col, text_col, min_chars)
    order = ["h1", "h2", "doc", "pos"]
    # Read twice: for the ends of its partitions, then for the occurrences.
    ordered = reliable_checkpoint(hashes.repartitionByRange(*order).sortWithinPartitions(*order))
    late = ordered.mapInArrow(_later_occurrences(_first_documents(ordered)), "doc long, version long, pos int")
    dropped = late.groupBy("doc", "version").agg(F.collect_set("pos").alias("pos"))
    return dropped.select("doc", "version", F.size("pos").cast("long").alias("n_dropped"), _keep_bitmap("pos").alias("keep"))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
    n_dropped: str | None = None,
) -> DataFrame:
    """``docs`` with each text reduced to the lines that ``keep_bitmaps`` keeps, joined by newlines.

    All columns and rows stay; a null text becomes the empty text. With
    ``n_dropped``, a column of that name counts the lines removed.
    """
    doc, version, count, keep = free_names(docs, "doc", "version", "n_lines_dropped", "keep")
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars).toDF(doc, version, count, keep)
    keyed = docs.withColumns({doc: whole_id(id_col), version: F.xxhash64(whole_text(text_col))})
    joined = keyed.join(bitmaps, [doc, version], "left")
    columns: list[Column] = [
        _kept_lines(whole_text(text_col), F.col(keep)).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns
    ]
    if n_dropped:
        columns.append(F.coalesce(F.col(count), F.lit(0)).cast("long").alias(n_dropped))
    return joined.select(*columns)
