"""Hard negatives: rows of other labels that score nearly as high as an anchor's own.

Scores are inner products of vectors in whole numbers. Every row is scored
against every anchor, except where angles rule it out. Each vector's angles
to a few reference directions are stored. The angle between an anchor and a
row is at least the difference of their angles to any reference, and at
most the sum; that gives an interval for its cosine and, with the norms,
one for the score. Rows with similar angles stand together in windows, and
only windows whose interval overlaps the wanted scores are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.vectors import usable_vectors, whole_numbers
from textmill.session import new_work_dir, reliable_checkpoint

#: Anchors that are sent to the tasks at a time.
ANCHORS = 4096
#: Rows in a window of similar angles.
WINDOW = 128
#: Reference directions.
REFERENCES = 24
#: Candidates that a task gathers before it keeps only the best of each search.
GATHERED = 2_000_000
#: Widens score intervals against rounding, as a share of the product of the norms.
SLACK = 1e-6
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Searches(NamedTuple):
    """What is wanted, in rows: the best ``keep`` rows for an anchor with a score from ``low`` to ``high``."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors scaled to length one (zero stays zero), and their norms."""
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(norms, 1)[:, None], norms


def angles(units: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units @ references.T, -1, 1))


def score_intervals(
    anchor_angles: np.ndarray, anchor_norms: np.ndarray, low: np.ndarray, high: np.ndarray, norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds on its scores with the vectors whose angles lie from ``low`` to ``high``."""
    apart = np.maximum(np.maximum(low - anchor_angles, anchor_angles - high), 0).max(axis=1, initial=0)
    widest = np.minimum(anchor_angles + high, 2 * np.pi - anchor_angles - low).min(axis=1, initial=np.pi)
    nearest, farthest = np.cos(apart), np.cos(np.minimum(widest, np.pi))
    slack = SLACK * anchor_norms * norms.max() + 1
    most = anchor_norms * np.where(nearest > 0, norms.max(), norms.min()) * nearest + slack
    least = anchor_norms * np.where(farthest < 0, norms.max(), norms.min()) * farthest - slack
    return least, most


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whole-number inner products. Floating point is exact, and faster, while all sums stay below 2**53."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class _Best:
    """The best rows of each search so far; ties go to the smaller id."""

    def __init__(self, searches: Searches):
        self.keep = searches.keep
        self.enough = searches.low.copy()  # a lower score can't get among the best any more
        self.parts = [np.zeros((3, 0), np.int64)]
        self.gathered = 0

    def add(self, search: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        self.parts.append(np.stack([search, score, row_id]))
        self.gathered += len(search)
        if self.gathered > GATHERED:
            self.trim()

    def trim(self) -> np.ndarray:
        search, score, row_id = found = np.concatenate(self.parts, axis=1)
        order = np.lexsort([row_id, -score, search])
        search, score = search[order], score[order]
        place = np.arange(len(search)) - np.searchsorted(search, search)
        full = place == self.keep - 1
        self.enough[search[full]] = np.maximum(self.enough[search[full]], score[full])
        self.parts = [found[:, order[place < self.keep]]]
        self.gathered = 0
        return self.parts[0]


def _search(rows: DataFrame, size: int, scale: int, references: np.ndarray, anchors: Anchors, searches: Searches) -> DataFrame:
    """``search, score, id, place``: the best rows of each search over all ``rows``, numbered from 1."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, searches))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, searches = sent.value
        units, anchor_norms = directions(anchors.vectors)
        anchor_angles = angles(units, references)
        best = _Best(searches)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = (batch.column(c).to_numpy() for c in (0, 1))
            vectors = whole_numbers(batch.column(2), size, scale)
            units, norms = directions(vectors)
            row_angles = angles(units, references)
            closest = row_angles.argmin(axis=1)
            # Rows of one label stand together, and within it those close to one reference.
            order = np.lexsort([row_angles.min(axis=1), closest, labels])
            for start in range(0, len(order), WINDOW):
                window = order[start : start + WINDOW]
                near = row_angles[window]
                least, most = score_intervals(anchor_angles, anchor_norms, near.min(axis=0), near.max(axis=0), norms[window])
                wanted = (most[searches.anchor] >= best.enough) & (least[searches.anchor] <= searches.high)
                if searches.same_label:
                    wanted &= np.isin(anchors.labels, labels[window])[searches.anchor]
                open_searches = np.flatnonzero(wanted)
                if not len(open_searches):
                    continue
                used, place = np.unique(searches.anchor[open_searches], return_inverse=True)
                scores = exact_products(anchors.vectors[used], vectors[window])
                fits = (anchors.labels[used][:, None] == labels[window]) == searches.same_label
                fits &= anchors.ids[used][:, None] != ids[window]
                hits = fits[place] & (scores[place] >= best.enough[open_searches][:, None]) & (scores[place] <= searches.high[open_searches][:, None])
                search, column = np.nonzero(hits)
                best.add(open_searches[search], scores[place[search], column], ids[window[column]])
            best.trim()
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.trim()], ["search", "score", "id"])

    found = rows.select("id", "label", "vector").mapInArrow(run, "search long, score long, id long")
    by_score = Window.partitionBy("search").orderBy(F.col("score").desc(), "id")
    return found.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= searches.keep)


def _whole_rows(rows: list, size: int, scale: int) -> Anchors:
    vectors = pa.array([r.vector for r in rows], pa.list_(pa.float64()))
    return Anchors(np.array([r.id for r in rows]), np.array([r.label for r in rows]), whole_numbers(vectors, size, scale))


def mine_negatives(
    df: DataFrame, is_anchor: Callable[[Column], Column], id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``is_anchor`` is a condition on the id. Positives of an anchor are its
    ``positives`` best rows of the same label. For each of them, the
    negatives are the ``negatives`` best rows of other labels that score from
    ``lowest`` to ``highest`` percent of the positive. Higher scores come
    first, then smaller ids. A component x counts as ``floor(scale * x)``.

    Rows without a label or a whole vector take no part, see
    :func:`~textmill.llm.vectors.usable_vectors`. Rows that repeat an id are
    rows of their own as partners of others, never of each other; as an
    anchor, the first of them by label and vector stands for all. Anchors go
    to the tasks in blocks, and each block's results are stored before the
    next begins, so no more than one block is in memory anywhere.
    """
    spark = df.sparkSession
    rows, size = usable_vectors(df, id_col, vector_col, label_col)
    rows = rows.where("label is not null")
    chosen = rows.where(is_anchor(F.col("id"))).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors = reliable_checkpoint(chosen.select("id", "first.label", "first.vector"))
    blocks = -(-anchors.count() // ANCHORS)
    if not blocks:
        return spark.createDataFrame([], RESULT)
    some = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(REFERENCES).collect()
    references, _ = directions(_whole_rows(some, size, scale).vectors)
    folder = new_work_dir(spark, "hard-negatives")
    paths = []
    for block in batched(anchors.repartition(blocks).toLocalIterator(), ANCHORS):
        own = _whole_rows(block, size, scale)
        least, most = (np.full(len(block), bound) for bound in (np.iinfo(np.int64).min, np.iinfo(np.int64).max))
        every = Searches(np.arange(len(block)), least, most, positives, same_label=True)
        pairs = [
            (p.search, p.id, p.score, -(-lowest * p.score // 100), highest * p.score // 100)
            for p in _search(rows, size, scale, references, own, every).collect()
        ]
        pairs = [p for p in pairs if p[3] <= p[4]]
        if not pairs:
            continue
        anchor, _, _, low, high = (np.array(column) for column in zip(*pairs))
        found = _search(rows, size, scale, references, own, Searches(anchor, low, high, negatives, same_label=False))
        wanted = [(n, int(own.ids[p[0]]), p[1], p[2]) for n, p in enumerate(pairs)]
        named = spark.createDataFrame(wanted, "search long, anchor_id long, positive_id long, positive_score long")
        result = found.join(F.broadcast(named), "search").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        paths.append(f"{folder}/block-{len(paths)}")
        result.write.parquet(paths[-1])
    return spark.read.schema(RESULT).parquet(*paths) if paths else spark.createDataFrame([], RESULT)
