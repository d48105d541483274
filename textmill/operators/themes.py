"""Posts grouped into themes by their weighted terms: spherical k-means.

Each round assigns every post to the theme whose centre has the smallest
angle to it, and moves the centres. A centre is sent to the tasks with its
heaviest terms only, which bounds its size however large the vocabulary is;
the similarities that are returned count all terms.

The posts' vectors are stored once. A post's theme follows from the centres
and the few posts that were moved into empty themes, so rounds keep nothing
but the sums of the themes' vectors, however many posts there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill.operators.similar_posts import unit_vectors
from textmill.session import reliable_checkpoint, ship_by_value

ship_by_value(__name__)

#: The heaviest terms of each centre that decide where posts belong.
CENTRE_TERMS = 50_000


@dataclass
class Grouping:
    """What decides the theme of every post."""

    row_of: dict[str, int]
    #: A row for each term and a last one for terms that no centre has; a column for each theme.
    centres: np.ndarray
    #: Posts that once filled an empty theme. They stay while no other theme is closer.
    settlers: dict[str, int] = field(default_factory=dict)
    #: Posts that fill an empty theme now, whatever is closer.
    moved: dict[str, int] = field(default_factory=dict)

    def parts(self) -> tuple:
        """The fields, to send to tasks that can't import this class."""
        return self.row_of, self.centres, self.settlers, self.moved

    def themes(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The theme of each post of ``batch``, the cosine of the two, and the centres' row of each entry."""
        entries = batch.column("entries")
        _, term, unit = entries.flatten().flatten()
        coded = term.dictionary_encode()
        rows = np.array([self.row_of.get(t, len(self.centres) - 1) for t in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        starts = entries.offsets.to_numpy()[:-1] - entries.offsets[0].as_py()
        cosine = np.add.reduceat(self.centres[rows] * unit.to_numpy()[:, None], starts, axis=0)
        posts = np.arange(len(cosine))
        # Centres as close as the closest one count as equal; the first of them takes the post.
        close = cosine >= cosine.max(axis=1, keepdims=True) - 1e-12
        theme = close.argmax(axis=1)
        settled = _listed(batch.column("doc_id"), self.settlers)
        theme = np.where((settled >= 0) & close[posts, settled], settled, theme)
        moved = _listed(batch.column("doc_id"), self.moved)
        theme = np.where(moved >= 0, moved, theme)
        return theme, cosine[posts, theme], rows


def _listed(ids: pa.Array, themes: dict[str, int]) -> np.ndarray:
    """The theme of each id in ``themes``, -1 for others."""
    if not themes:
        return np.full(len(ids), -1)
    at = pc.index_in(ids, value_set=pa.array(list(themes), pa.string())).fill_null(len(themes))
    return np.array([*themes.values(), -1])[at.to_numpy()]


def _on_batches(vectors: DataFrame, of: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (of(batch) for batch in batches if batch.num_rows)

    return vectors.mapInArrow(run, schema)


def _theme_sums(vectors: DataFrame, now: Grouping, before: Grouping | None) -> DataFrame:
    """``theme, term, total``: the sum of the vectors of each theme's posts.

    Two rows a theme have no term: ``size`` is its number of posts, and
    ``newcomers`` how many of them had another theme ``before``.
    """
    sent = vectors.sparkSession.sparkContext.broadcast([grouping.parts() for grouping in (now, before) if grouping])

    def add(batch: pa.RecordBatch) -> pa.RecordBatch:
        now, *before = [Grouping(*parts) for parts in sent.value]
        k = now.centres.shape[1]
        theme = now.themes(batch)[0]
        changed = theme != before[0].themes(batch)[0] if before else np.ones(len(theme), bool)
        entries = batch.column("entries")
        _, term, unit = entries.flatten().flatten()
        coded = term.dictionary_encode()
        cells = np.repeat(theme, np.diff(entries.offsets.to_numpy())) * len(coded.dictionary) + coded.indices.to_numpy()
        used, cell = np.unique(cells, return_inverse=True)
        themes, terms = np.divmod(used, len(coded.dictionary))
        nothing = np.zeros(len(used), np.int64)
        return pa.RecordBatch.from_arrays([
            pa.array(np.append(themes, np.arange(k)), pa.int32()),
            pa.concat_arrays([coded.dictionary.take(pa.array(terms)), pa.nulls(k, pa.string())]),
            pa.array(np.append(np.bincount(cell, unit.to_numpy()), np.zeros(k))),
            pa.array(np.append(nothing, np.bincount(theme, minlength=k))),
            pa.array(np.append(nothing, np.bincount(theme[changed], minlength=k))),
        ], ["theme", "term", "total", "size", "newcomers"])

    parts = _on_batches(vectors, add, "theme int, term string, total double, size long, newcomers long")
    sums = parts.groupBy("theme", "term").agg(*[F.sum(c).alias(c) for c in ("total", "size", "newcomers")])
    return reliable_checkpoint(sums)


def _grouping(sums: DataFrame, k: int) -> Grouping:
    """The centres scaled to length one."""
    heaviest = Window.partitionBy("theme").orderBy(F.col("total").desc(), "term")
    norm = F.sqrt(F.sum(F.col("total") ** 2).over(Window.partitionBy("theme")))
    rows = sums.where("term is not null").withColumn("share", F.col("total") / norm).withColumn("place", F.row_number().over(heaviest))
    table = rows.where(F.col("place") <= CENTRE_TERMS).select("theme", "term", "share").toArrow()
    terms = table.column("term").combine_chunks().dictionary_encode()
    matrix = np.zeros((len(terms.dictionary) + 1, k))
    matrix[terms.indices.to_numpy(), table.column("theme").to_numpy()] = table.column("share").to_numpy()
    return Grouping({term: i for i, term in enumerate(terms.dictionary.to_pylist())}, matrix)


def _fill_empty_themes(vectors: DataFrame, now: Grouping, sizes: dict[int, int]) -> None:
    """Give each theme without a post one from the largest theme, or from the next if that isn't enough."""
    sizes = dict(sizes)
    empty = [theme for theme, size in sizes.items() if not size]
    spare: dict[int, int] = {}
    for _ in empty:
        largest = max(sizes, key=lambda theme: (sizes[theme], -theme))
        sizes[largest] -= 1
        spare[largest] = spare.get(largest, 0) + 1
    sent = vectors.sparkSession.sparkContext.broadcast(now.parts())

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        theme = Grouping(*sent.value).themes(batch)[0]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(theme, pa.int32())], ["doc_id", "theme"])

    posts = _on_batches(vectors, place, "doc_id string, theme int")
    moved: dict[str, int] = {}
    for theme, n in spare.items():
        for row in posts.where(F.col("theme") == theme).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).collect():
            moved[row.doc_id] = empty[len(moved)]
    now.moved = moved


def _first_centres(vectors: DataFrame, k: int) -> Grouping:
    """Start from single posts far from each other, chosen among some by a hash of the id."""
    some = vectors.orderBy(F.xxhash64("doc_id"), "doc_id").limit(20 * k).collect()
    units = [{e.term: e.unit for e in row.entries} for row in some]
    seeds, closest = [0], np.zeros(len(units))
    while len(seeds) < k:
        last = units[seeds[-1]]
        closest = np.maximum(closest, [sum(w * last.get(t, 0) for t, w in unit.items()) for unit in units])
        closest[seeds] = np.inf
        seeds.append(int(closest.argmin()))
    rows = [(theme, entry.term, entry.unit) for theme, seed in enumerate(seeds) for entry in some[seed].entries]
    return _grouping(vectors.sparkSession.createDataFrame(rows, "theme int, term string, total double"), k)


def _similarities(vectors: DataFrame, final: Grouping, sums: DataFrame) -> DataFrame:
    """``doc_id, theme, similarity`` with the centres of ``sums``, which are those of the ``final`` themes."""
    centres = _grouping(sums, final.centres.shape[1])
    sent = vectors.sparkSession.sparkContext.broadcast((final.parts(), centres.parts()))

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        """For each post, a row with what the terms sent with the centres add up to, and one for each other term."""
        final, centres = (Grouping(*parts) for parts in sent.value)
        theme = final.themes(batch)[0]
        entries = batch.column("entries")
        _, term, unit = entries.flatten().flatten()
        sizes = np.diff(entries.offsets.to_numpy())
        rows = centres.themes(batch)[2]
        share = centres.centres[rows, np.repeat(theme, sizes)]
        product = np.add.reduceat(share * unit.to_numpy(), np.cumsum(sizes) - sizes)
        rest = np.flatnonzero(share == 0)
        post = np.append(np.arange(len(theme)), np.repeat(np.arange(len(theme)), sizes)[rest])
        return pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(post)), pa.array(theme[post], pa.int32()),
            pa.concat_arrays([pa.nulls(len(theme), pa.string()), term.take(pa.array(rest))]), pa.array(np.append(product, unit.to_numpy()[rest])),
        ], ["doc_id", "theme", "term", "amount"])

    parts = _on_batches(vectors, compare, "doc_id string, theme int, term string, amount double")
    norm = F.sqrt(F.sum(F.col("total") ** 2)).alias("norm")
    terms = sums.where("term is not null")
    shares = terms.join(F.broadcast(terms.groupBy("theme").agg(norm)), "theme").select("theme", "term", (F.col("total") / F.col("norm")).alias("share"))
    rest = parts.where("term is not null").join(shares, ["theme", "term"]).select("doc_id", "theme", F.col("amount") * F.col("share"))
    whole = parts.where("term is null").select("doc_id", "theme", "amount").union(rest)
    return whole.groupBy("doc_id", "theme").agg(F.sum("amount").alias("similarity"))


def group_by_theme(weights: DataFrame, k: int = 20, settled: float = 0.02, rounds: int = 40) -> DataFrame:
    """``doc_id, theme, similarity``: every post with a weight above 0 in one of ``k`` themes.

    ``weights`` has ``doc_id, term, df, weight``. With fewer posts than ``k``,
    each is a theme of its own; no theme is empty. Rounds end when at most a
    share of ``settled`` of the posts would still be closer to another
    theme, or after ``rounds``. ``similarity`` is the cosine of the post and
    the sum of its theme's vectors.
    """
    vectors = reliable_checkpoint(unit_vectors(weights))
    n = vectors.count()
    if not n:
        return vectors.select("doc_id", F.lit(0).alias("theme"), F.lit(0.0).alias("similarity"))
    k = min(k, n)
    now, before, sums = _first_centres(vectors, k), None, None
    for _ in range(rounds):
        following = _theme_sums(vectors, now, before)
        counts = following.where("term is null").select("theme", "size", "newcomers").collect()
        if before and sum(row.newcomers for row in counts) <= settled * n:
            break
        if any(not row.size for row in counts):
            _fill_empty_themes(vectors, now, {row.theme: row.size for row in sorted(counts)})
            following = _theme_sums(vectors, now, before)
        before, sums = now, following
        now = _grouping(sums, k)
        now.settlers = before.settlers | before.moved
    return _similarities(vectors, before, sums)
