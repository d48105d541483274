"""Terms ranked by their place in one word graph of all texts.

The scores solve ``s = base + damping * P s``, where ``P`` hands each term's
score to its neighbours by the weight of their links. Repeating this from a
good start finds them; each round at least ``1 - damping`` of the error goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.operators.keywords import cooccurrence_counts
from textmill.session import reliable_checkpoint

DAMPING = 0.85
BASE = 0.15
#: Terms whose scores are sent to every task.
BROADCAST_TERMS = 2_000_000
#: Rounds between two checkpoints.
ROUNDS_AT_ONCE = 5


def central_terms(docs: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """``term, n_neighbours, strength, score`` for every term in ``docs(terms)``.

    Two terms are linked by the number of documents in which they stand close
    together (see :func:`cooccurrence_counts`); ``strength`` adds up a term's
    links. Scores are right to a relative ``tolerance``. A term without links
    has strength 0 and the score ``BASE``.
    """
    pairs = reliable_checkpoint(cooccurrence_counts(docs))
    links = pairs.toDF("term", "other", "weight").unionByName(pairs.toDF("other", "term", "weight"))
    sums = links.groupBy("term").agg(F.count(F.lit(1)).alias("n_neighbours"), F.sum("weight").alias("strength"))
    # Numbers stand for the terms, so that scores have a known size.
    linked = reliable_checkpoint(sums.withColumn("id", F.monotonically_increasing_id()))
    alone = docs.select(F.explode("terms").alias("term")).distinct().join(linked, "term", "left_anti")
    others = linked.select(F.col("term").alias("other"), F.col("id").alias("to"))
    shares = links.join(linked, "term").join(others, "other").select("id", "to", (F.col("weight") / F.col("strength")).alias("share"))
    scored = linked.join(_solve(reliable_checkpoint(shares), linked, tolerance), "id")
    none = F.lit(0).cast("long")
    return scored.select("term", "n_neighbours", "strength", "score").unionByName(
        alone.select("term", none.alias("n_neighbours"), none.alias("strength"), F.lit(BASE).alias("score"))
    )


def _solve(shares: DataFrame, linked: DataFrame, tolerance: float) -> DataFrame:
    """``id, score``. ``shares`` has ``id, to, share``: what part of its score a term hands to another."""
    n_terms, strength = linked.agg(F.count(F.lit(1)), F.sum("strength")).first()
    # Two numbers a term go to the tasks while they are few; beyond that both sides are shuffled.
    hint = "broadcast" if n_terms <= BROADCAST_TERMS else "merge"
    # Where each term would stand if all were equally close.
    start = BASE + DAMPING * F.col("strength") * n_terms / F.lit(strength or 1)
    scores = linked.select("id", start.alias("score"))
    while True:
        after = scores
        for _ in range(ROUNDS_AT_ONCE):
            handed = shares.join(after.hint(hint), "id").groupBy(F.col("to").alias("id")).agg(F.sum(F.col("score") * F.col("share")).alias("handed"))
            after = handed.select("id", (BASE + DAMPING * F.col("handed")).alias("score"))
        before = scores.withColumnRenamed("score", "before").hint(hint)
        scores = reliable_checkpoint(after.join(before, "id").withColumn("moved", F.abs(F.col("score") - F.col("before"))))
        moved = scores.agg(F.max("moved")).first()[0]
        scores = scores.select("id", "score")
        # If no score moves by more than BASE * t any more, all are right to a relative t.
        if moved is None or moved <= BASE * tolerance:
            return scores
