"""Parts of speech in context, learned from hand-tagged sentences.

The model is a hidden Markov chain: how often each tag follows another, and
how often each word has each tag. Spark counts both; a sentence's most
probable tags are then found by the Viterbi algorithm, one sentence at a
time. Numbers count as one word.

Since the model is made of counts, leaving a sentence out means taking its
own counts away. :func:`check_tags` does that to tag every sentence by all
the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from textmill.functions.text import DIGITS_ONLY
from textmill.session import reliable_checkpoint, ship_by_value

ship_by_value(__name__)

#: The key under which all numbers are counted.
NUMBER = "0"
#: The most used words that the model remembers; others are tagged by their neighbours alone.
MAX_WORDS = 500_000
#: The most used tags that the model knows; others count as no tag.
MAX_TAGS = 200
#: Sightings of a word that weigh as much as what is known about tags in general.
UNSEEN_WEIGHT = 1.0
#: Added to the count of every pair of tags.
UNSEEN_PAIR = 0.1


@dataclass(frozen=True)
class TagCounts:
    """What a tagger knows.

    ``follows[a, b]``: how often tag ``b`` follows tag ``a``; the last row and
    column stand for the edge of a sentence. ``used``: how often each tag
    occurs. ``words``: the row of each word in ``word_tags``, which counts
    its tags.
    """

    tags: tuple[str, ...]
    follows: np.ndarray
    used: np.ndarray
    words: dict[str, int]
    word_tags: np.ndarray

    def seen(self, word: str | None) -> np.ndarray:
        row = self.words.get(word_key(word))
        return self.word_tags[row] if row is not None else np.zeros(len(self.tags))


def word_key(word: str | None) -> str | None:
    return NUMBER if word and word.isnumeric() else word


def _word_key(word: Column) -> Column:
    return F.when(word.rlike(DIGITS_ONLY), NUMBER).otherwise(word)


def most_probable_tags(seen: np.ndarray, follows: np.ndarray, used: np.ndarray) -> np.ndarray | None:
    """The tag numbers of one sentence; ``seen`` counts the tags of each of its words. None if no tag is known."""
    known = np.flatnonzero(used > 0)
    if not len(known):
        return None
    edge = len(used)
    steps = follows[np.ix_([*known, edge], [*known, edge])] + UNSEEN_PAIR
    steps = np.log(steps / steps.sum(axis=1, keepdims=True))
    general = used[known] / used[known].sum()
    seen = seen[:, known]
    of_word = (seen + UNSEEN_WEIGHT * general) / (seen.sum(axis=1, keepdims=True) + UNSEEN_WEIGHT)
    fits = np.log(of_word / general)
    score = steps[-1, :-1] + fits[0]
    came_from = []
    for fit in fits[1:]:
        paths = score[:, None] + steps[:-1, :-1]
        best = paths.argmax(axis=0)
        came_from.append(best)
        score = paths[best, np.arange(len(known))] + fit
    tags = [int((score + steps[:-1, -1]).argmax())]
    for best in reversed(came_from):
        tags.append(int(best[tags[-1]]))
    return known[tags[::-1]]


def _taggings(sentences: DataFrame, tokens: str) -> DataFrame:
    """``words, tags, n``: each sentence that has words, repeated ones once with their number."""
    arrays = sentences.where(F.size(tokens) > 0).select(
        F.transform(tokens, lambda t: t["word"]).alias("words"), F.transform(tokens, lambda t: t["tag"]).alias("tags")
    )
    return arrays.groupBy("words", "tags").agg(F.count(F.lit(1)).alias("n"))


def _count_tags(taggings: DataFrame, lexicon: DataFrame | None) -> TagCounts:
    tokens = taggings.select("n", F.inline(F.arrays_zip("words", "tags")).alias("word", "tag")).where("tag is not null")
    per_tag = tokens.groupBy("tag").agg(F.sum("n").alias("n")).orderBy(F.col("n").desc(), "tag").limit(MAX_TAGS).collect()
    used = {r.tag: r.n for r in sorted(per_tag, key=lambda r: r.tag)}
    number = {tag: i for i, tag in enumerate(used)}
    edge = F.array(F.struct(F.lit(True).alias("edge"), F.lit(None).cast("string").alias("tag")))
    chain = F.concat(edge, F.transform("tags", lambda t: F.struct(F.lit(False).alias("edge"), t.alias("tag"))), edge)
    inner = F.size("chain") - 1
    pairs = taggings.select("n", chain.alias("chain")).select(
        "n", F.inline(F.arrays_zip(F.slice("chain", 1, inner), F.slice("chain", 2, inner))).alias("a", "b")
    )
    follows = np.zeros((len(used) + 1, len(used) + 1))
    for a, b, n in pairs.groupBy("a", "b").agg(F.sum("n")).collect():
        first, second = (len(used) if x.edge else number.get(x.tag) for x in (a, b))
        if first is not None and second is not None:
            follows[first, second] += n
    seen = tokens.where("word is not null").select(_word_key(F.col("word")).alias("word"), "tag", "n")
    if lexicon is not None:
        seen = seen.unionByName(lexicon.select("word", F.col("nature").alias("tag"), F.lit(1).cast("long").alias("n")).distinct())
    per_word = seen.where(F.col("tag").isin(list(used))).groupBy("word", "tag").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("tag", "n")).alias("counts")
    )
    rows = per_word.orderBy(F.col("total").desc(), "word").limit(MAX_WORDS).collect()
    word_tags = np.zeros((len(rows), len(used)))
    for i, row in enumerate(rows):
        for tag, n in row.counts:
            word_tags[i, number[tag]] = n
    return TagCounts(tuple(used), follows, np.array(list(used.values()), float), {r.word: i for i, r in enumerate(rows)}, word_tags)


def learn_tags(sentences: DataFrame, lexicon: DataFrame | None = None, tokens: str = "tokens") -> TagCounts:
    """A tagger from ``tokens`` (an array of ``word, tag``).

    Null words, tags and elements are passed over. Each entry of
    ``lexicon(word, nature)`` counts as one more sighting, which helps with
    words that no sentence has.
    """
    return _count_tags(_taggings(sentences, tokens), lexicon)


def tag_terms(df: DataFrame, counts: TagCounts, terms: str = "terms", out: str = "tags") -> DataFrame:
    """``df`` plus ``out``, the tag of each of ``terms`` in its context; null without any known tag."""
    sent = df.sparkSession.sparkContext.broadcast(counts)
    fields = [f for f in df.schema.fields if f.name != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in batches:
            found = []
            for words in batch.column(terms).to_pylist():
                tags = most_probable_tags(np.array([counts.seen(w) for w in words]), counts.follows, counts.used) if words else None
                found.append(None if tags is None else [counts.tags[t] for t in tags])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.string()))], [*batch.schema.names, out])

    schema = StructType([*fields, StructField(out, ArrayType(StringType()))])
    return df.select(*[f.name for f in fields]).mapInArrow(run, schema)


def check_tags(sentences: DataFrame, id_col: str = "sent_id", tokens: str = "tokens") -> DataFrame:
    """Every token with the tag it has and the tag it gets from a tagger that never saw its sentence.

    Returns ``id_col, pos, word, tag, predicted``. Copies of a sentence (the
    same words in order) are left out of its tagger too. ``predicted`` is
    null only if no other sentence has a tag.
    """
    taggings = reliable_checkpoint(_taggings(sentences, tokens))
    sent = sentences.sparkSession.sparkContext.broadcast(_count_tags(taggings, None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        number = {tag: i for i, tag in enumerate(counts.tags)}
        edge = len(number)
        for batch in batches:
            found = []
            for words, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                follows, used = counts.follows.copy(), counts.used.copy()
                seen = {word_key(w): counts.seen(w).copy() for w in words}
                for tagging in own:
                    tags = [number.get(t) for t in tagging["tags"]]
                    for word, tag in zip(words, tags):
                        if tag is not None:
                            used[tag] -= tagging["n"]
                            if word is not None:
                                seen[word_key(word)][tag] -= tagging["n"]
                    for a, b in zip([edge, *tags], [*tags, edge]):
                        if a is not None and b is not None:
                            follows[a, b] -= tagging["n"]
                best = most_probable_tags(np.maximum([seen[word_key(w)] for w in words], 0), follows, used)
                found.append([None] * len(words) if best is None else [counts.tags[t] for t in best])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["words", "predicted"])

    grouped = taggings.groupBy("words").agg(F.collect_list(F.struct("tags", "n")).alias("own"))
    predicted = grouped.mapInArrow(run, "words array<string>, predicted array<string>")
    rows = sentences.where(F.size(tokens) > 0).select(
        id_col, F.transform(tokens, lambda t: t["word"]).alias("words"), F.transform(tokens, lambda t: t["tag"]).alias("tags")
    )
    both = rows.join(predicted, "words").select(id_col, F.posexplode(F.arrays_zip("words", "tags", "predicted")).alias("pos", "t"))
    return both.select(id_col, "pos", F.col("t.words").alias("word"), F.col("t.tags").alias("tag"), "t.predicted")


def content_terms(sentences: DataFrame, counts: TagCounts, lexicon: DataFrame, keep: list[str], terms: str = "terms") -> DataFrame:
    """``keep, pos, term, tag``: the terms whose tag in context is one of content words.

    A tag is one of content words if most entries of
    ``lexicon(nature, is_content)`` with it are; numbers are left out.
    """
    share = lexicon.groupBy("nature").agg(F.avg(F.col("is_content").cast("int")).alias("share")).where("share > 0.5")
    content = share.select("nature").where(F.col("nature").isin(list(counts.tags)))
    kinds = [row.nature for row in content.collect()]
    tagged = tag_terms(sentences.select(*keep, terms), counts, terms, "tags")
    rows = tagged.select(*keep, F.posexplode(F.arrays_zip(terms, "tags")).alias("pos", "t"))
    found = rows.select(*keep, "pos", F.col("t")[terms].alias("term"), F.col("t.tags").alias("tag"))
    return found.where(F.col("tag").isin(kinds) & ~F.col("term").rlike(DIGITS_ONLY))
