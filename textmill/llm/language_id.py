"""The language of texts, by how few known phrases they can be cut into.

For each language, a suffix automaton holds every substring of the words
that its labelled texts use most. A text is parsed against each automaton:
from each position the longest known substring is one phrase, and the
next phrase begins after it. A text in the language needs few, long
phrases; in others it breaks into many short ones. Phrases are weighed by
the logarithm of the automaton's text length, which is what naming a
place in that text costs, so that a language with more text has no
advantage.

Phrases end at white space. The parse of a word is then the same
everywhere, and a task parses each of its distinct words once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.columns import ascii_lower, whole_id, whole_text

#: Distinct words that a task remembers before it starts anew.
REMEMBERED_WORDS = 500_000


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``; state 0 is the start."""
    steps: list[dict[str, int]] = [{}]
    length, link = [0], [-1]
    last = 0
    for char in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and char not in steps[state]:
            steps[state][char] = new
            state = link[state]
        if state >= 0:
            target = steps[state][char]
            if length[target] > length[state] + 1:  # only some of the target's strings end here too: split it
                split = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = split
                while state >= 0 and steps[state].get(char) == target:
                    steps[state][char] = split
                    state = link[state]
                target = split
            link[new] = target
        last = new
    return steps


def count_phrases(text: str, steps: list[dict[str, int]]) -> int:
    """The number of longest matches that ``text`` is cut into; an unknown character is a phrase."""
    phrases, start = 0, steps[0]
    state = start
    for char in text:
        target = state.get(char)
        if target is None:
            phrases += state is not start
            target = start.get(char)
            if target is None:
                phrases += 1
                state = start
                continue
        state = steps[target]
    return phrases + (state is not start)


def common_words(
    docs: DataFrame, learn: Column, id_col: str, text_col: str, lang_col: str, sample: int, characters: int
) -> dict[str, list[str]]:
    """For each language, the words that most of its sampled texts use, up to ``characters`` in all.

    A word that another language uses more than five times as often is
    left out: it comes from quotations or wrong labels.
    """
    rows = docs.select(
        whole_id(id_col).alias("doc"), F.col(lang_col).cast("string").alias("lang"), whole_text(text_col).alias("text"), learn.alias("learn")
    ).where(F.col("learn") & F.col("lang").isNotNull() & (F.col("text") != ""))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc"), "doc")
    picked = rows.select("lang", "doc").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= sample)
    texts = rows.join(F.broadcast(picked.select("lang", "doc").distinct()), ["lang", "doc"], "left_semi")
    words = texts.select("lang", F.explode(F.array_distinct(F.split(ascii_lower(F.col("text")), r"\s+"))).alias("word"))
    used = words.where("word != ''").groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    size = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    shares = used.join(F.broadcast(size), "lang").withColumn("share", F.col("n") / F.col("texts"))
    own = shares.withColumn("most", F.max("share").over(Window.partitionBy("word"))).where("5 * share >= most")
    so_far = Window.partitionBy("lang").orderBy(F.col("share").desc(), "word").rowsBetween(Window.unboundedPreceding, 0)
    kept = own.withColumn("size", F.sum(F.length("word") + 1).over(so_far)).where(F.col("size") <= characters)
    found: dict[str, list[str]] = {}
    for lang, word in kept.select("lang", "word").orderBy("lang", "size").collect():
        found.setdefault(lang, []).append(word)
    return found


class _Parsed(dict):
    """The weighed phrases of each word for all languages: word -> row of ``costs``."""

    def __init__(self, automata: list[list[dict[str, int]]], weights: list[float]):
        self.automata, self.weights = automata, weights
        self.costs = np.zeros((1024, len(automata)))

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.costs):
            self.costs = np.concatenate([self.costs, np.zeros_like(self.costs)])
        self.costs[row] = [w * count_phrases(f" {word} ", steps) for steps, w in zip(self.automata, self.weights)]
        self[word] = row
        return row


def identify_languages(
    docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    sample: int = 400, characters: int = 60_000,
) -> DataFrame:
    """``doc, lang, margin`` for every row of ``docs``.

    The languages are those of the rows where ``learn`` holds and
    ``lang_col`` isn't null. They are learned from at most ``sample`` whole
    texts each, picked by a hash of the id, and from ``characters``
    characters of their most used words; every text is then parsed whole.
    ``margin`` is the share of phrases by which the winner needs fewer than
    the next language, from 0 to 1 (1 if there is only one). Ties go to the
    first language in code-point order. A null text or one without a letter
    is ``und`` with margin 0, as is every text if nothing could be learned.
    """
    words = common_words(docs, learn, id_col, text_col, lang_col, sample, characters)
    langs = sorted(words)
    samples = [f" {' '.join(words[lang])} " for lang in langs]
    weights = [math.log2(len(s)) for s in samples]
    automata = docs.sparkSession.sparkContext.broadcast([suffix_automaton(s) for s in samples])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = _Parsed(automata.value, weights)
        for batch in batches:
            found, margins = [], []
            for value in batch.column(1):
                text = value.as_py()
                if not langs or not any(map(str.isalpha, text)):
                    found.append("und")
                    margins.append(0.0)
                    continue
                if len(parsed) > REMEMBERED_WORDS:
                    parsed = _Parsed(automata.value, weights)
                rows = np.fromiter(map(parsed.__getitem__, text.lower().split()), np.int64)
                costs = parsed.costs[rows].sum(axis=0)
                best = int(costs.argmin())
                found.append(langs[best])
                margins.append(1 - costs[best] / np.delete(costs, best).min() if len(langs) > 1 else 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(margins, pa.float64())], ["doc", "lang", "margin"])

    texts = docs.select(whole_id(id_col).alias("doc"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(run, "doc long, lang string, margin double")
