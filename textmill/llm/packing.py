"""Pack tokenised documents, in order, into sequences of one length.

The documents of an input partition form one stream of tokens. Where to cut
it is found by dynamic programming: a sequence costs the tokens it is padded
with, and a cut costs little at the end of a sentence, more inside one, and
nothing at the end of a document. The best previous cut for each position
lies within one sequence length before it, so a monotone queue of candidates
gives it in constant time. There is no shuffle, and a task holds only a
segment of its stream.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.columns import whole_text

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Packing:
    """Sequence length and the cost of cuts, in tokens of padding."""

    length: int = 4096
    sentence_cut: int = 8
    inner_cut: int = 256
    #: Inside sentences, cuts are tried at every so many tokens.
    inner_step: int = 64
    #: Tokens that a task gathers before it cuts them.
    segment: int = 1 << 20


class WordTokenizer:
    """Token ids of texts, word by word, for a tokenizer that never joins words across white space.

    Each distinct word is tokenised once and its ids kept as bytes (unsigned
    32-bit, little-endian), so a text is one lookup per word and a join. The
    table is kept with the imported library, which outlives a task in a
    Python worker, so later tasks of the worker go on with it.
    """

    MARK = b"\x01"

    def __init__(self, path: str, end_id: int, max_words: int = 1_200_000):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        added = {str(t.content).lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile(b"|".join(map(re.escape, sorted(added))) or b"(?!)")
        self.end = np.array([end_id], "<u4").tobytes()
        self.max_words = max_words
        self.known: dict[bytes, bytes] = vars(tokenizers).setdefault("_word_ids", {}).setdefault(path, {})
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.mark = self.tokenizer.encode(self.MARK.decode(), add_special_tokens=False).ids[0]
        self.ends_sentence = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_sentence[[i for t, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", t)]] = True

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """One call for all words made of letters, which end with the tokens that end a word; one for the rest."""
        letters = [w for w in words if w.decode().isalpha()]
        found = dict(zip(letters, self._split_ids(b" ".join(letters), len(letters)) or map(self._ids, letters)))
        others = [w for w in words if w not in found]
        marked = (b" " + self.MARK + b" ").join(others)
        found.update(zip(others, self._split_ids(marked, len(others), self.mark) or map(self._ids, others)))
        return [found[w] for w in words]

    def _ids(self, word: bytes) -> bytes:
        return np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def _split_ids(self, joined: bytes, many: int, mark: int | None = None) -> list[bytes] | None:
        """The ids of ``many`` words, cut after each end of a word, or at each ``mark`` between them; None if that fails."""
        if not many:
            return None
        ids = np.array(self.tokenizer.encode_batch_fast([joined.decode()], add_special_tokens=False)[0].ids, "<u4")
        if mark is None:
            stops = np.flatnonzero(self.ends_word[ids]) + 1
            starts = np.append(0, stops[:-1])
        else:
            at = np.flatnonzero(ids == mark)
            starts, stops = np.append(0, at + 1), np.append(at, len(ids))
        if len(stops) != many or len(ids) and mark is None and stops[-1] != len(ids):
            return None
        data = ids.tobytes()
        return [data[i:j] for i, j in zip((4 * starts).tolist(), (4 * stops).tolist())]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        # Strings that stand for one special token may touch other words and depend on case; such texts are encoded whole.
        whole = {i: self._ids(t) + self.end for i, t in enumerate(texts) if self.special.search(t.lower())}
        split = [[] if i in whole else t.lower().split() for i, t in enumerate(texts)]
        if len(self.known) > self.max_words:
            self.known.clear()
        found = [list(map(self.known.get, words)) for words in split]
        missing = {w for ids, words in zip(found, split) for i, w in zip(ids, words) if i is None}
        # A full stop or comma after a letter or digit is always a token of its own.
        closed = {w for w in missing if w[-1:] in b".," and w[-2:-1].isalnum()}
        plain = list((missing - closed | {w[:-1] for w in closed} | {w[-1:] for w in closed}) - self.known.keys())
        self.known.update(zip(plain, self._encode(plain)))
        for w in closed:
            self.known[w] = self.known[w[:-1]] + self.known[w[-1:]]
        for ids, words in zip(found, split):
            if None in ids:
                ids[:] = [self.known[w] if i is None else i for i, w in zip(ids, words)]
            ids.append(self.end)
        return [whole.get(i) or b"".join(ids) for i, ids in enumerate(found)]


def choose_cuts(points: list[int], costs: list[int], length: int, goes_on: bool = False) -> list[int]:
    """Of the rising ``points``, those to cut at, so that no gap exceeds ``length``.

    The stream starts at 0 and ends at the last point. Minimises ``length``
    for every sequence plus the cost of every cut. With ``goes_on``, more
    will follow: the last sequence stays open, is left out of the result and
    costs only the tokens that it has.
    """
    points, costs = [0, *points], [0, *costs]
    total, back, queue = [0], [0], deque([0])
    for j in range(1, len(points)):
        reach = points[j] - length
        while points[queue[0]] < reach:
            queue.popleft()
        back.append(queue[0])
        total.append(total[queue[0]] + length + costs[j])
        while queue and total[queue[-1]] > total[j]:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(points) - 1
    if goes_on:
        reachable = range(bisect_left(points, points[-1] - length), max(1, len(points) - 1))
        j = min(reachable, key=lambda i: total[i] - points[i])
    while j:
        cuts.append(points[j])
        j = back[j]
    return cuts[::-1]


def _cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, how: Packing, goes_on: bool) -> list[int]:
    costs = np.full(len(ids) + 1, -1)
    costs[:: how.inner_step] = how.inner_cut
    costs[np.flatnonzero(ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]) + 1] = how.sentence_cut
    costs[doc_ends] = 0
    costs[0] = -1
    points = np.flatnonzero(costs >= 0)
    return choose_cuts(points.tolist(), costs[points].tolist(), how.length, goes_on)


def _last_cuts(start: int, stop: int, how: Packing) -> list[int]:
    """Cut what remains at the end into powers of two, which need no padding, where that costs less."""
    rest = stop - start
    if (rest.bit_count() - 1) * how.inner_cut >= how.length - rest:
        return [stop]
    cuts = []
    for bit in reversed(range(rest.bit_length())):
        if rest >> bit & 1:
            start += 1 << bit
            cuts.append(start)
    return cuts


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
    how: Packing = Packing(),
) -> DataFrame:
    """The pieces of all documents and their places in sequences of ``how.length`` tokens.

    Each document's tokens are followed by ``end_id``. A piece has the
    document's ``doc_id``, its ``start`` and ``length`` there, its ``ids``
    (unsigned 32-bit, little-endian), the document's ``doc_tokens``, and the
    ``sequence_id`` and ``offset`` at which it stands. Sequences are to be
    padded to the full length, except those whose length is a power of two:
    these form batches of their own. A null text is the empty text; ids may
    be null or repeated. The order is that in which the partitions of
    ``docs`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path, end_id)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, int]] = []  # id, tokens before, all tokens
        parts: list[bytes] = []
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, parts, held
            stream = b"".join(parts)
            doc_ends = np.cumsum([size - before for _, before, size in waiting])
            cuts = _cuts(np.frombuffer(stream, "<u4"), doc_ends, tokenizer.ends_sentence, how, not last)
            if last:
                final = cuts.pop()
                cuts += _last_cuts(cuts[-1] if cuts else 0, final, how)
            rows, at, doc = [], 0, 0
            for cut in cuts:
                offset = 0
                while at < cut:
                    ident, before, size = waiting[doc]
                    length = min(size - before, cut - at)
                    rows.append((ident, before, length, stream[4 * at : 4 * (at + length)], size, sequence, offset))
                    waiting[doc] = (ident, before + length, size)
                    doc += before + length == size
                    at, offset = at + length, offset + length
                sequence += 1
            waiting, parts, held = waiting[doc:], [stream[4 * at :]], len(stream) // 4 - at
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        names = [field.split()[0] for field in PIECES.split(", ")]
        for batch in batches:
            idents = batch.column(0).to_pylist()
            for first in range(0, len(idents), 500):
                texts = batch.column(1).slice(first, 500).to_pylist()
                for ident, ids in zip(idents[first : first + 500], tokenizer(texts)):
                    waiting.append((ident, 0, len(ids) // 4))
                    parts.append(ids)
                    held += len(ids) // 4
                    if held >= how.segment:
                        yield flush(last=False)
        if waiting:
            yield flush(last=True)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), whole_text(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, PIECES)
