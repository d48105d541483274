"""Keyword extraction by graph ranking (TextRank, Mihalcea and Tarau 2004).

Each document is ranked on its own: nodes are its distinct terms, and two
distinct terms are linked once if they occur at most ``window`` positions
apart in the stop-word-free sequence. Scores are integers so that the
order of summation can never break a tie differently: every node starts
at ``START`` and each of ``ROUNDS`` simultaneous rounds computes

    s' = BASE + (DAMPING * sum over neighbours j of (s_j div degree_j)) div 100

Spark produces the per-document term arrays (JVM regexes, no shuffle);
the iteration itself needs an array-of-graphs fixed point, which the SQL
higher-order functions can only express with interpreted lambdas over
every round. It runs here as NumPy over a whole Arrow batch at once: all
graphs of a batch form one disjoint union, so one round is two
``bincount`` calls, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textmill.session import ship_by_value

ship_by_value(__name__)

WINDOW = 4
ROUNDS = 20
START = 1_000_000_000
BASE = 150_000_000
DAMPING = 85
TOP_K = 3

_EXACT_FLOAT_LIMIT = 2**53


def rank_batch(
    terms: pa.ListArray,
    window: int = WINDOW,
    rounds: int = ROUNDS,
    top_k: int | None = None,
) -> dict[str, np.ndarray | pa.Array]:
    """Rank the terms of every document in ``terms`` (one list per document).

    Returns parallel arrays: ``doc`` (index into ``terms``), ``term``,
    ``degree``, ``score`` and ``rank`` (1-based; score descending, then
    term in code-point order), limited to ``rank <= top_k`` when given.
    """
    offsets = terms.offsets.to_numpy()
    values = terms.flatten()
    lengths = np.diff(offsets)
    line_of = np.repeat(np.arange(len(terms), dtype=np.int64), lengths)
    if len(values) == 0:
        empty = np.zeros(0, dtype=np.int64)
        return {"doc": empty, "term": pa.array([], pa.string()), "degree": empty.astype(np.int32),
                "score": empty, "rank": empty.astype(np.int32)}
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy().astype(np.int64)
    dictionary = encoded.dictionary
    n_terms = len(dictionary)

    node_keys, node_of = np.unique(line_of * n_terms + codes, return_inverse=True)
    node_of = node_of.reshape(-1)
    n_nodes = len(node_keys)
    node_line = node_keys // n_terms
    node_term = node_keys % n_terms

    pairs = []
    for d in range(1, window + 1):
        if len(node_of) <= d:
            break
        same = line_of[:-d] == line_of[d:]
        a, b = node_of[:-d][same], node_of[d:][same]
        keep = a != b
        a, b = a[keep], b[keep]
        pairs.append(np.minimum(a, b) * n_nodes + np.maximum(a, b))
    edges = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, dtype=np.int64)
    src, dst = edges // n_nodes, edges % n_nodes
    degree = np.bincount(src, minlength=n_nodes) + np.bincount(dst, minlength=n_nodes)
    divisor = np.maximum(degree, 1)

    score = np.full(n_nodes, START, dtype=np.int64)
    for _ in range(rounds):
        share = score // divisor
        # Float sums of integers are exact below 2**53; fall back otherwise.
        acc = np.bincount(src, weights=share[dst], minlength=n_nodes) + np.bincount(
            dst, weights=share[src], minlength=n_nodes
        )
        if acc.size and acc.max() >= _EXACT_FLOAT_LIMIT:
            acc_int = np.zeros(n_nodes, dtype=np.int64)
            np.add.at(acc_int, src, share[dst])
            np.add.at(acc_int, dst, share[src])
        else:
            acc_int = acc.astype(np.int64)
        score = BASE + (DAMPING * acc_int) // 100

    # Code-point order of terms equals byte order of their UTF-8 encoding.
    term_order = np.empty(n_terms, dtype=np.int64)
    term_order[pc.sort_indices(dictionary).to_numpy()] = np.arange(n_terms)
    order = np.lexsort((term_order[node_term], -score, node_line))
    sorted_line = node_line[order]
    rank = np.arange(n_nodes) - np.searchsorted(sorted_line, sorted_line, side="left") + 1
    if top_k is not None:
        keep = rank <= top_k
        order, rank = order[keep], rank[keep]
    return {
        "doc": node_line[order],
        "term": dictionary.take(pa.array(node_term[order])),
        "degree": degree[order].astype(np.int32),
        "score": score[order],
        "rank": rank.astype(np.int32),
    }


def _ranker(id_cols: list[str], terms_col: str, top_k: int | None, window: int, rounds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = rank_batch(batch.column(terms_col), window, rounds, top_k)
            idx = pa.array(ranked["doc"])
            cols = {c: batch.column(c).take(idx) for c in id_cols}
            cols.update(
                term=ranked["term"],
                degree=pa.array(ranked["degree"], pa.int32()),
                score=pa.array(ranked["score"], pa.int64()),
                rank=pa.array(ranked["rank"], pa.int32()),
            )
            yield pa.RecordBatch.from_pydict(cols)

    return run


def rank_terms(
    docs: DataFrame,
    id_cols: list[str],
    terms_col: str = "terms",
    top_k: int | None = None,
    window: int = WINDOW,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Score every distinct term of every document: ``*id_cols, term, degree, score, rank``.

    ``docs`` holds one row per document with its ordered, stop-word-free
    term array. With ``top_k`` only the best ``top_k`` terms of each
    document are returned. Documents without terms give no rows.
    """
    fields = {f.name: f for f in docs.schema.fields}
    schema = ", ".join(
        [f"{c} {fields[c].dataType.simpleString()}" for c in id_cols]
        + ["term string", "degree int", "score bigint", "rank int"]
    )
    slim = docs.select(*id_cols, F.col(terms_col).alias("terms")).where(F.size("terms") > 0)
    return slim.mapInArrow(_ranker(id_cols, "terms", top_k, window, rounds), schema)


def _array_ranker(terms_col: str, k: int, window: int, rounds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(terms_col)
            ranked = rank_batch(terms, window, rounds, k)
            counts = np.bincount(ranked["doc"], minlength=len(terms))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            keywords = pa.ListArray.from_arrays(pa.array(offsets), ranked["term"])
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [keywords], names=list(batch.schema.names) + ["keywords"]
            )

    return run


def with_keyword_array(
    docs: DataFrame, terms_col: str = "terms", k: int = TOP_K, window: int = WINDOW, rounds: int = ROUNDS
) -> DataFrame:
    """``docs`` plus ``keywords``: each document's top ``k`` terms in rank order.

    Every input row comes back unchanged, so other per-document columns
    computed earlier in the same scan travel along instead of being
    recomputed in a second branch of the plan.
    """
    schema = T.StructType(docs.schema.fields + [T.StructField("keywords", T.ArrayType(T.StringType()))])
    return docs.mapInArrow(_array_ranker(terms_col, k, window, rounds), schema)


def top_keywords(docs: DataFrame, id_cols: list[str], terms_col: str = "terms", k: int = TOP_K) -> DataFrame:
    """Up to ``k`` keywords per document: ``*id_cols, rank, term, score``."""
    return rank_terms(docs, id_cols, terms_col, top_k=k).select(*id_cols, "rank", "term", "score")


def edge_counts_batch(terms: pa.ListArray, window: int = WINDOW) -> dict[str, pa.Array]:
    """Keyword-graph edges of every document in ``terms``, counted over the batch.

    Returns ``term_a < term_b`` (code-point order) and ``n``, the number of
    documents in the batch whose graph holds that edge.
    """
    offsets = terms.offsets.to_numpy()
    values = terms.flatten()
    if len(values) == 0:
        return {"term_a": pa.array([], pa.string()), "term_b": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
    line_of = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(offsets))
    encoded = pc.dictionary_encode(values)
    dictionary = encoded.dictionary
    n_terms = len(dictionary)
    rank = np.empty(n_terms, dtype=np.int64)
    rank[pc.sort_indices(dictionary).to_numpy()] = np.arange(n_terms)
    by_rank = dictionary.take(pc.sort_indices(dictionary))
    code = rank[encoded.indices.to_numpy().astype(np.int64)]
    keys = []
    for d in range(1, window + 1):
        if len(code) <= d:
            break
        same = (line_of[:-d] == line_of[d:]) & (code[:-d] != code[d:])
        a, b, line = code[:-d][same], code[d:][same], line_of[:-d][same]
        lo, hi = np.minimum(a, b), np.maximum(a, b)
        keys.append((line * n_terms + lo) * n_terms + hi)
    if not keys:
        return {"term_a": pa.array([], pa.string()), "term_b": pa.array([], pa.string()), "n": pa.array([], pa.int64())}
    per_doc = np.unique(np.concatenate(keys))
    pairs, n = np.unique(per_doc % (n_terms * n_terms), return_counts=True)
    return {
        "term_a": by_rank.take(pa.array(pairs // n_terms)),
        "term_b": by_rank.take(pa.array(pairs % n_terms)),
        "n": pa.array(n.astype(np.int64)),
    }


def _edge_counter(terms_col: str, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(edge_counts_batch(batch.column(terms_col), window))

    return run


def cooccurrence_counts(docs: DataFrame, terms_col: str = "terms", window: int = WINDOW) -> DataFrame:
    """``term_a, term_b, n_docs``: documents whose keyword graph links the two terms.

    Each Arrow batch counts its own edges in NumPy (the graph construction
    of :func:`rank_batch`); Spark sums the per-batch counts by pair.
    """
    slim = docs.select(F.col(terms_col).alias("terms"))
    edges = slim.mapInArrow(_edge_counter("terms", window), "term_a string, term_b string, n bigint")
    return edges.groupBy("term_a", "term_b").agg(F.sum("n").cast("bigint").alias("n_docs"))
