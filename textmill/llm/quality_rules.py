"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each rule rejects documents with too high a share of something: symbols,
repeated words, capitals, words typical of toxic texts. How strict a rule
may be is decided on labelled documents held out from learning: a cutoff is
allowed where the exact binomial bound shows, for every stratum on its own,
that it rejects at most the permitted share of good documents. Everything
runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.llm.columns import BLANKS, free_names, whole_id, whole_text
from textmill.session import reliable_checkpoint

#: Each rule's measure, and the cutoffs it may get, from mild to strict.
SHARES = [4.0, 2.0, 1.0, 0.7, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02, 0.01, 0.0]
RULES = ["symbol_share", "repeat_share", "dup_line_share", "capital_share", "toxic_share", "n_toxic"]
WINDOW = 5
#: Tables of up to so many strata are broadcast.
MOST_STRATA = 10_000


@dataclass(frozen=True)
class Risk:
    """At most ``false_rejections`` of the good documents of any stratum are lost, with ``confidence``."""

    false_rejections: float = 0.05
    confidence: float = 0.9
    #: Good documents that a rule may reject are worth this many bad ones.
    price: int = 10


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; a null text is the empty text.

    ``word_chars`` (characters in words), ``n_words``, ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one), ``n_repeat_words`` (words inside five-word windows that
    occur more than once) and ``n_capitals``. Words are runs without ASCII
    white space.
    """
    text, words, lines, windows, order, starts = free_names(docs, "text_", "words_", "lines_", "windows_", "order_", "starts_")
    plain = F.btrim(text, F.lit(BLANKS))
    out = docs.withColumn(text, whole_text(text_col))
    out = out.withColumns({
        words: F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, r"[ \t\n\x0B\f\r]+")),
        lines: F.transform(
            F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""), lambda line: F.xxhash64(line)
        ),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }).drop(text)
    out = out.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        words: F.transform(words, lambda w: F.xxhash64(w)),
    }).drop(lines)
    at = F.col(words)
    out = out.withColumn(windows, F.when(F.size(at) < WINDOW, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(at) - WINDOW), lambda i: F.xxhash64(*[F.get(at, i + k) for k in range(WINDOW)]))
    )).drop(words)
    # Only texts with a repeated window have their windows sorted.
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    out = out.withColumn(order, F.when(repeats, F.sort_array(placed))).drop(windows)
    run = F.col(order)
    again = F.transform(run, lambda w, i: F.when((w.h == F.get(run, i - 1).h) | (w.h == F.get(run, i + 1).h), w.i))
    out = out.withColumn(starts, F.sort_array(F.filter(again, lambda i: i.isNotNull()))).drop(order)
    first = F.col(starts)
    covered = F.zip_with(first, F.slice(first, 2, F.size(first)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0), lambda a, b: a + b)
    return out.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop(starts)


def _letter_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))


def learn_toxic_words(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, max_labels: int = 20_000,
) -> list[str]:
    """The words that mark toxic documents, learned from at most ``max_labels`` labelled ones.

    A word counts where at least four toxic documents have it and its share among
    toxic documents is at least fifty times that among the others.
    """
    chosen = labels.select(whole_id(id_col).alias("doc"), (F.col("toxic") == 1).alias("toxic")).where(F.col("toxic").isNotNull())
    chosen = chosen.orderBy(F.xxhash64("doc"), "toxic").limit(max_labels)
    sizes = chosen.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("rest")).first()
    if not sizes.toxic:
        return []
    texts = docs.select(whole_id(id_col).alias("doc"), whole_text(text_col).alias("text"))
    words = texts.join(F.broadcast(chosen), "doc").select("toxic", F.explode(_letter_words(F.col("text"))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("r"))
    ratio = (F.col("t") / sizes.toxic) / ((F.col("r") + 0.5) / (sizes.rest + 1))
    found = counts.where((F.col("t") >= 4) & (ratio >= 50) & (F.length("word") > 1))
    return [r.word for r in found.orderBy("word").collect()]


def _log_factorial(n: Column) -> Column:
    """ln n!, by Stirling's series at n + 8."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    steps = F.lit(0.0)
    for k in range(1, 9):
        steps = steps + F.log(n + k)
    return series - steps


def binomial_tail(k: Column, n: Column, share: float) -> Column:
    """The probability of at most ``k`` hits in ``n`` draws that each hit with probability ``share``.

    One where ``k`` is the expected number or more.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(share) + (n - k) * math.log1p(-share))
    odds = (1 - share) / share
    # Below the expected number terms fall so fast that thirty deviations hold all that counts.
    last = F.least(k, F.ceil(30 * F.sqrt(n * share)) + 100).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), last),
        F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")),
        lambda s, j: F.struct((s.sum + s.term).alias("sum"), (s.term * (k - j) / (n - k + j + 1) * odds).alias("term")),
        lambda s: s.sum,
    )
    return F.when(k >= n * share, F.lit(1.0)).otherwise(F.least(top * total, F.lit(1.0)))


def choose_cutoffs(labelled: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """The rules that each stratum gets: ``stratum`` and ``rules``, an array of (rule, cutoff).

    ``labelled`` has ``stratum``, ``good``, ``held_out`` and the measures of
    ``RULES``. The documents not held out put the cutoffs of all rules in one
    order: those that cost no good document first, mild before strict. Each
    rule goes as far as its best balance of bad to good documents. The
    held-out ones then test the first cutoff, the first two, and so on: a set
    is allowed if, by the exact binomial bound, it rejects at most the
    permitted share of good documents. A larger set rejects no fewer, so
    testing in this order needs no correction; the number of strata does.
    A rule that is too strict for a stratum thus keeps its milder cutoffs.
    """
    levels = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.size(F.filter(F.array(*map(F.lit, SHARES)), lambda c: F.col(rule) > c)).alias("level"))
        for rule in RULES
    ])
    # A document at level m exceeds the last m cutoffs of the list.
    beyond = F.sequence(len(SHARES) - F.col("level"), F.lit(len(SHARES) - 1))
    caught = (
        labelled.where(~F.col("held_out"))
        .select("stratum", "good", F.explode(levels).alias("at"))
        .where("at.level > 0")
        .groupBy("stratum", "at.rule", "at.level")
        .agg(F.count_if("good").alias("lost"), F.count_if(~F.col("good")).alias("bad"))
        .select("stratum", "rule", "lost", "bad", F.explode(beyond).alias("step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("lost").alias("lost"), F.sum("bad").alias("bad"))
        .withColumn("worth", F.col("bad") - risk.price * F.col("lost"))
        .where("worth > 0")
    )
    # At most one row for each cutoff of a rule.
    best = F.max_by("step", F.struct("worth", -F.col("step"))).over(Window.partitionBy("stratum", "rule"))
    proposed = caught.withColumn("best", best).where("step <= best").withColumn("cutoff", F.get(F.array(*map(F.lit, SHARES)), "step"))
    ranked = F.sort_array(F.collect_list(F.struct("lost", "step", "rule", "cutoff")))
    orders = _small(proposed.groupBy("stratum").agg(ranked.alias("rules")))
    strata = max(1, orders.count())
    tested = labelled.where(F.col("held_out") & F.col("good")).join(orders, "stratum")
    first = F.array_position(F.transform("rules", lambda r: fails(r)), True)
    counts = tested.groupBy("stratum", first.alias("first")).agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("stratum").agg(F.collect_list(F.struct("first", "n")).alias("hits"), F.sum("n").alias("n"))
    lost = lambda j: F.aggregate(
        F.filter("hits", lambda h: h["first"].between(1, j)), F.lit(0).cast("long"), lambda total, h: total + h["n"]
    )
    allowed = F.transform(F.sequence(F.lit(1), F.lit(len(RULES) * len(SHARES))), lambda j: F.struct(lost(j).alias("k"), j.alias("j")))
    passed = (
        found.select("stratum", "n", F.explode(allowed).alias("set"))
        .where(binomial_tail(F.col("set.k"), F.col("n"), risk.false_rejections) <= (1 - risk.confidence) / strata)
        .groupBy("stratum").agg(F.max("set.j").alias("many"))
    )
    kept = orders.join(passed, "stratum").select("stratum", F.explode(F.slice("rules", F.lit(1), F.col("many"))).alias("r"))
    strictest = kept.groupBy("stratum", "r.rule").agg(F.min("r.cutoff").alias("cutoff"))
    return strictest.groupBy("stratum").agg(F.collect_list(F.struct("rule", "cutoff")).alias("rules"))


def pool_small_strata(labelled: DataFrame, risk: Risk = Risk()) -> DataFrame:
    """``stratum`` and ``pool`` of every labelled stratum: itself, or a common pool for those with few labels.

    Too few are so many held-out good documents that the bound could not be
    met even if none of them were rejected. The risk of the pool's rules is
    bounded for its strata together.
    """
    sizes = _small(labelled.groupBy("stratum").agg(F.count_if(F.col("held_out") & F.col("good")).alias("n")))
    needed = math.log((1 - risk.confidence) / max(1, sizes.count())) / math.log1p(-risk.false_rejections)
    own = F.concat(F.lit("="), "stratum")
    return _small(sizes.select("stratum", F.when(F.col("n") >= needed, own).otherwise("few labels").alias("pool")))


def _small(strata: DataFrame) -> DataFrame:
    """A table with a row for each stratum, broadcast in joins if there are few: a stratum may hold most documents."""
    strata = reliable_checkpoint(strata)
    return F.broadcast(strata) if strata.count() <= MOST_STRATA else strata


def fails(rule: Column) -> Column:
    """Whether a document's measure exceeds the cutoff of ``rule``, a (rule, cutoff) of ``choose_cutoffs``."""
    measures = F.create_map(*[x for name in RULES for x in (F.lit(name), F.col(name))])
    return F.element_at(measures, rule["rule"]) > rule["cutoff"]


def judge_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str = "lang", risk: Risk = Risk(),
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc``, ``version`` (hash of the text), the counts of
    ``text_measures``, the measures of ``RULES``, ``base_failed`` (under ten
    words, or over a fifth of them repeated) and ``kept``. ``labels`` has the
    id, ``quality`` and ``toxic`` (0 or 1); a good document has quality 1 and
    is not toxic. Of the labels, two fifths teach the toxic words, one fifth
    proposes cutoffs, and two fifths decide which of them hold. A null
    stratum is one of its own, and strata with few labels get their rules
    together; in a stratum without labels, only ``base_failed`` decides.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), whole_id(id_col)), F.lit(5))
    toxic = learn_toxic_words(docs, labels.where(part < 2), id_col, text_col)
    texts = docs.select(
        whole_id(id_col).alias("doc"), F.xxhash64(whole_text(text_col)).alias("version"),
        F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), whole_text(text_col).alias("text"),
    )
    hits = F.size(F.filter(_letter_words(F.col("text")), lambda word: word.isin(toxic)))
    measured = text_measures(texts.withColumn("n_toxic", hits if toxic else F.lit(0))).drop("text")
    words = F.greatest("n_words", F.lit(1))
    measured = measured.withColumns({
        "symbol_share": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "toxic_share": F.col("n_toxic") / words,
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    })
    measured = reliable_checkpoint(measured)
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    marks = labels.where(part >= 2).select(whole_id(id_col).alias("doc"), good.alias("good"), (part > 2).alias("held_out"))
    labelled = measured.join(marks.where(F.col("good").isNotNull()), "doc")
    pools = pool_small_strata(labelled, risk)
    pooled = labelled.join(pools, "stratum").drop("stratum").withColumnRenamed("pool", "stratum")
    found = choose_cutoffs(pooled, risk).withColumnRenamed("stratum", "pool")
    rules = _small(pools.join(found, "pool").select("stratum", "rules"))
    judged = measured.join(rules, "stratum", "left")
    broken = F.coalesce(F.exists("rules", fails), F.lit(False))
    return judged.withColumn("kept", ~(F.col("base_failed") | broken)).drop("rules")


def keep_good_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str = "lang", risk: Risk = Risk(),
) -> DataFrame:
    """``docs`` without those that ``judge_documents`` rejects."""
    doc, version = free_names(docs, "doc", "version")
    judged = judge_documents(docs, labels, id_col, text_col, stratum_col, risk)
    gone = judged.where(~F.col("kept")).select(F.col("doc").alias(doc), F.col("version").alias(version)).distinct()
    keyed = docs.withColumns({doc: whole_id(id_col), version: F.xxhash64(whole_text(text_col))})
    return keyed.join(gone, [doc, version], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
