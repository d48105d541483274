"""Find personal data by form, and more of it by the words that come before it.

E-mail and IP addresses, card and phone numbers have a form that can be
checked. Together with long hexadecimal keys they are the seeds. The words
before a seed are a pattern, and patterns and the strings that follow them
make a graph. In each round, patterns that enough known identifiers follow
become trusted, and the strings after trusted patterns become known
identifiers, which support further patterns in the next round. A pattern
is only considered if most of its places in the whole corpus have such a
string after them. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.columns import BLANKS, whole_id, whole_text
from textmill.session import reliable_checkpoint

#: Kinds in the order in which spans with the same start are listed. The
#: look-behinds only save time: a match can't begin further inside a run.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match has; texts without it are not searched.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
#: What may be an identifier: a word of letters and digits with at least eight characters, four of them digits.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z_-]*[0-9]){4})[A-Za-z0-9_-]{8,}+"
KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"

#: Patterns up to which their table is broadcast.
MOST_PATTERNS = 100_000
#: Where a text is cut into context words: at white space, and after "=" or ":" even without it.
WORD_BREAK = r"\s+|(?<=[=:])(?=[^=:\s])"
#: The same, read backwards from an identifier: an opening quote or bracket, the word before, and the one before that.
BACKWARDS = r"^[\"'(\[<{]{0,2}+(?=[\s=:])\s*+([=:]*+[^\s=:]*+)\s*+([=:]*+[^\s=:]*+)"
#: Characters that are read backwards at first; more only if the words don't end there.
NEAR = 100
#: Bits of the filter that passes over word pairs which can't be patterns.
FILTER_BITS = 1 << 18

SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


@dataclass(frozen=True)
class Trust:
    """When a pattern is believed."""

    #: Different known identifiers that follow it, and the share of what follows it that is believed.
    seeds: int = 3
    score: float = 0.5
    #: Share of all its places in the corpus at which an identifier follows.
    precision: float = 0.5
    rounds: int = 4


def find_spans(text: Column, form: str) -> Column:
    """``start`` and ``end`` (exclusive, in characters) and ``value`` of every match, from left to right."""
    values = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.transform(F.split(text, form, -1), lambda gap: F.length(gap))
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), values, lambda gap, value: F.struct(gap.alias("gap"), F.length(value).alias("size")))
    ends = F.aggregate(
        pairs,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends")),
        lambda s, p: F.struct((s["at"] + p["gap"] + p["size"]).alias("at"), F.array_append(s["ends"], s["at"] + p["gap"] + p["size"]).alias("ends")),
        lambda s: s["ends"],
    )
    spans = F.zip_with(ends, values, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(values) == 0, none).otherwise(spans)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether up to 19 digits have the check digit that the Luhn algorithm asks for."""
    padded = F.lpad(digits, 20, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(1, 21):
        total = total + F.substring(doubled if i % 2 else padded, i, 1).cast("int")
    return total % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Whether a match of the kind's form is one."""
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return F.when(size.between(14, 19), passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


def _as_pattern(before: Column, word: Column) -> Column:
    """The hash of the pattern that ``word`` ends: the word alone if it is a label such as ``id:``, else two words. Null if there is none."""
    label = word.rlike("[^=:][=:]+$")
    return F.when(label, F.xxhash64(word)).when((before != "") & (word != ""), F.xxhash64(F.concat(before, F.lit(" "), word)))


def _pattern(text: Column, start: Column) -> Column:
    """The pattern before a place in the text, in lower case."""

    def read(size):
        back = F.reverse(F.substring(text, start - size + 1, size))
        words = [F.lower(F.reverse(F.regexp_extract(back, BACKWARDS, i))) for i in (1, 2)]
        return F.length(F.regexp_extract(back, BACKWARDS, 0)), _as_pattern(words[1], words[0])

    used, near = read(F.least(start, F.lit(NEAR)))
    _, whole = read(start)
    return F.when((used == NEAR) & (start > NEAR), whole).otherwise(near)


def _patterns_of(text: Column) -> Column:
    """The pattern at every word of the text, followed by an identifier or not."""
    words = F.split(F.lower(F.btrim(text, F.lit(BLANKS))), WORD_BREAK)
    before = F.concat(F.array(F.lit("")), words)
    return F.zip_with(F.slice(before, 1, F.size(words)), words, _as_pattern)


def _marked(text: Column, order: int, kind: str) -> Column:
    """The valid spans of one kind, as structs that sort by start and kind."""
    spans = F.filter(find_spans(text, FORMS[kind]), lambda s: valid(kind, s["value"]))
    marked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))
    if kind not in SIGNS:
        return marked
    return F.when(F.contains(text, F.lit(SIGNS[kind])), marked).otherwise(F.array().cast(SPANS))


def spans_by_form(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``version`` (hash of the text), ``found`` (spans of valid matches with their kind), ``candidates`` and ``own``.

    ``own`` has the patterns at all words of a text with candidates, and is null for others.
    """
    texts = docs.select(whole_id(id_col).alias("doc"), whole_text(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    found = [_marked(F.col("text"), order, kind) for order, kind in enumerate(FORMS)]
    named = texts.withColumns({"found": F.sort_array(F.concat(*found)), "others": find_spans(F.col("text"), CANDIDATE)})
    apart = F.filter("others", lambda o: ~F.exists("found", lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    seeds = F.transform("found", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.lit(True).alias("seed")))
    unsure = F.transform(apart, lambda o: F.struct(o["start"].alias("start"), o["end"].alias("end"), o["value"].alias("value"), o["value"].rlike(KEY).alias("seed")))
    placed = F.transform(F.concat(seeds, unsure), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), F.xxhash64(c["value"]).alias("value"), c["seed"].alias("seed"),
        _pattern(F.col("text"), c["start"]).alias("pattern")))
    own = F.when(F.size("found") + F.size("others") > 0, _patterns_of(F.col("text")))
    return named.withColumns({"candidates": placed, "own": own}).select("doc", "version", "found", "candidates", "own")


def bootstrap_patterns(graph: DataFrame, trust: Trust) -> DataFrame:
    """The trusted ``pattern``s of a graph of ``pattern``, ``value`` and ``seed``.

    Seeds have the score 1. A pattern's score is the mean of its values',
    with one doubtful value added; a value's is that of its best trusted
    pattern, and 0 before it has one. Values with a score are known.
    """
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    trusted, before = None, -1
    for _ in range(trust.rounds):
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.count_if(F.col("score") > 0).alias("known")
        )
        trusted = reliable_checkpoint(patterns.where((F.col("known") >= trust.seeds) & (F.col("trust") >= trust.score)))
        found = trusted.count()
        if found == before:
            break
        before = found
        best = graph.join(_for_join(trusted), "pattern").groupBy("value").agg(F.max("trust").alias("best"))
        score = F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
        scored = reliable_checkpoint(graph.join(best, "value", "left").withColumn("score", score).drop("best"))
    return trusted.select("pattern")


def _for_join(patterns: DataFrame) -> DataFrame:
    return F.broadcast(patterns) if patterns.count() <= MOST_PATTERNS else patterns


def count_patterns(texts: DataFrame, found: Column, patterns: DataFrame) -> DataFrame:
    """``pattern, count`` over the arrays ``found``, for all ``patterns`` and a few others.

    A bit filter of fixed size drops nearly all other patterns inside the
    texts, so what is left can be counted before anything is joined.
    """
    bits = [0] * (FILTER_BITS // 64)
    for row in patterns.select(F.pmod("pattern", F.lit(FILTER_BITS)).alias("bit")).distinct().collect():
        bits[row.bit // 64] |= 1 << (row.bit % 64)
    # One constant that is folded once; an array of literals would slow down planning.
    words = F.split(F.lit(",".join(str(b - (1 << 64) if b >> 63 else b) for b in bits)), ",").cast("array<long>")

    def listed(pattern):
        bit = F.pmod(pattern, F.lit(FILTER_BITS)).cast("int")
        return F.call_function("bit_get", F.get(words, F.shiftright(bit, 6)), bit.bitwiseAND(F.lit(63))) == 1

    return texts.select(F.explode(F.filter(found, listed)).alias("pattern")).groupBy("pattern").count()


def trusted_patterns(docs: DataFrame, spans: DataFrame, text_col: str, trust: Trust) -> DataFrame:
    """Every ``pattern`` that the corpus supports."""
    places = spans.select(F.explode("candidates").alias("c")).where("c.pattern is not null")
    graph = reliable_checkpoint(
        places.groupBy("c.pattern", "c.value").agg(F.bool_or("c.seed").alias("seed"), F.count(F.lit(1)).alias("n"))
    )
    possible = reliable_checkpoint(
        graph.groupBy("pattern").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("places")).where(F.col("values") >= trust.seeds)
    )
    # A pattern that is too frequent in texts with candidates is no less so in all; this leaves few to count there.
    for texts, found in ((spans, F.col("own")), (docs, _patterns_of(whole_text(text_col)))):
        counts = count_patterns(texts, found, possible)
        precise = F.col("places") >= trust.precision * F.col("count")
        possible = reliable_checkpoint(possible.join(counts, "pattern").where(precise).select("pattern", "places"))
    precise = possible.select("pattern")
    return bootstrap_patterns(reliable_checkpoint(graph.join(_for_join(precise), "pattern", "left_semi")), trust)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trust: Trust = Trust()) -> DataFrame:
    """The personal data in every text.

    Returns ``doc`` (the id), ``version`` (hash of the text), ``base`` (the
    spans known by form: ``start``, ``order``, ``end``, ``kind``, ``value``)
    and ``spans`` (those and the spans that trusted patterns mark, with the
    kind ``identifier``), sorted by start and kind. One row for each row of
    ``docs``; a null text is the empty text, a null id the smallest id.
    """
    spans = reliable_checkpoint(spans_by_form(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id()))
    patterns = _for_join(trusted_patterns(docs, spans, text_col, trust))
    places = spans.select("row", F.explode("candidates").alias("c")).select("row", "c.start", "c.end", "c.pattern")
    marked = places.join(patterns, "pattern", "left_semi").groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("marked"))
    fresh = F.filter("marked", lambda c: ~F.exists("found", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    added = F.transform(fresh, lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(FORMS)).alias("order"), c["end"].alias("end"), F.lit("identifier").alias("kind"),
        F.lit(None).cast("string").alias("value")))
    every = F.when(F.col("marked").isNull(), F.col("found")).otherwise(F.sort_array(F.concat("found", added)))
    return spans.join(marked, "row", "left").select("doc", "version", F.col("found").alias("base"), every.alias("spans"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
