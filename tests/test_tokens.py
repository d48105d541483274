import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import lines_df, rules
from textmill.functions.text import longest_word_regex, membership_regex
from textmill.operators import tokens as tk
from textmill.sources.posts import ingest_posts

LEXICON = ["北京", "北京大学", "大学", "大学生", "生活", "天气", "觉得", "一直"]


def terms_of(spark, r, text):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(tk.segment(F.col("t"), r).alias("a")).first().a


def test_longest_match_and_stopwords(spark):
    r = rules(spark, words=LEXICON)
    assert terms_of(spark, r, "我觉得天气一直好") == ["我", "觉得", "天气", "一直", "好"]
    assert terms_of(spark, r, "北京大学生活很好") == ["北京大学", "生活", "很", "好"]
    assert terms_of(spark, r, "北京大学生") == ["北京大学", "生"]
    df = spark.createDataFrame([("我觉得天气一直好",)], "t string")
    filtered = df.select(tk.filtered_terms(F.col("t"), r).alias("a")).first().a
    assert filtered == ["我", "天气", "好"]


def test_latin_numbers_and_separators(spark):
    r = rules(spark, words=LEXICON)
    got = terms_of(spark, r, "转发：北京ABC12 x-y，#天气# @名 ٣٤ ¥128.00")
    assert got == ["转", "发", "北京", "ABC12", "x", "y", "天气", "名", "٣٤", "128", "00"]


def test_empty_lexicon_gives_characters(spark):
    r = rules(spark)
    assert terms_of(spark, r, "北京abc大学") == ["北", "京", "abc", "大", "学"]


def test_tokenize_without_dictionary(spark):
    lines = lines_df(spark, ["d1\tFox fox, 北京大学!", "d2\t..."])
    got = [(r.line_id, r.pos, r.term) for r in tk.tokenize_docs(ingest_posts(lines), ["line_id", "doc_id"]).collect()]
    assert sorted(got) == [(1, 0, "Fox"), (1, 1, "fox"), (1, 2, "北京大学")]


def test_stop_entries_match_exactly(spark):
    r = rules(spark, stops=["the ", "The", "a"])
    df = spark.createDataFrame([("the The a ab",)], "t string")
    got = df.select(tk.filtered_terms(F.col("t"), r).alias("a")).first().a
    assert got == ["the", "ab"]


def test_remove_stopwords_keeps_positions_and_is_idempotent(spark):
    r = rules(spark, stops=["the"])
    lines = lines_df(spark, ["d\tthe fox the dog"])
    seg = tk.segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"])
    once = tk.remove_stopwords(seg, r)
    assert sorted((x.pos, x.term) for x in once.collect()) == [(1, "fox"), (3, "dog")]
    assert sorted(once.collect()) == sorted(tk.remove_stopwords(once, r).collect())


def test_content_words(spark):
    r = rules(spark, words=["天气"], function_words=["很", "天气"])
    lines = lines_df(spark, ["d\t天气很好 42 ٣ x1"])
    seg = tk.segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"])
    got = [x.term for x in tk.content_words(seg, r).orderBy("pos").collect()]
    assert got == ["好", "x1"]


def test_sentences(spark):
    r = rules(spark, stops=["the"])
    df = spark.createDataFrame([(1, "red fox. red fox!"), (2, ""), (3, "the fox runs 42;the.")], "line_id bigint, line string")
    got = [(x.line_id, x.sent_no, x.terms) for x in tk.split_sentences(df, r).collect()]
    assert sorted(got) == [(1, 0, ["red", "fox"]), (1, 1, ["red", "fox"]), (3, 0, ["fox", "runs", "42"])]


def _greedy(words, text):
    out, i = [], 0
    maxlen = max((len(w) for w in words), default=1)
    while i < len(text):
        for n in range(min(maxlen, len(text) - i), 0, -1):
            if n == 1 or text[i:i + n] in words:
                out.append(text[i:i + n])
                i += n
                break
    return out


HAN = st.sampled_from(list("北京大学生活天气很好"))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text(HAN, min_size=1, max_size=4), max_size=12), st.text(HAN, max_size=30))
def test_regex_is_forward_longest_match(words, text):
    regex = longest_word_regex(words) or "(?!)"
    pattern = re.compile(f"(?:{regex.replace(chr(92) + 'z', chr(92) + 'Z')})|.")
    got = [m.group(0) for m in pattern.finditer(text)]
    assert got == _greedy(words, text)
    assert "".join(got) == text


@settings(max_examples=100, deadline=None)
@given(st.sets(st.text(min_size=1, max_size=5), max_size=10), st.text(max_size=6))
def test_membership_regex(words, probe):
    regex = membership_regex(words)
    if regex is None:
        return
    # \x{..} and \z are Java spellings; translate for Python's re
    py = re.sub(r"\\x\{([0-9a-f]+)\}", lambda m: re.escape(chr(int(m.group(1), 16))), regex).replace("\\z", "\\Z")
    assert (re.search(py, probe) is not None) == (probe in words)


def test_supplementary_han_characters(spark):
    # Words built from CJK Extension B characters (outside the 16-bit range).
    words = ["\U00020000\U00020001", "北\U00020002", "大学"] + [f"词{chr(0x4E00 + i)}" for i in range(40)]
    r = rules(spark, words=words)
    text = "\U00020000\U00020001\U00020003北\U00020002大学x"
    assert terms_of(spark, r, text) == ["\U00020000\U00020001", "\U00020003", "北\U00020002", "大学", "x"]


def test_short_word_lists_are_looked_up_and_long_ones_matched(spark, monkeypatch):
    words = [f"w{i}" for i in range(20)]
    r = rules(spark, stops=words[:15], function_words=words[5:])
    df = spark.createDataFrame([(["w1", "w16", "天", "天w", "12", "１２", "〇", "w10", "天", "x"],)], "terms array<string>")

    def content():
        found = df.withColumn("terms", tk.without_stopwords(F.col("terms"), r))
        found = tk.with_content_terms(found, "terms", "content", r)
        return found._jdf.queryExecution().optimizedPlan().toString().count("RLIKE"), found.first()

    looked_up = content()
    monkeypatch.setattr(tk, "WORDS_IN_SET", 0)
    matched = content()
    assert looked_up[1] == matched[1]
    assert looked_up[1].terms == ["w16", "天", "天w", "12", "１２", "〇", "天", "x"] and looked_up[1].content == ["天", "天w", "天", "x"]
    # Only the test for digits is left.
    assert looked_up[0] < matched[0]
