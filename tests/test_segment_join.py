import os

import pytest
from pyspark.sql import functions as F

from helpers import rules
from textmill import catalog
from textmill.operators import profile, tokens
from textmill.operators.dictionary import text_rules

LEXICON = ["北京", "北京大学", "大学", "大学生", "生活", "天气", "觉得", "一直"]


def both_rules(spark, data_dir):
    lex = catalog.read_table(spark, data_dir, "lexicon")
    stops = catalog.read_table(spark, data_dir, "stopwords")
    return text_rules(lex, stops), text_rules(lex, stops, max_compiled_words=10)


def test_join_path_on_fixture(spark):
    compiled = rules(spark, words=LEXICON)
    lex = spark.createDataFrame([(w, True) for w in LEXICON], "word string, is_content boolean")
    joined = text_rules(lex, None, max_compiled_words=1)
    assert joined.token_regex is None
    df = spark.createDataFrame([(1, "北京大学生活很好"), (2, "我觉得天气一直好"), (3, "abc北京x12"), (4, "...")], "id int, t string")
    a = {r.id: r.terms for r in tokens.with_terms(df, F.col("t"), compiled).collect()}
    b = {r.id: r.terms for r in tokens.with_terms(df, F.col("t"), joined).collect()}
    assert a == b
    assert b[1] == ["北京大学", "生活", "很", "好"] and b[4] == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_path_matches_compiled(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    compiled, joined = both_rules(spark, data_dir)
    assert joined.token_regex is None and compiled.token_regex is not None
    lines = profile.line_documents(catalog.read_table(spark, data_dir, "text_lines"))
    a = profile.text_profile_counts(lines, compiled)
    b = profile.text_profile_counts(lines, joined)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = tokens.split_sentences(lines, compiled)
    sb = tokens.split_sentences(lines, joined)
    assert sa.exceptAll(sb).count() == 0 and sb.exceptAll(sa).count() == 0
