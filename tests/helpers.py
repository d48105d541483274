from pyspark.sql import DataFrame, SparkSession

from textmill.operators.dictionary import text_rules


def lines_df(spark: SparkSession, values: list[str], source: str = "f.txt") -> DataFrame:
    rows = [(i + 1, source, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, value string")


def rules(spark: SparkSession, words=(), stops=(), function_words=()):
    lex = [(w, True) for w in words] + [(w, False) for w in function_words]
    lexicon = spark.createDataFrame(lex, "word string, is_content boolean")
    stop = spark.createDataFrame([(s,) for s in stops], "term string")
    return text_rules(lexicon, stop)


def rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())
