"""Dictionary segmentation by joins, for lexicons too large to compile into a plan.

Same result as the compiled longest-match regex, computed with shuffles:

1. each text is cut into Han runs and other runs (a non-Han run is one token);
2. every position of a Han run proposes its substrings of 2 up to the
   longest word length, which are joined to the lexicon's Han words;
3. the longest hit per position gives the match length at that position;
4. each run is walked from the left with ``aggregate``, taking the match
   length (or one character) at each cut point;
5. runs are put back in order per row.

Rows get a temporary id, and the input is checkpointed so the id means
the same row when the tokens are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import HAN_CHAR, NON_HAN_RUN
from textmill.session import reliable_checkpoint

RUNS = r"\p{IsHan}+|" + NON_HAN_RUN


def _walk(run: Column, lengths: Column) -> Column:
    """Cut ``run`` from the left, taking ``lengths[p]`` (or 1) at each cut point ``p``."""
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<string>").alias("toks"))

    def step(acc, p):
        n = F.coalesce(F.try_element_at(lengths, p), F.lit(1))
        return F.when(
            p == acc["next"],
            F.struct((p + n).alias("next"), F.concat(acc["toks"], F.array(F.substring(run, p + 1, n))).alias("toks")),
        ).otherwise(acc)

    positions = F.sequence(F.lit(0), F.length(run) - 1)
    return F.aggregate(positions, start, step, lambda acc: acc["toks"])


def with_terms_by_join(df: DataFrame, text: Column, han_words: DataFrame, out: str) -> DataFrame:
    """``df`` plus column ``out``: the segmented terms of ``text``."""
    base = reliable_checkpoint(df.withColumn("_row", F.monotonically_increasing_id()).withColumn("_text", text))
    runs = base.select("_row", F.posexplode(F.regexp_extract_all("_text", F.lit(RUNS), 0)).alias("run_no", "run"))
    runs = runs.withColumn("is_han", F.col("run").rlike("^" + HAN_CHAR))
    words = han_words.select(F.col("word").alias("cand")).distinct()
    max_len = words.agg(F.max(F.length("cand"))).first()[0] or 1

    han = runs.where("is_han").select("_row", "run_no", "run")
    cands = (
        han.select("_row", "run_no", "run", F.explode(F.sequence(F.lit(0), F.length("run") - 1)).alias("p"))
        .select("_row", "run_no", "p", "run",
                F.explode(F.sequence(F.lit(2), F.greatest(F.lit(2), F.least(F.lit(max_len), F.length("run") - F.col("p"))))).alias("l"))
        .where(F.col("p") + F.col("l") <= F.length("run"))
        .select("_row", "run_no", "p", "l", F.substring("run", F.col("p") + 1, F.col("l")).alias("cand"))
    )
    # Every join here pairs large inputs (this path exists because the lexicon
    # is too large to ship whole), so all of them are sort-merge joins.
    hits = cands.join(words.hint("merge"), on="cand", how="inner").groupBy("_row", "run_no", "p").agg(F.max("l").alias("l"))
    lengths = hits.groupBy("_row", "run_no").agg(
        F.map_from_entries(F.collect_list(F.struct("p", "l"))).alias("lengths")
    )
    walked = han.join(lengths.hint("merge"), on=["_row", "run_no"], how="left").select(
        "_row", "run_no", _walk(F.col("run"), F.coalesce(F.col("lengths"), F.create_map().cast("map<int,int>"))).alias("toks")
    )
    other = runs.where(~F.col("is_han")).select("_row", "run_no", F.array("run").alias("toks"))
    per_row = walked.unionByName(other).groupBy("_row").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("run_no", "toks"))), lambda x: x["toks"])).alias(out)
    )
    joined = base.join(per_row.hint("merge"), on="_row", how="left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.array().cast("array<string>"))).drop("_row", "_text")
