"""Post export lines (``id<TAB>text``): parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.rows import with_fields_once
from textmill.functions.text import is_blank, split_fields, strip_one_cr, trim_ascii


def classify_post_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc_id``, ``text`` and ``reason`` (null for an accepted line).

    A line keeps at least two TAB-separated fields after trailing empty
    fields are dropped; the first two are trimmed of U+0000..U+0020 and the
    rest are ignored. Reasons: ``blank``, ``fields``, ``empty_id``.
    """
    line = strip_one_cr(F.col("value"))
    fields = split_fields(line)
    parsed = with_fields_once(
        lines,
        _blank=is_blank(line),
        _n_fields=F.size(fields),
        doc_id=trim_ascii(F.get(fields, 0)),
        text=trim_ascii(F.get(fields, 1)),
    )
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_n_fields") < 2, F.lit("fields"))
        .when(F.length("doc_id") == 0, F.lit("empty_id"))
    )
    return parsed.select(*lines.columns, "doc_id", "text", reason.alias("reason"))


def ingest_posts(lines: DataFrame) -> DataFrame:
    """Accepted posts: ``line_id, doc_id, text``; repeated ids stay separate rows."""
    return classify_post_lines(lines).where(F.col("reason").isNull()).select("line_id", "doc_id", "text")


def rejected_posts(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason: ``line_id, source_file, value, reason``."""
    return (
        classify_post_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "source_file", "value", "reason")
    )


def ingest_post_text(lines: DataFrame) -> DataFrame:
    """Accepted posts from plain lines (a folder read as text, no line ids)."""
    return classify_post_lines(lines).where(F.col("reason").isNull()).select("doc_id", "text")
