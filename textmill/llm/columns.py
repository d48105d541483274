"""Column expressions and naming helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The six ASCII white-space characters.
BLANKS = " \t\n\x0b\f\r"
#: A null id counts as the smallest id.
NULL_ID = -(2**63)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does that, and faster, where the text is plain ASCII."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def whole_text(column: str) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def whole_id(column: str) -> Column:
    """The id as a long that is never null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted``, each lengthened until ``df`` has no column of that name."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        names.append(name)
    return names
