"""Column expressions for raw text lines.

Everything here returns a ``pyspark.sql.Column`` built from JVM-side
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020, the set that Java's String.trim() removes.
ASCII_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Sentence terminators: . ! ? ; their full-width forms, and line feed.
SENTENCE_BREAK = r"[.!?;\x{3002}\x{FF01}\x{FF1F}\x{FF1B}\n]+"

# Word runs when no dictionary is used: letters (L) or digits (N).
WORD_RUN = r"[\p{L}\p{N}]+"

# One Han character, and a maximal run of letters or digits that are not Han.
HAN_CHAR = r"\p{IsHan}"
NON_HAN_RUN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A token made only of digits (Unicode category N).
DIGITS_ONLY = r"^\p{N}+\z"


def strip_one_cr(col: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split at TAB, dropping trailing empty fields (Java ``String.split``)."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t")


def trim_ascii(col: Column) -> Column:
    """Trim characters U+0000..U+0020 at both ends; other spaces stay."""
    return F.btrim(col, F.lit(ASCII_CONTROL_AND_SPACE))


def is_blank(col: Column) -> Column:
    """True when the text holds only characters U+0000..U+0020, or nothing."""
    return F.length(trim_ascii(col)) == 0


def render_list(terms: Column) -> Column:
    """Render an array of strings the way Java prints a list: ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(terms, ", "), F.lit("]"))


def regex_escape(ch: str) -> str:
    """One code point as a literal in both Java regex and RE2 syntax."""
    if ch.isalnum():
        return ch
    return "\\x{%x}" % ord(ch)


class _Node:
    __slots__ = ("children", "word")

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.word = False


def _build_trie(words) -> _Node:
    root = _Node()
    for w in words:
        node = root
        for ch in w:
            node = node.children.setdefault(ch, _Node())
        node.word = True
    return root


def _alternatives(node: _Node, fan_out: int | None) -> str:
    """Regex over the children of ``node``, longest continuation first."""
    items = [(ch, node.children[ch]) for ch in sorted(node.children)]
    branches = [(ch, regex_escape(ch) + _continuation(child, fan_out)) for ch, child in items]
    return _dispatch(branches, fan_out)


def _continuation(node: _Node, fan_out: int | None) -> str:
    if not node.children:
        return ""
    body = _alternatives(node, fan_out)
    # A word that ends here is the fallback after every longer word failed.
    return f"(?:{body})?" if node.word else body


def _dispatch(branches: list[tuple[str, str]], fan_out: int | None) -> str:
    """Alternation over branches that each start with a distinct character.

    Java's regex engine tries alternatives one by one, so a dictionary with
    thousands of first characters would cost thousands of attempts per
    position. With ``fan_out`` set, the branches are split in halves behind
    a character-range lookahead, which makes the choice logarithmic. RE2
    has no lookahead but runs alternations as an automaton, so it gets the
    flat form (``fan_out=None``).
    """
    if fan_out is None or len(branches) <= fan_out:
        return "(?:" + "|".join(b for _, b in branches) + ")"
    mid = len(branches) // 2
    lo, hi = branches[:mid], branches[mid:]
    rng = f"[{regex_escape(lo[0][0])}-{regex_escape(lo[-1][0])}]"
    return f"(?:(?={rng}){_dispatch(lo, fan_out)}|{_dispatch(hi, fan_out)})"


def longest_word_regex(words, fan_out: int | None = 16) -> str | None:
    """Regex that matches the longest of ``words`` starting at a position.

    Alternatives are ordered so that a longer word is always tried before
    any of its prefixes, which makes the leftmost-first match of the regex
    the longest dictionary word. Returns None for an empty word list.
    """
    words = {w for w in words if w}
    if not words:
        return None
    return _alternatives(_build_trie(words), fan_out)


def membership_regex(words, fan_out: int | None = 16) -> str | None:
    """Anchored regex that matches exactly the members of ``words``."""
    body = longest_word_regex(words, fan_out)
    return None if body is None else f"^(?:{body})\\z"


def segment_regex(han_words, fan_out: int | None = 16) -> str:
    """Token regex for forward longest-match segmentation.

    At a Han character the longest dictionary word starting there wins,
    else the single character; a run of other letters or digits is one
    token; everything else separates. ``han_words`` must consist of Han
    characters only, so a match can never leave its Han run.
    """
    trie = longest_word_regex(han_words, fan_out)
    parts = ([trie] if trie else []) + [HAN_CHAR, NON_HAN_RUN]
    return "|".join(parts)


def extract_tokens(text: Column, token_regex: str) -> Column:
    """Array of the successive matches of ``token_regex`` in ``text``."""
    return F.regexp_extract_all(text, F.lit(token_regex), 0)
