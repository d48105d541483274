"""Extract the main text of web pages with wrappers inferred from the pages of each host.

A page is read as a stream of text slots, each named by the block elements
around it. Slots that follow each other in a pattern fold into repeated
groups, which makes the stream a regular expression without alternatives.
The expressions of a host are aligned with one another: where they differ,
the groups that only some pages have become optional. The result, with the
text seen in each slot, is the host's wrapper; it shows which element holds
the article and which groups are menus, and is then applied to every page.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.columns import free_names, whole_text
from textmill.session import reliable_checkpoint

BLOCKS = set(
    "address article aside blockquote body button caption dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe legend li main menu nav ol option "
    "p pre search section select summary table tbody td tfoot th thead title tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup and never part of the text.
RAW = set("script style noscript template textarea iframe svg object canvas".split())
#: An element ends where one of these begins.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"}, "tr": {"tr"}, "head": {"body"},
    "p": BLOCKS - set("body head html option button".split()),
}
SIDE_ELEMENTS = set("head title nav header footer aside form menu button select dialog fieldset search".split())
#: Words in class or id attributes that mark parts beside the article.
SIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination pager popup "
    "promo promoted recommended related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: A tag or a comment or declaration. A quote opens a value only after "=", and the value may hold anything else.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/<>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?/][^>]*+>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WHITE = re.compile(r"[ \t\n\x0b\f\r]+")
LONGEST_PATTERN = 4
#: Expressions that one task aligns at a time, and wrappers up to which the table is broadcast.
ALIGNED_AT_ONCE = 64
MOST_WRAPPERS = 20_000


def _label(tag: str, attributes: str) -> str:
    """The element's name, marked with ``!`` if it stands beside the article."""
    if tag in SIDE_ELEMENTS:
        return f"{tag}!"
    for match in NAMES.finditer(attributes):
        for name in (match[1] or match[2] or match[3] or "").lower().split():
            if name in SIDE_NAMES or re.split(r"[-_]", name)[0] in SIDE_NAMES - {"header"} or name.endswith(("-comments", "_comments")):
                return f"{tag}!"
    return tag


def text_slots(page: str) -> list[tuple[str, str, int]]:
    """The text blocks of a page: the path of block elements, the text, and how much of it is link text."""
    slots: list[tuple[str, str, int]] = []
    stack: list[tuple[str, str]] = []
    words: list[str] = []
    at, in_link, linked = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = WHITE.sub(" ", "".join(words)).strip(" ")
        if text:
            slots.append(("/".join(label for _, label in stack), text, min(linked, len(text))))
        words.clear()
        linked = 0

    last_tag_end = page.rfind(">") + 1  # no search for the end of a tag goes beyond it
    while at < len(page):
        match = TAG.search(page, at, last_tag_end)
        text = html.unescape(page[at : match.start() if match else len(page)])
        words.append(text)
        linked += len(text.strip()) if in_link else 0
        if not match:
            break
        at = match.end()
        if match[0].startswith("<!--") and not match[0].endswith("-->"):
            break  # an open comment hides the rest
        tag = (match[2] or "").lower()
        if tag in RAW and not match[1]:
            end = re.compile(f"</{tag}[^<>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not match[1]
        elif tag == "br":
            words.append(" ")
        elif tag in BLOCKS:
            end_block()
            if match[1]:
                if any(open_tag == tag for open_tag, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            else:
                while stack and tag in CLOSED_BY.get(stack[-1][0], ()):
                    stack.pop()
                if tag not in EMPTY:
                    stack.append((tag, _label(tag, match[3] or "")))
    end_block()
    return slots


class Group:
    """Slots that occur together, in order, once or repeatedly, on all or some of the pages.

    ``sizes`` has for each slot its characters and those in links;
    ``blocks`` the numbers of a page's blocks that fill it.
    """

    def __init__(self, paths, sizes, repeated=False, optional=False, blocks=None):
        self.paths, self.sizes, self.repeated, self.optional = tuple(paths), sizes, repeated, optional
        self.blocks = blocks or [[] for _ in self.paths]

    def add(self, other: "Group") -> None:
        self.sizes = [[a + c, b + d] for (a, b), (c, d) in zip(self.sizes, other.sizes)]
        self.blocks = [a + b for a, b in zip(self.blocks, other.blocks)]
        self.repeated |= other.repeated
        self.optional |= other.optional


def fold(groups: list[Group]) -> list[Group]:
    """Join neighbouring groups that repeat a pattern of up to ``LONGEST_PATTERN`` groups."""
    for length in range(1, LONGEST_PATTERN + 1):
        out: list[Group] = []
        for group in groups:
            out.append(group)
            last = out[-length:]
            paths = tuple(p for g in last for p in g.paths)
            if length > 1 and len(out) > length and out[-length - 1].paths == paths:
                before = out[-length - 1 : -length]
            elif [g.paths for g in out[-2 * length : -length]] == [g.paths for g in last]:
                before = out[-2 * length : -length]
            else:
                continue
            whole = [Group([p for g in part for p in g.paths], [s for g in part for s in g.sizes], True, False,
                           [b for g in part for b in g.blocks]) for part in (before, last)]
            whole[0].add(whole[1])
            del out[-length - len(before) :]
            out.append(whole[0])
        groups = out
    return groups


def align(wrapper: list[Group], page: list[Group]) -> list[Group]:
    """One expression for both: what either lacks is optional."""
    places = defaultdict(list)
    for i, group in enumerate(wrapper):
        places[group.paths].append(i)
    merged: list[Group] = []
    at = 0
    for group in page:
        ahead = places.get(group.paths, ())
        k = bisect_left(ahead, at)
        if k == len(ahead):
            group.optional = True
            merged.append(group)
            continue
        for skipped in wrapper[at : ahead[k]]:
            skipped.optional = True
            merged.append(skipped)
        wrapper[ahead[k]].add(group)
        merged.append(wrapper[ahead[k]])
        at = ahead[k] + 1
    for skipped in wrapper[at:]:
        skipped.optional = True
        merged.append(skipped)
    return fold(merged)


def expression(slots: list[tuple[str, str, int]]) -> list[Group]:
    return fold([Group([path], [[len(text), linked]], blocks=[[i]]) for i, (path, text, linked) in enumerate(slots)])


def _dump(groups: list[Group]) -> str:
    return json.dumps([[g.paths, g.sizes, g.repeated, g.optional] for g in groups])


def _load(text: str) -> list[Group]:
    return [Group(*fields) for fields in json.loads(text)]


def text_sizes(wrapper: list[Group]) -> tuple[dict[str, int], set[str], set[tuple[str, ...]]]:
    """Of a wrapper: the text outside links in each path, the paths of slots outside menus, and the groups that are menus."""
    sizes: dict[str, int] = defaultdict(int)
    paths: set[str] = set()
    menus, others = set(), set()
    for group in wrapper:
        for path, (size, linked) in zip(group.paths, group.sizes):
            sizes[path] += size - linked
        size, linked = (sum(s[k] for s in group.sizes) for k in (0, 1))
        if group.repeated and linked > 0.9 * size:
            menus.add(group.paths)
        else:
            others.add(group.paths)
            paths.update(group.paths)
    return sizes, paths, menus - others


def main_element(sizes: dict[str, int]) -> str:
    """The path of the element that holds the article, given the text in each path that a page has.

    It is the first ``article`` or ``main`` element with text, or else the
    innermost element with four fifths of the text that is neither beside
    the article nor in links.
    """
    within: dict[str, int] = defaultdict(int)
    for path, size in sizes.items():
        steps = path.split("/")
        for k in range(len(steps) + 1):
            within["/".join(steps[:k])] += size
    named = [p for p, size in within.items() if size and p.rsplit("/")[-1] in ("article", "main")]
    if named:
        return min(named, key=lambda p: (p.rsplit("/")[-1] != "article", p.count("/")))
    inner = max((p for p, size in within.items() if size >= 0.8 * within[""]), key=len, default="")
    return inner.rpartition("/")[0] if inner.rsplit("/")[-1] in ("p", "li", "h1", "h2", "td", "dd", "pre") else inner


def apply_wrapper(page: str, wrapper) -> str:
    """The article text of a page: its blocks in order, one on each line.

    A host may have pages of several layouts, so the article's element is
    looked for among the paths that this page has.
    """
    sizes, paths, menus = wrapper
    slots = text_slots(page)
    inner = main_element({path: sizes[path] for path, _, _ in slots if "!" not in path})
    kept = []
    for group in expression(slots):
        for path, blocks in zip(group.paths, group.blocks):
            inside = "!" not in path and (not inner or path == inner or path.startswith(f"{inner}/"))
            if inside and path in paths and group.paths not in menus:
                kept += blocks
    kept.sort()
    # A heading may stand just before the article's element, in one that holds both.
    while kept and kept[0] and _is_heading_of(slots[kept[0] - 1][0], inner):
        kept.insert(0, kept[0] - 1)
    return "\n".join(slots[i][1] for i in kept)


def _is_heading_of(path: str, inner: str) -> bool:
    around, _, element = path.rpartition("/")
    return element in ("h1", "h2") and "!" not in path and inner.rpartition("/")[-1] == "article" and inner.startswith(f"{around}/")


def infer_wrappers(pages: DataFrame, host_col: str, html_col: str) -> DataFrame:
    """The wrapper of every host: ``host`` and ``wrapper`` (JSON), from all of its pages."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[Group]] = {}
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                groups = expression(text_slots(page))
                key = (host, tuple(g.paths for g in groups))
                if key in found:
                    for group, same in zip(found[key], groups):
                        group.add(same)
                else:
                    found[key] = groups
            yield pa.RecordBatch.from_arrays(
                [pa.array([h for h, _ in found], pa.string()), pa.array(map(_dump, found.values()), pa.string())], ["host", "wrapper"]
            )

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[Group] | None = None
        for text in sorted(rows["wrapper"], key=lambda t: (-len(t), t)):
            wrapper = _load(text) if wrapper is None else align(wrapper, _load(text))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [_dump(wrapper or [])]})

    texts = pages.select(F.coalesce(F.col(host_col), F.lit("")).alias("host"), whole_text(html_col).alias("page"))
    wrappers = reliable_checkpoint(texts.mapInArrow(read, "host string, wrapper string"))
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        share = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // ALIGNED_AT_ONCE)))
        wrappers = reliable_checkpoint(
            wrappers.groupBy("host", share.alias("share")).applyInPandas(lambda rows: merge(rows), "host string, wrapper string")
        )
    return wrappers


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text of each page.

    Character references are decoded and white space within a block becomes
    one space; blocks stand in page order, joined by newlines. A page without
    main text, or null, has the empty text; pages without a URL are treated
    as those of one host.
    """
    host, wrapper = free_names(pages, "host", "wrapper")
    hosted = pages.withColumn(host, F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit("")))
    wrappers = infer_wrappers(hosted, host, html_col).toDF(host, wrapper)
    if wrappers.count() <= MOST_WRAPPERS:
        wrappers = F.broadcast(wrappers)

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, tuple] = {}
        for texts, inferred in batches:
            for text in inferred.unique():
                if text not in known:
                    known[text] = text_sizes(_load(text))
            yield pd.Series([apply_wrapper(page, known[w]) for page, w in zip(texts, inferred)], dtype=object)

    joined = hosted.join(wrappers, host)
    others = [F.col(f"`{c}`") for c in pages.columns if c != text_col]
    return joined.select(*others, text_of(whole_text(html_col), F.col(wrapper)).alias(text_col))
