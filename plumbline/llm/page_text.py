"""Main text of web pages by markup zones and nearest-URL page differencing.

A page becomes lines, one per block element, each in a zone: inside an article
or main element, inside furniture (menus, headers, footers, sidebars, notices,
adverts, forms, comments), or neither. Every page is paired with a page of its
host under the deepest folder both URLs share. Their unzoned lines are aligned
by longest common subsequence, and lines the pages share are deleted.

Differencing decides only where the markup is silent. Lines of an article are
kept even if the neighbour has them too, because pages quote and copy each
other's text; furniture is deleted even if no neighbour repeats it, because
menus and adverts change from page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.staging import staged

ARTICLE, PLAIN = 0, 1

#: Elements whose content is never text.
SKIPPED = {"script", "style", "template", "noscript", "svg", "iframe", "object", "textarea", "select", "title", "head"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "template"}
#: Words in an element's class, id or role that mark it as page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
#: Ids of furniture inside an article, where most ids are made from the titles of sections.
FURNITURE_IDS = {"comments", "disqus"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements inside a line; all others begin a new one.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that a new element of the same kind ends.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL)
NAMED = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE:
        return not (tag == "header" and in_article)  # an article's own header holds its title
    if tag in ("body", "html", "article", "main") or not attributes:
        return False
    for kind, *values in NAMED.findall(attributes):
        is_id, value = kind.lower() == "id", "".join(values).lower()
        if is_id and tag in HEADINGS:
            continue
        if not in_article:
            found = not FURNITURE_WORDS.isdisjoint(WORD.findall(value))
        elif is_id:
            found = value in FURNITURE_IDS
        else:  # a class or role counts if all its words do
            found = any(words and FURNITURE_WORDS.issuperset(words) for words in map(WORD.findall, value.split()))
        if found:
            return True
    return False


def page_lines(page: str | None) -> tuple[list[tuple[int, str]], bool]:
    """The page's lines outside furniture, in page order, as (ARTICLE or PLAIN, text), and whether it has an article."""
    page, marked = page or "", False
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool]] = []  # tag, inside furniture, inside an article

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((ARTICLE if stack and stack[-1][2] else PLAIN, text))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() < at:
            continue
        if not (stack and stack[-1][1]):
            parts.append(page[at : token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end_line()
        elif tag == "br":
            parts.append(" ")
        if token[1]:
            if any(tag == open_tag for open_tag, _, _ in stack):
                if tag not in INLINE or stack[-1][0] == tag:
                    while stack.pop()[0] != tag:
                        pass
            continue
        if tag in SKIPPED:
            if tag != "head":
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in VOID or token[3].endswith("/"):
            continue
        if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
            stack.pop()
        _, furniture, article = stack[-1] if stack else ("", False, False)
        if tag not in INLINE or token[3]:
            furniture = furniture or _is_furniture(tag, token[3], article)
            article = article or tag in ("article", "main")
            marked = marked or article and not furniture
            stack.append((tag, furniture, article))
    if not (stack and stack[-1][1]):
        parts.append(page[at:])
    end_line()
    return lines, marked


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in `a` of a longest common subsequence with `b`.

    Each row of the alignment is one integer with a bit for each line of `b`,
    so the memory is len(a) * len(b) bits.
    """
    where: dict[str, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows, row = [full], full
    for line in a:
        match = row & where.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.add(i)
    return found


def _with_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            pages = [page_lines(page) for page in batch.column(2).to_pylist()]
            plain = [[i for i, (zone, _) in enumerate(lines) if zone == PLAIN] for lines, _ in pages]
            texts = [[text for _, text in lines] for lines, _ in pages]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([marked for _, marked in pages], pa.bool_()),
                 pa.array(texts, pa.list_(pa.string())), pa.array(plain, pa.list_(pa.int32()))],
                ["page_id", "url", "marked", "lines", "plain"])


def _differenced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for marked, lines, plain, near in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
            if near is None:
                dropped = set(plain) if marked else set()
            else:
                dropped = {plain[i] for i in shared_lines([lines[i] for i in plain], near)}
            texts.append("\n".join(line for i, line in enumerate(lines) if i not in dropped))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def nearest_pages(pages: DataFrame) -> DataFrame:
    """Columns page_id, near_id: another page of the host under the deepest folder both URLs share.

    Copies of a page tell nothing about it, so a neighbour's unzoned lines
    (hashed in `look`) differ. Of the pages under a folder, the one with the
    smallest id is the neighbour of all that differ from it, and the first that
    differs is the neighbour of the others; so no folder is gathered or sorted,
    however many pages it has. Pages without such a neighbour do not appear.
    """
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*([^?#]*)", 1)
    parts = F.split(F.regexp_replace(path, "[^/]*$", ""), "/")
    folders = F.transform(F.sequence(F.lit(0), F.greatest(F.size(parts) - 2, F.lit(0))),
                          lambda depth: F.xxhash64(host, depth, F.slice(parts, F.lit(1), depth + 1)))
    places = pages.where("url is not null and page_id is not null").select(
        "page_id", "look", F.posexplode(folders).alias("depth", "folder"))
    first = places.groupBy("folder").agg(F.min("page_id").alias("first"), F.min_by("look", "page_id").alias("first_look"))
    second = places.join(first, "folder").where("page_id > first and look != first_look").groupBy("folder").agg(
        F.min("first").alias("first"), F.min("first_look").alias("first_look"), F.min("page_id").alias("second"))
    alike = (F.col("page_id") == F.col("first")) | (F.col("look") == F.col("first_look"))
    near = F.when(alike, F.col("second")).otherwise(F.col("first"))
    return places.join(second, "folder").groupBy("page_id").agg(F.max_by(near, "depth").alias("near_id"))


def main_text(pages: DataFrame) -> DataFrame:
    """Columns page_id, url, text: the main text of each page of `page_id`, `url`, `html`.

    Lines are separated by a newline; white space inside a line is one space;
    character references are decoded. One row per input row. Null, empty and
    text-free pages get an empty text. A page without url or without a
    neighbour keeps its article alone, or all its unzoned lines if it has no
    article. Other columns are not read.
    """
    columns = [F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html"]
    lines = staged(
        pages.select(*columns).mapInArrow(
            _with_lines, "page_id long, url string, marked boolean, lines array<string>, plain array<int>"),
        "page-lines")
    silent = lines.where(F.size("plain") > 0)
    plain = F.transform("plain", lambda i: F.get("lines", i))
    near = nearest_pages(silent.select("page_id", "url", F.xxhash64(plain).alias("look")))
    others = silent.join(near.select(F.col("near_id").alias("page_id")).distinct(), "page_id", "left_semi")
    others = others.dropDuplicates(["page_id"]).select(
        F.col("page_id").alias("near_id"), plain.alias("near"))
    paired = silent.join(near, "page_id", "left").join(others, "near_id", "left")
    differenced = paired.select("page_id", "url", "marked", "lines", "plain", "near").mapInArrow(
        _differenced, "page_id long, url string, text string")
    zoned = lines.where(F.size("plain") == 0).select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    return zoned.unionByName(differenced)
