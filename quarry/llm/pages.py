"""Extract the main text of web pages by markup and by comparing pages of a host.

The pages of a host are ordered by URL path and each is compared with the nearest different
one before and after it: their text lines are aligned by a longest common subsequence, and
lines that both have belong to the site's frame and are deleted. Copies of a page count as
one page, whose result they all get. Elements that markup names as
something else than main text (menus, adverts, forms, comments and the like) are left out
beforehand. Where a page has an ``<article>`` or ``<main>`` with text, only lines inside it are kept.
Lines inside ``<article>`` are never deleted for being shared, since articles may quote each
other; ``<main>`` often holds notices and links of the site, too, so its other lines are compared.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.bpe import each_list
from quarry.llm.ordering import numbered, saved

#: A comment, a declaration or a tag. One that is not closed reaches to the end of the page, and
#: nothing is tried twice, so time grows with the page's length only. Quotes count after "=" alone.
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)|"""
    r"""<(/?)([a-zA-Z][^\s>/]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+""")
#: Elements whose content is not markup.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "noframes"}
#: Elements that stand for something else than main text.
FRAME = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "head", "object", "audio", "video"}
MAIN = {"article", "main"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td", "th",
    "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id or role attributes that name such parts, too.
FRAME_NAMES = re.compile(
    r"""(?<![a-z0-9])(?:ads?|adverts?|advertisements?|adsense|banners?|"""
    r"""breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|header|menu|modal|nav|navbar|"""
    r"""navigation|newsletter|notices?|pagination|popup|promo|related|replies|respond|search|share|sharing|"""
    r"""sidebar|signup|skip|social|sponsored|sponsor|subscribe|toolbar|widget)(?![a-z0-9])""",
    re.IGNORECASE,
)
#: Start tags that end an open paragraph whose end tag was left out.
ENDS_PARAGRAPH = HEADINGS | {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol",
    "p", "pre", "search", "section", "summary", "table", "ul",
}
_LISTS, _ROWS = ("ul", "ol", "menu", "dir"), ("thead", "tbody", "tfoot")
#: Start tags that end other open elements, and the elements beyond which they don't.
ENDS = {
    "li": (("li",), _LISTS), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)), "th": (("td", "th"), ("table",)), "tr": (("tr",), ("table",)),
    **dict.fromkeys(_ROWS, (_ROWS, ("table",))),
    "option": (("option",), ("select",)), "optgroup": (("option", "optgroup"), ("select",)),
}
#: An end tag inside one of these does not end an element around it.
CLOSED_OFF = ("article", "main", "table")


class OpenElements:
    """The elements that are open at a place in a page, with left-out end tags filled in."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def last(self, names: Sequence[str]) -> int:
        """The depth of the innermost open element of these names, or -1."""
        return max(self.places[n][-1] if self.places[n] else -1 for n in names)

    def cut(self, depth: int) -> None:
        while len(self.names) > depth:
            self.places[self.names.pop()].pop()

    def before(self, name: str) -> None:
        """End what a start tag of this name ends."""
        if name in ENDS_PARAGRAPH and (p := self.last(("p",))) > self.last(CLOSED_OFF):
            self.cut(p)
        if name in ENDS:
            ended, within = ENDS[name]
            if (at := self.last(ended)) > self.last(within):
                self.cut(at)

    def start(self, name: str) -> None:
        self.places[name].append(len(self.names))
        self.names.append(name)

    def end(self, name: str) -> None:
        at = self.last((name,))
        if at >= 0 and (name in CLOSED_OFF or name in ("body", "html") or at > self.last(CLOSED_OFF)):
            self.cut(at)


def _named_as_frame(attributes: str) -> bool:
    return bool(FRAME_NAMES.search(attributes)) and any(
        a[1].lower() in ("class", "id", "role") and FRAME_NAMES.search(a[2] or a[3] or a[4] or "")
        for a in ATTRIBUTE.finditer(attributes)
    )


def page_lines(page: str) -> Iterator[tuple[int, str]]:
    """The page's text lines (one for each block), each with 2 inside ``<article>``, 1 elsewhere
    inside ``<main>``, and 0 outside both.

    Character references are decoded and white space is turned into single spaces.
    """
    block: list[str] = []
    opened = OpenElements()
    at, frame = 0, -1  # the depth of the element that is left out, or -1

    def main() -> int:
        return 2 if opened.places["article"] else 1 if opened.places["main"] else 0

    def line() -> str:
        text = " ".join("".join(block).split())
        block.clear()
        return text

    while tag := TAG.search(page, at):
        if frame < 0:
            block.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        if tag[2] is None:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in RAW:
            if not closes and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}(?![^\s/>])[^>]*+(?:>|\Z)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if frame < 0:
            if name not in INLINE:
                if text := line():
                    yield main(), text
            elif name == "br":
                block.append("\n")
            elif name in ("td", "th"):
                block.append(" ")
        if closes:
            opened.end(name)
        else:
            opened.before(name)
        if len(opened.names) <= frame:
            frame = -1
        if closes or name in EMPTY:
            continue
        inline = name in INLINE and name not in ("td", "th")
        if frame < 0 and name not in MAIN and name not in ("html", "body"):
            nameable = name not in HEADINGS and not inline or not main()
            if name in FRAME or name == "header" and not main() or nameable and _named_as_frame(tag[3]):
                frame = len(opened.names)
        if frame >= 0 or not inline:
            opened.start(name)
    if frame < 0:
        block.append(html.unescape(page[at:]))
    if text := line():
        yield main(), text


def _prefix_lengths(a: Sequence[int], b: Sequence[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` and each prefix of ``b``, bit-parallel."""
    places: dict[int, int] = {}
    for i, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(b)) - 1
    row = full
    for x in a:
        hits = row & places.get(x, 0)
        row = (row + hits | row - hits) & full
    bits = np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(1 - np.unpackbits(bits, bitorder="little")[: len(b)].astype(np.int64))])


def common_lines(a: Sequence[int], b: Sequence[int], start: int = 0) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``, in memory linear in both."""
    same, most = 0, min(len(a), len(b))
    while same < most and a[same] == b[same]:
        same += 1
    out = list(range(start, start + same))
    a, b, start = a[same:], b[same:], start + same
    if not a or not b:
        return out
    if len(a) == 1:
        return out + [start] * (a[0] in b)
    half = len(a) // 2
    left, right = _prefix_lengths(a[:half], b), _prefix_lengths(a[half:][::-1], b[::-1])
    cut = int(np.argmax(left + right[::-1]))
    return out + common_lines(a[:half], b[:cut], start) + common_lines(a[half:], b[cut:], start + half)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _outline(pages: pa.Array) -> pa.Array:
    """A number for each line of a page; the lowest bit says whether it is in an article."""
    from xxhash import xxh3_64_intdigest as number

    return pa.array(
        [[(number(t) >> 1 & ~1) | (m > 1) for m, t in page_lines(p)] if p else [] for p in pages.to_pylist()],
        pa.list_(pa.int64()),
    )


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _frame_lines(own: pa.Array, other: pa.Array) -> pa.Array:
    """Places of the lines outside articles that both pages have in the same order."""
    out = []
    for a, b in zip(each_list(own), each_list(other), strict=True):
        shared = common_lines(a.tolist(), b.tolist()) if len(b) else []
        out.append([i for i in shared if not a[i] & 1])
    return pa.array(out, pa.list_(pa.int32()))


@F.arrow_udf(T.StringType())
def _text_without(pages: pa.Array, deleted: pa.Array) -> pa.Array:
    out = []
    for page, gone in zip(pages.to_pylist(), deleted.to_pylist(), strict=True):
        lines = list(page_lines(page)) if page else []
        gone, marked = set(gone or ()), any(m for m, _ in lines)
        kept = [t for i, (m, t) in enumerate(lines) if i not in gone and (m or not marked)]
        out.append("\n\n".join(kept))
    return pa.array(out, pa.string())


def _part(url: Column, group: int) -> Column:
    """Host (1) or path (2) of a URL, without scheme, query, fragment, ending and last slash."""
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*?)(?:\.html?|/)?(?:[?#].*)?$"
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main text of the whole page in column ``text``; ``page`` goes.

    Blocks are joined by an empty line. A null or empty page has an empty text, and a page
    with a null URL is compared with other such pages. Repeated rows all stay, with equal texts.
    A column ``text`` is replaced; all others stay. A busy host is spread over many tasks.
    """
    same_page = F.xxhash64(F.col(url), F.col(page))
    outlines = pages.select(
        F.col(key).alias("_key"), same_page.alias("_page"), _part(F.col(url), 1).alias("_host"), _part(F.col(url), 2).alias("_path"),
        _outline(F.col(page)).alias("_lines"),
    )
    outlines = saved(outlines.where(F.size("_lines") > 0).withColumn("_same", F.xxhash64("_lines")), "page-outlines")
    first = F.min(F.struct("_path", "_key")).alias("_first")
    distinct = outlines.groupBy("_host", "_same").agg(first, F.first("_lines").alias("_lines"))
    distinct = saved(distinct.select("_host", "_same", "_first.*", "_lines"), "distinct-outlines")
    ordered = saved(numbered(distinct, ["_host", "_path", "_key"]), "page-order")
    partner = ordered.select(
        F.explode(F.array(F.col("position") - 1, F.col("position") + 1)).alias("position"),
        F.col("_host").alias("_their_host"), F.col("_lines").alias("_their_lines"),
    )
    pairs = ordered.join(partner, "position").where("_host = _their_host")
    frame = (
        pairs.select("_host", "_same", _frame_lines("_lines", "_their_lines").alias("_gone"))
        .where(F.size("_gone") > 0)
        .groupBy("_host", "_same")
        .agg(F.flatten(F.collect_list("_gone")).alias("_gone"))
    )
    # Repeated rows have one frame.
    frame = outlines.select("_key", "_page", "_host", "_same").distinct().join(frame, ["_host", "_same"])
    frame = saved(frame.select("_key", "_page", "_gone"), "page-frames")
    text = _text_without(F.col(page), F.col("_gone"))
    own = F.col(key).eqNullSafe(F.col("_key")) & (same_page == F.col("_page"))
    return pages.join(frame, own, "left").withColumn("text", text).drop("_key", "_page", "_gone", page)
