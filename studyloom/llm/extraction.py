"""Main text of web pages by deducing the template of each host.

Pages of one host share a template.  Following Arasu and Garcia-Molina, "Extracting
structured data from web pages" (2003), a token is an element at its place in the page
tree, its occurrence vector counts it on every page of the host, and tokens with equal
vectors form a class.  Classes found on enough pages are valid; nested by the places of
their elements they are the template, and what it leaves open are its slots.  A slot that
holds the same text on every page belongs to the template, if the rest of these pages
differs; copies of one page say nothing about a template.  The others are content, of which
the article is what an ``article`` or ``main`` element holds, shared headings included, or, on pages without one, what the container with most of the page's running text holds.
Each class stands for a page layout and names its own container.  Menus, headers, footers,
sidebars, notices, adverts, forms, comments, scripts and styles are left out by their
element or by its class or id, but never what holds the article because of its class.

Vectors are compared by sums of hashes, which are added up before the shuffle, so a host
with a large share of all pages costs no more per page than any other.

Defined results: NULL html counts as empty and gives an empty text; pages without a valid
URL share one host; unclosed elements end with their parent; rows that repeat are
extracted each; other columns are ignored.
"""

from __future__ import annotations

import html as entities
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select)\b(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|</(?P<close>[a-z][a-z0-9]*)[^<>]*>"
    r"|<(?P<open>[a-z][a-z0-9-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^<>\"'])*)>"
    r"|<[!?/][^<>]*>"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
_ARTICLE_PLACE = re.compile(r".*/(?:(?:article|main)(?:\.[^/]*)?|[^/.]+\.(?:main|articleBody))(?=/|$)", re.DOTALL)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
LEFT_OUT = frozenset("head title nav header footer aside form button dialog menu".split())
# Whole classes, ids and roles that name a part around the article.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|(?:ad|advert)[_-](?:banner|box|container|slot|unit|wrapper)|banner|breadcrumbs?|"
    r"comments?(?:[_-](?:area|form|list|section|wrapper))?|comment-respond|disqus(?:_thread)?|"
    r"cookies?(?:[_-](?:banner|bar|consent|message|notice|popup))?|consent|notices?|popup|promo\w*|sponsor\w*|"
    r"(?:(?:main|page|site)[_-])?(?:footer|menu|nav|navbar|navigation|sidebar)|nav[_-](?:bar|links|menu)|pagination|toolbar|tools|"
    r"newsletter(?:[_-](?:box|form|signup))?|subscribe|related(?:[_-](?:articles|content|links|posts|stories))?|repl(?:y|ies)|"
    r"shar(?:e|ing)(?:[_-](?:bar|buttons|links))?|social(?:[_-](?:icons|links|media|share))?|widget(?:[_-]area)?|"
    r"complementary|contentinfo)(?:$|\s)",
    re.IGNORECASE,
)
ARTICLE = frozenset(("article", "main"))
NEVER_LEFT_OUT = ARTICLE | {"html", "body"}  # because of a class
# Parts of an article, which never hold all of it.
PARTS = frozenset("blockquote details dl figure li ol p table tbody tfoot thead tr ul".split())
# An element of these closes an open one of the same kind.
CLOSES = {name: name for name in ("p", "li", "tr", "option")} | {"td": "td", "th": "th", "dt": "dt", "dd": "dd"}
LEAST_PAGES = 3  # of a host that must hold a template token, or
LEAST_SHARE = 0.1  # of its pages if that is less
BROADCAST_BYTES = 32_000_000  # of templates; more are joined by shuffling
HOST_PARTS = 32  # over which each host's pages then spread


class Element:
    __slots__ = ("name", "place", "left_out", "article")

    def __init__(self, name: str, attributes: str, parent: Element | None, kept: str = ""):
        """``kept`` is a place; what holds it is not left out because of a class."""
        if parent and name in INLINE:  # belongs to the block around it
            self.name, self.place, self.left_out, self.article = name, parent.place, parent.left_out, parent.article
            return
        words = " ".join("".join(found) for found in _NAMES.findall(attributes)) if "=" in attributes else ""
        self.name = name
        self.place = f"{parent.place if parent else ''}/{name}" + (f".{words.replace('/', '|')}" if words else "")
        article = name in ARTICLE or words in ("main", "articleBody")
        self.article = article or bool(parent and parent.article)
        own = name in LEFT_OUT and not (name == "header" and self.article)
        if words and name not in NEVER_LEFT_OUT and LEFT_OUT_NAMES.search(words):
            own = own or not f"{kept}/".startswith(f"{self.place}/")
        self.left_out = own or bool(attributes and _HIDDEN.search(attributes)) or bool(parent and parent.left_out)


def blocks(page: str) -> list[tuple[Element, str, bool]]:
    """(element, text, whether it is all links) for each run of text between block borders.

    Each element also comes once with an empty text, where it opens.
    """
    found = list(_blocks(page, ""))
    shown, hidden, times = 0, defaultdict(int), defaultdict(int)
    for element, text, _ in found:
        if not element.left_out:
            if element.article and text:
                return found
            shown += len(text)
        elif element.article:
            place = _ARTICLE_PLACE.match(element.place)
            if place:
                hidden[place[0]] += len(text)
                times[place[0]] += not text and element.place == place[0]
    # The article itself comes once and is longer than what is around it, unlike comments or teasers.
    place = max((p for p in hidden if times[p] == 1), key=lambda p: hidden[p], default="")
    return list(_blocks(page, place)) if hidden[place] > shown else found


def _blocks(page: str, kept: str) -> Iterator[tuple[Element, str, bool]]:
    stack = [Element("", "", None)]
    parts: list[str] = []
    owner, linked, total = stack[0], 0, 0

    def block() -> Iterator[tuple[Element, str, bool]]:
        nonlocal linked, total
        text = _SPACE.sub(" ", entities.unescape("".join(parts))).strip()
        if text:
            yield owner, text, linked == total
        parts.clear()
        linked = total = 0

    for token in _TOKEN.finditer(page):
        kind = token.lastgroup
        if kind == "text":
            text = token["text"]
            if not parts:
                owner = next(e for e in reversed(stack) if e.name not in INLINE)
            parts.append(text)
            size = len(text.strip())
            total += size
            linked += size if any(e.name == "a" for e in stack[-3:]) else 0
        elif token["open"]:
            name = token["open"].lower()
            if name == "br":
                parts.append(" ")
            if name not in INLINE:
                yield from block()
                closes = CLOSES.get(name)
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].name == closes:
                        del stack[depth:]
                        break
                    if stack[depth].name not in INLINE:
                        break
            if name not in VOID:
                stack.append(Element(name, token["attributes"], stack[-1], kept))
                if name not in INLINE:
                    yield stack[-1], "", False
        elif token["close"]:
            name = token["close"].lower()
            if name not in INLINE:
                yield from block()
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
                if name in INLINE and stack[depth].name not in INLINE:
                    break
        elif token["raw"]:
            yield from block()
    yield from block()


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest("\n".join(map(str, parts)).encode("utf-8", "surrogatepass")) >> 1


NO_TEXT = _hash()
_TOKENS = (
    "host string, place string, pages bigint, vector decimal(38,0), leads bigint, low bigint, high bigint, "
    "rest_low bigint, rest_high bigint"
)


def _held(sizes: dict[str, int]) -> dict[str, int]:
    """The running text in each place and all places inside it."""
    held: dict[str, int] = defaultdict(int)
    for place, size in sizes.items():
        while size and place:
            held[place] += size
            place = place.rpartition("/")[0]
    return held


def host_tokens(pages: DataFrame) -> DataFrame:
    """Tokens of each host: on how many pages, a hash of the occurrence vector, and hashes of the text held.

    ``leads`` counts the pages on which the token occurs once and holds over half of the running text;
    ``rest_low`` and ``rest_high`` are the least and greatest hash of the text elsewhere on these pages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, list] = {}
            for page_id, host, page in zip(*(batch[name].to_pylist() for name in ("page_id", "host", "html"))):
                times, texts, sizes = defaultdict(int), defaultdict(list), defaultdict(int)
                for element, text, link in blocks(page):
                    times[element.place] += not text
                    if text and not element.left_out:
                        texts[element.place].append(text)
                        sizes[element.place] += 0 if link else len(text)
                held, total = _held(sizes), sum(sizes.values())
                contents = {place: _hash(*texts[place]) if place in texts else NO_TEXT for place in times}
                marks = {place: _hash(place, content) for place, content in contents.items() if content != NO_TEXT}
                everything = sum(marks.values())
                for place, n in times.items():
                    content, rest = contents[place], (everything - marks.get(place, 0)) % 2**63
                    own = seen.setdefault((host, place), [0, 0, 0, content, content, rest, rest])
                    own[0] += 1
                    own[1] += _hash(page_id, n)
                    own[2] += n == 1 and held.get(place, 0) * 2 > total
                    own[3], own[4] = min(own[3], content), max(own[4], content)
                    own[5], own[6] = min(own[5], rest), max(own[6], rest)
            rows = [(*key, *values) for key, values in seen.items()]
            columns = list(zip(*rows)) or [()] * 9
            kinds = [pa.string(), pa.string(), pa.int64(), pa.decimal128(38, 0), *[pa.int64()] * 5]
            names = ["host", "place", "pages", "vector", "leads", "low", "high", "rest_low", "rest_high"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    partial = pages.select("page_id", "host", "html").mapInArrow(count, _TOKENS)
    sums = [F.sum(name).cast("decimal(38,0)" if name == "vector" else "bigint").alias(name) for name in ("pages", "vector", "leads")]
    bounds = [least(name).alias(name) for name, least in (("low", F.min), ("high", F.max), ("rest_low", F.min), ("rest_high", F.max))]
    return partial.groupBy("host", "place").agg(*sums, *bounds)


def deduce_template(tokens: list[dict]) -> tuple[list[str], list[str]]:
    """(places whose text belongs to the template, the container of the running text in each layout).

    ``tokens`` are the valid tokens of one host.
    """
    fixed = [t["place"] for t in tokens if t["low"] == t["high"] != NO_TEXT and t["rest_low"] != t["rest_high"]]
    left = set(fixed)
    kinds: dict[str, set[str]] = defaultdict(set)
    for token in tokens:
        if token["high"] != NO_TEXT and token["place"] not in left:
            outer, _, name = token["place"].rpartition("/")
            while outer:
                kinds[outer].add(name.partition(".")[0])
                outer = outer.rpartition("/")[0]
    # Tokens of a class are on the same pages; the deepest that leads there holds the article.
    holders: dict[tuple, str] = {}
    for token in tokens:
        place, layout = token["place"], (token["pages"], token["vector"])
        if token["leads"] * 2 > token["pages"] and len(kinds[place]) > 1 and _name(place) not in PARTS:
            holders[layout] = max(holders.get(layout, ""), place, key=lambda p: (p.count("/"), p))
    return fixed, sorted(holders.values())


def _name(place: str) -> str:
    return place.rpartition("/")[2].partition(".")[0]


def templates(pages: DataFrame) -> DataFrame:
    """(host, fixed, holders) for each host: what ``deduce_template`` finds in its valid tokens."""
    tokens = host_tokens(pages)
    size = tokens.groupBy("host").agg(F.max("pages").alias("host_pages"))
    valid = tokens.join(size, "host").where(F.col("pages") >= F.least(F.lit(LEAST_PAGES), F.col("host_pages") * LEAST_SHARE))

    def deduce(key: tuple, members: pa.Table) -> pa.Table:
        fixed, holders = (pa.array([places], pa.list_(pa.string())) for places in deduce_template(members.to_pylist()))
        return pa.table({"host": [key[0]], "fixed": fixed, "holders": holders})

    return valid.groupBy("host").applyInArrow(deduce, "host string, fixed array<string>, holders array<string>")


def main_text(page: str, fixed: list[str], holders: list[str]) -> str:
    """The slots of the article, one line for each block."""
    found = [(element, text, link) for element, text, link in blocks(page) if text and not element.left_out]
    article = [text for element, text, _ in found if element.article]
    if article:
        return "\n".join(article)
    # An article's own title may be shared by a few pages.
    slots = [(e, text, link) for e, text, link in found if e.place not in fixed]
    sizes: dict[str, int] = defaultdict(int)
    for element, text, link in slots:
        sizes[element.place] += 0 if link else len(text)
    held, total = _held(sizes), sum(sizes.values())
    holder = max((h for h in holders if held.get(h, 0) * 2 > total), key=lambda h: h.count("/"), default="")
    whole = _name(holder) in ("", "html", "body")  # blocks of links alone are menus there

    def belongs(place: str) -> bool:
        outer = place.rpartition("/")[0]
        return f"{place}/".startswith(f"{holder}/") or _name(place) == "h1" and f"{holder}/".startswith(f"{outer}/")

    return "\n".join(text for element, text, link in slots if not (whole and link) and (not holder or belongs(element.place)))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page."""
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        "url",
        F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#:]+)", 1)), F.lit("")).alias("host"),
        F.coalesce("html", F.lit("")).alias("html"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("html", "fixed", "holders"))
            texts = [main_text(page, fixed or [], holders or []) for page, fixed, holders in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    found = reliable_checkpoint(templates(rows))
    places = F.concat(F.col("fixed"), F.col("holders"), F.array("host"))
    size = found.agg(F.sum(F.length(F.array_join(places, " ")))).first()[0] or 0
    if size <= BROADCAST_BYTES:
        joined = rows.join(F.broadcast(found), "host", "left")
    else:  # copies of a host's template let its pages spread over many tasks
        copies = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
        parted = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
        joined = parted.join(copies, ["host", "part"], "left")
    columns = joined.select("page_id", "url", "html", "fixed", "holders")
    return columns.mapInArrow(run, "page_id bigint, url string, text string")
