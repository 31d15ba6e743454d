"""Main text of web pages: the best-scoring stretch between words and tags.

Reading a page from top to bottom, every word scores and every tag costs, so
an article stands out as the stretch with the highest sum.  A linear scan
finds it.  What a tag costs is learnt from pages that mark their own article:
tags that mostly stand outside of it cost most.  Menus, forms, adverts and the
like are recognised by their elements and class names.  They are left out of
the text and neither score nor cost, so they don't part an article that they
interrupt.  What a page marks as its article is kept whole.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that tag costs are learnt from.
SAMPLE = 3000

#: Elements that never hold the article's own text.
OUTSIDE = set(
    "head title script style noscript template svg iframe object nav footer aside form button select textarea dialog menu canvas audio video".split()
)
#: A header outside of the article is the site's own.
ARTICLE = {"article", "main"}
#: Words in class names, ids and roles of elements around the article.
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr|hidden|masthead|menu|modal|nav\w*|"
    r"newsletter|notices?|notification|pagination|popup|promo\w*|recommended|related|replies|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])",
    re.I,
)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Formulas stand inside their sentences.
INLINE |= set(
    "math annotation semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup "
    "mtable mtd mtext mtr munder munderover".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next one of their kind starts.
ENDS_ITSELF = set("p li dt dd option tr td th".split())

#: Attributes up to the end of a tag.  Outside quotes they hold no "<", so a tag without an end is given up at the next one.
_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'"<>])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>{_ATTRIBUTES}|[^<>]*+)>"
    r"|<[!?/][^<>]*+>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Why text may be outside of the article: surely, or unless the element wraps the page; a nested article may be inside again.
SURELY, WRAPPER, NESTED = 1, 2, 3
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)


def _classes(attributes: str) -> set[str]:
    return {word for kind, *value in _NAMES.findall(attributes) if kind.lower() == "class" for word in "".join(value).lower().split()}


def _named_outside(attributes: str) -> bool:
    """Whether a class or role holds a telling word, or the identifier is one; headings lend identifiers words of any kind."""
    for kind, *value in _NAMES.findall(attributes):
        search = OUTSIDE_NAMES.fullmatch if kind.lower() == "id" else OUTSIDE_NAMES.search
        if search("".join(value)):
            return True
    return False


def _outside(found: list[tuple], regions: list[tuple[int, int]]) -> list[bool]:
    """Whether each region, a (region around it, reason), is outside of the article.

    A form or an element with a telling name isn't if it holds most words of
    the page, unless a headline or marked article stands before or after it, as
    with long comments.  An article nested in an outside region is inside if
    the page has no larger one elsewhere.
    """
    words = [0] * len(regions)
    for text, region, _, _ in found:
        words[region] += text.count(" ") + 1
    for i in range(len(regions) - 1, 0, -1):
        words[regions[i][0]] += words[i]

    def judge(nested: bool) -> tuple[int, list[bool], list[int]]:
        """Words in marked articles; for each region, if only wrappers are around it, and how many."""
        free, wrappers = [True], [0]
        for i, (around, reason) in enumerate(regions[1:], 1):
            wraps = reason == WRAPPER and words[i] * 2 > words[0]
            free.append(nested or free[around] if reason == NESTED else free[around] and wraps)
            wrappers.append(wrappers[around] + wraps)
        return sum(text.count(" ") + 1 for text, region, article, _ in found if article and free[region]), free, wrappers

    plain, nested = judge(False), judge(True)
    _, free, wrappers = nested if plain[0] * 2 < nested[0] else plain
    heads = (wrappers[region] for _, region, article, tags in found if free[region] and (article or any(t[0] == "h1" for t in tags)))
    most = min(heads, default=len(regions))
    return [not f or n > most for f, n in zip(free, wrappers)]


def blocks(page: str) -> list[tuple[str, bool, bool, list[tuple[str, bool]]]]:
    """(text, outside, in a marked article, (tag, if it costs) before it) of the blocks of a page, in order.

    Tags cost nothing inside a marked article and in what is outside.
    """
    # Elements and blocks have the number of their region and whether they are in a marked article.
    open_elements: list[tuple[str, int, bool]] = []
    number_open: Counter = Counter()
    regions, found = [(0, 0)], []
    text, tags, state = [], [], (0, False)

    def region(tag: str, attributes: str, around: int, article: bool) -> int:
        reason = 0
        if tag in ARTICLE:
            reason = NESTED if around and not _named_outside(attributes) else 0
        elif regions[around][1] == SURELY:
            return around
        elif tag == "form":
            reason = WRAPPER
        elif tag in OUTSIDE or tag == "header" and not article:
            reason = SURELY
        elif attributes and tag not in ("html", "body"):
            reason = SURELY if _HIDDEN.search(attributes) else WRAPPER if _named_outside(attributes) else 0
        if reason:
            regions.append((around, reason))
        return len(regions) - 1 if reason else around

    def end_block() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            found.append((joined, *state, tags[:]))
            tags.clear()
        text.clear()

    def close() -> str:
        tag = open_elements.pop()[0]
        number_open[tag] -= 1
        return tag

    for token in _TOKEN.finditer(page):
        if token["text"] is not None:
            text.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        own, above, next_state, classes = state, state, state, ()
        if token["end"]:
            if number_open[tag]:
                while open_elements[-1][0] != tag:
                    close()
                own = open_elements[-1][1:]
                close()
                next_state = above = open_elements[-1][1:] if open_elements else (0, False)
        elif tag not in EMPTY:
            if tag in ENDS_ITSELF and open_elements and open_elements[-1][0] == tag:
                close()
            above = open_elements[-1][1:] if open_elements else (0, False)
            own = next_state = (region(tag, token["attributes"] or "", *above), above[1] or tag in ARTICLE)
            open_elements.append((tag, *own))
            number_open[tag] += 1
            classes = sorted(_classes(token["attributes"])) if token["attributes"] else ()
        if tag not in INLINE and tag != "br" or next_state[0] != state[0]:
            end_block()
        tags.extend((t, own[0], above[1]) for t in (tag, *(f".{c}" for c in classes)))
        state = next_state
    end_block()
    outside = _outside(found, regions)
    return [(text, outside[at], article, [(t, not (outside[own] or inside)) for t, own, inside in tags]) for text, at, article, tags in found]


def best_stretch(scores: list[tuple[float, float]]) -> range:
    """The stretch of (cost before, gain) pairs with the highest sum; empty if none has more than nothing.

    What stands before the first pair of a stretch costs nothing.
    """
    best, span, total, start = 0.0, range(0), 0.0, 0
    for i, (cost, gain) in enumerate(scores):
        total -= cost
        if total <= 0:
            total, start = 0.0, i
        total += gain
        if total > best:
            best, span = total, range(start, i + 1)
    return span


def main_text(page: str, cost: dict[str, float]) -> str:
    """Text blocks of the stretch whose words outweigh its tags most, and of marked articles."""
    found = blocks(page)
    # Tags cost 1 and classes nothing unless it was learnt.
    scores = [(sum(cost.get(t, t[0] != ".") for t, costs in tags if costs), 0 if outside else text.count(" ") + 1) for text, outside, _, tags in found]
    span = best_stretch(scores)
    return "\n".join(text for i, (text, outside, article, _) in enumerate(found) if not outside and (article or i in span))


def tag_costs(pages: DataFrame, rows: int = SAMPLE) -> dict[str, float]:
    """What each tag and class (with a dot before it) costs, from ``rows`` pages that mark their article."""
    marked = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("html", F.xxhash64("page_id", "url").alias("order"))
    # Pages stay where they are stored: only the limit of the smallest hashes is looked for in one place.
    last = marked.select("order").orderBy("order").limit(rows).agg(F.max("order")).first()[0]
    sample = marked.where(F.col("order") <= F.lit(last)).select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for b in batches:
            for page in b["html"].to_pylist():
                for _, _, inside, tags in blocks(page):
                    seen.update((t, inside) for t, _ in tags)
        yield pa.RecordBatch.from_pydict(
            {"tag": [t for t, _ in seen], "inside": [i for _, i in seen], "n": list(seen.values())}, pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
        )

    counts = sample.mapInArrow(count, "tag string, inside boolean, n long").groupBy("tag", "inside").agg(F.sum("n").alias("n"))
    seen = {(r["tag"], r["inside"]): r["n"] for r in counts.orderBy(F.desc("n")).limit(2000).collect()}
    return {t: min(4.0, max(0.02, math.log((seen.get((t, False), 0) + 1) / (seen.get((t, True), 0) + 1)))) for t, _ in seen}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page without markup and what stands around it.

    Returns one row for each input row: page_id, url and text, the blocks of
    the article in page order, joined by line feeds, with character references
    decoded and white space inside a block as single spaces.  Text is empty
    for a page that is NULL or has no words outside menus and the like.  Pages
    are read as a whole, in time that grows with their length.  Repeated rows
    are kept, and other columns are ignored.
    """
    cost = tag_costs(pages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = [main_text(page or "", cost) for page in b["html"].to_pylist()]
            yield b.drop_columns(["html"]).append_column("text", pa.array(text, pa.string()))

    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {id_type}, url {url_type}, text string")
