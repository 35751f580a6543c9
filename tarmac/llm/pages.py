"""Main text of web pages: comparison with the nearest page of the host, checked by the page's structure.

Pages of one site share their frame.  Every page is paired with its neighbour in
the order of host and path, copies of it left aside, and lines that both have in
the same order (a longest common subsequence) are taken for frame.  The structure
then corrects what the comparison cannot know: a line inside the page's article
is put back, even if a neighbour repeats it, and a line inside a menu, footer,
advert or the like is deleted, even if no neighbour has it.

Pages are compared by short hashes of their lines, so only these are sorted and
paired; the texts are moved once, to meet the outcome.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import saved
from tarmac.llm.urls import host_and_path

# Elements that start and end a line of text.
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
                   "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split())
# Elements whose content is not the page's own text.
FRAME = frozenset("aside button dialog footer form head header iframe menu nav noscript object select svg template".split())
# Names in a class, id or role that mark the same.
MARKS = frozenset("ad ads advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
                  "disclaimer footer header masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related search share "
                  "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# Last words of a name that only say what shape the named thing has, as in "nav-list".
SHAPES = frozenset("area bar block box button buttons container form inner item items link links list section slot wrap wrapper".split())
# Words before the last that say what else is on the page, as in "has-banner".
LAYOUT = frozenset("has hide hides no show shows with without".split())
# Elements that end when one of the same list, table or the like begins: their names, and where the search for one stops.
_ITEMS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"tbody", "thead", "tfoot", "table"}),
    "option": ({"option"}, {"select"}),
}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea)\b[^<>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*+)>|<[!?][^>]*>", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

MAIN, OPEN, OUT = "m", "o", "x"
# Inside a form, inside a marked wrapper, and inside an article in such a wrapper.
FORM, WRAP, HELD = "f", "w", "h"
#: Bytes of a line's hash.
HASH = 6


def _marks(name: str) -> bool:
    """Whether a name as a whole is that of a frame part: "site-footer" and "nav-list", but not "has-banner" or "related-work"."""
    words = [w for w in re.split(r"[_-]+", name) if w]
    while len(words) > 1 and words[-1] in SHAPES:
        words.pop()
    return bool(words) and words[-1] in MARKS and LAYOUT.isdisjoint(words)


def _marked(attributes: str) -> bool:
    return any(_marks(name) for m in _NAMED.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").lower().split())


def _inside(place: str, name: str, attributes: str) -> str:
    """The place of what an element holds, by the place of the element.

    An article in a form is the page's.  One in a marked wrapper may be the page's
    or a teaser, so the comparison judges it.  Names of the body describe the page.
    """
    if place == OUT or name in ("html", "body"):
        return place
    marked = _marked(attributes)
    if name == "form" and not marked and place in (OPEN, FORM, WRAP):
        return FORM if place == OPEN else place
    main = name == "main" or re.search(r"\brole\s*=\s*[\"']?main\b", attributes, re.I)
    if name in FRAME or marked:
        return WRAP if place in (OPEN, FORM, WRAP) and name not in FRAME and name != "article" and not main else OUT
    if main and place != MAIN or name == "article" and place in (OPEN, FORM):
        return MAIN
    return HELD if name == "article" and place == WRAP else place


def lines(html: str | None) -> tuple[list[str], str]:
    """The page's lines of text, and for each whether it is in the article, in the frame, or in neither.

    A form is frame, unless it holds all that is in neither: then it wraps the page.
    """
    found: list[str] = []
    places: list[str] = []
    part: list[str] = []
    stack: list[tuple[str, str]] = []  # open elements and the place outside each
    opened: Counter[str] = Counter()
    place, at = OPEN, 0
    html = html or ""

    def close_line() -> None:
        text = " ".join(unescape("".join(part)).split())
        if text:
            found.append(text)
            places.append(place)
        part.clear()

    def close_element(names: set[str], within: frozenset[str] | set[str] = frozenset()) -> None:
        """End the innermost open element of ``names``, and all in it, unless one of ``within`` is further in."""
        nonlocal place
        if not any(opened[n] for n in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in names:
                if stack[depth][1] != place:
                    close_line()
                place = stack[depth][1]
                opened.subtract(n for n, _ in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in within:
                return

    for token in _TOKEN.finditer(html):
        part.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if name == "br":
            part.append(" ")
        if name in BLOCKS or name in FRAME:
            close_line()
        if name in VOID:
            continue
        if token[2]:
            close_element({name})
        else:
            if name in BLOCKS:
                close_element({"p"}, BLOCKS)
            if name in _ITEMS:
                close_element(*_ITEMS[name])
            inside = _inside(place, name, token[4])
            if inside != place:
                close_line()
            stack.append((name, place))
            opened[name] += 1
            place = inside
    part.append(html[at:])
    close_line()
    said = {WRAP: OUT, HELD: OPEN, FORM: OUT if OPEN in places or HELD in places else OPEN}
    return found, "".join(said.get(p, p) for p in places)


def shared_lines(one: Sequence[str | bytes], two: Sequence[str | bytes]) -> set[int]:
    """Positions in ``one`` of a longest common subsequence with ``two``.

    Lines that only one of them has are left aside, and common beginnings and ends are taken as they are.
    """
    both = set(one) & set(two)
    at = [i for i, line in enumerate(one) if line in both]
    one, two = [one[i] for i in at], [line for line in two if line in both]
    most = min(len(one), len(two))
    start = next((i for i in range(most) if one[i] != two[i]), most)
    end = next((i for i in range(most - start) if one[-1 - i] != two[-1 - i]), most - start)
    middle = _common(one[start : len(one) - end], two[start : len(two) - end])
    return {at[i] for i in (*range(start), *(start + i for i in middle), *range(len(one) - end, len(one)))}


def _common(one: Sequence[str | bytes], two: Sequence[str | bytes]) -> set[int]:
    """The comparison on whole rows of bits: row i has a zero wherever the
    common subsequence of the first i lines grows with another line of ``two``.
    """
    where: dict[str | bytes, int] = {}
    for j, line in enumerate(two):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(two)) - 1
    row, rows = full, [full]
    for line in one:
        hit = row & where.get(line, 0)
        row = (row + hit | row - hit) & full
        rows.append(row)
    shared, j = set(), len(two)
    for i in range(len(one), 0, -1):
        while j and rows[i] >> j - 1 & 1:
            j -= 1
        if not j:
            break
        if rows[i - 1] >> j - 1 & 1:  # the growth at j came with this line
            shared.add(i - 1)
            j -= 1
    return shared


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each page that may be text, all its lines hashed, and what it is compared by.

    Hashed lines are in the order article, neither, frame, so they begin with those
    that may be text.  A hash covers the line's place: a heading is no entry of a menu.
    Pages with equal lines outside the frame are copies.  Pages that have lines in
    neither article nor frame are compared among themselves, and so are the others.
    """
    for batch in batches:
        texts, articles, sites, keys, hashed = [], [], [], [], []
        for host, html in zip(batch.column("host"), batch.column("html")):
            found, places = lines(html.as_py())
            page = sorted(zip(places, found), key=lambda line: line[0])
            hashes = [blake2b((place + text).encode(), digest_size=HASH).digest() for place, text in page]
            main, free = places.count(MAIN), places.count(OPEN)
            texts.append("\n".join(text for _, text in page[: main or free]))
            articles.append(main > 0)
            sites.append(f"{host.as_py()} {OPEN if free else MAIN}")
            keys.append(blake2b(b"".join(hashes[: main + free]), digest_size=16).digest())
            hashed.append(b"".join(hashes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("path"), pa.array(texts, pa.string()), pa.array(articles, pa.bool_()),
             pa.array(sites, pa.string()), pa.array(keys, pa.binary()), pa.array(hashed, pa.binary())],
            ["page_id", "url", "path", "text", "article", "site", "key", "lines"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each line of a page, whether its neighbour has it too; pages that share nothing are left out."""
    def split(hashes: bytes) -> list[bytes]:
        return [hashes[i : i + HASH] for i in range(0, len(hashes), HASH)]

    for batch in batches:
        rows, repeated = [], []
        for row, (one, two) in enumerate(zip(batch.column("lines"), batch.column("other_lines"))):
            own = split(one.as_py())
            shared = shared_lines(own, split(two.as_py()))
            if shared:
                rows.append(row)
                repeated.append([i in shared for i in range(len(own))])
        at = pa.array(rows, pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("site").take(at), batch.column("key").take(at), pa.array(repeated, pa.list_(pa.bool_()))], ["site", "key", "repeated"])


def _neighbours(pages: DataFrame) -> DataFrame:
    """For each different page of a site, the one before it in the order of paths, for the first the one after: (site, key, other).

    The order is cut into parts of about equal size, so a site with very many
    pages is shared among tasks.  Only the ends of the parts are looked at together.
    """
    place = F.struct("site", "path", "key")
    once = pages.groupBy("site", "key").agg(F.min("path").alias("path"))
    order = saved(once.repartitionByRange("site", "path", "key").withColumn("part", F.spark_partition_id()), "page-order")
    parts = Window.orderBy("part")
    ends = (order.groupBy("part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .select("part", F.lag("last").over(parts).alias("above"), F.lead("first").over(parts).alias("below")))
    inside = Window.partitionBy("part").orderBy("site", "path", "key")
    near = (order.withColumns({"before": F.lag(place).over(inside), "after": F.lead(place).over(inside)}).join(F.broadcast(ends), "part")
            .withColumns({"before": F.coalesce("before", "above"), "after": F.coalesce("after", "below")}))
    other = F.when(F.col("before.site") == F.col("site"), F.col("before.key")).when(F.col("after.site") == F.col("site"), F.col("after.key"))
    return near.select("site", "key", other.alias("other"))


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: (``page_id``, ``url``, text, n_repeated).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends.  A page without main text, or
    without html, has an empty one.  Pages of a host with equal lines count as one
    in the comparison, so copies keep their text.  A page whose host has no other
    lines to compare with keeps all lines outside its frame.  ``n_repeated`` counts
    the lines of the text that the neighbour has too, as copied articles do.
    """
    kind = pages.schema[page_id].dataType.simpleString()
    host, path = host_and_path(F.col(url))
    named = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"), path.alias("path"))
    # Pages are read twice, for their hashes and for their texts: that takes less disk than keeping the texts until they are moved.
    read = named.mapInArrow(_read, f"page_id {kind}, url string, path string, text string, article boolean, site string, key binary, lines binary")
    hashed = saved(read.select("site", "path", "key", "lines"), "page-lines")

    lists = hashed.groupBy("site", "key").agg(F.min("lines").alias("lines"))
    others = lists.select("site", F.col("key").alias("other"), F.col("lines").alias("other_lines"))
    compared = (_neighbours(hashed).join(others, ["site", "other"]).join(lists, ["site", "key"])
                .select("site", "key", "lines", "other_lines").mapInArrow(_compare, "site string, key binary, repeated array<boolean>"))

    own = F.split("text", "\n")
    left = F.array_join(F.filter(own, lambda _, i: ~F.get("repeated", i)), "\n")
    kept = F.when(F.col("article") | F.col("repeated").isNull(), F.col("text")).otherwise(left)
    again = F.when(F.col("article") & F.col("repeated").isNotNull(), F.size(F.filter(F.slice("repeated", 1, F.size(own)), lambda r: r))).otherwise(0)
    return (read.select("page_id", "url", "text", "article", "site", "key").join(compared, ["site", "key"], "left")
            .select(F.col("page_id").alias(page_id), F.col("url").alias(url), kept.alias("text"), again.cast("long").alias("n_repeated")))
