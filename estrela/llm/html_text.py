"""Main text of web pages: the marked article, or what a page doesn't share with its neighbour.

Pages are split into blocks of text.  Blocks in menus, headers, footers,
sidebars, notices, adverts, forms and comments go.  A form that wraps a whole
page is only a wrapper, so articles and main parts inside forms stay.  If the page marks an
article, that is the text.  Otherwise the page is compared with its nearest
neighbour by URL on the same host that has other lines: both are aligned by their longest common
subsequence of lines, and the shared lines, which a site repeats from page to
page, are deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import slices, stored
from estrela.operators.sequence import with_previous

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
NO_TEXT = frozenset(
    "aside button canvas dialog footer head header iframe nav noscript object script select style svg template textarea title".split()
)
#: Words in class, id or role that mark page furniture.
FURNITURE = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer header menu navbar navigation nav newsletter notice popup promo related share sidebar social sponsor sponsored".split()
)
#: Words that make a class name tell what a block has or allows, as in ``has-sidebar`` or ``comments-open``, not what it is.
STATES = frozenset("closed disabled enabled has no off on open with without".split())
MARKED = frozenset({"article", "main"})

#: Elements that can stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements before which an open paragraph ends.
AFTER_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li listing main menu nav ol p plaintext pre search section summary table ul xmp".split()
)
_BOX = frozenset("button caption html marquee object table td template th".split())
_TABLE = frozenset({"html", "table", "template"})
#: Elements that an open list item reaches around, so that an item within them doesn't end it.
_ITEM = _BOX | frozenset(
    "article aside blockquote body center details dialog dir dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "listing main menu nav ol pre search section select summary tbody tfoot thead tr ul".split()
)
#: Start tag -> the open elements that it ends without an end tag, and the elements in which these are not looked for.
IMPLIED_ENDS = {
    "li": (frozenset({"li"}), _ITEM),
    **dict.fromkeys(("dd", "dt"), (frozenset({"dd", "dt"}), _ITEM)),
    **dict.fromkeys(("td", "th"), (frozenset("caption colgroup td th".split()), _TABLE)),
    "tr": (frozenset("caption colgroup td th tr".split()), _TABLE),
    **dict.fromkeys(("colgroup", "tbody", "tfoot", "thead"), (frozenset("caption colgroup tbody td tfoot th thead tr".split()), _TABLE)),
}

BLOCKS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("host", pa.string()),
        ("path", pa.string()),
        ("article", pa.string()),
        ("lines", pa.list_(pa.string())),
    ]
)
BLOCKS_DDL = "page_id long, url string, host string, path string, article string, lines array<string>"


def is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether class, id or role name an element as page furniture.

    Articles and main parts are named so only by a whole name, such as
    ``comment``: their other names often list what a site adds to them.
    """
    names = [n for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
    if tag in MARKED:
        return not FURNITURE.isdisjoint(names)
    words = [set(re.split(r"[^a-z]+", n)) for n in names]
    return tag != "body" and any(w & FURNITURE and not w & STATES for w in words)


class _Blocks(HTMLParser):
    """Collects (inside an article, text) for each block that isn't page furniture."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, str]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, str, bool]] = []  # tag, why its text goes ("form", "furniture" or ""), marked article

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append((bool(self.open) and self.open[-1][2], text))
        self.parts = []

    def end_open(self, ended: frozenset[str], stops: frozenset[str]) -> None:
        """Close the outermost open element of ``ended`` that lies in no inner one of ``stops``, with all it holds."""
        cut = len(self.open)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ended:
                cut = i
            elif self.open[i][0] in stops:
                break
        del self.open[cut:]

    def end_implied(self, tag: str) -> None:
        """Close what HTML ends before ``tag`` without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in IMPLIED_ENDS:
            self.end_open(*IMPLIED_ENDS[tag])
        if tag in AFTER_PARAGRAPH:
            self.end_open(frozenset({"p"}), _BOX)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        self.end_implied(tag)
        if tag in VOID:
            return
        _, dropped, marked = self.open[-1] if self.open else ("", "", False)
        if tag in MARKED and dropped == "form":
            dropped = ""
        if dropped != "furniture":
            # The header of an article holds its title.
            if tag in NO_TEXT and not (marked and tag == "header") or is_furniture(tag, attrs):
                dropped = "furniture"
            elif tag == "form":
                dropped = "form"
        self.open.append((tag, dropped, marked or tag in MARKED))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i][0] not in INLINE:
                return  # a stray inline end tag closes no block

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.open.pop()
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)


def page_blocks(html: str | None) -> tuple[str | None, list[str]]:
    """The marked article, if there is one, and the blocks of a page without one."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    article = [text for marked, text in parser.blocks if marked]
    return ("\n".join(article), []) if article else (None, [text for _, text in parser.blocks])


def unshared_lines(lines: list[str], neighbour: list[str] | None) -> list[str]:
    """``lines`` without those in a longest common subsequence with ``neighbour``."""
    other = neighbour or []
    # Lines that only one page has can't be shared; leaving them out keeps the rows below short.
    common = set(lines) & set(other)
    mine, theirs = [i for i, x in enumerate(lines) if x in common], [x for x in other if x in common]
    shared = set()
    while mine and theirs and lines[mine[0]] == theirs[0]:
        shared.add(mine.pop(0))
        theirs.pop(0)
    places: dict[str, int] = {}
    for k, i in enumerate(mine):
        places[lines[i]] = places.get(lines[i], 0) | 1 << k
    # A row per line of the neighbour; bit k is clear where the k-th line makes the subsequence longer.
    # Whole rows are updated at once by integer arithmetic.
    full = (1 << len(mine)) - 1
    rows = [full]
    for x in theirs:
        hit = rows[-1] & places.get(x, 0)
        rows.append((rows[-1] + hit | rows[-1] - hit) & full)
    j, k = len(theirs), len(mine) - 1
    while j and k >= 0:
        if rows[j] >> k & 1:
            k -= 1
        elif rows[j - 1] >> k & 1:
            shared.add(mine[k])
            j, k = j - 1, k - 1
        else:
            j -= 1
    return [x for i, x in enumerate(lines) if i not in shared]


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page (page_id, url, text): blocks in page order, one line each; empty where nothing is left.

    A null html has no text.  Pages without a host have no neighbours, and a
    host's only page keeps all its lines, as do its copies.  Rows with a null or repeated
    ``page_id`` are pages like any other.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            rows = []
            for page_id, url, html in zip(*(part[c].to_pylist() for c in ("page_id", "url", "html"))):
                article, lines = page_blocks(html)
                host, path = re.match(r"(?:[a-zA-Z][\w+.-]*:)?(?://([^/?#]*))?([^?#]*)", url or "").groups()
                rows.append((page_id, url, (host or "").lower() or None, path, article, lines))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)], schema=BLOCKS)

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 64):
            texts = ["\n".join(unshared_lines(a, b)) for a, b in zip(part["lines"].to_pylist(), part["near"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"host": part["host"], "key": part["key"], "text": pa.array(texts, pa.string())})

    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = stored(source.mapInArrow(parse, BLOCKS_DDL), "page-blocks")
    marked = parsed.where("article IS NOT NULL").select("page_id", "url", F.col("article").alias("text"))
    # Copies share all their lines, so pages with equal lines stand as one, where the first of them stands.
    key = F.when(F.col("host").isNotNull() & (F.size("lines") > 0), F.sha2(F.array_join("lines", "\n"), 256))
    unmarked = parsed.where("article IS NULL").withColumn("key", key)
    first = F.min(F.struct("path", "url", "page_id")).alias("first")
    groups = unmarked.where("key IS NOT NULL").groupBy("host", "key").agg(first, F.any_value("lines").alias("lines"))
    groups = stored(groups, "page-groups")
    # Only keys travel through the search for neighbours; their lines are joined afterwards.
    ends = groups.select("host", "first", F.col("key").alias("page"))
    before = with_previous(ends, "host", [F.col("first"), F.col("page")], ["page"]).drop("has_previous")
    both = with_previous(before, "host", [F.col("first").desc(), F.col("page").desc()], ["page"], prefix="next_")
    near = groups.select("host", F.col("key").alias("near_key"), F.col("lines").alias("near"))
    paired = (
        both.select("host", F.col("page").alias("key"), F.coalesce("prev_page", "next_page").alias("near_key"))
        .join(groups.select("host", "key", "lines"), ["host", "key"])
        .join(near, ["host", "near_key"], "left")
    )
    differed = stored(paired.select("host", "key", "lines", "near").mapInArrow(differ, "host string, key string, text string"), "group-texts")
    compared = unmarked.where("key IS NOT NULL").select("page_id", "url", "host", "key").join(differed, ["host", "key"])
    alone = unmarked.where("key IS NULL").select("page_id", "url", F.array_join("lines", "\n").alias("text"))
    return marked.unionByName(alone).unionByName(compared.select("page_id", "url", "text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
