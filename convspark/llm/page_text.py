"""Main text of web pages, by markup and by what distinct pages of a host repeat.

A page is read as blocks of text. The words of a host's distinct pages are put in streams, and a
suffix array of each, sorted as far as the shortest repeat that counts, brings equal runs of
words together. Their pages are added up over the streams, which shows every long run that
several pages of the host share: a word lies in a longer repeat exactly if it lies in such a run.
Such runs are menus, notices and footers, and are cut out.

Markup comes first: menus, footers, forms and adverts go even if no other page has them. All pages
are then judged by repetition. An article that holds most of a page's words keeps what some pages
quote or copy, and loses only what most pages of its host have.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convspark.llm.common import may_be_among, mix, word_hashes, written
from convspark.session import checkpointed

REPEATED_WORDS = 8  # the shortest run of words that counts as repeated
REPEATED_PAGES = 3  # by so many pages of the host
TEMPLATE_SHARE = 0.5  # and, inside articles, by this share of its distinct pages; less can be a quotation
PAGES_TOGETHER = 500  # pages of a host in one stream, about
BROADCAST_HOSTS = 200_000  # rows of a host name (253 bytes at most) and a number; a longer list is joined by shuffling

ARTICLE, MAIN, UNMARKED = 2, 1, 0
SHOWN, NAMED, DROPPED = 0, 1, 2  # an element's text is kept, dropped for a name around it, or dropped for what it is

# elements whose text is never shown or never part of the main text
_DROPPED = {
    "script", "style", "noscript", "template", "head", "title", "nav", "header", "footer", "aside", "form", "button",
    "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu",
}
_RAW = {"script", "style"}
_MAIN = {"article": ARTICLE, "main": MAIN}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# words in a class, id or role that mark such parts
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|nav\w*|menu|breadcrumbs?|"
    r"sidebar|footer|header|masthead|comments?|disqus|respond|repl(?:y|ies)|share|social|related|newsletter|subscribe|"
    r"pagination|pager|widget|toolbar|complementary|contentinfo|search)(?:$|[\s_-])",
    re.IGNORECASE,
)
_SPACE = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, zone) blocks in page order; elements may be unclosed or closed out of order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, int]] = []  # name, whether dropped and why, zone
        self.blocks: list[tuple[str, int]] = []
        self.text: list[str] = []

    def _break(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text:
            self.blocks.append((text, self.open[-1][2] if self.open else UNMARKED))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE:
            self._break()
        if tag in _VOID:
            return
        dropped, zone = self.open[-1][1:] if self.open else (SHOWN, UNMARKED)
        own = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        # an article has a header of its own, with its title
        if hidden or tag in _DROPPED and not (tag == "header" and zone):
            dropped = DROPPED
        elif tag in _MAIN:
            # names such as "no-sidebar" or "search-page" can be those of the whole page; an article in an article is a comment
            if dropped == NAMED and all(name != "article" for name, *_ in self.open):
                dropped = SHOWN
        elif tag not in ("html", "body") and _MARKED.search(own):
            dropped = max(dropped, NAMED)
        self.open.append((tag, dropped, max(zone, _MAIN.get(tag, UNMARKED))))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self._break()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in _MAIN and tag in ("p", "b", "i", "span", "a", "li"):
                return  # a stray end tag doesn't close the article around it

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.text.append(data)

    def finish(self) -> list[tuple[str, int]]:
        self.close()
        self._break()
        return self.blocks


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """The blocks of text that a page shows outside its menus, forms and adverts, and the zone of each."""
    parser = _Blocks()
    parser.feed(html or "")
    return parser.finish()


def choose_blocks(blocks: list[tuple[str, int]]) -> tuple[list[bool], bool]:
    """Which blocks can be main text by their markup, and whether that settles it.

    These are the article's if it holds most of the words, else those of the main element if that does, else all.
    """
    sizes = [text.count(" ") + 1 for text, _ in blocks]
    for least in (ARTICLE, MAIN):
        chosen = [zone >= least for _, zone in blocks]
        if 2 * sum(n for n, inside in zip(sizes, chosen) if inside) >= sum(sizes):
            return chosen, least == ARTICLE
    return [True] * len(blocks), False


def _within(starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run of ``REPEATED_WORDS`` from one of ``starts``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEATED_WORDS, -1)
    return np.cumsum(edges)[:n] > 0


def sorted_suffixes(words: np.ndarray, pages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in a stream from which a page goes on for ``REPEATED_WORDS`` words, in the order of these words, and their ranks.

    A suffix array by prefix doubling: ranks of runs make those of runs up to twice as long. Equal runs have
    equal ranks, and lie together by page.
    """
    if len(words) < REPEATED_WORDS:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    ranks, length = np.unique(words, return_inverse=True)[1], 1
    while length < REPEATED_WORDS:
        step = min(length, REPEATED_WORDS - length)
        ranks = np.unique(ranks[:-step] * len(words) + ranks[step:], return_inverse=True)[1]
        length += step
    starts = _starts(pages)
    suffixes = starts[np.argsort(ranks[starts], kind="stable")]
    return suffixes, ranks[suffixes]


def _starts(pages: np.ndarray) -> np.ndarray:
    """Where a run of ``REPEATED_WORDS`` words within one page starts."""
    last = pages[REPEATED_WORDS - 1 :]
    return np.flatnonzero(pages[: len(last)] == last)


def _names(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the run from each start, the same in all streams."""
    names = np.zeros(len(starts), dtype=np.uint64)
    for i in range(REPEATED_WORDS):
        names = mix(names * np.uint64(0x9E3779B97F4A7C15) + words[starts + i])
    return names


def _stream(blocks: list[list[str]]) -> tuple[list[list[np.ndarray]], np.ndarray, np.ndarray]:
    """The word hashes of each page's blocks, those of all pages in one stream, and the page of each word in it."""
    hashes = [[word_hashes(b.encode()) for b in page] for page in blocks]
    sizes = np.array([sum(map(len, page)) for page in hashes], dtype=np.int64)
    words = np.concatenate([np.empty(0, dtype=np.uint64), *(b for page in hashes for b in page)])
    return hashes, words, np.repeat(np.arange(len(sizes)), sizes)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pages of each stream in a batch as one compressed text, which shuffles in less room than single pages."""
    for batch in batches:
        streams: dict[tuple, list[str]] = {}
        for host, number, several, judged, blocks in zip(*(column.to_pylist() for column in batch.columns)):
            streams.setdefault((host, number, several, judged), []).append("\n".join(blocks))
        # the white space within blocks is single spaces
        packed = [zlib.compress("\f".join(pages).encode()) for pages in streams.values()]
        columns = list(zip(*streams)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip([*columns, packed], (pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
            names=["host", "number", "streams", "open", "pages"],
        )


def _count(table: pa.Table) -> pa.Table:
    """The runs of a stream and how many of its pages have each, without those that can't count as repeated.

    The only stream of a host tells this by itself. Of several, each has 250 pages or more, about, dealt by a hash. If only articles
    are to be judged, runs on less than half of the share are left out: chance doesn't bring one that has the share so low.
    """
    texts = [page.split("\n") for packed in table["pages"].to_pylist() for page in zlib.decompress(packed).decode().split("\f")]
    _, words, pages = _stream(texts)
    suffixes, ranks = sorted_suffixes(words, pages)
    of = pages[suffixes]
    new = np.ones(len(ranks), dtype=bool)
    new[1:] = (ranks[1:] != ranks[:-1]) | (of[1:] != of[:-1])
    _, first, counts = np.unique(ranks[new], return_index=True, return_counts=True)
    least = 1
    if table["streams"][0].as_py() == 1:
        least = REPEATED_PAGES
    elif not table["open"][0].as_py():
        least = TEMPLATE_SHARE / 2 * len(texts)
    first, counts = first[counts >= least], counts[counts >= least]
    found = _names(words, suffixes[new][first])
    return pa.table({
        **{name: table[name].take(pa.array(np.zeros(len(found), dtype=np.int64))) for name in ("host", "number")},
        "run": pa.array(found.view(np.int64)), "pages": pa.array(counts, pa.int64()),
    })


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for some in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            blocks = [page_blocks(h) for h in some["html"].to_pylist()]
            chosen = list(map(choose_blocks, blocks))
            yield pa.RecordBatch.from_arrays(
                [
                    some["page_id"], some["url"], pa.array([[t for t, _ in b] for b in blocks], pa.list_(pa.string())),
                    pa.array([c for c, _ in chosen], pa.list_(pa.bool_())), pa.array([s for _, s in chosen], pa.bool_()),
                ],
                names=["page_id", "url", "blocks", "chosen", "settled"],
            )


def _keep(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """Join the chosen blocks of each page without the runs that the host's pages repeat.

    Blocks made of repeated runs go, also if the runs pass from block to block, as in a menu. From
    other blocks only runs of their own are cut, so that a paragraph keeps a common beginning.
    In pages settled by markup, only runs of the host's template count.
    """
    if not table.num_rows:
        return pa.table({name: pa.array([], pa.string()) for name in ("host", "content", "text")})
    blocks = table["blocks"].to_pylist()
    streams, words, pages = _stream(blocks)
    lengths = np.array([len(b) for page in streams for b in page], dtype=np.int64)
    block = np.repeat(np.arange(len(lengths)), lengths)
    starts = _starts(pages)
    if repeated.num_rows:
        names = _names(words, starts)
        common = repeated["run"].to_numpy().view(np.uint64)
        template = common[repeated["template"].to_numpy(zero_copy_only=False)]
        settled = table["settled"].to_numpy(zero_copy_only=False)[pages[starts]]
        starts = starts[np.where(settled, np.isin(names, template), np.isin(names, common))]
    else:
        starts = starts[:0]
    covered = _within(starts, len(words))
    cut = _within(starts[block[starts] == block[starts + REPEATED_WORDS - 1]], len(words))
    at, texts = 0, []
    for page, stream, chosen in zip(blocks, streams, table["chosen"].to_pylist()):
        kept = []
        for text, own, inside in zip(page, stream, chosen):
            here = slice(at, at + len(own))
            if inside and not covered[here].all():
                kept.append(" ".join(w for w, gone in zip(text.split(" "), cut[here]) if not gone))
            at += len(own)
        texts.append("\n".join(kept))
    return pa.table({"host": table["host"], "content": table["content"], "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, url, text (blocks in page order, one per line, white space within them as one space) and n_chars.
    A null or empty page, and one with nothing but menus and the like, has an empty text. Pages of a host with equal
    blocks count as one page, so a page that was fetched several times isn't taken for a notice; each of them is
    returned. What most distinct pages of a host repeat is cut out of articles too, if three or more have it. Pages with a null url count as one host's. Repeated rows are separate pages; an empty table gives no rows.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = rows.mapInArrow(_parse, "page_id long, url string, blocks array<string>, chosen array<boolean>, settled boolean")
    # blocks have no line ends, so this tells any two pages apart
    content = F.md5(F.concat_ws("\n", "blocks", F.col("chosen").cast("array<string>"), F.col("settled").cast("string")))
    parsed = written(parsed.withColumn("host", host).withColumn("content", content), "blocks")
    # each host's distinct pages, at most one stream for each PAGES_TOGETHER of them, and whether some have no settled article
    copies = checkpointed(parsed.groupBy("host", "content").agg(F.count("*").alias("n"), F.bool_or(~F.col("settled")).alias("open")))
    hosts = checkpointed(copies.groupBy("host").agg(F.count("*").alias("size"), F.bool_or("open").alias("open")))
    hosts = hosts.withColumn("streams", F.ceil(F.col("size") / PAGES_TOGETHER))
    small = hosts.count() <= BROADCAST_HOSTS
    # only pages that have copies are shuffled to find one of each
    copied = may_be_among(copies.where("n > 1").select("content"))("content")
    marked = parsed.select("host", "content", "blocks", "chosen", "settled").withColumn("copied", copied)
    distinct = marked.where("not copied").union(marked.where("copied").dropDuplicates(["host", "content"])).drop("copied")
    # one key of both, so that the pages of a host aren't left in the task that its name hashes to
    number = F.pmod(F.xxhash64("content"), F.col("streams")).alias("number")
    dealt = distinct.join(F.broadcast(hosts) if small else hosts, "host").withColumn("stream", F.struct("host", number))
    packed = dealt.select("host", "stream.number", "streams", "open", "blocks").mapInArrow(
        _pack, "host string, number long, streams long, open boolean, pages binary"
    )
    counts = packed.groupBy("host", "number").applyInArrow(_count, "host string, number long, run long, pages long")
    common = counts.groupBy("host", "run").agg(F.sum("pages").alias("pages"), F.collect_set("number").alias("numbers"))
    common = common.where(F.col("pages") >= REPEATED_PAGES).join(hosts, "host")
    common = common.withColumn("template", F.col("pages") >= TEMPLATE_SHARE * F.col("size")).where("open or template")
    # where only articles are judged, a stream can have a few pages with a run that it left out
    numbers = F.when(F.col("open"), F.col("numbers")).otherwise(F.sequence(F.lit(0).cast("long"), F.col("streams") - 1))
    common = checkpointed(common.select("host", "run", "template", numbers.alias("numbers")))
    # pages of other hosts keep all blocks chosen by their markup
    judged_hosts = common.select("host").distinct()
    if small:
        judged_hosts = F.broadcast(judged_hosts)
    streams = dealt.join(judged_hosts, "host", "left_semi").select("stream", "host", "content", "blocks", "chosen", "settled")
    repeated = common.select("host", "run", "template", F.explode("numbers").alias("number")).select(
        F.struct("host", "number").alias("stream"), "run", "template"
    )
    texts = streams.groupBy("stream").cogroup(repeated.groupBy("stream")).applyInArrow(_keep, "host string, content string, text string")
    judged = parsed.join(judged_hosts, "host", "left_semi").select("page_id", "url", "host", "content").join(texts, ["host", "content"])
    chosen = F.filter(F.arrays_zip("blocks", "chosen"), lambda b: b["chosen"])
    text = F.array_join(F.transform(chosen, lambda b: b["blocks"]), "\n")
    others = parsed.join(judged_hosts, "host", "left_anti").select("page_id", "url", text.alias("text"))
    return others.union(judged.select("page_id", "url", "text")).withColumn("n_chars", F.length("text").cast("long"))
