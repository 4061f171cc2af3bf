"""Main text of web pages.

Markup that names its role is trusted: text inside menus, footers, adverts, forms and the like is left out, and
where a page marks its article, only that counts. What is left can still hold boilerplate in plain blocks. Suffix
arrays over the page texts of one host find the word runs that its pages share:

* on pages that mark no article, runs that several of them share go, and each page's own runs stay;
* articles may quote each other, so a block of a marked article goes only if nearly all articles of its host hold
  it, like a line that asks every reader to subscribe. Versions of one article stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.sinks import write_table
from .shingles import shingle_hashes, word_hashes
from .word_pieces import slices

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("aside button canvas dialog footer form head header iframe menu nav noscript object script "
                     "select style svg template textarea title".split())
#: Those of them that some sites wrap around the whole page. One that holds every article of the page is kept.
WRAPPERS = frozenset("aside footer form header".split())
#: Names in a class, id or role that mark such a part on any other element.
ROLE = (r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|"
        r"modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo\w*|related|share|sharing|sidebar|social|"
        r"sponsor\w*|subscribe|toolbar)")
#: A name says what it is in its last word ("site-header"), or in its first before a word for a container
#: ("comment-list"). So "share-price" is no share button, and "has-sidebar" tells of a part elsewhere.
ROLES = re.compile(rf"(?<!\S)(?!(?:has|is|no|with|without)[_-])(?:\S*[_-])?{ROLE}(?:[_-]+(?:area|bar|block|box|buttons?|container|content|"
                   rf"form|inner|items?|links?|list|panel|section|slot|thread|unit|widget|wrap|wrapper|\d+))*(?!\S)", re.I)
BLOCKS = frozenset("address article blockquote body caption dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
                   "h5 h6 hr html li main ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the start of another block ends, when their own end tag is missing.
OPEN_ENDED = frozenset("p li dt dd tr td th option".split())
MAIN_TAG = r"(?i)<(article|main)[\s>]"
RUN_WORDS = 8
#: One suffix array covers about so many pages, and about so many bytes of html.
PAGES_PER_GROUP = 2_000
GROUP_BYTES = 8 << 20
#: How many of a hundred articles of a host hold a run of its template, and the fewest articles that can show one.
TEMPLATE_PERCENT = 90
TEMPLATE_PAGES = 10


class _Page(HTMLParser):
    """Collects the text blocks of one page, each with whether it lies in an article and which boilerplate holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[bool, tuple[int, ...], str]] = []
        self.text: list[str] = []
        self.main = self.articles = 0
        #: Open boilerplate elements, outermost first: tag, how many of that tag are open inside, number.
        self.inside: list[list] = []
        #: For each boilerplate element, the articles that start in it; None where it can hold none.
        self.held: list[int | None] = []

    def end_block(self) -> None:
        if words := " ".join("".join(self.text).split()):
            self.blocks.append((self.main > 0, tuple(number for _, _, number in self.inside), words))
        self.text = []

    def handle_starttag(self, tag, attrs):
        if self.inside and self.inside[-1][0] in OPEN_ENDED and tag in BLOCKS:
            self.end_block()
            self.inside.pop()
        for part in self.inside:
            part[1] += tag == part[0]
        if tag in ("article", "main"):
            self.articles += 1
            for _, _, number in self.inside:
                if self.held[number] is not None:
                    self.held[number] += 1
        named = tag not in VOID and tag not in ("html", "body") and any(
            k in ("class", "id", "role") and v and ROLES.search(v) for k, v in attrs)
        if tag in BLOCKS or tag in LEFT_OUT or named:
            self.end_block()
            self.main += tag in ("article", "main")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in LEFT_OUT or named:
            self.inside.append([tag, 1, len(self.held)])
            self.held.append(0 if tag in WRAPPERS or tag not in LEFT_OUT else None)

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag not in LEFT_OUT:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        ended = None
        for i, part in enumerate(self.inside):
            part[1] -= tag == part[0]
            if not part[1] and ended is None:
                ended = i
        if tag in BLOCKS or ended is not None:
            self.end_block()
            if tag in ("article", "main"):
                self.main = max(0, self.main - 1)
        if ended is not None:
            del self.inside[ended:]

    def handle_data(self, data):
        self.text.append(data)

    def left(self) -> list[tuple[bool, str]]:
        """The blocks outside boilerplate, with whether each lies in an article."""
        wraps = [self.articles > 0 and n == self.articles for n in self.held]
        return [(main, text) for main, parts, text in self.blocks if all(wraps[number] for number in parts)]


def blocks_of(html: str | None) -> list[str]:
    """The text blocks of a page in order: those of its article, or all that are left where it marks none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    left = page.left()
    return [text for main, text in left if main] or [text for _, text in left]


def with_text(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The same rows with ``text``, the blocks of each page joined by line ends, in place of ``html``."""
    texts = pa.array(["\n".join(blocks_of(x.as_py())) for x in batch["html"]], pa.string())
    return batch.drop_columns(["html"]).append_column("text", texts)


def suffix_ranks(rank: np.ndarray, run: int) -> np.ndarray:
    """Ranks of all suffixes by their first ``run`` words, from the ranks of single words. Equal ranks are repeated runs.

    The order by one word gives that by two, then 4 and so on; ``run`` is a power of two.
    """
    length = 1
    while length < run:
        pairs = rank << 32
        pairs[:-length] |= rank[length:]
        order = np.argsort(pairs)
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(pairs[order], prepend=-1) != 0)
        length *= 2
    return rank


def shared_words(pages: list[list[str]], run: int = RUN_WORDS) -> list[np.ndarray]:
    """For each page's words, whether they lie in a run of ``run`` words that another page has too.

    Suffixes of the joined pages are ranked by their first ``run`` words. Longer repeats are chains of equal runs.
    """
    sizes = np.array([len(p) for p in pages])
    owner = np.repeat(np.arange(len(pages)), sizes + 1)  # one separator after each page, equal to nothing else
    ends = np.cumsum(sizes + 1) - 1
    joined = np.concatenate([np.array([*p, ""], dtype=object) for p in pages])
    _, rank = np.unique(joined.astype(str), return_inverse=True)
    rank = rank.astype(np.int64)
    rank[ends] = rank.max() + 1 + np.arange(len(pages))
    rank = suffix_ranks(rank, run)
    order = np.lexsort((owner, rank))
    first = np.flatnonzero(np.diff(rank[order], prepend=-1))
    last = np.append(first[1:], len(order)) - 1
    repeated = owner[order[first]] != owner[order[last]]
    starts = order[np.repeat(repeated, last - first + 1)]
    change = np.zeros(len(rank) + run + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + run, -1)
    covered = np.cumsum(change)[:len(rank)] > 0
    return [covered[e - n:e] for e, n in zip(ends, sizes)]


def run_hashes(texts: pa.Array, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per run of ``run`` words of each text, the text's number and the run's first word. Line ends are words."""
    marked = pa.array([t.replace("\n", " \x1f ") + " \x1f" for t in texts.to_pylist()], pa.large_string())
    words, offsets = word_hashes(marked)
    hashes, text = shingle_hashes(words, offsets, run)
    start = np.arange(len(text)) - np.searchsorted(text, text)
    whole = np.diff(offsets)[text] >= run
    return hashes[whole], text[whole], start[whole]


def common_runs(texts: pa.Array, run: int, percent: int) -> np.ndarray:
    """Hashes of the runs of ``run`` words, inside one line, that at least ``percent`` of a hundred texts hold."""
    marked = [t.replace("\n", " \x1f ") + " \x1f" for t in texts.to_pylist()]
    words, offsets = word_hashes(pa.array([*marked, "\x1f"], pa.large_string()))
    line_end, words, offsets = words[:-1] == words[-1], words[:-1], offsets[:-1]
    rank = np.unique(words, return_inverse=True)[1]
    rank[line_end] = len(words) + np.arange(line_end.sum())  # each line end is equal to nothing else
    rank = suffix_ranks(rank, run)
    times = np.bincount(rank)
    often = np.flatnonzero(100 * times[rank] >= percent * len(texts))
    owner = np.searchsorted(offsets, often, "right") - 1
    _, first = np.unique((rank[often] << 32) | owner, return_index=True)  # a text counts once for each run
    found, first_of_run, holders = np.unique(rank[often[first]], return_index=True, return_counts=True)
    start = often[first][first_of_run[100 * holders >= percent * len(texts)]]
    start = start[start + run <= len(words)]
    start = start[[not line_end[i:i + run].any() for i in start]] if len(start) else start
    return shingle_hashes(words[start[:, None] + np.arange(run)].ravel(), np.arange(0, len(start) * run + 1, run), run)[0].view(np.int64)


def without_template(text: str, runs: np.ndarray, run: int) -> str:
    """An article without the blocks made up of template runs. One that would lose over half its words stays whole."""
    hashes, _, start = run_hashes(pa.array([text]), run)
    start = start[np.isin(hashes.view(np.int64), runs)]
    if not len(start):
        return text
    blocks = text.split("\n")
    sizes = np.array([x.count(" ") + 1 for x in blocks])
    covered = np.zeros(sizes.sum() + len(blocks), bool)
    covered[(start[:, None] + np.arange(run)).ravel()] = True
    begin = np.cumsum(sizes + 1) - sizes - 1
    gone = np.array([covered[a:a + n].all() for a, n in zip(begin, sizes)])
    return text if 2 * sizes[gone].sum() > sizes.sum() else "\n".join(x for x, out in zip(blocks, gone) if not out)


def _template_runs(articles: DataFrame, hosts: DataFrame, run: int, folder: str) -> DataFrame:
    """``host`` and ``runs``: the hashes of the runs that nearly all articles of a host hold.

    A suffix array over each group of a host's articles finds the runs that are common there. A run of nearly all
    articles is so common in one group at least, so counting those runs over the whole host misses none.
    """
    def common(table: pa.Table) -> pa.Table:
        runs = common_runs(table["text"].combine_chunks(), run, TEMPLATE_PERCENT)
        return pa.table({"host": pa.array([table["host"][0].as_py()] * len(runs), pa.string()), "run": runs})

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(with_text, batches)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(with_text, batches):
            for host, runs, text in zip(batch["host"], batch["runs"], batch["text"]):
                hashes = np.intersect1d(run_hashes(pa.array([text.as_py()]), run)[0].view(np.int64), runs.values.to_numpy())
                yield pa.record_batch({"host": pa.array([host.as_py()] * len(hashes), pa.string()), "run": hashes})

    group = F.pmod(F.xxhash64("page_id"), "groups").alias("group")
    found = (articles.join(hosts.filter(F.col("articles") >= TEMPLATE_PAGES), "host").select("host", group, "html")
             .mapInArrow(parsed, "host string, group long, text string")
             .groupBy("host", "group").applyInArrow(common, "host string, run long"))
    found = write_table(found.groupBy("host").agg(F.collect_set("run").alias("runs")), f"{folder}/common")
    counts = articles.join(found, "host").select("host", "runs", "html").mapInArrow(held, "host string, run long").groupBy("host", "run").count()
    return write_table(counts.join(hosts, "host").filter(100 * F.col("count") >= TEMPLATE_PERCENT * F.col("articles"))
                       .groupBy("host").agg(F.collect_set("run").alias("runs")), f"{folder}/template")


def _runs_across_groups(texts: DataFrame, run: int) -> DataFrame:
    """``host``, ``text_id`` and ``runs``: the hashes of the runs that each text shares with another text of its host."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, text, _ = run_hashes(batch["text"], run)
            yield pa.record_batch({"host": batch["host"].take(pa.array(text)), "text_id": batch["text_id"].take(pa.array(text)),
                                   "run": hashes.view(np.int64)})

    runs = texts.select("host", "text_id", "text").distinct().mapInArrow(hashed, "host string, text_id long, run long")
    shared = runs.groupBy("host", "run").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).filter("low != high")
    return runs.join(shared, ["host", "run"]).groupBy("host", "text_id").agg(F.collect_set("run").alias("runs"))


def main_text(pages: DataFrame, run_words: int = RUN_WORDS, pages_per_group: int = PAGES_PER_GROUP) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row: blocks joined by line ends, empty where nothing is left.

    A null html counts as empty. Pages are compared with others of their host, articles once it has ``TEMPLATE_PAGES``
    of them. Those of a busy host are compared in groups of about ``pages_per_group``, picked by hash, so no task holds
    a whole host; runs that pages of different groups share are found by their hashes. Copies of one page without a
    marked article remove each other's text only from runs they share with a page of different text.
    """
    host = F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/?#]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    marked = F.col("html").rlike(MAIN_TAG)
    schema = "page_id long, url string, text string"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(with_text, batches)

    def own_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in map(with_text, batches):
            texts = [without_template(text.as_py(), runs.values.to_numpy(), run_words) if runs.is_valid else text.as_py()
                     for text, runs in zip(b["text"], b["runs"])]
            yield pa.record_batch({"page_id": b["page_id"], "url": b["url"], "text": pa.array(texts, pa.string())})

    def own_runs(table: pa.Table) -> pa.Table:
        texts = table["text"].to_pylist()
        different = sorted(set(texts))
        words = [[w for line in t.split("\n") for w in (*line.split(" "), "\n")] for t in different]
        elsewhere = dict(zip(texts, table["runs"].to_pylist()))
        kept = {}
        for text, page, shared in zip(different, words, shared_words(words, run_words)):
            if elsewhere[text]:
                hashes, _, start = run_hashes(pa.array([text]), run_words)
                start = start[np.isin(hashes.view(np.int64), elsewhere[text])]
                shared[(start[:, None] + np.arange(run_words)).ravel()] = True
            lines = " ".join(w for w, gone in zip(page, shared) if w == "\n" or not gone).split("\n")
            kept[text] = "\n".join(x.strip() for x in lines if x.strip())
        return table.select(["page_id", "url"]).append_column("text", pa.array([kept[t] for t in texts], pa.string()))

    folder = run_dir(pages.sparkSession, "main_text")
    # Written, so that Spark knows how small it is and does not shuffle the pages to join it.
    hosts = write_table(pages.groupBy("host").agg(
        F.count_if(marked).alias("articles"),
        F.ceil(F.greatest(F.count("*") / pages_per_group, F.sum(F.octet_length("html")) / GROUP_BYTES, F.lit(1))).alias("groups")),
        f"{folder}/hosts")
    articles = pages.filter(marked)  # parsed anew by each step, which takes less room than to store their texts
    template = _template_runs(articles, hosts, run_words, folder)
    plain = write_table(pages.filter(~marked).select("page_id", "url", "host", "html")
                        .mapInArrow(parsed, "page_id long, url string, host string, text string")
                        .withColumn("text_id", F.xxhash64("text")), f"{folder}/plain")
    grouped = plain.join(hosts, "host")
    runs = _runs_across_groups(grouped.filter("groups > 1"), run_words)
    compared = (grouped.join(runs, ["host", "text_id"], "left").groupBy("host", F.pmod(F.xxhash64("page_id"), "groups"))
                .applyInArrow(own_runs, schema))
    return articles.join(template, "host", "left").select("page_id", "url", "runs", "html").mapInArrow(own_blocks, schema).unionByName(compared)
