"""Extract the main text of web pages by tag-path ratios.

A page's text nodes are grouped by their tag path, the tags from the root to the node. Article
paragraphs share one path and hold much punctuated text per node; menus, links and notices hold
little. The ratio of text to nodes, weighted by punctuation, is smoothed over neighbouring nodes and
fused with the path's own ratio. Paths above a threshold are content, and the innermost element that holds
most of their text is the article, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text is never article text.
DROPPED_TAGS = frozenset("head title script style noscript template nav aside footer form button select option textarea input label iframe object svg math canvas audio video dialog menu".split())
#: Elements that end the text block before them and start one of their own.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words of a class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|cookies?|consent|gdpr|notices?|popup|modal|overlay"
    r"|newsletter|subscribe|subscription|signup|login|search|share|sharing|social|related|recommended|recommendations|comments?|commentlist|disqus|respond|replies|widget|toolbar|pagination|pager|skip|complementary|contentinfo|alert)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Furniture that often holds more text than the article.
WORDY = re.compile(r"comment|repl|respond|disqus|cookie|consent|gdpr", re.IGNORECASE)
COMMENT = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies)(?:$|[\s_-])", re.IGNORECASE)
HEADER = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.IGNORECASE)
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")
#: Open elements that a start tag closes when they are the nearest of their kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that can hold an article, unlike single paragraphs.
HOLDERS = frozenset("html body div section article main center table td form".split())
#: A path is content when its fused ratio reaches this share of the page's largest.
THRESHOLD = 0.2
#: The article's element holds this share of the text on content paths; over a half, so that all such elements lie in each other.
HELD = 0.6


class _Blocks(HTMLParser):
    """Collects (path, element, inside an article element, text, region) for every block of text.

    Tag paths and elements are numbered, and each knows the one around it, so that deep pages stay cheap.
    A region is what elements with the same tag path and the same word of page furniture hold outside
    further furniture; region 0 is outside all furniture. Hidden text and that of ``DROPPED_TAGS`` is
    left out, except for forms, which may span the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, int, bool, str, int]] = []
        self.open: list[tuple[str, int, int, bool]] = []  # tag, number of the element, region (-1 if dropped), in article
        self.n_open: Counter[str] = Counter()
        self.paths: dict[tuple[int, str], int] = {}  # (path around it, tag): path; 0 is the page itself
        self.element_paths, self.parents, self.tags = [0], [0], [""]  # by element; 0 is the page itself
        self.text: list[tuple[int | None, str]] = []  # region (None: space for all), text
        self.regions: dict[tuple, int] = {(): 0}  # (outer region, path, word of furniture): region
        self.with_article: set[int] = set()

    def end_block(self) -> None:
        if self.text:
            for region in dict.fromkeys(x[0] for x in self.text if x[0] is not None):
                if text := " ".join("".join(x[1] for x in self.text if x[0] in (region, None)).split()):
                    element = self.open[-1][1] if self.open else 0
                    self.blocks.append((self.element_paths[element], element, bool(self.open) and self.open[-1][3], text, region))
            self.text = []

    def close(self) -> None:
        super().close()
        self.end_block()

    def pop_to(self, at: int) -> None:
        if any(x[0] in BLOCK_TAGS for x in self.open[at:]):
            self.end_block()
        self.drop_from(at)

    def drop_from(self, at: int) -> None:
        self.n_open.subtract(x[0] for x in self.open[at:])
        del self.open[at:]

    def parse_html_declaration(self, i: int) -> int:
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # not a declaration that the parser knows: browsers read it as a comment
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append((None, " "))
        if tag in VOID_TAGS:
            if tag == "hr":
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == "p":
                    self.drop_from(i)
                    break
                if self.open[i][0] in BLOCK_TAGS:
                    break
        if tag in CLOSES:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in CLOSES[tag]:
                    self.pop_to(i)
                    break
                if self.open[i][0] in ("ul", "ol", "dl", "table", "select", "menu"):
                    break
        if tag in ("td", "th"):
            self.text.append((None, " "))
        region, inside = (self.open[-1][2], self.open[-1][3]) if self.open else (0, False)
        around = self.open[-1][1] if self.open else 0
        if region >= 0:
            own = dict(attrs)
            if self.is_dropped(tag, own):
                region = -1
            elif word := self.furniture(tag, own, inside):
                region = self.regions.setdefault((region, self.element_paths[around], word), len(self.regions))
            elif tag in ("article", "main"):
                self.with_article.add(region)
        self.open.append((tag, len(self.parents), region, inside or tag in ("article", "main")))
        self.n_open[tag] += 1
        self.element_paths.append(self.paths.setdefault((self.element_paths[around], tag), len(self.paths) + 1))
        self.parents.append(around)
        self.tags.append(tag)

    def is_dropped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        return (tag in DROPPED_TAGS and tag != "form") or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in (attrs.get("style") or "").replace(" ", "")

    def furniture(self, tag: str, attrs: dict[str, str | None], inside: bool) -> str:
        """The word that marks an element as page furniture; empty if none does."""
        if tag == "form":
            return tag
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        if tag in ("html", "body"):
            return ""
        if tag in ("article", "main"):
            return "comment" if COMMENT.search(attrs.get("class") or "") else ""
        if not inside and (tag == "header" or HEADER.search(names)):
            return "header"
        found = FURNITURE.search(names) if names.strip() else None
        return found[0].strip(" \t\n_-").lower() if found else ""

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.text.append((None, " "))
        if tag in BLOCK_TAGS:
            self.end_block()
        if not self.n_open[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.pop_to(i)
                break

    def handle_data(self, data: str) -> None:
        region = self.open[-1][2] if self.open else 0
        if region >= 0:
            self.text.append((region, data))

    def content_regions(self) -> set[int]:
        """Region 0, and the furniture that turns out to wrap the page's article, with all around it.

        Such a wrapper has more text than region 0 or an article element of its own, and far more
        sentences; as the only one with an article element it needs just more sentences.
        """
        chars, sentences = np.zeros(len(self.regions)), np.zeros(len(self.regions))
        article = False
        for _, _, inside, text, region in self.blocks:
            chars[region] += len(text)
            if PUNCTUATION.search(text):
                sentences[region] += len(text)
                article |= inside and not region
        outer = {region: (key[0], key[-1]) for key, region in self.regions.items() if key}
        best, most = 0, 0.0
        for region, (_, word) in outer.items():
            own = region in self.with_article
            if own and article or not own and (WORDY.search(word) or chars[region] <= chars[0]):
                continue
            if sentences[region] > most and sentences[0] < sentences[region] * (1 if own else THRESHOLD):
                best, most = region, sentences[region]
        found = {0}
        while best:
            found.add(best)
            best = outer[best][0]
        return found


def path_scores(paths: list[int], texts: list[str]) -> np.ndarray:
    """The fused ratio of every block's tag path: its own ratio of text to nodes, and that smoothed over neighbouring blocks."""
    number = {p: i for i, p in enumerate(dict.fromkeys(paths))}
    path = np.array([number[p] for p in paths])
    chars = np.array([len(t) for t in texts], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for t in texts], float)
    nodes = np.bincount(path)
    ratio = (np.bincount(path, chars) / nodes * (1 + np.bincount(path, marks) / nodes))[path]
    kernel = np.array([1, 2, 4, 2, 1], float)
    weight = np.convolve(np.ones(len(ratio)), kernel)[2:-2]
    fused = np.sqrt(ratio * np.convolve(ratio, kernel)[2:-2] / weight)
    return (np.bincount(path, fused) / nodes)[path]


def article_element(elements: list[int], chars: np.ndarray, parents: list[int], tags: list[str]) -> int:
    """The innermost element that holds ``HELD`` of the content ``chars``, or the outermost article element around it; 0 is the whole page."""
    held = np.bincount(elements, chars, minlength=len(parents))
    least = HELD * held.sum()
    for element in range(len(parents) - 1, 0, -1):  # an element's number is above that of the one around it
        if held[element] >= least and tags[element] in HOLDERS:
            break
        held[parents[element]] += held[element]
    else:
        return 0
    found = outer = element
    while outer:
        if tags[outer] in ("article", "main"):
            found = outer
        outer = parents[outer]
    return found


def main_text(html: str | None) -> str:
    """The article of a page, one line for each text block; empty for null, empty and text-free pages.

    Blocks inside an ``article`` or ``main`` element outrank the rest of the page. The content paths
    choose the element that holds them; all of its blocks that are not page furniture are returned,
    so that headings and short lines of the article stay. An element named like furniture that wraps
    the article itself does not count as such.
    """
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    regions = parser.content_regions()
    blocks = [b for b in parser.blocks if b[4] in regions]
    blocks = [b for b in blocks if b[2]] or blocks
    if not blocks:
        return ""
    paths, elements, _, texts, _ = zip(*blocks, strict=True)
    score = path_scores(list(paths), list(texts))
    chars = np.where(score >= THRESHOLD * score.max(), [len(t) for t in texts], 0)
    article = article_element(list(elements), chars, parser.parents, parser.tags)
    inside = [not article]
    for element in range(1, len(parser.parents)):
        inside.append(element == article or inside[parser.parents[element]])
    return "\n".join(text for element, text in zip(elements, texts, strict=True) if inside[element])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column of ``pages`` by ``text`` and ``n_chars``, the article and its length in characters.

    Every row is kept, repeated rows too. Null, empty and text-free pages give an empty text. Columns
    named ``text`` or ``n_chars`` are replaced; other columns pass through.
    """
    others = [c for c in pages.columns if c not in (html, "text", "n_chars")]
    source = pages.select(*[pages[c] for c in others], pages[html].cast("string").alias("_html"))
    schema = source.drop("_html").withColumns({"text": F.lit("").cast("string"), "n_chars": F.lit(0).cast("long")}).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [main_text(x.as_py()) for x in part.column("_html")]
                columns = [part.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names=[*others, "text", "n_chars"])

    return source.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
