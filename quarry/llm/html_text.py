"""Main text of web pages, found by consensus among the pages of a host.

Pages of a host share a template.  Each page names the container of its article,
found around most of its running text, as a path of tags and classes without
numbers; the path with most votes on the host is taken for all its pages, which
are then read again.  A page without such a container falls back on its own choice.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quarry.sinks import Workspace
from quarry.sources import scan_table

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript iframe template svg annotation annotation-xml".split())
BLOCKS = set("address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("article body div main section td".split())
# Elements, roles and words in class or id that never hold article text.
FURNITURE = set("aside button datalist dialog footer form head label legend menu nav select".split()) | RAW
ROLES = set("alert banner complementary contentinfo dialog form navigation search".split())
NAMES = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies "
            "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup "
            "promo promoted promotion recommended related replies respond share sharing sidebar social sponsor sponsored subscribe "
            "toolbar widget".split())
# Words that may stand beside those ("site-footer"); any other one makes a name speak of a subject ("share-prices") or layout ("with-sidebar").
BESIDE = set("area bar block body bottom box button buttons center column container content fixed float form global group head header heading "
             "holder inner item items layout left link links list main mobile module outer page panel post posts primary region right row "
             "secondary section sign signup site slot sticky story stories text title top unit up wrap wrapper zone".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6 p".split())
NAMED_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)(?=[\s/>])")
# Elements that a form only holds if it is wrapped around the page.
PAGE_PARTS = set("article footer h1 header main nav".split())
# Start tags that end an open element of the second set, as authors may leave out its end tag.
IMPLIED_END = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
               "th": {"td", "th"}, "option": {"option"}}


class Block(NamedTuple):
    text: str
    link_chars: int
    container: int
    is_title: bool


class Container(NamedTuple):
    parent: int
    # the last step of its path: the tag and the classes
    step: str
    tag: str


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(text)} if text.strip() else {}


def _has_furniture_name(tag: str, attributes: dict[str, str]) -> bool:
    """Whether a class or the id as a whole names page furniture.

    Headings and paragraphs often have an id made of their own words, which says nothing.
    """
    own_id = "" if tag in HEADINGS else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {own_id}".split():
        words = {w.lower() for w in WORD.findall(name)}
        if NAMES & words and words <= NAMES | BESIDE:
            return True
    return False


class Outline:
    """Where a page's elements end and its articles lie, found in one pass once it is asked for."""

    def __init__(self, page: str):
        self.page = page

    @cached_property
    def ends(self) -> dict[int, int]:
        """By the place of its start tag, where an element's end tag begins; missing if it has none."""
        found: dict[int, int] = {}
        open_ = defaultdict(list)
        self.mains: list[int] = []
        self.articles: list[int] = []
        self.parts: list[int] = []
        for match in NAMED_TAG.finditer(self.page):
            tag, at = match[2].lower(), match.start()
            if match[1]:
                if open_[tag]:
                    found[open_[tag].pop()] = at
                continue
            open_[tag].append(at)
            if tag in PAGE_PARTS:
                self.parts.append(at)
                if tag == "main":
                    self.mains.append(at)
                elif tag == "article" and not _has_furniture_name(tag, _attributes(self.page[match.end():self.page.find(">", at)])):
                    self.articles.append(at)
        return found

    def holds(self, kind: str, start: int) -> bool:
        """Whether one of the ``mains``, ``articles`` or ``parts`` lies in the element that starts there."""
        end = self.ends.get(start, len(self.page))
        places = getattr(self, kind)
        after = bisect_right(places, start)
        return after < len(places) and places[after] < end

    def wraps_article(self, start: int, article_seen: bool) -> bool:
        """Whether the element holds the main element or the page's first article.

        Later articles inside an element named as furniture are comments or teasers.
        """
        return self.holds("mains", start) or not article_seen and self.holds("articles", start)

    def wraps_page(self, start: int) -> bool:
        """Whether a form is wrapped around the page's content."""
        return 2 * (self.ends.get(start, len(self.page)) - start) > len(self.page) or self.holds("parts", start)


def _is_furniture(tag: str, attributes: dict[str, str], in_article: bool, article_seen: bool, outline: Outline, start: int) -> bool:
    page_form = tag == "form" and outline.wraps_page(start)
    if tag in FURNITURE and not page_form or tag == "header" and not in_article:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    role = attributes.get("role")
    if role in ROLES and not (role == "form" and (page_form or outline.wraps_article(start, article_seen))):
        return True
    if tag in ("html", "body", "article", "main") or page_form or not _has_furniture_name(tag, attributes):
        return False
    return not outline.wraps_article(start, article_seen)


def page_blocks(page: str) -> tuple[list[Block], list[Container]]:
    """Blocks of text outside page furniture, and the containers they lie in."""
    blocks: list[Block] = []
    containers = [Container(-1, "", "")]
    # an open element: tag, container, whether it is furniture, whether it is a link
    stack = [("", 0, False, False)]
    parts: list[str] = []
    links = in_article = 0
    article_seen, outline = False, Outline(page)

    def end_block() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, links, stack[-1][1], stack[-1][0] == "h1"))
        parts.clear()
        links = 0

    def close(depth: int) -> None:
        nonlocal in_article
        for tag, *_ in reversed(stack[depth:]):
            if tag in BLOCKS:
                end_block()
            in_article -= tag in ("article", "main")
            stack.pop()

    at = 0
    while True:
        match = TAG.search(page, at)
        text = page[at:match.start() if match else len(page)]
        if text and not stack[-1][2]:
            parts.append(text)
            if stack[-1][3]:
                links += len(text)
        if match is None:
            close(1)
            end_block()
            return blocks, containers
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in BLOCKS:
            # a new block ends an open paragraph and, for items and cells, the one before
            ends = IMPLIED_END.get(tag, set()) | {"p"}
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    close(i)
                    break
                if stack[i][0] in CONTAINERS or stack[i][0] in ("ul", "ol", "dl", "table"):
                    break
            end_block()
        if tag == "br":
            parts.append(" ")
        if tag in VOID or match[3].endswith("/") and tag not in BLOCKS:
            continue
        _, container, furniture, link = stack[-1]
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        attributes = {} if furniture else _attributes(match[3])
        furniture = furniture or _is_furniture(tag, attributes, in_article > 0, article_seen, outline, match.start())
        if tag in CONTAINERS and not furniture:
            names = sorted({re.sub(r"\d+", "", c) for c in html.unescape(attributes.get("class", "")).split()} - {""})
            containers.append(Container(container, ".".join([tag, *names]), tag))
            container = len(containers) - 1
        if tag in ("article", "main"):
            in_article += 1
            article_seen = article_seen or not furniture
        stack.append((tag, container, furniture, link or tag == "a"))


def path_of(containers: list[Container], at: int) -> str:
    steps = []
    while at:
        steps.append(f"/{containers[at].step}")
        at = containers[at].parent
    return "".join(reversed(steps))


def path_numbers(containers: list[Container]) -> list[int]:
    """A number for each container, the same where the paths are.

    The paths themselves would take memory with the square of the depth.
    """
    numbers: dict[tuple[int, str], int] = {}
    found = [0]
    for parent, step, _ in containers[1:]:
        number = found[parent]
        # classes may hold slashes, too
        for part in step.split("/"):
            number = numbers.setdefault((number, part), len(numbers) + 1)
        found.append(number)
    return found


def best_path(blocks: list[Block], containers: list[Container]) -> str | None:
    """The path of the article around the text that is not a link; empty for the whole page.

    Text counts half for each container further out, but in full up to an
    enclosing article or main element.  The container with most text is the
    core, from which ``whole_article`` leads to the rest.
    """
    own = [0] * len(containers)
    titled = [False] * len(containers)
    for block in blocks:
        running = max(0, len(block.text) - 2 * block.link_chars)
        own[block.container] += running
        titled[block.container] |= block.is_title and running > 0
    score, total = [float(n) for n in own], own.copy()
    paths = path_numbers(containers)
    by_path: dict[int, float] = {}
    for i in range(len(containers) - 1, 0, -1):
        parent = containers[i].parent
        score[parent] += score[i] * (1.01 if containers[parent].tag in ("article", "main") else 0.5)
        total[parent] += total[i]
        titled[parent] |= titled[i]
        by_path[paths[i]] = by_path.get(paths[i], 0) + score[i]
    if not any(by_path.values()):
        return None
    most = max(by_path.values())
    tied = {paths[i]: i for i in range(1, len(containers)) if by_path[paths[i]] == most}
    best = max(tied, key=lambda p: path_of(containers, tied[p])) if len(tied) > 1 else next(iter(tied))
    core = max((i for i in range(1, len(containers)) if paths[i] == best), key=lambda i: score[i])
    return path_of(containers, whole_article(core, containers, own, total, titled))


def whole_article(core: int, containers: list[Container], own: list[int], total: list[int], titled: list[bool]) -> int:
    """The container that holds all of the article whose core is given.

    That is the outermost article element around the core, or else the main
    element.  From there, but never out of these elements, it goes outwards as
    long as the next container adds text of its own or the missing title; one
    that only adds other containers, such as lists of teasers, ends the search.
    """
    around = [core]
    while around[-1]:
        around.append(containers[around[-1]].parent)
    marked = {containers[c].tag: k for k, c in enumerate(around)}
    at = marked.get("article", marked.get("main", 0))
    last = max((marked[tag] for tag in ("article", "main") if tag in marked), default=len(around) - 1)
    whole = around[at]
    for inner, outer in zip(around[at:last], around[at + 1:last + 1], strict=True):
        if own[outer] or titled[outer] and not titled[inner]:
            whole = outer
        elif total[outer] > total[inner]:
            break
    return whole


def text_at(blocks: list[Block], containers: list[Container], path: str | None) -> str:
    """The blocks inside containers at ``path``, one per line; of the whole page if it is empty or null."""
    path = path or ""
    inside = [not path]
    # how much of the path a container's own one makes up; -1 if it leads elsewhere
    reached = [0]
    for parent, step, _ in containers[1:]:
        start = reached[parent]
        follows = start >= 0 and path.startswith(f"/{step}", start)
        reached.append(start + 1 + len(step) if follows else -1)
        inside.append(inside[parent] or reached[-1] == len(path))
    return "\n".join(b.text for b in blocks if inside[b.container])


@F.pandas_udf(StringType())
def vote(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: best_path(*page_blocks(page or "")))


@F.pandas_udf(StructType([StructField("text", StringType()), StructField("n_chars", LongType())]))
def extract(pages: pd.Series, paths: pd.Series) -> pd.DataFrame:
    texts = []
    for page, path in zip(pages, paths, strict=True):
        blocks, containers = page_blocks(page or "")
        texts.append(text_at(blocks, containers, path) if isinstance(path, str) else "")
        if not texts[-1]:
            texts[-1] = text_at(blocks, containers, best_path(blocks, containers))
    return pd.DataFrame({"text": texts, "n_chars": [len(t) for t in texts]})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``page_id``, ``url``, ``html``).

    Null or empty pages, and pages of nothing but furniture, have an empty text.
    Pages without a URL vote among themselves.  Repeated rows are kept.  Only the
    winning paths, one per host, meet the pages again.
    """
    ws = Workspace.fresh(pages.sparkSession, "host-paths")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    votes = pages.select(host.alias("host"), vote("html").alias("path")).where("path IS NOT NULL")
    winners = votes.groupBy("host", "path").count().groupBy("host").agg(F.max(F.struct("count", "path")).alias("best"))
    ws.overwrite(winners.select(F.col("host").alias("voting_host"), F.col("best.path").alias("path")), "paths")
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    # the stored table has a known size: Spark broadcasts it only while it is small
    joined = rows.join(ws.read("paths"), F.col("host") == F.col("voting_host"), "left")
    return joined.select("page_id", "url", extract("html", "path").alias("main")).select("page_id", "url", "main.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages of a folder."""
    return extract_main_text(scan_table(spark, folder, "pages"))
