"""Main text of web pages, with the help of the other pages of their site.

The pages of a host are laid over each other to a tree of styles: a node is a path
of tags and classes.  Parts of the page frame look and read the same on page after
page, which shows as low entropy, and such branches are removed.  Menus, adverts,
forms and the like that change with every page are told by their tags and class
names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from vigil.session import reliable_checkpoint

# Elements without text of their own, and those that start a new block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split())

# Elements and class names that are never part of an article.
FRAME_TAGS = frozenset(
    "script style noscript template head title nav aside footer form button select textarea iframe object svg canvas menu dialog".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
FRAME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar aside widget cookie cookies consent gdpr notice notification alert comment comments disqus "
    "footer share sharing social newsletter subscribe signup login search popup modal overlay related recommended pagination pager "
    "copyright masthead toolbar skip".split())

# Names such as has-sidebar describe a page that has one.
_DESCRIBING = frozenset(("has", "with", "no", "without"))
_WHOLE = frozenset(("html", "body", "main"))

# What an end or start tag closes if it was left open.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}
_SCOPES = frozenset("ul ol dl table tr article section div main body td th".split())

_LEAST_IMPORTANCE = 0.2
_PRESENTATION = 0.1

# Hosts and branches that may be sent to every task.
BROADCAST_ROWS = 100_000


def _is_frame(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    if tag in FRAME_TAGS or "hidden" in attributes or (attributes.get("role") or "").lower() in FRAME_ROLES:
        return True
    if tag == "header":
        return not in_article
    if tag in _WHOLE:
        return False
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split():
        words = re.split(r"[-_]+", name)
        if not _DESCRIBING.intersection(words) and FRAME_NAMES.intersection(words):
            return tag != "article" or bool({"comment", "comments"}.intersection(words))
    return False


class PageBlocks(HTMLParser):
    """Blocks of text of a page, as (node, region, text): region is main, article or
    empty.  Frame elements are left out.

    A node is a path of styles; ``nodes`` lists them as (node above, style), those
    above first.  Each tag costs the same however deep the page is."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple[int, str]] = [(-1, "")]
        self.numbers: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]
        # Where in ``open`` each tag stands, and tags that no end is looked for beyond.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.scopes = [0]
        self.blocks: list[tuple[int, str, str]] = []
        self.parts: list[str] = []
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            region = "main" if self.places["main"] else "article" if self.places["article"] else ""
            self.blocks.append((self.open[-1][1], region, text))

    def _close_to(self, position: int) -> None:
        if any(self.open[at][0] in BLOCKS for at in range(position, len(self.open))):
            self._end_block()
        while len(self.open) > position:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            if tag in _SCOPES:
                self.scopes.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closed = _CLOSED_BY.get(tag, frozenset())
        if tag in BLOCKS:
            self._end_block()
            closed = closed | {"p"}
        else:
            self.parts.append(" " if tag in ("br", "td", "th", "img") else "")
        last = max((self.places[other][-1] for other in closed if self.places[other]), default=0)
        if last and last >= self.scopes[-1]:
            self._close_to(last)
        if tag in VOID:
            return
        attributes = dict(attrs)
        _, node, frame = self.open[-1]
        frame = frame or _is_frame(tag, attributes, bool(self.places["article"]))
        if tag in BLOCKS:
            names = re.sub(r"\d+", "", ".".join(sorted((attributes.get("class") or "").split())))
            style = node, f"{tag}.{names}"
            node = self.numbers.setdefault(style, len(self.nodes))
            if node == len(self.nodes):
                self.nodes.append(style)
        self.places[tag].append(len(self.open))
        if tag in _SCOPES:
            self.scopes.append(len(self.open))
        self.open.append((tag, node, frame))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places[tag]:
            self._close_to(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.parts.append(data)


def _hash(*parts: object) -> int:
    return xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


@dataclass
class Branch:
    """A node of a page's tree: the hash of its path, the hash of the styles and
    numbers of what is right below, the hash of all its text, and its blocks."""

    above: int
    path: int
    look: int = 0
    content: int = 0
    blocks: int = 0


def article_tree(html: str | None) -> tuple[list[Branch], list[tuple[int, str]]]:
    """The branches of a page outside its frame, and its blocks as (branch, text).  If
    some blocks are in a main or else an article element, only those count."""
    if not html:
        return [], []
    page = PageBlocks(html)
    regions = {region for _, region, _ in page.blocks}
    wanted = "main" if "main" in regions else "article" if "article" in regions else ""
    blocks = [(node, text) for node, region, text in page.blocks if region == wanted]
    branches: list[Branch] = []
    for above, style in page.nodes:
        branches.append(Branch(above, _hash(branches[above].path if branches else "", style)))
    looks, contents = defaultdict(list), defaultdict(list)
    for node, text in blocks:
        looks[node].append("")
        contents[node].append(text)
        branches[node].blocks += 1
    for node in range(len(branches) - 1, -1, -1):
        branch = branches[node]
        if branch.blocks:
            branch.look, branch.content = _hash(*looks.pop(node)), _hash(*contents.pop(node))
            if node:
                branches[branch.above].blocks += branch.blocks
                looks[branch.above] += page.nodes[node][1], branch.blocks
                contents[branch.above].append(branch.content)
    return branches, blocks


def frame_branches(pages: DataFrame) -> DataFrame:
    """(host, node, content) of the branches that are the same on the pages of a
    host, with the hash of each text that is repeated there.

    The importance of a node is the entropy of its presentation and content over
    the pages that have it, and over one more page on which it is new: near 0 if all of
    many pages are equal, 1 if no two are.  So few pages are never enough to tell a
    frame.  Pages with the same article count once, whatever is around it.  Nodes that
    hold the whole article of a page are never judged."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, html in zip(batch["host"], batch["html"]):
                branches, blocks = article_tree(html)
                rows += [(host, branch.path, branches[0].content, branch.look, branch.content)
                         for branch in branches if 0 < branch.blocks < len(blocks)]
            yield pd.DataFrame(rows, columns=["host", "node", "page", "look", "content"])

    seen = reliable_checkpoint(
        pages.where("html is not null").mapInPandas(nodes, "host string, node long, page long, look long, content long")
        .groupBy("host", "node", "page").agg(F.min(F.struct("look", "content")).alias("first"))
        .select("host", "node", "first.*"))

    def entropy(kind: str) -> DataFrame:
        counts = seen.groupBy("host", "node", kind).agg(F.count("*").alias("n"))
        pages = F.sum("n") + 1
        return counts.groupBy("host", "node").agg(
            pages.alias("pages"), (F.log(pages) - F.sum(F.col("n") * F.log("n")) / pages).alias(kind))

    importance = (_PRESENTATION * F.col("look") + (1 - _PRESENTATION) * F.col("content")) / F.log("pages")
    same = (entropy("content").join(entropy("look").drop("pages"), ["host", "node"])
            .where(importance < _LEAST_IMPORTANCE).select("host", "node"))
    repeated = seen.groupBy("host", "node", "content").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return repeated.join(same, ["host", "node"])


def page_text(html: str | None, removed: Collection[tuple[int, int]] = ()) -> str:
    """The main text of a page, a line for each block, without the branches whose
    path and content are in ``removed``."""
    branches, blocks = article_tree(html)
    gone: list[bool] = []
    for branch in branches:
        gone.append((branch.path, branch.content) in removed or branch.above >= 0 and gone[branch.above])
    return "\n".join(text for node, text in blocks if not gone[node])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url,
    html): the article without the page frame.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by a newline.  Pages that are null, empty or nothing but
    frame have an empty text.  Pages without a url count as one site.  Repeated
    rows keep their rows; other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^:/?#]+:)?//([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    frames = reliable_checkpoint(frame_branches(hosted))
    kind = pages.schema["page_id"].dataType.simpleString()
    known = None
    if frames.count() <= BROADCAST_ROWS:
        known = defaultdict(set)
        for branch in frames.toLocalIterator():
            known[branch["host"]].add((branch["node"], branch["content"]))
        joined = hosted.withColumn("removed", F.lit(None).cast("array<struct<node: long, content: long>>"))
    else:
        joined = hosted.join(frames.groupBy("host").agg(F.collect_list(F.struct("node", "content")).alias("removed")), "host", "left")
    shared = pages.sparkSession.sparkContext.broadcast(known)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for host, html, removed in zip(batch["host"], batch["html"], batch["removed"]):
                if shared.value is not None:
                    branches = shared.value.get(host, ())
                else:
                    branches = {(branch["node"], branch["content"]) for branch in removed} if removed is not None else ()
                texts.append(page_text(html, branches))
            yield batch[["page_id", "url"]].assign(text=texts)

    return (joined.select("page_id", "url", "host", "html", "removed")
            .mapInPandas(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
