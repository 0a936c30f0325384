"""Main text of web pages, by wrappers learned from pages of the same host.

A few pages of each host are parsed into trees and aligned by simple tree matching: two nodes can
match if their tags and classes are equal, and the matching keeps the order of siblings. Text that
stays the same at matching places is template; where it varies there is content. The element that
holds most of the varying text is the host's main element. The wrapper, which names this element
and the template text inside it, is then applied to every page. A page without that element, and
thus of another make, is its own sample.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_folder

SAMPLES = 8  # pages of a host that are aligned, at most
SMALL = 20_000  # hosts whose wrappers may be sent to all executors; more are joined by a shuffle
SHARE = 0.6  # of a page's text that its main element holds at least
DEPTH = 400  # elements nested deeper become siblings, much as in browsers
COMPARISONS = 4_000_000  # of elements, that siblings may take; larger ones are first split at equal subtrees
COPIES = 0.8  # of the longer page's text that versions of one page share

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
           "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_CONTAINER = {"html", "body", "main", "article", "section", "div", "td", "center"}
_NEVER = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "object", "dialog"}
_ASIDE = re.compile(r"(^|[^a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)($|[^a-z])")
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("label", "tag", "skip", "children", "blocks", "asides", "plain", "texts", "size", "digest")

    def __init__(self, tag: str, marks: str, inside: bool, skip: bool, asides: tuple = (), depth: int = 0):
        self.tag, self.label = tag, f"{tag}.{marks}" if marks else tag
        self.skip = skip or tag in _NEVER or tag == "header" and not inside
        # depths of the elements around that are named like asides; the wrapper tells which of them hold the content
        named = tag not in ("html", "body", "article", "main") and bool(marks and _ASIDE.search(marks.lower()))
        if tag == "section" and inside:  # a part of an article may be about "social history"
            named = named and all(_ASIDE.search(word) for word in marks.lower().split())
        self.asides = (*asides, depth) if named else asides
        self.children: list[Node] = []
        self.blocks: list[list[str]] = []  # the pieces of each own block of text
        self.plain: Counter = Counter()  # open tags that only mark up its text


class _Builder(HTMLParser):
    """Builds the tree; text goes to the nearest element that isn't inline."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False, False)
        self.open, self.order, self.block = [self.root], [], None
        # a block broken off by an inline element that is named like an aside, and the number of blocks before that element
        self.broken: tuple[list[str], int] | None = None
        self.size = 1

    def _push(self, tag: str, marks: str) -> None:
        skip, asides = self.open[-1].skip, self.open[-1].asides
        if len(self.open) > DEPTH:
            self.open.pop()
        node = Node(tag, marks, any(x.tag in ("article", "main") for x in self.open), skip, asides, len(self.open))
        self.open[-1].children.append(node)
        self.size += 1
        self.open.append(node)
        self.broken = (self.block, len(self.order)) if tag in _INLINE and self.block else None
        self.block = None

    def handle_starttag(self, tag, attrs):
        values = dict(attrs)
        marks = " ".join(filter(None, (values.get("class"), values.get("id"), values.get("role"))))
        if tag == "br":
            self.handle_data(" ")
        elif tag in _VOID:
            self.block = None if tag == "hr" else self.block
        elif tag not in _INLINE or _ASIDE.search(marks.lower()):
            closes = _CLOSES.get(tag, set())
            while len(self.open) > 1 and tag not in _INLINE and (self.open[-1].tag == "p" or self.open[-1].tag in closes):
                self.open.pop()
            self._push(tag, marks)
        else:
            self.open[-1].plain[tag] += 1

    def handle_endtag(self, tag):
        if self.open[-1].plain[tag]:
            self.open[-1].plain[tag] -= 1
        elif any(x.tag == tag for x in self.open[1:]):
            while self.open.pop().tag != tag:
                pass
            self.block = None
            self.broken = self.broken if tag in _INLINE else None

    def handle_data(self, data):
        top = self.open[-1]
        if self.broken and self.broken[0] in top.blocks[-1:]:
            # the sentence goes on, so the element was part of it
            block, first = self.broken
            if not data.strip():
                block.append(data)
                return
            for _, _, inner in self.order[first:]:
                block += inner
                inner.clear()
            self.block, self.broken = block, None
        if self.block is None:
            if not data.strip():
                return
            self.block = []
            top.blocks.append(self.block)
            self.order.append((top, tuple(x.label for x in self.open[1:]), self.block))
        self.block.append(data)


def parse(html: str) -> tuple[Node, list[tuple[Node, tuple, str]], int]:
    """The tree of a page, its blocks of text in order (node, labels from the root on, text) and its number of elements."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    blocks = [(node, path, " ".join("".join(parts).split())) for node, path, parts in builder.order]
    return builder.root, [b for b in blocks if b[2]], builder.size


def _sum_up(node: Node) -> None:
    """Set the texts, size and digest of every subtree."""
    for child in node.children:
        _sum_up(child)
    node.texts = tuple(filter(None, (" ".join("".join(parts).split()) for parts in node.blocks)))
    node.size = 1 + sum(child.size for child in node.children)
    node.digest = hash((node.label, node.texts, tuple(child.digest for child in node.children)))


def _nodes(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _nodes(child)


def _in_order(a: list, b: list) -> list[tuple[int, int]]:
    """Places of equal keys, the first with the first and so on: as many as keep the order of both lists."""
    def numbered(keys):
        seen: Counter = Counter()
        for key in keys:
            seen[key] += 1
            yield key, seen[key]
    place = {key: j for j, key in enumerate(numbered(b))}
    ends, chains = [], []  # of the best chain of each length: its last place in b, and the chain
    for i, key in enumerate(numbered(a)):
        if key in place:
            j = place[key]
            n = bisect_left(ends, j)
            ends[n:n + 1], chains[n:n + 1] = [j], [(i, j, chains[n - 1] if n else None)]
    link, found = chains[-1] if chains else None, []
    while link:
        found.append(link[:2])
        link = link[2]
    return found[::-1]


def _runs(a: list[Node], b: list[Node], keys: tuple[str, ...] = ("digest", "label")) -> Iterator[tuple[list[Node], list[Node]]]:
    """Runs of siblings to be matched with each other: all at once, or between equal subtrees where they are many."""
    if len(a) == len(b) == 1 or sum(x.size for x in a) * sum(y.size for y in b) <= COMPARISONS:
        yield a, b
    elif keys:
        i = j = 0
        for k, l in _in_order([getattr(x, keys[0]) for x in a], [getattr(y, keys[0]) for y in b]):
            yield from _runs(a[i:k], b[j:l], keys[1:])
            yield [a[k]], [b[l]]
            i, j = k + 1, l + 1
        yield from _runs(a[i:], b[j:], keys[1:])


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most pairs of nodes with equal labels, parents and order.

    Equal subtrees match as a whole. Siblings with very many elements are first split at equal subtrees.
    """
    if a.label != b.label:
        return 0, []
    if a.digest == b.digest:
        return a.size, list(zip(_nodes(a), _nodes(b)))
    total, pairs = 1, [(a, b)]
    for xs, ys in _runs(a.children, b.children):
        n, more = _match_siblings(xs, ys)
        total += n
        pairs += more
    return total, pairs


def _match_siblings(a: list[Node], b: list[Node]) -> tuple[int, list[tuple[Node, Node]]]:
    first = 0
    while first < min(len(a), len(b)) and a[first].digest == b[first].digest:
        first += 1
    total, pairs = sum(x.size for x in a[:first]), [p for x, y in zip(a[:first], b[:first]) for p in zip(_nodes(x), _nodes(y))]
    a, b = a[first:], b[first:]
    best = [[(0, None)] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            n, inner = match_trees(x, y)
            options = [(best[i][j + 1][0], (best[i][j + 1], ())), (best[i + 1][j][0], (best[i + 1][j], ())), (best[i][j][0] + n, (best[i][j], inner))]
            best[i + 1][j + 1] = max(options, key=lambda o: o[0])
    n, link = best[-1][-1]
    while link:
        pairs += link[1]
        link = link[0][1]
    return total + n, pairs


def _layouts(trees: list[tuple]) -> list[list[tuple]]:
    """Pages grouped so that each shares at least half of its kinds of places for text with the first of its group."""
    groups: list[tuple[set, list]] = []
    for tree in trees:
        places = {tuple(re.sub(r"\d+", "0", label) for label in path) for path in {path for _, path, _ in tree[1]}}
        for first, group in groups:
            if 2 * len(places & first) >= len(places | first):
                group.append(tree)
                break
        else:
            groups.append((places, [tree]))
    return [group for _, group in groups]


def _template(group: list[tuple]) -> set[tuple]:
    """(path, text) of what most pages of a layout hold at matching places.

    Text in all of a few pages could be one article at several addresses. For the same reason, pages
    that are nearly equal say nothing about each other's text unless all pages share it.
    """
    if len(group) < 4:
        return set()
    same: list[Counter] = [Counter() for _ in group]
    apart: list[Counter] = [Counter() for _ in group]
    others = [0] * len(group)
    for root, _, _ in group:
        _sum_up(root)
    length = [sum(len(t) for _, _, t in blocks) for _, blocks, _ in group]
    for i, j in combinations(range(len(group)), 2):
        shared = [(x, y, t) for x, y in match_trees(group[i][0], group[j][0])[1] if x.texts and y.texts for t in set(x.texts) & set(y.texts)]
        differ = sum(len(t) for _, _, t in shared) <= COPIES * max(length[i], length[j])
        for k, side in ((i, 0), (j, 1)):
            keys = [(id(pair[side]), pair[2]) for pair in shared]
            same[k].update(keys)
            if differ:
                apart[k].update(keys)
                others[k] += 1
    return {(path, t) for k, (_, blocks, _) in enumerate(group) for node, path, t in blocks
            if same[k][id(node), t] == len(group) - 1 or apart[k][id(node), t] >= 3 and 2 * apart[k][id(node), t] > others[k]}


def _left_out(node: Node, path: tuple, content: set[tuple]) -> bool:
    return node.skip or any(path[:n] not in content for n in node.asides)


def _content_named_like_asides(blocks: list[tuple[Node, tuple, str]]) -> set[tuple]:
    """Paths of elements such as ``div.content has-sidebar``, which hold most text though their names tell of asides.

    Long comments beside a short article stay asides.
    """
    total, free = 0, 0
    held, in_article, beside = Counter(), Counter(), set()
    for node, path, text in blocks:
        if node.skip:
            continue
        total += len(text)
        articles = [n for n, label in enumerate(path, 1) if label.split(".")[0] in ("article", "main") and not _ASIDE.search(label.lower())]
        if not node.asides:
            free += len(text)
            beside.update(path[:n] for n in articles[-1:])
        for n in node.asides:
            held[path[:n]] += len(text)
            in_article[path[:n]] += len(text) * any(a > n for a in articles)
    return {p for p, n in held.items() if n >= SHARE * total and all(p[: len(q)] == q for q in beside)
            and (2 * in_article[p] > n or free < 0.1 * total)}


def learn_wrapper(pages: list[str]) -> dict:
    """``main``, the labels down to the main element, ``fixed``, the template text in it, and ``content``, elements that are no asides."""
    trees = [parse(html) for html in pages]
    fixed_text = set().union(*map(_template, _layouts(trees)))
    varying = [b for _, found, _ in trees for b in found if b[1:] not in fixed_text]
    content = _content_named_like_asides(varying)
    held: Counter = Counter()
    for node, path, text in varying:
        if not _left_out(node, path, content):
            for n in range(len(path) + 1):
                if not n or path[n - 1].split(".")[0] in _CONTAINER:
                    held[path[:n]] += len(text)
    main = max((p for p, n in held.items() if n >= SHARE * held[()]), key=len, default=())
    return {"main": list(main), "fixed": sorted([list(p), t] for p, t in fixed_text if p[: len(main)] == main), "content": sorted(map(list, content))}


def extract(html: str, wrapper: dict | None) -> str:
    """Main text of a page: one line for each block."""
    _, blocks, _ = parse(html)
    main = tuple(wrapper["main"]) if wrapper else None
    content = set(map(tuple, wrapper["content"])) if wrapper else set()
    if main is None or not any(path[: len(main)] == main for node, path, _ in blocks if not _left_out(node, path, content)):
        wrapper = learn_wrapper([html])
        main, content = tuple(wrapper["main"]), set(map(tuple, wrapper["content"]))
    fixed = {(tuple(p), t) for p, t in wrapper["fixed"]}
    held = [(path, t) for node, path, t in blocks if not _left_out(node, path, content) and path[: len(main)] == main]
    own = [i for i, block in enumerate(held) if block not in fixed]
    # text that all pages hold amid an article, such as the heading "Method", belongs to it
    amid = range(own[0], own[-1]) if own else range(0)
    return "\n".join(t for i, (path, t) in enumerate(held) if (path, t) not in fixed or i in amid and _article(path) and _article(path) == _article(held[own[0]][0]))


def _article(path: tuple) -> tuple:
    """The labels down to the innermost article or main element; empty without one."""
    return path[: max((n for n, label in enumerate(path, 1) if label.split(".")[0] in ("article", "main")), default=0)]


def _learn(table: pa.Table) -> pa.Table:
    pages = sorted(set(table.column("html").to_pylist()))
    return pa.table({"host": table.column("host")[:1], "wrapper": pa.array([json.dumps(learn_wrapper(pages))], pa.string())})


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, dict] = {}
    for batch in batches:
        html, wrappers = batch.column(1), batch.column(2).to_pylist()
        for first in range(0, len(wrappers), 200):  # a few pages at a time
            found = []
            for page, wrapper in zip(html.slice(first, 200).to_pylist(), wrappers[first : first + 200]):
                if wrapper and wrapper not in known:
                    known = {} if len(known) > 1000 else known
                    known[wrapper] = json.loads(wrapper)
                found.append(extract(page or "", known.get(wrapper)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, 200), pa.array(found, pa.string())], ["row", "text"])


def extract_pages(pages: DataFrame, columns: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """``row`` (the given columns) and ``text`` of every page; null and empty pages give an empty text.

    Pages without a host in their address form a group of their own. The sample of a host is picked by
    hashes of the addresses, so repeated rows are one page of it.
    """
    shared_folder(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^/?#]*//([^/?#]+)", 1))
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(html).alias("html"), host.alias("host"), F.xxhash64(url).alias("page"))
    picked = rows.where("html IS NOT NULL").groupBy("host", F.pmod("page", F.lit(SAMPLES))).agg(F.min("page").alias("page")).select("host", "page").checkpoint()
    few = picked.count() <= SMALL * SAMPLES
    small = F.broadcast if few else (lambda df: df)
    # pages of one address are copies or versions: the largest text stands for them
    sample = rows.join(small(picked), ["host", "page"], "left_semi").groupBy("host", "page").agg(F.max("html").alias("html"))
    wrappers = sample.groupBy("host").applyInArrow(_learn, "host string, wrapper string").checkpoint()
    found = rows.join(small(wrappers), "host", "left").select("row", "html", "wrapper")
    return found.mapInArrow(_extract, f"row {found.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_pages(pages, ["page_id", "url"]).select("row.*", "text", F.length("text").cast("long").alias("n_chars"))
