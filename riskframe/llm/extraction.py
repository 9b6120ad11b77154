"""Main text of web pages by wrapper induction.

Pages of one host share a few layouts.  One page of each frequent layout is its
reference; the block trees of the layout's pages are aligned with it by simple
tree matching.  Aligned blocks whose text is the same on nearly all of them
belong to the template, the varying ones are content.  Elements whose purpose is marked in
the page (menus, footers, adverts, comments, ...) are no content either.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.url_rules import split_url
from riskframe.session import bounded_broadcast, checkpointed

# A text is part of the template if it stands at one place of the reference in
# this share of the layout's pages, and in at least so many.  Pages with the same
# content count once, however many URLs they have.
CONSTANT_SHARE = 0.8
CONSTANT_PAGES = 3

# A layout has a reference of its own if it has CONSTANT_PAGES pages and this share of
# the host's.  The pages of rarer layouts follow the reference most like them.
LAYOUT_SHARE = 0.05

# Stands for a node where the pages of a layout are counted.
PAGES = -1

# Below this depth only elements that decide what is content become blocks; the
# texts of the others hang below the nearest block.
MAX_DEPTH = 100
DECISIVE = frozenset(("article", "main", "header"))

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Element names with a meaning here.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
BLOCKS = frozenset(
    "html head body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul button select option".split())
ASIDE = frozenset("head nav footer aside form button select option menu dialog search".split())
# Of these, the ones that never hold an article.
NEVER = frozenset("head nav footer button select option menu dialog search".split())
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table article body".split())
FRAMES = frozenset("address article aside body center details div fieldset footer form header hgroup html main menu nav search section".split())

# Names of classes, ids and roles that mark elements beside the article.  Page builders put every
# text in a widget of theirs, and many names start with "share" that have nothing to do with sharing.
MARKED = re.compile(
    r"(?:^|\s)(?![\w-]*\b(?:has|no|with)[-_])(?:(?:[\w-]+[-_])?(?:ads?|advert|adverts|advertisement|advertising|banner|breadcrumbs?|"
    r"comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
    r"notices?|notification|pagination|popup|promo|promotion|related|search|sharing|sidebar|signup|social|sponsor|sponsored|"
    r"subscribe)|widget)\d*(?:[-_][\w-]*)?(?=\s|$)|(?:^|\s)(?:[\w-]+[-_])?share(?:[-_](?:bar|box|buttons?|icons?|links?|list|this|tools?))?(?=\s|$)", re.I)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?=[\s_-]|$)", re.I)


class Block:
    """A block element, or a run of text (label ``#``) between block boundaries.

    ``beside`` tells whether it stands beside the content: NO, PRESUMED from a
    name that content can bear too, or SURE.
    """

    __slots__ = ("label", "beside", "text", "children", "shape")

    def __init__(self, label: str, beside: int = 0, text: str = ""):
        self.label, self.beside, self.text, self.children, self.shape = label, beside, text, [], None


NO, PRESUMED, SURE = range(3)


def parse(page: str | None) -> Block:
    """The tree of a page's blocks; inline elements only add to the text."""
    page = page or ""
    root = Block("#root")
    # Every open element with the block that takes its texts.
    stack, run, at = [("#root", root)], [], 0
    opened: Counter = Counter()
    # Kinds of decisive elements open below MAX_DEPTH; a kind inside itself changes nothing.
    deep: list[tuple[int, str]] = []

    def flush() -> None:
        text = " ".join(html.unescape("".join(run)).split()) if run else ""
        if text:
            stack[-1][1].children.append(Block("#", text=text))
        run.clear()

    def leave(level: int) -> None:
        flush()
        while len(stack) > level:
            opened[stack.pop()[0]] -= 1
        while deep and deep[-1][0] >= level:
            deep.pop()

    def close(names: set[str]) -> None:
        if not any(opened[name] for name in names):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                leave(i)
                return
            if stack[i][0] in SCOPES:
                return

    while m := TAG.search(page, at):
        run.append(page[at:m.start()])
        at = m.end()
        end, name, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        if not name:
            continue
        name = name.lower()
        if name in RAW and not end:
            closing = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(page, at)
            at = closing.end() if closing else len(page)
        elif name == "br":
            run.append(" ")
        elif name not in BLOCKS:
            continue
        elif end:
            if opened[name]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
        else:
            close({"p"} if name not in CLOSES else CLOSES[name])
            flush()
            if name not in VOID:
                marks = " ".join(filter(None, (x for found in ATTRIBUTE.findall(attributes) for x in found))) if "=" in attributes else ""
                beside = SURE if name in NEVER else PRESUMED if name in ASIDE else NO
                if not beside and marks and name not in ("html", "body", "main", "article") and MARKED.search(marks):
                    beside = SURE if COMMENTS.search(marks) else PRESUMED
                block = stack[-1][1]
                kind = "beside" if beside else name
                if len(stack) < MAX_DEPTH or ((beside or name in DECISIVE) and all(kind != k for _, k in deep)):
                    block = Block(name, beside)
                    stack[-1][1].children.append(block)
                    if len(stack) >= MAX_DEPTH:
                        deep.append((len(stack), kind))
                stack.append((name, block))
                opened[name] += 1
    run.append(page[at:])
    flush()
    keep_most_of_the_text(root)
    return root


def keep_most_of_the_text(page: Block) -> None:
    """Take an element for content, whatever its name, if it holds most of the page's text.

    Whole pages can stand in a form or in a container named after the
    sidebar next to the text.  Lists count a quarter, as sidebars are full of
    them, and an ``article`` or ``main`` with text elsewhere is the better choice.
    """
    weights: dict[int, tuple[float, float]] = {}

    def weigh(block: Block) -> tuple[float, float]:
        """Text below a block, and how much of it stands in ``article`` or ``main``."""
        text = regions = 0.0
        if block.beside != SURE:
            text = float(len(block.text))
            for child in block.children:
                below, marked = weigh(child)
                text, regions = text + below, regions + marked
            if block.label == "li":
                text /= 4
            if block.label in ("article", "main"):
                regions = text
        weights[id(block)] = text, regions
        return text, regions

    def reconsider(block: Block) -> None:
        for child in block.children:
            text, regions = weights[id(child)]
            if 2 * text > whole:
                if child.beside == PRESUMED and regions >= marked:
                    child.beside = NO
                reconsider(child)

    whole, marked = weigh(page)
    reconsider(page)


def skeleton(block: Block) -> list:
    return [block.label, [skeleton(c) for c in block.children]]


def layout(block: Block | Node) -> frozenset[int]:
    """Paths of the elements that frame a page, whatever paragraphs and lists they hold."""
    paths = set()

    def visit(block: Block | Node, path: int) -> None:
        for child in block.children:
            if child.label in FRAMES:
                below = text_key(f"{path}/{child.label}")
                paths.add(below)
                visit(child, below)
            else:
                visit(child, path)

    visit(block, 0)
    return frozenset(paths)


def layout_key(paths: frozenset[int]) -> int:
    return text_key(",".join(map(str, sorted(paths))))


class Node:
    """A node of a reference tree, numbered in page order."""

    __slots__ = ("label", "number", "children", "shape")

    def __init__(self, tree: list, numbers: Iterator[int]):
        self.label, self.number, self.shape = tree[0], next(numbers), None
        self.children = [Node(c, numbers) for c in tree[1]]


@lru_cache(maxsize=64)
def reference(tree: str) -> Node:
    return Node(json.loads(tree), iter(range(1 << 60)))


@lru_cache(maxsize=1024)
def reference_layout(tree: str) -> frozenset[int]:
    return layout(reference(tree))


def nearest(page: Block, references: Iterable) -> tuple[int, str, bool]:
    """Layout and tree of the reference for a page, and whether the page has just that layout."""
    paths = layout(page)
    own = layout_key(paths)
    for r in references:
        if r["layout"] == own:
            return own, r["tree"], True

    def likeness(r) -> tuple[float, int]:
        theirs = reference_layout(r["tree"])
        return len(paths & theirs) / (len(paths | theirs) or 1), r["layout"]

    best = max(references, key=likeness)
    return best["layout"], best["tree"], False


def shape(tree: Block | Node) -> int:
    """Equal for subtrees with equal labels throughout."""
    if tree.shape is None:
        tree.shape = hash((tree.label, *map(shape, tree.children)))
    return tree.shape


def nodes(tree: Block | Node) -> int:
    return 1 + sum(map(nodes, tree.children))


class Matches:
    """Matches of children by the shapes of their parents, kept while pages of a few layouts follow each other."""

    MOST, LONGEST = 20_000, 200  # entries, and children in one

    def __init__(self) -> None:
        self.known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def of(self, ours: Block | Node, theirs: Node) -> tuple[int, list[tuple[int, int]]]:
        key = shape(ours), shape(theirs)
        found = self.known.get(key)
        if found is None:
            found = matching(ours.children, theirs.children, self)
            if len(found[1]) <= self.LONGEST:
                if len(self.known) >= self.MOST:
                    self.known.clear()
                self.known[key] = found
        return found


def matching(ours: list, theirs: list, known: Matches) -> tuple[int, list[tuple[int, int]]]:
    """The order-preserving match of two lists of subtrees with the most nodes: its size and the matched places.

    Equal subtrees at both ends are matched directly; the rest is dynamic
    programming over whole rows.  Scores depend on shapes only, of which a long
    list has few.  Only every so many rows are kept, and the rows between them
    are computed again on the way back, so memory grows far slower than the product of the lengths.
    """
    same = lambda i, j: shape(ours[i]) == shape(theirs[j])
    first, last = 0, min(len(ours), len(theirs))
    while first < last and same(first, first):
        first += 1
    end_a, end_b = len(ours), len(theirs)
    while end_a > first and end_b > first and same(end_a - 1, end_b - 1):
        end_a, end_b = end_a - 1, end_b - 1
    pairs = [(i, i) for i in range(first)] + [(end_a + i, end_b + i) for i in range(len(ours) - end_a)]
    size = sum(match_size(ours[i], theirs[j], known) for i, j in pairs)
    if first in (end_a, end_b):
        return size, pairs

    # Scores of every shape of ours with each of theirs, 0 where labels differ.
    rows, width = ours[first:end_a], end_b - first
    kinds, places = {}, np.empty(width, np.int64)
    for j, tree in enumerate(theirs[first:end_b]):
        places[j] = kinds.setdefault(shape(tree), (len(kinds), tree))[0]
    scores = {}
    for tree in rows:
        if shape(tree) not in scores:
            scores[shape(tree)] = np.array([match_size(tree, other, known) if tree.label == other.label else 0
                                            for _, other in kinds.values()])[places]

    def following(best: np.ndarray, tree: Block) -> np.ndarray:
        gain = scores[shape(tree)]
        best = np.maximum(best[1:], np.where(gain > 0, best[:-1] + gain, 0))
        return np.concatenate([[0], np.maximum.accumulate(best)])

    step = int(len(rows) ** 0.5) + 1
    best, kept = np.zeros(width + 1, np.int64), []
    for i, tree in enumerate(rows):
        if i % step == 0:
            kept.append(best)
        best = following(best, tree)
    size, j = size + int(best[-1]), width
    for start in range((len(kept) - 1) * step, -1, -step):
        table = [kept[start // step]]
        for tree in rows[start:start + step]:
            table.append(following(table[-1], tree))
        i = len(table) - 1
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((first + start + i, first + j))
    return size, pairs


def match_size(ours: Block | Node, theirs: Node, known: Matches) -> int:
    """Nodes in the largest match of two trees with equal labels at the top."""
    return nodes(ours) if shape(ours) == shape(theirs) else 1 + known.of(ours, theirs)[0]


def align(block: Block, node: Node, found: list[tuple[Block, int]], known: Matches | None = None) -> int:
    """Simple tree matching: the largest order-preserving match of equal labels.

    Adds the matched texts to ``found`` and returns the size of the match.
    """
    if block.label == "#":
        found.append((block, node.number))
        return 1
    known = known or Matches()
    size, pairs = known.of(block, node)
    for i, j in pairs:
        align(block.children[i], node.children[j], found, known)
    return size + 1


def text_key(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def _length(block: Block, template: set[int]) -> int:
    if block.beside or id(block) in template:
        return 0
    return len(block.text) + sum(_length(child, template) for child in block.children)


def _regions(block: Block, label: str) -> Iterator[Block]:
    """Outermost elements of this name that stand in no element beside the content."""
    for child in block.children:
        if not child.beside:
            if child.label == label:
                yield child
            else:
                yield from _regions(child, label)


def main_text(page: Block, template: set[int]) -> str:
    """Texts of the content blocks in page order, joined by line breaks.

    The content is what stands in ``article`` elements, else in ``main``, else on the page,
    without marked elements and without the blocks in ``template`` (by ``id``).
    Regions with less than a third of the text, such as teasers, are not
    taken for the whole content.
    """
    whole = _length(page, template)
    regions = next((found for label in ("article", "main") if (found := list(_regions(page, label)))
                    and 3 * sum(_length(region, template) for region in found) >= whole), [page])
    texts: list[str] = []

    def collect(block: Block) -> None:
        if block.beside or (block.label == "header" and regions[0] is page) or id(block) in template:
            return
        if block.text:
            texts.append(block.text)
        for child in block.children:
            collect(child)

    for region in regions:
        collect(region)
    return "\n".join(texts)


def content_key(page: Block) -> int:
    """The same for pages that differ only in markup or beside their content."""
    return text_key(main_text(page, set()))


def reference_pages(pages: DataFrame) -> DataFrame:
    """``host`` and ``references``, an array of (layout, tree) with one page's block tree for each frequent layout.

    Hosts with fewer than CONSTANT_PAGES different pages have no template to learn and are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least: dict[tuple[str, int], int] = {}
        for batch in batches:
            rows = {}
            for host, page in zip(batch["host"], batch["html"]):
                if page:
                    blocks = parse(page)
                    key, content = layout_key(layout(blocks)), content_key(blocks)
                    # Only the page with the smallest key can become the reference.
                    if content < least.get((host, key), 1 << 64):
                        least[host, key] = content
                        rows[host, key, content] = json.dumps(skeleton(blocks))
                    rows.setdefault((host, key, content), None)
            yield pd.DataFrame([(*key, tree) for key, tree in rows.items()], columns=["host", "layout", "content", "tree"])

    found = pages.select("host", "html").mapInPandas(run, "host string, layout bigint, content bigint, tree string")
    layouts = checkpointed(
        found.groupBy("host", "layout", "content").agg(F.max("tree").alias("tree"))
        .groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"), F.min_by("tree", "content").alias("tree")))
    hosts = layouts.groupBy("host").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "layout")).alias("top"))
    frequent = (F.col("n") >= CONSTANT_PAGES) & (F.col("n") >= LAYOUT_SHARE * F.col("pages"))
    return (layouts.join(hosts.filter(F.col("pages") >= CONSTANT_PAGES), "host")
            .filter(frequent | (F.col("layout") == F.col("top.layout")))
            .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("layout", "tree"))).alias("references")))


def template_texts(aligned: DataFrame) -> DataFrame:
    """``host`` and ``constants``, an array of (layout, node, key) of texts that belong to the template.

    ``aligned`` holds ``host``, ``html`` and ``references``.  The pages that have a
    layout and those that only follow it are judged apart, and what is constant
    in either is part of its template.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = Matches()
        for batch in batches:
            rows = set()
            for host, page, references in zip(batch["host"], batch["html"], batch["references"]):
                if page:
                    blocks, found = parse(page), []
                    key, tree, own = nearest(blocks, references)
                    align(blocks, reference(tree), found, matches)
                    content = content_key(blocks)
                    rows.add((host, key, own, PAGES, 0, content))
                    rows.update((host, key, own, number, text_key(block.text), content) for block, number in found)
            yield pd.DataFrame(list(rows), columns=["host", "layout", "own", "node", "key", "content"])

    group = ["host", "layout", "own"]
    counted = (aligned.mapInPandas(run, "host string, layout bigint, own boolean, node bigint, key bigint, content bigint").distinct()
               .groupBy(*group, "node", "key").agg(F.count(F.lit(1)).alias("n"))
               .filter(F.col("n") >= CONSTANT_PAGES))
    # Only the most frequent text of a node can reach CONSTANT_SHARE.
    nodes = counted.groupBy(*group, "node").agg(F.max(F.struct("n", "key")).alias("top"))
    pages = F.max(F.when(F.col("node") == PAGES, F.col("top.n")))
    texts = F.collect_list(F.when(F.col("node") != PAGES, F.struct("layout", "node", F.col("top.key").alias("key"), F.col("top.n").alias("n"))))
    return (nodes.groupBy(*group).agg(pages.alias("pages"), texts.alias("texts"))
            .select("host", F.filter("texts", lambda t: t["n"] >= CONSTANT_SHARE * F.col("pages")).alias("texts"))
            .groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("constants")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.  Character
    references are decoded, white space inside a block becomes one blank and
    blocks are joined by a line break.  NULL and empty pages give an empty text.
    Pages without a host are treated as one host's; repeated rows stay; an empty table
    gives no rows.
    """
    hosted = pages.select("page_id", "url", split_url(F.col("url"))[0].alias("host"), "html")
    references = checkpointed(reference_pages(hosted))
    # Both tables have one row per host.
    first = hosted.join(bounded_broadcast(references), "host").select("host", "html", "references")
    wrappers = checkpointed(references.join(template_texts(first).filter(F.size("constants") > 0), "host"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matches = Matches()
        for batch in batches:
            texts = []
            for page, references, constants in zip(batch["html"], batch["references"], batch["constants"]):
                blocks, found = parse(page), []
                if constants is not None:
                    key, tree, _ = nearest(blocks, references)
                    known = {(c["node"], c["key"]) for c in constants if c["layout"] == key}
                    align(blocks, reference(tree), found, matches)
                    found = [b for b, number in found if (number, text_key(b.text)) in known]
                texts.append(main_text(blocks, set(map(id, found))))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (hosted.join(bounded_broadcast(wrappers), "host", "left").select("page_id", "url", "html", "references", "constants")
            .mapInPandas(run, f"page_id {kind}, url string, text string"))
