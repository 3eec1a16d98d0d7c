"""Main text of web pages by wrapper induction.

Pages of one host are mostly made from one template or a few. The document trees of a few pages of each host are
aligned by simple tree matching: nodes match if their labels and, in order, most of their children do. Where the
text of matched nodes varies is a slot. The host's wrapper is the path to the smallest part of the page that holds
all varying text, or to its articles, and the host's constant elements, which are counted over all of its pages,
whatever their layout. A page's main text is what stands at that path, without the constant elements and without
elements that say themselves that they are no article (menus, forms, adverts, comments and so on). A page that has
most of its own text elsewhere is of another make, and its path follows from its own text.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Pages of each host whose trees are aligned.
SAMPLE_PAGES = 4
#: An element is constant if so many different pages have it, and this share of all that have an element at its place.
CONSTANT_PAGES, CONSTANT_SHARE = 3, 0.8

#: Drawings and embedded pages are left out only up to their own end tag: without one, the page goes on after the tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(?P<embedded>iframe|svg|object)\b[^>]*(?<!/)>.*?</(?P=embedded)\s*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q ruby rb rp rt s samp small span "
              "strike strong sub sup time tt u var wbr br "
              "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
              "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements that end where one of these begins.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
             "option": {"option", "optgroup"}}
_SCOPES = {"ul", "ol", "dl", "table", "select", "html", "body", "article", "section", "div", "main"}
_NO_ARTICLE = set("nav aside footer form button select dialog menu head video audio canvas annotation annotation-xml".split())
_NO_ARTICLE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas-)(?<!\bwith-)(?<!\bno-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|masthead|toolbar|comments?|"
    r"disqus|repl(?:y|ies)|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|share|sharing|social|"
    r"related|recommended|pagination|pager|search|widget|complementary|contentinfo|navigation)(?:$|[\s_-])", re.I)
_HEADER_NAMES = re.compile(r"(?:^|[\s_-])header(?:$|[\s_-])", re.I)
#: The id of such an element is a place to link to and says nothing about what it is for.
_TEXTS = set("h1 h2 h3 h4 h5 h6 p pre blockquote li dt dd figure figcaption".split())
#: A form that holds one of these is wrapped around the whole page.
_PAGE_PARTS = set("article main header nav footer h1".split())
_CONTAINERS = set("html body div section article main table tbody tr td center".split())


class Node:
    __slots__ = ("label", "tag", "children", "skip")

    def __init__(self, label: str, tag: str, skip: bool):
        self.label, self.tag, self.skip = label, tag, skip
        self.children: list[Node | str] = []


def parse(page: str) -> Node:
    """The tree of a page. End tags without a start are ignored; elements left open end with their parent."""
    root = Node("", "", False)
    opened, at = [root], 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            opened[-1].children.append(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == tag:
                    del opened[i:]
                    break
                if opened[i].tag in _SCOPES and tag in _INLINE | {"p", "li"}:
                    break
            continue
        given = [(kind.lower(), x.strip("\"'")) for kind, x in _NAMES.findall(found["attributes"])] if found["attributes"] else []
        names = " ".join(x for _, x in given)
        if tag not in _INLINE:
            for i in range(len(opened) - 1, 0, -1):
                if opened[i].tag == "p" or tag in _ENDED_BY.get(opened[i].tag, ()):
                    del opened[i:]
                    break
                if opened[i].tag in _SCOPES:
                    break
        inside = any(n.tag in ("article", "main") for n in opened)
        named = names if tag not in ("html", "body", "article", "main") else ""
        if tag in _TEXTS:
            named = " ".join(x for kind, x in given if kind != "id")
        # An article's own header holds its title.
        header = not inside and (tag == "header" or _HEADER_NAMES.search(named))
        skip = bool(tag in _NO_ARTICLE or header or _NO_ARTICLE_NAMES.search(named))
        node = Node(f"{tag}.{re.sub(r'[0-9]+', '0', names)}" if names else tag, tag, skip)
        opened[-1].children.append(node)
        if tag in _PAGE_PARTS:
            for form in opened:
                if form.tag == "form":
                    form.skip = False
        if tag not in _VOID and not found["attributes"].endswith("/"):
            opened.append(node)
    if at < len(page):
        opened[-1].children.append(page[at:])
    return root


def blocks(node: Node) -> Iterator[str]:
    """The texts of a tree's blocks in page order, with references decoded and single spaces."""
    open_text: list[str] = []

    def walk(n: Node) -> Iterator[str]:
        todo: list = [iter([n])]
        ends: list[bool] = [False]
        while todo:
            child = next(todo[-1], None)
            if child is None:
                todo.pop()
                if ends.pop():
                    yield from close()
            elif isinstance(child, str):
                open_text.append(child)
            elif not child.skip:
                block = child.tag not in _INLINE
                if block:
                    yield from close()
                elif child.tag == "br":
                    open_text.append(" ")
                todo.append(iter(child.children))
                ends.append(block)

    def close() -> Iterator[str]:
        text = " ".join(html.unescape("".join(open_text)).split())
        open_text.clear()
        if text:
            yield text

    yield from walk(node)
    yield from close()


def skeleton(node: Node, depth: int = 0) -> list:
    """[label, children, hash of the text, its length] without skipped parts; like neighbours without children are one.

    What is nested deeper than 60 levels counts as its parent's text.
    """
    children, text = [], []
    for child in node.children:
        if isinstance(child, str):
            text.append(child)
        elif child.tag in _INLINE or depth == 60:
            text.append(" ".join(blocks(child)))
        elif not child.skip:
            found = skeleton(child, depth + 1)
            if children and not found[1] and not children[-1][1] and children[-1][0] == found[0]:
                children[-1][2] = zlib.crc32(b"%d" % found[2], children[-1][2])
                children[-1][3] += found[3]
            else:
                children.append(found)
    own = " ".join("".join(text).split())
    return [node.label, children, zlib.crc32(own.encode()), len(own)]


def matched(a: list, b: list) -> tuple[int, list]:
    """Simple tree matching: (matching nodes, pairs of matching children) of two nodes with the same label."""
    x, y = a[1], b[1]
    # Children of the same make at both beginnings or ends are best matched with each other, so long lists need no table.
    begin, most = 0, min(len(x), len(y))
    while begin < most and _same_make(x[begin], y[begin]):
        begin += 1
    end = 0
    while end < most - begin and _same_make(x[-1 - end], y[-1 - end]):
        end += 1
    ends = [*zip(x[:begin], y[:begin]), *zip(x[len(x) - end:], y[len(y) - end:])]
    alike = [(p, q, *matched(p, q)) for p, q in ends]
    x, y = x[begin:len(x) - end], y[begin:len(y) - end]
    table = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    inner = {}
    for i, p in enumerate(x):
        for j, q in enumerate(y):
            here = 0
            if p[0] == q[0]:
                inner[i, j] = matched(p, q)
                here = inner[i, j][0]
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + here)
    pairs, i, j = [], len(x), len(y)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((x[i], y[j], inner[i, j][1]))
    return table[-1][-1] + 1 + sum(n for _, _, n, _ in alike), pairs + [(p, q, inner) for p, q, _, inner in alike]


def _same_make(a: list, b: list) -> bool:
    return a[0] == b[0] and len(a[1]) == len(b[1]) and all(map(_same_make, a[1], b[1]))


def _total(node: list) -> int:
    return node[3] + sum(map(_total, node[1]))


def _varying(a: list, b: list, pairs: list, path: tuple, slots: dict, constant: Counter) -> int:
    """Add up the varying text below each path; count elements with constant text and nothing else."""
    found = 0
    if a[2] != b[2]:
        found = a[3] + b[3]
    elif a[3] and not a[1] and not b[1]:
        constant[place(path), a[2]] += 1
    in_pairs = {id(n) for p in pairs for n in p[:2]}
    found += sum(_total(n) for side in (a, b) for n in side[1] if id(n) not in in_pairs)
    for p, q, inner in pairs:
        found += _varying(p, q, inner, (*path, p[0]), slots, constant)
    slots[path] = slots.get(path, 0) + found
    return found


def _main_path(slots: dict, share: float) -> tuple:
    """Down to an article, or as far as one container holds at least this share of its parent's varying text."""
    path: tuple = ()
    while not (path and _is_article(path[-1])):
        below = {p: n for p, n in slots.items() if len(p) == len(path) + 1 and p[:-1] == path and p[-1].split(".")[0] in _CONTAINERS}
        best = max(below, key=lambda p: (below[p], p), default=None)
        if best is None or below[best] < share * slots[path]:
            break
        path = best
    return path


def place(path: tuple, frame: str = "") -> int:
    """A number for the labels down to an element, among all pages or those with one frame."""
    return zlib.crc32("\n".join((frame, *path)).encode())


def elements(tree: list) -> set[tuple[int, int]]:
    """(place, hash of the text) of a page's elements with nothing but text, and (place, -1) for each place.

    Every element has a place among all pages of its host and one among those with the same containers at the top, so
    that a layout of few pages is seen beside a common one. An ``article`` says itself what belongs to it, so nothing within one counts.
    """
    found: set[tuple[int, int]] = set()
    frame = _frame(tree)
    todo = [((), tree)]
    while todo:
        path, node = todo.pop()
        if node[3] and not node[1]:
            for at in (place(path), place(path, frame)):
                found |= {(at, node[2]), (at, -1)}
        todo += [((*path, child[0]), child) for child in node[1] if not _is_article(child[0])]
    return found


def _is_article(label: str) -> bool:
    return label.split(".")[0] == "article"


def _frame(tree: list) -> str:
    """The labels of the containers at the top of a page."""
    while len(tree[1]) == 1 and tree[1][0][0].split(".")[0] in ("html", "body"):
        tree = tree[1][0]
    return " ".join(sorted({child[0] for child in tree[1] if child[0].split(".")[0] in _CONTAINERS})) or "-"


def induce(pages: list[list], constant: list[list[int]] | None = None) -> dict:
    """The wrapper of a host: ``path`` to its main slot and its ``constant`` elements (place, hash of the text).

    Equal pages and single pages tell nothing apart, so all of their text counts as varying. Unless the constant elements
    are given, they are those that all pages have, if there are three different ones or more.
    """
    slots: dict[tuple, int] = {}
    same: Counter = Counter()
    pages = [page for i, page in enumerate(pages) if page not in pages[:i]]
    for i, a in enumerate(pages):
        for b in pages[i + 1:]:
            _varying(a, b, matched(a, b)[1], (), slots, same)
    if not slots:
        for a in pages:
            slots[()] = slots.get((), 0) + _total(a)
            _sizes(a, (), slots)
    path = _main_path(slots, 0.6)
    if not (path and _is_article(path[-1])):
        path = _main_path(slots, 1)
    if constant is None:
        pairs = len(pages) * (len(pages) - 1) // 2
        constant = sorted([*element] for element, n in same.items() if n == pairs and len(pages) >= CONSTANT_PAGES)
    return {"path": path, "constant": constant}


def _sizes(node: list, path: tuple, slots: dict) -> None:
    for child in node[1]:
        below = (*path, child[0])
        slots[below] = slots.get(below, 0) + _total(child)
        _sizes(child, below, slots)


def _skip_constant(tree: Node, constant: set[tuple[int, int]], frame: str) -> None:
    """Skip the elements of a page that belong to the template; like neighbours count as one, as in ``skeleton``."""
    todo: list[tuple[tuple, Node]] = [((), tree)]
    while todo:
        path, node = todo.pop()
        alike: list[list[Node]] = []
        for child in node.children:
            if isinstance(child, Node) and child.tag not in _INLINE and not child.skip:
                if any(isinstance(c, Node) and c.tag not in _INLINE and not c.skip for c in child.children):
                    if child.tag != "article":
                        todo.append(((*path, child.label), child))
                    alike.append([])
                elif alike and alike[-1] and alike[-1][0].label == child.label:
                    alike[-1].append(child)
                else:
                    alike.append([child])
        for group in filter(None, alike):
            if group[0].tag == "article":
                continue
            text = skeleton(group[0])[2]
            for child in group[1:]:
                text = zlib.crc32(b"%d" % skeleton(child)[2], text)
            below = (*path, group[0].label)
            if (place(below), text) in constant or (place(below, frame), text) in constant:
                for child in group:
                    child.skip = True


def _at(tree: Node, path: tuple) -> list[str]:
    """The blocks of the elements at a path."""
    found = [tree]
    for label in path:
        found = [c for n in found for c in n.children if isinstance(c, Node) and c.label == label and not c.skip]
    return [text for n in found for text in blocks(n)]


def extract(page: str, wrapper: dict) -> str:
    """The main text of a page under its host's wrapper."""
    tree, path = parse(page), wrapper["path"]
    if wrapper["constant"]:
        _skip_constant(tree, {(at, text) for at, text in wrapper["constant"]}, _frame(skeleton(tree)))
    texts = _at(tree, path)
    if not texts or wrapper["constant"] and not _is_article(path[-1] if path else "") and sum(map(len, texts)) < 0.6 * sum(map(len, blocks(tree))):
        texts = _at(tree, induce([skeleton(tree)])["path"])
    return "\n\n".join(texts)


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("place", pa.int64()), ("text", pa.int64())]))
    for batch in batches:
        trees = [skeleton(parse(page or "")) for page in batch.column("html").to_pylist()]
        found = [[{"place": at, "text": text} for at, text in elements(tree)] for tree in trees]
        yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("draw"), pa.array([json.dumps(t, separators=(",", ":")) for t in trees], pa.string()),
                                          pa.array(found, kind)], names=["host", "draw", "tree", "elements"])


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [json.dumps(induce([json.loads(tree) for tree in trees if tree], [[e["place"], e["text"]] for e in constant or []]))
                 for trees, constant in zip(batch.column("trees").to_pylist(), batch.column("constant").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], names=["of_host", "wrapper"])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 500):
            part = batch.slice(row, 500)
            texts = [extract(page or "", json.loads(wrapper)) for page, wrapper in zip(part.column("html").to_pylist(), part.column("wrapper").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("whole"), pa.array(texts, pa.string())], names=["whole", "text"])


def constant_elements(parsed: DataFrame) -> DataFrame:
    """(host, constant): each host's elements that most different pages with something at that place have.

    Copies of a page count once. Elements are counted by page and then by text, so a host of any size is spread over all tasks,
    and what is gathered for a host is no more than its layouts hold.
    """
    counted = (parsed.select("host", "draw", F.inline("elements")).distinct()
               .groupBy("host", "place", "text").agg(F.count(F.lit(1)).alias("pages")).filter(F.col("pages") >= CONSTANT_PAGES))
    places = counted.filter("text = -1").select("host", "place", F.col("pages").alias("all_pages"))
    return (counted.filter("text <> -1").join(places, ["host", "place"]).filter(F.col("pages") >= CONSTANT_SHARE * F.col("all_pages"))
            .groupBy("host").agg(F.collect_list(F.struct("place", "text")).alias("constant")))


def main_texts(pages: DataFrame) -> DataFrame:
    """(whole, text): every page as a struct of its columns other than ``html``, with its main text.

    Blocks are joined by an empty line; character references are decoded. A page without an article, a NULL or an
    empty one has an empty text. Pages without a host (NULL or odd addresses) count as one host. Constant elements are
    counted over all pages of a host; the path to the main text is learned from up to four of them, and a page that
    doesn't fit it is taken by itself.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1)), F.lit(""))
    whole = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "html"])
    keyed = pages.select(whole.alias("whole"), host.alias("host"), "html")
    # Trees hold no texts. They are read twice, so they are stored.
    folder = new_folder(pages.sparkSession, "work/page-trees")
    (keyed.select("host", F.xxhash64("html").alias("draw"), "html")
     .mapInArrow(_skeletons, "host string, draw long, tree string, elements array<struct<place: long, text: long>>").write.parquet(f"{folder}/trees"))
    trees = pages.sparkSession.read.parquet(f"{folder}/trees")
    # The page with the smallest hash of each of several parts: chosen within the tasks, whatever the host's size.
    part = F.pmod("draw", F.lit(SAMPLE_PAGES))
    chosen = trees.groupBy("host").agg(*[F.min(F.when(part == i, F.struct("draw", "tree"))).alias(f"page_{i}") for i in range(SAMPLE_PAGES)])
    (chosen.join(constant_elements(trees), "host", "left")
     .select("host", F.array(*[F.col(f"page_{i}.tree") for i in range(SAMPLE_PAGES)]).alias("trees"), "constant")
     .mapInArrow(_wrappers, "of_host string, wrapper string").write.parquet(f"{folder}/wrappers"))
    # Stored, the wrappers have a known size: few are sent to all tasks, and pages are only dealt by host where there are many.
    wrappers = pages.sparkSession.read.parquet(f"{folder}/wrappers")
    return (keyed.join(wrappers, F.col("host") == F.col("of_host")).select("whole", "html", "wrapper")
            .mapInArrow(_extracted, StructType([keyed.schema["whole"], StructField("text", StringType())])))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_texts(pages).select("whole.page_id", "whole.url", "text", F.char_length("text").cast("long").alias("n_chars"))
