"""Main text of web pages, by wrapper induction: what the pages of a host have in common is not content.

1. Each page becomes a tree of blocks. Menus, forms, adverts and the like, known by
   their elements and class names, are left out; if the page marks its article, only that stays.
2. The trees of a host's pages are aligned with those of a few of its pages (simple tree
   matching). Only hashes of blocks are sent for this, no html.
3. Blocks that stay the same at their place on most pages are template; the others,
   whose place is a slot with changing text, are content.

Copies of one article agree in most of their text. Such pairs say nothing about the
template and are not counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.llm.byte_columns import small_batches
from graphloom.session import materialize, ship_package

#: Elements that never hold main text.
LEFT_OUT = frozenset(
    "head title style script noscript template iframe object svg math canvas audio video "
    "nav aside footer form button select textarea dialog menu".split()
)
#: Words in a class name or id, and roles, of elements that hold none.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead toolbar pagination "
    "cookie cookies consent notice popup modal newsletter subscribe share sharing social related "
    "comment comments respond replies disqus complementary contentinfo search dialog alert".split()
)
#: Class names and ids of a site's header.
SITE_HEADERS = frozenset(["header", "site-header", "page-header"])
ARTICLE = frozenset(["article", "main"])
#: Any other element ends the head of a page.
IN_HEAD = frozenset("title meta link style script base noscript template".split())
#: Elements without an end tag, and those that stand within a block of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output progress q ruby rb rp rt "
    "rtc s samp small span strike strong sub sup time tt u var wbr br input".split()
)
#: A start tag ends an open element of the same set, up to the nearest list or table.
SIBLINGS = {tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
HOLDERS = frozenset("ul ol dl table".split())

#: Pages of each host that all others are aligned with.
REFERENCES = 3
#: A block is template if at least so many pages have it, and so large a share of those aligned.
LEAST_PAGES, LEAST_SHARE = 3, 0.7

TREE = "struct<parent: array<int>, label: array<bigint>, chars: array<int>>"


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the column ``main_text``: the text of the article in ``html``, one line for each block.

    Within a block all white space becomes one space, and character references are
    decoded. Null and empty pages, and those without an article, have an empty text. Pages
    without a host in ``url`` are taken by themselves. Repeated rows are pages like others:
    copies don't count as a template. A column ``main_text`` is replaced; all else stays.
    """
    ship_package(pages.sparkSession)
    pages = pages.drop("main_text").withColumn("html", F.col("html").cast("string"))
    # Written first, so that Spark knows its size and joins it without moving pages if it is small.
    templates = materialize(host_templates(pages), "templates")
    asked = pages.withColumn("main_text", page_host()).alias("page").join(
        templates.alias("known"), F.col("page.main_text") == F.col("known.host"), "left"
    ).select(*[F.col(f"page.`{name}`") for name in pages.columns], F.col("known.template").alias("main_text"))
    return asked.mapInArrow(_write_text, T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())]))


def page_host() -> Column:
    return F.lower(F.try_parse_url(F.col("url").cast("string"), F.lit("HOST")))


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template): hashes of the blocks that belong to a host's template, for hosts that have some."""
    trees = pages.select(page_host().alias("host"), F.xxhash64("url", "html").alias("draw"), "html")
    trees = materialize(trees.filter("host IS NOT NULL").mapInArrow(_read_trees, f"host string, draw long, tree {TREE}"), "trees")
    number = F.pmod("draw", F.lit(REFERENCES)).alias("reference")
    references = trees.groupBy("host", number).agg(F.min_by("tree", "draw").alias("model"))
    # The pages of a large host are dealt to several tasks; each gets the host's references.
    deal = 16
    references = references.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(deal - 1))))
    pairs = trees.withColumn("part", F.pmod(F.shiftright("draw", 8), F.lit(deal)).cast("int")).join(references, ["host", "part"])
    kept = pairs.select("host", "reference", "tree", "model").mapInArrow(_align, "host string, reference long, block long")
    counts = kept.groupBy("host", "reference", "block").agg(F.count(F.lit(1)).alias("n"))
    # Block 0 stands for the aligned pages themselves; the list is no longer than one page.
    per_reference = counts.groupBy("host", "reference").agg(
        F.max(F.when(F.col("block") == 0, F.col("n"))).alias("pages"), F.collect_list(F.struct("block", "n")).alias("blocks")
    )
    fixed = F.filter("blocks", lambda b: (b["block"] != 0) & (b["n"] >= LEAST_PAGES) & (b["n"] >= LEAST_SHARE * F.col("pages")))
    found = per_reference.select("host", F.transform(fixed, lambda b: b["block"]).alias("template")).filter(F.size("template") > 0)
    return found.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("template"))).alias("template"))


class Blocks(HTMLParser):
    """The blocks of one page: ``texts`` with, for each, the numbers of its open elements in ``tags``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether left out, number
        self.tags: list[str] = []
        self.parents: list[int] = []
        self.texts: list[tuple[int, str]] = []
        self.in_article: list[bool] = []
        self.words: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()
        if any(self.in_article):
            self.texts = [text for text, inside in zip(self.texts, self.in_article, strict=True) if inside]

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.texts.append((self.open[-1][2] if self.open else -1, text))
            self.in_article.append(any(tag in ARTICLE for tag, _, _ in self.open))

    def close_from(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _, _ in self.open[depth:]):
            self.end_block()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.close_from(len(self.open) - 1)
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
        else:
            self.end_block()
            self.close_implied(tag)
        if tag in VOID:
            return
        left_out = bool(self.open and self.open[-1][1]) or tag in LEFT_OUT or self.named_out(tag, attrs)
        self.parents.append(self.open[-1][2] if self.open else -1)
        self.open.append((tag, left_out, len(self.tags)))
        self.tags.append(tag)

    def named_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether its attributes, or its place, tell that an element holds no main text."""
        names = {name: (value or "").lower() for name, value in attrs}
        if "hidden" in names or names.get("aria-hidden") == "true":
            return True
        given = f"{names.get('class', '')} {names.get('id', '')} {names.get('role', '')}".split()
        # An article's own header holds its title; any other belongs to the site.
        if (tag == "header" or not SITE_HEADERS.isdisjoint(given)) and not any(above in ARTICLE for above, _, _ in self.open):
            return True
        if tag in ("html", "body", "main"):
            return False
        # Names like has-sidebar tell what stands beside an element.
        words = (w for name in given if not name.startswith(("has-", "no-", "with-")) for w in name.replace("_", "-").split("-"))
        return not LEFT_OUT_NAMES.isdisjoint(words)

    def close_implied(self, tag: str) -> None:
        """Ends the paragraph, list item or cell that cannot hold ``tag``."""
        ended = SIBLINGS.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, -1, -1):
            above = self.open[depth][0]
            if above in ended:
                self.close_from(depth)
            elif above in HOLDERS or (above not in INLINE and above not in ("td", "th", "tr")):
                break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash in a start tag has no meaning in html

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close_from(depth)
                return
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.words.append(data)


def block_hash(tag: str, text: str) -> int:
    """A block's hash; never 0."""
    return xxhash.xxh3_64_intdigest(f"{tag} {text}") >> 1 | 1


def block_tree(page: Blocks) -> dict[str, list[int]]:
    """The elements that lead to blocks, then the blocks, each after its parent; elements have no characters."""
    tree: dict[str, list[int]] = {"parent": [], "label": [], "chars": []}
    placed = {-1: -1}
    for element, text in page.texts:
        path = []
        above = element
        while above not in placed:
            path.append(above)
            above = page.parents[above]
        for step in reversed(path):
            tree["parent"].append(placed[above])
            tree["label"].append(block_hash(page.tags[step], ""))
            tree["chars"].append(0)
            placed[step] = len(tree["parent"]) - 1
            above = step
        tree["parent"].append(placed[element])
        tree["label"].append(block_hash(page.tags[element] if element >= 0 else "", text))
        tree["chars"].append(len(text))
    return tree


def _read_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("parent", pa.list_(pa.int32())), ("label", pa.list_(pa.int64())), ("chars", pa.list_(pa.int32()))])
    for batch in small_batches(batches, "html"):
        trees = [block_tree(Blocks(html.as_py() or "")) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(trees, kind)], ["host", "draw", "tree"])


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i, (tree, model) in enumerate(zip(batch.column("tree"), batch.column("model"), strict=True)):
            rows += [(i, block) for block in fixed_blocks(tree.as_py(), model.as_py())]
        at, blocks = zip(*rows, strict=True) if rows else ((), ())
        keys = [batch.column(name).take(pa.array(at, pa.int64())) for name in ("host", "reference")]
        yield pa.RecordBatch.from_arrays([*keys, pa.array(blocks, pa.int64())], ["host", "reference", "block"])


def fixed_blocks(tree: dict, model: dict) -> set[int]:
    """The blocks with equal text at matching places of two pages, and 0 for the pair; nothing for copies."""
    sizes = [{label: n for label, n in zip(t["label"], t["chars"], strict=True) if n} for t in (tree, model)]
    shared = sizes[0].keys() & sizes[1].keys()
    if 2 * sum(sizes[0][label] for label in shared) >= min(sum(s.values()) for s in sizes):
        return set()
    return {0, *matched_blocks(tree, model, shared)} if shared else {0}


def matched_blocks(tree: dict, model: dict, shared: set[int]) -> set[int]:
    """Simple tree matching: the most equal blocks that match in order, below matching elements.

    Elements that lead to no shared block can't add to a match and are left aside.
    """
    left, right = _pruned(tree, shared), _pruned(model, shared)
    known: dict[tuple[int, int], list[int]] = {}

    def match(a: int, b: int) -> list[int]:
        """The blocks that match below two elements."""
        if (a, b) not in known:
            rows, columns = left[a], right[b]
            # best[j]: blocks matched among the rows so far and the first j columns.
            best: list[tuple[int, tuple | None]] = [(0, None)] * (len(columns) + 1)
            for label, child in rows:
                row = [best[0]]
                for j, (other, its_child) in enumerate(columns):
                    top = max(best[j + 1], row[j], key=lambda found: found[0])
                    if label == other:
                        new = match(child, its_child) if child in left else [label]
                        if best[j][0] + len(new) > top[0]:
                            top = best[j][0] + len(new), (best[j][1], new)
                    row.append(top)
                best = row
            found, chain = [], best[-1][1]
            while chain:
                found += chain[1]
                chain = chain[0]
            known[a, b] = found
        return known[a, b]

    return set(match(-1, -1))


def _pruned(tree: dict, shared: set[int]) -> dict[int, list[tuple[int, int]]]:
    """For each element that leads to a shared block: label and number of its children that do, or are one."""
    children: dict[int, list[tuple[int, int]]] = {-1: []}
    for i in range(len(tree["label"]) - 1, -1, -1):
        if tree["label"][i] in shared if tree["chars"][i] else i in children:
            children.setdefault(tree["parent"][i], []).append((tree["label"][i], i))
    return {element: found[::-1] for element, found in children.items()}


def _write_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "html"):
        texts = []
        for html, template in zip(batch.column("html"), batch.column("main_text"), strict=True):
            page = Blocks(html.as_py() or "")
            fixed = set(template.as_py() or ())
            texts.append("\n".join(
                text for element, text in page.texts
                if not fixed or block_hash(page.tags[element] if element >= 0 else "", text) not in fixed
            ))
        yield batch.set_column(batch.schema.get_field_index("main_text"), "main_text", pa.array(texts, pa.string()))
