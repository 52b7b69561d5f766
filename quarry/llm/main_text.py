"""Main text of web pages, with a site style tree per host.

Each page is read as a tree of elements. Elements whose tag, role or class names a menu, header,
footer, side bar, notice, advert, form, script or reader comments are left out with all they hold;
if the page marks its article, only that is read. Names that only describe the layout (``no-sidebar``,
``ad-free``) say nothing, and a name never removes what holds the article or all text of the page. What remains can still hold furniture that no
name gives away, so the pages of one host are merged into a style tree: for every branch (the path
of tags and classes down to a container element) the entropy of its contents and of its inner
layout over the host's different pages is its importance. A branch that looks and reads nearly the
same on every page has an importance near 0 and is removed from each page. Pages with the same main
text count once, so a page served under many URLs does not look like furniture. Headings and
paragraphs are never judged this way, so passages that articles share stay, and nothing is removed
from inside an ``article`` element.

NULL and empty pages have an empty text. Pages without a host in their URL form one site.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import new_run_dir

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 5  # a branch on fewer pages of a host is not judged

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+>""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "svg", "menu", "object"}
FURNITURE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|"
    r"respond|search|share|sharing|sidebar|skip|social(?=$|[_-](?:bar|buttons?|icons?|links?|media|shar\w+))|"
    r"sponsor\w*|subscribe|toolbar|widget)(?=$|[_-])",
    re.I,
)
# Names that tell whether the page has furniture, and are no furniture themselves.
LAYOUT_NAMES = re.compile(r"^(?:no|not|has|have|with|without|is|hide|show)[_-]|[_-](?:free|off|hidden|enabled|disabled)$", re.I)
ARTICLE = 2
MAIN_TAGS = {"main": 1, "article": ARTICLE}
CONTAINERS = {"div", "section", "ul", "ol", "table", "dl", "figure", "center", "fieldset", "header", "details"}
# Opening one of these ends an open element of the same kind.
CLOSES_ITSELF = {"p", "li", "option", "tr", "td", "th", "dt", "dd"}
BRANCHES = "site string, page long, branch long, look long, words long"


def names_furniture(names: str) -> bool:
    """Whether one of the classes, ids and roles of an element names furniture."""
    return any(FURNITURE_NAMES.search(n) and not LAYOUT_NAMES.search(n) for n in names.split())


class Page:
    """Texts of one page by branch, in page order."""

    def __init__(self, source: str):
        self.parts: list[tuple[str, tuple[int, ...], int]] = []  # text, branches above it, main or article
        self.looks: dict[int, list[str]] = {}  # tags directly inside each container
        found = self._read(source)
        # Elements named as furniture go, but for those around the longest marked article.
        sizes: dict[int, int] = {}
        for text, _, _, _, article in found:
            sizes[article] = sizes.get(article, 0) + (len(text) if article >= 0 else 0)
        longest = max(sizes, key=sizes.__getitem__, default=-1)
        kept = set(self.around.get(longest, ()))
        if not any(kept.issuperset(named) and not text.isspace() for text, _, _, named, _ in found):
            kept = {name for _, _, _, named, _ in found for name in named}
        self.parts = [(text, above, main) for text, above, main, named, _ in found if kept.issuperset(named)]
        self.looks = {b: tags for b, tags in self.looks.items() if kept.issuperset(self.named[b])}

    def _read(self, source: str) -> list[tuple[str, tuple[int, ...], int, tuple[int, ...], int]]:
        """All texts outside furniture tags, with the elements named as furniture and the marked article above."""
        found = []
        self.named: dict[int, tuple[int, ...]] = {}  # furniture names above each container
        self.around: dict[int, tuple[int, ...]] = {}  # and above each marked article
        open_tags: list[tuple] = []
        branches, furniture, main, path, named, article = (), False, 0, 0, (), -1
        at = 0
        while True:
            tag = TAG.search(source, at)
            text = source[at : tag.start() if tag else len(source)]
            if text and not furniture:
                found.append((html.unescape(text), branches, main, named, article))
            if not tag:
                return found
            at, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if name not in INLINE and not furniture:
                found.append((" ", branches, main, named, article))
            if tag[1]:
                for depth in range(len(open_tags) - 1, -1, -1):
                    if open_tags[depth][0] == name:
                        _, branches, furniture, main, path, named, article = open_tags[depth]
                        del open_tags[depth:]
                        break
                continue
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
                at = end.end() if end else len(source)
                continue
            if name in VOID or tag[3].endswith("/"):
                continue
            if name in CLOSES_ITSELF and open_tags and open_tags[-1][0] == name:
                _, branches, furniture, main, path, named, article = open_tags.pop()
            if branches:
                self.looks[branches[-1]].append(name)
            open_tags.append((name, branches, furniture, main, path, named, article))
            names = " ".join(next(filter(None, m), "") for m in NAMES.findall(tag[3])) if tag[3] else ""
            is_main = MAIN_TAGS.get(name, int(names == "main"))
            page_header = name == "header" and not main
            furniture |= name in FURNITURE_TAGS or page_header
            if names and not is_main and names_furniture(names):
                named = (*named, at)
            if is_main and not main:
                article, self.around[at] = at, named
            main = max(main, is_main)
            path = xxhash.xxh64_intdigest(f"{path} {name} {names}") >> 1
            if name in CONTAINERS and not furniture:
                branches = (*branches, path)
                self.looks.setdefault(path, [])
                self.named.setdefault(path, named)

    def text(self, unimportant: frozenset[int] = frozenset()) -> str:
        """Main text without unimportant branches outside articles; white space is one space."""
        marked = any(main for text, _, main in self.parts if not text.isspace())
        kept = [t for t, above, main in self.parts if main or not marked if main == ARTICLE or unimportant.isdisjoint(above)]
        return " ".join("".join(kept).split())

    def branches(self) -> Iterator[tuple[int, int, int]]:
        """Branch, hash of its inner layout and hash of its words."""
        inside: dict[int, list[str]] = {b: [] for b in self.looks}
        for text, above, _ in self.parts:
            for branch in above:
                inside[branch].append(text)
        for branch, tags in self.looks.items():
            words = " ".join("".join(inside[branch]).split())
            yield branch, xxhash.xxh64_intdigest(" ".join(tags)) >> 1, xxhash.xxh64_intdigest(words) >> 1


def unimportant_branches(pages: DataFrame) -> DataFrame:
    """Branches of each ``site`` whose contents and layout hardly vary: ``site``, ``branch``.

    Importance is the entropy over the site's pages divided by its greatest possible value; of
    contents and layout the larger counts. Pages of one main text are one page.
    """

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["site", "page", "branch", "look", "words"]
        for batch in batches:
            rows = []
            for site, source in zip(batch["site"].to_pylist(), batch["html"].to_pylist()):
                page = Page(source or "")
                text = xxhash.xxh64_intdigest(page.text()) >> 1
                rows += [(site, text, *branch) for branch in page.branches()]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), *[pa.int64()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    found = pages.select("site", "html").mapInArrow(branches, BRANCHES)
    once = found.groupBy("site", "page", "branch").agg(F.min(F.struct("look", "words")).alias("first"))
    both = once.select("site", "branch", "first.*").unpivot(["site", "branch"], ["look", "words"], "kind", "value")
    counts = both.groupBy("site", "branch", "kind", "value").agg(F.count("*").alias("n"))
    pages_with = F.sum("n")
    entropy = F.log(pages_with) - F.sum(F.col("n") * F.log("n")) / pages_with
    importance = counts.groupBy("site", "branch", "kind").agg(pages_with.alias("pages"), (entropy / F.log(pages_with)).alias("importance"))
    judged = importance.where(F.col("pages") >= LEAST_PAGES).groupBy("site", "branch").agg(F.max("importance").alias("importance"))
    return judged.where(F.col("importance") < LEAST_IMPORTANCE).select("site", "branch")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the column ``text`` to pages with ``url`` and ``html``; other columns stay."""
    spark, folder = pages.sparkSession, new_run_dir(pages.sparkSession, "style-tree")
    site = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.withColumn("_site", site)
    unimportant = unimportant_branches(pages.select(F.col("_site").alias("site"), "html"))
    unimportant.groupBy(F.col("site").alias("_of")).agg(F.collect_set("branch").alias("_out")).write.parquet(folder)

    def main_text(sources: pa.Array, out: pa.Array) -> pa.Array:
        dropped = (frozenset(o or ()) for o in out.to_pylist())
        return pa.array([Page(s or "").text(o) for s, o in zip(sources.to_pylist(), dropped)], pa.string())

    joined = pages.join(spark.read.parquet(folder), F.col("_site") == F.col("_of"), "left")
    return joined.withColumn("text", F.arrow_udf(main_text, "string")("html", "_out")).drop("_site", "_of", "_out")
