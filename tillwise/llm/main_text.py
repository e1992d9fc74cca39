"""Main text of web pages by a style tree for each site.

The pages of a host are laid over one another: a node of the site's tree stands
for all containers with the same path of tags and classes. A node whose text
differs from page to page has high entropy and carries content; one that
repeats the same few texts is decoration. Branches of low importance go. A
heading or paragraph belongs to the container it stands in, so one that repeats
between changing ones stays.

Tags and class names that say what they are, such as ``nav`` or ``article``,
narrow a page down without counting, so a site with a single page works too.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tillwise.config import materialize

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Never part of a page's text.
HIDDEN = frozenset("head script style noscript template svg iframe object canvas select textarea button".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var br wbr img".split())
#: Blocks of text that are judged with the container around them.
TEXT_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th tr pre blockquote figcaption caption hr".split())
#: An opening tag ends these open elements, as browsers do.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = frozenset("nav header footer aside menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs header footer sidebar widget cookie cookies consent notice popup modal newsletter subscribe share social "
    "related comment comments reply replies pagination".split())
COMMENT_WORDS = frozenset("comment comments reply replies".split())
MAIN_TAGS = frozenset({"article", "main"})


class _Element(NamedTuple):
    tag: str
    #: Digest of the path of containers down to here.
    branch: str
    #: What the element and those around it say of themselves.
    says: list[list[str]]
    hidden: bool


class _Blocks(HTMLParser):
    """Collects a page's blocks of text, each with its branch.

    What an element says of itself is a list of one word, shared with its blocks,
    as a main element further on can still take back an aside by class words.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = [_Element("", "", [], False)]
        self.n_open = Counter()
        self.text: list[str] = []
        self.found: list[tuple[str, list[list[str]], str]] = []
        self.had_article = False

    def _flush(self):
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.found.append((self.open[-1].branch, self.open[-1].says, text))

    def _close(self, k: int):
        self.n_open.subtract(x.tag for x in self.open[k:])
        del self.open[k:]

    def _says(self, tag: str, words: set[str], hidden: bool) -> str:
        if hidden or tag in HIDDEN:
            return "hidden"
        if tag in ASIDE_TAGS:
            return "aside"
        by_words = "comments" if words & COMMENT_WORDS else "aside by words" if words & ASIDE_WORDS or tag == "form" else ""
        if tag not in MAIN_TAGS:
            return "" if tag in ("html", "body") else by_words
        # After the first article, those marked as comments or inside such an element are comments.
        comments = tag == "article" and self.had_article
        if comments and by_words == "comments":
            return by_words
        for says in self.open[-1].says:
            if says[0] == "aside by words" or says[0] == "comments" and not comments:
                says[0] = ""
        self.had_article |= tag == "article"
        return "main"

    def blocks(self) -> list[tuple[str, str, str]]:
        def role(says: list[list[str]]) -> str:
            words = {x[0] for x in says}
            return "aside" if words & {"aside", "aside by words", "comments"} else "main" if "main" in words else ""

        return [(branch, role(says), text) for branch, says, text in self.found]

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._flush()
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag in ENDS.get(tag, ()):
                    self._close(k)
                    break
                if self.open[k].tag not in INLINE and self.open[k].tag not in ("p", "td", "th", "li", "dd", "dt"):
                    break
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        words = set(re.split(r"[^a-z0-9]+", names.lower()))
        says = self._says(tag, words, any(k == "hidden" for k, _ in attrs))
        outer = self.open[-1]
        branch = outer.branch
        if tag not in INLINE and tag not in TEXT_LEVEL:
            label = f"{branch} {tag}.{names.split()[0]}" if names.strip() else f"{branch} {tag}"
            branch = blake2b(label.encode("utf-8", "replace"), digest_size=8).hexdigest()
        self.open.append(_Element(tag, branch, [*outer.says, [says]] if says else outer.says, outer.hidden or says == "hidden"))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.n_open[tag]:
            return
        if tag not in INLINE:
            self._flush()
        self._close(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag))

    def handle_data(self, data):
        if not self.open[-1].hidden:
            self.text.append(data)


def page_blocks(html: str) -> list[tuple[str, str, str]]:
    """(branch, role, text) of each block of text of a page, in page order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.blocks()


def _page_tree(blocks: list[tuple[str, str, str]]) -> list[tuple[str, int]]:
    """(branch, hash of all its text) for the branches of a page that are no asides."""
    texts: dict[str, list[str]] = {}
    for branch, role, text in blocks:
        if role != "aside":
            texts.setdefault(branch, []).append(text)
    return [(branch, int.from_bytes(blake2b("\n".join(own).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True))
            for branch, own in texts.items()]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                      least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    Where a page has an ``article`` or ``main`` element, its text is the blocks
    inside it, otherwise all blocks, in both cases without asides. Blocks on
    branches of low importance go too: branches on ``least_pages`` different
    pages of the host or more, whose texts have less than ``least_importance``
    of the entropy that all-different texts would have. Pages that are equal but
    for asides count once, so a copied article does not look like decoration.
    White space in a block becomes one space and blocks are joined by a line
    break. Null and empty pages have an empty text. Pages are parsed whole; time
    and memory grow with their length, also when elements are nested deeply.
    """
    schema = ("page_id long, url string, host string, blocks array<struct<branch:string,role:string,text:string>>, "
              "tree array<struct<branch:string,text:long>>")
    kind = pa.list_(pa.struct([("branch", pa.string()), ("role", pa.string()), ("text", pa.string())]))
    tree_kind = pa.list_(pa.struct([("branch", pa.string()), ("text", pa.int64())]))

    def parse(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [page_blocks(html.as_py()) for html in part.column(3)]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(blocks, kind), pa.array(map(_page_tree, blocks), tree_kind)],
                                                 ["page_id", "url", "host", "blocks", "tree"])

    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z]+://([^/:?#]+)", 1))
    parsed = materialize(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), host.alias("host"),
                                      F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
                         .mapInArrow(parse, schema), "blocks")
    has_main = F.exists("blocks", lambda b: b["role"] == "main")

    # The site tree: how the texts of a branch spread over a host's pages.
    texts = (parsed.select("host", "tree").distinct().select("host", F.explode("tree").alias("b"))
             .groupBy("host", "b.branch", "b.text").agg(F.count("*").alias("n")))
    spread = texts.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
    importance = (F.log("n") - F.col("n_log_n") / F.col("n")) / F.log("n")
    low = (spread.where((F.col("n") >= least_pages) & (importance < least_importance))
           .groupBy(F.col("host").alias("site")).agg(F.collect_set("branch").alias("low")))
    low = materialize(low, "low-branches")  # stored, so its size is known and a small one goes to the pages instead of the reverse

    keep = F.filter("blocks", lambda b: (b["role"] == F.when(has_main, "main").otherwise(""))
                    & ~F.coalesce(F.array_contains("low", b["branch"]), F.lit(False)))
    text = F.array_join(F.transform(keep, lambda b: b["text"]), "\n")
    return (parsed.join(low, F.col("host") == F.col("site"), "left").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
