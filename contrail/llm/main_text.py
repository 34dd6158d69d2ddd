"""Main text of web pages, by a graphical model over the tree of their elements."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
SILENT = frozenset("head title script style noscript template textarea select button iframe svg object".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
# A paragraph ends where one of these begins.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

# What labels a page's elements for training: landmarks and names of parts.
CONTENT_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset("nav footer aside form dialog menu".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb comment comments cookie cookies footer header menu nav navbar newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)

# Labelled pages that the model is fitted on.
SAMPLE = 400
WORDS = re.compile(r"[a-z]+")
MOST = 30.0


class Page(HTMLParser):
    """A page's block elements and texts in order. Elements without an end tag end with their parent."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["html"], [0], [()]
        self.chars, self.linked = [0], [0]
        self.texts: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.held: Counter[str] = Counter()  # open elements by tag; end tags without one cost no search
        self.silent = self.links = 0
        self.fresh = True
        self.feed(html)
        self.close()

    def _end(self, keep: int) -> None:
        while len(self.open) > keep:
            tag, _ = self.open.pop()
            self.held[tag] -= 1
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE

    def _end_head(self) -> None:
        if not self.held["head"]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == "head":
                self._end(k)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag in ENDS_PARAGRAPH and self.held["p"]:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k][0] == "p":
                    self._end(k)
                    break
                if self.open[k][0] not in INLINE:
                    break
        if tag in VOID:
            self.fresh |= tag in ("br", "hr")
            return
        node = self.open[-1][1]
        if tag not in INLINE:
            self.tags.append(tag)
            self.parents.append(node)
            self.names.append(tuple(w for k, v in attrs if k in ("class", "id", "role") and v for w in WORDS.findall(v.lower())))
            self.chars.append(0)
            self.linked.append(0)
            node, self.fresh = len(self.tags) - 1, True
        self.open.append((tag, node))
        self.held[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if not self.held[tag]:
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                self._end(k)
                break

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if self.silent:
            return
        node = self.open[-1][1]
        self.chars[node] += len(data)
        self.linked[node] += len(data) if self.links else 0
        if self.fresh or not self.texts or self.texts[-1][0] != node:
            self.texts.append((node, data))
            self.fresh = False
        else:
            self.texts[-1] = node, self.texts[-1][1] + data

    def features(self) -> list[tuple]:
        """What each element shows: its tag and names, and how much of its text is linked."""
        chars, linked = self.chars[:], self.linked[:]
        for k in range(len(chars) - 1, 0, -1):
            chars[self.parents[k]] += chars[k]
            linked[self.parents[k]] += linked[k]
        return [
            (t, *names, ("size", min(n, 4095).bit_length() // 3), ("links", 4 * a // max(n, 1)))
            for t, names, n, a in zip(self.tags, self.names, chars, linked, strict=True)
        ]

    def parts(self) -> list[bool]:
        """Which elements are parts of the page with a purpose or name of their own."""
        return [bool(names) or t in CONTENT_TAGS or t in OTHER_TAGS for t, names in zip(self.tags, self.names, strict=True)]

    def labels(self) -> list[bool] | None:
        """Which elements are content, by landmarks; None for a page without any."""
        return self.outside_others(False) if CONTENT_TAGS.intersection(self.tags) else None

    def outside_others(self, root: bool) -> list[bool]:
        """Which elements are content by tags and names alone, if the page itself is (or isn't).

        A header may hold an article's title, but where a whole page counts as content it is the page's.
        """
        found = [root]
        for tag, names, parent in list(zip(self.tags, self.names, self.parents, strict=True))[1:]:
            other = tag in OTHER_TAGS or (root and tag == "header") or not OTHER_WORDS.isdisjoint(names)
            found.append(not other and (tag in CONTENT_TAGS or found[parent]))
        return found


class TreeModel:
    """Content or not for every element: its own features, and how labels pass from parent to child."""

    def __init__(self, pages: list[Page]):
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
        nodes, steps = Counter({True: 1, False: 1}), defaultdict(lambda: 1)
        for page in pages:
            if (labels := page.labels()) is None:
                continue
            for k, (label, shown, part) in enumerate(zip(labels, page.features(), page.parts(), strict=True)):
                nodes[label] += 1
                seen[label].update(set(shown))
                if k:
                    steps[part, labels[page.parents[k]], label] += 1
        self.weights = {f: log((seen[True][f] + 0.5) / (nodes[True] + 1)) - log((seen[False][f] + 0.5) / (nodes[False] + 1)) for f in seen[True] | seen[False]}
        # chance that a child is content under a content parent and under another one; parts differ
        # from their parents far more often than plain elements do
        self.under = [[steps[part, p, True] / (steps[part, p, True] + steps[part, p, False]) for p in (True, False)] for part in (False, True)]

    def content(self, page: Page) -> list[bool]:
        """Whether each element is likelier content than not, given the whole tree.

        Messages go from the leaves to the root and back; each is the log-odds that one side's
        elements tell about the element on the other. A model that has seen no labelled page takes
        all but navigation, footers and other parts that are named as such.
        """
        if not self.weights:
            return page.outside_others(True)
        weights, parents, chances = self.weights, page.parents, [self.under[part] for part in page.parts()]
        odds = [sum(weights.get(f, 0.0) for f in shown) for shown in page.features()]
        up = [0.0] * len(odds)
        for k in range(len(odds) - 1, 0, -1):
            (a, b), x = chances[k], exp(max(-MOST, min(MOST, odds[k])))
            up[k] = log((a * x + 1 - a) / (b * x + 1 - b))
            odds[parents[k]] += up[k]
        for k in range(1, len(odds)):
            (a, b), x = chances[k], exp(max(-MOST, min(MOST, odds[parents[k]] - up[k])))
            odds[k] += log((a * x + b) / ((1 - a) * x + 1 - b))
        return [x > 0 for x in odds]

    def text(self, html: str | None) -> str:
        """The main text: one line for each block, white space in it as single spaces."""
        if not html:
            return ""
        page = Page(html)
        keep = self.content(page)
        return "\n".join(t for node, raw in page.texts if keep[node] and (t := " ".join(raw.split())))


def train(pages: DataFrame) -> TreeModel:
    """Fit on about SAMPLE pages with landmarks, chosen from all such pages by a hash of id and text.

    A tag's name may also stand in a comment or script; while such pages leave the sample short,
    a larger share is read.
    """

    def labelled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame[[Page(h).labels() is not None for h in frame["html"]]]

    marked = pages.select("page_id", F.col("html").cast("string").alias("html")).where(F.col("html").rlike(f"(?i)<({'|'.join(sorted(CONTENT_TAGS))})[\\s/>]"))
    share = SAMPLE / max(SAMPLE, marked.count())
    while True:
        chosen = marked.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(1 << 30)) < share * (1 << 30)).select("html")
        rows = chosen.mapInPandas(labelled, "html string").limit(2 * SAMPLE).collect()
        if share >= 1 or len(rows) >= SAMPLE // 2:
            return TreeModel([Page(r[0]) for r in rows])
        share = min(1.0, 8 * share)


def extract(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; a null, empty or text-free page has an empty text."""
    model = model or train(pages)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = [model.text(h) for h in frame["html"]]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInPandas(run, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
