"""Main text of web pages, by a graphical model over the tree of their blocks.

Each block element is either content or not. The model has the probability of each given that of
the element around it, and of the tag, names and text that content and other elements have. Both are
counted on labelled pages. Elements directly in the page are counted apart: a bare page has its text
there, while a block that isn't content seldom holds any. One pass of messages from the leaves to the root and one back give
every element's marginal probability, so an unmarked paragraph is judged by where it stands.
Links side by side that look the same are one in the model: a long list of links in an article says
no more about the article than one link. Elements without text say nothing.

Null and empty pages, and pages without content, have the empty text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from importlib.resources import files
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.byte_bpe import Remembered

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
PAGE = frozenset({"root", "html", "body"})
NO_TEXT = frozenset("script style noscript template".split())
#: Elements that end where the next of the same group begins.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NAME_PARTS = re.compile(r"[a-z]+").findall


class Page(HTMLParser):
    """The block elements of a page and their runs of text, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.seen, self.main = [-1], [frozenset({"tag=root"})], [False]
        self.outer = [True]  # directly in the page
        self.letters, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.run, self.in_link = [("root", 0)], [], False
        self.open_tags = Counter()
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self.run).split())
        if text:
            self.blocks.append((self.open[-1][1], text))
        self.run = []

    def _pop(self, depth: int) -> None:
        self._end_run()
        self.open_tags.subtract(tag for tag, _ in self.open[depth:])
        del self.open[depth:]
        self.in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.in_link |= tag == "a"
            if tag == "br":
                self.run.append(" ")
            return
        self._end_run()
        if tag in EMPTY:
            return
        top = self.open[-1][0]
        if top == "p" or tag in (CLOSED_BY.get(top) or ()):
            self._pop(len(self.open) - 1)
        own = dict(attrs)
        names = NAME_PARTS(f"{own.get('class') or ''} {own.get('id') or ''} {own.get('role') or ''}".lower())
        self.parents.append(self.open[-1][1])
        self.seen.append(frozenset((f"tag={tag}", *(f"name={name}" for name in names))))
        self.main.append("data-main" in own or self.main[self.parents[-1]] and "data-not" not in own)
        self.outer.append(self.open[-1][0] in PAGE)
        self.letters.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.in_link &= tag != "a"
            return
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._pop(depth)
                return

    def handle_data(self, data: str) -> None:
        tag, at = self.open[-1]
        if tag in NO_TEXT:
            return
        self.run.append(data)
        self.letters[at] += len(data)
        self.linked[at] += len(data) * self.in_link

    def features(self, at: int) -> frozenset[str]:
        """What is seen of an element: its tag, names, and how much text and links it has."""
        letters = self.letters[at]
        size = "none" if not letters else "short" if letters < 40 else "long"
        return self.seen[at] | {f"text={size}", f"links={letters > 0 and 2 * self.linked[at] > letters}"}


def _scaled(other: float, content: float) -> tuple[float, float]:
    total = other + content
    return other / total, content / total


class TreeModel:
    """Probabilities of content (1) and other elements (0), counted on labelled pages."""

    def __init__(self, pages: list[str]):
        seen, steps = defaultdict(lambda: np.full(2, 0.1)), np.ones((3, 2))
        total = np.ones(2)
        for page in map(Page, pages):
            for at in range(1, len(page.parents)):
                label = int(page.main[at])
                steps[2 if page.outer[at] else int(page.main[page.parents[at]]), label] += 1
                total[label] += 1
                for feature in page.features(at):
                    seen[feature][label] += 1
        self.steps = steps / steps.sum(axis=1, keepdims=True)
        self.seen = {feature: counts / total for feature, counts in seen.items()}
        self.evidence = Remembered(self._of_features)

    def _of_features(self, features: frozenset[str]) -> tuple[float, float]:
        """How well features fit other elements and content. Those never seen tell nothing."""
        found = [self.seen[feature] for feature in features if feature in self.seen]
        return _scaled(prod(float(f[0]) for f in found), prod(float(f[1]) for f in found))

    def marginals(self, page: Page) -> list[float]:
        """Each element's probability of being content, by sum-product messages. Elements without
        text have 0."""
        inner, (s10, s11), outer = self.steps.tolist()
        below = [self.evidence[page.features(at)] for at in range(len(page.parents))]
        below[0] = 1.0, 0.0  # the page as a whole isn't content
        up = [(0.0, 0.0)] * len(below)
        inside = defaultdict(set)  # what the children of an element look like, if they only hold links
        texts = {at for at, _ in page.blocks}
        for at in range(len(below) - 1, 0, -1):  # children come after their parents
            if at not in texts and at not in inside:
                below[at] = 1.0, 0.0
                continue
            other, content = below[at]
            s00, s01 = outer if page.outer[at] else inner
            up[at] = s00 * other + s01 * content, s10 * other + s11 * content
            looks, held = page.features(at), inside.pop(at, frozenset())
            own_text = None in held or at in texts and "links=False" in looks
            looks = None if own_text else hash((looks, frozenset(held)))
            if own_text or looks not in inside[page.parents[at]]:
                parent = below[page.parents[at]]
                below[page.parents[at]] = _scaled(parent[0] * up[at][0], parent[1] * up[at][1])
            inside[page.parents[at]].add(looks)
        for at in range(1, len(below)):  # from here on with what stands above, too
            if not any(up[at]):
                continue
            parent = below[page.parents[at]]
            other, content = parent[0] / up[at][0], parent[1] / up[at][1]
            s00, s01 = outer if page.outer[at] else inner
            below[at] = _scaled(below[at][0] * (other * s00 + content * s10), below[at][1] * (other * s01 + content * s11))
        return [content for _, content in below]

    def text(self, html: str) -> str:
        page = Page(html)
        content = self.marginals(page)
        return "\n".join(text for at, text in page.blocks if content[at] > 0.5)


def labelled_pages() -> list[str]:
    """The pages that the model learns from."""
    return (files(__package__) / "labelled_pages.html").read_text("utf-8").split("<!-- page -->")[1:]


def extract_text(pages: DataFrame, html: str = "html", out: str = "text", labelled: list[str] | None = None) -> DataFrame:
    """Add the main text of each page: one line for each block. Replaces a column named `out`."""
    examples = labelled or labelled_pages()

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = TreeModel(examples)
        for batch in batches:
            yield pa.array((model.text((x.as_py() or b"").decode("utf-8", "replace")) for x in batch), pa.string())

    return pages.withColumn(out, run(F.col(html).cast("binary")))
