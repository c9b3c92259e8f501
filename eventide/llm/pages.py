"""The main text of web pages, block by block."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.rows import with_columns

#: Elements that end a block of text. Others run on inside it.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody
tfoot thead tr ul""".split())
#: Elements that may lack an end tag: which start tags end them, and which open elements shield them.
UNCLOSED = {
    "p": (BLOCKS - frozenset("body caption dd dt figcaption html li summary tbody tfoot thead tr".split()),
          frozenset("button caption object td th".split())),
    "li": (frozenset(["li"]), frozenset("menu ol ul".split())),
    "dt": (frozenset("dd dt".split()), frozenset(["dl"])),
    "dd": (frozenset("dd dt".split()), frozenset(["dl"])),
    "td": (frozenset("tbody td tfoot th tr".split()), frozenset(["table"])),
    "th": (frozenset("tbody td tfoot th tr".split()), frozenset(["table"])),
    "tr": (frozenset("tbody tfoot tr".split()), frozenset(["table"])),
}
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees as text.
HIDDEN = frozenset("script style title template noscript svg math iframe object select option button textarea".split())
#: Elements, and words of class, id and role names, that mark what surrounds an article.
AROUND = frozenset("nav footer aside menu dialog".split())
AROUND_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
consent cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice
notification popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Those whose inner articles are not the page's own.
APART_NAMES = frozenset("comment comments disqus related".split())
#: Names that tell how a page is laid out, not what an element holds.
LAYOUT = re.compile(r"(?<![\w-])(?:has|with|without|no)-[\w-]+")
#: Elements, and words of those names, that mark the article itself.
WITHIN = frozenset("article main".split())
WITHIN_NAMES = frozenset("article content entry main post story".split())

#: Labelled blocks for the tree: zone (-1 around, 1 within an article, 0 unmarked), words and link
#: density of the block, of the one before and of the one after, and whether it is main text.
LABELLED = (
    (-1, 1, 1.0, 0, 0.0, 1, 1.0, 0), (-1, 2, 1.0, 1, 1.0, 2, 1.0, 0), (-1, 9, 0.0, 1, 1.0, 12, 0.0, 0),
    (-1, 14, 0.1, 60, 0.0, 0, 0.0, 0), (-1, 45, 0.0, 70, 0.0, 30, 0.0, 0), (-1, 80, 0.0, 9, 0.0, 75, 0.0, 0),
    (-1, 6, 0.5, 35, 0.0, 3, 1.0, 0), (-1, 25, 0.0, 3, 0.9, 20, 0.1, 0), (-1, 110, 0.02, 50, 0.0, 4, 1.0, 0),
    (-1, 60, 0.0, 50, 0.0, 55, 0.0, 0), (-1, 20, 0.0, 100, 0.0, 90, 0.0, 0), (-1, 35, 0.0, 40, 0.0, 65, 0.0, 0),
    (-1, 12, 0.0, 5, 0.0, 60, 0.0, 0), (-1, 90, 0.0, 30, 0.0, 45, 0.0, 0), (-1, 150, 0.0, 80, 0.0, 120, 0.0, 0),
    (-1, 170, 0.0, 110, 0.0, 95, 0.0, 0), (-1, 210, 0.02, 90, 0.0, 140, 0.0, 0), (-1, 160, 0.6, 90, 0.5, 100, 0.7, 0),
    (-1, 3, 1.0, 2, 1.0, 140, 0.0, 0), (-1, 12, 0.0, 5, 0.0, 160, 0.0, 0), (-1, 40, 0.0, 60, 0.0, 130, 0.0, 0),
    (-1, 220, 0.0, 4, 1.0, 3, 1.0, 0), (-1, 175, 0.0, 6, 0.0, 8, 0.5, 0), (-1, 190, 0.8, 120, 0.9, 115, 0.8, 0),
    (-1, 120, 0.0, 90, 0.0, 110, 0.0, 0), (-1, 135, 0.0, 100, 0.0, 95, 0.0, 0), (-1, 95, 0.0, 125, 0.0, 140, 0.0, 0),
    (-1, 50, 0.0, 0, 0.0, 80, 0.0, 0), (-1, 3, 0.0, 66, 0.0, 95, 0.0, 0), (-1, 28, 0.0, 45, 0.0, 43, 0.0, 0),
    (1, 8, 0.0, 9, 0.0, 40, 0.0, 1), (1, 2, 0.0, 55, 0.0, 60, 0.0, 1), (1, 1, 0.0, 1, 0.0, 0, 0.0, 1),
    (1, 130, 0.03, 8, 0.0, 90, 0.0, 1), (1, 35, 0.4, 60, 0.0, 44, 0.0, 1), (1, 3, 1.0, 30, 0.0, 26, 0.0, 1),
    (1, 12, 0.0, 1, 1.0, 7, 0.0, 1), (1, 5, 0.0, 2, 1.0, 2, 1.0, 1), (1, 70, 0.0, 12, 0.0, 3, 1.0, 1),
    (1, 3, 1.0, 4, 1.0, 2, 1.0, 0), (1, 2, 1.0, 60, 0.0, 3, 1.0, 0), (1, 4, 1.0, 3, 1.0, 50, 0.0, 0),
    (1, 7, 0.9, 5, 1.0, 6, 1.0, 0), (1, 3, 1.0, 2, 1.0, 0, 0.0, 0), (1, 2, 1.0, 8, 0.0, 2, 1.0, 0),
    (1, 4, 1.0, 45, 0.0, 0, 0.0, 1), (1, 6, 1.0, 9, 0.0, 70, 0.0, 1), (1, 20, 0.5, 3, 1.0, 40, 0.0, 1),
    (1, 5, 1.0, 40, 0.0, 4, 1.0, 0), (1, 2, 1.0, 35, 0.0, 40, 0.0, 1), (1, 9, 1.0, 70, 0.0, 6, 1.0, 0),
    (0, 90, 0.0, 60, 0.0, 75, 0.0, 1), (0, 40, 0.05, 7, 0.0, 55, 0.0, 1), (0, 28, 0.0, 33, 0.0, 4, 1.0, 1),
    (0, 7, 0.0, 2, 1.0, 60, 0.0, 1), (0, 4, 0.0, 48, 0.0, 52, 0.1, 1), (0, 22, 0.1, 3, 0.0, 24, 0.0, 1),
    (0, 220, 0.0, 6, 0.0, 5, 1.0, 1), (0, 180, 0.9, 40, 0.8, 60, 0.9, 0),
    (0, 60, 0.0, 50, 0.0, 0, 0.0, 1), (0, 45, 0.0, 30, 0.0, 2, 1.0, 1), (0, 25, 0.0, 60, 0.0, 1, 1.0, 1), (0, 40, 0.0, 0, 0.0, 0, 0.0, 1),
    (0, 1, 1.0, 1, 1.0, 1, 1.0, 0), (0, 3, 1.0, 40, 0.0, 4, 1.0, 0), (0, 18, 0.8, 5, 1.0, 6, 0.9, 0),
    (0, 5, 0.9, 0, 0.0, 30, 0.0, 0), (0, 30, 0.7, 50, 0.0, 12, 0.8, 0), (0, 2, 1.0, 80, 0.0, 70, 0.0, 0),
    (0, 4, 0.0, 2, 1.0, 3, 1.0, 0), (0, 6, 0.0, 3, 1.0, 0, 0.0, 0), (0, 5, 0.2, 6, 0.8, 2, 1.0, 0),
    (0, 2, 0.0, 0, 0.0, 40, 0.0, 1), (0, 3, 0.0, 2, 1.0, 55, 0.0, 1), (0, 5, 0.0, 4, 1.0, 12, 0.0, 1), (0, 1, 0.0, 20, 0.0, 25, 0.0, 1),
    (0, 1, 0.0, 9, 0.0, 11, 0.0, 1), (0, 4, 0.0, 1, 0.0, 14, 0.0, 1), (0, 2, 0.0, 16, 0.0, 1, 0.0, 1), (0, 6, 0.0, 12, 0.0, 3, 0.0, 1),
    (0, 3, 0.0, 0, 0.0, 2, 1.0, 0), (0, 5, 0.0, 1, 1.0, 1, 1.0, 0), (0, 2, 0.0, 4, 1.0, 0, 0.0, 0), (0, 1, 0.0, 3, 1.0, 5, 1.0, 0),
    (1, 5, 1.0, 3, 0.0, 40, 0.0, 1), (1, 8, 1.0, 2, 0.0, 0, 0.0, 1), (1, 2, 1.0, 1, 0.0, 6, 0.0, 1), (1, 14, 1.0, 30, 0.0, 12, 0.0, 1),
    (1, 24, 1.0, 80, 0.0, 0, 0.0, 1), (1, 3, 1.0, 0, 0.0, 20, 0.0, 1), (1, 6, 1.0, 5, 1.0, 30, 0.0, 0), (1, 3, 1.0, 7, 1.0, 9, 0.0, 0),
    (0, 150, 1.0, 12, 0.0, 160, 0.0, 0), (0, 1, 1.0, 12, 0.0, 30, 0.0, 0), (0, 8, 0.0, 75, 0.0, 5, 1.0, 1), (0, 30, 0.0, 0, 0.0, 2, 1.0, 1),
    (0, 14, 0.0, 0, 0.0, 0, 0.0, 1), (1, 4, 0.0, 0, 0.0, 30, 0.0, 1), (0, 150, 0.0, 2, 1.0, 2, 1.0, 1), (0, 30, 0.0, 2, 1.0, 0, 0.0, 1),
    (0, 1, 0.0, 0, 0.0, 0, 0.0, 0), (0, 8, 0.0, 0, 0.0, 0, 0.0, 0),
)


class _Blocks(HTMLParser):
    """Collects flat blocks: zone, words, words in links, text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.blocks: list[tuple[int, int, int, str]] = []
        self.words: list[str] = []
        self.linked = 0
        self.zone, self.hidden = 0, False
        self.apart = 0  # open elements, up to the outermost whose articles are not the page's own

    def cut(self):
        text = " ".join("".join(self.words).split())
        if text:
            self.blocks.append((self.zone, text.count(" ") + 1, self.linked, text))
        self.words, self.linked = [], 0

    def end_unclosed(self, tag):
        """Ends the open elements that a start tag ends without saying so."""
        for name, (enders, shields) in UNCLOSED.items():
            if tag in enders:
                for n in range(len(self.open) - 1, -1, -1):
                    if self.open[n][0] == name:
                        self.leave(n)
                        break
                    if self.open[n][0] in shields:
                        break

    def leave(self, n):
        """Closes the open elements from the ``n``-th on."""
        _, self.zone, self.hidden = self.open[n]
        del self.open[n:]
        self.apart = self.apart if self.apart <= n else 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.cut()
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        self.end_unclosed(tag)
        if tag in VOID:
            return
        self.open.append((tag, self.zone, self.hidden))
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        names = set(re.findall(r"[a-z]+", LAYOUT.sub("", named))) if tag not in ("html", "body") else set()
        if tag in AROUND or names & AROUND_NAMES or tag == "header" and self.zone < 1:
            self.zone = -1
            if not self.apart and (tag in AROUND or names & APART_NAMES):
                self.apart = len(self.open)
        elif tag == "main" or tag in WITHIN and not self.apart or self.zone >= 0 and names & WITHIN_NAMES:
            self.zone = 1
        elif tag == "form":  # some wrap a whole page
            self.zone = min(self.zone, 0)
        self.hidden = self.hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.cut()
        for n in range(len(self.open) - 1, -1, -1):
            if self.open[n][0] == tag:
                if tag not in BLOCKS and any(x[0] in BLOCKS for x in self.open[n + 1:]):
                    break
                self.leave(n)
                break

    def handle_data(self, data):
        if not self.hidden:
            self.words.append(data)
            if any(x[0] == "a" for x in self.open[-4:]):
                self.linked += len(data.split())


def train_tree(rows: np.ndarray, depth: int = 8):
    """A decision tree over labelled rows, label last: (feature, limit, below, above), or a label.

    Splits where Gini impurity falls most; the first feature wins a tie.
    """
    labels = rows[:, -1]
    if depth == 0 or len(np.unique(labels)) < 2:
        return bool(labels.mean() >= 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(rows.shape[1] - 1):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] < limit
            impure = sum(side.sum() * labels[side].mean() * (1 - labels[side].mean()) for side in (low, ~low))
            best = min(best, (impure, feature, limit))
    if best[0] == np.inf:
        return bool(labels.mean() >= 0.5)
    _, feature, limit = best
    low = rows[:, feature] < limit
    return feature, limit, train_tree(rows[low], depth - 1), train_tree(rows[~low], depth - 1)


def main_text(html: str | None, tree) -> str:
    """The blocks that the tree takes for main text, joined by line feeds."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.cut()
    shape = [(words, min(1.0, linked / words)) for _, words, linked, _ in parser.blocks]
    around = [(0, 0.0), *shape, (0, 0.0)]
    out = []
    for n, (zone, _, _, text) in enumerate(parser.blocks):
        row, node = (zone, *around[n + 1], *around[n], *around[n + 2]), tree
        while not isinstance(node, bool):
            node = node[2] if row[node[0]] < node[1] else node[3]
        if node:
            out.append(text)
    return "\n".join(out)


def extract_text(df: DataFrame, html: str = "html", text: str = "text", labelled=LABELLED) -> DataFrame:
    """``df`` with the main text of each page in the column ``text``.

    A page is cut into flat blocks. A decision tree, trained on the rows of ``labelled``, judges each
    from its zone, its word count and link density and those of its neighbours. Character references
    are decoded and white space inside a block becomes one space. Null and empty pages, and pages
    without main text, give an empty text. Rows are kept; a column already named ``text`` is replaced.
    """
    df = df.drop(text) if text != html else df
    tree = train_tree(np.array(labelled, float))

    def scan(batches):
        for batch in batches:
            texts = pa.array([main_text(x, tree) for x in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])

    return df.mapInArrow(scan, with_columns(df, f"`{text}` string"))
