"""Main text of web pages, by a graphical model over the tree of page elements.

Every block element is a node that is either content or not. Its tag, its class names and its
text speak for or against it, and a potential ties it to its parent. Sum-product messages run
up and down the tree and give each node's exact probability of being content.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfin.llm.common import map_batches
from tallyfin.llm.labelled_pages import labelled_pages

# Elements that start a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup option p pre "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
# Elements whose text is never shown, or is not text.
HIDDEN = frozenset("head title script style template noscript textarea iframe svg math object".split())
# Elements that can stand in a head; any other one, or text, ends it where its end tag is left out.
IN_HEAD = frozenset("html head title base basefont bgsound link meta script style template noscript noframes".split())
# Elements whose content is raw text up to their end tag.
RAW = frozenset("script style title textarea iframe".split())
# Open elements that end where one of these starts.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
# Elements whose tag says what they are for.
SECTIONS = frozenset("article aside footer form header main nav".split())
# Elements that an implied end does not reach across.
SCOPES = frozenset("ul ol dl table select body html".split())
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|$)|<[!?/][^>]*(?:>|$)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(class|id|role|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)


@dataclass
class Node:
    """A block element: its parent's place in the list of nodes, its signs and its text sizes."""

    parent: int
    tag: str
    signs: list[str] = field(default_factory=list)
    size: int = 0
    linked: int = 0
    label: int | None = None


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Nodes in page order, parents first, and the pieces of text (node, text) between blocks."""
    nodes = [Node(-1, "page")]
    opened = [0]
    pieces: list[tuple[int, str]] = []
    text: list[str] = []
    hidden: list[str] = []
    links = 0
    at = 0

    def close_piece() -> None:
        if text:
            pieces.append((opened[-1], html.unescape("".join(text))))
            text.clear()

    def add(part: str) -> None:
        if hidden == ["head"] and part.strip():
            hidden.clear()
        if part and not hidden:
            text.append(part)
            size = len(part.strip())
            nodes[opened[-1]].size += size
            nodes[opened[-1]].linked += size if links else 0

    while found := _MARKUP.search(page, at):
        add(page[at : found.start()])
        at = found.end()
        ends, tag, rest = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag:
            continue
        if hidden == ["head"] and not ends and tag not in IN_HEAD:
            hidden.clear()
        if tag in HIDDEN:
            if ends:
                if tag in hidden:
                    del hidden[hidden.index(tag) :]
            elif tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|$)", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            elif not rest.endswith("/"):
                hidden.append(tag)
        elif tag == "body" and not ends and hidden:
            hidden.clear()
        if tag == "a":
            links = 0 if ends else 1
        elif tag == "br":
            add(" ")
        if tag not in BLOCKS or hidden:
            continue
        close_piece()
        if ends:
            same = next((k for k in range(len(opened) - 1, 0, -1) if nodes[opened[k]].tag == tag), 0)
            if same:
                del opened[same:]
            continue
        for k in range(len(opened) - 1, 0, -1):
            there = nodes[opened[k]].tag
            if there == "p" or there in CLOSES.get(tag, ()):
                del opened[k:]
                break
            if there in SCOPES:
                break
        node = Node(opened[-1], tag, [f"<{tag}>"])
        if tag in SECTIONS:
            node.signs.append(f"<{nodes[opened[-1]].tag}><{tag}>")
        for name, *values in _ATTRIBUTE.findall(rest):
            value = "".join(values)
            if name.lower() == "data-main":
                node.label = int(value == "1")
            else:
                node.signs += [x.lower().removesuffix("s") for x in re.findall(r"[A-Za-z][a-z]*|[A-Z]+", value)]
        nodes.append(node)
        if tag != "hr":
            opened.append(len(nodes) - 1)
    add(page[at:])
    close_piece()
    return nodes, pieces


def signs_of(node: Node) -> set[str]:
    """What speaks for or against a node: tag, class words, and how long and linked its text is."""
    size = "none" if not node.size else "short" if node.size < 60 else "long"
    return {*node.signs, f"text {size}", "mostly links" if 2 * node.linked > node.size else "few links"}


class ContentModel:
    """Potentials of signs and of parent-child pairs, learned from labelled pages.

    How often a child shares its parent's label is counted. The weights of the signs then follow
    the slope of the likelihood, the difference between the labels and the marginals that the
    messages give. Sections and elements with names are also learned from alone, with what they hold but
    without its surroundings, so that its signs must speak for themselves.
    """

    def __init__(self, pages: list[str], passes: int = 250, rate: float = 0.03, shrink: float = 0.0005) -> None:
        trees = []
        pairs = [[1.0, 1.0], [1.0, 1.0]]
        for page in pages:
            nodes, _ = parse(page)
            for at, node in enumerate(nodes):
                above = nodes[node.parent].label if at else nodes[1].label
                node.label = above if node.label is None else node.label
                pairs[above][node.label] += at > 0
            signs = [signs_of(node) for node in nodes]
            for top in (k for k, node in enumerate(nodes) if not k or len(node.signs) > 1):
                end = next((k for k in range(top + 1, len(nodes)) if nodes[k].parent < top), len(nodes))
                part = [replace(x, parent=x.parent - top) for x in nodes[top:end]]
                trees.append((part, signs[top:end]))
        #: Potential of (parent's state, child's state).
        self.pair = [[x / sum(row) for x in row] for row in pairs]
        #: Log potential for content of each sign.
        self.odds: dict[str, float] = {x: 0.0 for _, signs in trees for own in signs for x in own}
        for _ in range(passes):
            for nodes, signs in trees:
                for node, own, chance in zip(nodes, signs, self.content(nodes), strict=True):
                    for x in own:
                        self.odds[x] += rate * (node.label - chance)
            for x in self.odds:
                self.odds[x] *= 1 - shrink

    def content(self, nodes: list[Node]) -> list[float]:
        """Probability of each node to be content, given the whole tree."""
        own = []
        for node in nodes:
            odds = max(-30.0, min(30.0, sum(self.odds.get(x, 0.0) for x in signs_of(node))))
            own.append((1.0, math.exp(odds)))
        (nn, nc), (cn, cc) = self.pair
        below = [list(x) for x in own]
        sent = [(1.0, 1.0)] * len(nodes)
        for at in range(len(nodes) - 1, 0, -1):
            no, yes = below[at]
            up = (nn * no + nc * yes, cn * no + cc * yes)
            total = up[0] + up[1]
            sent[at] = up = (up[0] / total, up[1] / total)
            above = below[nodes[at].parent]
            above[0], above[1] = above[0] * up[0], above[1] * up[1]
            scale = above[0] + above[1]
            above[0], above[1] = above[0] / scale, above[1] / scale
        full = [tuple(below[0])]
        for at in range(1, len(nodes)):
            parent = full[nodes[at].parent]
            # What the parent believes without this child's own message.
            no, yes = parent[0] / max(sent[at][0], 1e-300), parent[1] / max(sent[at][1], 1e-300)
            down = (no * nn + yes * cn, no * nc + yes * cc)
            no, yes = below[at][0] * down[0], below[at][1] * down[1]
            full.append((no / (no + yes), yes / (no + yes)))
        return [yes / (no + yes) for no, yes in full]

    def main_text(self, page: str | None) -> str:
        """The content blocks of ``page``, each on a line of its own."""
        nodes, pieces = parse(page or "")
        chance = self.content(nodes)
        blocks = (" ".join(text.split()) for node, text in pieces if chance[node] > 0.5)
        return "\n".join(x for x in blocks if x)


def main_texts(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    ``text`` is the main text with character references decoded and white space in a block
    made one blank; n_chars counts its code points. A null, empty or contentless page has an
    empty text. ``labelled`` are pages to train on, with ``data-main`` on labelled elements.
    """
    model = ContentModel(labelled if labelled is not None else labelled_pages())

    def extract(batch: pa.RecordBatch) -> dict[str, list]:
        texts = [model.main_text(x) for x in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts, "n_chars": list(map(len, texts))}

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")
