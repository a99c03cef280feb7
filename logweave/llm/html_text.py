"""Main text of web pages by a graphical model over the page's tree."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from math import exp, log
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold text to read; those in RAW run to the end of the page if not closed.
UNSEEN = set("script style template noscript title svg iframe select textarea button".split())
RAW = set("script style title textarea".split())
# Of UNSEEN, those that a slash at the end of their tag closes at once.
FOREIGN = {"svg"}
# An opening tag of these ends an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table"}

# A word of a class name or id, and what joins it to the next word of the same name.
NAME = re.compile(r"([a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+)([\d_-]*(?=[a-zA-Z]))?")
SENTENCE_END = re.compile(r"[.!?…。！？](?:\s|$)")


class Node:
    """A block element: its tag and names, and how much text it holds, in all and within links, with how many sentence ends."""

    __slots__ = ("tag", "parent", "marks", "chars", "linked", "ends", "label")

    def __init__(self, tag: str, parent: int, marks: list[str], label: int | None):
        self.tag, self.parent, self.marks, self.label = tag, parent, marks, label
        self.chars = self.linked = self.ends = 0


# A comment, a declaration, or a tag with its attributes; a quoted value may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)",
    re.S,
)
NAMED = re.compile(r"(?:^|\s)(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+))", re.I)


class PageTree:
    """The page's block elements as a list, parents first, and its text blocks in page order."""

    def __init__(self, html: str) -> None:
        self.nodes = [Node("page", -1, [], None)]
        self.open = [0]
        self.open_tags = Counter()
        self.never_closed: set[str] = set()
        self.blocks: list[tuple[int, str]] = []
        self.text: list[str] = []
        self.links = 0
        at = 0
        while at < len(html):
            tag = MARKUP.search(html, at)
            self.read(html[at : tag.start() if tag else len(html)])
            if not tag:
                break
            at = tag.end()
            end, name, rest = tag.group(1, 2, 3) if tag.group(2) else tag.group(4, 5, 6)
            if name:
                name = name.lower()
                if end:
                    self.close(name)
                elif name in UNSEEN:
                    self.flush()
                    if name in FOREIGN and rest.endswith("/"):
                        continue
                    closing = None if name in self.never_closed else re.compile(f"</{re.escape(name)}\\b[^>]*>?", re.I).search(html, at)
                    if not closing:
                        self.never_closed.add(name)
                    at = closing.end() if closing else len(html) if name in RAW else at
                else:
                    self.start(name, rest)
        self.close_down_to(1)
        for node in reversed(self.nodes[1:]):
            above = self.nodes[node.parent]
            above.chars, above.linked, above.ends = above.chars + node.chars, above.linked + node.linked, above.ends + node.ends

    def flush(self) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            self.text.clear()
            if text:
                self.blocks.append((self.open[-1], text))

    def close_down_to(self, place: int) -> None:
        self.flush()
        self.open_tags.subtract(self.nodes[i].tag for i in self.open[place:])
        del self.open[place:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        self.flush()
        for place in range(len(self.open) - 1, 0, -1):
            above = self.nodes[self.open[place]].tag
            if above == "p" or above in CLOSES.get(tag, ()):
                self.close_down_to(place)
                break
            if tag not in CLOSES or above in SCOPES:
                break
        if tag in VOID:
            return
        given = {k.lower(): a or b or c for k, a, b, c in NAMED.findall(attributes)} if attributes else {}
        names = [word.lower() + ("-" if joined is not None else "") for word, joined in NAME.findall(" ".join(given.get(a, "") for a in ("class", "id", "role")))] if given else []
        above = self.open[-1]
        label = {"text": 1, "rest": 0}.get(given.get("data-label"), self.nodes[above].label)
        self.nodes.append(Node(tag, above, [f"<{tag}>", *sorted(set(names))], label))
        self.open.append(len(self.nodes) - 1)
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for place in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] else ():
            if self.nodes[self.open[place]].tag == tag:
                self.close_down_to(place)
                return
        self.flush()

    def read(self, text: str) -> None:
        if text:
            self.text.append(text)
            node, size = self.nodes[self.open[-1]], len(text) if text.strip() else 0
            node.chars += size
            node.ends += len(SENTENCE_END.findall(text))
            if self.links:
                node.linked += size


def evidence(node: Node) -> list[str]:
    """What is known of an element by itself: its tag, its names, and what kind of text is in it."""
    if not node.chars:
        kind = "no text"
    elif node.linked > node.chars / 2:
        kind = "links"
    elif node.ends and node.chars >= 40:
        kind = "prose"
    else:
        kind = "a few words"
    return [*node.marks, kind]


# Names that web pages give to what isn't part of their article, by the usual element.
REST_NAMES = {
    "nav": "nav navbar menu breadcrumb breadcrumbs navigation pagination toc",
    "header": "header masthead banner topbar branding",
    "footer": "footer copyright colophon legal",
    "aside": "sidebar aside related widget recommended trending popular complementary",
    "div": "ad ads advert advertisement sponsored sponsor promo cookie cookies consent notice alert popup modal overlay newsletter subscribe share sharing social login",
    "form": "form search signup contact",
    "section": "comments comment replies respond discussion disqus responses",
}
# Of these, names that also begin the name of an ordinary part of an article, such as legal-history.
SUBJECTS = "legal trending popular recommended notice alert social contact search discussion".split()
TEXT_NAMES = "article content post entry main story body text page prose".split()
# Names that say nothing, as style sheets and builders of pages give them.
OTHER_NAMES = "css wrap wrapper container inner row col grid box block section item left center x y module component history life".split()

LONG, SHORT = "A sentence of the text, which says something. And another one follows it.", "A few words"


def labelled_pages(count: int = 500, seed: int = 1) -> Iterator[str]:
    """Composed pages whose elements are labelled as article text or the rest, in ``data-label``.

    Articles lie in the body itself, in any containers, named or not, or in tables.
    The rest comes before, after and within them, under its usual names and elements,
    or without any name as bare links.
    """
    r = Random(seed)
    links = '<ul><li><a href="/">Elsewhere</a></li><li><a href="/">And here</a></li></ul>'

    def attribute(names: list[str]) -> str:
        return f' {r.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""

    def block(depth: int = 0) -> str:
        kind = r.randrange(14)
        if kind < 5:
            return f"<p>{LONG}</p>"
        if kind == 5 and depth < 2:
            return f"<{(tag := r.choice(['div', 'section', 'blockquote', 'header', 'details']))}>{''.join(block(depth + 1) for _ in range(r.randint(1, 3)))}</{tag}>"
        subject = f' class="{r.choice(SUBJECTS)}-{r.choice(OTHER_NAMES)}"' if r.random() < 0.5 else ""
        return [
            f"<div>{LONG}</div>", f"<p>{SHORT}</p>", f"<ul><li>{SHORT}</li><li>{LONG}</li></ul>", f"<h2>{SHORT}</h2>", f"<pre>{SHORT}</pre>",
            f"<table><tr><th>{SHORT}</th><td>1</td></tr></table>", f"<figure><img><figcaption>{SHORT}</figcaption></figure>",
            f'<p><a href="/">{SHORT}</a></p>', f"<div{subject}><h3>{SHORT}</h3><p>{LONG}</p></div>",
        ][kind - 5]

    def rest() -> str:
        usual = r.choice(list(REST_NAMES))
        name, tag = r.choice(REST_NAMES[usual].split()), r.choice([usual, "div"])
        if r.random() < 0.15:
            return f'<{(tag := r.choice(["div", "ul"]))} data-label="rest"><li><a href="/">{SHORT}</a></li><li><a href="/">{SHORT}</a></li></{tag}>'
        names = [r.choice([name, name, f"{r.choice(OTHER_NAMES)}-{name}", f"{name}-{r.choice(OTHER_NAMES)}"])] if tag == "div" or r.random() < 0.5 else []
        inside = [links, f"<p>{LONG}</p>", SHORT, LONG, f"<div><h3>{SHORT}</h3><p>{LONG}</p></div>", f"<div>{SHORT}</div>{links}"]
        return f'<{tag}{attribute(names)} data-label="rest">{"".join(r.sample(inside, r.randint(1, 3)))}</{tag}>'

    for _ in range(count):
        title = r.choice([f"<h1>{SHORT}</h1>", f"<header><h1>{SHORT}</h1><p>{SHORT}</p></header>"])
        parts = [title] + [rest() if r.random() < 0.1 else block() for _ in range(r.randint(2, 8))]
        page = "".join(parts)
        for _ in range(r.choice([0, 1, 1, 2, 3, 5])):
            names = r.choice([[], [r.choice(TEXT_NAMES)], [r.choice(OTHER_NAMES)], [f"{r.choice(OTHER_NAMES)}-{r.choice(TEXT_NAMES)}"]])
            beside = rest() if r.random() < 0.2 else ""
            tag = r.choice(["div", "div", "div", "article", "main", "section", "td"])
            page = f"<{tag}{attribute(names)}>{page}</{tag}>" if tag != "td" else f"<table><tr><td>{page}</td></tr></table>"
            page += beside
        yield f'<html data-label="text"><body>{"".join(rest() for _ in range(r.randint(0, 3)))}{page}{"".join(rest() for _ in range(r.randint(0, 3)))}</body></html>'


class ContentModel:
    """Each block element is article text (1) or the rest (0), given its evidence and its parent.

    A parent in state ``a`` and a child in state ``b`` are joined by the potential
    P(b | a) times P(clue | a, b) for each of the child's clues, all counted over
    :func:`labelled_pages`. A clue never seen there says nothing. The page as a whole
    counts as text, so what nothing speaks against is kept.
    """

    def __init__(self) -> None:
        pairs, seen = Counter(), defaultdict(Counter)
        for html in labelled_pages():
            nodes = PageTree(html).nodes
            for node in nodes[1:]:
                above = nodes[node.parent].label
                pair = (node.label if above is None else above, node.label)
                pairs[pair] += 1
                for clue in evidence(node):
                    seen[clue][pair] += 1
        self.turn = {(a, b): log((pairs[a, b] + 1) / (pairs[a, 0] + pairs[a, 1] + 2)) for a in (0, 1) for b in (0, 1)}
        self.clues = {clue: {p: log((n[p] + 0.05) / (pairs[p] + 1)) for p in self.turn} for clue, n in seen.items()}
        self.known: dict[tuple, tuple] = {}

    def potential(self, node: Node) -> tuple[float, float, float, float]:
        """For parent and child states 00, 01, 10 and 11; the largest is 1."""
        clues = tuple(c for c in evidence(node) if c in self.clues)
        if clues not in self.known:
            logs = [self.turn[p] + sum(self.clues[c][p] for c in clues) for p in ((0, 0), (0, 1), (1, 0), (1, 1))]
            self.known[clues] = tuple(exp(max(-30.0, x - max(logs))) for x in logs)
        return self.known[clues]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being article text, by messages up the tree and down again."""
        below = [[1.0, 1.0] for _ in nodes]  # product of the messages from a node's children
        up, edges = [(1.0, 1.0)] * len(nodes), [self.potential(n) for n in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            (p00, p01, p10, p11), (b0, b1) = edges[i], below[i]
            m0, m1 = p00 * b0 + p01 * b1, p10 * b0 + p11 * b1
            up[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
            above = below[nodes[i].parent]
            a0, a1 = above[0] * up[i][0], above[1] * up[i][1]
            above[0], above[1] = a0 / (a0 + a1), a1 / (a0 + a1)
        belief = [(0.0, 1.0)] + [(0.0, 0.0)] * (len(nodes) - 1)
        for i in range(1, len(nodes)):
            (p00, p01, p10, p11), above = edges[i], belief[nodes[i].parent]
            r0, r1 = above[0] / max(up[i][0], 1e-200), above[1] / max(up[i][1], 1e-200)
            b0, b1 = below[i][0] * (r0 * p00 + r1 * p10), below[i][1] * (r0 * p01 + r1 * p11)
            belief[i] = (b0 / (b0 + b1), b1 / (b0 + b1))
        return [b[1] / (b[0] + b[1]) for b in belief]


_model: list[ContentModel] = []


def main_text(html: str) -> str:
    """The article of one page: its text blocks in page order, one per line."""
    if not _model:
        _model.append(ContentModel())
    page = PageTree(html)
    article = _model[0].marginals(page.nodes)
    return "\n".join(text for node, text in page.blocks if article[node] >= 0.5)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each of ``pages`` (page_id, url, html).

    The whole page is parsed, broken markup included. A null or empty page, or
    one without an article, has the empty text. Character references are
    decoded, and white space within a block becomes one space. Repeated rows are
    read each; other columns are ignored.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py() or "") for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(read, "page_id long, url string, text string")
