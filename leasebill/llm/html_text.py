"""Main text of web pages by a tree-structured graphical model over their elements.

Every element is a node that is either content or boilerplate. What an element
looks like (tag, class words, share of link text, amount of text) speaks for
one or the other; potentials between parent and child carry that over the
tree. Messages passed from the leaves up and back down give each node its exact
marginal probability of being content. Both kinds of potentials are counted on
labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template iframe svg math head title select textarea button object".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
# An opening tag on the left ends an open one on the right, unless a tag in SCOPES lies between.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_ENDS |= {t: {"p"} for t in ("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol pre section table ul figure").split()}
SCOPES = frozenset("article aside section main nav header footer div table ul ol dl td th form body html figure "
                   "blockquote fieldset".split())
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "marks", "children", "chars", "linked")

    def __init__(self, tag: str, marks: tuple[str, ...] = ()):
        self.tag, self.marks, self.children = tag, marks, []
        self.chars = self.linked = 0


class TreeBuilder(HTMLParser):
    """The elements of a page as nodes, with text between them; tolerates missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def _leave_head(self):
        """Ends a head that has no end tag."""
        for k, node in enumerate(self.open):
            if node.tag == "head":
                del self.open[k:]
                break

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._leave_head()
        ends = _ENDS.get(tag)
        if ends:
            k = len(self.open) - 1
            while k > 0 and (self.open[k].tag in ends or self.open[k].tag not in SCOPES):
                if self.open[k].tag in ends:
                    del self.open[k:]
                k -= 1
        words = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        node = Node(tag, tuple(sorted(set(_WORDS.findall(words.lower())))) if words else ())
        if any(k == "hidden" for k, _ in attrs):
            node.marks += ("hidden",)
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                break
            if self.open[k].tag in SCOPES and tag in INLINE | {"p", "li"}:
                break

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self._leave_head()
        self.open[-1].children.append(data)


def page_tree(html: str) -> Node:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _elements(root: Node) -> list[tuple[Node, int]]:
    """Block elements in page order with the place of their parent; inline ones belong to their block."""
    found, stack = [], [(root, -1)]
    while stack:
        node, parent = stack.pop()
        here = len(found)
        found.append((node, parent))
        inner = [c for c in node.children if isinstance(c, Node)]
        while inner:
            child = inner.pop()
            if child.tag in UNSEEN:
                continue
            if child.tag in INLINE:
                inner += [c for c in child.children if isinstance(c, Node)]
            else:
                stack.append((child, here))
    return found


def _measure(root: Node) -> None:
    """Notes on every node the characters of text below it, and those of them inside links."""
    found = [(root, False)]
    for node, in_link in found:
        found += [(c, in_link or c.tag == "a") for c in node.children if isinstance(c, Node) and c.tag not in UNSEEN]
    for node, in_link in reversed(found):  # children come after their parents
        own = sum(len(c) for c in node.children if isinstance(c, str))
        inner = [c for c in node.children if isinstance(c, Node) and c.tag not in UNSEEN]
        node.chars, node.linked = own + sum(c.chars for c in inner), own * in_link + sum(c.linked for c in inner)


def features(node: Node) -> tuple[str, ...]:
    links = 0 if not node.linked else 1 + int(3 * node.linked / node.chars)
    return (f"tag {node.tag}", f"links {links}", f"length {min(4, int(math.log10(node.chars + 1)))}",
            *(f"word {w}" for w in node.marks))


class ContentModel:
    """Potentials of nodes and of parent-child pairs, as logarithms for (boilerplate, content)."""

    def __init__(self, pages: Iterable[tuple[str, str]]):
        """``pages``: pairs of html and the tag, class, id or role word that marks its content.

        Below such an element everything is content but what BOILERPLATE names.
        """
        seen, pairs = defaultdict(lambda: [0.02, 0.02]), {(a, b): 0.5 for a in (0, 1) for b in (0, 1)}
        totals = [1.0, 1.0]
        for html, mark in pages:
            root = page_tree(html)
            _measure(root)
            states: list[int] = []
            for node, parent in _elements(root):
                above = states[parent] if parent >= 0 else 0
                names = {node.tag, *node.marks}
                state = int((above or mark in names) and not names & BOILERPLATE)
                states.append(state)
                totals[state] += 1
                if parent >= 0:
                    pairs[above, state] += 1
                for f in features(node):
                    seen[f][state] += 1
        self.seen = {f: (math.log(a / totals[0]), math.log(b / totals[1])) for f, (a, b) in seen.items()}
        self.pairs = [[math.log(pairs[a, b] / (pairs[a, 0] + pairs[a, 1])) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, elements: list[tuple[Node, int]]) -> list[float]:
        """Each node's probability of being content, by one pass up the tree and one down."""
        (bb, bc), (cb, cc) = ([math.exp(v) for v in row] for row in self.pairs)
        own, sent = [], [(1.0, 1.0)] * len(elements)
        for node, _ in elements:
            a = b = 0.0
            for f in features(node):
                x, y = self.seen.get(f, (0.0, 0.0))
                a, b = a + x, b + y
            top = max(a, b)
            own.append((math.exp(a - top), math.exp(b - top)))
        for i in range(len(elements) - 1, 0, -1):  # children come after their parents
            a, b = own[i]
            up = (bb * a + bc * b, cb * a + cc * b)
            parent = elements[i][1]
            x, y = own[parent][0] * up[0], own[parent][1] * up[1]
            own[parent], sent[i] = (x / (x + y), y / (x + y)), up
        below = list(own)
        for i in range(1, len(elements)):
            a, b = below[elements[i][1]]
            a, b = a / sent[i][0], b / sent[i][1]
            x, y = own[i][0] * (a * bb + b * cb), own[i][1] * (a * bc + b * cc)
            below[i] = (x / (x + y), y / (x + y))
        return [b / (a + b) for a, b in below]


def _blocks(root: Node, content: dict[int, bool], inside: bool, out: list[list[str]]) -> None:
    """Text of content blocks in page order; a new block starts wherever a block element starts or ends."""
    open_nodes = [(iter(root.children), inside, False)]
    while open_nodes:
        children, inside, is_block = open_nodes[-1]
        for c in children:
            if isinstance(c, str):
                if inside:
                    out[-1].append(c)
            elif c.tag in INLINE:
                if c.tag == "br":
                    out[-1].append(" ")
                open_nodes.append((iter(c.children), inside, False))
                break
            elif c.tag not in UNSEEN:
                out.append([])
                open_nodes.append((iter(c.children), content.get(id(c), False), True))
                break
        else:
            open_nodes.pop()
            if is_block:
                out.append([])


def main_text(html: str | None, model: ContentModel) -> str:
    """The content blocks of a page, one per line; empty if the page has none."""
    if not html:
        return ""
    root = page_tree(html)
    _measure(root)
    elements = _elements(root)
    content = {id(node): p >= 0.5 for (node, _), p in zip(elements, model.marginals(elements))}
    out: list[list[str]] = [[]]
    _blocks(root, content, content[id(root)], out)
    return "\n".join(t for t in (_SPACE.sub(" ", "".join(b)).strip() for b in out) if t)


# Tags and class words of what is never main text.
BOILERPLATE = frozenset("""nav menu header footer aside sidebar form ad ads advert advertisement sponsored promo banner cookie
    cookies consent notice popup modal newsletter subscribe share social related recommended breadcrumb breadcrumbs pagination
    comment comments disqus respond copyright legal skip toolbar hidden dialog""".split())

_SENTENCE = "Words that make up a line of running text, long enough to be read as one. "


def example_pages() -> list[tuple[str, str]]:
    """Small labelled pages, made up for training: usual layouts around an article, and its usual company."""
    text, line = "<p>" + _SENTENCE * 4 + "</p>", f"<p>{_SENTENCE}</p>"
    links = "<ul>" + "<li><a href='/'>A link</a></li>" * 5 + "</ul>"
    article = f"<h1>A title of some words</h1>{line}{text}<h2>Part</h2><blockquote>{text}</blockquote><ul><li>{_SENTENCE}</li></ul>" \
              f"<figure><figcaption>Short</figcaption></figure><table><tr><td>1</td><td>cell</td></tr></table><pre>x = 1</pre>{text}"
    pages = []
    for opening, closing, mark in (("<article>", "</article>", "article"), ("<main>", "</main>", "main"),
                                   ("<div class='article'>", "</div>", "article"), ("<div id='content'>", "</div>", "content"),
                                   ("<div class='post'>", "</div>", "post"), ("<div class='entry'>", "</div>", "entry"),
                                   ("<section role='main'>", "</section>", "main"), ("<div class='story'>", "</div>", "story")):
        for word in sorted(BOILERPLATE):
            tag = word if word in ("nav", "header", "footer", "aside", "form", "menu", "dialog") else "div"
            other = f"<{tag} class='{word}'>{line}<div>{links}</div></{tag}>"
            pages.append((f"<body><header><div>{links}</div></header><nav>{links}</nav>{other}{opening}{article}{other}{closing}"
                          f"<aside>{line}</aside><footer><p>{_SENTENCE}</p></footer></body>", mark))
    return pages


def extract_main_text(pages: DataFrame, labelled: list[tuple[str, str]] | None = None) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages`` (page_id, url, html).

    Null or empty html gives an empty text. Repeated rows and null ids pass
    through; other columns are ignored. ``labelled`` replaces the pages that
    the model is trained on.
    """
    model = ContentModel(labelled or example_pages())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h, model) for h in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
