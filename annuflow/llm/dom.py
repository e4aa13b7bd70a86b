"""A small tolerant HTML parser that keeps what text extraction needs, and features of its nodes."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^'\">]++|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|data-part)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template textarea title svg iframe object head select".split())
#: A start tag in the first set ends an open element in the second one, unless one of the third lies between.
ENDS = [
    (frozenset("li".split()), frozenset("li".split()), frozenset("ul ol menu".split())),
    (frozenset("dt dd".split()), frozenset("dt dd".split()), frozenset("dl".split())),
    (frozenset("td th tr".split()), frozenset("td th".split()), frozenset("table".split())),
    (frozenset("tr".split()), frozenset("tr".split()), frozenset("table".split())),
]
#: Elements whose own text stands beside other blocks, so it is judged as a node of its own.
CONTAINERS = frozenset("html body div section main article header footer aside nav form td".split())
#: Sets of elements of which the innermost open one is looked up: for paragraphs, then for each line of ``ENDS``.
_SOUGHT = [CONTAINERS | {"p"}, *(ended | limits for _, ended, limits in ENDS)]

#: Feature groups of element names and of words in class, id and role attributes.
NAMES = [
    "article main", "section div", "nav menu", "ul ol dl", "li dt dd", "aside", "header", "footer", "form fieldset button label input",
    "p blockquote pre figure figcaption", "h1 h2 h3 h4 h5 h6", "table tbody tr td th", "html body", "#text",
]
WORDS = [
    "nav navbar navigation menu menubar breadcrumb breadcrumbs tabs toc skip",
    "header masthead topbar logo brand banner hero",
    "footer copyright legal colophon contentinfo bottom",
    "sidebar aside rail widget widgets complementary related recommended popular trending more",
    "cookie cookies consent gdpr notice alert popup modal overlay message warning disclaimer",
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner dfp adsense",
    "comment comments reply replies discussion disqus respond reader",
    "share sharing social follow newsletter subscribe signup login search form tags meta author byline",
    "article content post entry main story text body page prose markdown hentry",
]
_NAME = {name: i for i, group in enumerate(NAMES) for name in group.split()}
_WORD: dict[str, list[int]] = {}
for _i, _group in enumerate(WORDS):
    for _word in _group.split():
        _WORD.setdefault(_word, []).append(_i)
GROUPS = len(NAMES) + len(WORDS)
SIZE = 2 * GROUPS + 14


class Page:
    """The nodes of a page in document order and its text runs with the node and block they belong to."""

    def __init__(self, html: str):
        self.names, self.parents, self.marks, self.parts = ["#root"], [-1], [""], [""]
        self.runs: list[tuple[int, int, str]] = []
        self.linked: list[bool] = []
        self._parse(html)

    def _node(self, name: str, parent: int, attributes: str = "") -> int:
        marks, part = [], self.parts[parent]
        for found in ATTRIBUTE.finditer(attributes) if attributes else ():
            value = found[2] or found[3] or found[4] or ""
            if found[1].lower() == "data-part":
                part = value
            else:
                marks.append(value)
        self.names.append(name)
        self.parents.append(parent)
        self.marks.append(" ".join(marks).lower())
        self.parts.append(part)
        return len(self.names) - 1

    def _parse(self, html: str) -> None:
        # Open elements, with the node their text belongs to and the innermost open element of each sought set.
        stack: list[tuple[str, int, tuple[int, ...]]] = [("#root", 0, (0,) * len(_SOUGHT))]
        opened: Counter[str] = Counter()

        def end_from(depth: int) -> int:
            """Close the elements from ``depth`` on; gives the number of links among them."""
            names = [name for name, *_ in stack[depth:]]
            del stack[depth:]
            opened.subtract(names)
            return names.count("a")

        block = links = at = 0
        end = len(html)
        while at < end:
            tag = TAG.search(html, at)
            text = html[at : tag.start() if tag else end]
            if text and not text.isspace():
                name, node, _ = stack[-1]
                if name in CONTAINERS:
                    node = self._node("#text", node)
                self.runs.append((node, block, unescape(text) if "&" in text else text))
                self.linked.append(links > 0)
            elif text and self.runs and self.runs[-1][1] == block:
                self.runs.append((stack[-1][1], block, " "))
                self.linked.append(links > 0)
            if not tag:
                return
            at = tag.end()
            if tag[2] is None:
                continue
            name = tag[2].lower()
            inline = name in INLINE
            block += not inline
            if tag[1]:
                if opened[name] > 0:
                    links -= end_from(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
                continue
            if name == "br":
                self.runs.append((stack[-1][1], block, " "))
                self.linked.append(False)
            if name in RAW and not tag[3].endswith("/"):
                close = re.compile(f"</{re.escape(name)}\\s*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else end if name in ("script", "style") else at
                continue
            if name in VOID or tag[3].endswith("/") and inline:
                continue
            if not inline:
                open_p = stack[-1][2][0]
                if stack[open_p][0] == "p":
                    links -= end_from(open_p)
                for number, (starts, ended, _) in enumerate(ENDS, 1):
                    if name in starts:
                        found = stack[-1][2][number]
                        if stack[found][0] in ended:
                            links -= end_from(found)
            links += name == "a"
            plain = inline and not ATTRIBUTE.search(tag[3])
            _, node, inner = stack[-1]
            if not inline:
                inner = tuple(len(stack) if name in sought else at_depth for sought, at_depth in zip(_SOUGHT, inner))
            opened[name] += 1
            stack.append((name, node if plain else self._node(name, node, tag[3]), inner))

    def features(self) -> np.ndarray:
        """One row per node: its name and attribute groups, those of all nodes above it, its depth, the size and density
        of its subtree, and how it compares with its siblings."""
        n = len(self.names)
        rows = np.zeros((n, SIZE))
        parents = self.parents
        chars, linked, words, stops, nodes = (np.zeros(n) for _ in range(5))
        for (node, _, text), link in zip(self.runs, self.linked):
            chars[node] += len(text)
            linked[node] += len(text) * link
            words[node] += text.count(" ") + 1
            stops[node] += text.count(".") + text.count(",")
        depth, place, children = [0] * n, [0] * n, [0] * n
        for i in range(1, n):
            parent = parents[i]
            depth[i], place[i] = depth[parent] + 1, children[parent]
            children[parent] += 1
            if (group := _NAME.get(self.names[i])) is not None:
                rows[i, group] = 1
            if self.marks[i]:
                for word in re.findall(r"[a-z]+", self.marks[i]):
                    for group in _WORD.get(word, ()):
                        rows[i, len(NAMES) + group] = 1
            rows[i, GROUPS : 2 * GROUPS] = np.maximum(rows[parent, :GROUPS], rows[parent, GROUPS : 2 * GROUPS])
        for i in range(n - 1, 0, -1):
            for sums in (chars, linked, words, stops, nodes):
                sums[parents[i]] += sums[i]
            nodes[parents[i]] += 1
        up = np.array(parents)
        up[0] = 0
        total, siblings = max(1.0, chars[0]), np.maximum(1, np.array(children)[up])
        own = np.maximum(chars, 1)
        measures = (
            depth, np.log1p(chars), chars / total, linked / own, stops / own * 100, own / (nodes + 1), np.log1p(nodes),
            np.log1p(children), np.array(place) / siblings, np.log1p(siblings), chars / np.maximum(1, chars[up]),
            chars * siblings / np.maximum(1, chars[up]), linked[up] / np.maximum(1, chars[up]), chars / np.maximum(1, words),
        )
        rows[:, 2 * GROUPS :] = np.column_stack(measures)
        return rows

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept nodes: one block per paragraph-like element, white space joined, empty blocks left out."""
        blocks: dict[int, list[str]] = {}
        for node, block, text in self.runs:
            if kept[node]:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))
