"""A forgiving reader of HTML that keeps block elements and the text that stands in them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg textarea select iframe object head title button".split())
# Elements that set text apart in a line of its own; all others flow with the text around them.
BLOCKS = frozenset(
    "html body article aside blockquote center details dialog dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# An open paragraph ends where a block begins; these end an open element of their own kind.
ENDS_OWN_KIND = frozenset("li dt dd tr td th".split())
HOLDS_ITEMS = frozenset("ul ol menu dl table".split())
EMPTY = frozenset("hr".split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)"
    # Quotes matter only where a value begins; elsewhere they are plain characters.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]*)|[^>=])*)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


@dataclass(slots=True)
class Node:
    """A block element. ``texts`` are its own texts, each with its place among all texts of the page."""

    tag: str
    attributes: dict[str, str]
    parent: int
    depth: int
    children: list[int] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    link_chars: int = 0


def parse(page: str) -> list[Node]:
    """Nodes in page order; the first is the page itself.

    Unclosed, crossed and stray tags are taken as browsers take them: a block
    ends an open paragraph, and an end tag closes what is open inside it. An end
    tag that matches nothing is ignored.
    """
    nodes = [Node("page", {}, -1, 0)]
    stack, text, places = [0], [], 0
    linked = False
    endless = set()  # hidden elements that nothing closes from here on
    at = 0

    def flush() -> None:
        nonlocal places
        if not text:
            return
        line = "".join(text)
        line = " ".join((html.unescape(line) if "&" in line else line).split())
        text.clear()
        if line:
            nodes[stack[-1]].texts.append((places, line))
            places += 1

    for found in MARKUP.finditer(page):
        start = found.start()
        if start < at:  # inside the content of a hidden element
            continue
        if start > at:
            text.append(page[at:start])
            if linked:
                nodes[stack[-1]].link_chars += start - at
        at = found.end()
        close, tag, attributes = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in HIDDEN and not close:
            if not attributes.endswith("/"):
                end = tag not in endless and re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                if not end:
                    endless.add(tag)
                if end or tag in ("script", "style"):
                    at = end.end() if end else len(page)
        elif tag == "a":
            linked = not close
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS or tag in EMPTY:
            flush()
            if close:
                for k in range(len(stack) - 1, 0, -1):
                    if nodes[stack[k]].tag == tag:
                        del stack[k:]
                        break
                continue
            if nodes[stack[-1]].tag == "p":
                stack.pop()
            if tag in ENDS_OWN_KIND:
                for k in range(len(stack) - 1, 0, -1):
                    if nodes[stack[k]].tag in HOLDS_ITEMS:
                        break
                    if nodes[stack[k]].tag == tag:
                        del stack[k:]
                        break
            if tag in EMPTY:
                continue
            named = {x[1].lower(): x[2] or x[3] or x[4] or "" for x in ATTRIBUTE.finditer(attributes)} if attributes else {}
            nodes[stack[-1]].children.append(len(nodes))
            nodes.append(Node(tag, named, stack[-1], len(stack)))
            stack.append(len(nodes) - 1)
    text.append(page[at:])
    flush()
    return nodes
