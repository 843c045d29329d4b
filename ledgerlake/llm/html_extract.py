"""Main text of web pages: boosted trees judge DOM nodes, a tree-wide decoding settles them.

Every block element is described by the density of text in its subtree, the
words in its tag and attributes and in those around it, its depth and how it
compares with its siblings. Gradient-boosted trees give the chance that it holds main text. The
decoding then picks the likeliest set of nodes in which no kept node stands
inside a dropped one.

Pages carry no marks of what their main text is, so training pages are composed
from the texts of a sample of real ones: paragraphs go into an article, and
menus, notices, adverts, comments and the like are built around it, in many
layouts and namings. Those nodes' answers are known.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.html_tree import Node, parse
from ledgerlake.llm.samples import sample_rows
from ledgerlake.llm.tables import map_columns, read_table

#: Names by which page authors call parts of a page, by what the part is for.
NAMES = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc tabs pager pagination",
    "edge": "header masthead topbar footer bottom copyright legal colophon",
    "side": "aside sidebar widget related recommended popular trending tags archive",
    "notice": "notice cookie cookies consent banner alert popup modal newsletter subscribe gdpr disclaimer",
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion",
    "form": "form login signup register search contact",
    "comment": "comment comments reply replies discussion disqus respond",
    "share": "share sharing social follow",
    "main": "article main content post entry story body text page",
}
FAMILIES = {name: frozenset(words.split()) for name, words in NAMES.items()}
NAME_PARTS = re.compile(r"[a-z]+")
STOPS = re.compile(r"[.!?,;:]")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


@lru_cache(10_000)
def name_flags(names: tuple[str, ...]) -> tuple[float, ...]:
    """Which families of names stand in the tag, class, id and role of a node."""
    words = set(NAME_PARTS.findall(re.sub("([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()))
    return tuple(float(not words.isdisjoint(family)) for family in FAMILIES.values())


def node_features(nodes: list[Node]) -> list[tuple[float, ...]]:
    """One row of features for each node."""
    # Characters, linked characters, sentence marks, nodes and paragraphs in each subtree.
    totals = [[0, node.link_chars, 0, 1, node.tag == "p"] for node in nodes]
    for k in range(len(nodes) - 1, -1, -1):
        own = totals[k]
        for _, line in nodes[k].texts:
            own[0] += len(line)
            own[2] += len(STOPS.findall(line))
        if k:
            above = totals[nodes[k].parent]
            for i in range(5):
                above[i] += own[i]
    page_chars = totals[0][0] + 1
    rows, inherited, places = [], [], {}
    for k, node in enumerate(nodes):
        up = max(node.parent, 0)
        chars, links, stops, inside, paragraphs = totals[k]
        around, siblings = totals[up], len(nodes[up].children)
        place = places[up] = places.get(up, 0) + 1
        names = node.attributes
        flags = name_flags((node.tag, names.get("class", ""), names.get("id", ""), names.get("role", "")))
        margin, main = inherited[up] if k else (0.0, 0.0)
        rows.append((
            chars, chars / inside, links / (chars + 1), stops / (chars + 1), inside, paragraphs, node.depth,
            len(node.children), siblings, place / (siblings + 1), chars / (around[0] + 1), chars / page_chars,
            around[0] / around[3], around[1] / (around[0] + 1), around[4],
            node.tag == "p", node.tag in HEADINGS, node.tag == "li", margin, main, *flags,
        ))
        inherited.append((max(margin, *flags[:-1]), max(main, flags[-1])))
    return rows


def decode(nodes: list[Node], chance: np.ndarray) -> np.ndarray:
    """The likeliest choice of kept nodes in which the parent of every kept node is kept.

    Going up from the leaves, each node compares dropping its whole subtree
    with keeping itself and the best choice below each child. The page itself
    is always kept.
    """
    keep = np.log(np.clip(chance, 1e-6, 1)).tolist()
    drop = np.log(np.clip(1 - chance, 1e-6, 1)).tolist()
    for k in range(len(nodes) - 1, 0, -1):
        up = nodes[k].parent
        drop[up] += drop[k]
        keep[up] += max(keep[k], drop[k])
    kept = np.zeros(len(nodes), bool)
    kept[0] = True
    for k in range(1, len(nodes)):
        kept[k] = kept[nodes[k].parent] and keep[k] > drop[k]
    return kept


def page_text(nodes: list[Node], kept: np.ndarray) -> str:
    """Texts of the kept nodes in page order, one line for each block."""
    return "\n".join(line for _, line in sorted(text for node, own in zip(nodes, kept) if own for text in node.texts))


# Layouts of training pages: (tag, class or id) of each part, by family.
WRAPPERS = {
    "menu": ["nav", "div.nav", "ul.menu", "div.navbar-top", "nav.breadcrumb", "div.pagination"],
    "edge": ["header", "footer", "div.header", "div.footer", "div.site-header", "div.copyright"],
    "side": ["aside", "div.sidebar", "div.widget", "section.related", "div.popular-posts", "div.right"],
    "notice": ["div.cookie-notice", "div.notice", "div.banner", "section.newsletter", "div.consent", "div.alert"],
    "advert": ["div.ad", "div.ads", "aside.advert", "div.sponsored", "div.promo", "section.advertisement"],
    "form": ["form", "form.search", "div.login", "form.contact", "div.signup", "form.subscribe"],
    "comment": ["div.comments", "section.comments", "ol.comment-list", "div.discussion", "section.replies", "div.comment"],
    "share": ["div.share", "ul.social", "div.sharing", "div.follow", "p.share", "div.social-links"],
}
MAIN_WRAPPERS = ["article", "main", "div.content", "div.post", "div.entry-content", "section.story", "div.main", "div", "div.article-body"]


def element(name: str, inside: str, main: int) -> str:
    """An element with its answer in an attribute that no feature reads."""
    tag, _, style = name.partition(".")
    attribute = random.choice(["class", "id"]) if style else "lang"
    return f'<{tag} {attribute}="{style}" answer="{main}">{inside}</{tag}>'


def compose(paragraphs: list[str], others: list[str], seed: int) -> str:
    """A page whose main text is ``paragraphs``, with parts made of ``others`` around it."""
    random.seed(seed)

    def part(family: str) -> str:
        texts = random.choices(others, k=random.randint(1, 5))
        if family in ("menu", "share", "side") and random.random() < 0.8:
            inside = "".join(element("li", f"<a href='/'>{text[:random.randint(4, 40)]}</a>", 0) for text in texts)
        elif family == "comment" or random.random() < 0.4:
            inside = "".join(element(random.choice(["p", "div", "li"]), text, 0) for text in texts)
        else:
            inside = texts[0][:random.randint(20, 200)]
        return element(random.choice(WRAPPERS[family]), inside, 0)

    families = random.sample(sorted(WRAPPERS), k=random.randint(2, 7))
    cut = random.randint(0, len(families))
    body = [element(random.choice(["h2", "h3", "blockquote", "ul", "ol"]) if random.random() < 0.2 else "p", text, 1) for text in paragraphs]
    body = [re.sub(r"^(<[uo]l[^>]*>)(.*)(</[uo]l>)$", r"\1<li answer='1'>\2</li>\3", text, flags=re.DOTALL) for text in body]
    body.insert(0, element("h1", paragraphs[0][:60], 1))
    if random.random() < 0.3:  # a part may also stand inside the article
        body.insert(random.randint(1, len(body)), part(random.choice(["advert", "share", "side"])))
    main = element(random.choice(MAIN_WRAPPERS), "".join(body), 1)
    before, after = "".join(map(part, families[:cut])), "".join(map(part, families[cut:]))
    page = before + main + after
    if random.random() < 0.4:
        page = element(random.choice(["div", "div.page", "div.wrapper", "main"]), page, 1)
    return f"<body answer='1'>{page}</body>"


@dataclass(frozen=True)
class Training:
    """``pages``: pages sampled for their texts; ``layouts``: training pages made of each."""

    pages: int = 250
    layouts: int = 4
    trees: int = 12
    depth: int = 4


@dataclass
class NodeModel:
    """Boosted regression trees as arrays: feature, threshold, left and right child of each tree node, and leaf values."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    weights: list[float]

    def chance(self, features: np.ndarray) -> np.ndarray:
        margin = np.zeros(len(features))
        rows = np.arange(len(features))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            at = np.zeros(len(features), np.int64)
            while (inner := left[at] >= 0).any():
                below = features[rows, feature[at]] <= threshold[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            margin += weight * value[at]
        return 1 / (1 + np.exp(-2 * margin))


def tree_arrays(root) -> tuple:
    """Arrays of one fitted tree, read from its JVM nodes."""
    rows: list[list] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, 0.0, -1, -1, node.prediction()])
        if node.subtreeDepth() > 0:
            rows[at][:2] = node.split().featureIndex(), node.split().threshold()
            rows[at][2] = add(node.leftChild())
            rows[at][3] = add(node.rightChild())
        return at

    add(root)
    return tuple(np.array(column) for column in zip(*rows))


def train(pages: DataFrame, training: Training = Training()) -> NodeModel:
    """Fit the node classifier on pages composed from a bounded sample of ``pages`` (page_id, html)."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    def work(ids: list, pages: list) -> dict:
        features, answers = [], []
        texts = [[line for node in parse(page) for _, line in node.texts] for page in pages]
        others = [line for own in texts for line in own] or ["text"]
        for page, lines in zip(ids, texts):
            paragraphs = [line for line in lines if len(line) > 60] or ["text"]
            for layout in range(training.layouts):
                # Short articles and paragraphs are as much part of training as long ones.
                random.seed(page * training.layouts + layout)
                own = (paragraphs + random.choices(others, k=40))[:random.choice([1, 2, 3, 5, 10, 20, 40])]
                main = [text if random.random() < 0.7 else text[:random.randint(2, 50)] for text in own]
                nodes = parse(compose(main, others, page * training.layouts + layout))
                features += [list(map(float, row)) for row in node_features(nodes)[1:]]
                answers += [float(node.attributes.get("answer", 1)) for node in nodes[1:]]
        return {"features": features, "label": answers}

    usable = pages.where("html IS NOT NULL AND page_id IS NOT NULL").select("page_id", "html")
    sample = sample_rows(usable, "page_id", training.pages)
    rows = map_columns(sample, ["page_id", "html"], work, "features array<double>, label double")
    rows = rows.select(array_to_vector("features").alias("features"), "label").cache()
    try:
        if rows.isEmpty():
            return NodeModel([], [])
        fitted = GBTClassifier(maxIter=training.trees, maxDepth=training.depth, stepSize=0.5, seed=1).fit(rows)
    finally:
        rows.unpersist()
    return NodeModel([tree_arrays(tree._java_obj.rootNode()) for tree in fitted.trees], list(fitted.treeWeights))


def extract_text(pages: DataFrame, model: NodeModel) -> DataFrame:
    """Main text of each row of ``pages`` (page_id, url, html).

    A null or empty page, or one without main text, gives the empty string.
    Text outside any element is kept. Repeated rows each get their text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def work(ids: list, urls: list, pages: list) -> dict:
        texts = []
        for start in range(0, len(pages), 200):
            trees = [parse(page or "") for page in pages[start:start + 200]]
            chances = shared.value.chance(np.array([row for nodes in trees for row in node_features(nodes)], float))
            ends = np.cumsum([len(nodes) for nodes in trees])
            texts += [page_text(nodes, decode(nodes, own)) for nodes, own in zip(trees, np.split(chances, ends[:-1]))]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": list(map(len, texts))}

    return map_columns(pages, ["page_id", "url", "html"], work, "page_id long, url string, text string, n_chars long")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, folder, "pages")
    return extract_text(pages, train(pages))
