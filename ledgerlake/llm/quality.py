"""Quality classifier trained on two views of a document that teach each other.

One classifier reads the content: which characters and words a text is made
of, how well it compresses and how its lines are laid out. The other reads only
what a crawler notes about a page: where it is from, its declared language and
its size. Each labels the unlabelled documents it is sure of for the other one, over
several rounds. Their answers are calibrated on rows neither has seen and
combined to score every document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.samples import LinearModel, fit_linear, sample_rows
from ledgerlake.llm.tables import map_columns, read_table

CHARACTERS = 128
SOURCES, LANGUAGES = 16, 8
CONTENT, PAGE = CHARACTERS + 10, SOURCES + LANGUAGES + 1


def content_view(text: str) -> np.ndarray:
    """Shares of ASCII characters, how varied words and word pairs are, compressibility and line layout."""
    data = np.frombuffer(text.encode(), np.uint8)
    shares = np.bincount(np.minimum(data, CHARACTERS - 1), minlength=CHARACTERS) / max(len(data), 1)
    words = text.split()
    count = max(len(words), 1)
    counts = Counter(words)
    lines = text.split("\n")
    packed = len(zlib.compress(data, 1)) / max(len(data), 1)
    return np.append(np.sqrt(shares), [
        packed, packed * np.log1p(len(text)), np.log1p(len(lines)), np.log1p(max(map(len, lines))), len(set(lines)) / len(lines),
        len(counts) / count, max(counts.values(), default=0) / count,
        len(set(zip(words, words[1:]))) / count, len(text) / count / 10, np.log1p(len(words)) / 5,
    ])


def page_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Origin, declared language and size."""
    out = np.zeros(PAGE)
    out[zlib.crc32((source or "").encode()) % SOURCES] = 1
    out[SOURCES + zlib.crc32((lang or "").encode()) % LANGUAGES] = 1
    out[-1] = np.log1p(len(text))
    return out


def both_views(texts, sources, langs) -> tuple[np.ndarray, np.ndarray]:
    """The content and page features of several documents."""
    content = [content_view(text) for text in texts]
    page = [page_view(*row) for row in zip(texts, sources, langs)]
    return np.array(content).reshape(-1, CONTENT), np.array(page).reshape(-1, PAGE)


@dataclass(frozen=True)
class CoTraining:
    """``labelled`` and ``unlabelled``: most documents of each kind in the training sample. In each of
    ``rounds``, a view passes on the answers it gives with ``sure`` probability,
    at most ``share`` of the unlabelled rows, most certain first."""

    labelled: int = 8_000
    unlabelled: int = 8_000
    rounds: int = 4
    sure: float = 0.95
    share: float = 0.1


@dataclass
class QualityModel:
    content: LinearModel
    page: LinearModel
    calibration: tuple[LinearModel, LinearModel]
    together: LinearModel

    def scores(self, content: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Calibrated probability of good quality by content, by page, and by both together."""
        one = self.calibration[0].margin(self.content.margin(content)[:, None])
        two = self.calibration[1].margin(self.page.margin(page)[:, None])
        return tuple(1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (one, two, self.together.margin(np.column_stack([one, two]))))


def co_train(views: list[np.ndarray], target: np.ndarray, settings: CoTraining) -> QualityModel:
    """Fit both views; ``target`` is 1 or 0 where a row is labelled and NaN elsewhere."""
    labelled = np.flatnonzero(~np.isnan(target))
    labelled = labelled[np.argsort(target[labelled], kind="stable")]  # both parts get both classes
    held, taught = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    known = [np.full(len(target), np.nan) for _ in views]
    for own in known:
        own[taught] = target[taught]
    free = np.flatnonzero(np.isnan(target))
    most = int(settings.share * len(free))

    def fitted(k: int) -> LinearModel:
        rows = np.flatnonzero(~np.isnan(known[k]))
        return fit_linear(views[k][rows], known[k][rows])

    models = [fitted(0), fitted(1)]
    for _ in range(settings.rounds):
        for k in (0, 1):
            other = known[1 - k]
            open_rows = free[np.isnan(other[free])]
            chance = models[k].probability(views[k][open_rows])
            sure = np.flatnonzero(np.maximum(chance, 1 - chance) >= settings.sure)
            sure = sure[np.argsort(-np.abs(chance[sure] - 0.5), kind="stable")][:most]
            other[open_rows[sure]] = chance[sure] > 0.5
        models = [fitted(0), fitted(1)]
    margins = [model.margin(view[held])[:, None] for model, view in zip(models, views)]
    calibration = tuple(fit_linear(margin, target[held]) for margin in margins)
    calibrated = np.column_stack([scale.margin(margin) for scale, margin in zip(calibration, margins)])
    return QualityModel(*models, calibration, fit_linear(calibrated, target[held]))


def train(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> QualityModel:
    """Fit on bounded samples of the labelled documents and of all others.

    Labels (doc_id, quality) are sampled first, so few labels among very many
    documents are all used. Without any label nothing speaks against a
    document: all of them score 0.5 and are kept.
    """
    texts = docs.where("text IS NOT NULL").select("doc_id")
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")).join(texts, "doc_id", "left_semi")
    marked = sample_rows(marked, "doc_id", settings.labelled)
    others = sample_rows(texts, "doc_id", settings.unlabelled)
    sample = marked.unionByName(others, allowMissingColumns=True).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = docs.select("doc_id", "text", "source", "lang").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")

    def work(ids: list, quality: list, texts: list, sources: list, langs: list) -> dict:
        return {
            "doc_id": ids, "quality": quality, "content": [content_view(text) for text in texts],
            "page": [page_view(*row) for row in zip(texts, sources, langs)],
        }

    seen = map_columns(
        rows, ["doc_id", "quality", "text", "source", "lang"], work,
        "doc_id long, quality int, content array<float>, page array<float>",
    ).toArrow().sort_by("doc_id")
    widths = {"content": CONTENT, "page": PAGE}
    views = [np.array(seen[name].to_pylist(), float).reshape(-1, width) for name, width in widths.items()]
    return co_train(views, seen["quality"].to_numpy().astype(float), settings)


SCORES = "doc_id long, content_score double, page_score double, score double, kept boolean"


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Quality of each row of ``docs`` (doc_id, text, source, lang); rows with a score of 0.5 or more are kept.

    A text that is null or has only white space scores 0. Repeated rows get
    equal scores; an empty table gives none; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(ids: list, texts: list, sources: list, langs: list) -> dict:
        full = [text or "" for text in texts]
        found = shared.value.scores(*both_views(full, sources, langs))
        some = np.array([bool(text.strip()) for text in full])
        one, two, both = (np.where(some, x, 0.0) for x in found)
        return {"doc_id": ids, "content_score": one, "page_score": two, "score": both, "kept": both >= 0.5}

    return map_columns(docs, ["doc_id", "text", "source", "lang"], work, SCORES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores and verdict for every document."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, train(docs, read_table(spark, folder, "labels")))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` whose quality score is 0.5 or more, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.Series:
        full = [text or "" for text in texts]
        _, _, both = shared.value.scores(*both_views(full, sources, langs))
        return pd.Series((both >= 0.5) & [bool(text.strip()) for text in full])

    return docs.where(good("text", "source", "lang"))
