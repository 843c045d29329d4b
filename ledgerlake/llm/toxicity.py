"""Toxicity from a lexicon that also matches misspelled terms, weighed by context.

The lexicon is a trie. A Levenshtein automaton walks it together with a word,
so one pass over the word's letters finds every term within one edit. The
product of the two is turned into a deterministic automaton as words visit it;
most words leave it after a few letters. The words around a hit decide how much
it counts: an insult inside quotation marks or after a reporting verb is a
quotation, one next to an address is abuse.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.samples import LinearModel, fit_linear, fold_of, sample_rows
from ledgerlake.llm.tables import map_columns, read_table, save_table

TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
QUOTES = frozenset("\"“”„«»")
REPORTS = frozenset("said says called wrote quoted quote dijo dice sagte sagt schrieb dit écrit".split())
ADDRESSES = frozenset("you your du dein dich tu tú eres usted vous toi es".split())
AROUND = 8
FUZZY_FROM = 5


class FuzzyLexicon:
    """Terms with weights, matched exactly or, from ``FUZZY_FROM`` letters on, with one edit."""

    def __init__(self, terms: dict[str, float]):
        self.weights = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[node] = term
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.hits: list[tuple[str, int] | None] = []
        self.start = self.state({(0, 0)})

    def state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of (trie node, edits so far); terms may lack a letter, so its children join at one edit."""
        places = places | {(child, 1) for node, edits in places if edits == 0 for child in self.children[node].values()}
        places = frozenset(place for place in places if place[1] == 0 or (place[0], 0) not in places)
        if not places:
            return -1
        if places not in self.states:
            self.states[places] = len(self.members)
            self.members.append(places)
            self.steps.append({})
            found = [
                (edits, self.ends[node]) for node, edits in places
                if node in self.ends and (edits == 0 or len(self.ends[node]) >= FUZZY_FROM)
            ]
            self.hits.append(min(found)[::-1] if found else None)
        return self.states[places]

    def follow(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.members[state]:
            below = self.children[node]
            if letter in below:
                places.add((below[letter], edits))
            if edits == 0:
                places.add((node, 1))
                places.update((child, 1) for child in below.values())
        self.steps[state][letter] = step = self.state(places)
        return step

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edits, or None."""
        state = self.start
        for letter in word:
            step = self.steps[state].get(letter)
            state = self.follow(state, letter) if step is None else step
            if state < 0:
                return None
        return self.hits[state]


def context_score(tokens: list[str], at: int) -> float:
    """How much a hit counts: 1 by itself, less in a quotation or report, more beside an address."""
    before, after = tokens[max(at - AROUND, 0):at], tokens[at + 1:at + 1 + AROUND]
    score = 1.0
    if not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after):
        score *= 0.2
    if not REPORTS.isdisjoint(before):
        score *= 0.5
    if not ADDRESSES.isdisjoint(before[-3:]):
        score *= 1.5
    return score


class Detector:
    """Turns texts into features with a lexicon; remembers which words are no hits, up to a bound."""

    def __init__(self, terms: dict[str, float], most: int = 500_000):
        self.lexicon, self.most = FuzzyLexicon(terms), most
        self.clean: set[str] = set()

    def features(self, text: str | None) -> tuple[float, ...]:
        """Sums of exact and of misspelled hits, the strongest hit, and hits per word, all weighed by context."""
        tokens = TOKEN.findall((text or "").lower())
        exact = fuzzy = top = 0.0
        if len(self.clean) > self.most:
            self.clean.clear()
        suspects = set(tokens).difference(self.clean)
        found = {token: hit for token in suspects if (hit := self.lexicon.match(token))}
        self.clean.update(suspects.difference(found))
        if found:
            for at, token in enumerate(tokens):
                if token in found:
                    term, edits = found[token]
                    weight = self.lexicon.weights[term] * context_score(tokens, at)
                    exact, fuzzy = (exact, fuzzy + weight) if edits else (exact + weight, fuzzy)
                    top = max(top, weight / (1 + edits))
        return float(np.log1p(exact)), float(np.log1p(fuzzy)), top, (exact + fuzzy) / (len(tokens) + 10)


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample and rules for learned terms.

    ``documents``: labelled rows used. A term must stand in ``least`` toxic
    texts and be ``odds`` times as frequent there as elsewhere; the best
    ``terms`` are kept.
    """

    documents: int = 20_000
    least: int = 3
    odds: float = 20.0
    terms: int = 2000


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    linear: LinearModel


def learn_terms(labelled: DataFrame, training: Training) -> dict[str, float]:
    """Terms typical of toxic texts, each with its log odds."""
    flags = labelled.agg(F.count_if(F.expr("toxic = 1")), F.count("*")).first()
    toxic, clean = flags[0], flags[1] - flags[0]
    words = labelled.select("toxic", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)"))).alias("word"))
    odds = (F.col("bad") + F.lit(0.5)) / (F.col("good") + F.lit(0.5)) * F.lit((clean + 1) / (toxic + 1))
    rows = (
        words.groupBy("word").agg(F.count_if(F.expr("toxic = 1")).alias("bad"), F.count_if(F.expr("toxic = 0")).alias("good"))
        .where(f"bad >= {training.least} AND length(word) >= 3").withColumn("odds", odds)
        .where(f"odds >= {training.odds}").orderBy(F.desc("odds"), "word").limit(training.terms).collect()
    )
    return {row["word"]: float(np.log(row["odds"])) for row in rows}


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Learn terms on two thirds of a bounded labelled sample and their weights on the rest."""
    sample = sample_rows(labels.where("toxic IS NOT NULL").select("doc_id", "toxic"), "doc_id", training.documents)
    rows = save_table(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text IS NOT NULL"))
    third = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3))
    terms = learn_terms(rows.where(third > 0), training)
    detector: list[Detector] = []

    def work(toxic: list, texts: list) -> dict:
        if not detector:
            detector.append(Detector(terms))
        return {"toxic": toxic, "features": [detector[0].features(text) for text in texts]}

    seen = map_columns(rows.where(third == 0), ["toxic", "text"], work, "toxic int, features array<double>").collect()
    features = np.array([row["features"] for row in seen], float).reshape(-1, 4)
    return ToxicityModel(terms, fit_linear(features, np.array([row["toxic"] for row in seen], float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each row of ``docs`` (doc_id, text) is toxic.

    Null and empty texts have no hits and get the low score of a text without
    any. Repeated rows get equal scores; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    detector: list[Detector] = []

    def work(ids: list, texts: list) -> dict:
        if not detector:
            detector.append(Detector(shared.value.terms))
        features = np.array([detector[0].features(text) for text in texts], float).reshape(-1, 4)
        return {"doc_id": ids, "score": shared.value.linear.probability(features).tolist()}

    return map_columns(docs, ["doc_id", "text"], work, "doc_id long, score double")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where(fold_of("doc_id", 5) != 0))
    held_out = (fold_of("doc_id", 5) == 0).alias("held_out")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)
