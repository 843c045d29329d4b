"""Language identification by unigram word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass over its letters gives. The
piece probabilities are fitted by expectation maximisation, where the forward
and backward sums tell how often each piece is expected in the training words.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.samples import fold_of, sample_rows
from ledgerlake.llm.tables import map_columns, read_table

# An endless word is taken in parts, so that it cannot widen a whole lattice.
WORD = re.compile(r"[^\W\d_]{1,24}")
UNKNOWN = "und"
BASE = np.uint64(0x100000001B3)


def has_letter(word: str) -> bool:
    """``WORD`` also finds signs such as ² and ½, which count as numbers."""
    return word.isalpha() or any(map(str.isalpha, word))


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample: documents, and distinct words of each language."""

    documents: int = 4000
    words: int = 12_000
    rounds: int = 3


def word_marks(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of words as code points, one row per word with ``^`` before it, and their lengths."""
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    marks = np.zeros((len(texts), int(sizes.max(initial=1))), np.uint64)
    letters = np.frombuffer("".join("^" + text for text in texts).encode("utf-32-le"), "<u4")
    marks[np.arange(marks.shape[1]) < sizes[:, None]] = letters
    return marks, sizes


class Pieces:
    """A piece vocabulary that finds every piece of a word by hashing its letters."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        self.hashes = np.unique(np.array([self.hash(piece) for piece in pieces], np.uint64))

    @staticmethod
    def hash(piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * int(BASE) + ord(letter)) % 2**64
        return value

    def find(self, marks: np.ndarray, size: int) -> np.ndarray:
        """Number of the piece that starts at each place and has ``size`` letters; -1 if none."""
        wide = marks.shape[1] - size + 1
        value = np.zeros((len(marks), wide), np.uint64)
        for k in range(size):
            value = value * BASE + marks[:, k:k + wide]
        at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
        return np.where(self.hashes[at] == value, at, -1)


class Lattice:
    """All pieces of a list of words, ready for forward and backward sums."""

    def __init__(self, words: list[str], pieces: Pieces):
        self.marks, self.sizes = word_marks(words)
        self.longest = min(pieces.longest, self.marks.shape[1])
        self.found = [pieces.find(self.marks, size) for size in range(1, self.longest + 1)]

    def forward(self, table: np.ndarray) -> np.ndarray:
        """Sums over all segmentations of each prefix; the last row of ``table`` is for single unknown letters, or no piece."""
        count, wide = self.marks.shape
        sums = np.zeros((count, wide + 1, table.shape[1]))
        sums[:, 0] = 1
        for end in range(1, wide + 1):
            for size in range(1, min(end, self.longest) + 1):
                sums[:, end] += sums[:, end - size] * self.chance(table, size, end - size)
        return sums

    def chance(self, table: np.ndarray, size: int, start: int) -> np.ndarray:
        own = table[self.found[size - 1][:, start]]
        return own if size == 1 else np.where((self.found[size - 1][:, start] >= 0)[:, None], own, 0)

    def score(self, table: np.ndarray) -> np.ndarray:
        """Log probability of each word in each language."""
        return np.log(self.forward(table)[np.arange(len(self.sizes)), self.sizes] + 1e-300)

    def expected(self, table: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Expected piece counts of weighted words, for a table of one language."""
        sums = self.forward(table)[:, :, 0]
        count, wide = self.marks.shape
        back = np.zeros((count, wide + 1))
        back[np.arange(count), self.sizes] = 1
        steps = [(start, size) for start in range(wide - 1, -1, -1) for size in range(1, min(self.longest, wide - start) + 1)]
        for start, size in steps:
            back[:, start] += self.chance(table, size, start)[:, 0] * back[:, start + size]
        total = np.zeros(len(table))
        share = weights / np.maximum(back[:, 0], 1e-300)
        for start, size in steps:
            use = sums[:, start] * self.chance(table, size, start)[:, 0] * back[:, start + size] * share
            total += np.bincount(self.found[size - 1][:, start] % len(table), use, len(table))
        return total


def public_pieces(path: str) -> list[str]:
    """Lower-case letter pieces of a sentencepiece model; word starts are written ``^``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    raw = (model.id_to_piece(k).replace("▁", "^").lower() for k in range(model.get_piece_size()))
    return sorted({piece for piece in raw if re.fullmatch(r"\^?[^\W\d_]*", piece) and piece})


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    table: np.ndarray
    prior: np.ndarray


def fit(counts: dict[str, dict[str, int]], pieces: list[str], rounds: int) -> LanguageModel:
    """Fit the piece probabilities of each language to its word counts."""
    known = Pieces(pieces)
    languages = sorted(counts)
    table = np.zeros((len(known.hashes) + 1, len(languages)))
    for k, language in enumerate(languages):
        words = Lattice([*counts[language]], known)
        weights = np.array([*counts[language].values()], float)
        own = np.full((len(table), 1), 1 / len(table))
        for _ in range(rounds):
            # A little weight for each piece keeps unseen ones possible.
            own[:, 0] = words.expected(own, weights) + 0.01
            own /= own.sum()
        table[:, k] = own[:, 0]
    totals = np.array([sum(counts[language].values()) for language in languages], float)
    return LanguageModel(languages, known, table, np.log(totals / totals.sum()) if languages else totals)


class Scorer:
    """Scores texts with a model and remembers the words it has scored, up to a bound."""

    def __init__(self, model: LanguageModel, most: int = 400_000):
        self.model, self.most = model, most
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)), np.float32)

    def learn(self, texts: list[list[str]]) -> None:
        if len(self.known) > self.most:
            self.known, self.scores = {}, self.scores[:0]
        new = sorted({word for words in texts for word in words if word not in self.known}, key=len)
        parts = [self.scores]
        for start in range(0, len(new), 5000):  # words of like length share a lattice
            parts.append(Lattice(new[start:start + 5000], self.model.pieces).score(self.model.table).astype(np.float32))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate(parts)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text; ``und`` and 0 for a text without letters."""
        words = [[word for word in WORD.findall((text or "").lower()) if has_letter(word)] for text in texts]
        self.learn(words)
        out = []
        for own in words:
            if not own or not self.model.languages:
                out.append((UNKNOWN, 0.0))
                continue
            total = self.scores[[self.known[word] for word in own]].sum(0, dtype=float) + self.model.prior
            best = int(total.argmax())
            out.append((self.model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return out


def train(docs: DataFrame, vocabulary: str, training: Training = Training()) -> LanguageModel:
    """Fit on a bounded sample of rows of ``docs`` (doc_id, text, lang) with a language."""
    sample = sample_rows(docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang"), "doc_id", training.documents)
    words = (
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        .select("lang", F.explode(F.expr(r"regexp_extract_all(lower(text), '\\p{L}{1,24}', 0)")).alias("word"))
        .groupBy("lang", "word").count()
    )
    counts: dict[str, dict[str, int]] = {}
    for lang in sorted(row[0] for row in sample.select("lang").distinct().collect()):
        top = words.where(F.col("lang") == lang).orderBy(F.desc("count"), "word").limit(training.words)
        counts[lang] = {row["word"]: row["count"] for row in top.collect()}
    return fit({lang: own for lang, own in counts.items() if own}, public_pieces(vocabulary), training.rounds)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language and its probability for every row of ``docs`` (doc_id, text).

    Texts that are null or have no letters get ``und`` and 0. Repeated rows get
    equal results; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list[Scorer] = []

    def work(ids: list, texts: list) -> dict:
        if not scorers:
            scorers.append(Scorer(shared.value))
        found = scorers[0].predict(texts)
        return {"doc_id": ids, "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_columns(docs, ["doc_id", "text"], work, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = train(docs.where(fold_of("doc_id", 3) != 1), vocabulary)
    found = identify(docs, model)
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
