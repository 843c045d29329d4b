"""Packing of documents into training sequences of equal cost.

Attention makes the cost of a sequence grow with the square of each document's
length, besides a part that is linear in tokens. Sequences of equal length can
thus differ widely in cost. Documents go in descending length to the cheapest
sequence that still has room, which evens the cost out and leaves the short
documents to fill the gaps.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_columns, read_table, save_table

CAPACITY = 4096
END_OF_DOCUMENT = 2


@dataclass(frozen=True)
class Cost:
    """Relative cost of a piece of n tokens: ``linear * n + quadratic * n**2``."""

    linear: float = 1.0
    quadratic: float = 1 / 4096

    def of(self, tokens: np.ndarray) -> np.ndarray:
        return self.linear * tokens + self.quadratic * tokens.astype(float) ** 2


class WordTokenizer(dict):
    """Token ids of whole texts from a word-level BPE file, with a memory of words.

    The tokenizer lower-cases text, drops white space and never joins characters
    across it, so the ids of a text are those of its white-space-separated
    chunks, one after the other. It also sets letters apart from the marks that
    follow them. Each distinct chunk is thus encoded once; its ids are kept as
    little-endian unsigned 32-bit integers. The memory is emptied when it holds
    more than ``most`` chunks.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.most = most

    def encode(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
            self[""] = b""
        if "<|" not in text and LATIN(text):
            # In these letters Python and the tokenizer agree on lower case.
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, chunk: str) -> bytes:
        if LETTERS(chunk):
            ids = [token.id for token in self.model.tokenize(chunk.encode().decode("latin-1").translate(BYTE_LETTERS))]
        elif marked := MARKED(chunk):
            self[chunk] = found = self[marked[1]] + self[marked[2]]
            return found
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        self[chunk] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


LATIN = re.compile("[\x00-\xff]*").fullmatch
LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch
MARKED = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)").fullmatch


def byte_letters() -> dict[int, str]:
    """The visible character that byte-level BPE vocabularies write for each byte.

    Bytes that are visible Latin-1 characters stand for themselves; the others
    are numbered from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


BYTE_LETTERS = byte_letters()

_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer_at(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that its memory serves later tasks as well."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole texts, end each with the end token, and cut them at multiples of the capacity.

    A null or empty text is the end token alone.
    """
    def work(ids: list, texts: list) -> dict:
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        rows = []
        encode = tokenizer_at(tokenizer).encode
        for doc, text in zip(ids, texts):
            tokens = encode(text or "") + end
            total = len(tokens) // 4
            for start in range(0, total, capacity):
                own = tokens[4 * start:4 * (start + capacity)]
                rows.append((doc, start, len(own) // 4, zlib.crc32(own), total))
        names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")
        return dict(zip(names, map(list, zip(*rows)))) if rows else {name: [] for name in names}

    return map_columns(docs, ["doc_id", "text"], work, PIECES)


def assign(lengths: np.ndarray, capacity: int, cost: Cost) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must descend."""
    count = max(1, -(-int(lengths.sum()) // capacity))
    spent, room = np.zeros(count), np.full(count, capacity)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for k, (length, price) in enumerate(zip(lengths.tolist(), cost.of(lengths).tolist())):
        best = int(np.where(room >= length, spent, np.inf).argmin())
        if room[best] < length:
            best = len(room)
            spent, room = np.append(spent, 0.0), np.append(room, capacity)
        sequence[k], offset[k] = best, capacity - room[best]
        spent[best] += price
        room[best] -= length
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, cost: Cost = Cost(), together: int = 1000) -> DataFrame:
    """Assign pieces to sequences; adds ``sequence_id`` and ``offset``.

    Pieces are dealt at random to groups of about ``together`` sequences, which
    are packed side by side. The groups follow from the total token count, so
    their size stays the same however large the input is.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (capacity * together)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = assign(part["length"].to_numpy(), capacity, cost)
        part["sequence_id"] = part.pop("pack") * 2**32 + sequence
        return part.assign(offset=offset)

    dealt = pieces.withColumn("pack", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("pack").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, cost: Cost = Cost()) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row per piece of a document, with its place. Repeated rows are packed
    each; an empty table gives no rows; further columns are ignored.
    """
    return pack_pieces(save_table(cut_documents(docs, tokenizer, capacity)), capacity, cost)


def word_tokenizer_path() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer_path())
