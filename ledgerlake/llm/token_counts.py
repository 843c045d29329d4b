"""Token counts of whole texts, encoded in batches of about equal bytes.

Only lengths leave the Python workers, never the tokens. Long texts are cut
where a byte-level BPE tokenizer always starts a new word, so the counts of the
parts add up to the count of the whole text, while a worker holds the tokens of
one batch at a time.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_columns, read_table

LIMIT = 1024
PART_CHARS = 50_000
BATCH_CHARS = 500_000

# Letters of scripts that often do without white space, besides ASCII.
LETTER = "[A-Za-zА-яぁ-ゖァ-ヺ一-龥가-힣]"
# A word ends before white space, and between a letter and one of these marks.
# None of them occurs inside a special string such as <|endoftext|>.
WORD_END = re.compile(rf"(?<=\S)(?=[ \n])|(?<={LETTER})(?=[.,;:!?、。，！？])")


def parts_of(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut at the first word end after each ``size`` characters; without one it stays whole."""
    start = 0
    while len(text) - start > size and (found := WORD_END.search(text, start + size)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


@functools.lru_cache(maxsize=4)
def tokenizer_at(path: str):
    """One tokenizer per Python worker; tasks already keep all cores busy, so it runs in one thread."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


def count_tokens(texts: list[str], tokenizer, size: int = PART_CHARS, batch: int = BATCH_CHARS) -> list[int]:
    """The number of tokens of each text, without begin or end tokens."""
    counts = [0] * len(texts)
    owners, parts, waiting = [], [], 0

    def encode() -> None:
        for owner, found in zip(owners, tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            counts[owner] += len(found)

    for k, text in enumerate(texts):
        for part in parts_of(text, size):
            owners.append(k)
            parts.append(part)
            waiting += len(part)
            if waiting >= batch:
                encode()
                owners, parts, waiting = [], [], 0
    encode()
    return counts


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file (.json) that every
    executor can read. One row for each row of ``docs`` (doc_id, text), repeated
    ones included. A null text counts as empty: no bytes, no tokens. Special
    strings inside a text are one token each. Further columns are ignored, and
    an empty table gives no rows.
    """
    def work(ids: list, texts: list) -> dict:
        texts = [text or "" for text in texts]
        return {"doc_id": ids, "n_bytes": [len(text.encode()) for text in texts], "n_tokens": count_tokens(texts, tokenizer_at(tokenizer))}

    counts = map_columns(docs, ["doc_id", "text"], work, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), path)
