"""Chat formatting of messages whose content is a list of typed parts.

A visitor walks the parts of a message in order. Text is escaped; an image,
audio clip or document becomes a numbered placeholder, with its reference and
the number of tokens it will expand to recorded beside the text. The result
carries a loss mask over what the assistant wrote, and ``read_back`` recovers
roles and texts from the formatted string alone.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import map_columns

#: Content of a message: ``size`` counts pixels of the longer side of an image,
#: seconds of audio, or pages of a document; ``text`` is used by text parts.
PARTS = "array<struct<kind: string, text: string, uri: string, size: double>>"

# Token counts of attachments up to this size fit a long.
LARGEST_SIZE = 1e9

TURN_START, ROLE_END, TURN_END = "<|turn|>", "<|says|>", "<|end|>"

# What a chat model may read as control: this template's own marks, and the
# sentence, instruction and system marks of common templates.
CONTROL = r"\||s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>"
TO_ESCAPE = re.compile(rf"([<\[]\\*)(?={CONTROL})")
ESCAPED = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")
TURN = re.compile(
    re.escape(TURN_START) + "(.*?)" + re.escape(ROLE_END) + "(.*?)" + re.escape(TURN_END), re.DOTALL
)


def escape(text: str) -> str:
    """Put one more backslash inside every control string, so that none is left."""
    return TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Exact inverse of ``escape``."""
    return ESCAPED.sub(r"\1", text)


def size_of(part: dict) -> float:
    """The size of an attachment; a missing, negative or endless one says nothing and counts as 0."""
    size = part["size"] or 0.0
    return size if 0 < size < LARGEST_SIZE else 0.0


@dataclass(frozen=True)
class Expansion:
    """How many tokens an attachment takes in the model's input."""

    image_patch: int = 32
    audio_per_second: float = 25.0
    document_per_page: int = 512


@dataclass
class PartVisitor:
    """Flattens parts into text with placeholders; one visitor serves one conversation."""

    expansion: Expansion = Expansion()
    attachments: list[dict] = field(default_factory=list)

    def flatten(self, parts: list[dict | None]) -> str:
        """The text that stands for the parts of a message.

        Neighbouring texts are escaped as one, or they could form a control
        string together. Null parts are left out; a part without kind is text.
        """
        out = []
        for is_text, group in groupby(filter(None, parts), lambda part: (part["kind"] or "text") == "text"):
            out.append(escape("".join(part["text"] or "" for part in group)) if is_text else "".join(map(self.visit, group)))
        return "".join(out)

    def visit(self, part: dict) -> str:
        """The placeholder of an attachment. One of an unknown kind is a ``file``, whatever its kind says."""
        return getattr(self, f"visit_{part['kind']}", self.visit_file)(part)

    def visit_image(self, part: dict) -> str:
        side = math.ceil(size_of(part) / self.expansion.image_patch)
        return self.attach("image", part, side * side)

    def visit_audio(self, part: dict) -> str:
        return self.attach("audio", part, math.ceil(size_of(part) * self.expansion.audio_per_second))

    def visit_document(self, part: dict) -> str:
        return self.attach("document", part, math.ceil(size_of(part)) * self.expansion.document_per_page)

    def visit_file(self, part: dict) -> str:
        return self.attach("file", part, 1)

    def attach(self, kind: str, part: dict, tokens: int) -> str:
        """Record an attachment, which takes one token at least, and return its placeholder."""
        number = len(self.attachments)
        self.attachments.append({"number": number, "kind": kind, "uri": part["uri"], "tokens": max(tokens, 1)})
        return f"<|{kind}:{number}|>"


def format_conversation(turns: list[dict], expansion: Expansion = Expansion()) -> tuple[str, list[dict], list[dict]]:
    """Formatted text, loss spans (start and end in code points) and attachments of ordered turns."""
    visitor = PartVisitor(expansion)
    pieces, spans, at = [], [], 0
    for turn in turns:
        head = TURN_START + escape(turn["role"] or "") + ROLE_END
        body = visitor.flatten(turn["parts"] or [])
        if turn["role"] == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        pieces.append(head + body + TURN_END)
        at += len(pieces[-1])
    return "".join(pieces), spans, visitor.attachments


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts in order; attachments stay as placeholders."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


FORMATTED = (
    "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<number: long, kind: string, uri: string, tokens: long>>"
)


def format_chats(messages: DataFrame, expansion: Expansion = Expansion()) -> DataFrame:
    """One row per conversation from messages (conv_id, turn, role, parts).

    Turns are ordered by number, equal numbers by role and content; repeated
    rows stay. Rows without conversation id form one conversation; a null role
    or text is empty. Further columns are ignored, and an empty table gives no
    rows. A conversation is one training text, so its turns meet in
    one row.
    """
    turn = F.struct("turn", "role", F.col("parts").cast(PARTS).alias("parts"))
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def work(ids: list, chats: list) -> dict:
        done = [format_conversation(turns, expansion) for turns in chats]
        return {
            "conv_id": ids, "formatted": [x[0] for x in done],
            "loss_spans": [x[1] for x in done], "attachments": [x[2] for x in done],
        }

    return map_columns(chats, ["conv_id", "turns"], work, FORMATTED)


def as_parts(text: str = "text"):
    """A plain text column as a list of one text part."""
    null = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), F.col(text).alias("text"), null.alias("uri"), null.alias("size"))).cast(PARTS)


def digest_chats(chats: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of formatted conversations, read back from their text and loss spans."""
    import hashlib

    def sha(text: str) -> str:
        # Lone surrogates cannot come from a Spark string, so encoding never fails.
        return hashlib.sha256(text.encode()).hexdigest()

    def work(ids: list, texts: list, spans: list) -> dict:
        turns = [read_back(text) for text in texts]
        learned = [
            "".join(unescape(text[span["start"]:span["end"]]) for span in own) for text, own in zip(texts, spans)
        ]
        return {
            "conv_id": ids,
            "n_turns": [len(x) for x in turns],
            "turns_sha256": [sha("".join(f"{role}\n{text}\n" for role, text in x)) for x in turns],
            "loss_chars": [len(x) for x in learned],
            "loss_sha256": [sha(x) for x in learned],
            "formatted_chars": [len(x) for x in texts],
        }

    return map_columns(
        chats, ["conv_id", "formatted", "loss_spans"], work,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
