"""Chat transcripts as training text, with typed content and a loss mask.

A turn's content is a list of typed parts. A visitor flattens them in order:
text is escaped, and an image, a recording or a document becomes a numbered
placeholder, with its reference and the tokens it will expand to on record.
Control marks all start with "<|". Inside texts a backslash is put between the
two characters (one more, if some are there), so no text can pose as a mark,
and reading the transcript back gives every text as it was.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulus.session import ship_package

LEARNT_ROLE = "assistant"

_TURN = re.compile(r"<\|turn ((?:[^|]|\|(?!>))*)\|>(.*?)<\|end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class Flattener:
    """Visits the parts of a transcript in order and collects what they become."""

    attachments: list[tuple[str, str, int]] = field(default_factory=list)

    def visit(self, part: dict) -> str:
        """Part types without a method of their own are refused."""
        method = getattr(self, f"visit_{part['type']}", None)
        if method is None:
            raise ValueError(f"unknown content type {part['type']!r}")
        return method(part)

    def visit_text(self, part: dict) -> str:
        return escape(part.get("text") or "")

    def visit_image(self, part: dict) -> str:
        """One token per tile of 28 by 28 pixels, one at least."""
        tiles = math.ceil((part.get("width") or 1) / 28) * math.ceil((part.get("height") or 1) / 28)
        return self._attach("image", part, tiles)

    def visit_audio(self, part: dict) -> str:
        """25 tokens per second."""
        return self._attach("audio", part, math.ceil((part.get("seconds") or 0) * 25))

    def visit_document(self, part: dict) -> str:
        """500 tokens per page."""
        return self._attach("document", part, (part.get("pages") or 0) * 500)

    def _attach(self, kind: str, part: dict, tokens: int) -> str:
        self.attachments.append((kind, part.get("ref") or "", tokens))
        return f"<|{kind} {len(self.attachments) - 1}|>"


def format_turns(turns: Iterable[tuple[str | None, list[dict]]]) -> tuple[str, list[tuple[int, int]], list[tuple[str, str, int]]]:
    """The transcript, the character ranges to learn from, and the attachments (kind, reference, tokens)."""
    flattener, pieces, learnt, length = Flattener(), [], [], 0
    for role, parts in turns:
        head = f"<|turn {escape(role or '').replace('|', '|\\')}|>"
        body = "".join(flattener.visit(part) for part in parts)
        if role == LEARNT_ROLE:
            learnt.append((length + len(head), length + len(head) + len(body)))
        pieces.append(f"{head}{body}<|end|>")
        length += len(pieces[-1])
    return "".join(pieces), learnt, flattener.attachments


def read_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn, as they were before formatting; placeholders stay in the text."""
    for head, body in _TURN.findall(transcript):
        yield unescape(head.replace("|\\", "|")), unescape(body)


_FORMATTED = "conv_id long, transcript string, learnt array<struct<first:long,last:long>>, attachments array<struct<kind:string,ref:string,tokens:long>>"


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text, learnt, attached = format_turns((turn["role"], turn["content"]) for turn in row["turns"])
            out.append(
                {
                    "conv_id": row["conv_id"],
                    "transcript": text,
                    "learnt": [{"first": a, "last": b} for a, b in learnt],
                    "attachments": [{"kind": k, "ref": r, "tokens": n} for k, r, n in attached],
                }
            )
        pair = lambda *names: pa.list_(pa.struct([(n, pa.string() if n in ("kind", "ref") else pa.int64()) for n in names]))
        schema = pa.schema([("conv_id", pa.int64()), ("transcript", pa.string()), ("learnt", pair("first", "last")), ("attachments", pair("kind", "ref", "tokens"))])
        yield pa.RecordBatch.from_pylist(out, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One transcript per ``conv_id`` from rows of ``turn``, ``role`` and ``content`` (typed parts) or ``text``.

    Turns with equal numbers are ordered by role and text. A null text is
    empty, and rows without ``conv_id`` form one conversation.
    """
    ship_package(turns.sparkSession)
    content = F.col("content") if "content" in turns.columns else F.array(F.struct(F.lit("text").alias("type"), F.coalesce("text", F.lit("")).alias("text")))
    rows = turns.select("conv_id", F.struct("turn", "role", content.alias("content")).alias("row"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns")).mapInArrow(_format, _FORMATTED)


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what is read back from each transcript: all turns, and the text under the loss mask."""
    import hashlib

    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    kind = "struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>"

    @F.arrow_udf(kind)
    def read_back(transcript: pa.Array, learnt: pa.Array) -> pa.Array:
        out = []
        for text, ranges in zip(transcript.to_pylist(), learnt.to_pylist()):
            turns = list(read_turns(text))
            loss = "".join(unescape(text[span["first"] : span["last"]]) for span in ranges)
            out.append((len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array([row[k] for row in out], kind) for k, kind in enumerate(kinds)], names)

    return formatted.select("conv_id", read_back("transcript", "learnt").alias("r")).select("conv_id", "r.*")
