"""Turn conversations into training text with a loss mask.

A message is a list of typed parts. A visitor writes text parts as they are and
puts an ordered placeholder in place of each image, audio clip or document,
whose reference and token count go into a side list. Marks of the template, and
control strings of other common templates, are escaped inside texts and can be
restored exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, functions as F

#: Control strings after their first character: ``<|...``, ``<s>``, ``</s>``, ``[INST]``, ``<<SYS>>`` and so on.
_CONTROL = r"(?=\|| ?/?s>|/?INST\]|</?SYS>>)"
_ESCAPE = re.compile(r"([<\[]\\*)" + _CONTROL)
_RESTORE = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(r"<\|turn ([^|]*)\|>\n(.*?)<\|end\|>\n", re.DOTALL)

PART = "struct<type:string,text:string,ref:string,units:double>"
FORMATTED = ("conv_id long, formatted string, loss array<struct<start:long,end:long>>, "
             "attachments array<struct<placeholder:string,type:string,ref:string,tokens:long>>")


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string."""
    return _ESCAPE.sub(r"\1\\", text)


def restore(text: str) -> str:
    """Undo ``escape``."""
    return _RESTORE.sub(r"\1", text)


class PartVisitor:
    """Flattens parts in order, one method for each type of part."""

    #: Tokens that one unit of a part expands to: an image tile, a second of audio, a page.
    TOKENS = {"image": 256, "audio": 25, "document": 800}

    def __init__(self):
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attach(self, part: dict) -> str:
        mark = f"<|{part['type']} {len(self.attachments)}|>"
        tokens = round(self.TOKENS[part["type"]] * (1 if part["units"] is None else part["units"]))
        self.attachments.append({"placeholder": mark, "type": part["type"], "ref": part["ref"], "tokens": tokens})
        return mark

    visit_image = visit_audio = visit_document = _attach

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"unknown type of part: {part['type']}")


def render(messages: list[dict]) -> tuple[str, list[dict], list[dict]]:
    """Formatted text, loss ranges in code points, and attachments of a conversation."""
    visitor, pieces, loss, size = PartVisitor(), [], [], 0
    for message in messages:
        role = message["role"] or ""
        head = f"<|turn {escape(role).replace('|', '&#124;')}|>\n"
        parts = message["parts"]
        body = "".join(map(visitor.visit, () if parts is None else parts))
        if role == "assistant":
            loss.append({"start": size + len(head), "end": size + len(head) + len(body)})
        pieces.append(f"{head}{body}<|end|>\n")
        size += len(pieces[-1])
    return "".join(pieces), loss, visitor.attachments


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, texts restored."""
    for role, body in _TURN.findall(formatted):
        yield restore(role.replace("&#124;", "|")), restore(body)


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation: formatted text, loss ranges and attachments.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    type (text, image, audio or document), text, reference and units (tiles,
    seconds, pages). Turns are ordered by number, equal ones by role and parts.
    Null parts are an empty message, null text is empty, a null type is text
    and an unknown one an error. The loss ranges cover the assistant's texts.
    """
    import pandas as pd

    def run(frames):
        for frame in frames:
            rows = [render([m.asDict(True) if hasattr(m, "asDict") else m for m in own]) for own in frame["messages"]]
            yield pd.DataFrame({"conv_id": frame["conv_id"], "formatted": [r[0] for r in rows],
                                "loss": [r[1] for r in rows], "attachments": [r[2] for r in rows]})

    return (messages.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", F.col("parts").cast(f"array<{PART}>").alias("parts")))).alias("messages"))
            .mapInPandas(run, FORMATTED))


def text_parts(messages: DataFrame, text_col: str = "text") -> DataFrame:
    """Plain-text messages as messages of one text part."""
    part = F.struct(F.lit("text").alias("type"), F.col(text_col).cast("string").alias("text"),
                    F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("units"))
    return messages.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_report(messages: DataFrame) -> DataFrame:
    """Digests of plain-text conversations, read back from their formatted text."""
    import hashlib

    import pandas as pd

    def run(frames):
        for frame in frames:
            rows = []
            for conv_id, formatted, loss in zip(frame["conv_id"], frame["formatted"], frame["loss"]):
                turns = list(parse(formatted))
                masked = "".join(restore(formatted[x["start"]:x["end"]]) for x in loss)
                rows.append((conv_id, len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(masked), hashlib.sha256(masked.encode()).hexdigest(), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return format_conversations(text_parts(messages)).select("conv_id", "formatted", "loss").mapInPandas(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
