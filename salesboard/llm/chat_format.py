"""Conversations as training text, with a mask of what the model learns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesboard.llm.batches import BATCH_BYTES
from salesboard.llm.templates import Guard, Template

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = ("{% for turn in turns %}<s>[INST]{{ turn.role | guard }}[/INST]"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | guard }}{% endgeneration %}"
            "{% else %}{{ turn.text | guard }}{% endif %}</s>{% endfor %}")
TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)

SEGMENTS = "conversation long, segment long, formatted string, learned array<struct<start: int, end: int>>"
SEGMENT_TYPE = pa.schema([
    ("conversation", pa.int64()), ("segment", pa.int64()), ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _segment(pieces: list[tuple[str, bool]]) -> tuple[str, list[dict]]:
    """Joined text, and the ranges of it that the model learns to write."""
    at, spans = 0, []
    for text, learned in pieces:
        if learned and text:
            spans.append({"start": at, "end": at + len(text)})
        at += len(text)
    return "".join(text for text, _ in pieces), spans


def format_conversations(turns: DataFrame, template: str = TEMPLATE, controls: tuple[str, ...] = CONTROLS,
                         conversation: str = "conv_id") -> DataFrame:
    """Conversations in a chat template: ``conversation``, ``segment``,
    ``formatted`` and ``learned``.

    ``turns`` has ``turn``, ``role`` and ``text`` beside the conversation's
    integer id. Each turn gives one segment; a conversation's text is its
    segments joined in order, which lie next to each other in one partition.
    ``learned`` has the ranges of characters in the segment that the model
    learns to write. Tasks read sorted turns as a stream and hold no more than
    a batch of them, however long a conversation is.

    Null roles and texts count as empty. Turns without a number come first,
    turns of one number are in order of role and text, and repeated rows are
    repeated turns. Rows without a conversation id form one conversation.
    """
    Template(template, controls)  # a wrong template fails here, not in the tasks

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = Template(template, controls)
        rows, size, number = [], 0, 0
        turns = _rows(batches)
        before, current = None, next(turns, None)
        while current:
            after = next(turns, None)
            first, last = not before or before[0] != current[0], not after or after[0] != current[0]
            number = 0 if first else number + 1
            text, spans = _segment(ready.render(current[1], current[2], first, last))
            rows.append({"conversation": current[0], "segment": number, "formatted": text, "learned": spans})
            size += len(text)
            if size > BATCH_BYTES or len(rows) >= 10_000:
                yield pa.RecordBatch.from_pylist(rows, SEGMENT_TYPE)
                rows, size = [], 0
            before, current = current, after
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SEGMENT_TYPE)

    empty = F.lit("")
    return (turns.select(F.col(conversation).cast("long").alias("conversation"), "turn",
                         F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            .repartition("conversation").sortWithinPartitions("conversation", "turn", "role", "text")
            .select("conversation", "role", "text").mapInArrow(render, SEGMENTS))


def read_back(formatted: DataFrame) -> DataFrame:
    """What conversations formatted in ``TEMPLATE`` hold, read from their text:
    one row each with ``conv_id``, ``n_turns``, ``turns_sha256``,
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.

    The first digest is of role and text of every turn, a line break after
    each; the second is of all learned text, joined. Escapes are undone first,
    so that both can be compared with the source.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        last, started = None, False
        for conversation, segment, text, spans in _rows(batches):
            if segment == 0:
                if started:
                    done.append((last, count, turns.hexdigest(), chars, loss.hexdigest(), size))
                last, started, count, chars, size = conversation, True, 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
            for role, content in TURN.findall(text):
                turns.update(f"{Guard.unescape(role)}\n{Guard.unescape(content)}\n".encode("utf-8", "surrogatepass"))
                count += 1
            for span in spans:
                learned = Guard.unescape(text[span["start"]:span["end"]])
                loss.update(learned.encode("utf-8", "surrogatepass"))
                chars += len(learned)
            size += len(text)
            if len(done) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
                done = []
        if started:
            done.append((last, count, turns.hexdigest(), chars, loss.hexdigest(), size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
