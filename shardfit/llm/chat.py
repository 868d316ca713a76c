r"""Chat transcripts from event logs, rendered for training.

A log holds events of conversations, ordered by a sequence number:

* ``start`` opens a message and gives its role;
* ``delta`` appends a streamed piece of text to it;
* ``edit`` replaces all its text so far;
* ``regenerate`` drops all its text so far; what follows builds it anew.

``reconstruct`` folds the events into final messages and ``render`` joins these
into one text per conversation, with the spans that count for the loss.
Reserved strings inside roles and texts get a backslash behind their first
character, and backslashes are doubled, so ``turns`` and ``loss_text`` read the
original text back.

Events are summed up per message before whole conversations are put together,
as one row each.  An event delivered twice counts once.  A null text is empty,
a message without ``start`` has an empty role, and a conversation without
events does not exist.  Messages keep the order of their first event; events
with equal numbers are ordered by kind (``start`` first), then text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around a turn: ``start`` role ``middle`` text ``end``."""

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    """Further control strings of the tokenizer that no text may contain."""
    trained: tuple[str, ...] = ("assistant",)
    """Roles whose text counts for the loss."""

    def __post_init__(self) -> None:
        marks = (self.start, self.middle, self.end)
        if len(set(marks)) < 3 or any(len(m) < 2 or "\\" in m for m in (*marks, *self.reserved)):
            raise ValueError("marks must differ, have two characters or more and no backslash")

    def escape(self, text: Column) -> Column:
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for mark in (self.start, self.middle, self.end, *self.reserved):
            text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
        return text

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"\\(\\?)", "$1")


def reconstruct(events: DataFrame) -> DataFrame:
    """Final messages: ``conversation``, ``message``, ``at``, ``role`` and ``text``.

    ``events`` has the columns ``conversation``, ``seq``, ``message``, ``kind``,
    ``role`` and ``text``.  ``at`` is the number of the message's first event.
    """
    order = F.when(F.col("kind") == "start", 0).when(F.col("kind") == "regenerate", 1).when(F.col("kind") == "edit", 2).otherwise(3)
    log = events.select("conversation", "message", "seq", order.alias("step"), "role", F.coalesce("text", F.lit("")).alias("text")).distinct()
    one = Window.partitionBy("conversation", "message")
    reset = F.max(F.when(F.col("step").isin(1, 2), F.struct("seq", "step", "text"))).over(one)
    last = log.withColumn("reset", reset)
    counts = (F.col("step") >= 2) & (F.col("reset").isNull() | (F.struct("seq", "step", "text") >= F.col("reset")))
    return last.groupBy("conversation", "message").agg(
        F.min("seq").alias("at"),
        F.coalesce(F.min_by("role", F.when(F.col("step") == 0, F.col("seq"))), F.lit("")).alias("role"),
        F.array_join(F.sort_array(F.collect_list(F.when(counts, F.struct("seq", "step", "text")))).getField("text"), "").alias("text"),
    )


def render(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``formatted`` and the ``loss`` spans (start and length in characters)."""
    order = Window.partitionBy("conversation").orderBy("at", "message")
    head = F.concat(F.lit(template.start), template.escape(F.col("role")), F.lit(template.middle))
    parts = messages.select("conversation", "at", "message", "role", head.alias("head"), template.escape(F.col("text")).alias("body"))
    parts = parts.withColumn("part", F.concat("head", "body", F.lit(template.end)))
    start = F.sum(F.length("part")).over(order) - F.length("part") + F.length("head")
    parts = parts.withColumn("span", F.when(F.col("role").isin(*template.trained), F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))))
    return parts.groupBy("conversation").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("at", "message", "part"))).getField("part"), "").alias("formatted"),
        F.sort_array(F.collect_list("span")).alias("loss"),
    )


def turns(formatted: Column, template: Template = Template()) -> Column:
    """Read roles and texts back from a rendered conversation."""
    pieces = F.filter(F.split(formatted, rf"\Q{template.end}\E"), lambda p: p != "")

    def one(piece: Column) -> Column:
        role = F.substring_index(piece, template.middle, 1)
        text = F.substring(piece, F.length(role) + len(template.middle) + 1, F.length(piece))
        role = F.substring(role, F.lit(len(template.start) + 1), F.length(role))
        return F.struct(template.unescape(role).alias("role"), template.unescape(text).alias("text"))

    return F.transform(pieces, one)


def loss_text(formatted: Column, loss: Column, template: Template = Template()) -> Column:
    """All text under the loss spans of a rendered conversation."""
    cut = lambda s: template.unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    return F.array_join(F.transform(loss, cut), "")
