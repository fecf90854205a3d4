"""Formatting conversations for training, with a loss mask and a reversible template."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.functions.names import quoted


@dataclass(frozen=True)
class Template:
    """How turns are written, which roles are learned, and which role may follow which.

    A turn is ``begin`` role ``middle`` text ``end``. These marks, and ``reserved`` strings
    that other templates use as marks, are escaped inside roles and texts by a backslash
    after their first character (and one more where there are backslashes already).
    """

    begin: str = "<turn>"
    middle: str = "<text>"
    end: str = "</turn>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def _marks(self, escaped: bool) -> str:
        """A pattern of all marks with any backslashes after their first character."""
        rests: dict[str, list[str]] = {}
        for mark in (self.begin, self.middle, self.end, *self.reserved):
            rests.setdefault(mark[0], []).append(re.escape(mark[1:]))
        slashes = r"\\(\\*)" if escaped else r"(\\*)"
        return "|".join(f"(?<={re.escape(first)}){slashes}(?={'|'.join(more)})" for first, more in rests.items())

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marks(False), self._groups(r"\\"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._marks(True), self._groups(""))

    def _groups(self, added: str) -> str:
        """The backslashes found; only one group takes part in a match, the others are empty."""
        firsts = {mark[0] for mark in (self.begin, self.middle, self.end, *self.reserved)}
        return added + "".join(f"${k + 1}" for k in range(len(firsts)))


def format_conversations(turns: DataFrame, template: Template = Template(), id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role",
                         text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` and ``valid``.

    ``segments`` are the pieces of the formatted text in order, each with ``text`` and
    ``loss`` (whether the model learns it: the texts of learned roles). ``valid`` tells
    whether every role may follow the one before it; invalid conversations are formatted
    all the same. Turns are ordered by turn number (null first), then role and text; null
    roles and texts count as empty, and repeated rows as repeated turns. Rows with a null
    id form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col(quoted(turn_column)).alias("turn"),
                    F.coalesce(F.col(quoted(role_column)).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(quoted(text_column)).cast("string"), F.lit("")).alias("text"))
    talks = (turns.groupBy(F.col(quoted(id_column)).alias("id"))
             .agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    def written(t: Column) -> Column:
        """The segments of one turn."""
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.begin), template.escape(t["role"]), F.lit(template.middle))
        return F.array(piece(head, F.lit(False)),
                       piece(template.escape(t["text"]), t["role"].isin(*template.learned)),
                       piece(F.lit(template.end), F.lit(False)))

    steps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                      for a, after in template.follows.items() for b in after])
    state = F.struct(F.lit("").alias("role"), F.lit(True).alias("valid"))
    last = F.aggregate("turns", state, lambda s, t: F.struct(
        t["role"].alias("role"),
        (s["valid"] & F.array_contains(steps, F.struct(s["role"].alias("a"), t["role"].alias("b")))).alias("valid")))
    return (talks.select("id", F.flatten(F.transform("turns", written)).alias("segments"), last["valid"].alias("valid"))
            .select(F.col("id").alias(id_column), "segments",
                    F.concat_ws("", F.transform("segments", lambda s: s["text"])).alias("formatted"), "valid"))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    split = lambda text, mark: F.split(text, re.escape(mark))
    turns = F.transform(F.filter(split(formatted, template.end), lambda t: t != ""),
                        lambda t: split(t, template.middle))
    return F.transform(turns, lambda t: F.struct(
        template.unescape(F.substring(t[0], len(template.begin) + 1, 2**31 - 1)).alias("role"),
        template.unescape(t[1]).alias("text")))


def learned_text(segments: Column, template: Template = Template()) -> Column:
    """All text under the loss mask, in order, as it was before escaping."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: template.unescape(s["text"])))


def conversation_digests(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Format conversations and read turns and learned text back from the output, as digests."""
    back = format_conversations(turns, template).select(
        "conv_id", "valid", read_turns(F.col("formatted"), template).alias("turns"),
        learned_text(F.col("segments"), template).alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars", "valid")
