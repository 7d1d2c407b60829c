"""Rebuild conversations from their event logs and render them as training text with a loss mask."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks of a turn, the role whose text is learned, and the control strings that no text may hold.

    ``controls`` must not hold a backslash, nor begin with their own ending.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    learned: str = "assistant"
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

    def escape(self, text: Column) -> Column:
        r"""Break every control string after its first character by ``\1``; a backslash becomes ``\0``."""
        text = F.replace(text, F.lit("\\"), F.lit("\\0"))
        return reduce(lambda x, c: F.replace(x, F.lit(c), F.lit(c[0] + "\\1" + c[1:])), self.controls, text)

    def unescape(self, text: Column) -> Column:
        for code, plain in (("\\1", ""), ("\\2", "\n"), ("\\0", "\\")):
            text = F.replace(text, F.lit(code), F.lit(plain))
        return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log: conv_id, message, role, text.

    ``events`` has conv_id, message (any sortable value that tells and orders a conversation's messages), seq (sortable),
    kind, role and text. In order of seq, ``delta`` appends its text, ``edit`` replaces all text so far, and
    ``regenerate`` discards it and begins anew with its own text. The role is that of the last event which
    has one. Null texts are empty; events of other kinds change nothing; repeated events count each time;
    events with equal seq follow by kind, role and text.

    Each message is folded by itself, so that a very long conversation is spread over many tasks.
    """
    event = F.struct("seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = (events.filter("kind in ('delta', 'edit', 'regenerate')").groupBy("conv_id", "message")
              .agg(F.sort_array(F.collect_list(event)).alias("log")))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    resets = F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1))
    live = F.slice("log", F.array_max(resets), F.size("log"))
    return folded.select("conv_id", "message", F.element_at(F.when(F.size(roles) > 0, roles), -1)["role"].alias("role"),
                         F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def render_conversations(messages: DataFrame, template: Template = Template()) -> DataFrame:
    """One training text for each conversation, in order of ``message``: conv_id and ``parts``.

    ``parts`` is an array of (text, loss): the whole text is their concatenation, and a part is under the loss
    mask if ``loss``, which holds for the texts of the learned role alone, without the marks around them.
    A null role is written as the empty one, a line break in a role as ``\\2``. Texts are escaped, so that marks stand only between turns.
    """
    role = F.replace(template.escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("\\2"))
    turn = F.struct("message", role.alias("role"), template.escape(F.coalesce("text", F.lit(""))).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    return turns.select("conv_id", F.flatten(F.transform("turns", lambda t: F.array(
        part(F.concat(F.lit(template.start), t["role"], F.lit("\n")), F.lit(False)),
        part(t["text"], t["role"] == template.learned),
        part(F.lit(template.end + "\n"), F.lit(False))))).alias("parts"))


def formatted(parts: str) -> Column:
    """The whole training text."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_text(parts: str, template: Template = Template()) -> Column:
    """All text under the loss mask, unescaped."""
    return template.unescape(F.array_join(F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: p["text"]), ""))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The (role, text) of every turn of a training text, as they were before rendering."""
    turns = F.slice(F.split(text, rf"\Q{template.end}\E\n"), 1, F.size(F.split(text, rf"\Q{template.end}\E\n")) - 1)
    return F.transform(turns, lambda t: F.struct(
        template.unescape(F.substring_index(F.replace(t, F.lit(template.start), F.lit("")), "\n", 1)).alias("role"),
        template.unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)$", 1)).alias("text")))
