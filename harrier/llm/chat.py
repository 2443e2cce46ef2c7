"""Chat formatting: turns to training text with per-segment loss flags, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written and which of them the model learns.

    Every control string starts with ``guard``.  Inside texts and role names a
    backslash is doubled and the guard is broken by a backslash, so control
    strings occur only where the template puts them.
    """

    turn_open: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_close: str = "<|end|>"
    guard: str = "<|"
    learned_roles: tuple[str, ...] = ("assistant",)
    # state after a turn -> roles that may follow; "" is the start of a conversation
    next_roles: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )
    final_roles: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """``text`` with no control string left in it."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    broken = template.guard[0] + "\\" + template.guard[1:]
    return F.replace(doubled, F.lit(template.guard), F.lit(broken))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _valid_order(turns: Column, template: ChatTemplate) -> Column:
    """Run the role state machine over the turns; false from the first turn that may not follow."""
    arrows = F.array(*[F.lit(f"{a}>{b}") for a, after in template.next_roles for b in after])
    end = F.aggregate(
        turns, F.lit(""),
        lambda state, turn: F.when(
            F.array_contains(arrows, F.concat(state, F.lit(">"), turn["role"])), turn["role"]
        ).otherwise(F.lit("?")),
    )
    return end.isin(*template.final_roles)


def format_conversations(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Format each conversation: (conv_id, valid, segments, formatted).

    ``turns`` has conv_id, turn, role, text.  Turns are ordered by number, ties
    by role and text; repeated turns are kept; a null role or text is empty.
    ``segments`` are (text, learn) pieces in order and ``formatted`` is their
    concatenation.  ``valid`` says whether the roles follow the template's
    state machine; conversations that do not are formatted all the same.  A
    conversation becomes one string, so it must fit into one row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, learn: Column) -> Column:
        return F.struct(text.alias("text"), learn.alias("learn"))

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(template.turn_open), escape(t["role"], template), F.lit(template.role_end))
        return F.array(
            segment(head, F.lit(False)),
            segment(escape(t["text"], template), t["role"].isin(*template.learned_roles)),
            segment(F.lit(template.turn_close), F.lit(False)),
        )

    cut = talks.select(
        "conv_id", _valid_order(F.col("turns"), template).alias("valid"),
        F.flatten(F.transform("turns", pieces)).alias("segments"),
    )
    return cut.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into its turns, an array of (role, text)."""
    chunks = F.split(formatted, _quoted(template.turn_close))
    return F.transform(
        F.slice(chunks, 1, F.size(chunks) - 1),
        lambda c: F.struct(
            unescape(F.substring_index(F.substring(c, len(template.turn_open) + 1, 2**31 - 1),
                                       template.role_end, 1)).alias("role"),
            unescape(F.substring_index(c, template.role_end, -1)).alias("text"),
        ),
    )


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def conversation_digests(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Digests of what the formatted text says, parsed back from it, to compare with the source turns."""
    parsed = formatted.select(
        "conv_id", "valid", "formatted", read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["learn"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid",
    )
