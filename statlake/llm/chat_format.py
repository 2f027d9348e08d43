r"""Formatting conversations for training with a template that can be read back exactly.

A conversation becomes one text, turn after turn:

    <|im_start|>role
    text<|im_end|>

The grammar has a deterministic parser: a turn begins at a start mark, its role ends
with the line, and its text at the end mark.  Each turn is rendered and parsed again.
Where the parser does not give back the same role and text, because the content
holds marks of the template itself, the conflicting content is escaped and the turn
is tried again, until it comes back identical.  An escape puts one more backslash
after the '<' of a mark and the parser takes one away, so any content survives, even
marks that were escaped before.

Only DataFrame functions are used, and a conversation is put together from turns that
are rendered already.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a new line in a role.
LINE = "<|im_line|>"
# What follows the '<' of a mark, with the backslashes of earlier escapes.
MARK = r"\\*\|im_(?:start|end|line)\|>"
TRAINED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    """``text`` with one more backslash in each mark of the template."""
    return F.regexp_replace(text, f"<({MARK})", r"<\\$1")


def unescape(text: Column) -> Column:
    """``text`` with one backslash less in each mark; undoes ``escape``."""
    return F.regexp_replace(text, rf"<\\({MARK})", "<$1")


def parse_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text, or NULL if it does not follow the grammar."""
    parts = F.split(formatted, r"<\|im_start\|>", -1)
    turns = F.slice(parts, 2, F.size(parts))
    well_formed = F.forall(turns, lambda t: t.contains("\n") & t.endswith(END + "\n") & (
        F.instr(t, END) == F.length(t) - len(END)))
    return F.when((parts[0] == "") & well_formed, F.transform(turns, lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.regexp_extract(t, r"(?s)^[^\n]*\n(.*)<\|im_end\|>\n$", 1)).alias("text"))))


def _rendered(role: Column, text: Column) -> Column:
    """The parts of a turn as they stand in the template: ``head``, ``text`` and ``tail``."""
    return F.struct(F.concat(F.lit(START), role, F.lit("\n")).alias("head"), text.alias("text"), F.lit(END + "\n").alias("tail"))


def render_turn(role: Column, text: Column) -> Column:
    """The first rendering of a turn that is parsed back to the same role and text: as it is, or with escapes."""
    escaped_role = F.replace(escape(role), F.lit("\n"), F.lit(LINE))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    return F.coalesce(*[
        F.when(parse_turns(F.concat(turn["head"], turn["text"], turn["tail"])) == source, turn)
        for turn in (_rendered(r, t) for r in (role, escaped_role) for t in (text, escape(text)))])


def format_conversations(turns: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """One row per conversation: conv_id and ``parts``, the pieces of its formatted text in order.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Each
    part has its ``text`` and ``loss``, true for the texts of ``trained_roles``,
    which a model is trained to write.  Turns are ordered by ``turn``, a NULL
    first; rows with the same number by role and text, repeated rows included.  A
    NULL role or text is empty.  Rows without a conv_id form one conversation,
    and an empty table gives none.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rendered = turns.select("conv_id", F.struct(
        "turn", render_turn(role, text).alias("rendered"), role.isin(*trained_roles).alias("loss")).alias("t"))

    def parts(turn: Column) -> Column:
        return F.array(*[F.struct(turn["rendered"][name].alias("text"), (turn["loss"] & F.lit(name == "text")).alias("loss"))
                         for name in ("head", "text", "tail")])

    return rendered.groupBy("conv_id").agg(F.flatten(F.transform(F.sort_array(F.collect_list("t")), parts)).alias("parts"))


def formatted_text(parts: Column | str) -> Column:
    """The formatted text of a conversation's parts."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def trained_texts(parts: Column | str) -> Column:
    """The texts under the loss mask, without escapes, as an array."""
    return F.transform(F.filter(parts, lambda p: p["loss"]), lambda p: unescape(p["text"]))
