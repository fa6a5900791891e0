"""Formats conversations into training text, with attachments as placeholders.

A turn is written as ``<turn:ROLE>BODY</turn>`` and a line feed. Its typed parts are
flattened in order: text is escaped (``&`` and ``<``), so that it can hold no
mark, and an image, audio clip or document leaves a placeholder such as
``<image/>``. The n-th placeholder belongs to the n-th attachment, which
records its reference and how many tokens it expands to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens per unit of an attachment: image pixels, seconds of audio, document pages.
TOKENS_PER_UNIT = {"image": 1 / 784, "audio": 12.5, "document": 1500.0}
LEARNT_ROLE = "assistant"
OPEN, CLOSE = "<turn:", "</turn>\n"

_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escaped(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), _ESCAPES, F.coalesce(text, F.lit("")))


def unescaped(text: Column) -> Column:
    return reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(_ESCAPES), text)


def text_part(text: Column) -> Column:
    """A message's parts when it is plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units")))


def _visited(part: Column) -> Column:
    """What a part leaves in the text. A kind without a rule counts as text."""
    return F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<"), part["kind"], F.lit("/>"))) \
        .otherwise(escaped(part["text"]))


def _attachment(part: Column) -> Column:
    rate = reduce(lambda c, k: c.when(part["kind"] == k, TOKENS_PER_UNIT[k]), TOKENS_PER_UNIT, F.when(F.lit(False), 0.0))
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    F.ceil(F.coalesce(part["units"], F.lit(0.0)) * rate).alias("tokens"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation of ``messages`` (conv_id, turn, role, and ``parts`` or ``text``).

    Returns conv_id, n_turns, formatted, loss_mask (spans of ``formatted`` in
    code points, end exclusive, that hold what the assistant says),
    attachments and attachment_tokens. Turns are ordered by turn, then role,
    then body; repeated rows are turns of their own. Null text and roles count
    as empty; rows with a null conv_id form one conversation. A conversation is
    one output value and so has to fit a row.
    """
    parts = F.col("parts") if "parts" in messages.columns else text_part(F.col("text"))
    parts = F.coalesce(parts, F.array().cast("array<struct<kind:string,text:string,ref:string,units:double>>"))
    role = F.coalesce("role", F.lit(""))
    turns = messages.select("conv_id", "turn", role.alias("role"), parts.alias("parts")).select(
        "conv_id", "turn", "role", F.concat(F.lit(OPEN), escaped(F.col("role")), F.lit(">")).alias("head"),
        F.array_join(F.transform("parts", _visited), "").alias("body"),
        F.transform(F.filter("parts", lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), _attachment).alias("attached"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    length = F.length("head") + F.length("body") + len(CLOSE)
    placed = turns.withColumns({"place": F.row_number().over(order),
                                "end": F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0))})
    body_end = F.col("end") - len(CLOSE)
    span = F.struct((body_end - F.length("body")).alias("start"), body_end.alias("end"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "place", F.concat("head", "body", F.lit(CLOSE)).alias("marked"),
        F.when(F.col("role") == LEARNT_ROLE, span).alias("learnt"), "attached"))).alias("t"))
    attachments = F.flatten("t.attached")
    return whole.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.array_join("t.marked", "").alias("formatted"),
        F.filter("t.learnt", lambda s: s.isNotNull()).alias("loss_mask"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    marked = F.filter(F.split(formatted, CLOSE, -1), lambda m: m != "")
    return F.transform(marked, lambda m: F.struct(
        unescaped(F.substring_index(F.substr(m, F.lit(len(OPEN) + 1)), ">", 1)).alias("role"),
        unescaped(F.substr(m, F.instr(m, ">") + 1)).alias("text")))


def learnt_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, in order, unescaped."""
    return F.array_join(F.transform(loss_mask, lambda s: unescaped(
        F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")
