"""Conversations as training text, with a template that can always be read back.

A turn is written as ``<s>role<t>text</s>``.  In a role or text each ``<`` of one of these marks gets a
backslash, and one more where there are some already, which the parser takes off again.  No text can thus open or
close a turn.  Each conversation is parsed again when it is written, and must give its own turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A mark, with any number of backslashes that escape it.
MARK = r"<(\\*(?:s|t|/s)>)"
ESCAPED_MARK = r"<\\(\\*(?:s|t|/s)>)"
TURN = r"(?s)<s>(.*?)<t>(.*?)</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARK, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED_MARK, "<$1")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as ``array<struct<role: string, text: string>>``."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The original text under the loss mask ``spans`` of a formatted text."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["begin"] + 1, s["end"] - s["begin"]))), "")


def format_conversations(
    turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text", learned: str = "assistant"
) -> DataFrame:
    """One row for each conversation: ``<id_column>``, ``formatted string`` and ``loss_spans``.

    ``loss_spans array<struct<begin: int, end: int>>`` is the loss mask: where the texts of role
    ``learned`` lie in ``formatted``, in characters.  Turns are in the order of ``turn_column``, nulls
    first; turns with equal numbers, repeated rows included, follow by role and text.  Null
    roles and texts are empty, and turns with a null id make up one conversation.
    """
    rows = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    render = lambda role, text: F.concat(F.lit("<s>"), role, F.lit("<t>"), text, F.lit("</s>"))
    rendered = rows.withColumns({"shown_role": escape(F.col("role")), "shown_text": escape(F.col("text"))})
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    size = F.length("shown_role") + F.length("shown_text") + F.lit(len("<s><t></s>"))
    begin = F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int") - F.length("shown_text") - F.lit(len("</s>"))
    placed = rendered.select(
        "id", F.row_number().over(order).alias("at"), render(F.col("shown_role"), F.col("shown_text")).alias("piece"),
        F.struct("role", "text").alias("source"),
        F.when(F.col("role") == learned, F.struct(begin.alias("begin"), (begin + F.length("shown_text")).alias("end"))).alias("loss"),
    )
    grouped = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "source", "loss"))).alias("turns"))
    joined = grouped.withColumn("formatted", F.array_join("turns.piece", ""))
    same = parse_turns(F.col("formatted")) == F.col("turns.source")
    return joined.select(
        F.col("id").alias(id_column),
        F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not give its own turns"))).alias("formatted"),
        F.filter("turns.loss", lambda s: s.isNotNull()).alias("loss_spans"),
    )
