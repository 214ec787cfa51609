"""Conversations as marked-up training text.

A turn's content is a list of typed parts.  A visitor for each type turns a
part into text: texts are escaped, attachments become a placeholder, and
their address and the number of tokens that the placeholder stands for are
recorded in order.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.columns import let

PART = ("struct<type:string,text:string,uri:string,width:int,height:int,"
        "seconds:double,pages:int>")

# Control strings of common chat templates: <|...|>, <s>, </s>, [INST] and
# [/INST].  A backslash after the bracket makes them ordinary text; one more
# is added where backslashes stand there already, so this can be undone.
_CONTROL = r"([<\[]\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[]\\*)\\(\||/?s>|/?INST\])"


@dataclass(frozen=True)
class Template:
    """Marks around a turn and costs of attachments in tokens."""
    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    patch: int = 28               # pixels on a side of one image token
    audio_per_second: float = 25.0
    document_page: int = 1024


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_part(text: Column) -> Column:
    """A turn of plain text as a list of one part; null counts as empty."""
    other = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("uri", "string"), ("width", "int"), ("height", "int"),
        ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(
        F.lit("text").alias("type"),
        F.coalesce(text.cast("string"), F.lit("")).alias("text"), *other))


def _visitors(t: Template) -> dict[str, Callable[[Column], Column]]:
    """The tokens that a placeholder of each attachment type stands for."""
    def patches(size: Column) -> Column:
        return F.ceil(F.coalesce(size, F.lit(t.patch)) / t.patch)
    return {
        "image": lambda p: patches(p["width"]) * patches(p["height"]),
        "audio": lambda p: F.ceil(
            F.coalesce(p["seconds"], F.lit(0.0)) * t.audio_per_second),
        "document": lambda p: F.coalesce(p["pages"], F.lit(1))
        * t.document_page,
    }


def _visit(part: Column, template: Template) -> Column:
    """A part as text, with its attachment where it is one."""
    content, tokens = F.when(
        part["type"] == "text",
        F.coalesce(part["text"], F.lit(""))), F.lit(None)
    for kind, cost in _visitors(template).items():
        own = part["type"] == kind
        content = content.when(own, F.lit(f"<|{kind}|>"))
        tokens = F.when(own, cost(part).cast("long")).otherwise(tokens)
    return F.struct(content.alias("content"), part["type"].alias("type"),
                    part["uri"].alias("uri"), tokens.alias("tokens"))


def _joined(parts: Column) -> Column:
    """The contents of a turn.  Neighbouring texts are escaped as one, so that
    they cannot make up a control string together."""
    def add(made: Column, part: Column) -> Column:
        content = F.coalesce(part["content"], F.raise_error(F.concat(
            F.lit("unknown content type: "),
            F.coalesce(part["type"], F.lit("null")))))
        is_text = part["type"] == "text"
        return F.struct(
            F.when(is_text, made["done"]).otherwise(F.concat(
                made["done"], escape(made["text"]), content)).alias("done"),
            F.when(is_text, F.concat(made["text"], content)).otherwise("")
            .alias("text"))
    return F.aggregate(
        parts, F.struct(F.lit("").alias("done"), F.lit("").alias("text")),
        add, lambda made: F.concat(made["done"], escape(made["text"])))


def format_chats(turns: DataFrame, template: Template = Template(),
                 id_column: str = "conv_id", turn_column: str = "turn",
                 role_column: str = "role", parts_column: str = "parts",
                 learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``formatted`` and what belongs to it.

    * ``loss_spans``: start and length, in bytes of UTF-8, of the contents
      whose role is in ``learn``;
    * ``attachments``: turn number from 0, type, uri and tokens, in order;
    * ``attachment_tokens``: their sum, and ``n_turns``.

    Turns are taken in the order of ``turn_column``, nulls first; equal ones
    by role and content, and repeated rows each count.  A null role or
    content is empty; a part of another type fails the job.  A conversation
    is one training example and so must fit into one row.
    """
    parts = F.transform(F.coalesce(F.col(parts_column), F.array().cast(
        f"array<{PART}>")), lambda p: _visit(p, template))
    role = F.coalesce(F.col(role_column).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(id_column).alias("conv_id"), F.col(turn_column).alias("_turn"),
        role.alias("_role"), parts.alias("_parts"))
    rows = rows.withColumn("_content", _joined(F.col("_parts")))
    head = F.concat(F.lit(template.start), escape(F.col("_role")),
                    F.lit(template.separator))
    rows = rows.withColumn("_head", head).withColumn("_text", F.concat(
        "_head", "_content", F.lit(template.end)))

    order = Window.partitionBy("conv_id").orderBy("_turn", "_role", "_text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select(
        "conv_id", F.row_number().over(order).alias("n"),
        (F.sum(F.octet_length("_text")).over(so_far)
         - F.octet_length("_text") + F.octet_length("_head")).alias("start"),
        F.octet_length("_content").cast("long").alias("length"),
        F.col("_role").isin(*learn).alias("learn"),
        F.col("_text").alias("text"), F.col("_parts").alias("parts"))
    chats = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("n", "start", "length", "learn", "text", "parts")))
        .alias("_turns"))
    attachments = F.flatten(F.transform("_turns", lambda t: F.transform(
        F.filter(t["parts"], lambda p: p["tokens"].isNotNull()),
        lambda p: F.struct((t["n"] - 1).alias("turn"), p["type"].alias("type"),
                           p["uri"].alias("uri"),
                           p["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("_turns", lambda t: t["text"]), "")
        .alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t["learn"]), lambda t:
                    F.struct(t["start"].alias("start"),
                             t["length"].alias("length")))
        .alias("loss_spans"),
        F.size("_turns").cast("long").alias("n_turns"),
        attachments.alias("attachments")
    ).withColumn("attachment_tokens", F.aggregate(
        "attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """Role and text of each turn, parsed from formatted text."""
    turns = F.split(formatted, re.escape(template.start), -1)

    def turn(text: Column) -> Column:
        halves = F.split(text, re.escape(template.separator), 2)
        content = F.get(halves, F.lit(1))
        return F.struct(
            unescape(F.get(halves, F.lit(0))).alias("role"),
            unescape(F.left(content, F.length(content)
                            - len(template.end))).alias("text"))
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, each span unescaped."""
    return let({"bytes": F.encode(formatted, "UTF-8"), "spans": loss_spans},
               lambda v: F.array_join(F.transform(v["spans"], lambda s:
                   unescape(F.decode(F.substring(
                       v["bytes"], (s["start"] + 1).cast("int"),
                       s["length"].cast("int")), "UTF-8"))), ""))
