"""Chat formatting of conversations whose turns hold typed content parts.

A turn's content is a list of parts: text, image, audio or document.  Text
stays in place; every attachment becomes a placeholder in its place, and a
record of where it stands, what it refers to and how many tokens it expands to.
Control strings inside texts are escaped, so the formatted conversation can be
read back exactly.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.arrays import running_sums

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
LINE_BREAK = "<|line|>"
#: The role whose texts are learned from.
LEARNED_ROLE = "assistant"

#: Tokens that an attachment stands for: a fixed number, and one for every so many units of its size
#: (pixels of an image, milliseconds of audio, characters of a document).
ATTACHMENT_TOKENS = {"image": (2, 784), "audio": (2, 40), "document": (2, 4)}

PART = "struct<type:string, text:string, ref:string, size:bigint>"
#: Control strings start with ``<|``; in texts, one more backslash after the ``<`` marks them as text.
_PLAIN, _ESCAPED = r"<(\\*)\|", r"<\\(\\*)\|"


def escape(text: Column) -> Column:
    """The text without any control string; ``unescape`` gives it back."""
    return F.regexp_replace(text, _PLAIN, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def placeholder(kind: str) -> str:
    return f"<|{kind}|>"


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    missing = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), missing.alias("ref"), missing.alias("size"))).cast(f"array<{PART}>")


def visit(part: Column, of_text, of_attachment) -> Column:
    """``of_text(part)`` for text parts, ``of_attachment(part, kind)`` for known attachments, else null."""
    chosen = F.when(part["type"] == "text", of_text(part))
    for kind in ATTACHMENT_TOKENS:
        chosen = chosen.when(part["type"] == kind, of_attachment(part, kind))
    return chosen


def flat_text(parts: Column) -> Column:
    """All parts as one text, attachments as placeholders.

    Text between two attachments is escaped as a whole, so that no control
    string can form where one part ends and the next begins.
    """
    none = F.struct(F.lit("").alias("done"), F.lit("").alias("open"))

    def add(so_far: Column, part: Column) -> Column:
        longer = lambda p: F.struct(so_far["done"], F.concat(so_far["open"], F.coalesce(p["text"], F.lit(""))).alias("open"))
        closed = lambda _, kind: F.struct(F.concat(so_far["done"], escape(so_far["open"]), F.lit(placeholder(kind))).alias("done"), F.lit("").alias("open"))
        return F.coalesce(visit(part, longer, closed), so_far)

    return F.aggregate(parts, none, add, lambda all_: F.concat(all_["done"], escape(all_["open"])))


def _attachment(part: Column) -> Column:
    def record(p: Column, kind: str) -> Column:
        fixed, units = ATTACHMENT_TOKENS[kind]
        tokens = fixed + F.ceil(F.greatest(F.lit(0), F.coalesce(p["size"], F.lit(0))) / units)
        return F.struct(F.lit(kind).alias("type"), p["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    return visit(part, lambda p: F.lit(None), record)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``(conv_id, turn, role, content)``, content being a list of ``PART``.

    Returns ``conv_id``; ``formatted``; ``loss_spans``, the ``(start, length)``
    in characters of the learned role's contents, in order; ``attachments``
    with type, ref and tokens, in the order of their placeholders; and
    ``expanded_tokens``, their sum.

    Turns stand in the order of ``turn`` (null first), equal ones by role and
    content, repeated rows as often as they occur.  A null role counts as
    empty, null content as no parts, and parts of unknown type are left out.
    An empty table gives no rows.  Other columns are ignored.
    """
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK))
    parts = F.coalesce("content", F.array().cast(f"array<{PART}>"))
    flat = turns.select(
        "conv_id",
        "turn",
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        flat_text(parts).alias("body"),
        (F.coalesce("role", F.lit("")) == LEARNED_ROLE).alias("learned"),
        F.filter(F.transform(parts, _attachment), lambda a: a.isNotNull()).alias("attachments"),
    )
    pieces = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "head", "body", "learned", "attachments"))).alias("turns"))

    def span(turn: Column, end: Column) -> Column:
        length = F.length(turn["body"])
        start = end - len(TURN_END) - length
        return F.when(turn["learned"], F.struct(start.cast("long").alias("start"), length.cast("long").alias("length")))

    return (
        pieces.withColumn("attachments", F.flatten(F.transform("turns", lambda t: t["attachments"])))
        .withColumn("lengths", F.transform("turns", lambda t: F.length(t["head"]) + F.length(t["body"]) + len(TURN_END)))
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
            F.filter(F.zip_with("turns", running_sums("lengths"), span), lambda s: s.isNotNull()).alias("loss_spans"),
            "attachments",
            F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of every turn of a formatted conversation; attachments stay as placeholders."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece) - F.length(role) - 1 - len(TURN_END))
        role = unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, TURN_START.replace("|", r"\|"))
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between the spans."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader of the formatted conversations finds, from ``(conv_id, turn, role, text)``.

    ``turns_sha256`` covers role, line end, text, line end of each turn read
    back; ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    content = text_part(F.col("text"))
    formatted = format_conversations(turns.select("conv_id", "turn", "role", content.alias("content")))
    read = formatted.withColumn("read", read_turns(F.col("formatted"))).withColumn(
        "learned", read_learned(F.col("formatted"), F.col("loss_spans"))
    )
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
        "loss_spans",
        "attachments",
        "expanded_tokens",
    )
