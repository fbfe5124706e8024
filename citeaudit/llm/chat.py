"""Format conversations of typed content parts as one training text each, and read such texts back.

A turn's content is a list of parts: text, image, audio or document.  Text
parts are written out with every control string escaped; other parts become
placeholders, in order, and the k-th placeholder of a conversation belongs to
its k-th attachment.  Everything is a DataFrame expression, so no row leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SEP, END = "<|turn|>", "<|content|>", "<|end|>\n"
PART = "struct<type:string,text:string,ref:string,tokens:int>"
MEDIA = ["image", "audio", "document"]
# Strings that mark turns here or in other common chat templates; none begins or goes on with a backslash.
CONTROLS = ["<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]


def escape(text: Column) -> Column:
    """Double each backslash, then part each control string after its first character by a single one."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for c in CONTROLS:
        text = F.replace(text, F.lit(c), F.lit(c[0] + "\\" + c[1:]))
    return text


def unescape(text: Column) -> Column:
    """The text that `escape` was given."""
    for c in reversed(CONTROLS):
        text = F.replace(text, F.lit(c[0] + "\\" + c[1:]), F.lit(c))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A content list of one text part; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")))


def _visit(part: Column) -> Column:
    """What a part contributes to the text: media kinds a placeholder, all others their escaped text."""
    return F.when(part["type"].isin(MEDIA), F.concat(F.lit("<|"), part["type"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit(""))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each `conv_id` of `turns` (conv_id, turn, role, parts: array of PART).

    `formatted` is the training text.  `loss` lists the spans (start, length in
    code points) of the assistant's contents.  `attachments` lists type, ref and
    tokens of the media parts in the order of their placeholders, and
    `media_tokens` is the number of tokens that they expand to.  Turns are
    ordered by turn, ties by role and content, nulls first; repeated rows stay.
    A null role or content is written as empty, null ids form one conversation.
    """
    body = F.concat_ws("", F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), _visit))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(SEP))
    media = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda p: p["type"].isin(MEDIA))
    turn = F.struct("turn", role.alias("role"), body.alias("body"), head.alias("head"), media.alias("media"))
    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    step = lambda acc, t: F.struct(
        (acc["at"] + F.length(t["head"]) + F.length(t["body"]) + len(END)).alias("at"),
        F.when(t["role"] == "assistant", F.concat(acc["loss"], F.array(F.struct(
            (acc["at"] + F.length(t["head"])).alias("start"), F.length(t["body"]).alias("length"))))
        ).otherwise(acc["loss"]).alias("loss"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    attachments = F.flatten(F.transform("t", lambda t: t["media"]))
    return grouped.select(
        "conv_id",
        F.concat_ws("", F.transform("t", lambda t: F.concat(t["head"], t["body"], F.lit(END)))).alias("formatted"),
        F.aggregate("t", start, step)["loss"].alias("loss"),
        F.transform(attachments, lambda p: F.struct(p["type"], p["ref"], p["tokens"])).alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("media_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text); placeholders stay in the text."""
    pieces = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), lambda t: F.struct(
        unescape(F.substring_index(t, SEP, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, SEP, -1), END, 1)).alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns` (conv_id, turn, role, text) and digest what is read back from the output.

    `turns_sha256` covers role, newline, text, newline of every turn;
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask.
    """
    out = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    back = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.concat_ws("", F.transform(
        "loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))).alias("learned"))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
