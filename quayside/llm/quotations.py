"""Chat formatting by quotation linking: conversations in reply order, without quotes.

Quoted lines carry one ``>`` for each level. Runs of lines of one level are passages. The hash
of a normalised quoted passage is joined to the hashes of what the messages of the same
conversation said themselves, which tells whom a message answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKS = r"^(?:[ \t]*>)+ ?"


def message_lines(text: Column) -> Column:
    """Lines of a message as (level, line): the number of quote marks and what follows them."""

    def line(raw: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(raw, MARKS, 0), "[^>]", ""))
        return F.struct(level.alias("level"), F.regexp_replace(raw, MARKS, "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), line)


def passage_hash(passage: Column) -> Column:
    """Hash of a passage without regard to case, white space and punctuation; null if nothing
    is left, so that rulers and empty quotes link nothing."""
    plain = F.trim(F.regexp_replace(F.lower(passage), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.sha2(plain, 256))


def hashed_passages(messages: DataFrame) -> DataFrame:
    """(conv_id, said_at, level, hash) of each run of lines of one level, and of each line of a
    longer run, so that partial quotes are found as well."""
    lines = messages.select("conv_id", "said_at", F.posexplode("lines").alias("at", "piece"))
    message = Window.partitionBy("conv_id", "said_at").orderBy("at")
    changed = F.col("piece.level") != F.coalesce(F.lag("piece.level").over(message), F.lit(-1))
    runs = lines.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(message))
    pieces = runs.groupBy("conv_id", "said_at", "run", F.col("piece.level").alias("level")).agg(
        F.array_sort(F.collect_list(F.struct("at", "piece.line"))).getField("line").alias("said")
    )
    whole = F.array(F.array_join("said", "\n"))
    each = F.when(F.size("said") > 1, F.concat(whole, F.col("said"))).otherwise(whole)
    hashed = pieces.select("conv_id", "said_at", "level", F.explode(each).alias("passage"))
    return hashed.select("conv_id", "said_at", "level", passage_hash(F.col("passage")).alias("hash")).where("hash IS NOT NULL")


def link_replies(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, in reply order. ``messages``: conv_id, turn, role, text.

    One row per message: conv_id, turn, role, ``reply_turn`` (the turn it answers), ``linked``
    (whether a quote told so), ``quotes`` (number of quoted lines), ``place`` (from 0: replies to
    one message stand together, none stands before what it answers) and ``text`` without quotes.

    A message answers the author of its outermost quoted passage, the latest if it quotes
    several; a passage belongs to the first message of the conversation that said it. Without
    a known quote a message answers the one before it. Rows alike in all four columns are one
    message. A null turn comes first; a null text is empty; a null conv_id is a conversation.
    """
    said_at = F.struct("turn", F.xxhash64("role", "text").alias("tie")).alias("said_at")
    parsed = messages.select("conv_id", "turn", "role", "text").distinct().select(
        "conv_id", said_at, "role", message_lines(F.col("text")).alias("lines")
    )
    passages = hashed_passages(parsed)
    first_said = passages.where("level = 0").groupBy("conv_id", "hash").agg(F.min("said_at").alias("origin"))
    quoted = passages.where("level > 0").alias("q").join(
        first_said.alias("s"), F.expr("q.conv_id <=> s.conv_id AND q.hash = s.hash AND s.origin < q.said_at")
    )
    answered = quoted.groupBy("q.conv_id", "q.said_at").agg(
        F.max(F.struct((-F.col("level")).alias("near"), F.col("origin"))).getField("origin").alias("quoted")
    )
    conversation = Window.partitionBy("conv_id").orderBy("said_at")
    ordered = parsed.withColumn("previous", F.lag("said_at").over(conversation))
    linked = ordered.alias("m").join(
        answered.alias("a"), F.expr("m.conv_id <=> a.conv_id AND m.said_at <=> a.said_at"), "left"
    ).select("m.*", "quoted", F.coalesce("quoted", "previous").alias("answers"))
    replies = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("answers"), "said_at")
    own = F.filter("lines", lambda piece: piece["level"] == 0).getField("line")
    return linked.select(
        "conv_id",
        F.col("said_at.turn").alias("turn"),
        "role",
        F.col("answers.turn").alias("reply_turn"),
        F.col("quoted").isNotNull().alias("linked"),
        (F.size("lines") - F.size(own)).alias("quotes"),
        (F.row_number().over(replies) - 1).alias("place"),
        F.regexp_replace(F.array_join(own, "\n"), r"^\n+|\n+$", "").alias("text"),
    )
