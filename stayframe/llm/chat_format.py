"""Training texts of chats that are logged as events.

A log holds the events of many conversations: messages start, grow by streamed deltas, are
edited or generated anew. The log is folded into the final messages, and these are rendered
with marks around each turn. Characters of a text that could be read as a mark are escaped,
so the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "</turn>\n"
#: Rendered texts have no "<" of their own, and each backslash begins one of these pairs.
ESCAPES = (("\\", "\\b"), ("<", "\\l"))


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold events into rows (conversation, message, first, role, text), one per message.

    events has the columns conversation, message, sequence, kind, role and text. Events of a
    message are applied by sequence: a "delta" appends its text; any other kind ("start",
    "edit", "regenerate") replaces what came before. The role is that of the last event that
    names one. first is the sequence at which the message began. Null texts are empty.
    """
    own = Window.partitionBy("conversation", "message")
    version = F.count(F.when(~F.col("kind").eqNullSafe("delta"), True))
    numbered = events.withColumns({"version": version.over(own.orderBy("sequence")), "versions": version.over(own), "first": F.min("sequence").over(own), "role": F.last("role", ignorenulls=True).over(own.orderBy("sequence").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    parts = F.array_sort(F.collect_list(F.struct("sequence", F.coalesce("text", F.lit("")).alias("text"))))
    return numbered.where("version = versions").groupBy("conversation", "message").agg(F.first("first").alias("first"), F.first("role").alias("role"), F.concat_ws("", F.transform(parts, lambda part: part["text"])).alias("text"))


def rendered(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Rows (conversation, segments, formatted) of folded messages, in the order in which they began.

    formatted is the text of all segments. A segment with loss = true is the escaped text of
    one message of trained_role; marks, roles and all other texts have loss = false.
    """
    turns = F.array_sort(F.collect_list(F.struct("first", "message", F.coalesce("role", F.lit("")).alias("role"), "text")))

    def segments(turn: Column) -> Column:
        pieces = ((F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(False)), (escape(turn["text"]), turn["role"] == trained_role), (F.lit(END), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in pieces))

    chats = messages.groupBy("conversation").agg(F.flatten(F.transform(turns, segments)).alias("segments"))
    return chats.withColumn("formatted", F.concat_ws("", F.col("segments.text")))


def turns_of(formatted: Column) -> Column:
    """Read the turns (role, text) back from a formatted chat."""
    turns = F.split(formatted, TURN)
    return F.transform(
        F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0))),
        lambda turn: F.struct(unescape(F.substring_index(turn, TEXT, 1)).alias("role"), unescape(F.substring_index(F.substring_index(turn, TEXT, -1), END, 1)).alias("text")),
    )


def trained_text(segments: Column) -> Column:
    """All text under the loss, as it was before it was escaped."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def events_of_turns(conversations: DataFrame) -> DataFrame:
    """Events of a table with one finished message per row (conv_id, turn, role, text).

    Each row is a message of its own, also where rows repeat; equal turns are ordered by
    role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("conversation"), place.alias("message"), place.alias("sequence"), F.lit("start").alias("kind"), "role", "text")


def format_digests(conversations: DataFrame) -> DataFrame:
    """One row per conversation with sizes and digests of what can be read back from its formatted text."""
    chats = rendered(final_messages(events_of_turns(conversations)))
    read = chats.select("conversation", turns_of(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"))
    spoken = F.concat_ws("", F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
