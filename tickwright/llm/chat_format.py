"""Write conversations as one training text each, and read them back.

A turn is written as ``<|turn|>role<|text|>text``.  Further messages of the
same role follow as ``<|more|>text``, and ``<|end|>`` closes the turn.  Where a
message itself holds ``<|``, a backslash goes between the two characters, and
one more where there are some already, so every message can be restored.

The loss mask runs along the text in steps: skip some characters, then learn
the next ones.  It covers the messages of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*)\|"), F.lit(r"<\\$1|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*)\|"), F.lit("<$1|"))


def _piece(mark: str, text: Column, learn: Column) -> Column:
    piece = F.concat(F.lit(f"<|{mark}|>"), text)
    take = F.when(learn, F.length(text)).otherwise(0)
    return F.struct(piece.alias("piece"), (F.length(piece) - take).alias("skip"), take.alias("take"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One text and loss mask per conversation: ``(conv_id, formatted, loss_mask)``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Rows go by turn, and rows of the same turn by role and text;
    repeated rows are repeated messages.  A null role or text is empty.  Rows
    without a ``conv_id`` make one conversation of that name.
    """
    blank = F.lit("")
    turns = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")))).alias("turns"))
    nothing = F.lit(False)

    def pieces(x: Column, i: Column) -> Column:
        same = (i > 0) & (F.get("turns", i - 1)["role"] == x["role"])
        text, learn = escape(x["text"]), x["role"] == ASSISTANT
        opened = F.array(_piece("turn", escape(x["role"]), nothing), _piece("text", text, learn))
        return F.when(same, F.array(_piece("more", text, learn))).when(i == 0, opened).otherwise(
            F.concat(F.array(_piece("end", blank, nothing)), opened))

    written = turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), F.array(_piece("end", blank, nothing))).alias("pieces"))
    return written.select(
        "conv_id", F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("formatted"),
        F.transform("pieces", lambda p: F.struct(p["skip"].alias("skip"), p["take"].alias("take"))).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The messages of a formatted conversation, as an array of ``(role, text)``."""
    def messages(turn: Column) -> Column:
        role = unescape(F.substring_index(turn, "<|text|>", 1))
        body = F.regexp_replace(F.substring_index(turn, "<|text|>", -1), F.lit(r"<\|end\|>$"), F.lit(""))
        return F.transform(F.split(body, r"<\|more\|>", -1), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(turns, 2, F.size(turns)), messages))


def read_learned(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, restored and joined; each step of the mask covers one marked piece."""
    parts = F.zip_with(F.split(formatted, r"(?=<\|)", -1), loss_mask, lambda piece, step: unescape(F.substr(piece, step["skip"] + 1, step["take"])))
    return F.array_join(parts, "")


def chat_report(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the result."""
    read = format_conversations(rows).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
