"""Chat formatting: every reply becomes a training example with all turns before it as context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
REPLY_ROLE = "assistant"
# Where a text has the start of a control string of this or other chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash put into its control strings, so that none remains."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped`` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Return (conv_id, example, n_turns, text, loss_start, loss_length, last), one row per reply.

    ``text`` holds all turns up to the reply; only the reply is trainable: ``loss_length`` code
    points from ``loss_start`` (from 1). Turns after the last reply make one more example with
    nothing to train on, so that no turn is lost. ``last`` marks the example with all turns.
    A null text or role is empty. Turns with equal numbers are ordered by role, then text, and
    repeated rows are turns of their own; null numbers come first. The examples' total size
    grows with the square of a conversation's length, which is the nature of this format.
    """
    said = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
        escaped(t["text"]).alias("body"), (t["role"] == REPLY_ROLE).alias("reply"),
    ))
    rows = rows.select("conv_id", written.alias("turns"))
    rows = rows.select(
        "conv_id", "turns", F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))).alias("pieces")
    )
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")), lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns"))
    )
    rows = rows.select("conv_id", "turns", "pieces", F.explode(ends).alias("n_turns"))
    turn = F.element_at("turns", F.col("n_turns"))
    loss = F.when(turn["reply"], F.length(turn["body"])).otherwise(0)
    rows = rows.select(
        "conv_id", "n_turns", F.array_join(F.slice("pieces", 1, F.col("n_turns")), "").alias("text"),
        F.length(turn["body"]).alias("body"), loss.alias("loss_length"),
        (F.col("n_turns") == F.size("turns")).alias("last"),
    )
    start = F.length("text") - len(END) - F.col("body") + 1
    return rows.select(
        "conv_id", F.col("n_turns").alias("example"), "n_turns", "text", start.alias("loss_start"), "loss_length", "last"
    )


def turns_of(text: Column) -> Column:
    """Read the turns (role, text) back from a formatted text."""
    parts = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda x: F.struct(
        F.url_decode(F.substring(F.substring_index(x, "\n", 1), len(TURN) + 1, 1 << 30)).alias("role"),
        unescaped(F.substring(x, F.length(F.substring_index(x, "\n", 1)) + 2, F.length(x))).alias("text"),
    ))


def format_report(conversations: DataFrame) -> DataFrame:
    """Digests per conversation of what the formatted examples hold, read back from them."""
    examples = reply_examples(conversations)
    lines = F.transform(turns_of(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = F.when(F.col("last"), F.struct(
        F.size(lines).cast("long").alias("n"), F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("sha")
    ))
    reply = F.when(F.col("loss_length") > 0, F.struct(
        "example", unescaped(F.substring("text", F.col("loss_start"), F.col("loss_length"))).alias("reply")
    ))
    read = examples.select("conv_id", whole.alias("whole"), reply.alias("reply"), F.length("text").alias("chars"))
    read = read.groupBy("conv_id").agg(
        F.max("whole").alias("whole"), F.sort_array(F.collect_list("reply")).alias("replies"),
        F.sum("chars").alias("formatted_chars"),
    )
    read = read.withColumn("trained", F.array_join("replies.reply", ""))
    return read.select(
        "conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
