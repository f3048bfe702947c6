"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before
it as context, and only its text under the loss.  A conversation that ends
with another role adds one example without a loss span, so that no turn is
lost.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings
inside roles and texts (these marks, ``<s>``, ``</s>``, ``[INST]`` and
``[/INST]``) get a backslash after their first character; one that has
backslashes there already gets one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def training_examples(conversations: DataFrame) -> DataFrame:
    """(conv_id, example, complete, formatted, loss_start, loss_length) per example.

    ``example`` is the number of the last turn in it, ``complete`` tells
    whether that is the conversation's last, and the loss span counts code
    points.  Turns are ordered by turn (nulls first), then role and text;
    repeated rows are turns of their own.  Null roles and texts are empty.
    Columns other than conv_id, turn, role and text are ignored.
    """
    turns = (conversations
             .select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                         F.coalesce("text", F.lit("")).alias("text")).alias("said"))
             .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said")))
    written = turns.select(
        "conv_id", F.size("said").alias("turns"),
        F.transform("said", lambda t: t["role"] == "assistant").alias("replies"),
        F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]),
                                               F.lit(END))).alias("written"))
    targets = F.filter(F.sequence(F.lit(1), F.col("turns")),
                       lambda i: F.element_at("replies", i) | (i == F.col("turns")))
    examples = (written.withColumn("example", F.explode(targets))
                .withColumn("context", F.array_join(F.slice("written", F.lit(1), F.col("example") - 1), ""))
                .withColumn("reply", F.element_at("written", F.col("example"))))
    lead = len(TURN + "assistant" + TEXT)
    trained = F.element_at("replies", F.col("example"))
    return examples.select(
        "conv_id", "example", (F.col("example") == F.col("turns")).alias("complete"),
        F.concat("context", "reply").alias("formatted"),
        F.when(trained, F.length("context") + lead).alias("loss_start"),
        F.when(trained, F.length("reply") - lead - len(END)).otherwise(0).alias("loss_length"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, F.lit(len(TURN) + 1), F.length(part)), TEXT, 1)).alias("role"),
        unescape(F.substring(part, F.instr(part, F.lit(TEXT)) + len(TEXT), F.length(part))).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their text.

    (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars);
    the digests cover role and text of every turn and the text under the loss.
    """
    said = F.when(F.col("complete"), read_turns(F.col("formatted")))
    trained = F.when(F.col("loss_length") > 0, unescape(
        F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length")))).otherwise("")
    transcript = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = (examples.select("conv_id", "example", said.alias("said"), trained.alias("trained"),
                             F.length("formatted").cast("long").alias("chars"))
             .select("conv_id", "example", "trained", "chars", F.size("said").alias("turns"),
                     F.when(F.col("said").isNotNull(), F.sha2(transcript, 256)).alias("digest")))
    whole = parts.groupBy("conv_id").agg(
        F.max("turns").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_sort(F.collect_list(F.struct("example", "trained"))).alias("trained"),
        F.sum("chars").alias("formatted_chars"))
    loss = F.array_join(F.col("trained.trained"), "")
    return whole.select("conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
                        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
