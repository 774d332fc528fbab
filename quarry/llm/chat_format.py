"""Chat turns as training examples: one for every assistant turn, with all earlier turns before it.

An example is the conversation from its start up to one reply, in a template that marks each turn::

    <|turn|>user<|says|>How are you?<|end|><|turn|>assistant<|says|>Fine.<|end|>

Only that reply may be learned from; ``loss_start`` and ``loss_end`` (code points, end exclusive) say
where it stands. Turns after the last reply end an example with nothing to learn, so no turn is
lost. Texts and roles cannot forge a mark: a backslash goes between ``<`` and ``|`` wherever a text
has these two, with any number of backslashes already between them, and reading takes it out again.

As every reply repeats what comes before it, the output of a conversation grows with the square of
its turns. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, formatted, loss_start, loss_end``, one row for each example.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Turns go
    by ``turn`` (null first), equal ones by role and text, and repeated rows stay. A null role or
    text is an empty one. An empty table gives an empty result.
    """
    role, text = (escaped(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    said = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"), F.col("role"), F.col("text"), F.concat(F.lit(TURN), role, F.lit(SAYS)).alias("head"), text.alias("body")
        ).alias("said"),
    )
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
    # An example ends with an assistant turn or with the last turn.
    last = F.size("said")
    ends = F.filter(F.sequence(F.lit(1), last), lambda k: (F.get("said", k - 1)["role"] == "assistant") | (k == last))
    examples = whole.select("conv_id", "said", F.explode(ends).alias("n_turns")).withColumn("reply", F.get("said", F.col("n_turns") - 1))
    before = F.transform(F.slice("said", 1, F.col("n_turns") - 1), lambda x: F.concat(x["head"], x["body"], F.lit(END)))
    placed = examples.select("conv_id", "n_turns", "reply", F.concat(F.array_join(before, ""), "reply.head").alias("context"))
    start = F.char_length("context")
    learned = F.when(F.col("reply.role") == "assistant", F.char_length("reply.body")).otherwise(0)
    return placed.select(
        "conv_id", "n_turns", F.concat("context", "reply.body", F.lit(END)).alias("formatted"),
        start.alias("loss_start"), (start + learned).alias("loss_end"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    whole = F.transform(parts, lambda x: F.split(F.substring(x, F.lit(1), F.char_length(x) - len(END)), r"<\|says\|>"))
    return F.transform(whole, lambda x: F.struct(unescaped(x[0]).alias("role"), unescaped(x[1]).alias("text")))


def read_reply(formatted: Column, start: Column, end: Column) -> Column:
    """The text that an example teaches."""
    return unescaped(F.substring(formatted, start + 1, end - start))


def summarise_conversations(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from them, as counts and digests.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed for each turn) come from the
    longest example; ``loss_chars`` and ``loss_sha256`` from what the examples teach, in order.
    """
    reply = F.struct("n_turns", read_reply(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("text"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("longest"), F.array_sort(F.collect_list(reply)).alias("replies"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"), F.count(F.lit(1)).alias("n_examples"),
    )
    read = whole.select(
        "conv_id", read_turns(F.col("longest")).alias("turns"), F.array_join("replies.text", "").alias("loss"),
        "formatted_chars", "n_examples",
    )
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars", "n_examples",
    )
