"""Chat formatting as an exact round trip; the turns are made up for the test."""

import hashlib

from quarry.llm.chat_format import END, SAYS, TURN, format_conversations, summarise_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, formatted string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    marks = f"{TURN}{SAYS}{END}<\\|turn|> <\\\\| << |> <\\"
    talks = {
        1: [("system", "be brief"), ("user", "hi é"), ("assistant", "hello"), ("user", marks), ("assistant", marks), ("user", "$1 \\1 bye")],
        2: [("user", None), ("assistant", None)],
        3: [(None, "no role"), (marks, "odd role")],
        4: [("assistant", "x" * 100_000)],
        5: [("assistant", "|a<"), ("assistant", "|b\\")],
    }
    rows = [(c, k, role, text, "clashing column") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    examples = format_conversations(spark.createDataFrame(rows[::-1], SCHEMA).repartition(4))
    assert examples.where("conv_id = 1").count() == 3
    found = {r.conv_id: r for r in summarise_conversations(examples).collect()}
    assert len(found) == len(talks)
    for conv, turns in talks.items():
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), digest(loss)), conv
        assert row.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)), conv


def test_context_is_everything_before(spark):
    rows = [(7, 2, "assistant", "b", ""), (7, 1, "user", "a", ""), (7, 3, "user", "c", ""), (7, 4, "assistant", "d", "")]
    first, second = sorted(format_conversations(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.n_turns)
    assert first.formatted == f"{TURN}user{SAYS}a{END}{TURN}assistant{SAYS}b{END}"
    assert second.formatted == first.formatted + f"{TURN}user{SAYS}c{END}{TURN}assistant{SAYS}d{END}"
    assert second.formatted[second.loss_start : second.loss_end] == "d"


def test_empty_and_repeated(spark):
    assert summarise_conversations(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(1, None, "assistant", "a", ""), (1, None, "assistant", "a", "")]
    row = summarise_conversations(format_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    assert (row.n_turns, row.loss_chars) == (2, 2)
