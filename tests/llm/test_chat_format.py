"""Conversations are read back from their formatted texts exactly, whatever they hold."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from statlake.llm.chat_format import format_conversations, formatted_text, parse_turns, trained_texts

# Made-up pieces that look like the template, joined at random below.
PIECES = ["<|im_start|>", "<|im_end|>", "<|im_line|>", "<\\|im_end|>", "<\\\\|im_start|>", "<", "\\", "|im_end|>", "\n", "user",
          "assistant\n", "é", " ", "$1", "im_", "<|im_end|>\n"]


def made_up_turns():
    draw = random.Random(3)
    text = lambda: "".join(draw.choices(PIECES, k=draw.randint(0, 6)))
    turns = [(conv, turn, draw.choice(["user", "assistant", text()]), text()) for conv in range(200) for turn in range(conv % 5 + 1)]
    return turns + [(500, 1, "assistant", None), (500, 1, "assistant", None), (500, None, None, "x"), (None, 1, "user", "y"),
                    (501, 1, "assistant", "a long text <|im_end|>\n" * 100_000)]


def test_turns_and_trained_texts_come_back(spark):
    turns = made_up_turns()
    table = spark.createDataFrame([(*t, "own") for t in turns],
                                  "conv_id long, turn long, role string, text string, parts string").repartition(5)
    got = format_conversations(table).select(
        "conv_id", parse_turns(formatted_text("parts")).alias("turns"), trained_texts("parts").alias("trained")).collect()
    want = {}
    for conv, turn, role, text in turns:
        want.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    assert len(got) == len(want)
    for row in got:
        source = [t[2:] for t in sorted(want[row.conv_id])]
        assert [tuple(t) for t in row.turns] == source
        assert row.trained == [text for role, text in source if role == "assistant"]


def test_plain_turns_are_not_changed(spark):
    table = spark.createDataFrame([(1, 0, "user", "a < b\\ |x|"), (1, 1, "assistant", "ok\n")],
                                  "conv_id long, turn int, role string, text string")
    (row,) = format_conversations(table).select(formatted_text("parts").alias("text")).collect()
    assert row.text == "<|im_start|>user\na < b\\ |x|<|im_end|>\n<|im_start|>assistant\nok\n<|im_end|>\n"
    assert format_conversations(table.limit(0)).collect() == []


def test_texts_outside_the_grammar_are_not_parsed(spark):
    broken = ["x", "<|im_start|>user", "<|im_start|>user\na<|im_end|>", "<|im_start|>user\na<|im_end|>b<|im_end|>\n",
              "<|im_start|>user<|im_end|>\n\n", "a<|im_start|>user\nb<|im_end|>\n"]
    table = spark.createDataFrame([(t,) for t in [*broken, None]], "t string")
    assert [r[0] for r in table.select(parse_turns(F.col("t"))).collect()] == [None] * 7
