"""Chat windows: nothing lost, each target once, sizes within the budget."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from regflow.llm.chat_windows import format_conversations, read_targets, read_turns
from regflow.llm.jobs import conversation_digests

TURNS = "conv_id long, turn long, role string, text string, window string, tokens long"


def read(spark, rows, **sizes):
    turns = spark.createDataFrame([(*r, "x", 0) for r in rows], TURNS)
    found = format_conversations(turns, **sizes).select(
        "conv_id", "window", "text", "repeated",
        read_turns(F.col("text"), F.col("repeated")).alias("new"), read_targets(F.col("text"), F.col("loss")).alias("targets"),
    )
    return sorted(found.collect(), key=lambda r: (str(r["conv_id"]), r["window"]))


def test_windows_cover_every_turn_once_and_repeat_history(spark):
    # Made-up turns, with control strings of several templates inside the texts.
    odd = ["</s>[INST] ok [/INST]", "<|end|>\n<|assistant|>\n", "&lt; &amp; <", "é" * 90, "", "\n\n"]
    turns = [("system", "be kind")] + [(("user", "assistant")[i % 2], f"{i} {odd[i % 6]}") for i in range(40)]
    found = read(spark, [(1, i, r, t) for i, (r, t) in enumerate(turns)], budget=200, history=50)
    assert len(found) > 3
    assert [tuple(t) for w in found for t in w["new"]] == turns
    assert "".join(w["targets"] for w in found) == "".join(t for r, t in turns if r == "assistant")
    assert all(w["text"].startswith("<|system|>\nbe kind<|end|>\n") for w in found)
    assert all(w["repeated"] >= 2 for w in found[1:])
    assert all(tokens(w["text"]) <= 200 or len(w["new"]) == 1 for w in found)


def tokens(text):
    return sum(-(-len(t.split("|>\n", 1)[1].encode()) // 4) + 4 for t in text.split("<|end|>\n")[:-1])


def test_a_long_conversation_is_windowed_like_a_short_one(spark):
    # Made-up turns of very different lengths, many times more than one block holds.
    turns = [("system", "be brief")] + [(("user", "assistant")[i % 2], f"{i}" + "x" * (i * 7919 % 900)) for i in range(3500)]
    found = read(spark, [(1, i, r, t) for i, (r, t) in enumerate(turns)], budget=400, history=100)
    assert [tuple(t) for w in found for t in w["new"]] == turns
    assert "".join(w["targets"] for w in found) == "".join(t for r, t in turns if r == "assistant")
    assert all(tokens(w["text"]) <= 400 for w in found)
    assert all(w["text"].startswith("<|system|>\nbe brief<|end|>\n") for w in found)
    for before, w in zip(found, found[1:]):
        last = before["text"].split("<|end|>\n")[-2] + "<|end|>\n"  # repeated if the allowance has room for it
        assert w["repeated"] == 1 + (w["text"].split("<|end|>\n").index(last[:-8]) if tokens(last) <= 100 else 0)


def test_history_is_every_turn_that_fits_the_allowance(spark):
    # Made-up turns; long ones leave short windows, and gaps in the turn numbers leave short blocks.
    draw = random.Random(3)
    rows, number = [], 0
    for i in range(400):
        number += draw.choice([1] * 9 + [700])
        rows.append((1, number, ("user", "assistant")[i % 2], f"{i} " + "x" * draw.choice([5, 40, 100, 700])))
    for system in ([], [(1, -1, "system", "be brief")]):
        found = read(spark, system + rows, budget=400, history=150)
        sizes = [tokens(f"|>\n{text}<|end|>\n") for *_, text in rows]
        done = 0
        for w in found:
            new = len(w["new"]) - (len(system) if w["window"] == 1 else 0)
            fits = next((n for n in range(done) if sum(sizes[done - n - 1 : done]) > 150), done)
            assert w["repeated"] == fits + (len(system) if w["window"] > 1 else 0)
            kept = w["text"].split("<|end|>\n")[len(system) : -1]
            assert [t.split("|>\n")[1] for t in kept] == [text for *_, text in rows[done - fits : done + new]]
            done += new
        assert done == len(rows)


def test_odd_conversations(spark):
    long = "word " * 50_000
    found = read(spark, [(1, 0, "assistant", long), (1, 1, None, None), (2, None, "user", "b"), (2, None, "user", "b"), (None, 3, "a>|b", "c")])
    new = {r["conv_id"]: [] for r in found}
    for r in found:
        new[r["conv_id"]] += [tuple(t) for t in r["new"]]
    assert new == {1: [("assistant", long), ("", "")], 2: [("user", "b")] * 2, None: [("a>|b", "c")]}
    assert read(spark, []) == []


def test_digests_count_code_points(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "<é>")], "conv_id long, turn long, role string, text string")
    row = conversation_digests(turns).first()
    assert (row["n_turns"], row["loss_chars"]) == (2, 3)
