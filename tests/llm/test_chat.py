"""Chat formatting: exact round trips and typed parts (all chat turns are made up for the tests)."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from campaignlens.llm.chat import PART, chat_digest, format_chats, read_turns, trained_text

ODD = ["<|end|>\n", "<", "<~", "<<~|end|>", "a|>b", "", "</s>[INST] ok [/INST]", "<|user|>hé\n", "\\<|", "x<|end|"]


def test_round_trip(spark):
    rows = [(1, t, role, text) for t, (role, text) in enumerate(
        [(r, x) for r in ("user", "assistant", "od|>d<|", None) for x in [*ODD, None]])]
    rows += [(2, 0, "assistant", "same"), (2, 0, "assistant", "same"), (None, 1, "user", "no id")]
    got = {r.conv_id: r for r in chat_digest(spark.createDataFrame(
        rows[::-1], "conv_id long, turn long, role string, text string")).collect()}
    turns = "".join(f"{r or ''}\n{x or ''}\n" for c, _, r, x in rows if c == 1)
    said = "".join(x or "" for c, _, r, x in rows if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert (got[2].n_turns, got[2].loss_chars, got[None].n_turns) == (2, 8, 1)


def test_parts_become_ordered_placeholders(spark):
    parts = [("text", "see <this>", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", 10),
             ("document", None, "c.pdf", None), ("other", "kept", None, None)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                               f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_chats(df, F.col("parts")).withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "trained", trained_text(F.col("segments"))).first()
    assert row.formatted == ("<|user|>see <~this><|image|><|audio|><|document|>kept<|end|>\n"
                             "<|assistant|><|end|>\n")
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1152), ("audio", "b.wav", 250),
                                                   ("document", "c.pdf", 1024)]
    assert "".join(s.text for s in row.segments) == row.formatted and row.trained == ""


def test_empty(spark):
    assert chat_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
