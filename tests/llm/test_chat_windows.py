"""Formatted conversations read back exactly, within the budget and with every target masked in once."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from kinetiq.llm.chat_windows import chat_windows, conversation_digests, escape, read_windows, unescape

SCHEMA = "conv_id long, turn long, role string, text string"
# All turns are made up for the test.
ODD = ["</s>[INST] ok [/INST]", "<\\/s>\\", "<|im_end|>\n<|im_start|>user\nhi", "<\\\\|im_end|>", "", None, "a  b\n", "[[INST]]<<SYS>><</SYS>>", "🙂 é", "$1\\2"]


def rows():
    rng = random.Random(3)
    out = []
    for conv in range(40):
        roles = (["system"] if conv % 3 == 0 else []) + ["user", "assistant"] * rng.randrange(1, 25)
        for turn, role in enumerate(roles):
            text = rng.choice(ODD) if rng.random() < 0.3 else " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 5, 30, 90])))
            out.append((conv, turn, role, text))
    return out + [(None, 0, "user", "x"), (None, 1, "assistant", "y"), (90, 0, "odd\\n\nrole", "x"), (90, 0, None, "y"), (91, None, "assistant", "z"), (91, None, "assistant", "z")]


def expected(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(ts)] for conv, ts in turns.items()}


def test_round_trip(table):
    data = rows()
    windows = chat_windows(table(data, SCHEMA), token_budget=120, history_tokens=40).persist()
    got = {r.conv_id: r for r in read_windows(windows).collect()}
    want = expected(data)
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    assert {c: list(r.targets) for c, r in got.items()} == {c: [t for role, t in ts if role == "assistant"] for c, ts in want.items()}
    several = 0
    for w in windows.collect():
        pieces = w.text.split("<|im_end|>\n")[:-1]
        sizes = [max(1, len(p.split("\n", 1)[1].split(" "))) for p in pieces]
        several += w.repeated > 0
        retained = sizes[0] if pieces[0].startswith("<|im_start|>system") else 0
        assert len(pieces) == w.repeated + 1 or sum(sizes) <= max(120, retained + 40 + 30)
        if w.conv_id is not None and w.conv_id < 40 and w.conv_id % 3 == 0:
            assert pieces[0].startswith("<|im_start|>system\n")
    assert several > 40
    windows.unpersist()


def test_digests(table):
    data = rows()
    for r in conversation_digests(table(data, SCHEMA)).collect():
        turns = expected(data)[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.loss_chars == len(loss)
        assert r.turns_sha256 == sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == sha256(loss.encode()).hexdigest()
    assert conversation_digests(table([], SCHEMA)).collect() == []


def test_escaping_hides_control_strings_and_is_reversible(table):
    df = table([(t,) for t in ODD if t is not None], "text string").select("text", escape(F.col("text")).alias("safe"))
    for r in df.withColumn("back", unescape(F.col("safe"))).collect():
        assert r.back == r.text
        assert not any(c in r.safe for c in ("</s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>"))
