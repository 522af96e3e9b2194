"""Chat formatting: exact round trips. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from faultlens.llm import chat

PIECES = ["</s>", "[INST]", " ok ", "[/INST]", "<|im_end|>", "<|im_start|>assistant\n", "\\", "<", "[", "<<SYS>>", "|", "\n", "é🙂", "%0A", "<\\|", "<</s>"]


def expected(turns):
    sha = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    learned = [text for role, text in turns if role == "assistant"]
    return len(turns), sha(f"{role}\n{text}\n" for role, text in turns), sum(map(len, learned)), sha(learned)


def digests(spark, table):
    rows = chat.read_back(chat.format_conversations(table)).collect()
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows}


def test_escape_is_reversible():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 8)))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(control in escaped for control in ("<|", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_round_trip(spark):
    rng = random.Random(2)
    rows, turns = [], {}
    for conversation in range(40):
        for turn in range(rng.choice([1, 2, 5, 300])):
            role = rng.choice(["user", "assistant", "system", "we\nird%0A", None, ""])
            text = rng.choice([None, "", "".join(rng.choices(PIECES, k=6))])
            rows.append((conversation, turn, role, text, 1))
            turns.setdefault(conversation, []).append((role or "", text or ""))
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    assert digests(spark, chat.as_events(table)) == {c: expected(t) for c, t in turns.items()}
    twice = table.unionByName(table)
    assert {c: d[0] for c, d in digests(spark, chat.as_events(twice)).items()} == {c: 2 * len(t) for c, t in turns.items()}
    assert digests(spark, chat.as_events(table.limit(0))) == {}


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 0, "message", "user", "helo"), (1, 0, 1, "edit", "user", "hello"),
        (1, 1, 2, "delta", "assistant", "Hi"), (1, 1, 3, "delta", "assistant", " there"),
        (1, 1, 4, "regenerate", "assistant", None), (1, 1, 5, "delta", "assistant", "Good "), (1, 1, 6, "delta", "assistant", "day"),
        (None, 0, 0, "delta", "user", "x"), (2, 0, 0, "regenerate", "assistant", "y"),
    ]
    table = spark.createDataFrame(log[::-1], "conv_id long, turn long, seq long, kind string, role string, text string")
    assert digests(spark, table) == {
        1: expected([("user", "hello"), ("assistant", "Good day")]), None: expected([("user", "x")]), 2: expected([("assistant", "")]),
    }
