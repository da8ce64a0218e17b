import hashlib

from quayside.llm.chat import chat_digest, final_messages, read_back, render

EVENTS = "conv_id long, seq long, turn long, op string, role string, text string"


def test_replay_applies_deltas_edits_and_new_attempts(spark):
    # A made-up chat.
    log = [
        (1, 0, 0, "delta", "user", "Hel"), (1, 1, 0, "delta", "user", "lo"), (1, 2, 1, "delta", "assistant", "Hi"),
        (1, 3, 1, "regenerate", "assistant", "Good "), (1, 4, 1, "delta", "assistant", "day"), (1, 5, 2, "delta", "user", "Bye"),
        (1, 6, 0, "edit", "user", "Hey"), (1, 7, 1, "delta", "assistant", "Yes?"), (2, 0, 0, None, None, None),
    ]
    got = sorted(tuple(r) for r in final_messages(spark.createDataFrame(log, EVENTS)).collect())
    assert got == [(1, 0, "user", "Hey"), (1, 1, "assistant", "Yes?"), (2, 0, "", "")]


def test_rendered_text_reads_back_exactly(spark):
    # Made-up messages that hold control strings and escapes.
    texts = ["<|end|>", "\\", "<\\|", "<|turn|>user<|text|>x", "a<", "|>\n<", "\\\\|<|", "", "</s>[INST] ok [/INST]"]
    rows = [(i, t, "assistant" if t % 2 else "us\ner<|", texts[(i + t) % len(texts)]) for i in range(len(texts)) for t in range(4)]
    read = read_back(render(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    for r in read:
        own = [(role, text) for i, _, role, text in rows if i == r["conv_id"]]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["loss_text"] == "".join(t for role, t in own if role == "assistant")


def test_digest(spark):
    digest = chat_digest(spark.createDataFrame([(1, 0, 0, "delta", "assistant", "é")], EVENTS)).first()
    assert digest["turns_sha256"] == hashlib.sha256("assistant\né\n".encode()).hexdigest()
    assert (digest["n_turns"], digest["loss_chars"], digest["loss_sha256"]) == (1, 1, hashlib.sha256("é".encode()).hexdigest())
    assert chat_digest(spark.createDataFrame([], EVENTS)).collect() == []
