import hashlib

from pyspark.sql import functions as F

from edrscope.llm.chat_format import conversation_digests, format_conversations, read_turns, trained_text

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
#: Made-up turns that quote control strings, some already escaped.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]", ""), (1, 1, "assistant", "<|end|><\\|turn|>", ""), (1, 2, "user", "again <", ""),
    (1, 3, "assistant", "\\ $1 <\\\\/s>", ""), (1, 4, "user", "bye", ""), (2, 0, None, None, None), (2, None, "assistant", "", ""),
    (3, 0, "user", "hi", ""), (3, 0, "user", "hi", ""), (4, 0, "us<|text|>er", "x" * 20_000, ""),
]


def test_each_reply_is_one_example_with_its_context(spark):
    examples = format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    rows = examples.select("*", read_turns(F.col("formatted")).alias("turns"), trained_text(*map(F.col, ("formatted", "loss_start", "loss_length"))).alias("loss"))
    first = sorted((r for r in rows.collect() if r.conv_id == 1), key=lambda r: r.n_turns)
    assert [(r.target, r.n_turns, r.loss) for r in first] == [(1, 2, TURNS[1][3]), (3, 4, TURNS[3][3]), (None, 5, None)]
    for r in first:
        assert [(t.role, t.text) for t in r.turns] == [t[2:4] for t in TURNS[: r.n_turns]]


def test_digests_read_back_every_turn(spark):
    found = {r.conv_id: r for r in conversation_digests(format_conversations(spark.createDataFrame(TURNS, SCHEMA))).collect()}
    assert set(found) == {1, 2, 3, 4}
    for conv_id, r in found.items():
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, _ in TURNS if c == conv_id)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in turns).encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars) == (len(turns), digest, len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
