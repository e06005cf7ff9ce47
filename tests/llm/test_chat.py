import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from studyloom.llm import chat, queries

# Made-up turns that contain control strings of chat templates.
ODD = ["</s>[INST] ok [/INST]", "<|end|><|start|>user", r"<\|end|> <\\/s> [\INST]", "", "a\nb", "<<s>", "[[/INST]]", "é𝄞"]


def test_escaping_is_reversible_and_disarms(spark):
    random.seed(1)
    texts = ODD + ["".join(random.choices(["<", "[", "\\", "|", "/", "s>", "INST]", "x"], k=12)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", chat.escape(F.col("text")).alias("safe"))
    rows = rows.select("text", "safe", chat.unescape(F.col("safe")).alias("back")).collect()
    assert all(r["back"] == r["text"] for r in rows)
    assert not any(mark in r["safe"] for r in rows for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_turns_and_loss_read_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(ODD)]
    rows += [(2, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    turns = chat.turns_of_rows(table, "conv_id", "turn", "role", "text")
    found = {r["conv_id"]: r for r in chat.read_back(chat.format_turns(turns, "conv_id"), "conv_id").collect()}
    assert [(t["role"], t["text"]) for t in found[1]["turns"]] == [(r, t) for _, _, r, t in rows if _ is not None][: len(ODD)]
    assert found[1]["trained_texts"] == ODD[1::2]
    assert [tuple(t) for t in found[2]["turns"]] == [("", ""), ("assistant", "x"), ("assistant", "x")]
    assert chat.format_turns(turns.limit(0), "conv_id").count() == 0


def test_layouts_are_chosen_by_fingerprint(spark):
    records = {
        "messages": {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "extra": 1},
        "from_value": {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        "instruction": {"instruction": "q", "output": "a"},
        "prompt_response": {"prompt": "q", "response": "a"},
        None: {"unknown": "q"},
    }
    table = spark.createDataFrame([(i, k, json.dumps(v)) for i, (k, v) in enumerate(records.items())], "id int, name string, raw string")
    found = {r["id"]: r for r in chat.turns_of_records(table, "id", "raw").collect()}
    for i, name in enumerate(records):
        assert found[i]["layout"] == name
        if name:
            assert [tuple(t) for t in found[i]["turns"]] == [("user", "q"), ("assistant", "a")]
    typed = spark.createDataFrame([(1, "q", "i", "a")], "id int, instruction string, input string, output string")
    assert [tuple(t) for t in chat.turns_of_table(typed, "id").first()["turns"]] == [("user", "q\n\ni"), ("assistant", "a")]
    with pytest.raises(ValueError):
        chat.turns_of_table(typed.select("id"), "id")


@pytest.mark.parametrize("text", ["text", "content"])
def test_rows_by_turn_are_a_layout_too(spark, text):
    rows = [(1, 1, "assistant", "a", "x"), (1, 0, "user", "q", None), (2, 0, "user", None, "y")]
    table = spark.createDataFrame(rows, f"id int, turn int, role string, {text} string, source string")
    found = {r["id"]: [tuple(t) for t in r["turns"]] for r in chat.turns_of_table(table, "id").collect()}
    assert found == {1: [("user", "q"), ("assistant", "a")], 2: [("user", "")]}


def test_query_digests_equal_a_plain_reading(spark):
    rows = [(c, i, "assistant" if i % 2 else "user", t) for c in (1, 2) for i, t in enumerate(ODD[c:])] + [(3, 0, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: r for r in queries.format_conversations(table).collect()}
    for conv in (1, 2, 3):
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = found[conv]
        assert (row["n_turns"], row["turns_sha256"]) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())
