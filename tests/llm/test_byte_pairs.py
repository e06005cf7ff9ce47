"""Byte-level BPE ids equal a public library's, and decoding gives every text back."""

import os
import random

import pyarrow as pa
import pytest

from studyloom.llm import byte_pairs

# Texts made up for the test: odd spacing, contractions, scripts without spaces, long runs.
ODD = [None, "", " ", "  ", "a  b", " a \n\n b ", "it's we'll 'sabc 1st", "naïve  café x", "<|endoftext|>", "\x00\x1c1 \x1d"]
LONG = ["0123456789" * 200 + "7", "的一是不了人我在有他这" * 120, "🎈🏽‍♂️" * 200, "a" * 1500, ("word " * 3000)]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def texts():
    pick = random.Random(3)
    return ODD + LONG + ["".join(pick.choice("ab1 .,'\n\té世s") for _ in range(pick.randrange(40))) for _ in range(2000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, documents, ranks_file):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.read_ranks(ranks_file)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    asked = texts()
    found = byte_pairs.decode(byte_pairs.encode(documents(asked), ranks_file), ranks_file).collect()
    assert len(found) == len(asked)
    for row in found:
        text = asked[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["data"]) == text.encode()


def test_long_parts_merge_alike_in_rows_and_by_heap(ranks_file):
    encoder = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(ranks_file))
    pick = random.Random(5)
    parts = [bytes(pick.choice(b"0123456789etaoin") for _ in range(pick.randrange(20, 300))) for _ in range(200)]
    in_rows = encoder.encode_parts(parts)
    assert all(encoder.merge_long(part) == in_rows[part] for part in parts)


def test_a_hundred_thousand_digits_are_one_part(ranks_file):
    encoder = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(ranks_file))
    run = "".join(random.Random(7).choice("0123456789") for _ in range(100_000))
    ids, sizes = encoder.encode(pa.array([run]))
    spelled = {rank: token for token, rank in encoder.ranks.items()}
    assert sizes.tolist() == [len(ids)]
    assert b"".join(spelled[i] for i in ids.tolist()) == run.encode()


def test_an_empty_table_gives_no_rows(spark, documents, ranks_file):
    assert byte_pairs.decode(byte_pairs.encode(documents([]), ranks_file), ranks_file).count() == 0
