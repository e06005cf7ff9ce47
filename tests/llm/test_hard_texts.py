"""Texts that are hard for one operator each: long runs, odd letters, word pairs, shared headings, broken tags."""

import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from studyloom.llm import extraction, language, pieces, toxicity, vocabulary


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def per_text(ids, sizes):
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def long_runs():
    pick = random.Random(2)
    return ["".join(pick.choice(signs) for _ in range(100_000)) for signs in ("0123456789", "的一是不了人我在有他", "🎈🏽x")]


def test_subword_ids_of_long_runs_equal_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    file = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = [*long_runs(), "", "a  b   ", "  x", "line\n\n end", "a▁b", None]
    found = pieces.PieceTransducer(*pieces._read_model(file)).encode(pa.array(texts))
    assert per_text(*found) == [library.encode(text or "", num_threads=1) for text in texts]


def test_word_ids_of_unusual_endings_equal_the_library():
    with open(vocabulary_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = vocabulary.WordEncoder(file.read())
    pick = random.Random(4)
    texts = ["YENİ. BİLGİ, x", "İ.", "B́. é, É.", "don't. 'TIS 12.5", "a\x01b", None, long_runs()[0][:5000]]
    texts += ["".join(pick.choice("abİÉß1 .,'\n\té世ṡ") for _ in range(pick.randrange(12))) for _ in range(3000)]
    library = encoder.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    assert per_text(*encoder.encode(pa.array(texts))) == [found.ids for found in library]


def test_toxicity_without_labelled_rows_is_one_half(spark, documents):
    docs = documents(["some words", "", None])
    machine = toxicity.learn(docs.withColumn("toxic", F.lit(None).cast("int")), "toxic")
    assert [row["score"] for row in toxicity.score(docs, machine).collect()] == [0.5] * 3


def test_toxicity_learns_a_pair_of_words_that_are_average_alone(spark, documents):
    pick = random.Random(6)
    filler = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(4000):
        first, second = i % 2, i // 2 % 2
        words = pick.sample(filler, 10) + ["alder"] * first + ["birch"] * second
        texts.append(" ".join(pick.sample(words, len(words))))
        labels.append(int(first == second))
    labelled = documents(texts).join(spark.createDataFrame(list(enumerate(labels)), "doc_id bigint, toxic int"), "doc_id")
    machine = toxicity.learn(labelled.where("doc_id < 3000"), "toxic")
    scores = {row["doc_id"]: row["score"] for row in toxicity.score(labelled.where("doc_id >= 3000"), machine).collect()}
    assert np.mean([(score >= 0.5) == labels[i] for i, score in scores.items()]) > 0.95


def test_signs_are_not_letters_and_rare_languages_are_kept(spark):
    pick = random.Random(8)
    common, rare = ([a + b for a in some for b in some] for some in (["ba", "di", "ko", "mu"], ["xy", "qe", "zu"]))
    texts = [(i, " ".join(pick.choices(common, k=60)), "aa") for i in range(400)]
    texts += [(1000 + i, " ".join(pick.choices(rare, k=5)), "bb") for i in range(3)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    model = language.learn(rows, "lang", sample_rows=100, model_grams=60)
    asked = spark.createDataFrame([(1, "xyqe zuzu"), (2, "½ ² ① Ⅷ 12"), (3, "badi"), (4, None)], "doc_id bigint, text string")
    found = {row["doc_id"]: row["language"] for row in language.identify(asked, model).collect()}
    assert found == {1: "bb", 2: "und", 3: "aa", 4: "und"}


def test_headings_that_articles_share_stay(spark):
    page = "<body><nav>Home</nav><article><h1>T{0}</h1><p>Own text {0}.</p><h2>Conclusion</h2><p>End {0}.</p></article></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    found = extraction.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {row["text"] for row in found} == {f"T{i}\nOwn text {i}.\nConclusion\nEnd {i}." for i in range(6)}


def test_many_hosts_and_one_large_host_are_extracted_alike(spark, monkeypatch):
    page = "<body><div class=top>Same</div><div class=text><h2>H {0}</h2><p>Some longer text {0}.</p></div></body>"
    rows = [(i, f"http://{'a' if i % 3 else i}.example/{i}", page.format(i)) for i in range(60)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    by_broadcast = sorted(extraction.extract(pages).collect())
    monkeypatch.setattr(extraction, "BROADCAST_BYTES", -1)
    assert sorted(extraction.extract(pages).collect()) == by_broadcast


def test_unclosed_tags_take_linear_time():
    def seconds(text):
        start = time.perf_counter()
        extraction.main_text(text, [], [])
        return time.perf_counter() - start

    for tag in ("<a ", "</a ", "<! ", "<script "):
        assert seconds(tag * 40_000) < 5
