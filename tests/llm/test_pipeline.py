"""The stages of the corpus pipeline on a small corpus made up for the test, with planted cases."""

import random

import corpus_pipeline

CARD = "4111 1111 1111 1111"  # the card number that payment systems use for tests


def _corpus():
    """(rows of documents, ids of toxic ones, ids that a copy replaces)."""
    random.seed(5)
    words = ["".join(random.choices("abcdefghiklmnoprstu", k=random.randint(3, 8))) for _ in range(800)]
    texts = {i: " ".join(random.choices(words, k=60)) for i in range(400)}
    toxic = set(range(0, 400, 4))
    for i in toxic:
        texts[i] = f"{texts[i]} zorgul vexbane {texts[i][:20]} zorgul"  # stand-ins for insults
    long = random.choices(words, k=4000)
    texts |= {
        500: texts[1],
        501: texts[1].replace(" ", "  "),
        502: " ".join(long),
        503: " ".join([*long[:-1], "changed"]),
        504: f"{texts[2]} card {CARD} end",
        505: None,
        506: "",
    }
    return texts, toxic, {1, 500, 503, 506}


def test_planted_cases_take_effect(spark, scratch_dir):
    texts, toxic, replaced = _corpus()
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "personal_data", "packing"]
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(texts) - toxic - replaced

    shown = corpus_pipeline.hide_personal_data(spark, documents.where("doc_id IN (3, 504)"), scratch_dir)
    assert shown.columns == documents.columns
    shown = {r["doc_id"]: r["text"] for r in shown.collect()}
    assert shown[3] == texts[3]
    assert CARD not in shown[504] and len(shown[504]) == len(texts[504]) and shown[504].startswith(texts[2])
