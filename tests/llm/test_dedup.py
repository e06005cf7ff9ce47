import random
from collections import defaultdict

import numpy as np
import xxhash

from studyloom.llm import exact_dedup, simhash

GAPS = {ord(c): None for c in exact_dedup.WHITE_SPACE}


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(0).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    table = exact_dedup.PerfectHash.build(words)
    assert sorted(table.slots(words)) == list(range(5000))


def brute_groups(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[(text or "").translate(GAPS)].append((-len(text or ""), i))
    return {i: (min(group)[1], len(group)) for group in groups.values() for _, i in group}


def test_exact_copies(spark, documents):
    random.seed(2)
    texts = {i: random.choice(["a b", "ab", "a\tb ", "c", None, "", " ", "é", "x" * 50_000, "A b"]) for i in range(80)}
    texts |= {i: f"own {i}" for i in range(80, 120)}
    found = exact_dedup.deduplicate(documents(texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == brute_groups(texts)
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_dedup.deduplicate(documents([])).count() == 0


def test_history_of_earlier_deliveries(spark, documents):
    earlier = exact_dedup.digest_groups(exact_dedup.text_digests(documents({1: "seen", 2: "other"})))
    found = exact_dedup.deduplicate(documents({10: "se en", 11: "new", 12: "ne w"}), earlier).collect()
    assert {r["doc_id"]: r["keep_id"] for r in found} == {10: 1, 11: 12, 12: 12}


def brute_print(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark, documents):
    random.seed(3)
    base = [" ".join(random.choices("abcdefghij", k=400)) for _ in range(8)]
    texts = [None, "", "one", "One", "two words here", *base]
    texts += [b.replace("a b", "a q", n) for b in base for n in range(1, 6)] + base[:3]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(texts)).collect()}
    prints = [brute_print(t, 4) for t in texts]
    assert [int(found[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts)
    assert simhash.near_duplicates(documents([])).count() == 0


def test_large_cells_are_split_without_losing_links(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)
    monkeypatch.setattr(simhash, "TILE_ROWS", 2)
    prints = [0, *(1 << i for i in range(40)), (1 << 60) - 1]
    nodes = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "node bigint, fingerprint bigint")
    links = simhash.connected_components(simhash.close_links(nodes, 4)).collect()
    assert {r["node"]: r["component"] for r in links} == dict.fromkeys(range(41), 0)
