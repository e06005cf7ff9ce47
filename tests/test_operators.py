"""Dense ids, connected components and near-duplicate pairs against brute-force answers."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from studyloom.operators import similarity
from studyloom.operators.graph import connected_components, star_edges, with_component_size
from studyloom.operators.ids import with_dense_id
from studyloom.operators.similarity import similar_pairs, with_word_shingles


def test_dense_ids_cover_one_to_n_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("k", F.col("id") * 3)
    out = with_dense_id(df, "row_id")
    ids = sorted(r["row_id"] for r in out.frame.collect())
    assert ids == list(range(1, 1001))
    assert out.rows == 1000


def test_dense_ids_on_empty_input(spark):
    out = with_dense_id(spark.range(0), "row_id")
    assert out.rows == 0 and out.frame.count() == 0


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find_including_long_chains(spark):
    rng = random.Random(7)
    nodes = [f"n{i:04d}" for i in range(400)]
    chain = [(nodes[i], nodes[i + 1]) for i in range(150)]  # one long path
    extra = [(rng.choice(nodes[200:]), rng.choice(nodes[200:])) for _ in range(120)]
    edges = chain + extra
    df = spark.createDataFrame(edges, "src string, dst string")
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    got = {r["node"]: r["component"] for r in connected_components(df, node_df).collect()}
    assert got == _union_find(nodes, edges)


def test_components_on_struct_ids_and_sizes(spark):
    edges = spark.createDataFrame(
        [(("b", 2), ("a", 9)), (("c", 1), ("b", 2))],
        "src struct<f:string,r:long>, dst struct<f:string,r:long>",
    )
    nodes = spark.createDataFrame([(("z", 0),), (("a", 9),)], "node struct<f:string,r:long>")
    out = {tuple(r["node"]): (tuple(r["component"]), r["component_size"]) for r in with_component_size(connected_components(edges, nodes)).collect()}
    assert out[("c", 1)] == (("a", 9), 3)
    assert out[("z", 0)] == (("z", 0), 1)


def test_star_edges_connect_groups_without_pairs(spark):
    members = spark.createDataFrame([("g1", "x"), ("g1", "y"), ("g1", "z"), ("g2", "q")], "g string, node string")
    edges = sorted(tuple(r) for r in star_edges(members, "g", "node").collect())
    assert edges == [("y", "x"), ("z", "x")]


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def test_similar_pairs_exact_scores_and_recall(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(40)]
    titles = []
    for i in range(120):
        base = rng.sample(vocab, 8)
        titles.append((f"k{i:03d}", " ".join(base)))
        if i % 4 == 0:  # a near copy: one word swapped
            changed = base[:7] + [rng.choice(vocab)]
            titles.append((f"k{i:03d}x", " ".join(changed)))
        if i % 10 == 0:  # an exact copy
            titles.append((f"k{i:03d}y", " ".join(base)))
    df = with_word_shingles(spark.createDataFrame(titles, "id string, title string"), F.col("title"), "s").select(
        "id", "s"
    )
    sets = {r["id"]: set(r["s"]) for r in df.collect()}
    truth = {
        (a, b): _jaccard(sets[a], sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
        if _jaccard(sets[a], sets[b]) >= 0.8
    }
    got = {(r["id_a"], r["id_b"]): r["jaccard"] for r in similar_pairs(df, "id", "s", 0.8).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[p] - truth[p]) < 1e-12 for p in got)


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similar_pairs_that_share_only_common_tokens(spark, monkeypatch, threshold):
    monkeypatch.setattr(similarity, "RARE", 2)
    rng = random.Random(5)
    sets = {}
    for i in range(150):
        tokens = rng.sample("abcdefghijklmnop", rng.choice([3, 5, 9, 12, 14]))
        sets[f"k{i:03d}"] = set(tokens) | {f"own{i}-{j}" for j in range(rng.choice([0, 0, 1, 2]))}
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id string, s array<string>")
    truth = {
        (a, b): _jaccard(sets[a], sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
        if _jaccard(sets[a], sets[b]) >= threshold
    }
    rows = similar_pairs(df, "id", "s", threshold).collect()
    assert len(rows) == len(truth) > 50
    assert {(r["id_a"], r["id_b"]): r["jaccard"] for r in rows} == pytest.approx(truth)


def test_titles_of_one_template_are_not_compared_with_each_other(spark):
    titles = spark.range(400).selectExpr("concat('drug', id, ' versus placebo for early retinal lesions') AS title")
    shingles = with_word_shingles(titles, F.col("title"), "s")
    groups = shingles.select(F.monotonically_increasing_id().alias("_gid"), F.transform("s", lambda t: F.xxhash64(t)).alias("_set"))
    assert similarity._candidates(groups, 0.8).count() == 0


def test_word_shingles(spark):
    df = spark.createDataFrame([("a b c d",), ("a b",), ("x  y z",)], "t string")
    got = [sorted(r["s"]) for r in with_word_shingles(df, F.col("t"), "s").collect()]
    assert got == [["a b c", "b c d"], ["a", "b"], ["x y z"]]


def test_ordered_ids_do_not_depend_on_input_order(spark):
    names = spark.range(500).selectExpr("concat('n', id) AS name")
    runs = [with_dense_id(names.repartition(n), "row_id", order_by="name").frame for n in (1, 7)]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", "300"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        runs.append(with_dense_id(names.withColumn("other", F.upper("name")), "row_id", order_by="name").frame)
    spark.conf.set("spark.sql.shuffle.partitions", old)
    first, *others = ({r["name"]: r["row_id"] for r in run.collect()} for run in runs)
    assert all(other == first for other in others) and sorted(first.values()) == list(range(1, 501))
