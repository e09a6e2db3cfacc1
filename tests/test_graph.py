import itertools
import math
import os
import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tessa.operators import graph as G
from tessa.operators.stats import bootstrap_interval
from tessa.plans import network


def make(spark, pairs):
    edges = G.build_graph(spark.createDataFrame(pairs, "src string, dst string"))
    return G.graph_nodes(edges), edges


def brute_force(pairs):
    """Exact all-pairs shortest-path counts by breadth-first search in plain Python."""
    adj = {}
    for a, b in pairs:
        adj.setdefault(a, set()), adj.setdefault(b, set())
        if a != b:
            adj[a].add(b), adj[b].add(a)
    nodes = sorted(adj)
    dist, sigma = {}, {}
    for s in nodes:
        d, c, q = {s: 0}, {s: 1}, deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in d:
                    d[w], c[w] = d[v] + 1, 0
                    q.append(w)
                if d[w] == d[v] + 1:
                    c[w] += c[v]
        dist[s], sigma[s] = d, c
    n = len(nodes)
    btw = {}
    for v in nodes:
        tot = 0.0
        for s, t in itertools.permutations(nodes, 2):
            if v in (s, t) or t not in dist[s]:
                continue
            if v in dist[s] and t in dist[v] and dist[s][v] + dist[v][t] == dist[s][t]:
                tot += sigma[s][v] * sigma[v][t] / sigma[s][t]
        btw[v] = tot / ((n - 1) * (n - 2)) if n > 2 else 0.0
    ebtw = {}
    for a, b in {(min(x, y), max(x, y)) for x, y in pairs}:
        tot = 0.0
        if a != b:
            for s, t in itertools.permutations(nodes, 2):
                if t not in dist[s]:
                    continue
                for u, w in ((a, b), (b, a)):
                    if u in dist[s] and t in dist[w] and dist[s][u] + 1 + dist[w][t] == dist[s][t]:
                        tot += sigma[s][u] * sigma[w][t] / sigma[s][t]
        ebtw[(a, b)] = tot / (n * (n - 1))
    return dist, btw, ebtw


PATH = [("1", "2"), ("2", "3"), ("3", "4")]
TRIANGLES = [("a", "b"), ("b", "c"), ("a", "c"), ("d", "e"), ("e", "f"), ("d", "f"), ("c", "d")]


def test_path_hand_case(spark):
    nodes, edges = make(spark, PATH)
    summ = network.summary_of(nodes, edges).first()
    assert summ.density == 0.5 and summ.edges == 3
    apl = G.average_path_length(nodes, edges).first()
    assert math.isclose(apl.avg_path, 5 / 3)
    btw = {r.node: r.betweenness for r in G.betweenness(nodes, edges).collect()}
    assert [round(btw[k], 9) for k in "1234"] == [0, round(2 / 3, 9), round(2 / 3, 9), 0]


def test_mean_path_across_components(spark):
    nodes, edges = make(spark, PATH + [("x", "y")])
    prof = network.profile_of(nodes, edges).first()
    assert math.isclose(prof.path_mean, 4 / 3) and prof.components == 2


def test_bridge_removed_and_modularity(spark):
    nodes, edges = make(spark, TRIANGLES)
    parts = G.divisive_partitions(nodes, edges, 2)
    lab = {r.node: r.component for r in parts[2].collect()}
    assert lab == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d"}
    q = G.modularity(nodes, edges, parts[2].select("node", F.col("component").alias("community"))).first()
    assert math.isclose(q.modularity, 5 / 14) and q.communities == 2


def test_sampled_communities_with_all_nodes_equal_the_exact_ones(spark):
    nodes, edges = make(spark, TRIANGLES + [("x", "y"), ("y", "y")])
    exact = {tuple(r) for r in G.divisive_partitions(nodes, edges, 3)[3].select("node", "component").collect()}
    assert {tuple(r) for r in G.sampled_partition(nodes, edges, 3, sources=100, at_once=1, seed=1).select("node", "component").collect()} == exact
    few = G.sampled_partition(nodes, edges, 4, sources=3, at_once=2, seed=1)
    assert few.count() == 8 and few.select("component").distinct().count() >= 4


def test_metrics_from_distances_equal_brute_force(spark):
    rng = random.Random(8)
    pairs = [(str(rng.randrange(20)), str(rng.randrange(20))) for _ in range(26)] + [("30", "31"), ("32", "32")]
    nodes, edges = make(spark, pairs)
    dist, btw, _ = brute_force(pairs)
    got = network.path_metrics(nodes.withColumn("g", F.lit(1)), edges.withColumn("g", F.lit(1)), ["g"]).first()
    components = {frozenset(d) for d in dist.values()}
    means = [sum(sum(dist[s].values()) for s in c) / max(1, len(c) * (len(c) - 1)) for c in components]
    assert math.isclose(got.path_mean, sum(means) / len(means)) and math.isclose(got.betweenness_mean, sum(btw.values()) / len(btw))
    assert math.isclose(got.mean_degree, 2 * edges.count() / len(dist))


def test_degrees_sum_to_twice_edges(spark, sf001):
    deg = network.node_degrees(spark, sf001)
    m = network.friend_graph(spark, sf001).count()
    assert deg.agg(F.sum("degree")).first()[0] == 2 * m


@pytest.mark.parametrize("name", ["friend_graph", "node_degrees", "degree_distribution", "graph_summary",
                                  "connected_components"])
def test_against_sql(spark, sf001, name):
    df = getattr(network, name)(spark, sf001)
    assert assert_matches(df, getattr(network, name.upper() + "_SQL"), sf001) > 0


def test_robustness_hand_case(spark):
    star = [("0", str(i)) for i in range(1, 30)]
    nodes, edges = make(spark, star)
    rows = network._robustness(nodes, edges, G.targeted_removal(nodes, edges, 25), 25).orderBy("step").collect()
    assert len(rows) == 25 and rows[0].core == 1.0 and rows[0].removed == 0
    assert rows[1].removed == 1 and math.isclose(rows[1].core, 1 / 30)


def test_components_of_a_chain_write_few_rows_per_link(spark, monkeypatch):
    order = [str(i) for i in range(2000)]
    random.Random(4).shuffle(order)
    nodes, edges = make(spark, list(zip(order, order[1:])))
    written, keep = [], G._keep

    def counted(df):
        kept = keep(df)
        written.append(kept.count())
        return kept

    monkeypatch.setattr(G, "_keep", counted)
    assert {r.component for r in G.connected_components(nodes, edges).collect()} == {"0"}
    assert sum(written) < 8 * len(order)


def test_removal_core_equals_brute_force(spark):
    rng = random.Random(6)
    pairs = [(str(rng.randrange(40)), str(rng.randrange(40))) for _ in range(60)] + [("50", "50")]
    nodes, edges = make(spark, pairs)
    removal = G.random_removal(nodes, 8, seed=2)
    step_of = {r.node: r.step for r in removal.collect()}
    names = [r.node for r in nodes.collect()]
    expected = []
    for step in range(8):
        left = {v for v in names if step_of.get(v, 8) >= step}
        dist, _, _ = brute_force([(a, b) for a, b in pairs if a in left and b in left] + [(v, v) for v in left])
        expected.append(max(len(d) for d in dist.values()) / len(names))
    assert [r.core for r in G.removal_core(nodes, edges, removal, 8).orderBy("step").collect()] == pytest.approx(expected)


def test_random_removal_monotone(spark):
    rng = random.Random(5)
    pairs = [(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(150)]
    nodes, edges = make(spark, pairs)
    rows = network._robustness(nodes, edges, G.random_removal(nodes, 25, seed=1), 25).orderBy("step").collect()
    cores = [r.core for r in rows]
    assert all(x >= y for x, y in zip(cores, cores[1:])) and all(0 <= c <= 1 for c in cores)


def test_uniform_baseline_counts(spark):
    nodes, edges = make(spark, PATH + TRIANGLES)
    m = edges.count()
    base = G.uniform_baseline(nodes, m, replicates=3, seed=4)
    counts = {r.graph_id: r["count"] for r in base.groupBy("graph_id").count().collect()}
    assert counts == {1: m, 2: m, 3: m}
    assert base.filter(F.col("a") >= F.col("b")).count() == 0
    assert base.distinct().count() == 3 * m


def test_large_uniform_baseline_is_spread_over_more_tasks(spark, monkeypatch):
    nodes = spark.range(60).select(F.col("id").cast("string").alias("node"))
    usual = {tuple(r) for r in G.uniform_baseline(nodes, 100, replicates=2, seed=5).collect()}
    monkeypatch.setattr(G, "TASK_ROWS", 5)
    monkeypatch.setattr(G, "BAND", 7)
    spread = G.uniform_baseline(nodes, 100, replicates=2, seed=5).withColumn("task", F.spark_partition_id()).collect()
    assert {(r.graph_id, r.a, r.b) for r in spread} == usual and len(spread) == len(usual) == 200
    assert len({r.task for r in spread}) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_preferential_baseline_is_tree(spark):
    base = G.preferential_baseline(50, spark, replicates=2, seed=9)
    assert base.count() == 98
    for g in (1, 2):
        pairs = [(r.a, r.b) for r in base.filter(F.col("graph_id") == g).collect()]
        assert all(int(b) < int(a) for a, b in pairs)
        dist, _, _ = brute_force(pairs)
        assert len(dist["0"]) == 50


def test_bootstrap_constant_and_bounds(spark):
    df = spark.createDataFrame([(7.0,)] * 20, "v double")
    r = bootstrap_interval(df, "v", n_resamples=100, seed=1).first()
    assert (r.lower, r.mean, r.upper) == (7.0, 7.0, 7.0)
    df2 = spark.createDataFrame([(float(i),) for i in range(50)], "v double")
    a = bootstrap_interval(df2, "v", seed=2).first()
    b = bootstrap_interval(df2, "v", seed=2).first()
    assert a == b and 0 <= a.lower <= a.mean <= a.upper <= 49


def test_targeted_removal_equals_brute_force(spark):
    rng = random.Random(11)
    pairs = [(str(rng.randrange(80)), str(rng.randrange(80))) for _ in range(220)]
    nodes, edges = make(spark, pairs)
    got = {r.node: r.step for r in G.targeted_removal(nodes, edges, 10).collect()}
    und = {(min(a, b), max(a, b)) for a, b in pairs}
    alive = {x for e in und for x in e}
    n = len(alive)
    r = max(1, n // 10)
    want = {}
    for step in range(10):
        deg = {v: 0 for v in alive}
        for a, b in und:
            if a in alive and b in alive:
                deg[a] += 1
                deg[b] += 1
        top = sorted(alive, key=lambda v: (-deg[v], v))[:r]
        for v in top:
            want[v] = step
        alive -= set(top)
    assert got == want


def test_uniform_baseline_of_a_complete_graph(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    rows = sorted((r.graph_id, r.a, r.b) for r in G.uniform_baseline(nodes, 3, replicates=2).collect())
    assert rows == [(g, a, b) for g in (1, 2) for a, b in (("a", "b"), ("a", "c"), ("b", "c"))]
