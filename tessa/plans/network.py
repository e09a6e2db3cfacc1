"""Friendship network reports: structure, paths, betweenness, communities, robustness, baselines.

The graph is built once per report from the raw pairs (distinct unordered edges, text
ids compared exactly). Exact path and betweenness reports search from every node;
the sampled reports search from a seeded sample of start nodes, which is the form that
scales to very large graphs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessa.operators import graph as G
from tessa.operators.stats import bootstrap_interval, dense_counts
from tessa.sources.readers import read_table


def friend_graph_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of the friendship graph, checkpointed for reuse by the traversals."""
    edges = G._keep(G.build_graph(read_table(spark, root, "friend_edge")))
    nodes = G._keep(G.graph_nodes(edges))
    return nodes, edges


def summary_of(nodes: DataFrame, edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Nodes, edges, density, mean and median degree and top node per graph."""
    by = by or []
    deg = G.degrees(nodes, edges, by)
    m = edges.groupBy(*by).agg(F.count("*").alias("edges"))
    d = deg.groupBy(*by).agg(
        F.count("*").alias("nodes"), F.avg("degree").alias("mean_degree"),
        F.median("degree").cast("double").alias("median_degree"),
        F.min(F.struct((-F.col("degree")).alias("nd"), F.col("node").alias("node"))).alias("_top"))
    out = d.join(m, by, "left") if by else d.withColumn("edges", m.select("edges").scalar())
    n = F.col("nodes")
    density = F.when(n < 2, F.lit(0.0)).otherwise(2.0 * F.coalesce("edges", F.lit(0)) / (n * (n - 1)))
    return out.select(*by, "nodes", F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
                      density.alias("density"), "mean_degree", "median_degree",
                      F.col("_top.node").alias("top_node"), (-F.col("_top.nd")).alias("top_degree"))


def profile_of(nodes: DataFrame, edges: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Degree, component, path-length and betweenness summary per graph.

    Path lengths and betweenness come from one search from every node (per-source hop
    sums and Brandes dependencies are produced by the same pass).
    """
    by = by or []
    summ = summary_of(nodes, edges, by)
    comps = G.connected_components(nodes, edges, by)
    sizes = G.component_sizes(comps, by).groupBy(*by).agg(
        F.count("*").alias("components"), F.max("size").alias("largest_component"))
    src = G.all_sources(nodes, by)
    stats = G.shortest_paths(nodes, edges, src, by, dependencies=True)
    paths = G.path_lengths_from(comps, stats, by).groupBy(*by).agg(
        F.avg("avg_path").alias("path_mean"), F.min("avg_path").alias("path_min"),
        F.max("avg_path").alias("path_max"))
    btw = G.betweenness_from(nodes, src, stats, by).groupBy(*by).agg(
        F.avg("betweenness").alias("betweenness_mean"),
        F.median("betweenness").cast("double").alias("betweenness_median"),
        F.max("betweenness").alias("betweenness_max"))
    if by:
        out = summ.join(sizes, by).join(paths, by).join(btw, by)
    else:
        out = summ
        for part in (sizes, paths, btw):
            for c in part.columns:
                out = out.withColumn(c, part.select(c).scalar())
    return out.select(*by, "nodes", "edges", "density", "mean_degree", "median_degree", "components",
                      "largest_component", "path_mean", "path_min", "path_max", "betweenness_mean",
                      "betweenness_median", "betweenness_max")


# ---- registered reports -------------------------------------------------------------

def friend_graph(spark: SparkSession, root: str) -> DataFrame:
    return G.build_graph(read_table(spark, root, "friend_edge"))


def node_degrees(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return G.degrees(nodes, edges)


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dense_counts(node_degrees(spark, root), "degree", "n_nodes")


def graph_summary(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return summary_of(nodes, edges)


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    comps = G.connected_components(nodes, edges)
    return comps.join(G.component_sizes(comps), ["component"]).select("node", "component", "size")


def average_path_length(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return G.average_path_length(nodes, edges)


def node_betweenness(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return G.betweenness(nodes, edges)


def edge_betweenness(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return G.edge_betweenness(nodes, edges)


def network_profile(spark: SparkSession, root: str) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return profile_of(nodes, edges)


def divisive_communities(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    parts = G.divisive_partitions(nodes, edges, k)
    final = parts[max(parts)]
    return final.select("node", F.col("component").alias("community"))


def sampled_communities(spark: SparkSession, root: str, more: int = 5, sources: int = 256, share: float = 0.15, seed: int = 31) -> DataFrame:
    """Communities by estimated edge betweenness: the graph is split until it has ``more`` communities than components.

    Each round removes the given ``share`` of all edges. One row per node with its community's smallest node and its size.
    """
    nodes, edges = friend_graph_tables(spark, root)
    before = G.connected_components(nodes, edges).select("component").distinct().count()
    comps = G.sampled_partition(nodes, edges, before + more, sources, max(1, int(edges.count() * share)), seed)
    return comps.join(G.component_sizes(comps), "component").select("node", F.col("component").alias("community"), "size")


def partition_modularity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    parts = G.divisive_partitions(nodes, edges, k)
    labels = parts[max(parts)].select("node", F.col("component").alias("community"))
    return G.modularity(nodes, edges, labels).select(F.lit(k).alias("k"), "communities", "modularity")


def best_partition(spark: SparkSession, root: str, k_max: int = 19) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    parts = G.divisive_partitions(nodes, edges, k_max)
    top = max(parts)
    frames = [parts[min(kk, top)].select(F.lit(kk).alias("k"), "node", F.col("component").alias("community"))
              for kk in range(1, k_max + 1)]
    scored = G.modularity(nodes, edges, G._union(frames), by=["k"])
    best = scored.select(F.max(F.struct(F.round("modularity", 12).alias("q"), F.col("k").alias("k")))).scalar()
    return scored.select(F.col("k").cast("int"), "communities", "modularity",
                         (F.col("k") == best.getField("k")).alias("best"))


def _robustness(nodes: DataFrame, edges: DataFrame, removal: DataFrame, steps: int) -> DataFrame:
    n = nodes.count()
    r = max(1, n // steps)
    core = G.removal_core(nodes, edges, removal, steps)
    return core.select(F.col("step").cast("int"),
                       F.least(F.col("step") * r, F.lit(n)).cast("long").alias("removed"), "core")


def robustness_targeted(spark: SparkSession, root: str, steps: int = 25) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return _robustness(nodes, edges, G.targeted_removal(nodes, edges, steps), steps)


def robustness_random(spark: SparkSession, root: str, steps: int = 25, seed: int = 7) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return _robustness(nodes, edges, G.random_removal(nodes, steps, seed), steps)


def uniform_baseline_graph(spark: SparkSession, root: str, replicates: int = 10, seed: int = 11) -> DataFrame:
    nodes, edges = friend_graph_tables(spark, root)
    return G.uniform_baseline(nodes, edges.count(), replicates, seed)


def preferential_baseline_graph(spark: SparkSession, root: str, replicates: int = 10, seed: int = 13) -> DataFrame:
    nodes, _ = friend_graph_tables(spark, root)
    return G.preferential_baseline(nodes.count(), spark, replicates, seed)


def path_metrics(nodes: DataFrame, edges: DataFrame, by: list[str]) -> DataFrame:
    """``path_mean``, ``betweenness_mean`` and ``mean_degree`` of each graph, from distances alone.

    A shortest path of h hops passes h - 1 nodes, so the nodes' betweenness adds up to the sum of (hops - 1) over all
    ordered connected pairs, whatever the number of paths.
    """
    comps = G.connected_components(nodes, edges, by)
    stats = G.shortest_paths(nodes, edges, G.all_sources(nodes, by), by, dependencies=False)
    paths = G.path_lengths_from(comps, stats, by).groupBy(*by).agg(F.avg("avg_path").alias("path_mean"), F.sum("nodes").alias("n"))
    inner = stats.per_source.groupBy(*by).agg(F.sum(F.col("total_hops") - F.col("reached")).alias("inner"))
    degree = G.degrees(nodes, edges, by).groupBy(*by).agg(F.avg("degree").alias("mean_degree"))
    n = F.col("n")
    between = F.when(n < 3, F.lit(0.0)).otherwise(F.coalesce("inner", F.lit(0)) / (n * (n - 1) * (n - 2)))
    return paths.join(inner, by, "left").join(degree, by).select(*by, "path_mean", between.alias("betweenness_mean"), "mean_degree")


BASELINE_METRICS = ["path_mean", "betweenness_mean", "mean_degree"]


def baseline_comparison(spark: SparkSession, root: str, model: str = "uniform", replicates: int = 10,
                        seed: int = 17) -> DataFrame:
    """Observed metrics next to 68% bootstrap intervals over random baseline graphs."""
    nodes, edges = friend_graph_tables(spark, root)
    if model == "uniform":
        base = G.uniform_baseline(nodes, edges.count(), replicates, seed)
    elif model == "preferential":
        base = G.preferential_baseline(nodes.count(), spark, replicates, seed)
    else:
        raise ValueError(f"unknown baseline model {model!r}")
    base = G._keep(base)
    base_nodes = G._keep(G.graph_nodes(base, ["graph_id"]))
    reps = path_metrics(base_nodes, base, ["graph_id"])
    observed = path_metrics(nodes.withColumn("graph_id", F.lit(0)), edges.withColumn("graph_id", F.lit(0)), ["graph_id"])
    long_reps = reps.select("graph_id", F.explode(F.array(*[
        F.struct(F.lit(mt).alias("metric"), F.col(mt).cast("double").alias("value"))
        for mt in BASELINE_METRICS])).alias("x")).select("graph_id", "x.*")
    obs = observed.select(F.explode(F.array(*[
        F.struct(F.lit(mt).alias("metric"), F.col(mt).cast("double").alias("observed"))
        for mt in BASELINE_METRICS])).alias("x")).select("x.*")
    interval = bootstrap_interval(long_reps, "value", ["metric"], n_resamples=100, confidence=0.68, seed=seed)
    return obs.join(interval, ["metric"]).select("metric", "observed", "lower", "mean", "upper")


def degree_bootstrap_interval(spark: SparkSession, root: str, n_resamples: int = 100,
                              confidence: float = 0.68, seed: int = 19) -> DataFrame:
    return bootstrap_interval(node_degrees(spark, root), "degree", n_resamples=n_resamples,
                              confidence=confidence, seed=seed)


def _largest_component(nodes: DataFrame, edges: DataFrame) -> tuple[str, int, DataFrame]:
    """Label, size and members of the largest component (ties: smallest label)."""
    comps = G.connected_components(nodes, edges)
    top = G.component_sizes(comps).orderBy(F.desc("size"), "component").first()
    return top["component"], top["size"], comps.filter(F.col("component") == top["component"]).select("node")


def sampled_path_length(spark: SparkSession, root: str, sources: int = 1000, seed: int = 23) -> DataFrame:
    """Mean hops in the largest component, estimated from sampled start nodes."""
    nodes, edges = friend_graph_tables(spark, root)
    label, size, members = _largest_component(nodes, edges)
    sub_edges = edges.join(members.withColumnRenamed("node", "a"), ["a"], "left_semi")
    start = G.sample_sources(members, sources, seed)
    stats = G.shortest_paths(members, sub_edges, start, dependencies=False)
    agg = stats.per_source.agg(F.count("*").alias("sources"), F.sum("total_hops").alias("_h"),
                               F.sum("reached").alias("_r"))
    return agg.select(F.lit(label).alias("component"), F.lit(size).cast("long").alias("nodes"),
                      F.col("sources").cast("long"),
                      F.when(F.col("_r") > 0, F.col("_h") / F.col("_r")).otherwise(F.lit(0.0)).alias("avg_path"))


def sampled_betweenness(spark: SparkSession, root: str, sources: int = 1000, seed: int = 29) -> DataFrame:
    """Node betweenness estimated from sampled sources, scaled by nodes / sources."""
    nodes, edges = friend_graph_tables(spark, root)
    return G.betweenness(nodes, edges, sources=G.sample_sources(nodes, sources, seed))


FRIEND_GRAPH_SQL = """
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edge
"""

NODE_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edge)
SELECT node, count(*) AS degree FROM (SELECT a AS node FROM e UNION ALL SELECT b FROM e) GROUP BY node
"""

DEGREE_DISTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edge),
d AS (SELECT node, count(*) AS degree FROM (SELECT a AS node FROM e UNION ALL SELECT b FROM e) GROUP BY node),
g AS (SELECT unnest(range((SELECT min(degree) FROM d), (SELECT max(degree) FROM d) + 1)) AS degree)
SELECT g.degree, count(d.node) AS n_nodes FROM g LEFT JOIN d ON g.degree = d.degree GROUP BY g.degree
"""

GRAPH_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edge),
d AS (SELECT node, count(*) AS degree FROM (SELECT a AS node FROM e UNION ALL SELECT b FROM e) GROUP BY node)
SELECT count(*) AS nodes, (SELECT count(*) FROM e) AS edges,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE 2.0 * (SELECT count(*) FROM e) / (count(*) * (count(*) - 1)) END AS density,
       avg(degree) AS mean_degree, median(degree)::DOUBLE AS median_degree,
       arg_min(node, (-degree, node)) AS top_node, max(degree) AS top_degree
FROM d
"""

CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM friend_edge WHERE src <> dst),
adj AS (SELECT a AS s, b AS t FROM e UNION SELECT b, a FROM e),
nodes AS (SELECT src AS node FROM friend_edge UNION SELECT dst FROM friend_edge),
walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, adj.t FROM walk w JOIN adj ON w.reach = adj.s
),
lab AS (SELECT node, min(reach) AS component FROM walk GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM lab
"""
