"""Graph operators on edge tables.

A graph is a node table ``(*by, node)`` and an edge table ``(*by, a, b)`` with ``a <= b``
(text order), undirected, self-loops kept as a single edge. The optional ``by`` columns
carry a graph id, so many graphs (baseline replicates, removal steps) are processed by
the same Spark jobs instead of a driver loop per graph.

Traversals are level-synchronous joins driven by a small driver loop; each round is
checkpointed into the session's shared checkpoint folder so lineage stays short and a
lost executor recomputes at most one round.

References: contraction to the smallest neighbour for components; Brandes (2001)
for betweenness; Brandes and Pich (2007) for source sampling.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessa.operators import path_search
from tessa.session import materialize, release


def _keep(df: DataFrame) -> DataFrame:
    return materialize(df)


def node_index(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dense long id per (graph, node), ascending in (graph, node text) order: ``(*by, node, _id)``.

    Traversals join and aggregate on these longs instead of text ids; because the order
    follows the text order within each graph, the smallest id is the smallest node.
    """
    from tessa.operators.stats import dense_index
    return _keep(dense_index(nodes.select(*by, "node"), [], [*by, "node"], "_id"))


def id_adjacency(edges: DataFrame, index: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both directions of the non-loop edges as ``(src, dst)`` long ids."""
    ia = index.select(*by, F.col("node").alias("a"), F.col("_id").alias("_ia"))
    ib = index.select(*by, F.col("node").alias("b"), F.col("_id").alias("_ib"))
    e = edges.filter(F.col("a") != F.col("b")).join(ia, [*by, "a"]).join(ib, [*by, "b"])
    return _keep(e.select(F.col("_ia").alias("src"), F.col("_ib").alias("dst"))
                 .unionAll(e.select(F.col("_ib").alias("src"), F.col("_ia").alias("dst"))))


def build_graph(pairs: DataFrame, src: str = "src", dst: str = "dst", by: Sequence[str] = ()) -> DataFrame:
    """Distinct undirected edges ``(a, b)``, ``a <= b``; repeated and reversed pairs merge."""
    return pairs.select(*by, F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def graph_nodes(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every id that occurs in an edge."""
    return (edges.select(*by, F.col("a").alias("node"))
            .union(edges.select(*by, F.col("b").alias("node"))).distinct())


def adjacency(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Both directions of every edge that is not a self-loop, as ``(src, dst)``."""
    e = edges.filter(F.col("a") != F.col("b"))
    return (e.select(*by, F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionAll(e.select(*by, F.col("b").alias("src"), F.col("a").alias("dst"))))


def degrees(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Edges touching each node; a self-loop counts twice; isolated nodes get 0."""
    ends = (edges.select(*by, F.col("a").alias("node"))
            .unionAll(edges.select(*by, F.col("b").alias("node"))))
    counts = ends.groupBy(*by, "node").agg(F.count("*").alias("degree"))
    return (nodes.join(counts, [*by, "node"], "left")
            .select(*by, "node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def component_ids(links: DataFrame) -> DataFrame:
    """``(v, c)`` for long ids with links ``(a, b)``, ``a < b``: the smallest id that ``v`` can reach.

    Each round hangs every id under its smallest smaller neighbour's own smallest one, and replaces the links' ends by
    what they hang under. Links inside a component fall away, so the table shrinks from round to round and all
    rounds together cost little more than the first. An id that is the smallest of its component may be missing.
    """
    links, rounds = _keep(links.distinct()), []
    while not links.isEmpty():
        least = _keep(links.groupBy(F.col("b").alias("v")).agg(F.min("a").alias("c")))
        above = least.select(F.col("v").alias("c"), F.col("c").alias("_top"))
        hung = _keep(least.join(above, "c", "left").select("v", F.coalesce("_top", "c").alias("c")))
        ends = (links.join(hung.select(F.col("v").alias("b"), F.col("c").alias("_b")), "b")
                .join(hung.select(F.col("v").alias("a"), F.col("c").alias("_a")), "a", "left")
                .select(F.coalesce("_a", "a").alias("_a"), "_b").filter("_a != _b"))
        following = _keep(ends.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
        release(links)
        release(least)
        links = following
        rounds.append(hung)
    labels = rounds.pop() if rounds else links.select(F.col("b").alias("v"), F.col("a").alias("c"))
    while rounds:
        later = labels.select(F.col("v").alias("c"), F.col("c").alias("_root"))
        labels = _keep(rounds.pop().join(later, "c", "left").select("v", F.coalesce("_root", "c").alias("c")).unionAll(labels).distinct())
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Component of each node, labelled by its smallest reachable node id: ``(*by, node, component)``."""
    by = list(by)
    index = node_index(nodes, by)
    ia = index.select(*by, F.col("node").alias("a"), F.col("_id").alias("_ia"))
    ib = index.select(*by, F.col("node").alias("b"), F.col("_id").alias("_ib"))
    labels = component_ids(edges.filter(F.col("a") != F.col("b")).join(ia, [*by, "a"]).join(ib, [*by, "b"])
                           .select(F.least("_ia", "_ib").alias("a"), F.greatest("_ia", "_ib").alias("b")))
    names = index.select(F.col("_id").alias("c"), F.col("node").alias("component"))
    return (index.join(labels.withColumnRenamed("v", "_id"), ["_id"], "left").withColumn("c", F.coalesce("c", "_id"))
            .join(names, ["c"]).select(*by, "node", "component"))


def component_sizes(components: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return components.groupBy(*by, "component").agg(F.count("*").alias("size"))


@dataclass
class PathStats:
    """Results of shortest-path searches from a set of sources."""

    per_source: DataFrame   # (*by, s, reached, total_hops): other nodes reached and their hop sum
    node_dependency: DataFrame | None   # (*by, node, dependency): Brandes sum over the sources
    edge_dependency: DataFrame | None   # (*by, a, b, dependency)


def shortest_paths(nodes: DataFrame, edges: DataFrame, sources: DataFrame, by: Sequence[str] = (),
                   dependencies: bool = True, edge_values: bool = False, cells: int = 2_000_000_000) -> PathStats:
    """Breadth-first search with path counts from every source, optionally with Brandes' pass.

    ``sources`` is ``(*by, s)``. Many sources are searched together, as ``path_search`` describes; one pass takes as
    many as keep its tables, with an entry per source and node, below about ``cells`` entries.
    """
    by = list(by)
    index = node_index(nodes, by)
    adj = path_search.packed_edges(id_adjacency(edges, index, by))
    from tessa.operators.stats import dense_index
    src_ids = sources.select(*by, F.col("s").alias("node")).join(index, [*by, "node"]).select(F.col("_id").alias("s"))
    numbered = _keep(dense_index(src_ids, [], ["s"], "number"))
    total, size = numbered.count(), max(1, index.count())
    kind = np.float64 if dependencies or edge_values else np.uint8
    width = path_search._width(kind)
    at_once = max(width, cells * (1 if kind is np.float64 else 64) // size // width * width)
    per_source, node_parts, edge_parts = [numbered.limit(0).select("number", F.lit(0).cast("long").alias("reached"), F.lit(0).cast("long").alias("total_hops"))], [], []
    for first in range(0, total, at_once):
        found = path_search.levels(adj, numbered.filter((F.col("number") >= first) & (F.col("number") < first + at_once)), kind)
        per_source.append(_keep(path_search.hop_sums(found, kind)))
        if dependencies or edge_values:
            by_node, by_edge = path_search.dependencies(found, adj, edge_values)
            node_parts += [by_node] if by_node is not None else []
            edge_parts += [by_edge] if by_edge is not None else []
        for level in found:
            release(level)
    names = index.select(*by, "node", F.col("_id").alias("_k"))
    per = (_keep(_union(per_source)).join(numbered, "number").join(names.withColumnRenamed("_k", "s"), ["s"])
           .select(*by, F.col("node").alias("s"), "reached", "total_hops"))
    node_dep = edge_dep = None
    if node_parts:
        node_dep = (_keep(_union(node_parts)).groupBy("v").agg(F.sum("dependency").alias("dependency"))
                    .join(names.withColumnRenamed("_k", "v"), ["v"]).select(*by, "node", "dependency"))
    if edge_parts:
        na = index.select(*by, F.col("node").alias("a"), F.col("_id").alias("_ia"))
        nb = index.select(F.col("node").alias("b"), F.col("_id").alias("_ib"))
        edge_dep = (_keep(_union(edge_parts)).groupBy(F.least("src", "dst").alias("_ia"), F.greatest("src", "dst").alias("_ib"))
                    .agg(F.sum("dependency").alias("dependency")).join(na, ["_ia"]).join(nb, ["_ib"]).select(*by, "a", "b", "dependency"))
    return PathStats(per, node_dep, edge_dep)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionAll(f)
    return out


def all_sources(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return nodes.select(*by, F.col("node").alias("s"))


def sample_sources(nodes: DataFrame, k: int, seed: int, by: Sequence[str] = ()) -> DataFrame:
    """``k`` nodes drawn uniformly without replacement (all when fewer): smallest seeded hash."""
    ranked = nodes.withColumn("_h", F.xxhash64(F.lit(seed), F.col("node")))
    if by:
        w = Window.partitionBy(*by).orderBy("_h", "node")
        return (ranked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
                .select(*by, F.col("node").alias("s")))
    return ranked.orderBy("_h", "node").limit(k).select(F.col("node").alias("s"))


def betweenness(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = (),
                sources: DataFrame | None = None) -> DataFrame:
    """Normalised node betweenness ``(*by, node, betweenness)``.

    Sum over ordered pairs of distinct other nodes of the share of shortest paths through
    the node, divided by (n-1)(n-2) with n the graph's nodes (0 when n < 3). With sampled
    ``sources`` the sum is scaled by n / sources (Brandes and Pich 2007).
    """
    by = list(by)
    src = sources if sources is not None else all_sources(nodes, by)
    stats = shortest_paths(nodes, edges, src, by, dependencies=True)
    return betweenness_from(nodes, src, stats, by)


def betweenness_from(nodes: DataFrame, src: DataFrame, stats: PathStats, by: Sequence[str] = ()) -> DataFrame:
    """Node betweenness from the dependencies of a finished search from ``src``."""
    by = list(by)
    n = nodes.groupBy(*by).agg(F.count("*").alias("_n"))
    k = src.groupBy(*by).agg(F.count("*").alias("_k"))
    base = nodes.select(*by, "node")
    if stats.node_dependency is not None:
        base = base.join(stats.node_dependency, [*by, "node"], "left")
    else:
        base = base.withColumn("dependency", F.lit(None).cast("double"))
    scale = F.when(F.col("_n") < 3, F.lit(0.0)).otherwise(
        (F.col("_n") / F.col("_k")) / ((F.col("_n") - 1) * (F.col("_n") - 2)))
    joined = base.join(n, by, "left").join(k, by, "left") if by else \
        base.withColumn("_n", n.select("_n").scalar()).withColumn("_k", k.select("_k").scalar())
    return joined.select(*by, "node", (F.coalesce("dependency", F.lit(0.0)) * scale).alias("betweenness"))


def edge_betweenness(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalised edge betweenness ``(*by, a, b, betweenness)``, divided by n(n-1); self-loops 0."""
    by = list(by)
    stats = shortest_paths(nodes, edges, all_sources(nodes, by), by, dependencies=True,
                           edge_values=True)
    base = edges.select(*by, "a", "b")
    if stats.edge_dependency is not None:
        base = base.join(stats.edge_dependency, [*by, "a", "b"], "left")
    else:
        base = base.withColumn("dependency", F.lit(None).cast("double"))
    n = nodes.groupBy(*by).agg(F.count("*").alias("_n"))
    joined = base.join(n, by, "left") if by else base.withColumn("_n", n.select("_n").scalar())
    scale = F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(1.0 / (F.col("_n") * (F.col("_n") - 1)))
    return joined.select(*by, "a", "b", (F.coalesce("dependency", F.lit(0.0)) * scale).alias("betweenness"))


def average_path_length(nodes: DataFrame, edges: DataFrame, by: Sequence[str] = (),
                        components: DataFrame | None = None) -> DataFrame:
    """Mean hops over ordered pairs of distinct nodes per component: ``(*by, component, nodes, avg_path)``."""
    by = list(by)
    comps = components if components is not None else connected_components(nodes, edges, by)
    stats = shortest_paths(nodes, edges, all_sources(nodes, by), by, dependencies=False)
    return path_lengths_from(comps, stats, by)


def path_lengths_from(comps: DataFrame, stats: PathStats, by: Sequence[str] = ()) -> DataFrame:
    """Per-component mean hops from the per-source sums of a search from every node."""
    by = list(by)
    per = comps.join(stats.per_source.withColumnRenamed("s", "node"), [*by, "node"], "left")
    return (per.groupBy(*by, "component")
            .agg(F.count("*").alias("nodes"), F.sum(F.coalesce("total_hops", F.lit(0))).alias("_hops"))
            .select(*by, "component", "nodes",
                    F.when(F.col("nodes") < 2, F.lit(0.0))
                    .otherwise(F.col("_hops") / (F.col("nodes") * (F.col("nodes") - 1))).alias("avg_path")))


def modularity(nodes: DataFrame, edges: DataFrame, communities: DataFrame,
               by: Sequence[str] = ()) -> DataFrame:
    """Modularity of partitions of one graph: sum over communities of L_c/m - (D_c/2m)^2.

    ``communities`` is ``(*by, node, community)``; ``by`` tells several partitions of the
    same graph apart (one per k, say), so all of them are scored by one job. L_c counts
    edges with both ends in c (self-loops included), D_c sums degrees (self-loop twice).
    """
    by = list(by)
    lab = communities.select(*by, "node", "community")
    m = edges.count()
    inner = (edges.join(lab.withColumnRenamed("node", "a").withColumnRenamed("community", "_ca"), ["a"])
             .join(lab.withColumnRenamed("node", "b").withColumnRenamed("community", "_cb"), [*by, "b"])
             .filter(F.col("_ca") == F.col("_cb"))
             .groupBy(*by, F.col("_ca").alias("community")).agg(F.count("*").alias("_l")))
    deg = (degrees(nodes, edges).join(lab, ["node"])
           .groupBy(*by, "community").agg(F.sum("degree").alias("_d")))
    per = deg.join(inner, [*by, "community"], "left").fillna(0, ["_l"])
    term = F.col("_l") / F.lit(float(m)) - F.pow(F.col("_d") / F.lit(2.0 * m), 2) if m else F.lit(0.0)
    return per.groupBy(*by).agg(F.count("*").alias("communities"), F.sum(term).alias("modularity"))


def divisive_partitions(nodes: DataFrame, edges: DataFrame, k_max: int) -> dict[int, DataFrame]:
    """Girvan-Newman partitions for k = 1..k_max: ``{k: (node, community)}``.

    While there are fewer than k components, the edge of highest betweenness on the
    current graph is removed (ties: smallest (a, b)). One pass records every k. After a
    removal only the component that lost the edge is searched again: dependencies of
    edges elsewhere do not change. Unnormalised dependencies are compared, which ranks
    edges exactly as the normalised values do.
    """
    comps = connected_components(nodes, edges)
    count = comps.select("component").distinct().count()
    parts = {k: comps for k in range(1, min(count, k_max) + 1)}
    if count >= k_max:
        return parts
    current = _keep(edges.select("a", "b"))
    deps = None
    while count < k_max:
        if deps is None:
            deps = _edge_dependencies(nodes, current)
        top = deps.orderBy(F.desc("_score"), "a", "b").first()
        if top is None:
            break
        current = _keep(current.filter(~((F.col("a") == top["a"]) & (F.col("b") == top["b"]))))
        label = comps.filter(F.col("node") == top["a"]).first()["component"]
        sub_nodes = comps.filter(F.col("component") == label).select("node")
        sub_edges = current.join(sub_nodes.withColumnRenamed("node", "a"), ["a"], "left_semi")
        sub_comps = connected_components(sub_nodes, sub_edges)
        comps = _keep(comps.filter(F.col("component") != label).unionByName(sub_comps))
        new_count = count - 1 + sub_comps.select("component").distinct().count()
        kept = deps.join(sub_nodes.withColumnRenamed("node", "a"), ["a"], "left_anti")
        deps = _keep(kept.unionByName(_edge_dependencies(sub_nodes, sub_edges)))
        for k in range(count + 1, min(new_count, k_max) + 1):
            parts[k] = comps
        count = new_count
    return parts


def _edge_dependencies(nodes: DataFrame, edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    stats = shortest_paths(nodes, edges, all_sources(nodes) if sources is None else sources, dependencies=True, edge_values=True)
    base = edges.select("a", "b")
    if stats.edge_dependency is not None:
        base = base.join(stats.edge_dependency, ["a", "b"], "left")
    else:
        base = base.withColumn("dependency", F.lit(None).cast("double"))
    return base.select("a", "b", F.round(F.coalesce("dependency", F.lit(0.0)), 9).alias("_score"))


def sampled_partition(nodes: DataFrame, edges: DataFrame, k: int, sources: int, at_once: int, seed: int) -> DataFrame:
    """Communities ``(node, component)`` of a large graph: at least ``k``, if it has as many nodes.

    Like ``divisive_partitions``, but each round estimates the edges' betweenness from ``sources`` start nodes, drawn anew, and removes
    the ``at_once`` highest edges together (ties: smallest (a, b)). With all nodes and one edge at a time it is exact.
    """
    current, rounds = _keep(edges.filter("a != b").select("a", "b")), 0
    comps = _keep(connected_components(nodes, current))
    while comps.select("component").distinct().count() < k and not current.isEmpty():
        scores = _keep(_edge_dependencies(nodes, current, sample_sources(nodes, sources, seed + rounds)))
        top = _keep(top_ranked(scores.withColumn("_low", -F.col("_score")), ["_low", "a", "b"], at_once).select("a", "b"))
        current = _keep(current.join(top, ["a", "b"], "left_anti"))
        comps = _keep(connected_components(nodes, current))
        rounds += 1
    return comps


def top_ranked(df: DataFrame, order: Sequence, r: int) -> DataFrame:
    """The ``r`` first rows by ``order`` (a total order), found by a distributed sort."""
    from tessa.operators.stats import dense_index
    return dense_index(df, [], list(order), "_rank").filter(F.col("_rank") < r).drop("_rank")


def removal_core(nodes: DataFrame, edges: DataFrame, removal: DataFrame, steps: int) -> DataFrame:
    """Largest-component share per step, given each node's removal step ``(node, step)``.

    A node removed at step s belongs to the graphs of steps 0..s (it is recorded before
    its removal); unremoved nodes belong to all. All step graphs go through one batched
    components job, in which a node has an id of its own for each step. Nodes without
    edges are never copied: they only matter where a step has no edge left.
    """
    last = F.lit(steps - 1)
    upto = _keep(node_index(nodes).join(removal, ["node"], "left")
                 .select("node", "_id", F.least(F.coalesce("step", last), last).alias("_upto")))
    n, end = upto.agg(F.count("*"), F.max("_upto")).first()
    ia, ib = (upto.select(F.col("node").alias(c), F.col("_id").alias(f"_i{c}"), F.col("_upto").alias(f"_u{c}")) for c in "ab")
    links = (edges.filter(F.col("a") != F.col("b")).join(ia, ["a"]).join(ib, ["b"])
             .select(F.least("_ia", "_ib").alias("a"), F.greatest("_ia", "_ib").alias("b"),
                     F.explode(F.sequence(F.lit(0), F.least("_ua", "_ub"))).alias("step")))
    labels = component_ids(links.select(*((F.col(c) * steps + F.col("step")).alias(c) for c in "ab")))
    others = labels.filter("v != c").groupBy("c").agg(F.count("*").alias("_n"))
    largest = others.groupBy((F.col("c") % steps).alias("step")).agg((F.max("_n") + 1).alias("_big"))
    grid = nodes.sparkSession.range(steps).select(F.col("id").cast("int").alias("step"))
    alone = F.when(F.col("step") <= F.lit(-1 if end is None else end), 1).otherwise(0)
    return (grid.join(largest, ["step"], "left")
            .select("step", (F.coalesce("_big", alone) / F.lit(float(n) if n else 1.0)).alias("core")))


def top_by_degree(deg: DataFrame, r: int, tie_rows: int = 1_000_000) -> DataFrame:
    """The ``r`` nodes of highest degree, ties by smallest node, without sorting all nodes.

    A histogram of degrees (one row per distinct degree) gives the threshold degree D at
    which the count from the top reaches ``r``: every node above D is taken, and only the
    nodes at D are ordered by id for the remaining places (by a distributed sort when
    there are many of them).
    """
    hist = deg.groupBy("degree").agg(F.count("*").alias("n")).orderBy(F.desc("degree")).collect()
    taken, threshold = 0, None
    for row in hist:
        if taken + row["n"] >= r:
            threshold = row["degree"]
            break
        taken += row["n"]
    if threshold is None:
        return deg.select("node")
    need = r - taken
    above = deg.filter(F.col("degree") > threshold).select("node")
    ties = deg.filter(F.col("degree") == threshold).select("node")
    n_ties = next(row["n"] for row in hist if row["degree"] == threshold)
    if n_ties > tie_rows:
        from tessa.operators.stats import dense_index
        first = dense_index(ties, [], ["node"], "_rank").filter(F.col("_rank") < need).select("node")
    else:
        first = ties.orderBy("node").limit(need)
    return above.unionByName(first)


def targeted_removal(nodes: DataFrame, edges: DataFrame, steps: int = 25) -> DataFrame:
    """Removal step of each node when the top-degree nodes go first, degrees recomputed.

    Each step removes r = max(1, n // steps) nodes of highest current degree (ties:
    smallest id). Degrees are kept as a table and lowered by the removed nodes' edges
    after each step, which equals recounting them on the shrunken graph. Returns
    ``(node, step)`` for removed nodes.
    """
    n = nodes.count()
    r = max(1, n // steps)
    adj = _keep(adjacency(edges.select("a", "b")))
    current = _keep(degrees(nodes.select("node"), edges.select("a", "b")))
    removed = []
    for step in range(steps):
        top = _keep(top_by_degree(current, r))
        removed.append(top.withColumn("step", F.lit(step)))
        loss = (adj.join(top.withColumnRenamed("node", "dst"), ["dst"], "left_semi")
                .groupBy(F.col("src").alias("node")).agg(F.count("*").alias("_loss")))
        current = _keep(current.join(top, ["node"], "left_anti").join(loss, ["node"], "left")
                        .select("node", (F.col("degree") - F.coalesce("_loss", F.lit(0))).alias("degree")))
    return _union(removed)


def random_removal(nodes: DataFrame, steps: int = 25, seed: int = 0) -> DataFrame:
    """Removal step of each node for uniform removal without replacement: a seeded permutation cut into blocks of r."""
    from tessa.operators.stats import dense_index
    n = nodes.count()
    r = max(1, n // steps)
    ranked = dense_index(nodes.select("node", F.xxhash64(F.lit(seed), "node").alias("_h")), [], ["_h", "node"], "_rank")
    return ranked.select("node", (F.col("_rank") / r).cast("int").alias("step")).filter(F.col("step") < steps)


#: Rows of a baseline graph that one task should hold at most, and draws that are ordered together.
TASK_ROWS, BAND = 2_000_000, 10_000


def _spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` by ``keys`` over more tasks than the session's setting, if ``rows`` are too many for those."""
    tasks = -(-rows // TASK_ROWS)
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _first_draws(drawn: DataFrame, m: int) -> DataFrame:
    """The ``m`` rows of smallest ``_first`` per graph. Bands of draws are counted, and only the band that holds the last place is ordered."""
    drawn = drawn.withColumn("_band", F.floor(F.col("_first") / BAND))
    earlier = Window.partitionBy("graph_id").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (drawn.groupBy("graph_id", "_band").agg(F.count("*").alias("_size"))
             .withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).filter(F.col("_before") < m))
    placed = drawn.join(F.broadcast(bands), ["graph_id", "_band"])
    whole = F.col("_before") + F.col("_size") <= m
    place = F.row_number().over(Window.partitionBy("graph_id", "_band").orderBy("_first"))
    last = placed.filter(~whole).withColumn("_place", place).filter(F.col("_before") + F.col("_place") <= m)
    return placed.filter(whole).select(*(pair := ["graph_id", "_lo", "_hi"])).unionAll(last.select(*pair))


def uniform_baseline(nodes: DataFrame, m: int, replicates: int = 10, seed: int = 0,
                     oversample: float = 1.2) -> DataFrame:
    """``replicates`` graphs of exactly m distinct random pairs of the given nodes: ``(graph_id, a, b)``.

    Pairs are drawn as two independent uniform node indexes (equal ones rejected),
    deduplicated, and the first m distinct pairs in draw order are kept; more draws are
    made only when a replicate falls short. Never enumerates all pairs unless m asks for them.
    """
    from tessa.operators.stats import dense_index
    spark = nodes.sparkSession
    idx = _keep(dense_index(nodes.select("node"), [], ["node"], "_i"))
    n = idx.count()
    all_pairs = n * (n - 1) // 2
    if m >= all_pairs:
        pairs = (idx.filter(F.col("_i") < n - 1).select(F.col("_i").alias("_lo"), F.explode(F.sequence(F.col("_i") + 1, F.lit(n - 1))).alias("_hi")))
        pairs = pairs.select(F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("graph_id"), "_lo", "_hi")
    else:
        draws = max(int(m * oversample) + 16, 16)
        while True:
            cand = (spark.range(replicates * draws)
                    .select((F.col("id") / draws).cast("int").alias("_g"), (F.col("id") % draws).alias("_j")))
            h1 = F.pmod(F.xxhash64(F.lit(seed), F.col("_g"), F.col("_j"), F.lit(1)), F.lit(n))
            h2 = F.pmod(F.xxhash64(F.lit(seed), F.col("_g"), F.col("_j"), F.lit(2)), F.lit(n))
            cand = (cand.select("_g", "_j", h1.alias("_x"), h2.alias("_y")).filter(F.col("_x") != F.col("_y"))
                    .select((F.col("_g") + 1).alias("graph_id"), F.least("_x", "_y").alias("_lo"), F.greatest("_x", "_y").alias("_hi"), "_j"))
            pair = ["graph_id", "_lo", "_hi"]
            cand = _keep(_spread(cand, replicates * draws, *pair).groupBy(*pair).agg(F.min("_j").alias("_first")))
            short = cand.groupBy("graph_id").count().filter(F.col("count") < m).limit(1).count()
            if short == 0:
                break
            draws *= 2
        pairs = _first_draws(cand, m)
    lo = idx.select(F.col("_i").alias("_lo"), F.col("node").alias("a"))
    hi = idx.select(F.col("_i").alias("_hi"), F.col("node").alias("b"))
    rows = replicates * min(m, all_pairs)
    named = _spread(_spread(pairs, rows, "_lo").join(lo, ["_lo"]), rows, "_hi").join(hi, ["_hi"])
    return named.select(F.col("graph_id").cast("int"), "a", "b")


def preferential_baseline(n: int, spark, replicates: int = 10, seed: int = 0) -> DataFrame:
    """Preferential-attachment trees with n nodes ``0..n-1``: ``(graph_id, a, b)``.

    Node i >= 1 links to an earlier node with probability proportional to its degree.
    That equals taking a uniform earlier edge k (1 <= k < i) and one of its two ends: k
    itself, or the node that k linked to. The second choice is a pointer to another
    row's answer; pointers are resolved by pointer jumping, O(log n) join rounds.
    """
    rows = spark.range(1, n).select(F.col("id").alias("i")) if n > 1 else spark.range(0).select(F.col("id").alias("i"))
    rows = rows.select(F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("graph_id"), "i")
    k = F.lit(1) + F.pmod(F.xxhash64(F.lit(seed), "graph_id", "i", F.lit("edge")), F.greatest(F.col("i") - 1, F.lit(1)))
    coin = F.pmod(F.xxhash64(F.lit(seed), "graph_id", "i", F.lit("end")), F.lit(2))
    state = rows.select(
        "graph_id", "i",
        F.when(F.col("i") == 1, F.lit(0)).when(coin == 0, k).otherwise(F.lit(None)).cast("long").alias("t"),
        F.when((F.col("i") > 1) & (coin == 1), k).otherwise(F.lit(None)).cast("long").alias("p"))
    state = _keep(state)
    while state.filter(F.col("t").isNull()).limit(1).count():
        look = state.select("graph_id", F.col("i").alias("p"), F.col("t").alias("_pt"), F.col("p").alias("_pp"))
        state = _keep(state.join(look, ["graph_id", "p"], "left").select(
            "graph_id", "i", F.coalesce("t", "_pt").alias("t"),
            F.when(F.col("t").isNull() & F.col("_pt").isNull(), F.col("_pp")).alias("p")))
    return state.select(F.col("graph_id").cast("int"), F.col("i").cast("string").alias("a"),
                        F.col("t").cast("string").alias("b"))
