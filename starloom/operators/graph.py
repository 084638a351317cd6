"""Algorithms on the bipartite graph of users and the movies they rated."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.projection import select_side, union_sides, union_all
from starloom.operators.skew import SkewJoin, attach
from starloom.schemas import PAIR_KEY
from starloom.session import in_small_tasks, get_max_tasks
from starloom.sources.workspace import frees_scratch, materialize, release

_MAX_BUCKETS = 4_096
_NODE_KEY = ("side", "id")


class Adjacency:
    """Adjacency list storing each edge in both directions, bucketed by node for fast lookups.

    ``members`` holds each node's ``side``, ``id`` and degree (``n_links``).
    """

    def __init__(self, edges: DataFrame):
        self._n_buckets = min(get_max_tasks(edges.sparkSession), _MAX_BUCKETS)
        directed_edges = edges.selectExpr(
            "stack(2, 'movie', movie_id, user_id, 'user', user_id, movie_id) AS (side, id, near)"
        )
        bucketed = directed_edges.withColumn("bucket", self.bucket()).hint(
            "rebalance", "bucket"
        )
        self._ends = materialize(bucketed, partition_by="bucket")
        self._by_node = SkewJoin(self._ends, _NODE_KEY)
        self.members = materialize(
            self._ends.groupBy(*_NODE_KEY).agg(F.count("*").alias("n_links"))
        )
        self.n_ends = self._ends.count()

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*_NODE_KEY), F.lit(self._n_buckets))

    def in_buckets(self, buckets: list[int]) -> DataFrame:
        return self._ends.filter(F.col("bucket").isin(buckets)).drop("bucket")

    def neighbours(self, nodes: DataFrame, buckets: list[int]) -> DataFrame:
        """Return the neighbor's ``side`` and ``id`` per edge of ``nodes``, given their buckets."""
        incident_edges = self._by_node.join(
            nodes.select(*_NODE_KEY), "left_semi", self.in_buckets(buckets)
        )
        return incident_edges.selectExpr(
            "IF(side = 'user', 'movie', 'user') AS side", "near AS id"
        )

    def shrink_to(self, nodes: DataFrame) -> "Adjacency":
        """Return the subgraph induced by ``nodes`` and release this graph's materialized data."""
        edges = self._ends.filter("side = 'movie'").select("id", "near").toDF(*PAIR_KEY)
        lookups = {
            f"{side}_id": select_side(nodes.select(*_NODE_KEY), side)
            for side in ("movie", "user")
        }
        subgraph = Adjacency(attach(edges, lookups, "left_semi"))
        release(self._ends, self.members)
        return subgraph


@in_small_tasks
@frees_scratch
def dense_core(ratings: DataFrame, min_links: int) -> DataFrame:
    """Return the nodes of the k-core: the largest subgraph with all degrees >= ``min_links``.

    Low-degree nodes are pruned iteratively. Each iteration reads only the pruned nodes' buckets and
    materializes only the changed degrees. The graph is rebuilt whenever half its edges are removed.
    """
    graph = Adjacency(ratings.select(*PAIR_KEY).distinct())
    is_low_degree = F.col("n_links") < min_links
    updated_degrees = graph.members.limit(0)
    pruned_nodes = graph.members.filter(is_low_degree)
    n_removed_ends = 0
    while True:
        buckets, n_pruned_edges = pruned_nodes.agg(
            F.collect_set(graph.bucket()), F.sum("n_links")
        ).first()
        unchanged_degrees = graph.members.join(
            updated_degrees.select(*_NODE_KEY), list(_NODE_KEY), "left_anti"
        )
        remaining_nodes = unchanged_degrees.unionByName(
            updated_degrees.drop("lost")
        ).filter(~is_low_degree)
        if not buckets:
            return remaining_nodes
        stale_degrees = updated_degrees
        n_removed_ends = n_removed_ends + 2 * n_pruned_edges
        if 2 * n_removed_ends > graph.n_ends:
            graph = graph.shrink_to(remaining_nodes)
            updated_degrees = graph.members.limit(0)
            pruned_nodes = graph.members.filter(is_low_degree)
            n_removed_ends = 0
        else:
            updated_degrees = _decrement_degrees(
                graph.members, updated_degrees, graph.neighbours(pruned_nodes, buckets)
            )
            pruned_nodes = updated_degrees.filter(
                is_low_degree & (F.col("n_links") + F.col("lost") >= min_links)
            )
        release(stale_degrees)


@in_small_tasks
@frees_scratch
def connected_components(ratings: DataFrame) -> DataFrame:
    """Label every user and movie with its component id (the minimum movie id) and component size.

    Each user is first contracted into their lowest-id movie, leaving a much smaller movie graph.
    """
    user_movie_edges = materialize(ratings.select(*PAIR_KEY).distinct())
    user_to_node = materialize(
        user_movie_edges.groupBy("user_id").agg(F.min("movie_id").alias("node"))
    )
    movie_edges = _canonicalize_edges(
        attach(user_movie_edges, {"user_id": user_to_node}), "node", "movie_id"
    )

    movies = user_movie_edges.select(F.col("movie_id").alias("node")).distinct()
    movie_leaders = movies.join(_find_connected_components(movie_edges), "node", "left")
    movie_leaders = materialize(
        movie_leaders.withColumn("leader", F.coalesce("leader", "node"))
    )
    components = (
        movie_leaders.join(user_to_node.groupBy("node").count(), "node", "left")
        .groupBy("leader")
        .agg(
            F.min("node").alias("component_id"),
            F.count("*").alias("component_movies"),
            F.sum("count").alias("component_users"),
        )
    )
    labeled_movies = materialize(
        attach(movie_leaders, {"leader": components}).drop("leader")
    )
    labeled_users = attach(user_to_node, {"node": labeled_movies}).drop("node")
    return union_sides(
        labeled_movies.withColumnRenamed("node", "movie_id"), labeled_users
    )


def _decrement_degrees(
    initial_degrees: DataFrame, updated_degrees: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Decrement a node's degree once for each of its rows in ``neighbors``.

    Returns all degrees updated so far, with this call's decrement in ``lost``.
    """
    decrements = (
        neighbors.groupBy(*_NODE_KEY)
        .agg(F.count("*").alias("lost"))
        .join(initial_degrees, list(_NODE_KEY))
    )
    total_decrement = F.zeroifnull(F.sum("lost"))
    by_node = union_all(updated_degrees.drop("lost"), decrements).groupBy(*_NODE_KEY)
    return materialize(
        by_node.agg(
            (F.min("n_links") - total_decrement).alias("n_links"),
            total_decrement.alias("lost"),
        )
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign the same ``leader`` to all nodes in a component, using randomized contraction.

    Each node merges into whichever of itself and its neighbors has the highest hash. On average the
    graph shrinks by a constant fraction per step, so even long paths take logarithmically many
    steps (Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    Alternate steps prefer the highest-degree neighbor, which contracts a hub's leaves in one step.
    """
    contractions = []
    for step in count():
        if edges.isEmpty():
            break
        neighborhoods = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        priority = F.xxhash64(F.lit(step), "near")
        if step % 2 == 0:
            neighborhoods = attach(
                neighborhoods, {"near": neighborhoods.groupBy("near").count()}
            )
            priority = F.col("count") + priority / 2.0**64
        contraction = materialize(
            neighborhoods.groupBy("node").agg(
                F.max_by("near", priority).alias("leader")
            )
        )
        contractions.append(contraction)
        lookups = {
            endpoint: contraction.toDF(endpoint, f"leader_{endpoint}")
            for endpoint in "ab"
        }
        edges = _canonicalize_edges(attach(edges, lookups), "leader_a", "leader_b")

    leaders = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        resolved = attach(contraction, {"leader": leaders.toDF("leader", "final")})
        leader = F.coalesce("final", "leader").alias("leader")
        leaders = materialize(resolved.select("node", leader))
    return leaders


def _canonicalize_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Materialize the distinct edges as ``a`` < ``b``, dropping self-loops."""
    edges = df.select(F.least(src_col, dst_col), F.greatest(src_col, dst_col)).toDF(
        "a", "b"
    )
    return materialize(edges.filter("a < b").distinct())
