"""Connected components of the host graph (large-star / small-star).

The alternating large-star and small-star edge rewrites of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), turn every
component into a star around its smallest vertex in O(log^2 n) rounds.  Each
round is two aggregations and two joins on the vertex key, so a hub vertex is
handled by map-side combining and adaptive skew-join splitting.  The edge set
is checkpointed every round to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netscope.functions.endpoints import host_of
from netscope.operators.util import reliable_checkpoint


def _undirected(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    return _undirected(both.join(m, "u").where(F.col("v") > F.col("u")), "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    # Orient every edge from its larger to its smaller end (a < b).
    o = e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    m = o.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    leaves = o.join(m, "u").select("v", "m")
    centers = m.select(F.col("u").alias("v"), "m")
    return _undirected(leaves.unionByName(centers), "v", "m")


def _is_star_forest(e: DataFrame) -> bool:
    """True when every component is a star around its smallest vertex.

    That is the rewrites' fixed point: no vertex is both a center (smaller
    end) and a leaf (larger end), and no leaf has two centers.  One
    aggregation over the edges, stopping at the first offending vertex.
    """
    roles = e.select(F.col("a").alias("v"), F.lit(1).alias("center"), F.lit(0).alias("leaf")).unionByName(
        e.select(F.col("b").alias("v"), F.lit(0).alias("center"), F.lit(1).alias("leaf")))
    per = roles.groupBy("v").agg(F.max("center").alias("c"), F.sum("leaf").alias("l"))
    return per.where(((F.col("c") == 1) & (F.col("l") >= 1)) | (F.col("l") > 1)).limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``vertex, component`` (smallest vertex of its component) for every vertex.

    ``edges`` has columns ``a, b``; ``vertices`` has column ``v``.
    """
    e = reliable_checkpoint(_undirected(edges, "a", "b"))
    while True:
        e = reliable_checkpoint(_small_star(_large_star(e)))
        if _is_star_forest(e):
            break
    both = e.select(F.col("a").alias("v"), F.col("b").alias("w")).unionByName(
        e.select(F.col("b").alias("v"), F.col("a").alias("w")))
    label = both.groupBy("v").agg(F.min("w").alias("_m")).select("v", F.least("v", "_m").alias("component"))
    return (vertices.select("v").distinct().join(label, "v", "left")
            .select(F.col("v").alias("vertex"), F.coalesce(F.col("component"), F.col("v")).alias("component")))


def host_components(packets: DataFrame) -> DataFrame:
    """Hosts grouped into connected components of who talks to whom.

    The distinct host pairs are materialized once (the packets are parsed a
    single time), and so are the labels, which feed both the component sizes
    and the output.
    """
    pairs = reliable_checkpoint(
        packets.select(host_of(F.col("source")).alias("a"), host_of(F.col("destination")).alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    vertices = pairs.select(F.col("a").alias("v")).unionByName(pairs.select(F.col("b").alias("v")))
    comp = reliable_checkpoint(connected_components(pairs, vertices))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("host"), "component", "size")
