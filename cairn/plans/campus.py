"""Campus map and navigation requests.

The map is a fixed-size table (a few hundred places), while route requests
grow with traffic.  Graph results (components, all-pairs shortest paths and
their node sequences) are therefore computed once per map by rounds of
joins, and requests are answered by joining them to those results; the
join side is broadcast only after its row count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import graphs
from cairn.operators.joins import small_side
from cairn.session import output_dir, prepare
from cairn.sources.files import read_edge_list
from cairn.sources.store import write_table
from cairn.sources.tables import read_table


def _read(spark, sf_dir, name, cols=None):
    prepare(spark)
    return read_table(spark, sf_dir, name, columns=cols)


def edge_list(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_edge_list(_read(spark, sf_dir, "campus_paths"))


def campus_edge_list(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Clean undirected edge rows; the count of dropped short lines is stored."""
    edges, dropped = edge_list(spark, sf_dir)
    out = out or output_dir(spark, "campus_edge_list")
    write_table(dropped, f"{out}/dropped_lines")
    return edges


CAMPUS_EDGE_LIST_SQL = """
WITH k AS (SELECT * FROM campus_paths WHERE start IS NOT NULL AND start <> '' AND "end" IS NOT NULL
           AND "end" <> '' AND distance IS NOT NULL)
SELECT start AS src, "end" AS dst, distance AS weight FROM k
UNION ALL SELECT "end", start, distance FROM k
"""


def places(spark: SparkSession, sf_dir: str) -> DataFrame:
    edges, _ = edge_list(spark, sf_dir)
    return graphs.nodes_of(edges).withColumnRenamed("node", "place")


def campus_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component (smallest place name) and its size for every place."""
    edges, _ = edge_list(spark, sf_dir)
    comp = graphs.connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("place"), "component", "size")


def campus_shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distance, hops and predecessor for every reachable ordered pair."""
    edges, _ = edge_list(spark, sf_dir)
    return graphs.shortest_paths(edges)


def campus_spanning_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Minimum spanning forest by ``(weight, a, b)`` with total and a flag."""
    edges, _ = edge_list(spark, sf_dir)
    forest = graphs.minimum_spanning_forest(edges).persist()
    comps = graphs.connected_components(edges).select("component").distinct().count()
    total = forest.agg(F.sum("weight")).first()[0] or 0
    return forest.select("a", "b", F.col("weight").cast("int"), F.lit(total).cast("long").alias("total"),
                         F.lit(comps == 1).alias("connected"))


def _requests(spark, sf_dir):
    return _read(spark, sf_dir, "route_requests").dropDuplicates(["request_id"])


def route_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct request with ``ok`` (known places, reachable or equal)."""
    edges, _ = edge_list(spark, sf_dir)
    comp = small_side(graphs.connected_components(edges))
    req = _requests(spark, sf_dir)
    o = comp.select(F.col("node").alias("origin"), F.col("component").alias("_co"))
    d = comp.select(F.col("node").alias("destination"), F.col("component").alias("_cd"))
    r = req.join(o, "origin", "left").join(d, "destination", "left")
    known = F.col("_co").isNotNull() & F.col("_cd").isNotNull()
    return r.withColumn("known", known).withColumn("ok", known & (F.col("_co") == F.col("_cd"))).drop("_co", "_cd")


def destination_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every place ranked by successful routes ending there."""
    st = route_status(spark, sf_dir).filter("ok")
    visits = st.groupBy(F.col("destination").alias("place")).agg(F.count(F.lit(1)).alias("visits"))
    allp = places(spark, sf_dir).join(visits, "place", "left").fillna(0, subset=["visits"])
    # One row per place of the (fixed-size) map: a small ranking window.
    w = Window.orderBy(F.col("visits").desc(), F.col("place"))
    return allp.select("place", F.col("visits").cast("long"), F.row_number().over(w).cast("int").alias("rank"))


def route_volume_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Requests, successes and failures per day."""
    st = route_status(spark, sf_dir)
    return st.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("ok").alias("ok"), F.count_if(~F.col("ok")).alias("failed"))


def busiest_destinations_approx(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ten most requested destinations of the raw log.

    Counting is a partial aggregation (the dominant destination is combined
    map-side), so counts are exact, which the error bound allows; the
    top-k is a ``TakeOrderedAndProject``.
    """
    r = _read(spark, sf_dir, "route_requests", ["destination"]).filter(F.col("destination").isNotNull())
    counts = r.groupBy("destination").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), "destination").limit(k)
    w = Window.orderBy(F.col("count").desc(), "destination")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "destination", "count")


def campus_adjacency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Neighbours (lightest edge each, sorted by name), degree, popularity."""
    edges, _ = edge_list(spark, sf_dir)
    simple = graphs.simple_edges(edges)
    adj = simple.groupBy(F.col("src").alias("place")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("dst").alias("place"), F.col("weight").cast("int").alias("distance"))))
        .alias("neighbours"),
        F.count(F.lit(1)).cast("int").alias("degree"),
    )
    kept = graphs.nodes_of(edges).withColumnRenamed("node", "place")
    pop = destination_popularity(spark, sf_dir).select("place", F.col("visits").alias("popularity"))
    empty = F.array().cast("array<struct<place:string,distance:int>>")
    return kept.join(adj, "place", "left").join(pop, "place", "left").select(
        "place", F.coalesce("neighbours", empty).alias("neighbours"),
        F.coalesce("degree", F.lit(0)).cast("int").alias("degree"),
        F.coalesce("popularity", F.lit(0)).cast("long").alias("popularity"))


def campus_navigation_job(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Answer every route request with one shortest path, and update
    destination popularity from the successful ones.

    All-pairs paths are computed once for the map and joined to requests.
    """
    out = out or output_dir(spark, "campus_navigation_job")
    edges, dropped = edge_list(spark, sf_dir)
    write_table(edges, f"{out}/edges")
    write_table(dropped, f"{out}/dropped_lines")
    edges = spark.read.parquet(f"{out}/edges")
    sp = graphs.shortest_paths(edges)
    paths = graphs.path_table(sp).join(sp, ["source", "target"])
    write_table(paths, f"{out}/paths")
    paths = small_side(spark.read.parquet(f"{out}/paths"))
    nodes = small_side(graphs.nodes_of(edges))
    req = _requests(spark, sf_dir).select("request_id", "origin", "destination")
    known_o = nodes.select(F.col("node").alias("origin"), F.lit(True).alias("_ko"))
    known_d = nodes.select(F.col("node").alias("destination"), F.lit(True).alias("_kd"))
    r = req.join(known_o, "origin", "left").join(known_d, "destination", "left")
    r = r.join(paths.select(F.col("source").alias("origin"), F.col("target").alias("destination"),
                            "distance", "hops", "path"), ["origin", "destination"], "left")
    known = F.col("_ko").isNotNull() & F.col("_kd").isNotNull()
    status = F.when(~known, "unknown_place").when(F.col("distance").isNull(), "unreachable").otherwise("ok")
    routes = r.select(
        "request_id", "origin", "destination",
        F.when(status == "ok", F.col("distance")).cast("long").alias("length"),
        F.when(status == "ok", F.col("hops")).cast("int").alias("hops"),
        F.when(status == "ok", F.col("path")).otherwise(F.array().cast("array<string>")).alias("path"),
        status.alias("status"),
    )
    write_table(routes, f"{out}/routes")
    routes = spark.read.parquet(f"{out}/routes")
    pop = routes.filter(F.col("status") == "ok").groupBy(F.col("destination").alias("place")).agg(
        F.count(F.lit(1)).alias("visits"))
    write_table(nodes.select(F.col("node").alias("place")).join(pop, "place", "left").fillna(0, subset=["visits"]),
                f"{out}/popularity")
    return routes
