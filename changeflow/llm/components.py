"""Connected components of a graph given as edges, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.storage import stored


def _followed(spark: SparkSession, parents: DataFrame) -> DataFrame:
    """(node, root) from (node, root) links to smaller nodes, each followed to its end."""
    parents = stored(spark, parents, "component-parents")
    while True:
        up = parents.select(F.col("node").alias("root"), F.col("root").alias("above"))
        doubled = parents.join(up, "root", "left").select("node", F.coalesce("above", "root").alias("root"), "above")
        doubled = stored(spark, doubled, "component-parents")
        if doubled.where("above is not null").isEmpty():
            return doubled.select("node", "root")
        parents = doubled.select("node", "root")


def merged(spark: SparkSession, labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` (doc_id, component) with the components that ``edges`` (a, b;
    of components) connect merged; each is called by its smallest label.

    Every node with a smaller neighbour joins the smallest one, the edges are
    drawn between what remains, and so on: a number of rounds that grows with
    the logarithm of the largest component, whatever its shape."""
    edges = stored(spark, edges.where("a <> b").distinct(), "component-edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).where("root < node")
        roots = _followed(spark, parents)

        def renamed(df: DataFrame, column: str, roots: DataFrame = roots) -> DataFrame:
            to = roots.select(F.col("node").alias(column), F.col("root").alias("m_root"))
            return df.join(to, column, "left").withColumn(column, F.coalesce("m_root", column)).drop("m_root")

        labels = stored(spark, renamed(labels, "component").select("doc_id", "component"), "component-labels")
        edges = renamed(renamed(edges, "a"), "b").select("a", "b").where("a <> b").distinct()
        edges = stored(spark, edges, "component-edges")
    return labels
