"""Connected components of a document graph, updated incrementally as edges are added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemirror.llm.frames import Lookup
from tablemirror.storage import Scratch


class ConnectedComponents:
    """Labels each document with the smallest ``doc_id`` in its component.

    Each iteration hooks every component to its smallest neighbour, and pointer jumping flattens
    the resulting trees. Both take a logarithmic number of steps. All state is in scratch tables.
    """

    def __init__(self, scratch: Scratch) -> None:
        self._scratch = scratch
        self._roots: Lookup | None = None

    def label(self, df: DataFrame, id_column: str, component_column: str) -> DataFrame:
        """Set ``component_column`` to the component id of the document in ``id_column``."""
        if self._roots is None:
            return df.withColumn(component_column, F.col(id_column))
        joined = self._roots.join(df.withColumn("member", F.col(id_column)), ["member"])
        return joined.withColumn(component_column, F.coalesce("root", "member")).drop(
            "member", "root"
        )

    def link(self, edges: DataFrame) -> None:
        """Merge the components of each edge's endpoints, in columns ``one`` and ``other``."""
        while True:
            component_edges = self.label(
                self.label(edges, "one", "one"), "other", "other"
            )
            oriented_edges = component_edges.filter(
                F.col("one") != F.col("other")
            ).select(
                F.greatest("one", "other").alias("one"),
                F.least("one", "other").alias("other"),
            )
            edges, metrics = self._scratch.save_measured(
                oriented_edges, count=F.count("*")
            )
            if not metrics["count"]:
                return
            parent_pointers = (
                edges.groupBy("one").agg(F.min("other")).toDF("member", "root")
            )
            forest = (
                parent_pointers.union(self._roots.rows)
                if self._roots
                else parent_pointers
            )
            self._roots = Lookup(self._scratch, forest)
            self._flatten()

    def _flatten(self) -> None:
        while True:
            ancestors = self.label(
                self._roots.rows.toDF("child", "parent"), "parent", "ancestor"
            )
            if ancestors.filter(F.col("parent") != F.col("ancestor")).isEmpty():
                return
            roots = ancestors.select("child", "ancestor").toDF("member", "root")
            self._roots = Lookup(self._scratch, roots)
