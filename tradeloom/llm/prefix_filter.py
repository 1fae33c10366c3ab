"""Exact similarity join for dense groups of sets, using prefix filtering (based on Xiao, Wang, Lin and Yu, 2008).

When each set's shingles are sorted by ascending frequency, two similar sets must share a shingle in their prefixes.
The position of the first shared shingle gives an upper bound on the size of the other set, stored as ``reach``.
Only pairs that could still merge two components are generated, so an already connected group produces none.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)

from tradeloom.llm.components import with_components
from tradeloom.llm.documents import stage_table
from tradeloom.operators.joins import lookup_join


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index with one (``node``, ``size``, ``reach``) row per shared ``shingle`` in each set's prefix."""

    entries: DataFrame

    @classmethod
    def build(cls, node_shingles: DataFrame, min_percent: int) -> "PrefixIndex":
        """Index the ``shingles`` of each ``node`` for a Jaccard similarity threshold of ``min_percent``."""
        shingles = node_shingles.select(
            "node", size("shingles").alias("size"), "shingles"
        )
        shingles = shingles.select("node", "size", explode("shingles").alias("shingle"))
        shared_shingles = shingles.groupBy("shingle").count().filter("count > 1")
        # The overlap starting at a shingle is bounded by the number of shingles from there to the end of the set.
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        entries = (
            lookup_join(shingles, shared_shingles, ["shingle"], "inner")
            .withColumn("overlap", row_number().over(frequency_window).cast("long"))
            .withColumn(
                "centrality",
                F.sum("count").over(Window.partitionBy("node")) / col("size"),
            )
            .withColumn(
                "reach", expr(f"{100 + min_percent} * overlap DIV {min_percent} - size")
            )
            .filter(100 * col("reach") >= min_percent * col("size").cast("long"))
        )
        return cls(
            stage_table(
                entries.select("shingle", "node", "size", "reach", "centrality"),
                "prefix-index",
            )
        )

    def central_pairs(self) -> DataFrame:
        """Pair each ``node`` with its likely original (``other``): the most central set sharing a prefix shingle."""
        centres = self.entries.groupBy("shingle").agg(
            F.max(struct("centrality", "node")).alias("centre")
        )
        node_centres = (
            lookup_join(self.entries, centres, ["shingle"], "inner")
            .groupBy("node")
            .agg(F.max("centre").alias("centre"))
        )
        return node_centres.select("node", col("centre.node").alias("other"))

    def probes(self, components: DataFrame) -> DataFrame:
        """Return entries that may match across components, each with a ``partner_size`` and a ``partners`` count.

        If two sets are in different components, at least one is outside the component of their shingle's most central
        set, so only entries outside that component need to probe the index. Each gets one row per set size that occurs
        in another component and satisfies the ``reach`` bound in both directions, however many other sizes exist.
        """

        def is_candidate(size_group: Column) -> Column:
            within_size_bounds = (size_group["partner_size"] <= col("reach")) & (
                col("size") <= size_group["longest_reach"]
            )
            return within_size_bounds & ~size_group["sole_component"].eqNullSafe(
                col("component")
            )

        entries = with_components(self.entries, components)
        size_stats = entries.groupBy("shingle", col("size").alias("partner_size")).agg(
            count("*").alias("partners"),
            F.max("reach").alias("longest_reach"),
            when(F.min("component") == F.max("component"), F.min("component")).alias(
                "sole_component"
            ),
            F.max(struct("centrality", "node", "component")).alias("centre"),
        )
        shingle_stats = size_stats.groupBy("shingle").agg(
            F.max("centre")["component"].alias("main"),
            collect_list(
                struct("partner_size", "partners", "longest_reach", "sole_component")
            ).alias("sizes"),
        )
        probe_entries = lookup_join(
            entries, shingle_stats, ["shingle"], "inner"
        ).filter(col("component") != col("main"))
        probes = probe_entries.select(
            "shingle",
            "node",
            "component",
            "size",
            "reach",
            inline(F.filter("sizes", is_candidate)),
        )
        return stage_table(probes.drop("sole_component"), "prefix-probes")

    def pairs(
        self, probes: DataFrame, components: DataFrame, start: float, end: float
    ) -> DataFrame:
        """Pair each probe ``node`` with candidates (``other``) whose hash, scaled to [0, 1), is in ``[start, end)``."""
        hash_fraction = pmod(xxhash64("node"), lit(2**40)) / 2**40
        sampled_entries = with_components(
            self.entries.filter((hash_fraction >= start) & (hash_fraction < end)),
            components,
        )
        partners = sampled_entries.select(
            "shingle", col("size").alias("partner_size"), struct("*").alias("partner")
        )
        pairs = probes.join(partners, ["shingle", "partner_size"])
        candidates = pairs.filter(
            "component != partner.component AND size <= partner.reach"
        )
        return candidates.select("node", col("partner.node").alias("other"))
