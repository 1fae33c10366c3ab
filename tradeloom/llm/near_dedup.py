"""Near-duplicate document clustering with MinHash.

Documents with identical shingle sets are first collapsed into one node, so exact duplicates are never paired. An LSH
forest generates candidate pairs, and each pair is verified against the full sets. Where the forest had to split a
bucket, an exact prefix filter recovers any matches that the split may have hidden.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    bool_or,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
)

from tradeloom.llm.components import add_edges, connected_components, with_components
from tradeloom.llm.documents import (
    join_document_results,
    document_key,
    select_distinct_documents,
    stage_table,
    sanitize_text,
)
from tradeloom.llm.lsh_forest import Forest, candidate_pairs, find_neighbours
from tradeloom.llm.prefix_filter import PrefixIndex
from tradeloom.llm.shingles import shingle_sets, sketches
from tradeloom.llm.tasks import make_batch_udf
from tradeloom.operators.joins import lookup_join

_WAVE_GROWTH = 4


def mark_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    forest: Forest | None = None,
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by a Jaccard similarity of at least ``min_percent``.

    Adds ``n_shingles``, the size of the set from ``shingle_sets``; ``component_id``, the smallest id in the cluster;
    and ``kept``, which is true for that document. With the default forest, the false negative rate is one in a million
    for pairs at the threshold, and far lower for more similar pairs.

    Null texts and texts without words never match. Null ids sort last, and different texts with the same id are
    ordered by hash. All duplicates of the kept row are also marked as kept.
    Texts are never truncated, empty input gives empty output, and output columns overwrite columns of the same name.
    """

    def build_output(result: Column) -> Column:
        return struct(
            result["n_shingles"].alias("n_shingles"),
            result["leader"]["doc_id"].alias("component_id"),
            (result["leader"] == result["document"]).alias("kept"),
        )

    return join_document_results(
        documents,
        _assign_representatives(documents, min_percent, shingle_words, forest),
        build_output,
    )


def drop_near_duplicates(
    documents: DataFrame,
    min_percent: int = 80,
    shingle_words: int = 5,
    forest: Forest | None = None,
) -> DataFrame:
    """Return exactly one unchanged row per cluster: the one ``mark_near_duplicates`` keeps, or a duplicate of it."""
    return select_distinct_documents(
        documents,
        _assign_representatives(documents, min_percent, shingle_words, forest).filter(
            "document = leader"
        ),
    )


def _assign_representatives(
    documents: DataFrame, min_percent: int, shingle_words: int, forest: Forest | None
) -> DataFrame:
    """Return each ``document`` with its ``n_shingles`` and its cluster representative (``leader``)."""
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity must be a percentage above 0.")
    forest = forest or Forest.for_similarity(min_percent / 100)
    doc_sketches = _compute_sketches(documents, shingle_words, forest.labels)
    nodes = (
        doc_sketches.filter("n_shingles > 0")
        .groupBy("set_hash")
        .agg(_min_document_key("document"), first("signature"))
    )
    nodes = nodes.toDF("set_hash", "document", "signature").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = stage_table(nodes, "distinct-sets")

    neighbours = find_neighbours(nodes, forest)
    node_shingles = _build_shingle_sets(documents, nodes, neighbours, shingle_words)
    members = with_components(
        nodes,
        _cluster_candidates(candidate_pairs(neighbours), node_shingles, min_percent),
    )

    representatives = members.groupBy("component").agg(
        _min_document_key("document").alias("leader")
    )
    representative_by_set = lookup_join(members, representatives, ["component"]).select(
        "set_hash", "leader"
    )
    assignments = lookup_join(
        doc_sketches.drop("signature").distinct(), representative_by_set, ["set_hash"]
    )
    return assignments.select(
        "document", "n_shingles", coalesce("leader", "document").alias("leader")
    )


def _min_document_key(key_col: str) -> Column:
    return min_by(key_col, struct(col(key_col)["doc_id"].isNull(), key_col))


def _compute_sketches(
    documents: DataFrame, shingle_words: int, signature_length: int
) -> DataFrame:
    sketch_udf = make_batch_udf(
        documents.sparkSession,
        lambda texts: sketches(shingle_sets(texts, shingle_words), signature_length),
        "n_shingles long, set_hash binary, signature binary",
    )
    doc_sketches = documents.select(
        document_key(), sketch_udf(sanitize_text()).alias("sketch")
    )
    return stage_table(doc_sketches.select("document", "sketch.*"), "sketches")


def _build_shingle_sets(
    documents: DataFrame, nodes: DataFrame, neighbours: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` only for nodes in ``neighbours``, since shingle sets are larger than their texts."""
    endpoints = neighbours.select(
        explode(array_compact(array("node", "other"))).alias("node"), "crowded"
    )
    candidate_nodes = (
        endpoints.groupBy("node")
        .agg(bool_or("crowded").alias("crowded"))
        .join(nodes, "node")
    )
    texts = (
        documents.select(document_key(), "text")
        .join(candidate_nodes, "document")
        .dropDuplicates(["document"])
    )
    shingles_udf = make_batch_udf(
        documents.sparkSession,
        lambda batch: shingle_sets(batch, shingle_words),
        "array<long>",
    )
    return stage_table(
        texts.select(
            "node", "crowded", shingles_udf(sanitize_text()).alias("shingles")
        ),
        "shingle-sets",
    )


def _cluster_candidates(
    candidates: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Build connected components from verified LSH candidates, then check the remaining pairs from split buckets.

    Remaining pairs are verified in rounds of increasing size. Once an edge merges two components, later rounds skip
    all pairs between them.
    """
    index = PrefixIndex.build(node_shingles.filter("crowded"), min_percent)
    components = connected_components(
        _verify_pairs(
            candidates.union(index.central_pairs()), node_shingles, min_percent
        )
    )
    checked_fraction = 0.0
    pairs_per_round = index.entries.count()
    while pairs_per_round and checked_fraction < 1:
        probes = index.probes(components)
        candidate_count = probes.agg(F.sum(col("partners").cast("double"))).first()[0]
        if not candidate_count:
            break
        start = checked_fraction
        checked_fraction = checked_fraction + pairs_per_round / candidate_count
        edges = _verify_pairs(
            index.pairs(probes, components, start, checked_fraction),
            node_shingles,
            min_percent,
        )
        if not edges.isEmpty():
            components = add_edges(components, edges)
        pairs_per_round *= _WAVE_GROWTH
    return components


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    pairs = pairs.select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    ).distinct()
    node_shingles = node_shingles.select("node", "shingles")
    joined_df = lookup_join(
        lookup_join(pairs, node_shingles, ["node"], "inner"),
        node_shingles.toDF("other", "other_shingles"),
        ["other"],
        "inner",
    )
    overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("other_shingles")
    return stage_table(
        joined_df.filter(
            (100 + min_percent) * overlap >= min_percent * total_size
        ).select("node", "other"),
        "links",
    )
