"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented as a single distributed sort.

Each tree sorts the sets by its own slice of their signatures, called the path. Similar sets share a long path prefix
and therefore sort close together. A bucket contains the sets that share a prefix. Buckets are split on longer prefixes
until they fit in a leaf, so dense buckets get long prefixes. The sort spreads even identical paths across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, struct, substring, when

from tradeloom.llm.arrays import strings_to_buffers, concat_ranges
from tradeloom.llm.documents import stage_table
from tradeloom.llm.shingles import LABEL_BYTES
from tradeloom.llm.tasks import map_batches


@dataclass(frozen=True)
class Forest:
    """LSH forest parameters. Depths are measured in signature labels."""

    trees: int
    min_depth: int = 5
    max_depth: int = 10
    leaf_size: int = 6

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float = 1e-6) -> "Forest":
        """Size a forest so that a pair at ``similarity`` shares a ``min_depth`` bucket, within ``miss_rate``."""
        tree_miss_rate = 1 - similarity**cls.min_depth
        return cls(
            math.ceil(math.log(miss_rate, tree_miss_rate)) if tree_miss_rate else 1
        )

    @property
    def labels(self) -> int:
        """The number of labels in a signature."""
        return self.trees * self.max_depth


def find_neighbours(signatures: DataFrame, forest: Forest) -> DataFrame:
    """Return each ``node`` with its neighbours (``other``) in any tree and their common ``prefix`` length.

    In a leaf at ``min_depth``, a set is paired with every set that follows it. A set is flagged as ``crowded`` if its
    ``min_depth`` bucket was split by a longer prefix or a batch boundary, which may have separated similar sets. It is
    then paired with the closer of the two adjacent sets in its leaf, or with null if the leaf has no other set.
    """

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_batch_neighbours(batch, forest) for batch in batches)

    path_bytes = LABEL_BYTES * forest.max_depth
    sort_keys = ("tree", "path", "node")
    paths = array(
        *(
            substring("signature", 1 + tree * path_bytes, path_bytes)
            for tree in range(forest.trees)
        )
    )
    entries = signatures.select("node", posexplode(paths).alias("tree", "path"))
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return stage_table(
        map_batches(
            sorted_entries,
            search_batches,
            "node long, other long, prefix long, crowded boolean",
        ),
        "neighbours",
    )


def candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return all (``node``, ``other``) pairs from unsplit buckets and each node's longest match from split ones."""
    group_key = when(~col("crowded"), col("other"))
    best_matches = (
        neighbours.filter("other IS NOT NULL")
        .groupBy("node", group_key)
        .agg(F.max(struct("prefix", "other")))
    )
    return best_matches.toDF("node", "contest", "best").select("node", "best.other")


def _find_batch_neighbours(batch: pa.RecordBatch, forest: Forest) -> pa.RecordBatch:
    row_count = len(batch)
    trees = batch["tree"].to_numpy()
    paths = (
        strings_to_buffers(batch["path"])[0]
        .view(f"<u{LABEL_BYTES}")
        .reshape(row_count, -1)
    )

    def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        prefix_mask = np.logical_and.accumulate(paths[left] == paths[right], axis=1)
        return prefix_mask.sum(axis=1) * (trees[left] == trees[right])

    def lagged_prefix_lengths(lag: int) -> np.ndarray:
        """Return each row's longest common prefix (LCP) length with the row ``lag`` earlier, then ``lag`` zeros."""
        indices = np.arange(lag, row_count)
        lengths = np.zeros(row_count + lag, np.int64)
        lengths[indices] = common_prefix_lengths(indices - lag, indices)
        return lengths

    # A row's leaf is one level below its longest prefix whose bucket exceeds the leaf size.
    overflow_depths = sliding_window_view(
        lagged_prefix_lengths(forest.leaf_size), forest.leaf_size + 1
    ).max(axis=1)
    leaf_depths = np.clip(overflow_depths + 1, forest.min_depth, forest.max_depth)
    lcp = lagged_prefix_lengths(1)
    bucket_ids = np.cumsum(lcp[:-1] < forest.min_depth)
    is_split = (
        (overflow_depths >= forest.min_depth)
        | (bucket_ids == bucket_ids[0])
        | (bucket_ids == bucket_ids[-1])
    )

    unsplit_rows = np.flatnonzero(~is_split)
    split_rows = np.flatnonzero(is_split)
    pair_counts = (
        np.searchsorted(bucket_ids, bucket_ids[unsplit_rows], "right")
        - unsplit_rows
        - 1
    )
    nearest_rows = np.where(
        lcp[split_rows] > lcp[split_rows + 1],
        split_rows - 1,
        np.minimum(split_rows + 1, row_count - 1),
    )
    left_rows = np.append(np.repeat(unsplit_rows, pair_counts), split_rows)
    right_rows = np.append(concat_ranges(unsplit_rows + 1, pair_counts), nearest_rows)
    prefix_lengths = common_prefix_lengths(left_rows, right_rows)
    nodes = batch["node"].to_numpy()
    neighbours = pa.array(
        nodes[right_rows],
        mask=(prefix_lengths < leaf_depths[left_rows]) | (left_rows == right_rows),
    )
    return pa.record_batch(
        {
            "node": nodes[left_rows],
            "other": neighbours,
            "prefix": prefix_lengths,
            "crowded": is_split[left_rows],
        }
    )
