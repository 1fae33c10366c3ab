"""Size-based pruning and exact search for broadcast lookup tables."""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2

from tradeloom.llm.arrays import hash_strings

_BANDS_PER_DOUBLING = 8


def select_most_frequent(
    entries: DataFrame, frequency: Column, entry_size: Column, size_budget: int
) -> DataFrame:
    """Return the entries with the highest positive ``frequency`` whose total size fits in ``size_budget``.

    Entries are selected in whole log-frequency bands, which avoids sorting them and treats ties consistently.
    """
    band = floor(log2(frequency) * _BANDS_PER_DOUBLING)
    for band_id, band_size in sorted(
        entries.groupBy(band).agg(F.sum(entry_size)).collect(), reverse=True
    ):
        size_budget -= band_size
        if size_budget < 0:
            return entries.where(band > band_id)
    return entries


class Lexicon:
    """An immutable array of distinct byte strings with a hash index for exact lookups."""

    def __init__(self, strings: pa.Array) -> None:
        self._strings = strings
        for seed in count():
            self._seed = seed
            self._index = pd.Index(hash_strings(strings, seed))
            if self._index.is_unique:
                break

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the lexicon, or -1 if it is missing."""
        indices = self._index.get_indexer(hash_strings(strings, self._seed))
        is_match = pc.equal(
            self._strings.take(pa.array(indices, mask=indices < 0)), strings
        )
        return np.where(np.asarray(is_match.fill_null(False)), indices, -1)
