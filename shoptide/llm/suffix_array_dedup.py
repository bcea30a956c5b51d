"""Deduplicate long passages using sparse suffix arrays (Grabowski and Raniszewski, 2015)."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shoptide.llm.arrays import TokenizedTexts
from shoptide.llm.frames import working_tables
from shoptide.llm.passages import (
    MAX_COPIES,
    Passage,
    max_minimiser_offset,
    find_minimiser_runs,
    remove_duplicate_windows,
    find_shared_ranges,
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, most_copies: int = MAX_COPIES
) -> DataFrame:
    """Remove all but the first occurrence of every passage of at least ``min_words`` words.

    The corpus is ordered by ``doc_id``, then by position in the document. The output has the deduplicated ``text``,
    the original ``n_words``, ``n_removed`` and the maximal ``removed_spans`` as word offsets, end exclusive.

    Only suffixes that start at a minimiser are indexed, about four per ``min_words`` words. Minimisers are
    content-defined, so all copies of a passage are indexed at the same words and go to the same suffix array shard.
    Each shard sorts its suffixes, compares adjacent ones, and extends their matches in both directions. Suffixes with
    more than ``most_copies`` copies are pruned before the shuffle, which never causes a duplicate to be missed.

    Null text becomes empty, and long texts are processed in full. Null ids sort last, different texts with the same
    id are ordered by hash, and identical rows count as one document and all get its result. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as stage:
        shared_ranges = stage(
            find_shared_ranges(docs, min_words, most_copies), "shared"
        )
        return remove_duplicate_windows(
            docs,
            shared_ranges,
            min_words,
            partial(_match_with_suffix_array, length=min_words),
            stage,
        )


class SortedSuffixes(NamedTuple):
    """An inverse suffix array (``rank``) and its longest common prefix (LCP) array (``common``).

    ``common[r]`` is the number of leading words that the suffix of rank ``r`` shares with its predecessor.
    """

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> "SortedSuffixes":
        """Sort suffixes given as rows of word ids and compute their LCP array."""
        suffixes = np.ascontiguousarray(suffixes)
        order = np.argsort(
            suffixes.view(f"S{suffixes.itemsize * suffixes.shape[1]}").ravel()
        )
        mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
        lcp = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1]
        )
        return cls(np.argsort(order), np.append(0, lcp))

    def intervals(self, prefix_length: int) -> np.ndarray:
        """Return each suffix's LCP interval id, shared by exactly those with the same first ``prefix_length`` words."""
        return np.cumsum(self.common < prefix_length)[self.rank]


def _match_with_suffix_array(passages: list[Passage], length: int) -> np.ndarray:
    """Flag windows fully covered by a match between their suffix and an earlier one, extended in both directions.

    The best match to the left is not necessarily adjacent in forward suffix order, so the words preceding each
    suffix are also reversed and sorted.
    """
    words = TokenizedTexts(
        pa.array([passage.text for passage in passages]).view(pa.string())
    )
    run_starts, run_stops, positions, _ = find_minimiser_runs(words, length)
    max_offset = max_minimiser_offset(length)
    context = sliding_window_view(
        np.pad(words.ids.astype(np.int32), (max_offset, length)), max_offset + length
    )[positions]
    forward = SortedSuffixes.of(context[:, max_offset:])
    backward = SortedSuffixes.of(context[:, max_offset - 1 :: -1])

    is_duplicate = np.ones(len(words.ids), bool)
    for offset in range(max_offset + 1):
        starts = positions - offset
        run_indices = np.flatnonzero((run_starts <= starts) & (starts < run_stops))
        match_keys = forward.intervals(length - offset) * (
            len(positions) + 1
        ) + backward.intervals(offset)
        _, first_indices = np.unique(match_keys[run_indices], return_index=True)
        is_duplicate[starts[run_indices[first_indices]]] = False
    return is_duplicate[words.window_starts(length)]
