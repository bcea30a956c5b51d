"""Deduplicate substrings by streaming text through suffix automata built from reference shards."""

import pickle
from bisect import bisect_left
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptide.llm.frames import StageFn, working_tables
from shoptide.llm.passages import (
    DOCUMENT_KEY,
    MAX_COPIES,
    Passage,
    map_shards,
    extract_passages,
    remove_duplicate_windows,
    find_shared_ranges,
)

# About 5 MB serialized, and 40 MB in a Python worker that loads every shard.
BROADCAST_WORDS = 150_000


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    broadcast_words: int = BROADCAST_WORDS,
    most_copies: int = MAX_COPIES,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also starts earlier in the corpus.

    The corpus is ordered by ``doc_id``, then by position in the document. The output has the deduplicated ``text``,
    the original ``n_words``, ``n_removed`` and the maximal ``removed_spans`` as word offsets, end exclusive.

    The reference is the set of candidate duplicate passages, split into shards of bounded size. Automata for the most
    duplicated passages, up to ``broadcast_words`` words, are broadcast so that documents can be matched against them
    without shuffling their passages. The rest of the reference grows with the corpus, so those passages are shuffled
    to their shard's automaton. Neither ``broadcast_words`` nor ``most_copies`` affects the result.

    Null text becomes empty, and long texts are processed in full. Null ids sort last, different texts with the same
    id are ordered by hash, and identical rows count as one document and all get its result. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    with working_tables(docs.sparkSession) as stage:
        shared_ranges = stage(
            find_shared_ranges(docs, min_words, most_copies), "shared"
        )
        reference = _broadcast_reference(
            docs, shared_ranges, min_words, broadcast_words, stage
        )
        reference_matcher = partial(
            _match_reference, reference=reference, length=min_words
        )
        return remove_duplicate_windows(
            docs,
            shared_ranges,
            min_words,
            partial(_match_shard, length=min_words),
            stage,
            reference_matcher,
        )


class SuffixAutomaton(NamedTuple):
    """The minimal automaton that accepts every word-level substring of a set of passages (Blumer et al., 1985).

    Passage ``k`` starts at ``places[k]`` in the corpus and at ``offsets[k]`` in ``words``. Each state represents the
    substrings with the same end positions in ``words``. For each state, ``earliest`` is the first end position,
    ``longest`` is the maximum substring length, and ``link`` is the suffix link.

    The first ``n`` words lead to state ``n``, so ``words[n]`` is its implicit transition to ``n + 1``. ``moves``
    stores only the remaining transitions, and most states have none.
    """

    places: list[int]
    offsets: list[int]
    words: list[bytes | None]
    moves: list[dict[bytes, int]]
    earliest: list[int]
    longest: list[int]
    link: list[int]

    @classmethod
    def of(cls, passages: Iterable[Passage]) -> "SuffixAutomaton":
        """Build the automaton from passages given in corpus order."""
        positions, offsets, words = _concatenate_passages(passages)
        n_words, no_transitions = len(words), {}
        words.append(None)
        transitions = [no_transitions] * (n_words + 1)
        link = [-1] + [0] * n_words
        first_end = list(range(n_words + 1))
        max_length = first_end.copy()
        for new_state, word in zip(first_end[1:], words):
            state = link[new_state - 1]
            while state >= 0 and not (
                target := (
                    state + 1 if words[state] == word else transitions[state].get(word)
                )
            ):
                if transitions[state] is no_transitions:
                    transitions[state] = {}
                transitions[state][word] = new_state
                state = link[state]
            if state < 0:
                continue
            if max_length[target] == max_length[state] + 1:
                link[new_state] = target
                continue
            clone = len(transitions)
            transitions.append(
                transitions[target]
                | ({words[target]: target + 1} if target < n_words else no_transitions)
            )
            words.append(None)
            first_end.append(first_end[target])
            max_length.append(max_length[state] + 1)
            link.append(link[target])
            link[target] = link[new_state] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = link[state]
        return cls(positions, offsets, words, transitions, first_end, max_length, link)

    def earlier_windows(self, passage: Passage, length: int) -> bytearray:
        """Flag each window of ``passage`` that the automaton contains at an earlier corpus position.

        ``match_length`` is the matching statistic: the length of the longest indexed substring ending at the current
        word. It is capped at ``length`` so that the state represents the window itself and gives its first occurrence.
        """
        positions, offsets, words, transitions, first_end, max_length, link = self
        n_earlier_passages = bisect_left(positions, _place(passage))
        n_earlier_words = offsets[n_earlier_passages]
        is_indexed = positions[n_earlier_passages : n_earlier_passages + 1] == [
            _place(passage)
        ]
        is_duplicate = bytearray(passage.stop - passage.first)
        state = match_length = 0
        for n_read, word in enumerate(passage.text.split(), 1):
            while (
                not (
                    target := (
                        state + 1
                        if words[state] == word
                        else transitions[state].get(word)
                    )
                )
                and state
            ):
                state = link[state]
                match_length = max_length[state]
            if not target:
                continue
            state = target
            if match_length < length:
                match_length += 1
            elif max_length[link[state]] >= length:
                state = link[state]
            if match_length == length and first_end[state] < (
                n_earlier_words + n_read if is_indexed else n_earlier_words
            ):
                is_duplicate[n_read - length] = True
        return is_duplicate


def _concatenate_passages(
    passages: Iterable[Passage],
) -> tuple[list[int], list[int], list[bytes]]:
    """Return the corpus positions, offsets and concatenated words of the first passage with each distinct text.

    An empty word separates passages so that matches cannot cross a passage boundary.
    """
    positions = []
    offsets = [0]
    words = []
    seen_texts = set()
    vocabulary = {}
    for passage in passages:
        if passage.text not in seen_texts:
            seen_texts.add(passage.text)
            passage_words = [*passage.text.split(), b""]
            words += map(vocabulary.setdefault, passage_words, passage_words)
            positions.append(_place(passage))
            offsets.append(len(words))
    return positions, offsets, words


def _place(passage: Passage) -> int:
    """Encode the passage's start position as an integer sort key that orders words across the corpus."""
    return (passage.doc << 96) + (passage.variant << 32) + passage.first


def _match_shard(passages: list[Passage], length: int) -> np.ndarray:
    automaton = SuffixAutomaton.of(passages)
    return np.frombuffer(
        b"".join(automaton.earlier_windows(passage, length) for passage in passages),
        bool,
    )


def _broadcast_reference(
    docs: DataFrame,
    shared_ranges: DataFrame,
    length: int,
    max_words: int,
    stage: StageFn,
) -> Broadcast:
    """Broadcast shard automata, keyed by ``home``, for the most duplicated originals up to ``max_words`` in total."""
    order_cols = [F.desc("copies"), *DOCUMENT_KEY, "first"]
    top_ranges = (
        shared_ranges.filter("original").orderBy(*order_cols).limit(max_words // length)
    )
    cumulative_words = F.sum(F.col("stop") - F.col("first") + length - 1).over(
        Window.orderBy(*order_cols)
    )
    reference_ranges = stage(
        top_ranges.withColumn("words", cumulative_words).filter(
            F.col("words") <= max_words
        ),
        "reference",
    )
    reference_docs = docs.select("doc_id", "text").join(
        F.broadcast(reference_ranges), F.col("doc_id") == F.col("doc"), "left_semi"
    )

    def build_automaton(shard: list[Passage]) -> pa.RecordBatch:
        serialized = pickle.dumps(tuple(SuffixAutomaton.of(shard)))
        return pa.record_batch(
            {"homes": [[passage.home for passage in shard]], "tables": [serialized]}
        )

    automata_df = map_shards(
        extract_passages(reference_docs, reference_ranges, length),
        build_automaton,
        "homes ARRAY<LONG>, tables BINARY",
    )
    automata_by_key = {}
    for shard in automata_df.collect():
        automata_by_key |= dict.fromkeys(shard.homes, pickle.loads(shard.tables))
    return docs.sparkSession.sparkContext.broadcast(automata_by_key)


def _match_reference(
    passages: list[Passage], reference: Broadcast, length: int
) -> np.ndarray:
    def match_passage(passage: Passage) -> bytearray:
        if automaton_fields := reference.value.get(passage.home):
            return SuffixAutomaton(*automaton_fields).earlier_windows(passage, length)
        return bytearray(passage.stop - passage.first)

    return np.frombuffer(b"".join(map(match_passage, passages)), bool)
