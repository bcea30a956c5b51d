"""Detect benchmark contamination by approximate matching with a q-gram filter (Rasmussen, Stoye and Myers, 2006).

A passage of ``m`` characters that occurs with at most ``k`` edits keeps at least ``m + 1 - q(k + 1)`` of its q-grams,
and they lie on ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in overlapping diagonal bands, and
only bands that reach this bound are aligned. Each alignment extends in both directions from a run of shared q-grams,
covering all passage offsets and lengths at once. The filter has no false negatives, and the alignment removes all
false positives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shoptide.llm import arrays
from shoptide.llm.frames import (
    StageFn,
    left_join_as_struct,
    unique_column_name,
    stored,
    chunked_text_udf,
    working_tables,
)

# Characters of benchmark text per index. An index of this size takes about 40 MB.
BLOCK_CHARS = 500_000

_LEAKS_SCHEMA = "ARRAY<STRUCT<item_id: LONG, start: LONG, end: LONG, edits: LONG>>"
_MAX_QGRAM_LENGTH = 8
_CHUNK_BYTES = 1 << 18
_HITS_PER_BATCH = 1 << 20
_RUNS_PER_BATCH = 1 << 12
_SECTION_STRIDE = 512
# Each task holds the text of this many blocks, but only one block's index at a time.
_BLOCKS_PER_TASK = 128
_BATCH_BYTES = 1 << 22
_SPACE, _GAP, _BORDER = ord(" "), 0, "\x01"


class MatchRule(NamedTuple):
    """Criteria for a leak: a passage of a benchmark item with at most ``edit_rate`` edits per character.

    A passage is any substring of at least ``passage_chars`` characters, or the whole item if it is shorter.
    Items under ``least_chars`` characters, such as "yes", occur in sentences by chance, so they must match whole
    lines with no edits. Before comparison, text is lowercased and each run of non-alphanumeric characters is
    collapsed to a single space.
    """

    passage_chars: int = 60
    edit_rate: float = 0.1
    least_chars: int = 24

    @property
    def longest(self) -> int:
        """Maximum passage length to search for. If a longer passage matches, so does one of its halves."""
        return 2 * self.passage_chars - 1

    def budget(self, length: int) -> int:
        """Return the maximum number of edits in the best match for a text of this length."""
        return int(self.edit_rate * min(length, self.longest))

    def passage_lengths(self, length: int) -> range:
        """Return the passage lengths to search for in a text of this length."""
        return range(min(length, self.passage_chars), min(length, self.longest) + 1)


class QGramIndex(NamedTuple):
    """Inverted q-gram index over sections of benchmark items.

    Section ``s`` belongs to ``item[s]`` and occupies ``length[s]`` positions of ``characters``, starting at
    ``first[s]``. A match requires ``needs[s]`` shared q-grams and has at most ``budget`` edits. Entries ``starts[h]``
    to ``starts[h + 1]`` are the q-grams with hash prefix ``h``. Each stores its full ``hash``, its ``section`` and
    its ``offset`` within that section.
    """

    q: int
    budget: int
    item: np.ndarray
    characters: np.ndarray
    first: np.ndarray
    length: np.ndarray
    needs: np.ndarray
    starts: np.ndarray
    hash: np.ndarray
    section: np.ndarray
    offset: np.ndarray

    @property
    def cell_bits(self) -> int:
        """Log2 of the number of diagonals per cell, chosen so that any match spans at most two adjacent cells."""
        return self.budget.bit_length()

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index into ``starts`` for each hash."""
        prefix_bits = len(self.starts).bit_length() - 1
        return (hashes >> (32 - prefix_bits)).astype(np.intp)


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column with the best match for each ``benchmark`` item (``item_id``, ``text``) in the document.

    Each match has a ``start`` and exclusive ``end`` in code points, and its number of ``edits``. Ties go to the
    earliest match. A match extends as far as its edits allow, within one of the overlapping sections that long items
    are split into. Tasks normalize the benchmark and index it in blocks of about ``block_chars`` characters. A
    benchmark that fits in one block is broadcast.

    Null or empty documents and items never match, and long ones are not truncated. Duplicate rows get identical
    results, and duplicate items count once. Other columns are preserved, but an existing ``leaks`` column is replaced.
    An empty benchmark produces empty lists, and empty input produces empty output. Items with no alphanumeric
    characters are skipped, with a warning that reports their count.
    """
    annotated_df, leaks_col = _detect_leaks(docs, benchmark, rule, block_chars)
    return annotated_df.withColumn("leaks", F.col(leaks_col)).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``with_leaks`` finds a match, leaving the rest unchanged."""
    annotated_df, leaks_col = _detect_leaks(docs, benchmark, rule, BLOCK_CHARS)
    return annotated_df.where(F.size(leaks_col) == 0).drop(leaks_col)


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a temporary column of leaks, and that column's name.

    A single block is searched inline by a UDF. With multiple blocks, the matches are materialized as a small table
    and joined back on the text digest.
    """
    if not 0 <= rule.edit_rate < 0.5 or not 2 <= rule.least_chars <= rule.passage_chars:
        raise ValueError(
            "the edit rate must be in [0, 0.5), and 2 <= least_chars <= passage_chars"
        )
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .fillna({"text": ""})
        .distinct()
    )
    item_sections = chunked_text_udf(
        partial(_split_into_sections, rule=rule), "ARRAY<STRING>"
    )("text")
    leaks_col = unique_column_name(docs, "found")
    digest = F.sha2("text", 256)
    with working_tables(docs.sparkSession) as stage:
        sections = stage(
            items.select("item_id", F.explode_outer(item_sections).alias("section")),
            "sections",
        )
        total_chars, blank_count = sections.agg(
            F.zeroifnull(F.sum(F.length("section"))), F.count_if(F.isnull("section"))
        ).first()
        if blank_count:
            warnings.warn(
                f"benchmark items without a letter or digit are not searched for: {blank_count}",
                stacklevel=3,
            )
        sections = sections.dropna(subset="section")
        if total_chars <= block_chars:
            block = [tuple(row) for row in sections.collect()]
            return (
                docs.withColumn(
                    leaks_col,
                    F.sort_array(_search_single_block(docs.sparkSession, block, rule)),
                ),
                leaks_col,
            )
        texts = docs.select(
            digest.alias("digest"), F.make_valid_utf8("text").alias("text")
        ).dropna()
        leaks_df = stored(
            _search_blocks(
                texts, sections, -(-total_chars // block_chars), rule, stage
            ),
            "leaks",
        )

    joined_df, struct_col = left_join_as_struct(
        docs,
        leaks_df.groupBy("digest").agg(F.collect_list("leak").alias("all")),
        digest=digest,
    )
    return (
        joined_df.withColumn(
            leaks_col,
            _best_match_per_item(F.coalesce(F.col(struct_col)["all"], F.array())),
        ).drop(struct_col),
        leaks_col,
    )


def _best_match_per_item(leaks: Column) -> Column:
    """Keep the best match for each item, since an item that spans several blocks can match in each of them."""

    def rank(leak: Column) -> Column:
        return F.array(leak["edits"], leak["end"], leak["start"])

    def is_best(leak: Column) -> Column:
        return ~F.exists(
            leaks,
            lambda other: other["item_id"].eqNullSafe(leak["item_id"])
            & (rank(other) < rank(leak)),
        )

    return F.sort_array(F.array_distinct(F.filter(leaks, is_best)))


def _split_into_sections(texts: pa.Array, rule: MatchRule) -> list[list[str]]:
    """Normalize each item and split it into sections that overlap enough for every searched passage to fit in one."""

    def split_text(text: str) -> list[str]:
        normalized = (
            _normalize_code_points(np.frombuffer(text.encode("utf-32-le"), np.uint32))
            .tobytes()
            .decode("utf-32-le")
        )
        normalized = re.sub(" +", " ", normalized).strip(" ")
        starts = (
            range(0, max(len(normalized) - rule.longest, 1), _SECTION_STRIDE)
            if normalized
            else []
        )
        return list(
            dict.fromkeys(
                normalized[start : start + _SECTION_STRIDE + rule.longest]
                for start in starts
            )
        )

    return [split_text(text) for text in texts.to_pylist()]


def _search_single_block(
    spark: SparkSession, block: list[tuple], rule: MatchRule
) -> Column:
    """Broadcast one block and return a column of its leaks. Each task builds the index once."""
    broadcast_block = spark.sparkContext.broadcast(block)
    cached_indexes = []

    def find_leaks(texts: pa.Array) -> list[list[tuple]]:
        if not cached_indexes:
            cached_indexes.extend(_build_indexes(broadcast_block.value, rule))
        return _find_leaks_in_texts(texts, *cached_indexes, rule)

    return chunked_text_udf(find_leaks, _LEAKS_SCHEMA, _CHUNK_BYTES)("text")


def _search_blocks(
    texts: DataFrame,
    sections: DataFrame,
    num_blocks: int,
    rule: MatchRule,
    stage: StageFn,
) -> DataFrame:
    """Return distinct (``digest``, ``leak``) rows. Text batches are cross joined with all blocks without a shuffle."""
    leaks_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in arrays.iter_chunk_slices(batch["text"], _BATCH_BYTES)
        ):
            columns = [
                pa.ListArray.from_arrays([0, len(rows)], column)
                for column in rows.columns
            ]
            yield pa.record_batch(columns, ["digests", "texts"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in zip(*batch.columns)):
            digests, batch_texts, block = (value.values for value in pair)
            indexes = _build_indexes(
                [(entry["item_id"], entry["section"]) for entry in block.to_pylist()],
                rule,
            )
            for chunk in arrays.iter_chunk_slices(batch_texts, _CHUNK_BYTES):
                leaks = pa.array(
                    _find_leaks_in_texts(batch_texts[chunk], *indexes, rule), leaks_type
                )
                yield pa.record_batch([digests[chunk], leaks], ["digest", "leaks"])

    blocks = sections.groupBy(
        F.pmod(F.xxhash64("item_id", "section"), F.lit(num_blocks))
    )
    blocks = stage(
        blocks.agg(
            F.collect_list(F.struct("item_id", "section")).alias("block")
        ).select("block"),
        "blocks",
    )
    blocks = blocks.coalesce(-(-num_blocks // _BLOCKS_PER_TASK)).hint(
        "shuffle_replicate_nl"
    )
    pairs = texts.mapInArrow(
        pack_batches, "digests ARRAY<STRING>, texts ARRAY<STRING>"
    ).crossJoin(blocks)
    leaks_df = pairs.mapInArrow(search, f"digest STRING, leaks {_LEAKS_SCHEMA}")
    return leaks_df.select("digest", F.explode("leaks").alias("leak")).distinct()


def _build_indexes(
    sections: list[tuple], rule: MatchRule
) -> tuple[list[QGramIndex], dict[str, list]]:
    """Build the q-gram indexes, plus a lookup from text to item ids for short items.

    A section is indexed with a smaller q if a valid match might share none of its maximum-length q-grams.
    """

    @cache
    def max_lossless_q(length: int) -> int:
        return min(
            _MAX_QGRAM_LENGTH,
            *[size // (rule.budget(size) + 1) for size in rule.passage_lengths(length)],
        )

    def get_qgram_length(entry: tuple) -> int:
        return max_lossless_q(len(entry[1]))

    short_items = {}
    for item_id, text in sections:
        if len(text) < rule.least_chars:
            short_items.setdefault(text, []).append(item_id)
    long_sections = sorted(
        (entry for entry in sections if entry[1] not in short_items),
        key=get_qgram_length,
    )
    return [
        _build_qgram_index(list(group), q, rule)
        for q, group in groupby(long_sections, get_qgram_length)
    ], short_items


def _build_qgram_index(sections: list[tuple], q: int, rule: MatchRule) -> QGramIndex:
    @cache
    def min_shared_qgrams(length: int) -> int:
        return min(
            size + 1 - q * (rule.budget(size) + 1)
            for size in rule.passage_lengths(length)
        )

    item_ids, texts = zip(*sections)
    characters = np.frombuffer(
        _BORDER.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    length = np.array([len(text) for text in texts])
    min_hits = np.array([min_shared_qgrams(len(text)) for text in texts])
    section_starts = np.cumsum(length + 1) - length
    qgram_counts = length + 1 - q
    section = np.repeat(np.arange(len(texts)), qgram_counts)
    offset = np.arange(len(section)) - (np.cumsum(qgram_counts) - qgram_counts)[section]
    hashes = arrays.rolling_hashes(characters, q)[section_starts[section] + offset]
    order = np.argsort(hashes)
    prefix_bits = len(hashes).bit_length() + 2
    slot_starts = np.searchsorted(
        hashes[order] >> (32 - prefix_bits), np.arange((1 << prefix_bits) + 1)
    ).astype(np.int32)
    entries = (
        hashes[order],
        section[order].astype(np.int32),
        offset[order].astype(np.int32),
    )
    max_edits = rule.budget(length.max())
    return QGramIndex(
        q,
        max_edits,
        np.array(item_ids, object),
        characters,
        section_starts,
        length,
        min_hits,
        slot_starts,
        *entries,
    )


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase letters, keep digits, and replace every other character with a space."""
    distinct_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[distinct_codes] = [
        ord(char.lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, distinct_codes)
    ]
    return lookup.take(codes)


def _find_leaks_in_texts(
    texts: pa.Array,
    indexes: list[QGramIndex],
    short_items: dict[str, list],
    rule: MatchRule,
) -> list[list[tuple]]:
    """Return the best match per item for each text.

    The texts are concatenated for the search. The separators exceed the edit budget, so no match can span two texts.
    """
    gap_length = rule.budget(rule.longest) + 1
    raw_codes = np.frombuffer(
        ("\n" * gap_length).join(["", *texts.to_pylist(), ""]).encode("utf-32-le"),
        np.uint32,
    )
    codes = _normalize_code_points(raw_codes)
    lengths = pc.utf8_length(texts).to_numpy()
    text_starts = np.cumsum(np.append(0, lengths) + gap_length)
    codes[text_starts[:, None] - 1 - np.arange(gap_length)] = _GAP
    raw_positions = np.flatnonzero(
        np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))
    )
    codes = codes.take(raw_positions)

    best_matches = [{} for _ in lengths]
    for line, start, end in (
        _iter_short_item_candidates(raw_codes, codes, raw_positions, rule)
        if short_items
        else []
    ):
        for item_id in short_items.get(line, []):
            text_idx = np.searchsorted(text_starts, start, side="right") - 1
            best_matches[text_idx].setdefault(
                item_id,
                [
                    0,
                    int(end - text_starts[text_idx]),
                    int(start - text_starts[text_idx]),
                ],
            )
    for index in indexes:
        runs = _find_candidate_runs(codes, index)
        for batch_start in range(0, runs.shape[1], _RUNS_PER_BATCH):
            section, text_pos, start, end, edits = _align_runs(
                codes,
                index,
                rule,
                *runs[:, batch_start : batch_start + _RUNS_PER_BATCH],
            )
            text_indices = (
                np.searchsorted(text_starts, raw_positions[text_pos], side="right") - 1
            )
            start = np.maximum(
                raw_positions.take(start, mode="clip") - text_starts[text_indices], 0
            )
            end = np.minimum(
                raw_positions.take(end - 1, mode="clip")
                + 1
                - text_starts[text_indices],
                lengths[text_indices],
            )
            for text_idx, item_id, *match in zip(
                text_indices,
                index.item[section],
                edits.tolist(),
                end.tolist(),
                start.tolist(),
            ):
                best_matches[text_idx][item_id] = min(
                    match, best_matches[text_idx].get(item_id, match)
                )
    return [
        [
            (item_id, start, end, edits)
            for item_id, (edits, end, start) in matches.items()
        ]
        for matches in best_matches
    ]


def _iter_short_item_candidates(
    raw_codes: np.ndarray, codes: np.ndarray, raw_positions: np.ndarray, rule: MatchRule
) -> Iterator[tuple]:
    """Yield (normalized text, start, end) for each run of whole lines that could match a short item.

    Runs are yielded in order, and the offsets refer to ``raw_codes``.
    """
    alnum_positions = np.flatnonzero(codes > _SPACE)
    line_breaks = np.flatnonzero((raw_codes == ord("\n")) | (raw_codes == ord("\r")))
    boundaries = arrays.distinct(
        np.searchsorted(raw_positions[alnum_positions], line_breaks)
    )
    line_starts = alnum_positions[boundaries[:-1]]
    line_ends = alnum_positions[boundaries[1:] - 1]
    stops = np.searchsorted(line_ends, line_starts + rule.least_chars - 1)
    for line in np.flatnonzero(stops > np.arange(len(stops))):
        for last_pos in line_ends[line : stops[line]]:
            yield codes[line_starts[line] : last_pos + 1].tobytes().decode(
                "utf-32-le"
            ), raw_positions[line_starts[line]], raw_positions[last_pos] + 1


def _find_candidate_runs(codes: np.ndarray, index: QGramIndex) -> np.ndarray:
    """Find runs of shared q-grams in the diagonal bands that have enough hits for a match.

    The result has three rows: each run's section, its start in ``index.characters``, and its start in ``codes``.
    """
    hashes = arrays.rolling_hashes(codes, index.q)
    slots = index.slots(hashes)
    first_entry = index.starts.take(slots)
    entry_counts = index.starts[1:].take(slots) - first_entry
    positions = np.flatnonzero(entry_counts)
    band_span = index.length.max() + (2 << index.cell_bits)

    runs = [np.zeros((3, 0), np.int64)]
    for batch in arrays.slices(entry_counts[positions], _HITS_PER_BATCH):
        # Overlap the batches by more than the band length so that every band is fully contained in one.
        text_pos = positions[batch.start : batch.stop + band_span]
        counts = entry_counts[text_pos]
        entry = np.repeat(
            first_entry[text_pos] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        text_pos = np.repeat(text_pos, counts)
        hash_matches = np.flatnonzero(index.hash.take(entry) == hashes.take(text_pos))
        text_pos = text_pos.take(hash_matches)
        entry = entry.take(hash_matches)
        section = index.section.take(entry).astype(np.int64)
        offset = index.offset.take(entry)
        hits = (section << 32) | ((text_pos + band_span - offset) >> index.cell_bits)
        order = np.argsort(hits)
        hits = hits.take(order)
        # A band consists of two adjacent cells.
        last_needed = np.arange(len(hits)) + index.needs.take(hits >> 32) - 1
        bands = hits[
            (last_needed < len(hits))
            & (hits.take(last_needed, mode="clip") - hits <= 1)
        ]
        cells = arrays.distinct(np.append(bands, bands + 1))
        ends = np.searchsorted(hits, cells, side="right")
        counts = ends - np.searchsorted(hits, cells)
        selected = order.take(
            np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())
        )
        section = section.take(selected)
        text_pos = text_pos.take(selected)
        index_pos = index.first.take(section) + offset.take(selected)
        runs.append(
            np.stack([section, index_pos, text_pos])[
                :, index.characters.take(index_pos - 1) != codes.take(text_pos - 1)
            ]
        )
    return np.concatenate(runs, axis=1)


def _align_runs(
    codes: np.ndarray,
    index: QGramIndex,
    rule: MatchRule,
    section: np.ndarray,
    index_pos: np.ndarray,
    text_pos: np.ndarray,
) -> list[np.ndarray]:
    """Extend each run to the match with the fewest edits, dropping runs that are not part of any match.

    Return arrays of each run's section and ``text_pos``, and its match's start, end and edit count.
    """
    run_length = np.zeros(len(text_pos), np.int64)
    active = np.arange(len(text_pos))
    steps = np.arange(2 * _MAX_QGRAM_LENGTH)[:, None]
    while len(active):
        lookahead = run_length[active] + steps
        is_equal = codes.take(
            text_pos[active] + lookahead, mode="clip"
        ) == index.characters.take(index_pos[active] + lookahead, mode="clip")
        run_length[active] += np.logical_and.accumulate(is_equal).sum(axis=0)
        active = active[is_equal.all(axis=0)]

    offset = index_pos - index.first[section]
    length = index.length[section]
    section_left, text_left = _extend_alignment(
        codes, index, index_pos - 1, text_pos - 1, offset, -1
    )
    section_right, text_right = _extend_alignment(
        codes,
        index,
        index_pos + run_length,
        text_pos + run_length,
        length - offset - run_length,
        1,
    )
    min_length = np.minimum(length, rule.passage_chars)
    # Runs shorter than a q-gram come from hash collisions.
    candidates = np.flatnonzero(
        (
            section_left.max(axis=0) + run_length + section_right.max(axis=0)
            >= min_length
        )
        & (run_length >= index.q)
    )
    edits, left_edits = np.tril_indices(index.budget + 1)
    aligned_length = (
        section_left[:, candidates][left_edits]
        + run_length[candidates]
        + section_right[:, candidates][edits - left_edits]
    )
    is_match = (aligned_length >= min_length[candidates]) & (
        edits[:, None] <= rule.edit_rate * aligned_length
    )
    matched = candidates[is_match.any(axis=0)]
    best_split = is_match.argmax(axis=0)[is_match.any(axis=0)]
    edits = edits[best_split]
    left_edits = left_edits[best_split]
    text_pos = text_pos[matched]
    return [
        section[matched],
        text_pos,
        text_pos - text_left[left_edits, matched],
        text_pos + run_length[matched] + text_right[edits - left_edits, matched],
        edits,
    ]


def _extend_alignment(
    codes: np.ndarray,
    index: QGramIndex,
    index_pos: np.ndarray,
    text_pos: np.ndarray,
    max_chars: np.ndarray,
    direction: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend alignments in ``direction`` and return how many section and text characters align for each edit count.

    ``max_chars`` is the number of section characters available in that direction. Each cell of the banded edit
    distance matrix is encoded as the minimum edit count times the band width, plus the cell's diagonal index.
    """
    max_edits = index.budget
    band_width = 2 * index.budget + 1
    section_chars, text_chars = np.zeros((2, max_edits + 2, len(text_pos)), np.int32)
    active = np.flatnonzero(max_chars > 0)
    diagonals = np.arange(-max_edits, max_edits + 1)[:, None]
    cost = (
        np.where(diagonals < 0, max_edits + 1, diagonals) * band_width
        + diagonals
        + max_edits
    )
    cost = np.repeat(
        cost.astype(np.min_scalar_type(4 * band_width * (band_width + 1))),
        len(active),
        axis=1,
    )
    text_window = codes.take(text_pos[active] + direction * diagonals, mode="clip")
    row = 0
    while len(active):
        deletion_cost = cost[1:] + (band_width - 1)
        cost += (
            text_window != index.characters.take(index_pos[active] + direction * row)
        ) * cost.dtype.type(band_width)
        np.minimum(cost[:-1], deletion_cost, out=cost[:-1])
        for insertions in (1 << bit for bit in range(index.cell_bits)):
            np.minimum(
                cost[insertions:],
                cost[:-insertions] + insertions * (band_width + 1),
                out=cost[insertions:],
            )
        row += 1
        edits, diagonal_idx = np.divmod(cost.min(axis=0).astype(np.intp), band_width)
        section_chars[edits, active], text_chars[edits, active] = (
            row,
            row + diagonal_idx - max_edits,
        )
        if not (can_extend := (edits <= max_edits) & (max_chars[active] > row)).all():
            active = active[can_extend]
            cost = cost.compress(can_extend, axis=1)
            text_window = text_window.compress(can_extend, axis=1)
        text_window = np.vstack(
            [
                text_window[1:],
                codes.take(
                    text_pos[active] + direction * (row + max_edits), mode="clip"
                ),
            ]
        )
    return section_chars[:-1], text_chars[:-1]
