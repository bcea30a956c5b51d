"""Shard a corpus to co-locate duplicate word sequences, then remove the duplicates.

A window is ``length`` consecutive words of one document. Its minimiser is its half-length subwindow with the lowest
hash, so identical windows have the same minimiser, and a window with a unique minimiser is itself unique. All other
windows are partitioned by their minimiser's ``home`` bucket, the region of the corpus where it first occurs. Adjacent
windows usually share a bucket and are shuffled together as one passage.

A matcher finds the duplicate windows among the passages of a shard. Each step emits only the windows it could not
match, so only first occurrences remain at the end.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptide.llm import arrays
from shoptide.llm.frames import (
    StageFn,
    left_join_as_struct,
    stored,
    chunked_text_udf,
    expand_struct,
)
from shoptide.operators.joins import join_dimension

# To bound shard size, a bucket spans BUCKET_WORDS words and only accepts minimisers with at most MAX_COPIES copies.
BUCKET_WORDS = 512
MAX_COPIES = 256
SHARD_BYTES = 1 << 18
# Long, highly repetitive texts are split into passages of about this many windows.
PASSAGE_WINDOWS = 8192

DOCUMENT_KEY = ["doc", "variant"]

_MAX_DOC_ID = (1 << 63) - 1
# Texts that share a document ID are spread across 2 ** _BUCKET_BITS buckets.
_BUCKET_BITS = 24
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_RUNS_SCHEMA = (
    "doc LONG, variant LONG, first LONG, stop LONG, minimiser LONG, place LONG"
)
_DEDUP_RESULT_SCHEMA = "text STRING, n_words LONG, n_removed LONG, removed_spans ARRAY<STRUCT<start: LONG, end: LONG>>"
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys([*DOCUMENT_KEY, "first", "stop", "home"], pa.int64())
    | {"crowded": pa.bool_(), "text": pa.binary()}
)


class Passage(NamedTuple):
    """The windows of a document that start at word offsets ``first`` to ``stop - 1``. Passages sort in corpus order."""

    doc: int
    variant: int
    first: int
    stop: int
    home: int
    crowded: bool
    text: bytes


# Takes passages in corpus order and returns a boolean mask of the windows known to have an earlier occurrence.
Matcher = Callable[[list[Passage]], np.ndarray]


def max_minimiser_offset(length: int) -> int:
    """Return the maximum offset, in words, of a minimiser from the start of its window."""
    return length // 2


def find_minimiser_runs(
    tokens: arrays.TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive stop, minimiser position and hash for each run of windows sharing a minimiser."""
    max_offset = max_minimiser_offset(length)
    hashes = arrays.rolling_hashes(tokens.hashes(), length - max_offset)
    # Pack the position into the low 32 bits so that the minimum also gives its location, with ties going to the first.
    rolling_min = (hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 0
    while covered < max_offset:
        step = min(covered + 1, max_offset - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    starts = tokens.window_starts(length)
    min_positions = (rolling_min[starts] & _LOW_32_BITS_MASK).astype(np.int64)
    boundaries = arrays.find_run_boundaries(min_positions)
    positions = min_positions[boundaries[:-1]]
    return (
        starts[boundaries[:-1]],
        starts[boundaries[1:] - 1] + 1,
        positions,
        hashes[positions].view(np.int64),
    )


def find_shared_ranges(docs: DataFrame, length: int, most_copies: int) -> DataFrame:
    """Return the window ranges whose minimisers occur more than once, with every ``Passage`` column except ``text``.

    ``copies`` is the count of the range's most frequent minimiser. ``original`` flags ranges in their own home bucket.
    """
    if length < 2:
        raise ValueError("a repeat must be at least two words long")

    def extract_minimisers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_distinct_chunks(batches):
            tokens = arrays.TokenizedTexts(chunk["text"])
            first, stop, position, minimiser = find_minimiser_runs(tokens, length)
            doc_indices = tokens.owner[first]
            doc = chunk["doc"].to_numpy()[doc_indices]
            variant = chunk["variant"].take(doc_indices)
            offset = tokens.offsets[doc_indices]
            run = {
                "doc": doc,
                "variant": variant,
                "first": first - offset,
                "stop": stop - offset,
            }
            yield pa.record_batch(
                run
                | {"minimiser": minimiser, "place": (position - offset) // BUCKET_WORDS}
            )

    runs = _select_keyed_texts(docs).mapInArrow(extract_minimisers, _RUNS_SCHEMA)
    # This overflows for very large IDs, which only changes the bucket assignment.
    bucket_offset = F.col("variant").bitwiseXOR(F.col("place")) % (1 << _BUCKET_BITS)
    bucket = F.shiftleft("doc", _BUCKET_BITS) + bucket_offset
    minimiser_stats = runs.groupBy("minimiser").agg(
        F.count("*").alias("copies"), F.min(bucket).alias("home")
    )
    shared_runs = join_dimension(
        runs, minimiser_stats.where(F.col("copies") > 1), "minimiser", "inner"
    )
    shared_runs = shared_runs.withColumns(
        {"crowded": F.col("copies") > most_copies, "original": bucket == F.col("home")}
    )

    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    range_key = F.struct(
        "home", "crowded", F.expr(f"first DIV {PASSAGE_WINDOWS}").alias("section")
    )
    continues_range = (F.lag("stop").over(window_spec) >= F.col("first")) & (
        F.lag(range_key).over(window_spec) == range_key
    )
    numbered = shared_runs.withColumn("opens", ~continues_range).withColumn(
        "number", F.count_if("opens").over(window_spec)
    )
    aggregations = [
        F.min("first").alias("first"),
        *[F.max(name).alias(name) for name in ("stop", "copies", "original")],
    ]
    return (
        numbered.groupBy(*DOCUMENT_KEY, "number", "home", "crowded")
        .agg(*aggregations)
        .drop("number")
    )


def extract_passages(
    docs: DataFrame,
    ranges: DataFrame,
    length: int,
    prefilter: Callable[[Iterator[Passage]], Iterable[Passage]] = iter,
) -> DataFrame:
    """Extract the passages for ``ranges``, applying ``prefilter`` within each partition."""
    ranges_agg = F.collect_list(F.struct("first", "stop", "home", "crowded")).alias(
        "ranges"
    )

    def iter_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[Passage]:
        for chunk in _iter_distinct_chunks(batches):
            for row, text in zip(
                chunk.drop_columns("text").to_pylist(),
                arrays.to_utf8_bytes(chunk["text"]),
            ):
                words = text.split()
                for window_range in row["ranges"]:
                    excerpt = b" ".join(
                        words[window_range["first"] : window_range["stop"] + length - 1]
                    )
                    yield Passage(
                        row["doc"], row["variant"], text=excerpt, **window_range
                    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_to_record_batch, batch_passages(prefilter(iter_passages(batches))))

    docs_with_ranges = _select_keyed_texts(docs).join(
        ranges.groupBy(*DOCUMENT_KEY).agg(ranges_agg), DOCUMENT_KEY
    )
    return docs_with_ranges.mapInArrow(
        process_partition, from_arrow_schema(_PASSAGE_SCHEMA)
    )


def map_shards(
    passages: DataFrame, func: Callable[[list[Passage]], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard, where a shard holds all passages of a few home buckets in corpus order."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in arrays.iter_group_chunks(batches, ["home"], SHARD_BYTES):
            yield func(
                sorted(
                    map(
                        Passage,
                        *[shard[name].to_numpy().tolist() for name in Passage._fields],
                    )
                )
            )

    return (
        passages.repartition("home")
        .sortWithinPartitions("home")
        .mapInArrow(process_partition, schema)
    )


def remove_duplicate_windows(
    docs: DataFrame,
    shared_ranges: DataFrame,
    length: int,
    matcher: Matcher,
    stage: StageFn,
    map_side_matcher: Matcher | None = None,
) -> DataFrame:
    """Remove from ``docs`` the words of every window in ``shared_ranges`` that has an earlier occurrence.

    Windows matched by ``map_side_matcher`` are dropped before the shuffle. Hot-key (``crowded``) passages would skew
    their home bucket, so they are first matched against each other in the task that read them. Their remaining windows
    are then deduplicated by 128-bit digest.
    """

    def deduplicate_partition(passages: Iterator[Passage]) -> Iterator[Passage]:
        if map_side_matcher:
            passages = (
                unmatched
                for batch in batch_passages(passages)
                for unmatched in _iter_unmatched_passages(
                    batch, map_side_matcher, length
                )
            )
        for batch in batch_passages(passages, 16 * arrays.CHUNK_BYTES):
            yield from (passage for passage in batch if not passage.crowded)
            hot_passages = sorted(
                (passage for passage in batch if passage.crowded),
                key=lambda passage: passage.home,
            )
            for shard in batch_passages(hot_passages):
                for unmatched in _iter_unmatched_passages(
                    sorted(shard), matcher, length
                ):
                    yield from _window_digests(unmatched, length)

    def find_first_occurrences(shard: list[Passage]) -> pa.RecordBatch:
        return _to_record_batch(
            list(_iter_unmatched_passages(shard, matcher, length))
        ).select(range_cols)

    range_cols = [*DOCUMENT_KEY, "first", "stop"]
    passages = stage(
        extract_passages(docs, shared_ranges, length, deduplicate_partition), "passages"
    )
    first_by_bucket = map_shards(
        passages.where("NOT crowded"),
        find_first_occurrences,
        ", ".join(f"{name} LONG" for name in range_cols),
    )
    first_by_digest = (
        passages.where("crowded")
        .groupBy("text")
        .agg(F.min(F.struct(*range_cols)).alias("earliest"))
    )
    first_occurrences = first_by_bucket.unionByName(
        first_by_digest.select("earliest.*")
    ).withColumn("fresh", F.lit(True))
    marks = (
        shared_ranges.select(*range_cols, F.lit(False).alias("fresh"))
        .unionByName(first_occurrences)
        .groupBy(*DOCUMENT_KEY)
    )
    marks = marks.agg(
        F.sort_array(F.collect_list(F.struct("fresh", "first", "stop"))).alias("marks")
    )

    marked_docs, struct_col = left_join_as_struct(
        docs, stored(marks, "repeats"), **_document_key_columns()
    )
    dedup_udf = chunked_text_udf(
        partial(_remove_duplicate_spans, length=length), _DEDUP_RESULT_SCHEMA
    )
    return expand_struct(
        marked_docs, dedup_udf("text", F.col(struct_col)["marks"])
    ).drop(struct_col)


def batch_passages(
    passages: Iterable[Passage], target_bytes: int = SHARD_BYTES
) -> Iterator[list[Passage]]:
    """Yield consecutive passages in batches of about ``target_bytes`` bytes."""
    batch, size = [], 0
    for passage in passages:
        batch.append(passage)
        size += len(passage.text)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _document_key_columns() -> dict[str, Column]:
    """Return the key columns that define corpus order: document ID (nulls last), then a 63-bit hash of the text."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return {"doc": doc, "variant": F.shiftrightunsigned(F.xxhash64("text"), 1)}


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").isNotNull()).select(
        *[key.alias(name) for name, key in _document_key_columns().items()], "text"
    )


def _iter_distinct_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole texts, deduplicating each batch so that heavily duplicated rows don't skew a shuffle."""
    for batch in batches:
        _, first_indices = np.unique(
            np.column_stack([batch[name] for name in DOCUMENT_KEY]),
            axis=0,
            return_index=True,
        )
        unique_rows = (
            batch.take(first_indices) if len(first_indices) < len(batch) else batch
        )
        yield from (
            unique_rows[chunk_slice]
            for chunk_slice in arrays.iter_chunk_slices(unique_rows["text"])
        )


def _to_record_batch(passages: list[Passage]) -> pa.RecordBatch:
    return pa.record_batch(
        list(zip(*passages)) or [[]] * len(_PASSAGE_SCHEMA), schema=_PASSAGE_SCHEMA
    )


def _iter_unmatched_passages(
    passages: list[Passage], matcher: Matcher, length: int
) -> Iterator[Passage]:
    """Yield a passage for each maximal run of windows that ``matcher`` does not match."""
    sizes = np.array([passage.stop - passage.first for passage in passages])
    passage_indices = np.repeat(np.arange(len(passages)), sizes)
    offsets = np.cumsum(sizes) - sizes
    is_matched = matcher(passages)
    boundaries = arrays.find_run_boundaries(passage_indices, is_matched)
    starts = boundaries[:-1]
    is_unmatched_run = ~is_matched[boundaries[:-1]]
    unmatched_runs = np.column_stack(
        [
            passage_indices[starts],
            starts - offsets[passage_indices[starts]],
            np.diff(boundaries),
        ]
    )[is_unmatched_run]
    for passage_idx, offset, count in unmatched_runs.tolist():
        passage = passages[passage_idx]
        if count < passage.stop - passage.first:
            text = b" ".join(passage.text.split()[offset : offset + count + length - 1])
            passage = passage._replace(
                first=passage.first + offset,
                stop=passage.first + offset + count,
                text=text,
            )
        yield passage


def _window_digests(passage: Passage, length: int) -> Iterator[Passage]:
    words = passage.text.split()
    for offset, first in enumerate(range(passage.first, passage.stop)):
        digest = xxhash.xxh3_128_digest(b" ".join(words[offset : offset + length]))
        yield Passage(
            passage.doc, passage.variant, first, first + 1, passage.home, True, digest
        )


def _remove_duplicate_spans(
    texts: pa.Array, marks: pa.Array, length: int
) -> list[tuple]:
    results = []
    for text, doc_marks in zip(arrays.to_utf8_bytes(texts), marks.to_pylist()):
        starts = np.append(arrays.word_start_offsets(text), len(text))
        spans = (
            _find_duplicate_spans(doc_marks, len(starts) - 1, length)
            if doc_marks
            else []
        )
        boundaries = [
            0,
            *(starts[word_idx] for span in spans for word_idx in span),
            len(text),
        ]
        deduplicated_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append(
            (
                deduplicated_text,
                len(starts) - 1,
                sum(end - start for start, end in spans),
                spans,
            )
        )
    return results


def _find_duplicate_spans(
    marks: list[dict], word_count: int, length: int
) -> list[tuple[int, int]]:
    """Return the merged word spans covered by shared windows that are not first occurrences.

    Marks are applied in order, so first-occurrence (``fresh``) marks must follow the shared marks they override.
    """
    is_duplicate = np.zeros(word_count, bool)
    for mark in marks:
        is_duplicate[mark["first"] : mark["stop"]] = not mark["fresh"]
    spans = []
    for first, stop in arrays.find_true_ranges(is_duplicate).tolist():
        start = spans.pop()[0] if spans and spans[-1][1] >= first else first
        spans.append((start, stop + length - 1))
    return spans
