"""A similarity self-join on word n-grams with Bayesian pruning (BayesLSH-Lite: Satuluri and Parthasarathy, 2012).

Identical texts are deduplicated first. Texts that share a band of their MinHash signatures are candidates. Candidate
pairs are never materialized as rows. Instead, texts from overlapping buckets are assigned to one bucket group (the
``home`` column), and large groups are split into blocks. Each pair of blocks forms a tile, which emits only a link
count and a connected representative for each of its texts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.llm import arrays
from shoptide.llm.frames import (
    MaterializeFn,
    left_join_as_struct,
    cached_tables,
    unique_column_name,
    stored,
    chunked_text_udf,
    transform_hot_keys,
    working_tables,
)
from shoptide.operators.graphs import connected_components
from shoptide.operators.joins import join_dimension

# Bucket groups are split into blocks of about BLOCK_TEXTS texts, or fewer if a block would exceed BLOCK_BYTES.
BLOCK_TEXTS = 256
BLOCK_BYTES = 2 << 20

_TILE = ["home", "low", "high"]
_HASHES_PER_LOOK = 32
_MOST_BANDS = 63
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose sets of ``words``-grams have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` bounds the probability that LSH banding misses a pair at the threshold. Candidates are also pruned
    when their posterior probability of reaching the threshold falls below it. There are no false positives.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    hashes: int = 192
    seed: int = 0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1 or not 0 < self.tolerance < 1:
            raise ValueError(
                "words must be positive, the threshold in (0, 1] and the tolerance in (0, 1)"
            )
        if self.banding is None:
            raise ValueError(
                "no bands of these hashes keep the tolerance at this threshold"
            )

    @cached_property
    def banding(self) -> tuple[int, int] | None:
        """LSH band count and width that satisfy the tolerance, preferring the widest bands and then the fewest."""
        for band_width in range(self.hashes, 0, -1):
            for num_bands in range(1, min(self.hashes // band_width, _MOST_BANDS) + 1):
                if (1 - self.threshold**band_width) ** num_bands <= self.tolerance:
                    return num_bands, band_width
        return None

    def posterior(self, matches: int, compared: int) -> float:
        """Return the probability that a pair meets the threshold, given its MinHash match count and a uniform prior."""
        trials, p = compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(matches + 1)
        )

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """Pruning schedule: each round's signature slice and the minimum cumulative matches needed to keep a pair."""
        rounds = []
        for start in range(0, self.hashes, _HASHES_PER_LOOK):
            stop = min(start + _HASHES_PER_LOOK, self.hashes)
            passing_counts = (
                matches
                for matches in range(stop)
                if self.posterior(matches, stop) >= self.tolerance
            )
            rounds.append((slice(start, stop), next(passing_counts, stop)))
        return rounds

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashed n-grams of each text. A text with fewer than n words produces a single shingle."""
        tokens = arrays.TokenizedTexts(texts)
        token_hashes = tokens.hashes()
        ngram_hashes = arrays.rolling_hashes(token_hashes, self.words)
        return [
            (
                ngram_hashes[start : start + count - self.words + 1]
                if count >= self.words
                else arrays.rolling_hashes(token_hashes[start : start + count], count)
            )
            for start, count in zip(tokens.offsets.tolist(), tokens.counts.tolist())
        ]

    def signatures(self, shingles: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, one row per text."""
        values = (np.concatenate(shingles) >> 32).astype(np.uint32) | 1
        starts = np.cumsum([0, *map(len, shingles[:-1])])
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 32, self.hashes, np.uint32
            )
            | 1
        )
        permuted = np.empty_like(values)
        return np.column_stack(
            [
                np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
                for m in multipliers
            ]
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the LSH bucket key for each text and band by hashing the band's index and values."""
        num_bands, band_width = self.banding
        keys = np.tile(
            np.arange(num_bands, dtype=np.uint64) << 32, (len(signatures), 1)
        )
        for row in range(band_width):
            keys = (
                keys + signatures[:, row : num_bands * band_width : band_width]
            ) * arrays.HASH_MULTIPLIER
        return keys.view(np.int64)


def similarity_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Add ``class_id`` and ``n_links``, the number of other similar rows, to each row of ``docs``.

    A class is a connected component of the similarity graph, identified by its smallest ``doc_id``. Full texts are
    compared without normalizing their words, and the threshold is inclusive.

    A null or blank text forms a singleton class with no links. Duplicate rows are treated like any other exact
    duplicates. Rows with a null id are included, and a class with only such rows has a null id. Other columns are
    preserved unless they share a name with an output column. Empty input produces empty output.
    """
    joined_df, struct_col = left_join_as_struct(
        docs, _find_linked_texts(docs, similarity, block_texts), digest=_text_digest()
    )
    class_id = F.coalesce(F.col(struct_col)["class_id"], F.col("doc_id").cast("long"))
    return joined_df.withColumns(
        {"class_id": class_id, "n_links": F.zeroifnull(F.col(struct_col)["n_links"])}
    ).drop(struct_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per ``similarity_classes`` class, choosing the smallest id and then the smallest text digest."""
    linked_texts = _find_linked_texts(docs, similarity, BLOCK_TEXTS)
    row_counts = (
        docs.select(F.col("doc_id").cast("long"), _text_digest().alias("digest"))
        .groupBy("doc_id", "digest")
        .count()
    )
    is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    duplicates = join_dimension(row_counts, linked_texts, "digest", "inner").select(
        "doc_id", "digest", "count", is_representative.alias("stays")
    )
    duplicates = stored(
        duplicates.filter(~F.col("stays") | (F.col("count") > 1)), "duplicates"
    )

    # Include the id in the join key so that a large group of exact duplicates is spread across all tasks.
    joined_df, struct_col = left_join_as_struct(
        docs, duplicates, doc_id=F.col("doc_id").cast("long"), digest=_text_digest()
    )
    unique_df = joined_df.filter(F.col(struct_col).isNull()).drop(struct_col)
    if duplicates.filter("stays").isEmpty():
        return unique_df
    digest_col = unique_column_name(joined_df, "digest")
    deduplicated_df = (
        joined_df.filter(F.col(struct_col)["stays"])
        .withColumn(digest_col, _text_digest())
        .dropDuplicates(["doc_id", digest_col])
    )
    return unique_df.union(deduplicated_df.drop(struct_col, digest_col))


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def _select_nonblank_docs(docs: DataFrame) -> DataFrame:
    columns = (
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        F.make_valid_utf8("text").alias("text"),
    )
    return docs.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*columns)


def _find_linked_texts(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the ``digest``, ``class_id`` and ``n_links`` of each linked text. ``leads`` flags class representatives."""

    def band_keys(texts: pa.Array) -> list[np.ndarray]:
        return list(
            similarity.buckets(similarity.signatures(similarity.shingles(texts)))
        )

    hashed_docs = _select_nonblank_docs(docs).withColumn(
        "buckets", chunked_text_udf(band_keys, "ARRAY<LONG>")("text")
    )
    with working_tables(docs.sparkSession) as stage, cached_tables() as persist:
        docs_by_digest = hashed_docs.withColumn(
            "bytes", F.octet_length("text")
        ).groupBy("digest", "bytes")
        texts = docs_by_digest.agg(F.min("doc_id"), F.count("*"), F.first("buckets"))
        texts = texts.toDF("digest", "bytes", "doc_id", "copies", "buckets")
        texts = stage(
            texts.withColumn("node", F.monotonically_increasing_id()), "texts"
        )

        def compare_tiles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _compare_tiles(chunk, similarity)
                for chunk in arrays.iter_group_chunks(
                    batches, _TILE, arrays.CHUNK_BYTES
                )
            )

        # Tiles read each text from the rows with its smallest id, so a heavily duplicated row would overload them.
        source_docs = transform_hot_keys(
            docs.select("doc_id", "text"), lambda hot_key_df: hot_key_df.distinct()
        )
        tiles = _tiles(
            _select_nonblank_docs(source_docs),
            _assign_blocks(texts, block_texts, persist),
        )
        tile_links = tiles.sortWithinPartitions(*_TILE).mapInArrow(
            compare_tiles, "node LONG, centre LONG, links LONG"
        )
        return stored(
            _merge_similarity_classes(texts, stage(tile_links, "links"), persist),
            "classes",
        )


def _assign_blocks(
    texts: DataFrame, block_texts: int, persist: MaterializeFn
) -> DataFrame:
    """Assign each candidate text to one block in each of its bucket groups.

    Each entry in ``seats`` holds the group, a bitmask of the text's bands in it, its block count and the assigned block.
    """
    members = texts.select("node", F.posexplode("buckets").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("host"), F.count("*").alias("size")
    )
    candidates = join_dimension(
        members, buckets.filter(F.col("size") > 1), "bucket", "inner"
    ).groupBy("node", "host")
    candidates = persist(
        candidates.agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("bands"))
    )

    # Route each bucket via its smallest node (host) to that node's smallest host, which co-locates most near duplicates.
    host_groups = candidates.groupBy("node").agg(F.min("host")).toDF("host", "home")
    assignments = (
        join_dimension(candidates, host_groups, "host", "inner")
        .groupBy("node", "home")
        .agg(F.bit_or("bands").alias("bands"))
    )
    assignments = persist(assignments.join(texts.drop("buckets"), "node"))

    num_blocks = F.ceil(
        F.greatest(
            F.count("*") / block_texts,
            F.least(F.sum("bytes") / BLOCK_BYTES, F.count("*")),
        )
    )
    assignments = join_dimension(
        assignments,
        assignments.groupBy("home").agg(num_blocks.alias("blocks")),
        "home",
        "inner",
    )
    assignment = F.struct(
        "home", "bands", "blocks", F.pmod(F.xxhash64("digest"), "blocks").alias("block")
    )
    return assignments.groupBy("doc_id", "digest", "node", "copies").agg(
        F.collect_list(assignment).alias("seats")
    )


def _tiles(worded: DataFrame, seats: DataFrame) -> DataFrame:
    """Replicate each candidate text to every tile (a group's ``low`` and ``high`` block pair) that includes its block.

    A group's tiles are partitioned round-robin, because hash partitioning would put several large tiles together.
    """
    assigned_df, struct_col = left_join_as_struct(
        worded, seats, doc_id=F.col("doc_id"), digest=F.col("digest")
    )
    assigned_df = assigned_df.select(
        "text",
        f"{struct_col}.node",
        f"{struct_col}.copies",
        F.inline(f"{struct_col}.seats"),
    )
    block_pairs = assigned_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_cols = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    num_partitions = int(worded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_idx = F.hash("home") + F.expr("high * (high + 1) DIV 2 + low")
    tiles = block_pairs.withColumns(tile_cols).drop("other", "blocks")
    return tiles.repartitionById(
        num_partitions, F.pmod(tile_idx, F.lit(num_partitions)).cast("int")
    )


def _compare_tiles(tiles: pa.Table, similarity: SimilarityConfig) -> pa.RecordBatch:
    """For each linked text in each tile, return its number of similar rows and the smallest node in its component."""
    shingles = similarity.shingles(tiles["text"].combine_chunks())
    signatures = similarity.signatures(shingles)
    buckets = similarity.buckets(signatures)
    columns = {
        name: tiles[name].to_numpy() for name in tiles.column_names if name != "text"
    }
    node_ids = columns["node"]
    copy_counts = columns["copies"]
    link_counts = np.zeros(len(tiles), np.int64)
    roots = node_ids.copy()

    boundaries = arrays.find_run_boundaries(*[columns[name] for name in _TILE])
    for start, stop in zip(boundaries[:-1], boundaries[1:]):
        rows = start + np.unique(node_ids[start:stop], return_index=True)[1]
        candidate_mask = _owned_candidate_pairs(buckets[rows], columns["bands"][rows])
        if columns["low"][start] != columns["high"][start]:
            candidate_mask &= columns["block"][rows, None] != columns["block"][rows]
        left, right = prune_candidates(
            signatures[rows], *np.nonzero(candidate_mask), similarity
        )
        if not len(left):
            continue
        is_similar = (
            _exact_jaccard([shingles[row] for row in rows], left, right)
            >= similarity.threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(
            link_counts,
            rows[np.append(left, right)],
            copy_counts[rows[np.append(right, left)]],
        )
        roots[rows] = node_ids[rows[_find_component_roots(len(rows), left, right)]]
    return pa.record_batch(
        {"node": node_ids, "centre": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _owned_candidate_pairs(buckets: np.ndarray, band_masks: np.ndarray) -> np.ndarray:
    """Return an upper triangular mask of the pairs whose first shared bucket belongs to this group.

    This ensures that each pair is compared only once across groups.
    """
    same_bucket = buckets[:, None, :] == buckets[None, :, :]
    is_owned = ((band_masks[:, None] >> same_bucket.argmax(axis=2)) & 1).astype(bool)
    return np.triu(same_bucket.any(axis=2) & is_owned, 1)


def prune_candidates(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    similarity: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose posterior probability of being similar never falls below the tolerance."""
    matches = np.zeros(len(left), np.int64)
    for hash_slice, min_matches in similarity.looks:
        matches += (signatures[left, hash_slice] == signatures[right, hash_slice]).sum(
            axis=1
        )
        keep_mask = matches >= min_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


def _exact_jaccard(
    shingles: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of texts.

    Intersection sizes come from multiplying the incidence matrix of shared n-grams by its transpose.
    """
    text_indices, pair_indices = np.unique(np.stack([left, right]), return_inverse=True)
    shingle_sets = [arrays.distinct(shingles[text_idx]) for text_idx in text_indices]
    sizes = np.array([len(ngrams) for ngrams in shingle_sets])
    ngrams = np.concatenate(shingle_sets)
    order = np.argsort(ngrams)
    doc_freqs = np.diff(arrays.find_run_boundaries(ngrams[order]))
    row = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    column = np.repeat(np.arange(len(doc_freqs)), doc_freqs)

    intersection_sizes = np.zeros(len(left), np.int64)
    chunk_width = _MATRIX_CELLS // len(shingle_sets)
    for start in range(0, len(doc_freqs), chunk_width):
        cells = slice(*np.searchsorted(column, [start, start + chunk_width]))
        matrix = np.zeros(
            (len(shingle_sets), min(chunk_width, len(doc_freqs) - start)), np.float32
        )
        matrix[row[cells], column[cells] - start] = 1
        intersection_sizes += (matrix @ matrix.T)[
            pair_indices[0], pair_indices[1]
        ].astype(np.int64)
    return intersection_sizes / (sizes[pair_indices].sum(axis=0) - intersection_sizes)


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _merge_similarity_classes(
    texts: DataFrame, tile_links: DataFrame, persist: MaterializeFn
) -> DataFrame:
    """Merge per-tile components into global classes.

    Only tile roots (``centre``) that share a text need the connected components step.
    """
    linked_nodes = tile_links.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("centre").alias("parent")
    )
    root_edges = (
        join_dimension(tile_links, linked_nodes.drop("links"), "node", "inner")
        .select("centre", "parent")
        .toDF("a", "b")
    )
    linked_nodes = join_dimension(
        linked_nodes, connected_components(root_edges).toDF("parent", "root"), "parent"
    )
    n_links = F.col("copies") - 1 + F.zeroifnull("links")
    members = texts.join(linked_nodes, "node", "left").filter(n_links > 0)
    members = members.select(
        "digest",
        "doc_id",
        n_links.alias("n_links"),
        F.coalesce("root", "parent", "node"),
    )
    members = persist(members.toDF("digest", "doc_id", "n_links", "root"))

    representatives = members.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("leader")
    )
    is_representative = F.col("digest") == F.col("leader.digest")
    joined_df = join_dimension(members, representatives, "root", "inner")
    return joined_df.select(
        "digest",
        F.col("leader.doc_id").alias("class_id"),
        "n_links",
        is_representative.alias("leads"),
    )
