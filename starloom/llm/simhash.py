"""Near-duplicate detection with SimHash, bucketed by the anchor points of a covering code.

The anchors are Hamming codewords, so every bit string is within 1 bit of one, its home anchor.
Replicating a string to every anchor within that radius plus the distance threshold guarantees it
reaches each neighbour's home anchor (Afrati et al., "Fuzzy joins using MapReduce", ICDE 2012).

With 64 bits and a threshold of 3, that would need 10,000 replicas. The code is therefore applied to
each half, since two fingerprints within 3 bits differ by at most 1 bit in one half. That needs
about 33 replicas over 2^28 anchors, with no false negatives. Larger thresholds use more parts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starloom.functions.vectors import positions_within_groups
from starloom.llm.components import label_components, union_components
from starloom.llm.documents import (
    KEY,
    join_decisions,
    select_keyed_texts,
    temp_column_name,
)
from starloom.llm.texts import split_ascii_words, iter_texts
from starloom.llm.tiles import replicate_to_tiles
from starloom.operators.projection import union_all
from starloom.operators.skew import attach
from starloom.session import get_max_tasks
from starloom.sources.workspace import frees_scratch, materialize, release

HASH_SEED = 42
FINGERPRINTS_PER_SLICE = 2_048
_COPIES_PER_PACK = 250_000
_PAIRS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 65_535


@frees_scratch
def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` and near-duplicate group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``leader`` is the group's representative fingerprint and ``component_id`` is its minimum
    ``doc_id``, which is null only if every id in the group is null.

    Null and blank texts have fingerprint 0 and are grouped normally. Texts are not truncated,
    duplicate rows are preserved and other columns are ignored. Empty input gives an empty result.
    """
    code = CoveringCode(max_distance)
    fingerprint = simhash(F.col("text"), shingle_words).alias("node")
    fingerprints_df = materialize(select_keyed_texts(docs).select(*KEY, fingerprint))
    nodes_df = materialize(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = label_components(nodes_df, _links(nodes_df.select("node"), code))
    labelled_df = attach(fingerprints_df, {"node": components_df.drop("first_id")})
    return labelled_df.select(
        *KEY, F.col("node").alias("fingerprint"), "leader", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` group, preserving all columns.

    Keeps the lowest ``doc_id`` (nulls last), breaking ties by the lowest text hash.
    """
    groups_df = simhash_groups(docs, shingle_words, max_distance)
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("is_unnamed"), *KEY, "count")
    ).alias("first")
    counts_df = groups_df.groupBy("leader", *KEY).count()
    canonical_df = (
        counts_df.groupBy("leader").agg(first_doc).select("first.*").drop("is_unnamed")
    )
    flagged_df = union_all(
        counts_df.drop("leader"), canonical_df.withColumn("stays", F.lit(True))
    )
    decisions_df = flagged_df.groupBy(*KEY, "count").agg(F.max("stays").alias("stays"))
    # Join against the rows to drop, which are far more often small enough to broadcast.
    to_drop_df = materialize(decisions_df.filter("stays IS NULL OR count > 1"))
    release(groups_df)

    unique_df = join_decisions(docs, to_drop_df.select(*KEY), "left_anti")
    duplicate_keys_df = to_drop_df.filter("stays").select(*KEY)
    if duplicate_keys_df.isEmpty():
        return unique_df
    hash_col = temp_column_name()
    duplicates_df = join_decisions(docs, duplicate_keys_df, "left_semi").withColumn(
        hash_col, F.xxhash64("text")
    )
    return unique_df.union(
        duplicates_df.dropDuplicates(["doc_id", hash_col]).drop(hash_col)
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit present in over half the shingles' XXH64 hashes.

    Shingles are lowercased word n-grams joined by spaces. A text with fewer than ``shingle_words``
    words is a single shingle.
    """

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(split_ascii_words(text), shingle_words)
            for text in iter_texts(texts)
        ]
        return pa.array(values, pa.int64())

    return compute_fingerprints(text)


class CoveringCode:
    """A covering code that applies a Hamming code to each part of a fingerprint.

    Uses enough parts that any pair within ``max_distance`` differs by at most 1 bit in some part.
    Bits beyond the code length have no parity checks, so anchors take every value in those bits.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance < 32:
            raise ValueError("max_distance must be from 0 to 31 bits")
        self.max_distance = max_distance
        self.parts = max(2, max_distance // 2 + 1)
        self.width = 64 // self.parts
        self._n_checks = (self.width + 1).bit_length() - 1
        code_length = 2**self._n_checks - 1
        self._syndromes = [
            bit + 1 if bit < code_length else 0 for bit in range(self.width)
        ]
        # XOR masks that map a part to an anchor, indexed by syndrome, with fewest bit flips first.
        self.moves: list[list[int]] = [[] for _ in range(code_length + 1)]
        radius = 1 + max_distance // self.parts
        for n_flips in range(radius + 1):
            for bits in combinations(range(self.width), n_flips):
                syndrome = reduce(xor, (self._syndromes[bit] for bit in bits), 0)
                self.moves[syndrome].append(sum(1 << bit for bit in bits))

    def place(self, nodes_df: DataFrame) -> DataFrame:
        """Replicate each ``node`` to every ``anchor`` in range. ``is_home`` flags the nearest."""
        mask = (1 << self.width) - 1
        parts = [
            F.shiftright("node", part * self.width)
            .bitwiseAND(mask)
            .bitwiseOR(part << 32)
            for part in range(self.parts)
        ]
        parts_df = nodes_df.select("node", F.explode(F.array(*parts)).alias("part"))
        syndrome = sum(
            F.bit_count(F.col("part").bitwiseAND(self._checked_bits(check)))
            % 2
            * 2**check
            for check in range(self._n_checks)
        )
        sql_rows = (
            ", ".join(f"{xor_mask}L" for xor_mask in xor_masks)
            for xor_masks in self.moves
        )
        lookup = F.expr(f"array({', '.join(f'array({row})' for row in sql_rows)})")
        replicas_df = parts_df.select(
            "node", "part", F.posexplode(lookup[syndrome]).alias("rank", "move")
        )
        return replicas_df.selectExpr(
            "node", "part ^ move AS anchor", "rank = 0 AS is_home"
        )

    def _checked_bits(self, check: int) -> int:
        return sum(
            1 << bit for bit, value in enumerate(self._syndromes) if value >> check & 1
        )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _links(nodes_df: DataFrame, code: CoveringCode) -> DataFrame:
    """Return enough edges to connect all distinct fingerprints within the distance threshold.

    Most anchors have only a few rows, so they are batched into *packs* and processed together.
    """
    tiled_df = replicate_to_tiles(
        code.place(nodes_df), ("anchor",), FINGERPRINTS_PER_SLICE
    )
    n_replicas = nodes_df.count() * code.parts * len(code.moves[-1])
    n_tasks = get_max_tasks(nodes_df.sparkSession)
    n_packs = max(4 * n_tasks, math.ceil(n_replicas / _COPIES_PER_PACK))
    join_key = F.xxhash64("anchor", "tile")
    pack_id = F.pmod(join_key, F.lit(n_packs)).alias("pack")
    packed_df = tiled_df.select(
        pack_id, join_key.alias("meeting"), "node", "is_resident", "is_probe"
    )

    def find_edges(pack: pa.Table) -> pa.Table:
        return _find_spanning_edges(pack, code.max_distance)

    packs = packed_df.repartition(n_tasks, "pack").groupBy("pack")
    return packs.applyInArrow(find_edges, "a bigint, b bigint")


def _find_spanning_edges(pack: pa.Table, max_distance: int) -> pa.Table:
    """Compare probe rows with the build-side (``is_resident``) rows that share their join key.

    Returns one edge from each non-root fingerprint to the root of its connected component.
    """
    nodes, node_ids = np.unique(pack["node"].to_numpy(), return_inverse=True)
    join_keys = pack["meeting"].to_numpy()
    bits = nodes.view(np.uint64)
    build_rows = np.flatnonzero(pack["is_resident"].to_numpy())
    build_rows = build_rows[np.argsort(join_keys[build_rows])]
    probe_rows = np.flatnonzero(pack["is_probe"].to_numpy())
    search_keys = partial(np.searchsorted, join_keys[build_rows], join_keys[probe_rows])

    roots = np.arange(len(nodes))
    for probe_idx, build_idx in _iter_range_pairs(
        search_keys("left"), search_keys("right")
    ):
        a = node_ids[probe_rows[probe_idx]]
        b = node_ids[build_rows[build_idx]]
        is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
        roots = union_components(roots, a[is_match], b[is_match])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _iter_range_pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row index with every position in its range, yielding batches of bounded size."""
    sizes = ends - starts
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _PAIRS_PER_BATCH)) + 1
    for rows in np.split(np.arange(len(sizes)), split_points):
        row_indices = np.repeat(rows, sizes[rows])
        yield row_indices, starts[row_indices] + positions_within_groups(sizes[rows])
