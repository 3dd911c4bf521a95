"""Near-duplicate detection by SimHash: 64-bit fingerprints that differ in few bits are linked.

Fingerprints within a distance of r bits agree on at least two of r + 2 blocks of bits, so only
those that share the values of two blocks meet. There they are compared exactly, tile by tile,
with exclusive-or and bit counts; tiles whose population counts differ beyond the distance are
skipped. Each tile reports links of a spanning tree, not all its pairs.

Null texts and texts without a word have fingerprint 0 and are linked like any other. Equal
texts, repeated rows included, share one fingerprint, compared once for all of them. An empty
table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edrscope.llm.components import connected_components
from edrscope.llm.staging import staged

_SEED = 42
_TILE = 1024  # fingerprints on one side of a comparison
_CELL = 16_384  # fingerprints that one task compares with each other at most, twice over
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=_SEED), map(b" ".join, shingles)), "<u8")
    cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    bits = np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """Column of SimHash fingerprints (long) of whole texts."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return simhash(text)


def _block_pairs(distance: int) -> list[int]:
    """A mask for every two of ``distance + 2`` blocks that the 64 bits are cut into."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(blocks, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _near_roots(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the position of one representative of those it is linked with."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    ones = np.bitwise_count(prints).astype(int)
    root = np.arange(len(prints))
    while True:
        before = root.copy()
        for i in range(0, len(prints), _TILE):
            tile = prints[i : i + _TILE, None]
            first = np.searchsorted(ones, ones[i] - distance)
            last = np.searchsorted(ones, ones[min(i + _TILE, len(ones)) - 1] + distance, "right")
            for j in range(first, last, _TILE):
                j_end = min(j + _TILE, last)
                near = np.bitwise_count(tile ^ prints[j:j_end]) <= distance
                root[i : i + _TILE] = np.minimum(root[i : i + _TILE], np.where(near, root[j:j_end], len(prints)).min(1))
        root = root[root]
        if (root == before).all():
            out = np.empty_like(root)
            out[order] = order[root]
            return out


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the ids of near fingerprints; rows (cell, fingerprint, id) come sorted by cell."""

    def links(cell: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        sizes = np.diff(np.r_[starts, len(cell)])
        two = starts[sizes == 2]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= distance]
        a, b = [ids[near]], [ids[near + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            own = ids[start : start + size]
            root = _near_roots(prints[start : start + size], distance)
            tied = root != np.arange(size)
            a.append(own[tied])
            b.append(own[root[tied]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])

    held: list[np.ndarray] = []
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
        columns[1] = columns[1].view(np.uint64)
        columns = [np.concatenate(x) for x in zip(held, columns, strict=True)] if held else columns
        if not len(columns[0]):
            continue
        whole = np.searchsorted(columns[0], columns[0][-1])  # the last cell may go on
        if whole:
            yield links(*(c[:whole] for c in columns))
        held = [c[whole:] for c in columns]
    if held:
        yield links(*held)


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect the ids of all fingerprints within ``distance`` bits.

    ``prints`` holds distinct fingerprints (fingerprint, id). Blocks shared by more than
    ``_CELL`` fingerprints are dealt to several tasks: each part meets every other part.
    """
    masks = F.array(*[F.lit(_signed(m)) for m in _block_pairs(distance)])
    keyed = prints.select("fingerprint", "id", F.posexplode(masks).alias("pair", "mask")).select(
        "fingerprint", "id", F.xxhash64("pair", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")
    )
    crowded = (
        keyed.groupBy("key")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > _CELL)
        .select("key", F.ceil(F.col("size") / _CELL).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    cells = (
        keyed.join(crowded, "key", "left")
        .select("key", "fingerprint", "id", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select(
            F.when(F.col("part") + F.col("other") == 0, F.col("key"))
            .otherwise(F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
            .alias("cell"),
            "fingerprint",
            "id",
        )
    )
    return (
        cells.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")
    )


def near_duplicates(documents: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest doc_id that can be reached over links.
    """
    prints = staged(documents.select("doc_id", fingerprint("text", shingle).alias("fingerprint")))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    components = connected_components(near_links(distinct, distance))
    groups = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
