"""Near-duplicate groups by 64-bit fingerprints of word shingles.

Two fingerprints link when they differ in few bits. To find such pairs without comparing all, each
fingerprint is embedded as the numbers of bits set in 32 short segments. The Manhattan distance of
two embeddings is never above the number of differing bits, so linked fingerprints lie within the
same range of each other in the embedding. The segments form blocks; within the range, some blocks
are untouched whatever the pair, and a grid over every choice of that many blocks brings each such
pair together in at least one cell. Pairs that share a cell are then verified on their full bits.

Only distinct fingerprints are compared, and a cell gives back the links that hold its groups
together, not all its pairs. Cells with very many fingerprints are compared in blocks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.llm.components import components
from fundscope.llm.shared import broadcast_if_small, send_package, stored, unused

SEGMENTS = 32  # of two bits each
FREE_BLOCKS = 3
# Fingerprints of one cell that a task compares at once.
CELL_ROWS = 4096
SEED = 42


def fingerprint(text: str, width: int) -> int:
    """The SimHash of a text's shingles of ``width`` words: a bit is set if it is set in over half
    of the shingles' 64-bit hashes. Upper-case A-Z count as lower case; words end at ASCII white
    space. A shorter text is one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(width, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last, strict=False)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def grid_cells(distance: int) -> list[int]:
    """For each choice of ``FREE_BLOCKS`` of ``distance + FREE_BLOCKS`` blocks of segments, the mask
    of their bits. A pair within ``distance`` leaves at least one of the choices untouched."""
    blocks = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(SEGMENTS), distance + FREE_BLOCKS)]
    masks = [sum(choice) for choice in combinations(blocks, FREE_BLOCKS)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def cell_links(frames: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) that join all fingerprints of a cell which pairs within ``distance`` connect.
    Rows come sorted by cell; the last cell of a batch waits for its other rows."""
    rest = None
    for rows in frames:
        rows = rows if rest is None else pd.concat([rest, rows])
        done = int(np.searchsorted(rows["cell"], rows["cell"].iloc[-1]))
        rest = rows.iloc[done:]
        yield verified(rows.iloc[:done], distance)
    if rest is not None:
        yield verified(rest, distance)


def verified(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    cell, bits, ids = (rows[c].to_numpy() for c in ("cell", "bits", "id"))
    bits, group, links = bits.view(np.uint64), np.arange(len(rows)), []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    first, step = np.arange(len(rows)), 1
    while len(first := first[first + step < len(rows)]) and len(first := first[cell[first] == cell[first + step]]):
        near = first[np.bitwise_count(bits[first] ^ bits[first + step]) <= distance]
        for i in near[group[near] != group[near + step]].tolist():
            a, b = top(i), top(i + step)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((ids[i], ids[i + step]))
        group[first] = group[group[first]]
        step += 1
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between the ``id`` of distinct fingerprints ``bits`` that connect the same
    groups as all pairs within ``distance`` bits."""
    # Each two-bit segment's number of set bits, in place: 2 if both are set, else 1 if they differ.
    bits, shifted, low = F.col("bits"), F.shiftrightunsigned("bits", 1), F.lit(0x5555555555555555)
    both = F.shiftleft(bits.bitwiseAND(shifted).bitwiseAND(low), 1)
    embedded = both.bitwiseOR(bits.bitwiseXOR(shifted).bitwiseAND(low))
    cells = F.array(*[F.xxhash64(F.lit(i), embedded.bitwiseAND(F.lit(m))) for i, m in enumerate(grid_cells(distance))])
    rows = prints.select("id", "bits", F.explode(cells).alias("cell"))
    large = stored(rows.groupBy("cell").count().where(F.col("count") > CELL_ROWS), "large-cells")
    rows = rows.join(large, "cell", "left").withColumn("blocks", F.ceil(F.coalesce(F.col("count") / CELL_ROWS, F.lit(1))))
    mine = F.pmod(F.xxhash64("bits"), F.col("blocks"))
    rows = rows.withColumn("mine", mine).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = F.when(F.col("blocks") == 1, F.col("cell")).otherwise(F.xxhash64("cell", F.least("mine", "other"), F.greatest("mine", "other")))
    rows = rows.select(cell.alias("cell"), "bits", "id").repartition("cell").sortWithinPartitions("cell")
    return rows.mapInPandas(lambda frames: cell_links(frames, distance), "a long, b long")


def simhash_groups(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``: the fingerprint as 16 hex
    digits, and the smallest key that links of at most ``distance`` differing bits lead to.

    A missing text counts as empty. Rows without a key have a fingerprint but no component; rows
    with equal keys and different texts join the groups of both.
    """
    send_package(docs.sparkSession)

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts.fillna("")], dtype=np.int64)

    prints = stored(docs.select(F.col(key).cast("long").alias("id"), bits(text).alias("bits")), "fingerprints")
    named = prints.where(F.col("id").isNotNull())
    distinct = stored(named.groupBy("bits").agg(F.min("id").alias("id")), "distinct-fingerprints")
    links = near_links(distinct, distance)
    found = components(stored(links, "fingerprint-links"))
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "bits", "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest key. Rows without a key are kept; of
    rows with equal keys all are kept or none."""
    groups = simhash_groups(docs, width, distance, key, text)
    gone, = unused(docs, "gone")
    extra = groups.where(F.col(key) != F.col("component_id")).select(F.col(key).alias(gone)).distinct()
    return docs.join(broadcast_if_small(stored(extra, "near-duplicates")), F.col(key) == F.col(gone), "left_anti")
