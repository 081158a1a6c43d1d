"""Near-duplicate groups by SimHash fingerprints compared bit plane by bit plane.

1. Every text gets a 64-bit fingerprint of its word shingles.
2. Two fingerprints within ``radius`` bits agree on at least one of
   ``radius + 1`` parts of their bits, so they are compared only within groups
   that share a part. Groups above a size limit are split again on the bits
   not yet shared, by the same rule, until all are small.
3. Inside a task the fingerprints of many groups lie side by side as 64 bit
   planes. Carry-save counters add up the differing bits of thousands of pairs
   at once, and a block of pairs is abandoned once all exceed the radius.
4. The links found join into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text import map_texts
from quarry.session import materialized

BLOCK = 16_384
GROUP_LIMIT = 20_000


def shingle_votes(words: list[bytes], width: int, seed: int) -> tuple[np.ndarray, int]:
    """For each of 64 bits the number of shingles whose hash has it, and the number of shingles."""
    votes, n = np.zeros(64, np.int64), max(1, len(words) - width + 1)
    piece = 1 << 16
    for at in range(0, n, piece):
        some = words[at : at + piece + width - 1]
        joined = b" ".join(some)
        ends = np.cumsum(np.fromiter(map(len, some), np.int64, len(some)) + 1)
        starts = np.concatenate([[0], ends[:-1]])
        last = min(width, len(some)) - 1
        spans = zip(starts[: len(some) - last].tolist(), (ends[last:] - 1).tolist(), strict=True)
        hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)
        votes += np.unpackbits(hashed.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return votes, n


def fingerprint(text: bytes | None, width: int = 3, seed: int = 42) -> int:
    """Bits set in over half the shingle hashes. ASCII letters are lowered; a text without words gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    votes, n = shingle_votes(words, width, seed)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str, text_col: str, width: int = 3) -> DataFrame:
    """``(id, print)`` for every row; ``print`` is the fingerprint as a signed 64-bit integer."""

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        return [pa.array(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))]

    source = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return map_texts(source, compute, "print long", keep=["id"])


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mixing of each value (wrapping arithmetic)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_groups(df: DataFrame, radius: int) -> DataFrame:
    """Each row once for every one of ``radius + 1`` parts of its ``free`` bits, with that part added to its group key."""
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, free, prints = (batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(3))
            for mask in np.unique(free):
                rows = np.flatnonzero(free == mask)
                bits = [b for b in range(64) if int(mask) >> b & 1]
                for k in range(radius + 1):
                    part = np.uint64(sum(1 << b for b in bits[k :: radius + 1]))
                    grown = mixed(mixed(key[rows] + np.uint64(k + 1)) ^ (prints[rows] & part))
                    left = np.full(len(rows), mask & ~part, np.uint64)
                    columns = [pa.array(c.view(np.int64)) for c in (grown, left, prints[rows])]
                    yield pa.RecordBatch.from_arrays([*columns, batch.column(3).take(pa.array(rows))], names=names)

    return df.mapInArrow(run, df.schema)


def close_pairs(prints: np.ndarray, sizes: np.ndarray, radius: int, block: int = BLOCK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``radius`` bits inside each group.

    ``prints`` holds the groups one after another, the largest first, and
    ``sizes`` their sizes. Row i is compared with row i + 1, i + 2 and so on, for
    all rows whose group reaches that far.
    """
    n, counters = len(prints), (radius + 1).bit_length()
    if not n:
        return
    room = np.concatenate([np.arange(s, 0, -1) for s in sizes])  # rows from here to the group's end
    reach = np.cumsum(sizes)
    planes = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    shifted = [np.packbits(np.pad(planes[:, s:], ((0, 0), (0, s + room[0] + 8))), axis=1, bitorder="little") for s in range(8)]
    for step in range(1, int(sizes[0])):
        active = int(reach[np.searchsorted(-sizes, -step, side="left") - 1])  # rows of groups larger than step
        other, byte = shifted[step % 8], step // 8
        for at in range(0, active, block):
            end = min(at + block, active)
            a, b = at // 8, (end + 7) // 8
            far = np.packbits(room[at:end] <= step, bitorder="little")
            if end % 8:
                far[-1] |= (0xFF << end % 8) & 0xFF
            count = [np.zeros(b - a, np.uint8) for _ in range(counters)]
            for bit in range(64):
                carry = shifted[0][bit, a:b] ^ other[bit, a + byte : b + byte]
                for k in range(counters):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                far |= carry
                if bit % 8 == 7:
                    if bit >= 15:
                        far |= above(count, radius)
                    if (far == 0xFF).all():
                        break
            else:
                i = at + np.flatnonzero(np.unpackbits(~far, count=end - at, bitorder="little"))
                if len(i):
                    yield i, i + step


def above(count: list[np.ndarray], radius: int) -> np.ndarray:
    """Bits set where the number in the bit-sliced counters exceeds ``radius``."""
    more, equal = np.zeros_like(count[0]), np.full_like(count[0], 0xFF)
    for k in reversed(range(len(count))):
        if radius >> k & 1:
            equal = equal & count[k]
        else:
            more = more | (equal & count[k])
            equal = equal & ~count[k]
    return more


def joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the sets of every linked pair are merged; a set's label is its lowest member."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(labels, deeper := labels[labels]):
            labels = deeper


def group_links(rows: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints of each group, as pairs of nodes: one fewer than a cluster has members."""
    key, prints, node = rows
    _, first, sizes = np.unique(key, return_index=True, return_counts=True)
    big = np.argsort(-sizes, kind="stable")
    big = big[sizes[big] > 1]
    order = np.concatenate([np.arange(first[g], first[g] + sizes[g]) for g in big]) if len(big) else np.zeros(0, np.int64)
    prints, node, labels = prints[order].view(np.uint64), node[order], np.arange(len(order))
    for a, b in close_pairs(prints, sizes[big], radius):
        labels = joined(labels, a, b)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return node[linked], node[labels[linked]]


def links(prints: DataFrame, radius: int, group_limit: int = GROUP_LIMIT, rows_at_once: int = 500_000) -> DataFrame:
    """``(a, b)`` links between the nodes of ``(print, node)`` rows that connect all fingerprints within ``radius`` bits."""
    whole = prints.select(F.lit(0).cast("long").alias("key"), F.lit(-1).cast("long").alias("free"), "print", "node")
    groups = split_groups(whole, radius)
    while True:
        large = groups.filter(F.bit_count("free") > radius).groupBy("key").count().filter(F.col("count") > group_limit).select("key")
        large = materialized(large.sparkSession, large, "simhash-large-groups")
        if large.isEmpty():
            break
        groups = groups.join(large, "key", "left_anti").union(split_groups(groups.join(large, "key", "left_semi"), radius))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if sum(len(h[0]) for h in held) >= rows_at_once:
                rows = [np.concatenate(c) for c in zip(*held, strict=True)]
                whole_groups = int(np.searchsorted(rows[0], rows[0][-1]))  # the last group may go on in the next batch
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in group_links([r[:whole_groups] for r in rows], radius)], names=["a", "b"])
                held = [[r[whole_groups:] for r in rows]]
        if held:
            rows = [np.concatenate(c) for c in zip(*held, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in group_links(rows, radius)], names=["a", "b"])

    sorted_groups = groups.select("key", "print", "node").repartition("key").sortWithinPartitions("key")
    return sorted_groups.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``df``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest id
    reachable over links of at most ``radius`` differing bits, the row's own id
    included. Null, empty and wordless texts have fingerprint zero and link like
    any other. Rows that repeat an id are all returned. A row whose id is null
    never gives a component its id; if all its component's ids are null, so is
    ``component_id``.
    """
    prints = materialized(df.sparkSession, fingerprints(df, id_col, text_col, width), "simhash-fingerprints")
    nodes = prints.groupBy("print").agg(F.min("id").cast("long").alias("node"))
    nodes = materialized(df.sparkSession, nodes, "simhash-distinct")
    found = links(nodes.filter("node IS NOT NULL"), radius, group_limit)
    roots = connected_components(found, "a", "b")
    components = nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return prints.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``df`` whose id stands for its near-duplicate group; rows without an id stay.

    Rows that share an id are one document, and stay or go together.
    """
    found = near_duplicates(df, id_col, text_col, width, radius)
    gone = found.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return df.join(gone, id_col, "left_anti").select(*df.columns)
