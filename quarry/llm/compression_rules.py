"""Quality rules from compression: text that compresses too well repeats itself, text that hardly compresses is noise.

Each document is compressed with zstandard as a whole and in fixed chunks. The
ratio of raw to compressed size must lie in the band for its length, because
longer text always compresses better. Chunks catch a repetitive or random
stretch that the ratio of a long document hides. The last chunk ends where the
text ends, so that no part goes unjudged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from quarry.llm.text import map_texts

SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))
WHITE_SPACE = b" \t\n\v\f\r"

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, worst_chunk_high double, worst_chunk_low double"
)


@dataclass(frozen=True)
class Bands:
    """Lowest and highest ratio allowed up to each length in bytes, for documents and for full chunks.

    Plain prose in alphabetic scripts compresses about 1.5 times at 500 bytes
    and 2.6 times at 100,000; the bands leave a margin around that.
    """

    document: tuple[tuple[float, float, float], ...] = (
        (600, 1.05, 2.3),
        (1_500, 1.2, 2.5),
        (4_000, 1.35, 2.7),
        (20_000, 1.4, 3.0),
        (float("inf"), 1.4, 3.5),
    )
    chunk_bytes: int = 4096
    chunk: tuple[float, float] = (1.35, 3.5)
    max_bad_chunks: float = 0.2
    level: int = 3


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    key, distinct = ids[:n], len(seen)
    for k in range(1, width):
        if distinct * len(seen) >= 2**62:  # renumber, so that the next word's id still fits
            key = np.unique(key, return_inverse=True)[1]
            distinct = int(key.max()) + 1
        key = key * len(seen) + ids[k : k + n]
        distinct *= len(seen)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.zeros(n, bool)
    hit[starts] = True
    covered[:n] += hit
    covered[width : width + n] -= hit
    return int((np.cumsum(covered) > 0).sum())


def line_copies(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def in_bands(text: bytes, bands: Bands, pack: zstandard.ZstdCompressor) -> tuple[bool, float, float, float]:
    """Verdict, ratio of the whole text, and highest and lowest ratio of its chunks (the text's own if it is shorter than one)."""
    ratio = len(text) / len(pack.compress(text)) if text else 0.0
    low, high = next((lo, hi) for most, lo, hi in bands.document if len(text) <= most)
    size = bands.chunk_bytes
    chunks = [size / len(pack.compress(text[k : k + size])) for k in range(0, len(text) - size + 1, size)]
    shares = [1.0] * len(chunks)
    if chunks and len(text) % size:  # the last chunk overlaps the one before and counts for what it adds
        chunks.append(size / len(pack.compress(text[-size:])))
        shares.append(len(text) % size / size)
    bad = sum(s for c, s in zip(chunks, shares, strict=True) if not bands.chunk[0] <= c <= bands.chunk[1])
    good = low <= ratio <= high and bad <= bands.max_bad_chunks * sum(shares)
    return good, ratio, max(chunks, default=ratio), min(chunks, default=ratio)


def quality_rules(df: DataFrame, text_col: str = "text", keep: list[str] | None = None, bands: Bands = Bands()) -> DataFrame:
    """``keep`` columns of every row with counts of its text, the base rule's result and the verdict ``kept``.

    The base rule fails texts of fewer than 50 words and texts of which over
    half the words lie in repeated three-word windows. ``kept`` is true if the
    base rule passes and the compression ratios lie in their bands. A null or
    empty text has zero counts and isn't kept. Repeated rows get equal results.
    """

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        pack = zstandard.ZstdCompressor(level=bands.level)
        rows = []
        for text in texts:
            text = text or b""
            words = text.split()
            n, again = len(words), repeated_words(words)
            chars = len(text.translate(None, WHITE_SPACE + CONTINUATION))
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            failed = n < 50 or 100 * again > 50 * n
            good, *ratios = in_bands(text, bands, pack)
            rows.append((n, chars, symbols, line_copies(text), again, failed, good and not failed, *ratios))
        columns = list(zip(*rows, strict=True)) or [()] * 10
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 3
        return [pa.array(c, t) for c, t in zip(columns, types, strict=True)]

    return map_texts(df, compute, FIELDS, text_col, keep)
