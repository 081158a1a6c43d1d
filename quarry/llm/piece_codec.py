"""SentencePiece encoding and decoding of whole columns with a batched Viterbi search in NumPy.

New words of a batch are grouped by length and advance together, one character
at a time. Hashes of all their substrings are looked up among the sorted hashes
of the pieces. For every end position the search keeps the best piece that ends
there, with a pointer back to where it starts.

In a byte-pair model the best path isn't the one with the highest sum of scores
but the one that merging by score leaves. That path is the only one in which
every two neighbours stay apart when merged on their own, so a step is allowed
only between such neighbours, and the ids equal the sentencepiece library's.

Long words, such as texts in scripts without spaces, are cut into windows that
overlap and advance together as well. Where two windows share a piece, one path
goes over into the other: all neighbours in the joined path stay apart, so it is
that only path of the whole word.

Characters without a piece become their UTF-8 bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quarry.llm.text import map_texts

SPACE = "▁"
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
NEVER = 1 << 40
CACHED_BYTES = 150_000_000  # memory for known words
WORD_BYTES, CHAR_BYTES = 200, 6  # what a known word takes: fixed, and for each character with its ids
STRIDE, OVERLAP = 384, 128  # characters between the starts of a long word's windows, and how many two windows share
WINDOWS_AT_ONCE = 2000
TEXT_AT_ONCE = 8_000_000


def merged_alone(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The last two parts that merging by rank joins into ``piece``; None if it ends in more than one part."""
    parts = list(piece)
    last = None
    while len(parts) > 1:
        best = min(range(len(parts) - 1), key=lambda i: rank.get(parts[i] + parts[i + 1], NEVER))
        if parts[best] + parts[best + 1] not in rank:
            return None
        last = parts[best], parts[best + 1]
        parts[best : best + 2] = ["".join(last)]
    return last


class Pieces:
    """A byte-pair piece table as arrays. Built once on the driver and sent with the tasks; its size is the vocabulary's."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(n)]
        self.byte_id = np.zeros(256, np.int32)
        normal = {}
        for i, piece in enumerate(self.text):
            if model.is_byte(i):
                self.byte_id[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                normal[piece] = i
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("pieces that go on after a space aren't supported")
        scores = sorted({-model.get_score(i) for i in normal.values()})
        place = {s: k for k, s in enumerate(scores)}
        rank = {piece: place[-model.get_score(i)] for piece, i in normal.items()}
        self.unknown = n  # stands for a character without a piece
        self.made = np.full(n + 1, -1, np.int64)  # the rank of the merge that makes a piece; -1 for single characters
        self.left, self.right = np.zeros(n + 1, np.int32), np.zeros(n + 1, np.int32)
        usable, pairs = [], {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                a, b = normal.get(piece[:cut]), normal.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * (n + 1) + b] = rank[piece]
            parts = merged_alone(piece, rank) if len(piece) > 1 else None
            if parts:
                self.made[i], self.left[i], self.right[i] = rank[piece], normal[parts[0]], normal[parts[1]]
            if parts or len(piece) == 1:
                usable.append(i)
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_rank = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.longest = max(len(self.text[i]) for i in usable)
        hashes = np.array([self.hashes(np.array([[*map(ord, self.text[i])]], np.uint64))[0, -1] for i in usable])
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(usable, np.int32)[order]

    @staticmethod
    def hashes(chars: np.ndarray) -> np.ndarray:
        """Hash of every prefix of each row of characters, the empty one first."""
        out = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
        for k in range(chars.shape[1]):
            out[:, k + 1] = out[:, k] * BASE + chars[:, k] + np.uint64(1)
        return out

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each ``a`` followed by ``b`` stays as it is under merging.

        Goes back in time from the finished pair, undoing the later of the two last
        merges, and looks for a moment at which the parts that touch would have
        merged first. Of equal ranks the left merge comes first.
        """
        fine, rows = np.ones(len(a), bool), np.arange(len(a))
        next_a, next_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(rows):
            key = a.astype(np.int64) * (self.unknown + 1) + b
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[at] == key, self.pair_rank[at], NEVER)
            joins = (rank < next_a) & (rank <= next_b) & (rank < NEVER)
            fine[rows[joins]] = False
            made_a, made_b = self.made[a], self.made[b]
            on = ~joins & ((made_a >= 0) | (made_b >= 0))
            rows, a, b, next_a, next_b, made_a, made_b = (x[on] for x in (rows, a, b, next_a, next_b, made_a, made_b))
            undo_b = made_b >= made_a
            next_a, next_b = np.where(undo_b, next_a, made_a), np.where(undo_b, made_b, next_b)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return fine

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length: the last piece of every beginning, and where that piece starts."""
        n, m = len(words[0]), len(words)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(m, n).astype(np.uint64)
        prefix, found, power = self.hashes(chars), [], np.ones(1, np.uint64)
        for length in range(1, min(n, self.longest) + 1):
            power = power * BASE
            key = prefix[:, length:] - prefix[:, :-length] * power
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found.append(np.where(self.keys[at] == key, self.ids[at], -1))
        found[0][found[0] < 0] = self.unknown
        piece, back = np.zeros((m, n + 1), np.int32), np.zeros((m, n + 1), np.int32)
        for end in range(1, n + 1):
            best = np.zeros(m, np.int32)  # length of the best piece that ends here
            for length in range(min(end, self.longest), 0, -1):
                start, last = end - length, found[length - 1][:, end - length]
                rows = np.flatnonzero((last >= 0) & (best == 0))
                if start and len(rows):
                    rows = rows[self.apart(piece[rows, start], last[rows])]
                best[rows] = np.maximum(best[rows], length)
                piece[rows, end] = last[rows]
            back[:, end] = end - best
        return piece, back

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids, as 32-bit integers, of words of one length."""
        piece, back = self.search(words)
        return [self.path(w, p, b) for w, p, b in zip(words, piece.tolist(), back.tolist(), strict=True)]

    def path(self, word: str, piece: list[int], back: list[int]) -> bytes:
        ids, at = [], len(word)
        while at:
            if piece[at] == self.unknown:
                ids += [int(self.byte_id[b]) for b in reversed(word[at - 1].encode("utf-8", "surrogatepass"))]
            else:
                ids.append(piece[at])
            at = back[at]
        return np.array(ids[::-1], np.int32).tobytes()

    def steps(self, texts: Iterable[str]) -> dict[str, list[tuple[int, int, int]]]:
        """The path through each text: start, end and piece of every step."""
        out = {}
        for same in equally_long(texts):
            piece, back = self.search(same)
            for text, p, b in zip(same, piece.tolist(), back.tolist(), strict=True):
                path, at = [], len(text)
                while at:
                    path.append((b[at], at, p[at]))
                    at = b[at]
                out[text] = path[::-1]
        return out

    def encode_long(self, word: str) -> bytes:
        """Ids, as 32-bit integers, of one word that is longer than a window."""
        starts = range(0, len(word) - OVERLAP, STRIDE)
        ids, path, known = [], [], {}  # path: the steps since two windows were joined last
        for k, start in enumerate(starts):
            if k % WINDOWS_AT_ONCE == 0:
                known = self.steps({word[s : s + STRIDE + OVERLAP] for s in starts[k : k + WINDOWS_AT_ONCE]})
            end = start + STRIDE + OVERLAP
            ahead = moved(known[word[start:end]], start)
            common = shared_step(path, ahead)
            if path and not common:
                # A short pattern that repeats can put windows out of step: start where a step of the path does.
                start = min((a for a, _, _ in path[-OVERLAP:] if a >= start), default=start)
                if word[start:end] not in known:
                    known |= self.steps([word[start:end]])
                ahead = moved(known[word[start:end]], start)
                common = shared_step(path, ahead)
                if not common:
                    return self.encode_words([word])[0]
            here, there = common or (0, 0)
            ids.append(self.ids_of(word, path[:here]))
            path = ahead[there:]
        return b"".join([*ids, self.ids_of(word, path)])

    def ids_of(self, word: str, path: list[tuple[int, int, int]]) -> bytes:
        ids = []
        for start, _, piece in path:
            if piece == self.unknown:
                ids += [int(self.byte_id[b]) for b in word[start].encode("utf-8", "surrogatepass")]
            else:
                ids.append(piece)
        return np.array(ids, np.int32).tobytes()


def moved(path: list[tuple[int, int, int]], by: int) -> list[tuple[int, int, int]]:
    return [(start + by, end + by, piece) for start, end, piece in path]


def shared_step(path: list[tuple[int, int, int]], ahead: list[tuple[int, int, int]]) -> tuple[int, int] | None:
    """Where the last step that both paths have stands in each."""
    place = {step: k for k, step in enumerate(ahead[:OVERLAP])}
    for k in range(len(path) - 1, -1, -1):
        if path[k] in place:
            return k, place[path[k]]
        if path[k][0] < ahead[0][0]:
            return None
    return None


def equally_long(words: Iterable[str]) -> Iterator[list[str]]:
    """The words in groups of one length and a limited size."""
    by_length: dict[int, list[str]] = {}
    for word in words:
        by_length.setdefault(len(word), []).append(word)
    for length, same in by_length.items():
        step = max(1, 400_000 // length)
        for k in range(0, len(same), step):
            yield same[k : k + step]


class Codec:
    """Encodes and decodes texts; keeps the ids of words seen before, up to a fixed size."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.known, self.held = pieces, {}, 0
        self.bytes_of = [p.replace(SPACE, " ").encode() for p in pieces.text]
        for value, i in enumerate(pieces.byte_id.tolist()):
            self.bytes_of[i] = bytes([value])

    def learn(self, words: Iterable[str]) -> None:
        for same in equally_long(words):
            if len(same[0]) > STRIDE + OVERLAP:
                self.known.update((word, self.pieces.encode_long(word)) for word in same)
            else:
                self.known.update(zip(same, self.pieces.encode_words(same), strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text. New words of many texts are searched together."""
        group, size = [], 0
        for text in texts:
            group.append(UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            size += len(text)
            if size > TEXT_AT_ONCE:
                yield from self.looked_up(group)
                group, size = [], 0
        yield from self.looked_up(group)

    def looked_up(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        words = set().union(*group)
        new = words.difference(self.known)
        size = WORD_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
        if self.held + size > CACHED_BYTES:
            self.known, self.held, new = {}, 0, words
            size = WORD_BYTES * len(new) + CHAR_BYTES * sum(map(len, new))
        self.held += size
        self.learn(new)
        for units in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def encode_pieces(df: DataFrame, model_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns with ``ids`` (array of int), ``n_ids`` and ``restored``, whether decoding the ids gives the text back.

    Null and empty texts have no ids. ``restored`` is false only where a text holds
    U+2581, which the format itself uses for spaces. Repeated rows get equal ids.
    ``model_file`` is read on the driver.
    """
    shared = df.sparkSession.sparkContext.broadcast(Pieces(model_file))

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        pieces = shared.value
        if id(pieces) not in _codecs:  # one codec for each Python worker, whose known words serve its later tasks too
            _codecs.clear()
            _codecs[id(pieces)] = Codec(pieces)
        codec = _codecs[id(pieces)]
        plain = [(t or b"").decode("utf-8", "replace") for t in texts]
        ids = list(codec.encode(plain))
        restored = [codec.decode(i) == t for i, t in zip(ids, plain, strict=True)]
        sizes = np.array([len(i) for i in ids], np.int32)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        values = pa.array(np.concatenate([*ids, np.zeros(0, np.int32)]))
        return [pa.ListArray.from_arrays(pa.array(offsets), values), pa.array(sizes), pa.array(restored, pa.bool_())]

    return map_texts(df, compute, "ids array<int>, n_ids int, restored boolean", text_col, keep)
