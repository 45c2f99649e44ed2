"""Byte-level byte-pair encoding and decoding with numpy matrices.

The pieces of a text are encoded together: pieces of similar length form the
rows of one padded matrix of token ids, and in every round each row merges its
leftmost pair of lowest rank.  A merged row is one id shorter, so the matrix
stays a rectangle and is compacted by one mask.  Ranks of pairs are looked up
in a hash table; after a merge only the two pairs beside it are looked up
again.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gustline.llm.text_map import with_text_columns

#: How the texts are split before encoding; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2**31 - 1)
#: Longer pieces are merged with a heap, whose cost does not grow with the square of the length.
MATRIX_BYTES = 256
#: Pieces whose ids a process remembers between slices of texts.
REMEMBERED = 300_000


def take_ranges(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges ``rows`` of a ragged array; also their lengths."""
    length = offsets[rows + 1] - offsets[rows]
    ends = np.cumsum(length)
    at = np.repeat(offsets[rows] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)
    return values[at], length


class ByteBpe:
    """Encoder and decoder for one file of ranks (base64 token and id per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_starts = np.cumsum([0, *map(len, tokens)])
        self.first = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN)
        self._hash_pairs()
        self._forget()

    def _hash_pairs(self) -> None:
        """Open-addressing table from a pair of ids to the id they merge to."""
        key, value = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    key.append(a << 32 | b)
                    value.append(rank)
        keys, values = np.array(key, np.int64), np.array(value, np.int32)
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):  # all keys try their next slot at once
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Id that each pair merges to, or ``NO_RANK``; ids below 0 never merge."""
        keys = a.astype(np.int64) << 32 | (b.astype(np.int64) & 0xFFFFFFFF)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.values[slot], NO_RANK)
        todo = np.flatnonzero((found != keys) & (found != -1))
        for _ in range(self.probes - 1):
            if not len(todo):
                break
            slot_left = slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot_left]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[slot_left[hit]]
            todo = todo[~hit & (found != -1)]
        out[(a < 0) | (b < 0)] = NO_RANK
        return out

    def _merge_matrix(self, ids: np.ndarray, where: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a padded matrix; yields finished rows with their
        numbers from ``where``, still padded."""
        rank = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids) and rank.shape[1]:
            at = rank.argmin(1)
            best = rank[np.arange(len(ids)), at]
            over = best == NO_RANK
            if over.any():
                yield where[over], ids[over]
                ids, rank, where, at, best = ids[~over], rank[~over], where[~over], at[~over], best[~over]
            row = np.arange(len(ids))
            keep = np.ones(ids.shape, bool)
            keep[row, at + 1] = False
            ids[row, at] = best
            ids = ids[keep].reshape(len(ids), keep.shape[1] - 1)
            rank = rank[keep[:, 1:]].reshape(ids.shape[0], ids.shape[1] - 1)
            left = np.flatnonzero(at > 0)
            rank[left, at[left] - 1] = self.pair_ranks(ids[left, at[left] - 1], ids[left, at[left]])
            right = np.flatnonzero(at < rank.shape[1])
            rank[right, at[right]] = self.pair_ranks(ids[right, at[right]], ids[right, at[right] + 1])
        if len(ids):
            yield where, ids

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with a heap of pairs."""
        part = [piece[i:i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        ranks = self.ranks
        heap = [(r, i, 2) for i in range(len(part) - 1) if (r := ranks.get(part[i] + part[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not part[i] or j >= len(part) or len(part[i]) + len(part[j]) != size:
                continue  # one of the two has been merged since
            part[i], part[j] = part[i] + part[j], b""
            after[i] = after[j]
            if after[i] < len(part):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(part):
                    both = part[k] + part[after[k]]
                    if (r := ranks.get(both)) is not None:
                        heapq.heappush(heap, (r, k, len(both)))
        return np.array([ranks[p] for p in part if p], np.int32)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in one array, and where each piece's ids start."""
        raw = [p.encode() for p in pieces]
        size = np.ones(len(raw), np.int64)
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        whole = np.fromiter((self.ranks.get(p, -1) for p in raw), np.int32, len(raw))
        done = [(np.flatnonzero(whole >= 0), whole[whole >= 0][:, None])]
        left = np.flatnonzero(whole < 0)
        low = 1
        while low < MATRIX_BYTES:  # widths grow by a half: little padding
            width = min(low + max(1, low // 2), MATRIX_BYTES)
            rows = left[(length[left] > low) & (length[left] <= width)]
            if len(rows):
                grid = np.frombuffer(b"".join([raw[i].ljust(width, b"\0") for i in rows]), np.uint8).reshape(-1, width)
                ids = np.where(np.arange(width) < length[rows, None], self.first[grid], np.int32(-1))
                done.extend(self._merge_matrix(ids, rows))
            low = width
        done.extend((np.array([i]), self._merge_long(raw[i])[None]) for i in left[length[left] > MATRIX_BYTES].tolist())
        for rows, ids in done:
            size[rows] = (ids >= 0).sum(1)
        starts = np.concatenate(([0], np.cumsum(size)))
        out = np.empty(starts[-1], np.int32)
        for rows, ids in done:
            real = ids >= 0
            out[(starts[rows, None] + np.arange(ids.shape[1]))[real]] = ids[real]
        return out, starts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start.

        Pieces met before are remembered until ``REMEMBERED`` are held.
        """
        if len(self.numbers) > REMEMBERED:
            self._forget()
        codes, counts = [np.zeros(0, np.int64)], [0]
        for text in texts:
            found = self.split.findall(text)
            counts.append(len(found))
            codes.append(np.fromiter(map(self.numbers.__getitem__, found), np.int64, len(found)))
        new = list(islice(self.numbers, len(self.known_starts) - 1, None))
        if new:
            ids, starts = self.encode_pieces(new)
            self.known_starts = np.concatenate((self.known_starts, starts[1:] + len(self.known_ids)))
            self.known_ids = np.concatenate((self.known_ids, ids))
        values, length = take_ranges(self.known_ids, self.known_starts, np.concatenate(codes))
        return values, np.concatenate(([0], np.cumsum(length)))[np.cumsum(counts)]

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.known_ids, self.known_starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in one array, and where each text's bytes start."""
        values, length = take_ranges(self.token_bytes, self.token_starts, ids.astype(np.int64))
        return values, np.concatenate(([0], np.cumsum(length)))[starts]


@cache
def load(path: str) -> ByteBpe:
    """One encoder per file and Python process."""
    return ByteBpe(path)


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32).tobytes())
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(values.tobytes())])


def encode_texts(df: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Append ``ids``: the token ids of each text, packed as little-endian
    unsigned 32-bit integers.  A null or empty text has no ids.  ``ranks`` is
    the rank file's path, readable by every executor."""

    def encode(texts: pa.Array) -> dict[str, object]:
        values, starts = load(ranks).encode([t or "" for t in texts.to_pylist()])
        return {"ids": _binary(values.astype("<u4"), starts)}

    return with_text_columns(df, encode, "ids binary", text)


def decode_ids(df: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Append ``decoded``: the bytes that the packed ids stand for."""

    def decode(packed: pa.Array) -> dict[str, object]:
        raw = [p or b"" for p in packed.to_pylist()]
        starts = np.concatenate(([0], np.cumsum([len(p) // 4 for p in raw]))).astype(np.int64)
        return {"decoded": _binary(*load(ranks).decode(np.frombuffer(b"".join(raw), "<u4"), starts))}

    return with_text_columns(df, decode, "decoded binary", ids)


def rank_file(folder: str | None, name: str) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
