"""Byte-level BPE encoding by a file of ranks, and decoding.

A text is cut into pre-tokens by a pattern. Tier one looks each pre-token up in a
minimal perfect hash of the vocabulary: one slot for each token, no empty ones,
and one comparison to confirm. Only pre-tokens that are no token themselves go to
tier two, which merges their bytes: a heap holds the ranks of neighbouring parts
in a linked list and gives the lowest one next, so long pre-tokens cost n log n.
"""

from __future__ import annotations

import base64
import hashlib
import os
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from martlet.llm.text import PieceCache, encode_texts, hash_strings, map_texts, mix, take_lists
from martlet.sources import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-token pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Minimal perfect hash: n keys to the slots 0 to n - 1.

    Keys fall into buckets; each bucket stores the displacement that sends its keys to free slots,
    found for the fullest buckets first. Buckets of one key store their slot.
    """

    def __init__(self, hashes: np.ndarray, per_bucket: int = 4):
        n = len(hashes)
        self.size = max(1, n)
        self.shift = np.zeros(max(1, n // per_bucket), np.int64)
        if len(np.unique(hashes)) < n:
            raise ValueError("two keys have the same hash")
        bucket = (hashes % np.uint64(len(self.shift))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        taken = np.zeros(self.size, bool)
        singles = []
        for group in sorted(groups, key=len, reverse=True):
            if len(group) == 1:
                singles.append(bucket[group[0]])
                continue
            tries = 0
            while True:
                shifts = np.arange(tries, tries + 64)
                slots = self._slots(hashes[group][None, :], shifts[:, None])
                ordered = np.sort(slots, axis=1)
                good = ~taken[slots].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if good.any():
                    first = int(np.argmax(good))
                    taken[slots[first]] = True
                    self.shift[bucket[group[0]]] = shifts[first]
                    break
                tries += 64
        self.shift[singles] = -1 - np.flatnonzero(~taken)[: len(singles)]

    def _slots(self, hashes: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        return (mix(hashes + shifts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each hash; that of an unknown key is any slot."""
        shifts = self.shift[(hashes % np.uint64(len(self.shift))).astype(np.int64)]
        return np.where(shifts < 0, -1 - shifts, self._slots(hashes, np.maximum(shifts, 0)))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece`` after merging neighbouring parts, lowest rank first and leftmost on ties."""
    n = len(piece)
    after = list(range(1, n + 2))  # where the part that starts here ends
    before = list(range(-1, n))
    alive = [True] * n
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        middle = after[left]
        if not alive[left] or middle >= n or after[middle] != end:
            continue  # one of the two parts has grown meanwhile
        alive[middle] = False
        after[left] = end
        if end < n:
            before[end] = left
            if (r := ranks.get(piece[left : after[end]])) is not None:
                heappush(heap, (r, left, after[end]))
        if left and (r := ranks.get(piece[before[left] : end])) is not None:
            heappush(heap, (r, before[left], end))
    return [ranks[piece[i : after[i]]] for i in range(n) if alive[i]]


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as the lines of a rank file."""

    def __init__(self, lines: bytes, pattern: str = PATTERN):
        pairs = [line.split() for line in lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        hashes = hash_strings(tokens)
        self.index = PerfectHash(hashes)
        slots = self.index.slots(hashes)
        self.token_at = np.empty(len(tokens), dtype=object)
        self.token_at[slots] = tokens
        self.rank_at = np.zeros(len(tokens), np.int64)
        self.rank_at[slots] = list(self.ranks.values())
        by_rank = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.bytes_of = np.frombuffer(b"".join(by_rank), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in by_rank])]).astype(np.int64)
        self.pattern = regex.compile(pattern)
        self.cache = PieceCache(self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        parts = [[p.encode() for p in self.pattern.findall(piece)] for piece in pieces]
        flat = [p for part in parts for p in part]
        if not flat:
            return [[] for _ in pieces]
        slots = self.index.slots(hash_strings(flat))
        known, ranks = self.token_at[slots], self.rank_at[slots].tolist()
        ids = [[r] if k == p else merge_bytes(p, self.ranks) for p, k, r in zip(flat, known, ranks)]
        out, at = [], 0
        for part in parts:
            out.append([i for x in ids[at : at + len(part)] for i in x])
            at += len(part)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the ids of text i are ``ids[bounds[i]:bounds[i + 1]]``."""
        return encode_texts(texts, self.cache)

    def decode(self, ids: np.ndarray) -> bytes:
        return take_lists(ids.astype(np.int64), self.starts, self.bytes_of).tobytes()


_CODECS: dict[str, ByteBpe] = {}


def codec(lines: bytes) -> ByteBpe:
    """The worker's codec for a vocabulary, built once."""
    key = hashlib.sha256(lines).hexdigest()
    if key not in _CODECS:
        _CODECS[key] = ByteBpe(lines)
    return _CODECS[key]


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; by default that of the multilingual vocabulary in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Adds ``token_ids`` (little-endian unsigned 32-bit integers), ``n_tokens`` and ``decoded`` (the bytes they stand for).

    NULL counts as empty text and has no tokens. Special tokens are ordinary text. An input column with the
    name of a new one is replaced.
    """
    lines = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(texts: pa.Array) -> list:
        bpe = codec(lines.value)
        ids, bounds = bpe.encode(texts)
        each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return [
            pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
            np.diff(bounds),
            pa.array([bpe.decode(x) for x in each], pa.binary()),
        ]

    return map_texts(docs, text_col, "token_ids BINARY, n_tokens BIGINT, decoded BINARY", encode)


def token_digests(spark, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids and digest of the bytes decoded from them."""
    from pyspark.sql import functions as F

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
