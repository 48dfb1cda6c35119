"""Compact token files: canonical length-limited Huffman codes over blocks that decode on their own.

A token file is a folder. ``codebook`` holds the code length of each token id; canonical codes follow from
the lengths alone. ``blocks`` holds the documents in ascending id order: each row is a block of whole documents with its
bit stream and the bit offset of every 256th token. A reader decodes all stretches between such checkpoints
side by side, one table lookup for each token.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.llm.text import BLOCK_BYTES, as_texts, blocks, encode_texts, join_lists, split_marks, take_lists
from martlet.sources import materialize, output_dir, read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
STRIDE = 256  # tokens between checkpoints
BLOCK_TOKENS = 60_000  # of a block; a longer document has a block of its own
ENCODED_BYTES = 5_000_000  # of text encoded at once; more repeats of a piece fall together in a larger block
KEPT_PIECES = 500_000  # that an encoder keeps with their ids from one block to the next
BLOCK_FIELDS = (
    "shard INT, first_token BIGINT, doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, checkpoints ARRAY<BIGINT>, bits BINARY"
)


def code_lengths(counts: np.ndarray, most: int) -> np.ndarray:
    """Optimal prefix-code lengths of at most ``most`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < n)  # which of the sorted items are leaves
        both = both[rank]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Codebook:
    """Canonical codes of ``ids``: shorter codes first, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order].astype(np.int64)
        self.most = int(lengths.max(initial=1))
        step = np.int64(1) << (self.most - lengths)
        left = np.cumsum(step) - step  # codes filled up to the longest length
        self.bits = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.code = np.zeros_like(self.bits)
        self.bits[ids], self.code[ids] = lengths, left >> (self.most - lengths)
        size = 1 << self.most
        self.entry_at = np.ones(size, np.int64)  # id and number of bits of the code that these bits start with
        self.entry_at[: int(step.sum())] = np.repeat(ids.astype(np.int64) << 6 | lengths, step)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` and the bit offset of every ``STRIDE``-th one."""
        bits = self.bits[ids]
        end = np.cumsum(bits)
        at = end - bits
        placed = self.code[ids] << (64 - bits - (at & 31))  # in the 32-bit word of its first bit and the next one
        size, word = (int(end[-1]) + 7) // 8 if len(ids) else 0, at >> 5
        # Bits of neighbouring codes never overlap, so a word is a sum; below 2**53 it is exact.
        out = np.bincount(word, weights=(placed >> 32) & 0xFFFFFFFF, minlength=size // 4 + 2)
        out[1:] += np.bincount(word, weights=placed & 0xFFFFFFFF, minlength=len(out) - 1)[: len(out) - 1]
        return out.astype(">u4").tobytes()[:size], at[::STRIDE]

    def decode(self, stream: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids of the stretches of ``sizes`` tokens from the bit offsets ``starts``, in order."""
        steps = int(sizes.max(initial=0))
        p = np.concatenate([stream, np.zeros(steps * self.most // 8 + 4, np.uint8)]).astype(np.uint32)  # short stretches read on
        words = (p[:-3] << 24) | (p[1:-2] << 16) | (p[2:-1] << 8) | p[3:]
        out = np.zeros((steps, len(starts)), np.uint32)
        at, unused = starts.astype(np.int64), np.uint32(32 - self.most)
        for k in range(steps):
            entry = self.entry_at[words[at >> 3] << (at & 7).astype(np.uint32) >> unused]
            out[k] = entry >> 6
            at += entry & 63
        return out.T[np.arange(steps) < sizes[:, None]]


class JoinedEncoder:
    """Encodes many pieces in one call and finds each piece's ids again by their sizes in bytes.

    Pieces of earlier calls are kept with their ids, so only new ones are encoded. With more than ``kept`` of them, those that came
    only once go. Special tokens are ordinary text.
    """

    def __init__(self, definition: str, kept: int = KEPT_PIECES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.bytes_of[i] = len(token)  # a byte-level vocabulary writes each byte as one character
        self.kept, self.pieces = kept, pa.array([], pa.large_string())
        self.ids, self.starts, self.again = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool)

    def lookup(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, starts)``: the ids of piece i are ``ids[starts[i]:starts[i + 1]]``. No piece may come twice."""
        pieces = pieces.cast(pa.large_string())
        at = pc.fill_null(pc.index_in(pieces, value_set=self.pieces), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        self.again[at[at >= 0]] = True
        new = pieces.filter(pa.array(at < 0))
        at[at < 0] = len(self.pieces) + np.arange(len(new))
        ids, starts = self.encode(new)
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, self.starts[-1] + starts[1:]])
        self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        found = self.take(at)
        if len(self.pieces) > self.kept:
            stay = np.flatnonzero(self.again)[: self.kept // 2]
            self.pieces, (self.ids, self.starts) = self.pieces.take(pa.array(stay)), self.take(stay)
            self.again = np.zeros(len(stay), bool)
        return found

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and starts of the kept pieces ``at``."""
        return take_lists(at, self.starts, self.ids), np.concatenate([[0], np.cumsum(np.diff(self.starts)[at])])

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As ``lookup``, with every piece encoded."""
        # Only pieces between a space before and a non-space at the end may stand side by side.
        size = pc.binary_length(pieces)
        inner = pc.and_(pc.starts_with(pieces, " "), pc.equal(pc.binary_length(pc.utf8_rtrim_whitespace(pieces)), size))
        together, apart = pieces.filter(inner), pieces.filter(pc.invert(inner))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(together)], together), pa.scalar("", together.type))
        found = self.tokenizer.encode_batch_fast([*joined.to_pylist(), *apart.to_pylist()], add_special_tokens=False)
        inner = inner.to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        ends = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)[order])
        starts = np.concatenate([[0], np.searchsorted(np.cumsum(self.bytes_of[ids]), ends, side="right")])
        back = np.argsort(order)
        sizes = np.diff(starts)[back]
        return take_lists(back, starts, ids), np.concatenate([[0], np.cumsum(sizes)])


class WordEncoder:
    """Encodes pieces word by word, so that a word with a comma or a stop is not encoded again."""

    def __init__(self, definition: str):
        self.words = JoinedEncoder(definition)

    def lookup(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, starts)``: the ids of piece i are ``ids[starts[i]:starts[i + 1]]``."""
        codes, offsets, words = split_marks(pieces)
        return join_lists(codes, offsets, *self.words.lookup(words))


_ENCODERS: dict[int, WordEncoder] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, built once."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def tokenize(docs: DataFrame, id_col: str, text_col: str, definition: str, end_id: int) -> tuple[DataFrame, str]:
    """``(id, tokens, seen, times)`` of each row and the number format of ``tokens``: 16-bit integers if all ids fit, else 32-bit.

    One row in each block of texts has the different tokens ``seen`` in the block and how many ``times``; the others have NULL.
    The rows are saved, so each text is encoded once for the counts and for the files.
    """
    from tokenizers import Tokenizer

    largest = max(end_id, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values())
    kind = "<u2" if largest < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(1))
            for a, b in blocks(texts, ENCODED_BYTES):
                tokens, bounds = encode_texts(texts[a:b], word_encoder(shared.value))
                tokens = np.insert(tokens, bounds[1:], end_id)
                times = np.bincount(tokens)
                seen = np.flatnonzero(times)
                blob = tokens.astype(kind).tobytes()
                ends = (bounds + np.arange(len(bounds))) * np.dtype(kind).itemsize
                each = pa.array([blob[i:j] for i, j in zip(ends[:-1], ends[1:])], pa.binary())
                counts = [pa.array([x, *[None] * (b - a - 1)], pa.list_(pa.int64())) for x in (seen, times[seen])]
                names = ["id", "tokens", "seen", "times"]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), each, *counts], names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    fields = "id BIGINT, tokens BINARY, seen ARRAY<BIGINT>, times ARRAY<BIGINT>"
    return materialize(rows.mapInArrow(encode, fields)), kind


def count_tokens(tokenized: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each token ``id`` in all documents."""
    each = tokenized.select(F.explode(F.arrays_zip("seen", "times")).alias("x"))
    return each.groupBy(F.col("x.seen").alias("id")).agg(F.sum("x.times").alias("n"))


def write_token_files(
    docs: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
) -> None:
    """Writes the token ids of all texts to the new folder ``path``, each document closed by ``end_id``.

    Documents stand in ascending id order, those without an id first and ties by a hash of their tokens. NULL counts as
    empty text. Code lengths come from the counts over all documents; only those counts, one row for each
    token of the vocabulary, reach the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)) as file:
        tokenized, kind = tokenize(docs, id_col, text_col, file.read(), end_id)
    counts = count_tokens(tokenized).orderBy("id").toPandas()
    ids, n = counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    lengths = code_lengths(n, max(16, len(ids).bit_length() + 2))
    codebook = spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist())), "id BIGINT, bits BIGINT")
    codebook.coalesce(1).write.parquet(posixpath.join(path, "codebook"))
    book = spark.sparkContext.broadcast(Codebook(ids, lengths))
    width = np.dtype(kind).itemsize

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        schema = pa.schema([
            ("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary()),
        ])
        for batch in batches:
            names, column = batch.column(0), batch.column(1)
            for a, b in blocks(column, BLOCK_TOKENS * width):
                each = column[a:b].to_pylist()
                tokens = np.frombuffer(b"".join(each), kind)
                bits, checkpoints = book.value.encode(tokens)
                row = [shard, first, names[a:b].to_pylist(), [len(x) // width for x in each], checkpoints, bits]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema=schema)
                first += len(tokens)

    order = ["id", F.xxhash64("tokens")]
    ordered = tokenized.select("id", "tokens").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(pack, BLOCK_FIELDS).write.parquet(posixpath.join(path, "blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id, start, n_tokens, token_ids``.

    ``start`` counts the tokens of all documents before; ``token_ids`` are little-endian unsigned 32-bit integers.
    """
    codebook = spark.read.schema("id BIGINT, bits BIGINT").parquet(posixpath.join(path, "codebook")).toPandas()
    book = spark.sparkContext.broadcast(Codebook(codebook["id"].to_numpy(np.int64), codebook["bits"].to_numpy(np.int64)))
    rows = spark.read.schema(BLOCK_FIELDS).parquet(posixpath.join(path, "blocks"))
    names = ["shard", "first_token", "doc_id", "n_tokens", "token_ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            streams = batch.column(5)
            for a, b in blocks(streams, BLOCK_BYTES // 4):
                yield decode_blocks(batch.slice(a, b - a))

    def decode_blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
        stream = b"".join(batch.column(5).to_pylist())
        base = np.concatenate([[0], np.cumsum([len(x) for x in batch.column(5).to_pylist()])])[:-1] * 8
        sizes = [np.asarray(x, np.int64) for x in batch.column(3).to_pylist()]
        starts, counts = [], []
        for offset, points, size in zip(base, batch.column(4).to_pylist(), sizes):
            starts.append(offset + np.asarray(points, np.int64))
            counts.append(np.minimum(STRIDE, size.sum() - STRIDE * np.arange(len(points))))
        tokens = book.value.decode(np.frombuffer(stream, np.uint8), np.concatenate(starts), np.concatenate(counts))
        ends = np.cumsum(np.concatenate(sizes))
        first = np.concatenate([f + np.cumsum(s) - s for f, s in zip(batch.column(1).to_pylist(), sizes)])
        shard = np.repeat(batch.column(0).to_numpy(), [len(s) for s in sizes])
        blob, at = tokens.astype("<u4").tobytes(), np.concatenate([[0], ends]) * 4
        each = pa.array([blob[i:j] for i, j in zip(at[:-1], at[1:])], pa.binary())
        return pa.RecordBatch.from_arrays(
            [shard, first, batch.column(2).flatten(), np.concatenate(sizes), each], names=names
        )

    found = rows.mapInArrow(decode, "shard INT, first_token BIGINT, doc_id BIGINT, n_tokens BIGINT, token_ids BINARY")
    totals = rows.select("shard", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file part
    offsets = totals.groupBy("shard").agg(F.sum("n").alias("n"))
    offsets = offsets.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return found.join(F.broadcast(offsets), "shard").select(
        "doc_id", (F.col("first_token") + F.col("before")).alias("start"), "n_tokens", "token_ids"
    )


def token_file_digests(spark, tables_dir: str) -> DataFrame:
    """Writes all documents as a token file, reads it back and gives each document's place, size and checksum."""
    path = output_dir(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
