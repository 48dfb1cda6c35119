"""Helpers for operators that work on whole texts in Arrow batches.

Words are split and numbered by Arrow, so per-word Python work happens once for
each distinct word of a block, and everything per occurrence stays in numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1_500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit values; equal inputs give equal outputs in every process."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(values: pa.Array | list) -> np.ndarray:
    """Unsigned 64-bit hashes of strings (or of their UTF-8 bytes), the same in every process."""
    if isinstance(values, pa.Array):
        values = values.to_numpy(zero_copy_only=False)
    out = np.empty(len(values), dtype=object)
    out[:] = values
    return pd.util.hash_array(out, categorize=False) if len(out) else np.zeros(0, np.uint64)


def as_texts(column: pa.Array) -> pa.Array:
    """Text column with NULL read as empty text and 64-bit offsets."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``max_bytes`` of text each (a longer text stands alone)."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()


def number_items(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(codes, offsets, distinct)`` of a list column: codes of all items, row bounds, distinct items."""
    items = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return items.indices.to_numpy().astype(np.int64), offsets - offsets[0], items.dictionary


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers the words of ``texts``: runs of anything but space and the characters 9 to 13."""
    codes, offsets, words = number_items(pc.ascii_split_whitespace(texts))
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:  # leading and trailing white space
        real = codes != empty
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return codes, offsets, words


def take_lists(codes: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenates list ``codes[0]``, ``codes[1]``, ...; list i is ``values[starts[i]:starts[i + 1]]``."""
    sizes = (starts[1:] - starts[:-1])[codes]
    ends = np.cumsum(sizes)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts[:-1][codes] - ends + sizes, sizes) + np.arange(ends[-1])]


def join_lists(codes: np.ndarray, offsets: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(joined, bounds)``: group i joins the lists ``codes[offsets[i]:offsets[i + 1]]`` of ``take_lists``."""
    ends = np.concatenate([[0], np.cumsum(np.diff(starts)[codes])]).astype(np.int64)
    return take_lists(codes, starts, values), ends[offsets]


def map_texts(
    df: DataFrame, text_col: str, fields: str, fn: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """Adds the columns ``fields`` (a DDL string) that ``fn`` computes from blocks of texts.

    All columns of ``df``, or those in ``keep``, are passed on; one that has the name of a new column
    is replaced by it, also if the names differ in case. ``fn`` gets an Arrow array without NULLs and returns one array for each field.
    """
    added = StructType.fromDDL(fields)
    new_names = {c.lower() for c in added.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new_names]
    place = kept.index(text_col) if text_col in kept else len(kept)
    rows = df.select(*[df[c] for c in kept], *([df[text_col].alias("__text")] if place == len(kept) else []))
    schema = StructType([*df.select(*[df[c] for c in kept]).schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(place))
            for start, stop in blocks(texts):
                new = [x if isinstance(x, pa.Array) else pa.array(x) for x in fn(texts[start:stop])]
                old = [batch.column(i).slice(start, stop - start) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *new], names=schema.names)

    return rows.mapInArrow(run, schema)


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool)


@cache
def blanks() -> np.ndarray:
    """For each code point, whether it is white space, also in the wider sense of some libraries."""
    return np.fromiter((chr(i).isspace() for i in range(0x110000)), bool)


def bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all ``texts``, one after the other, and where each one starts; the last number is the total size."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def characters_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Code points of the characters that end just before the bytes ``at``."""
    found = data[at - 1].astype(np.int64)
    wide = np.flatnonzero(found >= 0x80)
    found[wide] &= 0x3F
    for more in (1, 2, 3):
        byte = data[at[wide] - 1 - more].astype(np.int64)
        first = byte >= 0xC0
        found[wide] |= (byte & np.where(first, 0x3F >> more, 0x3F)) << (6 * more)
        wide = wide[~first]
    return found


def number_parts(data: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As ``number_items`` for the parts of texts cut before the bytes ``cuts``. An empty text has one empty part."""
    cuts = cuts[np.isin(cuts, ends, invert=True)]
    first = np.searchsorted(cuts, ends)
    bounds = np.insert(cuts, first, ends)
    parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
    return parts.indices.to_numpy().astype(np.int64), first + np.arange(len(ends)), parts.dictionary


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers the pieces of ``texts`` cut before each space that follows a non-space.

    Byte-level pre-tokenizers never join characters across such a cut, nor look past it, so a text's tokens are
    those of its pieces, one after the other.
    """
    data, ends = bytes_and_ends(texts)
    cuts = np.flatnonzero(data == ord(" "))
    return number_parts(data, ends, cuts[~blanks()[characters_before(data, cuts)]])


MARKS = np.isin(np.arange(256), list(b"\n!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"))  # no apostrophe: it may belong to letters
LINE_STARTS = np.isin(np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE0)])  # first bytes that are never of white space


def split_marks(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers the parts of ``pieces`` cut between a letter and the punctuation or line end after it, and after single line ends.

    Byte-level pre-tokenizers cut there too. So a word is the same part before a comma, a stop or a space.
    """
    data, ends = bytes_and_ends(pieces)
    marks = np.flatnonzero(MARKS[data])
    lines = np.flatnonzero(data[:-1] == ord("\n"))
    lines = lines[LINE_STARTS[data[lines + 1]]]
    lines = lines[~blanks()[characters_before(data, lines)]] + 1
    return number_parts(data, ends, np.union1d(marks[letters()[characters_before(data, marks)]], lines))


class PieceCache:
    """Token ids of the pieces seen lately, kept by a worker across blocks; holds at most twice ``size`` pieces."""

    def __init__(self, encode: Callable[[list[str]], list], size: int = 80_000):
        self.encode, self.size, self.new, self.old = encode, size, {}, {}

    def lookup(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, starts)``: the ids of piece i are ``ids[starts[i]:starts[i + 1]]``."""
        pieces = distinct.to_pylist()
        found = [self.new.get(p) or self.old.get(p) for p in pieces]
        missing = [i for i, x in enumerate(found) if x is None]
        for i, ids in zip(missing, self.encode([pieces[i] for i in missing])):
            found[i] = np.asarray(ids, np.uint32).tobytes()
        if len(self.new) > self.size:
            self.new, self.old = {}, self.new
        self.new.update(zip(pieces, found))
        starts = np.concatenate([[0], np.cumsum([len(x) >> 2 for x in found])]).astype(np.int64)
        return np.frombuffer(b"".join(found), np.uint32), starts


def encode_texts(texts: pa.Array, encoder) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, bounds)``: the token ids of text i are ``ids[bounds[i]:bounds[i + 1]]``.

    ``encoder.lookup`` gives the ids of an array of distinct pieces, as that of ``PieceCache`` does.
    """
    codes, offsets, pieces = split_pieces(texts)
    return join_lists(codes, offsets, *encoder.lookup(pieces))
