"""Alignment of the tokens that two tokenizers give for the same text.

Tokens of A and B that share bytes are linked, and the text falls into groups at the bytes where tokens of both end.
Groups and links come from merging the two lists of token ends. The merge is cut into pieces of equal work: a binary
search along each diagonal of the merge finds where a piece starts in A and in B, whatever the tokens before it. All
pieces then advance together, one step at a time; each gives its own overlaps, and groups that run over a cut are
stitched by numbering the group ends over all pieces.

Both tokenizers never join characters across a space that follows a non-space, so the merge runs over the distinct
stretches between such spaces, once for each block of texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.byte_bpe import PATTERN
from martlet.llm.text import as_texts, blocks, split_pieces, take_lists
from martlet.llm.token_files import TOKENIZER_FILE
from martlet.sources import materialize, read_table

PIECE_MODEL = "piece_bpe_32k.model"
STEPS = 64  # merge steps of one piece of work
TEXT_BYTES = 6_000_000  # of one block
SPACE = "▁"  # how the piece model writes a space


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(link_a, link_b, end_a, end_b)`` of two rising lists of token ends with the same last end.

    Token ``link_a[k]`` of A and token ``link_b[k]`` of B overlap, in text order. Group g ends after ``end_a[g]`` tokens
    of A and ``end_b[g]`` of B. Equal ends are merged A first.
    """
    n, m = len(a), len(b)
    diagonal = np.arange(0, n + m, steps)
    low, high = np.maximum(diagonal - m, 0), np.minimum(diagonal, n)
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[np.minimum(middle, n - 1)] <= b[np.clip(diagonal - middle - 1, 0, m - 1)])
        low, high = np.where(more, middle + 1, low), np.where(more, high, np.minimum(high, middle))
    i, j = low, diagonal - low
    ends_a, ends_b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    starts_a, starts_b = np.concatenate([[0], a]), np.concatenate([[0], b])
    at_a, at_b = np.empty((len(i), steps), np.int64), np.empty((len(i), steps), np.int64)
    linked, closing = np.empty((len(i), steps), bool), np.empty((len(i), steps), bool)
    for step in range(steps):
        at_a[:, step], at_b[:, step] = i, j
        next_a, next_b = ends_a[i], ends_b[j]
        inside = (i < n) & (j < m)
        linked[:, step] = inside & (starts_a[i] < next_b) & (starts_b[j] < next_a)
        closing[:, step] = (j < m) & (starts_a[i] == next_b)
        from_a = (i < n) & (next_a <= next_b)
        i, j = i + from_a, np.minimum(j + ~from_a, m)
    live = (np.arange(steps) + diagonal[:, None]) < n + m
    linked, closing = linked & live, closing & live
    return at_a[linked], at_b[linked], at_a[closing], at_b[closing] + 1


class Side:
    """One tokenizer: ``lookup`` gives ``(ids, sizes)`` of a list of pieces; ``tokens`` are the bytes of each id."""

    def __init__(self, lookup: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], tokens: list[bytes]):
        self.lookup = lookup
        self.names = pa.array([str(i) for i in range(len(tokens))])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)

    def encode(self, pieces: list[str], raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, starts, exact)``: the ids of piece i are ``ids[starts[i]:starts[i + 1]]``.

        ``exact`` marks the pieces whose tokens spell their bytes, ``raw[bounds[i]:bounds[i + 1]]``.
        """
        ids, sizes = self.lookup(pieces)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.concatenate([[0], np.cumsum(np.diff(self.starts)[ids])])[starts]
        exact = np.diff(ends) == np.diff(bounds)
        same = np.flatnonzero(exact)
        spelled = take_lists(same, ends, take_lists(ids, self.starts, self.bytes))
        wrong = np.concatenate([[0], np.cumsum(spelled != take_lists(same, bounds, raw))])
        stops = np.cumsum(np.diff(bounds)[same])
        exact[same] = wrong[stops] == wrong[stops - np.diff(bounds)[same]]
        return ids, starts, exact


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All items of ``lists`` and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def byte_level_side(definition: str) -> Side:
    """Side of a byte-level tokenizer, given as its JSON definition. Its ids must rise in the order of its merges."""
    import tiktoken

    model = json.loads(definition)["model"]
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    # Byte-level vocabularies write visible characters of Latin-1 as themselves and the other bytes from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [x for x in range(256) if x not in visible]
    byte_of = {chr(x): x for x in visible} | {chr(256 + k): x for k, x in enumerate(hidden)}
    special = {t["content"] for t in json.loads(definition).get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    encode = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    bytes_of = np.array([len(t) for t in tokens])

    def lookup(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pieces from a space to a non-space may stand side by side: one call encodes them all.
        inner = np.array([p[0] == " " and not p[-1].isspace() for p in pieces], bool)
        joined = [p for p, x in zip(pieces, inner) if x]
        ids = np.array(encode("".join(joined)), np.int64)
        ends = np.cumsum(np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined)))
        stops = np.searchsorted(np.cumsum(bytes_of[ids]), ends, side="right")
        others, more = flat([encode(p) for p, x in zip(pieces, inner) if not x])
        order = np.concatenate([np.flatnonzero(inner), np.flatnonzero(~inner)])
        sizes, back = np.concatenate([np.diff(stops, prepend=0), more]), np.argsort(order)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        return take_lists(back, starts, np.concatenate([ids, others])), sizes[back]

    return Side(lookup, tokens)


def piece_side(model: bytes) -> Side:
    """Side of a piece model with byte fallback that puts a space before each text."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    tokens = [
        bytes([int(name[3:5], 16)]) if processor.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)
    ]
    space = [processor.piece_to_id(SPACE)]

    def lookup(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = processor.encode([p[1:] for p in pieces], num_threads=1)  # each piece begins with the space it adds
        return flat([ids if len(p) > 1 else space for p, ids in zip(pieces, found)])

    return Side(lookup, tokens)


class Aligner:
    """Aligns blocks of texts; built once in each worker."""

    def __init__(self, definition: str, model: bytes):
        self.a, self.b = byte_level_side(definition), piece_side(model)
        small = max(len(self.a.names), len(self.b.names)) <= 1 << 16
        self.kind, self.shift = ("<u4", 16) if small else ("<u8", 32)

    def align(self, texts: pa.Array) -> list:
        """For each text: tokens of A, of B, groups, links, the groups as text, its distinct id pairs and their links."""
        rows = len(texts)
        spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))
        codes, offsets, distinct = split_pieces(spaced)
        pieces = distinct.to_pylist()
        raw = np.frombuffer("".join(pieces).encode(), np.uint8)
        bounds = np.concatenate([[0], np.cumsum(pc.binary_length(distinct).to_numpy(zero_copy_only=False))]).astype(np.int64)
        ids_a, starts_a, exact_a = self.a.encode(pieces, raw, bounds)
        ids_b, starts_b, exact_b = self.b.encode(pieces, raw, bounds)
        # Texts that are empty or hold a piece that its tokens do not spell have no tokens.
        good = exact_a & exact_b
        text_of = np.repeat(np.arange(rows), np.diff(offsets))
        valid = (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0) & (np.bincount(text_of, ~good[codes], rows) == 0)
        used = valid[text_of]
        codes, text_of = codes[used], text_of[used]
        if not len(codes):
            zeros, none = np.zeros(rows, np.int64), pa.array([b""] * rows)
            return [zeros, zeros, zeros, zeros, pa.array([""] * rows), none, none]
        place = np.cumsum(good) - 1
        codes, kept = place[codes], np.flatnonzero(good)
        ids_a, ids_b = take_lists(kept, starts_a, ids_a), take_lists(kept, starts_b, ids_b)
        last_a, last_b = np.cumsum(np.diff(starts_a)[kept]), np.cumsum(np.diff(starts_b)[kept])
        link_a, link_b, end_a, end_b = merge_path(
            np.cumsum(np.diff(self.a.starts)[ids_a]), np.cumsum(np.diff(self.b.starts)[ids_b])
        )
        groups = np.searchsorted(end_a, last_a) + 1  # up to the end of each piece
        links = np.searchsorted(link_a, last_a)
        written = [
            pc.binary_join(pa.ListArray.from_arrays(np.append(0, end).astype(np.int32), side.names.take(pa.array(ids))), ",")
            for side, ids, end in ((self.a, ids_a, end_a), (self.b, ids_b, end_b))
        ]
        written = pc.binary_join_element_wise(*written, "|")
        written = pc.binary_join(pa.ListArray.from_arrays(np.append(0, groups).astype(np.int32), written), ";")
        stops = np.cumsum(np.bincount(text_of, minlength=rows))
        each = pa.ListArray.from_arrays(np.append(0, stops).astype(np.int32), written.cast(pa.large_string()).take(pa.array(codes)))
        total = lambda upto: np.bincount(text_of, np.diff(upto, prepend=0)[codes], rows).astype(np.int64)
        pairs, local = np.unique((ids_a[link_a] << self.shift) | ids_b[link_b], return_inverse=True)
        upto = np.append(0, links)
        linked = take_lists(codes, upto, local) + len(pairs) * np.repeat(text_of, np.diff(upto)[codes])
        linked, times = np.unique(linked, return_counts=True)
        cuts = np.searchsorted(linked, len(pairs) * np.arange(rows + 1))
        return [
            total(last_a), total(last_b), total(groups), total(links), pc.binary_join(each, pa.scalar(";", pa.large_string())).cast(pa.string()),
            binaries(pairs[linked % len(pairs)].astype(self.kind), cuts), binaries(times.astype("<u4"), cuts),
        ]


def binaries(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch ``values[cuts[i]:cuts[i + 1]]``."""
    return pa.array([values[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:])], pa.binary())


_ALIGNERS: dict[int, Aligner] = {}


def worker_aligner(definition: str, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers, built once."""
    key = hash((definition, model))
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(definition, model)
    return _ALIGNERS[key]


def align_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", a_path: str | None = None, b_path: str | None = None
) -> DataFrame:
    """Aligns the tokens of two tokenizers in every text of ``docs``.

    A is a byte-level tokenizer (JSON definition at ``a_path``), B a piece model that puts a space before a text
    (``b_path``); A gets the same space. Both default to files in ``TOKENIZER_DIR``. Special tokens are ordinary text.

    Columns: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups``, the ids of each group as
    ``a1,a2|b1;a3|b2,b3``; then ``block``, ``pairs`` and ``times``, which ``score_links`` needs. Texts that are NULL or
    empty, or that the tokens of a side do not spell byte for byte, have no tokens: zeros and empty text. Each row is
    aligned by itself, so repeated and missing ids stay as they are. Other columns of ``docs`` are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_path or os.path.join(folder, TOKENIZER_FILE)) as file:
        definition = file.read()
    with open(b_path or os.path.join(folder, PIECE_MODEL), "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))
    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "block"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = as_texts(batch.column(1))
            for start, stop in blocks(texts, TEXT_BYTES):
                found = worker_aligner(*shared.value).align(texts[start:stop])
                columns = [batch.column(0).slice(start, stop - start), *found, np.full(stop - start, block)]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)
                block += 1

    rows = docs.select(F.col(id_col), F.col(text_col).alias("__text"))
    kind = rows.schema[0].dataType.simpleString()
    counts = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING, pairs BINARY, times BINARY, block BIGINT"
    return rows.mapInArrow(run, f"`{id_col}` {kind}, {counts}")


def pair_kind(pairs: list[bytes], times: list[bytes]) -> str:
    """Number format of id pairs: they have as many entries as ``times``, each of 4 or of 8 bytes."""
    return "<u4" if sum(map(len, pairs)) == sum(map(len, times)) else "<u8"


def score_links(aligned: DataFrame) -> DataFrame:
    """Adds ``n_best`` and ``count_sum`` to rows of ``align_tokens`` and drops the columns that only this step needs.

    The count of an id pair is the number of rows that hold it linked. ``count_sum`` adds up the counts of a row's links;
    ``n_best`` counts the links whose pair has the highest count of its A id, ties included. Each block of rows asks for the counts of
    its distinct pairs, so a pair that all texts share costs one row for each block, and no task holds all pairs.
    """
    saved = materialize(aligned)
    kept = [f for f in saved.schema.fields if f.name not in ("pairs", "times", "block")]

    def distinct_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for i, j in zip(cuts[:-1], cuts[1:]):
                pairs, times = batch.column(1)[i:j].to_pylist(), batch.column(2)[i:j].to_pylist()
                kind = pair_kind(pairs, times)
                found, rows = np.unique(np.frombuffer(b"".join(pairs), kind), return_counts=True)
                half = np.uint64(4 * np.dtype(kind).itemsize)
                found = found.astype(np.uint64)
                a = (found >> half).astype(np.int32)
                columns = [np.full(len(found), block[i]), found.view(np.int64), a, rows.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "pair", "a", "n"])

    wanted = saved.select("block", "pairs", "times").mapInArrow(distinct_pairs, "block BIGINT, pair BIGINT, a INT, n BIGINT")
    wanted = materialize(wanted)
    counts = wanted.groupBy("pair", "a").agg(F.sum("n").alias("n"))
    highest = counts.groupBy("a").agg(F.max("n").alias("most"))
    counts = counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    answers = wanted.select("block", "pair").join(counts, "pair").select("block", "pair", "n", "best")

    def score(rows: pa.Table, found: pa.Table) -> pa.Table:
        pairs, times = rows["pairs"].to_pylist(), rows["times"].to_pylist()
        known = found["pair"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        at = np.frombuffer(b"".join(pairs), pair_kind(pairs, times)).astype(np.uint64)
        at = order[np.searchsorted(known[order], at)] if len(at) else np.zeros(0, np.int64)
        links = np.frombuffer(b"".join(times), "<u4").astype(np.int64)
        ends = np.cumsum([0, *[len(x) // 4 for x in times]])
        add = lambda x: pa.array(np.diff(np.append(0, np.cumsum(links * x))[ends]))
        best, n = found["best"].to_numpy().astype(np.int64), found["n"].to_numpy()
        return rows.select([f.name for f in kept]).append_column("n_best", add(best[at])).append_column("count_sum", add(n[at]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    both = saved.groupBy("block").cogroup(answers.groupBy("block"))
    return both.applyInArrow(score, f"{fields}, n_best BIGINT, count_sum BIGINT")


def document_alignments(spark, tables_dir: str) -> DataFrame:
    """Per document: tokens, groups and links of two tokenizers, how common the links are, and a digest of the groups."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
