"""Finding benchmark items in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, other words lose case and outer
punctuation. Windows of five template words are joined by hash. A capitalised word that opens a sentence may be a name or not, so
its windows are indexed in both forms. Windows of little but placeholders are compared word for word. A run of matching windows at one offset is one
copy of the item; it counts only if its slots are consistent, that is, each value of the item always meets
the same value in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.bitmaps import build_filter, possibly_in
from martlet.llm.substring_dedup import window_prints
from martlet.llm.text import as_texts, blocks, hash_strings, split_words
from martlet.sources import materialize, read_table

WINDOW = 5
SHARE = 0.8
MOST_SLOTS = 3  # a window of more placeholders says too little: its own words count
NUMBER = re.compile(r"[+-]?[$€£]?\d[\d.,:/]*([^\W\d_]{0,3}|%|°[cf]?)")
EDGES = re.compile(r"^[^\w$€£+-]+|[^\w%°]+$")
# Written-out numbers and units of measure that count as placeholders.
NUMBER_WORDS = frozenset("one two three four five six seven eight nine ten eleven twelve twenty thirty fifty hundred thousand million".split())
UNITS = frozenset(
    "kg g mg lb lbs oz km m cm mm mi mile miles ft foot feet inch inches metre metres meter meters l ml litre litres liter "
    "liters h hr hrs hour hours min mins minute minutes s sec secs second seconds day days week weeks month months year "
    "years usd eur gbp dollar dollars euro euros pound pounds cent cents percent mph kmh".split()
)
PLAIN, NUM, UNIT, NAME = range(4)
# Forms of a window: sentence openers as words, as names, and all words as they are; EXACT + n is a short text of n words.
TEMPLATE, NAMED, EXACT = range(3)
FIELDS = "print BIGINT, id BIGINT, text_key BIGINT, place INT, windows INT, form INT, slots ARRAY<STRING>"


def _describe(word: str) -> tuple[str, int, bool]:
    """Bare form, kind as far as the word alone tells, and whether it ends a sentence."""
    bare = EDGES.sub("", word)
    low = bare.lower()
    if NUMBER.fullmatch(low) or low in NUMBER_WORDS:
        kind = NUM
    elif low in UNITS:
        kind = UNIT
    else:
        kind = NAME if bare[:1].isupper() and bare[1:].islower() else PLAIN
    return low, kind, word.rstrip("\"')]»”’")[-1:] in (".", "!", "?", ":", ";")


def template_windows(texts: pa.Array, window: int = WINDOW, short: list[int] | None = None):
    """``(prints, rows, places, counts, forms, slots)`` of all windows.

    ``counts`` has the number of places of each text, ``slots(i)`` gives the placeholder values of window i, all words of an exact one. A text with fewer words than
    a window is one exact window. With ``short``, whole sentences of so many words are exact windows instead.
    """
    codes, offsets, words = split_words(texts)
    each = [_describe(w) for w in words.to_pylist()]
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    stops = np.array([x[2] for x in each] + [True], bool)[codes]
    first = np.ones(len(codes), bool)
    first[1:] = (rows[1:] != rows[:-1]) | stops[:-1]
    real = np.array([x[0] != "" for x in each] + [False], bool)[codes]
    codes, rows, sentence = codes[real], rows[real], np.cumsum(first)[real]
    first = np.ones(len(codes) + 1, bool)
    first[1:-1] = sentence[1:] != sentence[:-1]
    kind = np.array([x[1] for x in each] + [0], np.int8)[codes]
    opener = (kind == NAME) & first[:-1]
    kind[opener] = PLAIN
    after_number = np.append(False, (kind[:-1] == NUM) & (rows[1:] == rows[:-1])) if len(kind) else np.zeros(0, bool)
    kind[(kind == UNIT) & ~after_number] = PLAIN
    own = hash_strings([x[0] for x in each] + [""])[codes]
    kinds = [kind, np.where(opener, NAME, kind)]
    sizes = np.bincount(rows, minlength=len(texts))
    counts = np.maximum(sizes - window + 1, 0)
    row = np.repeat(np.arange(len(texts)), counts)
    begin = np.cumsum(sizes) - sizes
    starts = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[row]

    def inside(marked: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marked)])
        return total[starts + window] - total[starts]

    heavy = inside(kind != PLAIN) > MOST_SLOTS
    exact = inside(kinds[NAMED] != PLAIN) > MOST_SLOTS
    named = (inside(opener) > 0) & ~exact
    found = []
    for form, at in ((TEMPLATE, starts[~heavy]), (NAMED, starts[named]), (EXACT, starts[exact])):
        if form and not len(at):
            continue
        names = own if form == EXACT else np.where(kinds[form] == PLAIN, own, kinds[form].astype(np.uint64))
        found.append((window_prints(names, at, window, 5 + form // EXACT), at, form))
    for size in range(1, window) if short is None else short:
        if short is None:
            at = begin[sizes == size]
        else:
            at = np.flatnonzero(first[: max(0, len(codes) - size + 1)] & first[size:])
            at = at[rows[at] == rows[at + size - 1]]
        found.append((window_prints(own, at, size, 6 + size), at, EXACT + size))
    prints, starts = np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])
    forms = np.repeat([x[2] for x in found], [len(x[1]) for x in found])

    def slots(i: int) -> list[str]:
        at = range(starts[i], starts[i] + (window if forms[i] <= EXACT else forms[i] - EXACT))
        return [each[codes[k]][0] for k in at if forms[i] >= EXACT or kinds[forms[i]][k] != PLAIN]

    return prints.view(np.int64), rows[starts], starts - begin[rows[starts]], np.maximum(counts, sizes > 0), forms, slots


def _windows(rows: DataFrame, known, window: int, short: list[int] | None = None) -> DataFrame:
    """Windows of ``rows`` (id, text_key, text), only those possibly in the filter ``known`` if there is one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(2))
            for a, b in blocks(texts):
                prints, row, places, counts, forms, slots = template_windows(texts[a:b], window, short)
                hit = np.arange(len(row)) if known is None else np.flatnonzero(possibly_in(known.value, prints.view(np.uint64)))
                at = pa.array(row[hit] + a)
                yield pa.RecordBatch.from_arrays(
                    [prints[hit], batch.column(0).take(at), batch.column(1).take(at), places[hit].astype(np.int32),
                     counts[row[hit]].astype(np.int32), forms[hit].astype(np.int32), pa.array([slots(i) for i in hit], pa.list_(pa.string()))],
                    names=["print", "id", "text_key", "place", "windows", "form", "slots"],
                )

    return rows.mapInArrow(find, FIELDS)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    share: float = SHARE,
    window: int = WINDOW,
) -> DataFrame:
    """Documents that hold a benchmark item: ``id, text_key, item_id, coverage, exact``.

    ``coverage`` is the share of the item's windows found with consistent slots, at least ``share``; ``exact`` tells
    that some copy has the item's own values throughout. ``text_key`` is the xxhash64 of the document's text, which tells rows
    apart that repeat an id. An item with fewer words than a window is found where it stands word for word as one or more whole
    sentences; as a part of a sentence it would be found in documents that never saw the benchmark. Texts without words, NULL included, hold nothing.
    ``benchmark`` has its text in ``text``.
    """
    rows = lambda df, key, text: df.select(
        F.col(key).cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")
    )
    items = materialize(_windows(rows(benchmark, item_col, "text"), None, window))
    known = docs.sparkSession.sparkContext.broadcast(build_filter(items.select("print"), "print", items.count()))
    short = [r[0] - EXACT for r in items.where(F.col("form") > EXACT).select("form").distinct().collect()]
    found = _windows(rows(docs, id_col, text_col), known, window, short)
    items = items.select(
        "print", F.col("id").alias("item_id"), F.col("text_key").alias("item_key"), F.col("place").alias("item_place"),
        F.col("windows").alias("item_windows"), F.col("slots").alias("item_slots"), F.col("form").alias("item_form"),
    )
    pairs = found.drop("windows").join(items, "print")
    # Each copy is judged without the windows that take a sentence opener for a name, and with them.
    opened = (F.col("form") == NAMED) | (F.col("item_form") == NAMED)
    pairs = pairs.withColumn("all", F.explode(F.when(opened, F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))))
    copy = ["id", "text_key", "item_id", "item_key", "item_windows"]
    values = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
    copies = pairs.groupBy(*copy, "all", (F.col("place") - F.col("item_place")).alias("offset")).agg(
        F.collect_set("item_place").alias("places"), F.array_distinct(values).alias("values")
    )
    own = F.size(F.array_distinct(F.transform("values", lambda v: v["item_slots"])))
    same = F.col("all") & F.forall("values", lambda v: v["item_slots"].eqNullSafe(v["slots"]))
    steady = copies.where(F.size("values") == own).withColumn("same", same)
    # A window of little but placeholders is also found if found windows before and after it hold all its words.
    heavy = items.where(F.col("item_form") == EXACT).groupBy("item_id", "item_key").agg(F.collect_set("item_place").alias("heavy"))
    between = lambda h: F.exists("places", lambda a: (a < h) & F.exists("places", lambda b: (b > h) & (b <= a + window)))
    steady = steady.join(F.broadcast(heavy), ["item_id", "item_key"], "left")
    places = F.array_union("places", F.filter(F.coalesce("heavy", F.array().cast("array<int>")), between))
    covered = steady.select(*copy, "same", F.explode(places).alias("place")).groupBy(*copy)
    covered = covered.agg((F.countDistinct("place") / F.col("item_windows")).alias("coverage"), F.max("same").alias("exact"))
    return covered.where(F.col("coverage") >= share).select("id", "text_key", "item_id", "coverage", "exact")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_leaks(docs, benchmark, id_col, text_col).select(F.col("id").alias("__id"), F.col("text_key").alias("__key"))
    same = F.col(id_col).cast("bigint").eqNullSafe(F.col("__id")) & (F.xxhash64(text_col) == F.col("__key"))
    return docs.join(materialize(found.distinct()), same, "left_anti")


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, with the share of the item found."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "coverage", "exact").distinct()
