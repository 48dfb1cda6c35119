"""Toxicity scores by compression distance.

Two Zstandard dictionaries are built from labelled texts: one of the words that recur in toxic texts, one of those
that recur in ordinary texts. Each word of a text is a window, compressed with both. The two lengths together are
evidence: labelled texts show how much more often such a pair of lengths occurs in toxic texts. The evidence of all
windows of a text adds up, and labelled texts calibrate how likely a text with that sum is toxic.

Evidence and calibration are learned from texts that were not used for the dictionaries they are measured with.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.language_id import held_out
from martlet.llm.text import map_texts, number_items
from martlet.sources import materialize, read_table

SAMPLE = 2000  # toxic texts that are learned from
ORDINARY = 4  # ordinary texts for each toxic one
PARTS = 4  # each part of the sample is measured with dictionaries of the others
TOXIC_SUPPORT, ORDINARY_SUPPORT = 3, 2  # texts, and different words before it, that a word of a dictionary needs
TOXIC = 0.7
LETTERS = r"[^\p{L}\p{M}]+"  # what separates words
EDGE = "\x01\x02\x03\x04\x05\x06"  # stands around each word, so that whole words match best
TAIL = b" ---------------- "  # the last bytes of a dictionary are not searched
LEAST, SPAN = 15, 20  # compressed lengths are told apart from 15 to 34 bytes
CLEAR = 1.5  # evidence (natural logarithm of the odds) below this is left out as noise
SHORT = 20  # words added to the length of each text, so that one word of a short text does not decide alone


class Dictionaries:
    """A dictionary of toxic and one of ordinary words, with the lengths that windows have under both."""

    def __init__(self, toxic: list[str], ordinary: list[str]):
        self.contents = [EDGE.join(["", *words, ""]).encode() + TAIL for words in (ordinary, toxic)]
        self._start()

    def _start(self):
        # The tree search finds the longest match among any number of words; faster levels give up after a few.
        search = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTULTRA2, window_log=23, hash_log=20, chain_log=21, search_log=12, min_match=3,
            target_length=999, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        raw = zstandard.DICT_TYPE_RAWCONTENT
        self.packers = [
            zstandard.ZstdCompressor(compression_params=search, dict_data=zstandard.ZstdCompressionDict(data, dict_type=raw))
            for data in self.contents
        ]
        self.seen: dict[str, int] = {}

    def __getstate__(self):
        return {"contents": self.contents}

    def __setstate__(self, state):
        self.contents = state["contents"]
        self._start()

    def cell(self, word: str) -> int:
        """Number of the pair of lengths that the word's window has under the ordinary and the toxic dictionary."""
        if (known := self.seen.get(word)) is None:
            window = f"{EDGE}{word}{EDGE}".encode()
            ordinary, toxic = [min(max(len(p.compress(window)) - LEAST, 0), SPAN - 1) for p in self.packers]
            if len(self.seen) > 150_000:
                self.seen.clear()
            self.seen[word] = known = ordinary * SPAN + toxic
        return known

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(rows, cells)``: for each word of ``texts`` the number of its text and of its pair of lengths."""
        codes, offsets, words = number_items(pc.split_pattern_regex(pc.utf8_lower(texts), LETTERS))
        each = np.array([self.cell(w) if w else -1 for w in words.to_pylist()], np.int64)
        rows, cells = np.repeat(np.arange(len(texts)), np.diff(offsets)), each[codes]
        return rows[cells >= 0], cells[cells >= 0]


class ToxicityModel:
    """Dictionaries, the evidence of each pair of lengths, and the chances that go with sums of evidence."""

    def __init__(self, dictionaries: Dictionaries):
        self.dictionaries = dictionaries
        self.evidence = np.zeros(SPAN * SPAN)
        self.steps, self.chances = np.zeros(1), np.zeros(1)

    def fit(self, counts: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Learns evidence and chances from the windows of labelled texts, counted by pair of lengths."""
        by_class = [counts[toxic == label].sum(axis=0) for label in (0, 1)]
        shares = [(found + found.sum() / counts.sum()) / max(1, found.sum()) for found in by_class]
        odds = np.log(shares[1] / shares[0]) if all(x.sum() for x in by_class) else self.evidence
        self.evidence = np.where(odds > CLEAR, odds, 0.0)
        self.calibrate(counts @ self.evidence / np.sqrt(SHORT + counts.sum(axis=1)), toxic, weights)

    def calibrate(self, sums: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> None:
        """Fits chances that never fall with the sum (pool adjacent violators)."""
        pools = []
        for step in np.unique(sums):
            at = sums == step
            pools.append([step, float((weights * toxic)[at].sum()), float(weights[at].sum())])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                _, hits, total = pools.pop()
                pools[-1][1] += hits
                pools[-1][2] += total
        if pools:
            self.steps = np.array([p[0] for p in pools])
            self.chances = np.array([p[1] / p[2] for p in pools])

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, cells = self.dictionaries.windows(texts)
        words = np.bincount(rows, minlength=len(texts))
        sums = np.bincount(rows, weights=self.evidence[cells], minlength=len(texts)) / np.sqrt(SHORT + words)
        return self.chances[np.maximum(np.searchsorted(self.steps, sums, side="right") - 1, 0)]


def _dictionary_words(sample: DataFrame) -> dict[tuple[int, int], list[str]]:
    """The words of both dictionaries by ``(part, toxic)``: those of the sample without that part, or of all of it for part -1.

    A toxic word also needs different words before it, so copies of one text, or one long text, count about once.
    """
    parts = range(-1, PARTS)
    words = F.filter(F.split(F.lower("text"), LETTERS), lambda w: w != "")
    split = sample.select("toxic", "part", words.alias("words"))
    found = split.select("toxic", "part", F.explode(F.array_distinct("words")).alias("word")).groupBy("toxic", "word")
    found = found.agg(*[F.count_if(F.col("part") != p).alias(f"texts{p}") for p in parts])
    needed = F.when(F.col("toxic") == 1, TOXIC_SUPPORT).otherwise(ORDINARY_SUPPORT)
    found = found.where(F.col("texts-1") >= needed)
    pairs = split.where("toxic = 1").withColumn("before", F.concat(F.array(F.lit("")), "words"))
    pairs = pairs.select("part", F.explode(F.arrays_zip("words", "before")).alias("p")).where("p.words is not null")
    pairs = pairs.groupBy(F.col("p.words").alias("word"), F.xxhash64("p.before").alias("before"))
    pairs = pairs.agg(F.bit_or(F.expr("shiftleft(1, part)")).alias("at")).groupBy("word")
    elsewhere = lambda p: F.col("at").bitwiseAND(F.lit(-1 if p < 0 else ~(1 << p))) != 0
    contexts = pairs.agg(*[F.count_if(elsewhere(p)).alias(f"contexts{p}") for p in parts]).withColumn("toxic", F.lit(1))
    table = found.join(contexts, ["toxic", "word"], "left").toPandas()
    out = {}
    for label, least in ((0, ORDINARY_SUPPORT), (1, TOXIC_SUPPORT)):
        own = table[table["toxic"] == label]
        for p in parts:
            support = own[[f"texts{p}", f"contexts{p}"]].min(axis=1)  # ordinary words have no contexts
            kept = own.assign(support=support)[support >= least]
            out[p, label] = list(kept.sort_values(["support", "word"])["word"])
    return out


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Trains on at most ``sample`` toxic and four times as many ordinary whole texts, chosen by a hash of their ids.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with NULLs are left out and an
    id with both labels counts as toxic. Without texts of both classes every score is 0.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    pick = lambda label, n: known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    ordinary = ORDINARY * min(sample, totals.get(1, 0))
    chosen = pick(0, ordinary).unionByName(pick(1, sample)).withColumnRenamed("doc_id", "id")
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(PARTS)).cast("int")
    texts = materialize(texts.select("id", F.col("toxic").cast("int").alias("toxic"), part.alias("part"), "text"))
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(Dictionaries([], []))
    words = _dictionary_words(texts)
    model = ToxicityModel(Dictionaries(words[-1, 1], words[-1, 0]))

    def measured(part: int) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(Dictionaries(words[part, 1], words[part, 0]))

        def count(block: pa.Array) -> list:
            rows, cells = shared.value.windows(block)
            counts = np.bincount(rows * SPAN * SPAN + cells, minlength=len(block) * SPAN * SPAN)
            return [pa.array([x.tobytes() for x in counts.astype(np.int32).reshape(len(block), -1)], pa.binary())]

        return map_texts(texts.where(F.col("part") == part), "text", "counts BINARY", count, keep=["toxic"])

    marked = reduce(DataFrame.unionByName, map(measured, range(PARTS))).toPandas()
    counts = np.frombuffer(b"".join(marked["counts"]), np.int32).reshape(-1, SPAN * SPAN)
    toxic = marked["toxic"].to_numpy()
    each = {label: totals.get(label, 0) / sizes[label] for label in (0, 1)}
    model.fit(counts, toxic, np.where(toxic > 0, each[1], each[0]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Adds ``score``, the chance (0 to 1) that a text is toxic, and ``predicted``: 1 from 0.7 on.

    NULL and empty texts get the score of texts without any evidence. An input column with the
    name of a new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list:
        scores = shared.value.score(texts)
        return [scores, pa.array(scores >= TOXIC).cast(pa.int32())]

    return map_texts(docs, text_col, "score DOUBLE, predicted INT", score)


def train_on_tables(spark, tables_dir: str, docs: DataFrame | None = None) -> ToxicityModel:
    """Model from the labelled documents of ``tables_dir``; a third of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents") if docs is None else docs
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 3, 1))
    return learn_toxicity(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "text")
    found = score_toxicity(docs, train_on_tables(spark, tables_dir))
    return found.select("doc_id", "held_out", "score", "predicted")
