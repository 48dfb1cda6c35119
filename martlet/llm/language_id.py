"""Language identification in two steps: the family first, then the language within it.

Texts are described by the byte n-grams of their words. A linear support vector machine for each family
finds the family; inside a family, one for each pair of languages votes. All scores are sums over n-grams, so each distinct word of a
block is scored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.text import as_texts, blocks, map_texts, mix, split_words
from martlet.sources import read_table

# Language codes of each family; a language that stands in none is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi bn mr gu pa ne ur si",
    "semitic": "ar he mt am",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
UNKNOWN = "und"
SLOTS = 4096  # hashed n-grams
SAMPLE = 600  # texts of each language that are learned from
LANGUAGES = 1000  # languages that are learned
SCALE = 30.0


def word_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the n-grams of 2, 3 and 4 bytes of all words, each word between spaces; end of each word's stretch."""
    joined = (" " + " ".join(words.to_pylist()) + " ").encode()
    data = np.concatenate([np.frombuffer(joined, np.uint8), np.zeros(3, np.uint8)]).astype(np.uint64)
    two = data[:-3] << np.uint64(8) | data[1:-2]
    three = two << np.uint64(8) | data[2:-1]
    four = three << np.uint64(8) | data[3:]
    grams = np.stack([mix(g + np.uint64(n << 40)) & np.uint64(SLOTS - 1) for n, g in ((2, two), (3, three), (4, four))])
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    return grams.astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])


def text_vectors(texts: pa.Array) -> np.ndarray:
    """Share of each n-gram slot in each text, times ``SCALE``."""
    out = np.zeros((len(texts), SLOTS), np.float32)
    for i in range(len(texts)):
        codes, _, words = split_words(pc.utf8_lower(texts[i : i + 1]))
        if len(codes):
            grams, ends = word_grams(words)
            counts = np.repeat(np.bincount(codes, minlength=len(words)), np.diff(ends))
            hits = sum(np.bincount(g[: ends[-1]], weights=counts, minlength=SLOTS) for g in grams)
            out[i] = SCALE * hits / hits.sum()
    return out


def train_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, rounds: int = 15) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine for labels -1 and 1 (dual coordinate descent)."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    squares = (x * x).sum(axis=1)
    limit = cost * len(y) / (2.0 * np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum())))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            new = min(max(alpha[i] - (y[i] * (x[i] @ weights) - 1) / squares[i], 0.0), limit[i])
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights[:-1], float(weights[-1])


class LanguageModel:
    """Families and pairs of languages with one linear model each."""

    def __init__(self, x: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        own = np.array([self.languages.index(lang) for lang in languages], int)
        families = [FAMILY_OF.get(lang, lang) for lang in self.languages]
        self.families = sorted(set(families))
        self.family = np.array([self.families.index(f) for f in families], int)
        self.pairs = [(a, b) for a, b in combinations(range(len(self.languages)), 2) if self.family[a] == self.family[b]]
        models = []
        for f in range(len(self.families)):
            models.append(train_svm(x, np.where(self.family[own] == f, 1.0, -1.0)))
        for a, b in self.pairs:
            rows = (own == a) | (own == b)
            models.append(train_svm(x[rows], np.where(own[rows] == a, 1.0, -1.0)))
        self.weights = np.array([w for w, _ in models]).reshape(len(models), SLOTS).T
        self.offsets = np.array([b for _, b in models])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` and 0 for texts without a letter."""
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        codes, offsets, words = split_words(pc.utf8_lower(texts))
        sums = np.zeros((len(texts), len(self.offsets)))
        if len(codes):
            grams, ends = word_grams(words)
            sizes = np.diff(ends)[codes]
            total = np.concatenate([[0], np.cumsum(sizes)])
            length = 3 * np.maximum(total[offsets[1:]] - total[offsets[:-1]], 1)
            for m in range(len(self.offsets)):
                each = np.concatenate([[0], np.cumsum(self.weights[grams, m].sum(axis=0))])
                score = np.concatenate([[0], np.cumsum((each[ends[1:]] - each[ends[:-1]])[codes])])
                sums[:, m] = SCALE * (score[offsets[1:]] - score[offsets[:-1]]) / length
        sums += self.offsets
        family = sums[:, : len(self.families)].argmax(axis=1)
        votes = np.where(self.family[None, :] == family[:, None], 0.0, -np.inf)
        for m, (a, b) in enumerate(self.pairs, len(self.families)):
            win = 1 / (1 + np.exp(-2 * np.clip(sums[:, m], -20, 20)))
            votes[:, a] += np.log(np.maximum(win, 1e-9))
            votes[:, b] += np.log(np.maximum(1 - win, 1e-9))
        best = votes.argmax(axis=1)
        sure = 1 / (1 + np.exp(-2 * np.clip(sums[np.arange(len(texts)), family], -20, 20)))
        score = np.where(lettered, sure * np.exp(votes[np.arange(len(texts)), best]), 0.0)
        return [self.languages[i] if ok else UNKNOWN for i, ok in zip(best, lettered)], np.clip(score, 0, 1)


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample: int = SAMPLE,
    most: int = LANGUAGES,
) -> LanguageModel:
    """Trains on at most ``sample`` whole texts of each language, chosen by a hash of their ids.

    The ``most`` languages with the most rows are learned, at ties the first by name. Rows without an id or a language are left out.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    common = known.groupBy(F.col(lang_col).alias("__lang")).count().orderBy(F.desc("count"), "__lang").limit(most)
    ids = known.select(F.col(lang_col).alias("__lang"), F.col(id_col).alias("__id")).distinct()
    place = F.row_number().over(Window.partitionBy("__lang").orderBy(F.xxhash64("__id"), "__id"))
    chosen = ids.withColumn("__place", place).where(F.col("__place") <= sample).drop("__place")
    chosen = chosen.join(common.select("__lang"), "__lang", "left_semi")
    same = (F.col(id_col) == F.col("__id")) & (F.col(lang_col) == F.col("__lang"))
    rows = known.join(F.broadcast(chosen), same).select(lang_col, text_col)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column(1))
            for a, b in blocks(texts):
                each = [v.tobytes() for v in text_vectors(texts[a:b])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(each, pa.binary())], names=["lang", "v"])

    found = rows.mapInArrow(vectors, "lang STRING, v BINARY").toPandas()
    x = np.frombuffer(b"".join(found["v"]), np.float32).reshape(-1, SLOTS)
    return LanguageModel(x, list(found["lang"]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (0 to 1); ``und`` and 0 for NULL and texts without a letter.

    An input column with the name of a new one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> list:
        names, scores = shared.value.predict(texts)
        return [pa.array(names, pa.string()), scores]

    return map_texts(docs, text_col, "lang_pred STRING, score DOUBLE", predict)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that is never learned from, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id", 4, 2))
    model = learn_languages(docs.where("not held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
