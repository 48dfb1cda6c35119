"""Token alignment against a brute-force version on made-up texts, odd ones included."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from martlet.llm import token_alignment

RNG = random.Random(3)
PARTS = ["a", "B", " ", "  ", "\n", "\t", "'s", "7", "é", "　", "!", "\0", "漢字", "🙂", " x", "<s>", "<0x41>", "<|endoftext|>", "hello", "ing"]


def align_slowly(text, byte_level, pieces):
    """``(ids of A, ids of B, groups, links)`` by comparing every token of A with every token of B."""
    alphabet = {c: b for b, c in enumerate(byte_characters())}
    a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
    b = pieces.encode(text) if text else []
    spelled_a = [bytes(alphabet[c] for c in byte_level.id_to_token(i)) for i in a]
    names = [pieces.id_to_piece(i) for i in b]
    spelled_b = [bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
    if not (b"".join(spelled_a) == b"".join(spelled_b) == (" " + (text or "")).encode()):
        return [], [], "", []
    ends_a, ends_b = np.cumsum([len(x) for x in spelled_a]).tolist(), np.cumsum([len(x) for x in spelled_b]).tolist()
    links = [
        (a[i], b[j])
        for i, e in enumerate(ends_a)
        for j, f in enumerate(ends_b)
        if e - len(spelled_a[i]) < f and f - len(spelled_b[j]) < e
    ]
    groups, before = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        inside = [",".join(str(i) for i, e in zip(ids, ends) if before < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))]
        groups.append("|".join(inside))
        before = end
    return a, b, ";".join(groups), links


def byte_characters():
    """The character that a byte-level vocabulary writes for each byte."""
    visible = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


@pytest.fixture(scope="module")
def libraries():
    sentencepiece = pytest.importorskip("sentencepiece")
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, token_alignment.TOKENIZER_FILE))
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_MODEL))


def test_groups_links_and_counts_equal_the_slow_version(spark, libraries):
    texts = ["".join(RNG.choice(PARTS) for _ in range(RNG.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " ", "  ", "a ▁ b", "ab" * 3000, texts[0], texts[0]]
    expected = [align_slowly(t, *libraries) for t in texts]
    held = Counter(pair for *_, links in expected for pair in set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    rows = [(i % 300 or None, t, "old") for i, t in enumerate(texts)]  # missing and repeated ids
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_a STRING").repartition(3)
    found = token_alignment.score_links(token_alignment.align_tokens(docs)).collect()
    want = Counter(
        (i, len(a), len(b), groups.count(";") + bool(groups), len(links), groups,
         sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links))
        for (i, *_), (a, b, groups, links) in zip(rows, expected)
    )
    assert Counter(map(tuple, found)) == want
    assert sum(r.n_a == 0 for r in found) >= 3 and max(r.n_a for r in found) > 500


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id STRING, text STRING")
    assert token_alignment.score_links(token_alignment.align_tokens(docs)).count() == 0


@pytest.mark.parametrize("steps", [1, 2, 7, 64])
def test_pieces_of_any_length_give_the_same_merge(steps):
    rng = np.random.default_rng(5)
    for size in (1, 2, 30, 300):
        a = np.unique(np.append(rng.integers(1, 2 * size + 1, size), 2 * size + 1))
        b = np.unique(np.append(rng.integers(1, 2 * size + 1, size // 2), 2 * size + 1))
        start_a, start_b = np.append(0, a[:-1]), np.append(0, b[:-1])
        links = [(i, j) for i in range(len(a)) for j in range(len(b)) if start_a[i] < b[j] and start_b[j] < a[i]]
        common = np.intersect1d(a, b)
        link_a, link_b, end_a, end_b = token_alignment.merge_path(a, b, steps)
        assert list(zip(link_a, link_b)) == links
        assert end_a.tolist() == (np.searchsorted(a, common) + 1).tolist()
        assert end_b.tolist() == (np.searchsorted(b, common) + 1).tolist()
