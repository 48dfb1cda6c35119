"""Corpus operators against brute force, exact round trips and library encoders, on small rows.

All texts are made up for the tests. Every table has odd rows: NULL, empty and blank texts, repeated rows, a repeated id,
a missing id, and columns named like the results.
"""

import base64
import os
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from martlet.llm import byte_bpe, decontamination, exact_dedup, html_text, language_id, near_dedup, substring_dedup
from martlet.llm import token_files, toxicity, url_filters
from martlet.llm.text import encode_texts

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdeé") for _ in range(RNG.randint(1, 6))) for _ in range(400)]
SCHEMA = "doc_id BIGINT, text STRING, kept STRING, n_words STRING, score STRING, keep_id STRING, n_tokens STRING"


def prose(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def sample():
    shared, periodic = prose(70), "x y " * 60
    texts = [prose(120), shared + " " + prose(30), prose(20) + "\n" + shared, periodic, "z " + periodic, "a " * 130, "a " * 90]
    base = prose(100).split()
    for _ in range(8):
        near = list(base)
        near[RNG.randrange(100)] = "changed"
        texts.append("  ".join(near))
    texts += [texts[0], texts[0].replace(" ", "\t"), None, "", " \n", None, "word", "Word", "\x1c\x85", prose(3000)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[1], (5, "another text under a repeated id"), (None, texts[0]), (None, "no id")]
    return rows


ROWS = sample()


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame([(*r, *["?"] * 5) for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().split()


def test_words_of_repeated_windows_go(docs, nothing):
    window, first = 50, {}
    order = lambda i: i if i is not None else 1 << 62
    for i, text in ROWS:
        w = words_of(text)
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(order(i), first.get(key, 1 << 62))
    expected = Counter()
    for i, text in ROWS:
        w = words_of(text)
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < order(i) for j in range(k, k + window)}
        expected[i, b" ".join(x for j, x in enumerate(w) if j not in gone).decode(), len(w), len(gone)] += 1
    found = substring_dedup.remove_repeats(docs).select("doc_id", "kept_text", "n_words", "n_removed").collect()
    assert Counter(map(tuple, found)) == expected
    assert any(r.n_removed for r in found)
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_exact_copies_keep_the_smallest_id(docs, nothing):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter()
    for ids in groups.values():
        keep = min((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep) for i in ids)
    found = exact_dedup.group_copies(docs).drop("text_sha256").collect()
    assert Counter(map(tuple, found)) == expected
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.group_copies(nothing).count() == exact_dedup.drop_copies(nothing).count() == 0


def test_near_copies_form_the_components_of_all_similar_pairs(docs, nothing):
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for _, text in ROWS:
        w = (text or "").encode().translate(lower).split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(ROWS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = lambda g: min((ROWS[k][0] for k in range(len(ROWS)) if group[k] == g and ROWS[k][0] is not None), default=None)
    expected = Counter((ROWS[k][0], len(sets[k]), least(group[k]), ROWS[k][0] == least(group[k])) for k in range(len(ROWS)))
    assert Counter(map(tuple, near_dedup.near_groups(docs).collect())) == expected
    assert near_dedup.near_groups(nothing).count() == 0
    assert near_dedup.drop_near_copies(docs, words=5).columns == docs.columns


def test_near_copies_are_told_apart_by_id_and_text(spark):
    base = prose(200)
    near = base + " changed"
    rows = [(1, base), (None, near), (None, prose(90)), (None, prose(80)), (3, near), (3, prose(70)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    found = near_dedup.drop_near_copies(docs).collect()
    assert Counter(map(tuple, found)) == Counter(r for r in rows if r[1] != near)


def odd_texts():
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "7", "é", " ", "　", "!", "\0", "\x1c", "漢字", "\x85", "🙂", " x"]
    return ["".join(RNG.choice(parts) for _ in range(RNG.randint(0, 60))) for _ in range(3000)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text():
    tiktoken = pytest.importorskip("tiktoken")
    lines = byte_bpe.read_ranks()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe, texts = byte_bpe.codec(lines), odd_texts() + ["ab" * 5000]
    ids, bounds = bpe.encode(pa.array(texts, pa.large_string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text)
    assert bpe.decode(ids) == "".join(texts).encode()


def test_texts_without_repeats_are_not_shuffled(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(60))) for i in reversed(range(200))]
    copies = [(i + 200, text) for i, text in texts[-5:]]
    docs = spark.createDataFrame(texts + copies, "doc_id INT, text STRING").coalesce(1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        removed = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert removed == {i: 60 * (i >= 200) for i in range(205)}
    assert [i for i in removed if i < 200] == [i for i, _ in texts]  # a shuffle and its sort would change the order


def test_encoded_rows_keep_other_columns(docs, nothing):
    found = byte_bpe.encode_documents(docs).select("doc_id", "text", "decoded", "kept").collect()
    assert len(found) == len(ROWS)
    assert all((r.text or "").encode() == r.decoded and r.kept == "?" for r in found)
    assert byte_bpe.encode_documents(nothing).count() == 0


def test_token_files_give_back_all_documents_in_order(spark, docs, nothing, scratch_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    token_files.write_token_files(docs, f"{scratch_dir}/a")
    found = token_files.read_token_files(spark, f"{scratch_dir}/a").orderBy("start").collect()
    ids = [np.frombuffer(r.token_ids, "<u4").tolist() for r in found]
    texts = Counter((i, t or "") for i, t in ROWS)
    assert Counter((r.doc_id, tokenizer.decode(x[:-1], skip_special_tokens=False)) for r, x in zip(found, ids)) == texts
    assert [r.start for r in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.doc_id for r in found] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    token_files.write_token_files(nothing, f"{scratch_dir}/b")
    assert token_files.read_token_files(spark, f"{scratch_dir}/b").count() == 0


@pytest.mark.parametrize("kept", [0, 5, 100])
def test_pieces_are_encoded_once_while_they_are_kept(kept):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        encoder = token_files.JoinedEncoder(file.read(), kept)
    encode, seen = encoder.encode, []
    encoder.encode = lambda pieces: seen.append(pieces.to_pylist()) or encode(pieces)
    for words in (["The", " cat", " sat"], [" sat", " on", "The", " mat,"], [" mat,", " cat", " \n"], [" cat"]):
        ids, starts = encoder.lookup(pa.array(words))
        each = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == each
    if kept:
        assert seen == [["The", " cat", " sat"], [" on", " mat,"], [" \n"], []]
    else:
        assert [len(pieces) for pieces in seen] == [3, 4, 3, 1]


def test_common_pieces_reach_the_tokenizer_as_one_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        encoder = token_files.JoinedEncoder(file.read())
    tokenizer, held = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            held.append(tracemalloc.get_traced_memory()[0])
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    words = [f" w{i}" for i in range(20_000)] + [" end\u2003", "\u00a0", " ", "x"]
    pieces = pa.array(words, pa.large_string())
    tracemalloc.start()
    try:
        ids, starts = encoder.encode(pieces)
    finally:
        tracemalloc.stop()
    assert held[0] < 500_000  # a string for each piece takes over a million bytes
    for i in [*range(0, 20_000, 500), *range(20_000, len(words))]:
        assert ids[starts[i] : starts[i + 1]].tolist() == tokenizer.encode(words[i], add_special_tokens=False).ids


def test_words_are_encoded_once_whatever_punctuation_follows():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        encoder = token_files.WordEncoder(file.read())
    encode, seen = encoder.words.encode, []
    encoder.words.encode = lambda words: seen.extend(words.to_pylist()) or encode(words)
    tokenizer = encoder.words.tokenizer
    for pieces in ([" cat", " cat,", " cat.\nThe", "The"], [" cat!!", " é.\n\nThe", " cat's", " cat\nThe"], [" é", " \nThe", "", "."]):
        ids, starts = encoder.lookup(pa.array(pieces, pa.large_string()))
        each = [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == each
    assert len(seen) == len(set(seen))
    assert [w for w in seen if "cat" in w] == [" cat", " cat's"]  # an apostrophe may belong to the word
    assert [w for w in seen if "é" in w] == [" é"]


def test_cut_texts_have_the_tokens_of_whole_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)) as file:
        encoder = token_files.WordEncoder(file.read())
    parts = [*"  \n\nabéß世😀'.,$9\0\t\x1c\x85”\u0301\u00a0\u2003\u3000", "'s", "<|endoftext|>"]
    texts = ["".join(RNG.choices(parts, k=RNG.randrange(12))) for _ in range(20_000)]
    every = map(chr, [*range(0xD800), *range(0xE000, 0x110000)])
    texts += ["", *(f"{c}.\n{c}" for c in every if c.isalpha())]
    ids, bounds = encode_texts(pa.array(["left out ", *texts], pa.large_string())[1:], encoder)
    each = encoder.words.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert all(ids[a:b].tolist() == x.ids for a, b, x in zip(bounds[:-1], bounds[1:], each))


def test_packed_codes_follow_each_other_bit_by_bit():
    counts = np.array([1, 1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 8192, 16384, 32768])
    book = token_files.Codebook(np.arange(len(counts)), token_files.code_lengths(counts, 16))
    for n in (0, 1, 2, 9, 700):
        ids = np.array([RNG.randrange(len(counts)) for _ in range(n)], np.int64)
        bits = "".join(f"{book.code[i]:0{book.bits[i]}b}" for i in ids)
        stream, points = book.encode(ids)
        assert "".join(f"{x:08b}" for x in stream) == bits + "0" * (-len(bits) % 8)
        assert points.tolist() == [int(book.bits[ids[:k]].sum()) for k in range(0, n, token_files.STRIDE)]


def test_code_lengths_are_optimal_and_limited():
    lengths = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16]), 16)
    assert sorted(lengths.tolist()) == [1, 2, 3, 4, 5, 5]
    short = token_files.code_lengths(2 ** np.arange(20), 6)
    assert short.max() <= 6 and sum(2.0**-short) <= 1


def test_reparameterised_items_are_found_only_with_consistent_slots(spark):
    item = "If Anna buys {0} apples for {1} dollars each and sells {0} of them to Bob how much money is left in her purse?"
    items = spark.createDataFrame([(9, item.format(3, 4)), (10, None), (11, "short")], "item_id INT, text STRING")
    other = item.replace("Anna", "Carl").format(7, 9)
    rows = [(1, "zz yy. " + item.format(3, 4)), (2, other), (3, other.replace("sells 7", "sells 8")), (4, None), (5, ""), (2, "fine")]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING")
    found = decontamination.find_leaks(docs, items).collect()
    assert sorted((r.id, r.item_id, r.exact) for r in found) == [(1, 9, True), (2, 9, False)]
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 4, 5]
    assert decontamination.drop_leaks(docs, items.limit(0)).count() == len(rows)


def leaks(spark, items, docs):
    """``{(doc, item)}`` found among lists of texts."""
    items = spark.createDataFrame(list(enumerate(items)), "item_id INT, text STRING")
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id INT, text STRING")
    return {(r.id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()}


def test_items_with_names_at_sentence_starts_are_found(spark):
    item = "{0} has {1} apples. {0} buys {2} more apples. How many apples does {0} have now?"
    pupil = "{0} reads {1} pages a day. {0} started on a Monday. When will the book of {2} pages be finished?"
    docs = [item.format("Anna", 8, 9), item.format("Tom", 3, 4), item.format("Anna", 8, 9).replace("Anna have", "Carl have")]
    docs += [pupil.format("Eve", 7, 210), "Tom has a dog. How many dogs does Anna have now?"]
    found = leaks(spark, [item.format("Tom", 3, 4), pupil.format("Bob", 20, 300)], docs)
    assert found == {(0, 0), (1, 0), (3, 1)}


def test_items_of_numbers_names_or_few_words_are_found_word_for_word(spark):
    items = ["12 + 35 + 7 + 81 + 46 = 181", "Paris London Rome Madrid Vienna Oslo Bern", "Who wrote Hamlet?", "The sum of these is 5 6 7 8 9 10 11 12"]
    docs = ["so: " + items[0], "12 + 35 + 7 + 80 + 46 = 180", "trains to " + items[1] + " run daily", "Good. " + items[2] + " I forgot."]
    docs += ["the man who wrote Hamlet and more", "The sum of these is a secret", "See " + items[3]]
    assert leaks(spark, items, docs) == {(0, 0), (2, 1), (3, 2), (6, 3)}


PAGE = """<html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie notice">We use cookies</div><article><h1>Title &amp; more</h1><p>First  block<br>goes on<p>Second <b>one</b>
<form><input>Name</form><ul><li>item<li>next</ul><div class="comments">I like it</div></article><aside>See also</aside><footer>&copy;</footer>"""


def test_article_text_leaves_out_everything_around_it(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>unclosed <b>text"), (5, "<nav>only a menu</nav>")]
    found = html_text.extract_texts(spark.createDataFrame(rows, "page_id INT, html STRING")).collect()
    expected = {1: "Title & more\nFirst block goes on\nSecond one\nitem\nnext", 2: "", 3: "", 4: "unclosed text", 5: ""}
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)


MENU = "<ul>" + "".join(f"<li><a href=/{i}>Section {i}</a></li>" for i in range(8)) + "</ul>"
STORY = ["The title", prose(60), "Short one.", prose(80), prose(70)]


@pytest.mark.parametrize(
    "page",
    [
        "{menu}<div>We use cookies.</div><div>{story}</div><p>Buy shoes now!</p>",
        "{menu}<div>We use cookies.</div>{story}<p>Buy shoes now!</p>",
        "<div>{menu}<p>We use cookies.</p><div><div>{story}{menu}</div></div></div><div>Buy shoes now!</div>",
    ],
)
def test_density_alone_finds_the_article(page):
    story = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*STORY)
    assert html_text.main_text(page.format(menu=MENU, story=story)).split("\n") == STORY


def test_class_words_and_forms_do_not_remove_the_article():
    story = "".join(f"<p>{x}</p>" for x in STORY)
    for start, end in (
        ("<div class='has-sidebar'>", "</div>"), ("<div class='post category-social'>", "</div>"),
        ("<article class='post comments-open'>", "</article>"), ("<form>", "</form>"),
    ):
        page = f"{start}{MENU}<div>{story}</div><div class=sidebar>See also</div>{end}"
        assert html_text.main_text(page).split("\n") == STORY


def test_reader_comments_go_however_long_they_are():
    story, remark = "".join(f"<p>{x}</p>" for x in STORY), "".join(f"<p>{prose(90)}</p>" for _ in range(9))
    for block in (f"<div class='comments'>{remark}</div>", f"<ol class='comment-list'><li class=comment><article>{remark}</article></ol>"):
        for page in (f"<article>{story}{block}</article>", f"<article>{story}</article>{block}"):
            assert html_text.main_text(page).split("\n") == STORY


def test_broken_pages_take_time_in_proportion_to_their_length():
    story = f"<article><h1>{STORY[1]}</h1></article>"
    start = time.process_time()
    for page in (story + "<a " * 200_000, story + "<b>" * 100_000 + "</i>" * 100_000, story + "<" * 200_000, "<b>" * 50_000 + "<p>x</i>" * 50_000):
        html_text.main_text(page)
    assert html_text.main_text(story + "<a " * 10) == STORY[1]
    assert time.process_time() - start < 20


def test_longest_fitting_url_rule_decides(spark):
    urls = {
        "http://www.Example.ORG/es/1?x": ("example.org/es/", "block"), "https://example.org/en/12": ("example.org/en/1", "block"),
        "https://example.org/en/2": ("org/", "allow"), "http://a.com/de/": ("com/de/", "block"), "http://org": (None, "allow"),
        "http://notexample.org/es/": ("org/", "allow"), "http://a.com/DE/": (None, "allow"), "no scheme": (None, "allow"), None: (None, "allow"),
    }
    rows = [(u, "old") for u in urls] * 2
    found = url_filters.judge_urls(spark.createDataFrame(rows, "url STRING, rule STRING")).collect()
    assert Counter((r.url, r.rule, r.verdict) for r in found) == Counter((u, *v) for u, v in urls.items() for _ in range(2))
    star = url_filters.judge_urls(spark.createDataFrame(rows, "url STRING, rule STRING"), rules=[("org/*/1", "block")])
    assert {r.url for r in star.where("verdict = 'block'").collect()} == {"http://www.Example.ORG/es/1?x"} | {"https://example.org/en/12"}


def test_languages_of_held_out_documents(spark, tables_dir, nothing):
    found = language_id.document_languages(spark, tables_dir)
    truth = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang")
    held = found.join(truth, "doc_id").where("held_out and lang is not null and lang_pred != 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in held) > 0.97 * len(held) > 0
    model = language_id.learn_languages(spark.createDataFrame([], "doc_id INT, text STRING, lang STRING"))
    assert language_id.identify_languages(nothing, model).count() == 0
    assert model.predict(pa.array(["text"], pa.large_string()))[0] == ["und"]


def test_toxic_words_raise_the_score(spark):
    toxic = ["blorgface", "snarkpuss", "grumbletwit"]  # made-up insults
    rows = []
    for i in range(240):
        text = prose(40).split()
        if i % 4 == 0:
            text[RNG.randrange(40)] = RNG.choice(toxic)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id INT, text STRING, toxic INT")
    model = toxicity.learn_toxicity(frame.where("doc_id < 160"), frame.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(frame.where("doc_id >= 160"), model).collect()
    assert all(r.predicted == r.toxic for r in found)
    odd = pa.array(["", "   ", "!!!", "Snarkpuss!"], pa.large_string())
    assert (model.score(odd) >= toxicity.TOXIC).tolist() == [False, False, False, True]
    empty = toxicity.learn_toxicity(frame.limit(0), frame.select("doc_id", "toxic"))
    assert empty.score(odd).tolist() == [0, 0, 0, 0]


def test_weak_evidence_adds_up_in_a_small_language(spark):
    """Made-up insults of a small second language: each is rare, several stand in a toxic text."""
    insults = ["zz" + w for w in dict.fromkeys(WORDS) if len(w) > 3][:15]
    rows = []
    for i in range(400):
        text, toxic = prose(60).split(), int(i % 5 == 0)
        if i % 2 == 0:
            text = ["".join(reversed(w)) + "o" for w in text]
        for _ in range(4 * toxic):
            text[RNG.randrange(60)] = RNG.choice(insults)
        rows.append((i, " ".join(text), toxic))
    frame = spark.createDataFrame(rows, "doc_id INT, text STRING, toxic INT")
    model = toxicity.learn_toxicity(frame.where("doc_id < 300"), frame.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(frame.where("doc_id >= 300").withColumn("Score", F.lit("?")), model)
    assert found.columns == ["doc_id", "text", "toxic", "score", "predicted"]
    found = found.collect()
    assert sum(r.predicted for r in found if r.toxic) >= 0.9 * sum(r.toxic for r in found)
    assert not any(r.predicted for r in found if not r.toxic)


def test_null_texts_and_the_choice_of_languages(spark):
    rows = [(i, prose(30), "aa") for i in range(40)] + [(100 + i, "xyz wvu " * (5 + i), "bb") for i in range(30)]
    rows += [(200, "rare rarely", "cc"), (201, None, "aa"), (None, "no id", "dd"), (202, "no language", None)]
    frame = spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING")
    assert language_id.learn_languages(frame).languages == ["aa", "bb", "cc"]
    model = language_id.learn_languages(frame, most=2, sample=20)
    assert model.languages == ["aa", "bb"]
    found = language_id.identify_languages(frame, model).collect()
    assert all(r.lang_pred == r.lang for r in found if r.lang in ("aa", "bb") and r.text)
    assert [(r.lang_pred, r.score) for r in found if r.text is None] == [("und", 0.0)]
    assert language_id.learn_languages(frame.limit(0)).languages == []


def test_pipeline_stages_keep_the_columns_and_clean_documents(spark, tables_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = docs.count()
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "exact_dedup", "near_dedup", "decontamination", "tokens"]
    result = corpus_pipeline.run(spark, tables_dir)
    assert 0.7 * rows < result.count() < rows
    assert result.select("doc_id").distinct().count() == result.count()


def test_index_keys_join_similar_sets_and_seldom_others():
    draw = np.random.default_rng(5)
    sets = lambda rows: near_dedup.index_keys(np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows[:-1]]))
    words = draw.integers(1, 2**63, 1100, dtype=np.uint64)
    unlike = np.sort(sets([draw.choice(words, 200, replace=False) for _ in range(400)]), axis=None)  # about a tenth in common
    assert (unlike[1:] == unlike[:-1]).sum() < 100
    for _ in range(100):
        some = draw.integers(1, 2**63, 200, dtype=np.uint64)
        a, b = sets([some[:180], some[20:]])  # 160 of 200
        assert set(a) & set(b)
