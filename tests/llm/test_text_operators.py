"""Text operators against plain definitions, on small texts made up for the tests."""

import hashlib
import os
import random
import re
import textwrap
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tideflow.llm import (chunked_bpe, html_text, license_scan, ngram_join, packing, queries, range_coder,
                          suffix_dedup, token_store, toxicity)
from tideflow.llm import components as components_of
from tideflow.llm.common import stored

TEXTS = "doc_id BIGINT, text STRING, source STRING, kept STRING, score INT"  # the last two clash with result names


def _texts(spark, texts):
    return spark.createDataFrame([(i, t, "s", "x", 1) for i, t in texts], TEXTS).repartition(3)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _near_copies(seed=3, n=60):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([3, 12, 60, 200])) for _ in range(6)]
    out = []
    for i in range(n):
        t = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            t[rng.randrange(len(t))] = rng.choice(words)
        out.append((i, " ".join(t)))
    return [*out, (90, None), (91, ""), (92, " \n"), (93, "Word"), (94, "word"), (95, "one two"), (96, "x " * 3000)]


def _groups(texts, words, percent):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_of_every_size_share_a_key(percent):
    rng = np.random.default_rng(percent)
    for size in [3, 20, 150, 216, 230, 300, 437, 500, 706, 882, 1100, 1300, 1656, 2500, 9000]:
        for one_sided in (True, False):
            union = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
            rng.shuffle(union)
            both = -(-len(union) * percent // 100)  # as little overlap as a link allows
            cut = len(union) if one_sided else both + (len(union) - both) // 2
            a, b = np.sort(union[:cut]), np.sort(np.concatenate([union[:both], union[cut:]]))
            keys = ngram_join.block_keys(a, percent)
            assert np.intersect1d(keys, ngram_join.block_keys(b, percent)).size or len(a) == len(b) == both
            assert len(keys) <= 250


def test_similar_texts_equal_all_pairs(spark):
    texts = _near_copies()
    got = ngram_join.similar_texts(_texts(spark, texts), words=3, percent=90).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == _groups(texts, 3, 90)


def test_repeated_rows_do_not_hide_links(spark):
    # Two texts that link with each other only through differences that they share from a third.
    rng = random.Random(8)
    common = [f"c{i}" for i in range(870)]
    shared, own = ([f"{k}{i}" for i in range(130)] for k in "st")
    hub = common + own
    texts = [(1, hub), (2, common[:-50] + shared + [f"x{i}" for i in range(50)]),
             (3, common[:-50] + shared + [f"y{i}" for i in range(50)])]
    texts = [(i, " ".join(rng.sample(t, len(t)))) for i, t in texts]
    want = _groups(texts, 1, 80)
    rows = ngram_join.similar_texts(_texts(spark, texts * 4), words=1, percent=80).collect()
    assert len(rows) == 12 and {r[0]: (r[1], r[2]) for r in rows} == want


def test_texts_that_share_an_id(spark):
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(40)) for k in "abcd")
    docs = _texts(spark, [(5, a), (5, b), (5, c), (5, c), (5, None), (3, c + " more"), (8, d), (None, d), (None, d)])
    named = {(r[0], r[2]) for r in ngram_join.similar_texts(docs, words=5, percent=80).where("n_shingles > 0").collect()}
    assert named == {(5, 3), (3, 3), (8, 8), (None, None)}
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept) == [
        (0, d), (0, d), (3, c + " more"), (5, ""), (5, a), (5, b), (8, d)]


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(200, i) for i in range(201, 220)] + [(7, 7)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    want = {n: n for pair in links for n in pair}
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    got = components_of.components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()
    assert sorted(map(tuple, got)) == sorted((n, c) for n, c in want.items() if n != c)


def test_settled_components_take_no_round(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components_of, "stored", lambda df, purpose: tables.append(purpose) or stored(df, purpose))
    got = components_of.components(spark.createDataFrame([(1, i) for i in range(2, 9)], "a BIGINT, b BIGINT")).collect()
    assert sorted(map(tuple, got)) == [(i, 1) for i in range(2, 9)] and len(tables) == 1


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().iterator()
        names = set()
        while files.hasNext():
            names.add(files.next().getName())
        return {n for n in names if n.startswith("shuffle_")}

    before = shuffled()
    table = stored(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:  # they are removed in the background
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000


def test_similar_texts_of_an_empty_table(spark):
    assert ngram_join.similar_texts(_texts(spark, [])).count() == 0


@pytest.mark.parametrize("most", [1 << 20, 100])
def test_repeated_strings_are_removed(spark, most):
    rng, length = random.Random(5), 30
    passage = "".join(rng.choices("abcdé ", k=90))
    texts = [(i, "".join(rng.choices("abcdefgh é", k=50)) + passage[rng.randrange(40):] + str(i)) for i in range(25)]
    texts += [(30, "ab" * 60), (31, None), (32, ""), (33, "short"), (34, texts[0][1]), (34, texts[0][1])]
    raw = [(t or "").encode() for _, t in texts]
    seen = {}
    for r in raw:
        for k in range(len(r) - length + 1):
            seen[r[k:k + length]] = seen.get(r[k:k + length], 0) + 1
    want = []
    for r in raw:
        gone = {j for k in range(len(r) - length + 1) if seen[r[k:k + length]] > 1 for j in range(k, k + length)}
        want.append(bytes(b for j, b in enumerate(r) if j not in gone))
    got = suffix_dedup.without_repeats(_texts(spark, texts), length=length, bucket_bytes=most).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in got) == sorted((i, w) for (i, _), w in zip(texts, want))


def test_bpe_equals_the_library(spark):
    rng = random.Random(1)
    texts = ["", None, " a  b\n\n c ", "don't <|endoftext|> stop", "日本 語　か é", "x" * 5000, "\x1c a\xa0b", "word " * 900]
    texts += ["".join(rng.choices("ab .,'\n\t 1é日", k=1500)) for _ in range(10)]
    path = _vocabulary("byte_bpe_50k.json")
    docs = chunked_bpe.decode(chunked_bpe.encode(_texts(spark, enumerate(texts)), path), path)
    library = Tokenizer.from_file(path)
    for r in docs.collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_all_ids(spark, scratch):
    texts = [(3, "The cat sat. THE CAT sat!"), (1, None), (2, ""), (7, "naïve Σ ΑΣ 12 " * 700), (None, "no id")]
    path, vocabulary = os.path.join(scratch, "ids"), _vocabulary("word_bpe_49k.json")
    token_store.write(_texts(spark, texts), path, vocabulary, end_id=1)
    rows = sorted(token_store.read(spark, path).collect(), key=lambda r: r["start"])
    library, at = Tokenizer.from_file(vocabulary), 0
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 7]
    for r in rows:
        ids = [*library.encode(dict(texts)[r["doc_id"]] or "", add_special_tokens=False).ids, 1]
        assert r["start"] == at and bytes(r["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        at += len(ids)


def test_a_damaged_block_is_noticed():
    (block,) = range_coder.encode(np.arange(500) % 40, 50)
    data = bytearray(block["data"])
    data[9] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode([block | {"data": bytes(data)}], 50)


def test_packing_keeps_everything_and_parts_copies(spark):
    rng = random.Random(2)
    texts = [(i, "x" * rng.choice([0, 5, 40, 99, 100, 250])) for i in range(300)] + [(900, None)]
    rows = packing.pack(_texts(spark, texts), F.length("text"), 100, cluster=F.length("text"), group_rows=100).collect()
    sizes, used, members = {}, {}, {}
    for r in rows:
        sizes[r["doc_id"]] = sizes.get(r["doc_id"], 0) + r["length"]
        used.setdefault((r["group"], r["sequence"]), []).append((r["offset"], r["offset"] + r["length"]))
        if r["doc_id"] != 900:  # a null is a copy of nothing
            members.setdefault((r["group"], r["sequence"]), []).append(len(dict(texts)[r["doc_id"]]))
    assert sizes == {i: len(t or "") for i, t in texts}
    for spans in used.values():
        spans.sort()
        assert spans[-1][1] <= 100 and all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))
    assert all(len(m) == len(set(m)) for m in members.values())


def test_packing_takes_the_tightest_compatible_sequence():
    rng = random.Random(4)
    for _ in range(20):
        open_, held = packing.Sequences(100, 0.5), []  # held: room, length by source, clusters
        for length in sorted((rng.randint(0, 60) for _ in range(150)), reverse=True):
            source, cluster = rng.choice([0, 1, 2, 4]), rng.choice([0, 0, 1, 2, 4, 8])
            fits = [(room, i) for i, (room, used, clusters) in enumerate(held)
                    if room and room >= length and not (source and used.get(source, 0) >= 50) and not clusters & cluster]
            want = min(fits)[1] if fits else len(held)
            assert open_.place(length, source, cluster) == (want, 100 - held[want][0] if fits else 0)
            if not fits:
                held.append([100, {}, 0])
            held[want][0] -= length
            held[want][1][source] = held[want][1].get(source, 0) + length
            held[want][2] |= cluster


def test_short_texts_of_one_source_fill_half_a_sequence():
    rows = [(i, 1, "s", None) for i in range(1000)]
    assert len({r[0] for r in packing.fill(rows, 100, 0.5)}) == 20


def test_license_notices_with_their_differences(spark):
    texts = [(1, "intro\nAll of this is licensed under the Apache License, Version 1.1. Enjoy."), (2, "a license to cook"),
             (3, None), (4, "Released under the MIT License.")]
    got = {r["doc_id"]: r for r in license_scan.notices(_texts(spark, texts)).collect()}
    assert set(got) == {1, 4} and got[4]["license"] == "MIT" and got[4]["differences"] == []
    assert got[1]["license"] == "Apache-2.0" and got[1]["differences"] == ["2.0 > 1.1"]


def test_near_copies_are_packed_apart(spark, scratch):
    texts = [(i, " ".join([*(f"{i % 4}w{k}" for k in range(60)), f"end{i}"])) for i in range(24)] + [(50, None), (51, " ")]
    _texts(spark, texts).write.parquet(os.path.join(scratch, "documents.parquet"))
    rows = queries.packed_sequences(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == [i for i, _ in texts]
    held = [(r["group"], r["sequence"], r["doc_id"] % 4) for r in rows if r["doc_id"] < 50]
    assert len(set(held)) == len(held)


def test_packing_shuffles_lengths_instead_of_texts(spark, scratch):
    _texts(spark, [(i, f"some words of text {i}") for i in range(9)]).write.parquet(os.path.join(scratch, "documents.parquet"))
    plan = queries.packed_sequences(spark, scratch)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    join = next(i for i, line in enumerate(plan) if "Join" in line)
    assert "AS n_bytes#" in plan[join + 1] and not re.search(r"[\[ ]text#\d+[,\]]", plan[join + 1])


def test_wrapped_and_repeated_license_notices():
    scanner = license_scan.Scanner(license_scan.NOTICES)
    for name, notice in license_scan.NOTICES:
        text = "Copyright the authors\n\n# " + "\n# ".join(textwrap.wrap(notice, 30)) + "\n\nand then the code"
        assert [(f["license"], f["differences"]) for f in scanner.scan(text)] == [(name, [])], notice
    for between in (" ", "\n", " and a few other words "):
        text = between.join(notice for _, notice in license_scan.NOTICES for _ in range(3))
        assert [f["license"] for f in scanner.scan(text)] == [name for name, _ in license_scan.NOTICES for _ in range(3)]


def test_licenses_that_share_most_of_their_text_are_told_apart():
    scanner = license_scan.Scanner(license_scan.NOTICES)
    texts = {name: text for name, text in license_scan.NOTICES}  # the longest of each
    assert {"BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "GPL-3.0-or-later", "AGPL-3.0-or-later", "MIT"} <= texts.keys()
    for name, text in texts.items():
        words = text.split(" ")
        if len(words) > 20:
            words[len(words) // 2] = "altered"
            (found,) = scanner.scan("Intro. " + " ".join(words) + " Outro.")
            assert found["license"] == name and len(found["differences"]) == 1


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice"><p>We use cookies to make this site work for you.</p></div><div id=content>%s</div>
<aside>Also read this</aside><section class=comments><p>Great article, I have read it twice already!</p></section>
<footer>&copy; us</footer><script>if (a < b) {}</script></body></html>"""


def test_main_text_is_the_article(spark):
    body = ["A heading", "First long paragraph of the article, with some words & more to read here.", "Yes.",
            "Second paragraph that goes on for quite a while, so that it looks like running text."]
    html = PAGE % "".join(f"<p>{b.replace('&', '&amp;').replace(' ', chr(10), 1)}" for b in body)
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "<p", "old")], "id INT, html STRING, text STRING")
    got = {r["id"]: r["text"] for r in html_text.with_main_text(pages).collect()}
    assert got[1] == "\n\n".join(body) and got[2] == ""


@pytest.mark.parametrize("wrapper", ['class="overflow-hidden"', 'aria-hidden="false"', 'class="page has-sidebar"',
                                     "class='no-comments'", "class=content-with-sidebar", 'class="menu-open"',
                                     'data-class="footer"', 'class="category-search"'])
def test_an_article_in_a_wrapper_is_kept(wrapper):
    text = "A long paragraph of the article, with enough words in it to look like running text."
    page = f"<html><body><div {wrapper}><article><h1>A heading</h1><p>{text}</p></article></div></body></html>"
    assert html_text.main_text(page) == f"A heading\n\n{text}"


@pytest.mark.parametrize("wrapper", ["hidden", 'aria-hidden="true"', 'style="display: none"', 'class="site-footer"',
                                     'class="comments-area"', "id=sidebar", "role=navigation"])
def test_boilerplate_wrappers_are_left_out(wrapper):
    text = "A long paragraph beside the article, with enough words in it to look like running text."
    assert html_text.main_text(f"<html><body><div {wrapper}><p>{text}</p></div></body></html>") == ""


def test_toxicity_is_learned_from_usable_labels_only(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        t = rng.choices(words, k=40) + (rng.sample(["zounds", "zurgle", "zippo"], 2) if toxic else [])  # stand-ins for insults
        texts.append((i, " ".join(t)))
        labels.append((i, int(toxic) if i < 300 else 1 - int(toxic)))  # wrong where they must not be used
    texts += [(900, None), (901, "")]
    known = spark.createDataFrame([*labels, (5000, None)], "doc_id BIGINT, toxic INT")
    got = toxicity.scored(_texts(spark, texts), known, F.col("doc_id") < 300).collect()
    assert len(got) == 402
    assert all((r["score"] >= 0.5) == (r["doc_id"] < 400 and r["doc_id"] % 5 == 0) for r in got)


def test_digest_of_nothing_is_the_empty_one(spark):
    (row,) = suffix_dedup.without_repeats(_texts(spark, [(1, None)])).select(F.sha2("kept", 256).alias("h")).collect()
    assert row["h"] == hashlib.sha256(b"").hexdigest()


def test_parities_never_differ_in_more_bits_than_the_sets_are_apart():
    rng = np.random.default_rng(5)
    for size, changed in ((0, 3), (40, 5), (500, 90), (5000, 3000)):
        a = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
        b = np.concatenate([a[changed // 2:], rng.integers(0, 2 ** 63, changed, dtype=np.uint64)])
        bits = np.bitwise_count((ngram_join.parities(a) ^ ngram_join.parities(b)).view(np.uint64)).sum()
        assert 0 < bits <= len(np.setxor1d(a, b))


STORY = ("<p>This is the first paragraph of the story, and it says something.</p>"
         "<p>The second one is about as long as the first one was.</p>")
STORY_TEXT = ("This is the first paragraph of the story, and it says something.\n\n"
              "The second one is about as long as the first one was.")


@pytest.mark.parametrize("page, more", [
    (f"<article><svg width=1/>{STORY}</article>", ""),
    (f"<div>{STORY}<ul><li>one</li><li>two</li><li>three</li></ul></div>", "\n\none\n\ntwo\n\nthree"),
    (f"<form id=page><nav>Home</nav><article>{STORY}</article></form><form><p>Your name and address, please.</p></form>", ""),
    (f"<div class='legal-news'><article>{STORY}</article></div>", ""),
    (f"<div id=search-engines><article>{STORY}</article></div>", ""),
    (f"<article>{STORY}</article><div class=comments-list><article><p>Great read, I liked it a lot!</p></article></div>", ""),
], ids=["closed svg", "plain div", "page-wide form", "legal news", "search engines", "comments"])
def test_articles_in_unusual_surroundings(page, more):
    assert html_text.main_text(page) == STORY_TEXT + more


def test_edges_of_the_cut_decide_labels():
    found = html_text.blocks(f"<div>{STORY}<ul><li>one</li><li>two</li></ul></div>")
    assert html_text.labels(found) == [True] * 4
    assert html_text.labels(found, near=0, same=0) == [True, True, False, False]


def test_long_pages_take_time_in_proportion():
    import time
    page = f"<div>{STORY}<li>x</li><li><a href=/>Home</a></li><div class=ad>Buy now!</div></div>"
    start = time.process_time()
    text = html_text.main_text(page * 20_000)
    assert text.count("first paragraph") == 20_000 and time.process_time() - start < 60
