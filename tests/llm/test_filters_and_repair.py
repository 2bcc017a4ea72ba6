"""URL verdicts, conversation repair and the filter audit against plain definitions, on rows made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tideflow.llm import conversation_repair as repair
from tideflow.llm import filter_audit, queries, url_filter

from tablepaths import tables

RULES = queries.URL_RULES


def _judge(spark, urls, labelled=None):
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id BIGINT, url STRING").selectExpr("*", "'x' AS host", "1 AS rule")
    pairs = [(u, i) for i, t in enumerate((url_filter.ALLOWED_URLS, url_filter.BLOCKED_URLS)) for u in t.split()]
    known = spark.createDataFrame(pairs if labelled is None else labelled, "url STRING, blocked INT")
    return {r.page_id: r for r in url_filter.judged(rows, known, RULES).collect()}


def test_url_parts_and_longest_rule(spark):
    cases = [
        ("HTTP://WWW.Example.COM/en/5?x=/es/", "www.example.com", "/en/5", "www.example.com/en/", "allow"),
        ("http://a.b.example.com/en/", "a.b.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://x.net/es/1#http://y.com/", "x.net", "/es/1", "net/es/", "block"),
        ("https://x.net/ES/1", "x.net", "/ES/1", None, None),
        ("http://x.com", "x.com", "", None, None),
        ("http://x.com?a=/b", "x.com", "", None, None),
        ("http://com/", "com", "/", "com/", "allow"),
        ("http://É.COM/a\nb?c", "É.com", "/a\nb", "com/", "allow"),
        ("a://b://c.com/", "b:", "//c.com/", None, None),
        ("no scheme.com/en/", "", "", None, None), ("", "", "", None, None), (None, "", "", None, None),
        ("http://x.org/" + "en/" * 50_000, "x.org", "/" + "en/" * 50_000, None, None),
    ]
    got = _judge(spark, [c[0] for c in cases])
    for i, (_, host, path, rule, verdict) in enumerate(cases):
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")


def test_url_model_finds_unwanted_hosts_it_has_not_seen(spark):
    bad = ["casino-palace", "my-poker-bets", "pills4you", "adult-forum", "spam-host", "ads-feed"]
    good = ["weather-report", "thornton-school", "nations-history", "other-books", "station-cafe", "bird-garden"]
    names = bad + good
    got = _judge(spark, [f"https://{sub}{n}.example.org/en/{i}" for i, n in enumerate(names) for sub in ("", "www.", "m.")])
    right = sum((got[i].verdict == "block") == (i < 3 * len(bad)) for i in got)
    assert right >= 0.85 * len(got)
    assert all(r.verdict == "allow" for r in _judge(spark, ["http://casino.example.org/"], labelled=[]).values())
    assert _judge(spark, []) == {}


def _cheapest(turns):
    """Try every sequence of edits."""
    seen, marked = set(), []
    for turn, role, text in turns:
        words = text.strip(repair.WHITE)
        fault = ("blank" if not words else "duplicate" if (role, text) in seen else
                 "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        marked.append((fault, role, text))
    best = None
    choices = []
    for fault, role, text in marked:
        own = [("D", 4, None)]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            own += [("K", extra, (role, text)), *(("R", 3 + extra, (r, text)) for r in ("user", "assistant"))]
        added = [("I", 3, (r, "")) for r in ("user", "assistant")]
        choices.append([[o] for o in own] + [[a, o] for a in added for o in own])
    added = [("I", 3, (r, "")) for r in ("user", "assistant")]
    choices.append([[]] + [[a] for a in added] + [[a, b] for a in added for b in added])
    for picked in itertools.product(*choices):
        edits = [e for part in picked for e in part]
        kept = [e[2] for e in edits if e[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in kept)):
            found = sum(e[1] for e in edits), "".join(e[0] for e in edits), kept
            best = found if best is None or found[:2] < best[:2] else best
    return marked, best


def test_repair_takes_the_cheapest_edits_of_all(spark):
    rng = random.Random(5)
    talks = {i: sorted((rng.choice([0, 1, 2, 3, 3, 5]), rng.choice(["system", "user", "user", "assistant", "assistant", " ", ""]),
                        rng.choice(["Yes.", "Why?", "Go on", " ", "No! \n", "é."])) for _ in range(rng.randint(1, 4)))
             for i in range(80)}
    rows = [(i, *t) for i, turns in talks.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING").repartition(5)
    got = {r.conv_id: r for r in repair.summaries(repair.repaired(df)).collect()}
    assert got.keys() == talks.keys()
    for i, turns in talks.items():
        marked, (cost, audit, kept) = _cheapest(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [
            sum(m[0] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        starts = [r[:1] for _, r, _ in marked]
        assert got[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
        numbers = {t[0] for t in turns}
        assert got[i].gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_repair_of_long_and_odd_conversations(spark):
    rows = [(1, n, "user" if n % 2 == 0 else "assistant", f"Line {n}.") for n in range(5001)]  # the last question has no answer
    rows += [(2, None, None, None), (3, None, "user", "Hi."), (3, None, "user", "Hi."), (4, 7, "user", "x" * 100_000 + ".")]
    df = spark.createDataFrame(rows, "conv_id INT, turn INT, role STRING, text STRING")
    edits = repair.repaired(df)
    got = {r.conv_id: r for r in repair.summaries(edits).collect()}
    assert (got[1].cost, got[1].audit) == (3, "K" * 5001 + "I")
    assert (got[2].audit, got[2].blank, got[2].gaps) == ("D", 1, 0)
    assert (got[3].audit, got[3].duplicate, got[3].gaps) == ("KDI", 1, 0)
    assert got[4].audit == "KI"
    last = edits.where("conv_id = 1").orderBy("place").tail(1)[0]
    assert (last.edit, last.role, last.text, last.old_role) == ("I", "assistant", "", None)
    assert repair.summaries(repair.repaired(df.limit(0))).count() == 0


DOCS = "doc_id BIGINT, text STRING, source STRING, fails INT"  # the last clashes with a result name


def _audit(docs, good, toxic):
    """Apply the filters to the documents one after another, in every order."""
    first = {}
    for i, text, *_ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", i)
    fails = []
    for i, text, source, _ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search("[#$%&*|]", text)), i > first[text])
        fails.append((source or "", {f for f, t in zip("ABCDE", tests) if t}, i in good, i in toxic))
    rows = {}
    for part in {f[0] for f in fails}:
        mine = [f[1:] for f in fails if f[0] == part]
        for order in itertools.permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                rows[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(letter in d[0] for d in mine) - len(gone),
                    sum(d[0] == {letter} for d in mine), sum(d[1] for d in gone), sum(d[2] for d in gone)]
        shares = {f: sum(r[1] for (p, o, s), r in rows.items() if p == part and o[s - 1] == f) for f in "ABCDE"}
        for (p, o, s), r in rows.items():
            if p == part:
                r.append(shares[o[s - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def _interactions(spark, docs, good, toxic):
    df = spark.createDataFrame(docs, DOCS).repartition(4)
    judged = filter_audit.failures(df)
    marked = judged.selectExpr("*", f"doc_id IN ({','.join(map(str, good))}) AS good", f"doc_id IN ({','.join(map(str, toxic))}) AS bad")
    return {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.interactions(marked, "source", "good", "bad").collect()}


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "É" * 300 + " $", "Word " * 250, " ".join(f"w{i}" for i in range(200)), "\x85".join("ab" * 150), "long " * 40_000]
    texts += [" ".join(rng.choice(["A", "b", "c%", f"x{k}", f"Y{k}", "z\xa0z"]) for k in range(rng.choice([150, 199, 200, 260]))) for _ in range(20)]
    docs = [(i, rng.choice(texts), rng.choice(["s1", "s2", "", None]), 1) for i in range(120)]
    good, toxic = range(0, 120, 3), range(0, 120, 7)
    assert _interactions(spark, docs, good, toxic) == _audit(docs, good, toxic)


def test_dictionary_numbers_every_word_once(spark):
    docs = spark.createDataFrame([(1, "a b a", "s", 1), (2, "b c", "s", 1), (3, None, "s", 1)], DOCS).repartition(3)
    seed, words = filter_audit.dictionary(docs, seeds=iter([5, 6]))
    own = filter_audit.WordNumbers(5)
    assert seed == 5 and sorted((bytes(r.word), r.number) for r in words.collect()) == [(w, own[w]) for w in (b"a", b"b", b"c")]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_filter_interactions_of_the_tables(spark, scale):
    import duckdb
    folder = tables(scale)
    docs = duckdb.sql(f"SELECT doc_id, text, source, 1 FROM '{folder}/documents.parquet'").fetchall()
    good, toxic = ({r[0] for r in duckdb.sql(f"SELECT doc_id FROM '{folder}/labels.parquet' WHERE {c} = 1").fetchall()}
                   for c in ("quality", "toxic"))
    got = {tuple(r[:3]): tuple(r[3:]) for r in queries.filter_interactions(spark, folder).collect()}
    assert got == _audit(docs, good, toxic)


def test_judged_urls_of_the_tables(spark):
    got = queries.judged_urls(spark, tables("odd"))
    assert got.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert got.count() == 250 and got.where("verdict NOT IN ('allow', 'block') OR verdict IS NULL").isEmpty()
    assert got.where("rule IS NULL AND host = ''").count() == 4
