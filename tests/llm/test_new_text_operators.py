"""Source divergence, URL filters and fill-in-the-middle; all texts and urls are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyfin.llm import fill_in_middle, language_id, source_divergence, url_filters, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long, share string, output string, shard string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, 0, "clash", "clash", "clash") for row in rows], DOCS)


def expected_divergence(rows, least_docs, top_terms):
    found = defaultdict(Counter)
    docs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [x for x, n in docs[lang].items() if n >= least_docs]
        own = {source: counts for (of, source), counts in found.items() if of == lang}
        own[None] = sum(own.values(), Counter())
        share = {
            source: {x: 1 + 10**9 * (counts[x] + 2) // (sum(counts[k] for k in kept) + 2 * len(kept)) for x in kept}
            for source, counts in own.items()
        }
        for source in own.keys() - {None}:
            apart = lambda x, other: (share[source][x] - share[other][x]) ** 2 // (share[source][x] + share[other][x])
            pairs = [(sum(apart(x, other) for x in kept), other) for other in own.keys() - {None, source}]
            terms = [(apart(x, None), x) for x in kept if own[source][x] and share[source][x] > share[None][x]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top_terms)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, source, part, item, value, rank))
    return out


@pytest.mark.parametrize("sizes", [{}, {"shard_terms": 7, "block_terms": 20, "block_sources": 2}])
def test_divergence_matches_brute_force(spark, sizes):
    rng = random.Random(21)
    pool = ["Ähre", "wort", "WORT", "日本", "it's", "é", "x1y"] + [f"{a}{b}" for a in "abcdef" for b in "ghijk"]
    rows = [(k, " ".join(rng.choices(pool[k % 5 :], k=rng.randrange(60))), rng.choice(["en", "de", None, ""]), rng.choice(["s", "t", "u", "v", None]))
            for k in range(200)]
    rows += [(200, None, "en", "silent"), (201, "", "fr", "a"), (202, "only here", "fr", None), (203, "z " * 50_000, "en", "s")]
    got = [tuple(x) for x in source_divergence.source_divergence(frame(spark, rows), least_docs=8, top_terms=3, **sizes).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 8, 3)


def test_divergence_of_no_documents(spark):
    assert source_divergence.source_divergence(frame(spark, [])).count() == 0


def test_perfect_hash_is_a_bijection_and_knows_other_terms(spark):
    for size in (1, 2, 5, 3000):
        terms = [b"t%d" % k for k in range(size)]
        function = source_divergence.PerfectHash(terms)
        slots, held = function.slots(terms).tolist(), function.terms()
        assert sorted(slots) == list(range(size)) and [held[k] for k in slots] == terms
        assert set(function.slots([b"x%d" % k for k in range(500)])) == {-1}
    terms = ["a", "日本", "longer than thirty-two bytes, so that whole blocks are hashed", ""]
    found = spark.createDataFrame([(x,) for x in terms], "x string").select(F.expr("pmod(xxhash64(CAST(x AS BINARY)), 97)")).collect()
    assert [x[0] for x in found] == [source_divergence.shard_of(x.encode(), 97) for x in terms]


RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/fr/")]


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {
        "http://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://www.example.com/EN/": ("www.example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://com?/": ("com", "", None, "allow"), "http://a.net/fr/://b": ("a.net", "/fr/://b", "net/fr/", "block"),
        "http://telnet/fr/": ("telnet", "/fr/", None, "allow"), "mailto:a@b.com": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://a.org/" + "x/" * 50_000: None,
    }
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate([*urls, "http://com?/"])], "page_id long, url string, host string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in url_filters.judge_urls(pages, RULES).collect()}
    assert len(got) == len(urls) + 1
    assert all(got[k] == want for k, want in enumerate(urls.values()) if want)
    assert url_filters.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_with_mostly_blocked_pages_are_rejected(spark):
    rows = [(f"http://a.org/shop/{k}-{'abcdefghij'[k % 10] * (k + 1)}.html", True if k < 30 else None) for k in range(40)]
    rows += [(f"http://a.org/news/{k}", False if k < 30 else None) for k in range(40)]
    rows += [(f"http://a.org/about/{k}", None) for k in range(10)]
    rows += [(f"http://b.org/{part}/{k}", part != "de" if k < 20 else None) for part in ("en", "fr", "de") for k in range(30)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, spam boolean")
    found = {x.page_id: x for x in url_filters.judge_urls(pages, [], F.col("spam")).collect()}
    for k, (url, _) in enumerate(rows):
        assert (found[k].verdict == "block") == any(x in url for x in ("/shop/", "b.org/en/", "b.org/fr/")), url
    merged = {x.template for k, x in found.items() if "b.org/en/" in rows[k][0] or "b.org/fr/" in rows[k][0]}
    assert len(merged) == 1


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_line_tree_finds_every_cut(block):
    rng = random.Random(22)
    for _ in range(60):
        text = "".join(rng.choices("ab\né日😀\r", k=rng.randrange(40)))
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        tree = fill_in_middle.LineTree(text.encode(), block)
        for k in range(len(lines) + 1):
            kept = "".join(lines[:k])
            assert tree.cut_after(k) == (len(kept.encode()), len(kept))


def test_middles_are_cut_as_drawn_and_texts_are_restored(spark):
    rng = random.Random(23)
    texts = [None, "", "\n", "one", "has <P> inside", "<<S\n<M\n>", "\n\n"] + [
        "".join(rng.choices(["word ", "日本", "\n", "<", "P>", "\r\n", "|"], k=rng.randrange(60))) for _ in range(80)] + ["line\n" * 50_000]
    rows = [(k, text, "en", "s") for k, text in enumerate(texts)] + [(1, "a\nb", "en", "s"), (None, "a\nb\n", None, None)]
    docs = frame(spark, rows)
    found = fill_in_middle.fill_in_middle(docs)
    found = found.withColumn("again", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {x.form for x in found} == {"plain", "psm", "spm"}
    for x, (doc_id, text, _, _) in zip(sorted(found, key=lambda x: (x.doc_id is None, x.doc_id or 0, x.n)), sorted(
            rows, key=lambda x: (x[0] is None, x[0] or 0, len(x[1] or ""))), strict=True):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert (x.doc_id, x.n, x.again) == (doc_id, len(lines), text)
        digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h1, h2, _, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        if not text or re.search("<[PSM]>", text):
            assert (x.form, x.prefix_chars, x.middle_chars, x.output) == ("plain", None, None, text)
            continue
        first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
        prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
        want = f"<S>{suffix}<P>{prefix}<M>{middle}" if h4 % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (x.prefix_chars, x.middle_chars, x.output) == (len(prefix), len(middle), want)
    assert fill_in_middle.fill_in_middle_report(docs.limit(0)).count() == 0
    assert not fill_in_middle.fill_in_middle(docs, percent=0).filter("form <> 'plain'").count()


def test_every_text_with_letters_has_a_learned_language(spark):
    rows = [(k, "the rain falls on the hills" if k % 2 else "der Regen faellt auf die Berge", "en" if k % 2 else "de", "s") for k in range(60)]
    rows += [(100, "zzqx kkwv", None, "s"), (101, "Ходят слухи", None, "s"), (102, "12 %", None, "s"), (103, "the rain " * 40_000, None, "s")]
    found = {x.doc_id: x.lang_pred for x in language_id.language_report(frame(spark, rows)).collect()}
    assert {found[100], found[101]} <= {"de", "en"} and (found[102], found[103]) == ("und", "en")
    assert language_id.language_report(frame(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4, 40, 603])
def test_each_query_gets_five_neighbours_if_there_are_five(spark, size):
    rng = np.random.default_rng(24)
    rows = [(k, x.tolist()) for k, x in enumerate(rng.normal(size=(size, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table.filter("vec_id % 20 = 0"), table).groupBy("query_id").count().collect()
    assert {x["query_id"]: x["count"] for x in found} == {k: min(5, size - 1) for k in range(0, size, 20)}
