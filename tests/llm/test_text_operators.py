"""Text operators against brute force, exact round trips and held-out accuracy.

All texts, pages, chat turns and vectors here are made up for the tests.
"""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyfin.llm import (
    chat_format, decontamination, language_id, line_chunks, mixing, near_duplicates, page_text, passage_dedup,
    token_counts, vector_search,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, count, pool=4000):
    return [f"w{rng.randrange(pool)}" for _ in range(count)]


def frame(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), f"s{i % 3}" if i % 7 else None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("rate", F.lit("clash")).withColumn("component_id", F.lit(-1))


def near_copies():
    rng = random.Random(5)
    texts = [None, "", "  ", "one two", "One  two", "x" * 50_000]
    for _ in range(6):
        base = words(rng, 120)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
        texts.append(" ".join(base))
    return texts


@pytest.mark.parametrize("block", [2_000_000, 400])
def test_near_duplicates_match_brute_force(spark, block):
    texts = near_copies()
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + 3]) for k in range(max(1, len(own) - 2))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(frame(spark, texts), 3, 85, block).collect()
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(root))
    assert all(x.kept == (x.doc_id == x.component_id) and x.n_shingles == len(sets[x.doc_id]) for x in found)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(12)
    first, other, third = (" ".join(words(rng, 60)) for _ in range(3))
    rows = [(1, first), (2, first + " more"), (2, other), (3, other), (None, third), (None, third + " more"), (4, "twice"),
            (4, "twice"), (5, None), (None, " ")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCS)
    left = [(x.doc_id, x.text) for x in near_duplicates.without_duplicates(docs).collect()]
    assert len(left) == 6 and {(1, first), (2, other), (4, "twice"), (5, None), (None, " ")} < set(left)
    assert sum((text or "").startswith(third) for _, text in left) == 1


def test_sketch_estimates_similarity_and_fills_small_sets():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 1000).astype(np.uint64)
    same = near_duplicates.sketch(items[:900], 2000) == near_duplicates.sketch(items[100:], 2000)
    assert abs(same.mean() - 0.8) < 0.05
    assert (near_duplicates.sketch(items[:1], 200) != near_duplicates.EMPTY).all()


def test_contamination_matches_brute_force_in_any_number_of_blocks(spark):
    rng = random.Random(3)
    items = [" ".join(words(rng, n, 30)) for n in (25, 14, 10, 3, 40)] + ["", None]
    texts = [None, "", "..."] + [" ".join(words(rng, 60, 40)) for _ in range(20)]
    texts += [" ".join([*words(rng, 9), *i.upper().split()[2:], *words(rng, 9)]) for i in items[:5]]
    windows = {}
    for name, item in enumerate(items):
        own = (item or "").split()
        for k in range(len(own) - min(10, len(own)) + 1 if own else 0):
            windows.setdefault(tuple(own[k : k + 10]), set()).add(str(name))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (1_000_000, 20):
        found = decontamination.find_contamination(frame(spark, texts), table, block_words=block).collect()
        for row in found:
            own = decontamination.words_of((texts[row.doc_id] or "").encode())
            hit, names = set(), set()
            for window, held in windows.items():
                for k in range(len(own) - len(window) + 1):
                    if tuple(x.decode() for x in own[k : k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        names |= held
            assert {k for x in row.spans for k in range(x["first"], x["end"])} == hit
            assert set(row.item_ids) == names and row.n_words == len(own)
    left = decontamination.remove_contamination(frame(spark, texts), table, most_covered=1.0)
    assert not decontamination.contamination_report(left, table).filter("n_hit >= 10").count()


def test_repeated_passages_and_chunks_keep_the_first_place(spark):
    rng = random.Random(9)
    lines = [" ".join(words(rng, 12)) + "." for _ in range(40)]
    shared = lines[:20]
    texts = [None, "", "short. short. short.", "\n".join(shared), "\n".join([*lines[20:23], *shared]),
             "kept words before " + shared[3] + " " + shared[4] + " after", "\n".join(lines[30:])]
    docs = frame(spark, texts)
    found = passage_dedup.repeated_passages(docs).collect()
    assert {(x.doc_id, x.first_doc_id) for x in found} == {(4, 3), (5, 3)}
    for x in found:
        piece = texts[x.doc_id][x.start : x.start + x.length]
        assert piece.split() == texts[3][x.first_start :].split()[: len(piece.split())]
    assert sum(x.doc_id == 4 for x in found) == 20
    chunks = line_chunks.repeated_chunks(docs).collect()
    assert {(x.doc_id, x.first_doc_id) for x in chunks} == {(4, 3)}
    # The lines put in front shift only the chunk they fall into.
    assert sum(x.n_lines for x in chunks) >= 10
    left = {x.doc_id: x.text for x in line_chunks.without_repeated_chunks(docs).collect()}
    assert left[3] == texts[3] and left[6] == texts[6] and left[0] is None
    assert len(left[4]) == len(texts[4]) - sum(x.length for x in chunks)


def test_short_lines_and_short_sentences_of_repeated_passages_are_found(spark):
    rng = random.Random(10)
    long = [" ".join(words(rng, 9)) + "." for _ in range(3)]
    passage = f"{long[0]} Short one. {long[1]} So it ends."
    texts = [
        "All rights reserved.\nFour words here. And five words after that.\n" + passage,
        "four words  here. And five words after that.\nOnly here.\nAll rights reserved.",
        f"Put in front. {passage} Put behind.", "今日は天気がいいです。", "前の文。今日は天気がいいです。", "No. " * 10,
    ]
    left = {x.doc_id: x.text for x in passage_dedup.without_repeated_passages(frame(spark, texts)).collect()}
    assert left == {
        0: texts[0], 1: "\nOnly here.\n", 2: "Put in front. Put behind.", 3: texts[3], 4: "前の文。", 5: texts[5],
    }


def test_repeated_lines_are_found_whole_in_passages_of_any_length(spark):
    rng = random.Random(11)
    fresh = lambda count: [" ".join(words(rng, 6, 10**9)) for _ in range(count)]
    texts, expected = [], {}
    for length in (2, 3, 4, 6, 20) * 4:
        shared, before, after = fresh(length), fresh(rng.randrange(1, 5)), fresh(rng.randrange(1, 5))
        texts.append("\n".join([*fresh(3), *shared, *fresh(2)]))
        expected[len(texts)] = (length, "\n".join([*before, *after]))
        texts.append("\n".join([*before, *shared, *after]))
    docs = frame(spark, texts)
    found = line_chunks.repeated_chunks(docs).collect()
    assert {x.doc_id: x.n_lines for x in found} == {k: n for k, (n, _) in expected.items()}
    assert all(x.first_doc_id == x.doc_id - 1 for x in found) and len(found) == len(expected)
    left = {x.doc_id: x.text for x in line_chunks.without_repeated_chunks(docs).collect()}
    assert left == {k: expected[k][1] if k in expected else text for k, text in enumerate(texts)}


def test_copies_of_documents_leave_no_fragment(spark):
    rng = random.Random(13)
    texts = ["\n".join(" ".join(words(rng, 6, 10**9)) for _ in range(2 + k % 9)) for k in range(40)]
    left = line_chunks.without_repeated_chunks(frame(spark, texts + texts)).collect()
    assert {x.doc_id: x.text for x in left} == dict(enumerate(texts))


def test_chunks_cover_the_text():
    text = "\n".join(str(k) for k in range(200)) + "\n\n"
    chunks = line_chunks.chunks_of(text)
    assert "".join(text[a:b] for a, b, _ in chunks) == text


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    texts = [None, ""] + ["w " * rng.randrange(1, 200) for _ in range(600)]
    docs = frame(spark, texts)
    rows = mixing.mix_report(docs).collect()
    assert len(rows) == len(texts) and sum(x.size for x in rows) == sum(len((t or "").split()) for t in texts)
    by = {x.source: x for x in rows}
    total = sum(x.source_size for x in by.values())
    assert sum(x.target for x in by.values()) == pytest.approx(total)
    for source, row in by.items():
        taken = sum(x.taken for x in rows if x.source == source)
        assert taken == pytest.approx(row.target, rel=0.03) and row.target <= 3 * row.source_size + 1e-6
    assert all(x.taken <= 3 * x.size for x in rows)
    # By code point with null last: s0, s1, s2, null weigh 5, 2, 1, 5.
    assert by["s1"].target == pytest.approx(2 * by["s2"].target)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.count() == sum(x.copies for x in rows)
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_chat_examples_read_back_exactly(spark):
    said = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>\n", "<\\\\|turn|>user\n", "", None, "é😀 [\\INST]", "<|"]
    rows = [(c, t, r, said[(c + t) % len(said)]) for c in range(8) for t, r in
            enumerate(["system", "user", "assistant", None, "assistant", "a b|>\n%"][: c + 1])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {x.conv_id: x for x in chat_format.format_report(table).collect()}
    for c in range(8):
        own = [(r or "", x or "") for k, _, r, x in rows if k == c]
        lines = "".join(f"{r}\n{x}\n" for r, x in own)
        reply = "".join(x for r, x in own if r == "assistant")
        assert found[c].n_turns == len(own) and found[c].loss_chars == len(reply)
        assert found[c].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert found[c].loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()
    examples = chat_format.reply_examples(table).filter("conv_id = 5").orderBy("example").collect()
    assert [x.n_turns for x in examples] == [3, 5, 6] and examples[1].text.startswith(examples[0].text)


def test_nearest_vectors_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    data = (rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 16))).astype(np.float32)
    data[100:110] = data[0]
    rows = [(k, x.tolist()) for k, x in enumerate(data)]
    odd = [(-1, None), (-2, [0.0] * 16), (-3, [float("nan")] * 16), (-4, [None] * 16), (-5, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest(table.filter("vec_id % 50 = 0"), table).collect()
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    reached = 0
    for query in range(0, 3000, 50):
        score = unit @ unit[query]
        score[query] = -2
        own = sorted((x for x in found if x.query_id == query), key=lambda x: x["rank"])
        assert [x["rank"] for x in own] == [1, 2, 3, 4, 5]
        assert all(abs(x.score - score[x.vec_id]) < 1e-12 for x in own)
        reached += len({x.vec_id for x in own} & set(np.lexsort((np.arange(3000), -score.round(12)))[:5]))
    assert reached >= 0.9 * 5 * 60
    assert [x.vec_id for x in sorted(found, key=lambda x: x["rank"]) if x.query_id == 0] == [100, 101, 102, 103, 104]
    assert vector_search.nearest(table.limit(0), table.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    added = spark.createDataFrame([(-1, None, "en", "x", 0), (-2, "12 %", "en", "x", 0), (None, "the", None, None, 0)], docs.schema)
    docs = docs.union(added)
    found = language_id.language_report(docs)
    scored = found.join(docs.select("doc_id", "lang"), "doc_id").filter("held_out AND doc_id >= 0")
    assert scored.filter("lang = lang_pred").count() >= 0.98 * scored.count() > 0
    assert {x.lang_pred for x in found.filter("doc_id < 0").collect()} == {"und"}
    assert found.count() == docs.count() and not found.filter("score < 0 OR score > 1").count()


def test_texts_in_no_learned_language_are_dropped(spark):
    texts = ["the rain falls on the hills and the river rises in the night", "12 %", None] + [
        "the river rises and the rain falls on the hills in the night"] * 20
    foreign = ["Ходят слухи, что завтра будет дождь", "xqzj kkwv zzpq vvbx"]
    docs = frame(spark, texts + foreign).withColumn("lang", F.when(F.col("doc_id") < len(texts), F.col("lang")))
    kept = lambda found: {x.doc_id for x in corpus_pipeline.keep_known_languages(spark, found, "").collect()}
    letters = set(range(len(texts + foreign))) - {1, 2}
    assert kept(docs) == letters - {len(texts), len(texts) + 1}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == letters


def test_histogram_answers_every_limit(spark):
    texts = [None, "", "one", "two words", "two words"] + ["many more words " * k for k in range(1, 60)] + ["long " * 9000]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = [len(token_counts.encoding(ranks).encode_ordinary(t or "")) for t in texts]
    found = token_counts.length_histogram(token_counts.token_lengths(frame(spark, texts), ranks))
    for x in found.collect():
        assert x.n_docs == counts.count(x.n_tokens)
        assert x.docs_longer == sum(c > x.n_tokens for c in counts)
        assert x.truncated_tokens == sum(min(c, x.n_tokens) for c in counts)
    for x in token_counts.tokens_at_limits(found, [0, 7, 10**6]).collect():
        assert x.tokens == sum(min(c, x.context) for c in counts)


def test_main_text_of_pages(spark):
    body = "It has commas, and more than one sentence. So it goes on for a while, and then on."
    page = f"""<html><head><title>t</title><script>var a="</p>";</script></head><body><header>Site</header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">{body}</div><article><h1>Head &amp; tail</h1>
    <p>First <b>bold</b>ly\n  said.<p>{body}<aside><p>Side</p></aside><div class="comments"><p>{body}</p></div></article>
    <form><p>Mail</p></form><footer>&copy;</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (3, "u", "<")], "page_id long, url string, html string")
    found = [x.text for x in page_text.main_texts(pages).orderBy("page_id").collect()]
    assert found[0] == f"Head & tail\nFirst boldly said.\n{body}"
    assert found[1] == found[2] == ""


@pytest.mark.parametrize("start", ["<p>Plain", "Plain", "<b>Plain</b>"])
def test_head_ends_where_its_end_tag_is_left_out(start):
    page = f"<html><head><meta charset=utf-8><title>t</title>\n<style>p {{}}</style>\n{start} text.<p>More."
    assert "".join(text for _, text in page_text.parse(page)[1]).split() == ["Plain", "text.More."]
