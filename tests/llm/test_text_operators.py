"""Operators on small made-up texts, against brute force or known answers, odd rows included."""

import math
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlake.llm import decontamination, language, licenses, packing, pagetext, privacy, quality, samples, simhash, toxicity, urls

WORDS = "the of river stone market quick lantern brave winter garden paper seven copper violet mountain".split()


def sentence(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS) + str(draw.integers(0, 50)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    near = sentence(1, 3000)
    return [near, near + " end", near, None, "", "  \n ", "word", sentence(2, 9000), sentence(3, 40), "MIT License. Apache  license, version", "é ÀB x"]


@pytest.fixture()
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "label", 0) for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (6, "word", "en", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, length int")


def test_packing_is_a_round_trip(spark, docs):
    pieces = packing.pack(docs, packing.vocabulary_file()).toPandas()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]]
    whole = Tokenizer.from_file(packing.vocabulary_file())
    for row in docs.where("doc_id <> 6").collect():
        mine = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.array([*whole.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(mine.start, mine.length)] == list(mine.ids_crc32)
        assert mine.length.sum() == len(ids)
    assert packing.pack(docs.limit(0), packing.vocabulary_file()).count() == 0


def test_plan_fills_sequences():
    draw = np.random.default_rng(5)
    histogram = Counter(int(x) for x in draw.integers(1, 2049, 20_000))
    plan = packing.packing_plan(dict(histogram))
    used = Counter()
    for length, low, high, _, _ in plan:
        used[length] += high - low
    sequences = max(first + repeat for *_, first, repeat in plan)
    assert used == histogram and sum(k * n for k, n in histogram.items()) > 0.98 * 2048 * sequences


def test_simhash_groups_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: np.uint64(r.fingerprint % 2**64) for r in rows if r.doc_id is not None}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if int(prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d e")]
    assert simhash.fingerprint("A b\tc d e") == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))


def test_crowded_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 5)
    prints = spark.createDataFrame([(1 << k, k) for k in range(40)], "fingerprint long, id long")
    roots = simhash.smallest_reachable(simhash.similar_links(prints))
    assert {r.root for r in roots.collect()} == {0} and roots.count() == 39


def test_licenses(docs, spark):
    rows = licenses.find_licenses(docs)
    found = {r.doc_id: r for r in rows.collect()}
    assert rows.count() == docs.count()
    assert (found[9].n_base, found[9].first_word, found[9].last_word, found[9].base_labels, found[9].n_words) == (2, 0, 2, "apache,mit", 5)
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")
    edited = spark.createDataFrame([(1, "x Permission is hereby granted, free of any charge, to any person obtaining a copy of this program and associated documentation files")], "doc_id long, text string")
    assert licenses.find_licenses(edited).first().labels == "mit-grant"


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav>menu</nav><p>Fish &amp; chips<br>  twice<p>b<div class='cookie note'>x</div><script>'</p>'</script></body>"
    rows = [(i, f"http://a.b/{i}", f"<body><div>Welcome</div><section>own {i}</section></body>") for i in range(6)]
    pages = spark.createDataFrame([*rows, (7, None, None), (8, "x", page)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in pagetext.extract(pages).collect()}
    assert found == {**{i: f"own {i}" for i in range(6)}, 7: "", 8: "Fish & chips twice\nb"}


def test_benchmark_leaks(spark, docs):
    question = "Anna buys 12 apples and Anna sells 12 pears at the old market near the stone bridge before noon"
    other = question.replace("Anna", "Bella").replace("12", "31")
    uneven = question.replace("12", "31", 1)
    rows = spark.createDataFrame([(1, "so " + question), (2, "so then " + other), (3, "so then " + uneven), (4, None), (5, "the old market")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, question), (8, None), (9, "")], "item_id long, text string")
    assert sorted(r.doc_id for r in decontamination.find_leaks(rows, bench).collect()) == [1, 2]
    assert sorted(r.doc_id for r in decontamination.remove_leaked(rows, bench).collect()) == [3, 4, 5]


def test_leak_with_other_names_at_sentence_starts():
    problem = "Tom has 5 apples. Tom buys 3 more apples. Tom eats 2 apples. How many apples are left?"
    texts = [problem.replace("Tom", "Ann"), "so " + problem.replace("How", "how").replace("5", "6"), "so Tom has 6 apples"]
    assert [leak[0] for leak in decontamination.Questions([problem]).leaks(texts)] == [0, 1]


def test_copies_of_short_questions_are_leaks():
    questions = ["What is the capital of France?", "What is 12 times 7?", "Add 3 4 5 6 7 8 and 9 now"]
    texts = [*("Well: " + q for q in questions), "Paris is the capital of France.", "What is 12 times 8?", "Add 3 4 5 6 7 8 and 8 now"]
    assert sorted(leak[:2] for leak in decontamination.Questions(questions).leaks(texts)) == [(0, 0), (1, 1), (2, 2)]


def test_quality_counts_and_guarantee(spark, docs, texts):
    for r in quality.measure(docs).where("doc_id IS NOT NULL").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    tail = spark.range(1).select(quality.binomial_tail(F.lit(3.0), F.lit(100.0), F.lit(0.05))).first()[0]
    assert abs(tail - 0.2578386) < 1e-6
    noisy = [(i, sentence(i, 60) + (" #$%" * 40 if i % 4 == 0 else ""), "en") for i in range(2000)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(2000)], "doc_id long, quality int")
    judged = quality.judge(spark.createDataFrame(noisy, "doc_id long, text string, lang string"), labels)
    assert judged.where("kept <> (doc_id % 4 > 0)").count() == 0
    assert quality.judge(docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_binomial_tail_equals_full_sum(spark):
    cases = [(0, 50, 0.01), (3, 100, 0.05), (15, 2000, 0.01), (20, 2000, 0.01), (200, 2000, 0.01), (2000, 2000, 0.01), (9_700, 1_000_000, 0.01), (13_000, 1_000_000, 0.01)]
    tails = spark.createDataFrame([tuple(map(float, c)) for c in cases], "k double, n double, p double").select("*", quality.binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("tail"))
    term = lambda i, n, p: math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p))
    for r in tails.collect():
        assert r.tail == pytest.approx(math.fsum(term(i, r.n, r.p) for i in range(int(r.k) + 1)), rel=1e-6)


def test_language_held_out(spark):
    make = {"aa": "akolu timena sorati", "bb": "wurgth plonk schtrem"}
    texts = [(i, " ".join(np.random.default_rng(i).permutation((t * 5).replace("i", "i ").split())), lang) for i in range(300) for lang, t in [list(make.items())[i % 2]]]
    docs = spark.createDataFrame([*texts, (900, None, "aa"), (901, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs.where("doc_id < 200"))).collect()}
    assert found[900] == found[901] == "und"
    assert np.mean([found[i] == lang for i, _, lang in texts if i >= 200]) > 0.95


def test_url_verdicts(spark):
    urls_ = ["http://A.example.com/en/1?x", "https://www.example.com/en/1", "http://x.net/es/1#a", "http://x.net/de/1", "http://com", "no address", None]
    found = urls.judge(spark.createDataFrame(list(enumerate(urls_)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [r.host for r in found] == ["a.example.com", "www.example.com", "x.net", "x.net", "com", "", ""]
    assert [r.verdict for r in found][:3] == ["block", "allow", "block"]


def test_toxicity_reaches_misspelt_words(spark):
    # made-up insults among made-up words
    texts = [(i, sentence(i, 40) + (" you grumblefink" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, sentence(901, 40) + " you grumblefinkk", "a"), (2, sentence(902, 40), "b"), (3, None, "c")], "doc_id long, text string, toxicity string")
    scores = [r.toxicity for r in toxicity.score(new, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_personal_data(spark):
    # made-up addresses and numbers
    rows = [(1, "é a@b.c_d@e.f, 4111 1111 1111 1111 +1 (017) 555-7713x 1.2.3.4x 999.1.1.1x 4111 1111 1111 1112"), (2, None), (2, None), (None, "x@y.zz")]
    rows += [(10 + i, f"{w}a seen Quarkson {w}b zed@mail.com {w}c") for i, w in enumerate(["ka", "lo", "mi", "nu"])] + [(100 + i, f"plain seen text {i}") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in privacy.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in found[1].spans] == [("email", 2, 7), ("email", 7, 13), ("card", 15, 34), ("phone", 35, 52), ("ip", 54, 61)]
    assert [s.value for s in found[10].terms] == ["Quarkson"] and found[2].spans == []
    clean = {r.doc_id: r.text for r in privacy.sanitise(docs).collect()}
    assert clean[10] == "kaa seen  kab [email] kac" and clean[None] == "[email]" and clean[2] is None


def test_revealing_terms_leave_no_part_of_an_address(spark):
    # made-up contact lines
    rows = [(i, f"{w}a Jane email {w}b jane@acme.com {w}c") for i, w in enumerate(["ka", "lo", "mi", "nu"])] + [(100 + i, f"plain text {i}") for i in range(200)]
    clean = {r.doc_id: r.text for r in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "kaa   kab [email] kac"


def test_terms_far_from_a_value_and_in_copied_texts_reveal_it(spark):
    # made-up names and addresses
    far = [f"Quarkson {w}a {'seen text ' * 20} zed@mail.com" for w in ("ka", "lo", "mi")]
    block = [f"{w}b {'seen text ' * 20} write to Brindle bri@mail.com at any time of the day or night, we read every seen text" for w in ("ka", "lo", "mi")]
    texts = [*far, *[far[0]] * 100, *block, *(f"plain seen text to write at any time of the day or night, we read every {i}" for i in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups, terms = privacy.revealing_terms(docs, privacy.find_values(docs))
    terms = {(r.value, r.term) for r in groups.join(terms, "owner").collect()}
    assert terms == {("zed@mail.com", "quarkson"), ("bri@mail.com", "brindle")}


def test_page_text_inside_and_beside_articles(spark):
    story = lambda i: f"story {i} " + sentence(i, 80)
    noted = lambda i: f"<body><article><div class='note'>Read our terms</div><p>{story(i)}</p></article><article class='comment'>reader {i}</article></body>"
    rows = [(10 + i, f"http://c.d/{i}", noted(i)) for i in range(6)]
    rows += [(20 + i, f"http://e.f/{i}", f"<body><article><p>{story(1)}</p></article></body>") for i in range(6)]
    rows += [(30, "http://g.h/", f"<body><article>teaser</article><div class='content'>{story(1)}</div></body>")]
    found = {r.page_id: r.text for r in pagetext.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{10 + i: story(i) for i in range(6)}, **{20 + i: story(1) for i in range(6)}, 30: f"teaser\n{story(1)}"}


def test_page_wrapped_in_furniture_classes():
    story = sentence(1, 80)
    html = f"<body class='has-sidebar'><nav>menu</nav><div id='page' class='header-fixed'><div class='content-with-share'>{story}</div><div class='sidebar'>links</div></div></body>"
    assert [text for _, _, text in pagetext.page_blocks(html)] == [story]


def test_leak_with_equal_new_numbers_or_a_word_more():
    question = "Tom has 5 apples, buys 3 more at the small market and eats 2 on the way home. How many are left?"
    changed = question.replace("5", "6").replace("3", "6")
    longer = question.replace("small market", "small busy market")
    swapped = question.replace("Tom has", "Tom and Tom have")
    texts = [f"Well now. {t} Next." for t in (changed, longer, "Tom has 5 apples and eats 2 on the way home.", swapped)]
    assert [leak[0] for leak in decontamination.Questions([question]).leaks(texts)] == [0, 1, 3]


STORY = "<p>" + "A fox went down to the river and met an old heron there. " * 9 + "</p>"  # about 500 characters


@pytest.mark.parametrize("page", [
    f"<article>{STORY}</article><div class='comments'>{'<p>What a lovely tale, thanks for sharing it with us all!</p>' * 40}</div>",
    f"<div class='content'>{STORY}</div><form><select>{'<option>Some Country</option>' * 100}</select></form>",
    f"<div class='content'>{STORY}</div><nav>{'<li><a href=x>Another story to read</a></li>' * 100}</nav>",
    f"<div class='content'>{STORY}</div><div class='related'>{'<p>Ten more tales</p>' * 40}</div>",
    f"<div class='has-sidebar'><div class='content-with-share'>{STORY}<div class='share'>Tell a friend</div></div></div>",
    f"<form action=/><div class='menu'>Home</div>{STORY}</form>",
    f"<!-- > --><p title='a > b' class=x>{STORY[3:]}<script>if (a</b) '<p>no</p>'</script><!-- open {STORY}",
])
def test_furniture_never_stays_for_its_size(page):
    assert [text for _, _, text in pagetext.page_blocks(f"<html><body>{page}</body></html>")] == [STORY[3:-5].strip()]


@pytest.mark.parametrize("part", ["<a x='", "<!--", "<a", "</a", "<script>", "<a x='\">"])
def test_broken_pages_take_no_longer(part):
    began = time.process_time()
    pagetext.parse(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - began < 3


def test_rare_labels_are_sampled_first(spark):
    rows = spark.createDataFrame([(i, "rare" if i in (7, 500) else "common") for i in range(1000)] + [(7, "rare")], "doc_id long, lang string")
    chosen = samples.sample_by_label(rows, "lang", 10)
    assert len(chosen) == 10 and {r.doc_id for r in chosen if r.lang == "rare"} == {7, 500}
    assert Counter(r.lang for r in samples.sample_by_label(rows.distinct(), "lang", 100, 5)) == {"common": 5, "rare": 2}
