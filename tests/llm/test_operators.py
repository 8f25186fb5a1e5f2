"""Text operators against plain brute-force versions. All texts here are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from partnerpay.llm import components, decontamination, html_article, languages, licenses, packing, quality, secret_scan, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, key string, leaks string, bucket int"


def sentence(draw, n, words=400):
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def odd_documents():
    """Copies, near copies, repeated rows and ids, nulls, empty texts, long texts."""
    draw = random.Random(4)
    texts = [sentence(draw, draw.randrange(1, 200)) for _ in range(60)]
    texts += [texts[0]] * 40 + [texts[1].replace(" ", "  ", 1)] * 2
    base = sentence(draw, 300).split()
    for i in range(25):
        changed = list(base)
        changed[draw.randrange(300)] = f"x{i}"
        texts.append(" ".join(changed))
    texts += [None, None, "", " \t\n", "!!!", "Ünïcode ÄÖ " * 40, "the same line\n" * 30, "a b c " * 60, sentence(draw, 30_000)]
    rows = [(i, t, "en", "s", 1, "a", "b", "c", 9) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (5, "another text under the same id", None, None, None, None, None, None, None), (None, "no id", None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return odd_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, linked):
    """Smallest id that each position reaches over ``linked`` pairs of positions."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        root[find(a)] = find(b)
    smallest = defaultdict(list)
    for i, id_ in enumerate(ids):
        if id_ is not None:
            smallest[find(i)].append(id_)
    return [min(smallest[find(i)], default=None) for i in range(len(ids))]


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [plain_fingerprint(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = Counter((r[0], p, g) for r, p, g in zip(rows, prints, plain_groups([r[0] for r in rows], links), strict=True))
    found = simhash.near_duplicates(docs)
    assert Counter((r["id"], r["fp"] % 2**64, r["group_id"]) for r in found.collect()) == expected


@pytest.mark.parametrize("thresholds", [None, (1, 1, 0), (2, 1)])
def test_links_connect_dense_random_fingerprints(spark, monkeypatch, thresholds):
    if thresholds:
        bits = np.array_split(np.arange(64), len(thresholds))
        monkeypatch.setattr(simhash, "allocate", lambda *_: [(b.tolist(), t) for b, t in zip(bits, thresholds, strict=True)])
    draw = random.Random(8)
    points = {draw.getrandbits(64) for _ in range(150)}
    for centre in list(points)[:6]:
        points |= {centre ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(1, 7))) & (2**64 - 1) for _ in range(60)}
    points = sorted(points)
    signed = [p - 2**64 if p >> 63 else p for p in points]
    links = [(i, j) for i in range(len(points)) for j in range(i) if (points[i] ^ points[j]).bit_count() <= 4]
    expected = plain_groups(signed, links)
    table = spark.createDataFrame([(p, draw.randrange(1, 9)) for p in signed], "fp long, copies long")
    roots = {r["node"]: r["root"] for r in components.connected_components(simhash.near_links(table, 4)).collect()}
    assert [roots.get(p, p) for p in signed] == expected


def test_thresholds_cover_every_pair():
    for n in (10, 10**5, 10**8, 10**11):
        joint = np.full((64, 64), n / 4) + np.eye(64) * n / 4
        plan = simhash.allocate(joint, n, 4)
        assert sum(t + 1 for _, t in plan) == 5
        bits = [b for group, _ in plan for b in group]
        assert len(bits) == len(set(bits))


def test_one_document_of_each_group_stays(docs, rows):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {r["group_key"]: r["group_id"] for r in simhash.near_duplicates(docs).collect()}
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(groups.values())


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(3, 3), (5, 4), (4, 5)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 400)]}, 4: 4, 5: 4}


def plain_leaks(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, seen = split(text), set(), set()
    for item, passage in items:
        w = split(passage)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                seen.add(str(item))
    return len(words), len(hit), tuple(sorted(seen))


def leak_tables(spark):
    draw = random.Random(2)
    items = [(i, sentence(draw, draw.randrange(10, 40), 12)) for i in range(12)] + [(20, "w1 w2, w1"), (21, "W3"), (22, ""), (23, None), (24, "été à la plage"), (25, "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2")]
    texts = [sentence(draw, draw.randrange(0, 60), 12) for _ in range(60)] + [None, "", "?!", "Été à la plage", "ÉTé, été À LA", "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1"]
    texts += [f"Intro {sentence(draw, 5)}. {t.upper() if i % 2 else t}! Outro w9" for i, (_, t) in enumerate(items) if t]
    docs = [(i, t) for i, t in enumerate(texts)]
    return items, docs, spark.createDataFrame(items, "item_id int, text string"), spark.createDataFrame(docs, "doc_id int, text string")


@pytest.mark.parametrize("block_words", [200_000, 60])
def test_leaks_match_window_search(spark, block_words):
    items, docs, benchmark, table = leak_tables(spark)
    found = decontamination.leaked_passages(table, benchmark, block_words=block_words).select("doc_id", "leaks.*", "leaks")
    rows = found.withColumn("hit", decontamination.hit_words(found["leaks.spans"])).collect()
    assert {r["doc_id"]: (r["n_words"], r["hit"], tuple(sorted(r["items"]))) for r in rows} == {i: plain_leaks(t, items) for i, t in docs}


def test_leaks_are_cut_and_clean_texts_stay(spark):
    items, docs, benchmark, _ = leak_tables(spark)
    long_items = [(i, t) for i, t in items if t and len(t.split()) >= 10]
    clean = [(1, "Nothing of  the kind, here\nat all."), (2, None), (3, "")]
    dirty = [(10, "Before it stands this much of an own text, and more of it. " * 3 + long_items[0][1] + "; After.")]
    table = spark.createDataFrame([(i, t, "x") for i, t in clean + dirty + [(11, long_items[1][1])]], "doc_id int, text string, leaks string")
    left = decontamination.remove_leaks(table, spark.createDataFrame(long_items, "item_id int, text string"))
    assert left.columns == table.columns
    texts = {r["doc_id"]: r["text"] for r in left.collect()}
    assert {k: texts[k] for k in (1, 2, 3)} == dict(clean) and set(texts) == {1, 2, 3, 10}
    assert plain_leaks(texts[10], long_items)[1] == 0 and texts[10].startswith("Before it") and texts[10].endswith("; After.")


def test_shards_are_even_and_keep_copies_together(docs, rows):
    found = sharding.shard_documents(docs, 16).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    table = spark.createDataFrame([(i, "copy" if i < 1200 else f"text {i // 3}") for i in range(3600)], "doc_id long, text string")
    found = sharding.shard_documents(table, 12)
    assert found.filter(f"text_crc32 = {zlib.crc32(b'copy')}").select("shard").distinct().count() <= 7  # it needs four


def test_small_groups_are_not_cut(spark):
    table = spark.createDataFrame([(i, f"text {i // 4}") for i in range(4000)], "doc_id long, text string")
    found = sharding.shard_documents(table, 8)
    cut = found.groupBy("text_crc32").agg({"shard": "max", "doc_id": "min"}).join(found.groupBy("text_crc32").agg({"shard": "min"}), "text_crc32").filter("`max(shard)` <> `min(shard)`").count()
    assert cut <= 50


def padding(limits, lengths):
    return sum(min(b for b in limits if b >= x) - x for x in lengths)


def test_bucket_limits_are_optimal():
    from itertools import combinations

    draw = random.Random(1)
    lengths = [draw.randrange(1, 40) for _ in range(60)]
    bars = sorted(Counter(lengths).items())
    limits = packing.bucket_limits(np.array([b[0] for b in bars]), np.array([b[1] for b in bars]), 3)
    options = [(*c, bars[-1][0]) for c in combinations([b[0] for b in bars[:-1]], 2)]
    assert padding(limits, lengths) == min(padding(o, lengths) for o in options)


def test_packing_places_every_token_once(docs, rows):
    found = packing.pack(docs, max_tokens=512, batch_tokens=2048).collect()
    tokens = lambda t: len(re.findall(r"\w+|[^\w\s]", t or ""))
    total = Counter()
    for r in found:
        total[r["doc_id"]] += r["n_tokens"]
        assert r["n_tokens"] <= r["padded_tokens"] <= 512 and r["place"] < 2048 // max(r["padded_tokens"], 1)
    expected = Counter()
    for r in rows:
        expected[r[0]] += tokens(r[1])
    assert total == expected
    places = Counter((r["bucket"], r["batch"], r["place"]) for r in found)
    assert max(places.values()) == 1
    assert all(tokens(r["text"]) == r["n_tokens"] for r in found)


def test_texts_of_one_length_need_no_padding(spark):
    table = spark.createDataFrame([(i, "w " * 1025) for i in range(5)], "doc_id long, text string")
    assert {r["padded_tokens"] for r in packing.pack(table).collect()} == {1025}


def test_batches_hold_the_texts(spark):
    long = " \n" + "ab, c\td_1!  " * 20_000
    table = spark.createDataFrame([(1, long), (2, "short  text. "), (2, "short  text. "), (3, None), (4, "  ")], "doc_id long, text string")
    texts = defaultdict(list)
    for r in packing.pack(table).orderBy("doc_id", "piece").collect():
        texts[r["doc_id"]].append(r["text"])
    assert "".join(texts.pop(1)) == long
    assert texts == {2: ["short  text. "] * 2, 3: [None], 4: ["  "]}


def test_text_counts_match_plain_counts(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    found = quality.judge(docs)
    assert found.columns[:len(docs.columns)] == docs.columns
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows_found = found.collect()
    assert Counter((r["doc_id"], *(r[f] for f in fields)) for r in rows_found) == Counter((r[0], *plain(r[1])) for r in rows)
    for r in rows_found:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_rule_order_does_not_change_the_verdict(docs):
    rules = quality.standard_rules()
    one, other = (quality.judge(docs, rules=x).filter("kept").select("doc_id").collect() for x in (rules, rules[::-1]))
    assert Counter(one) == Counter(other)


LETTERS = {"en": "the and ing tion ly", "de": "sch ung keit der ein", "fr": "eau tion les que aux", "es": "cion los que mente ado"}


def made_prose(lang, draw, n=60):
    return " ".join("".join(draw.choice(LETTERS[lang].split()) for _ in range(draw.randrange(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    draw = random.Random(6)
    made = [(i, made_prose(lang, draw), lang) for i, lang in enumerate(["en", "de", "fr", "es"] * 60)]
    table = spark.createDataFrame([*made[:160], (900, None, "en"), (901, "123 !?", "de"), (902, "x", None)], "doc_id long, text string, lang string")
    model = languages.train(table)
    right = sum(model.predict(text)[0] == lang for _, text, lang in made[160:])
    assert right >= 78
    assert model.predict(None) == model.predict("12 ?!") == ("und", 0.0)
    assert languages.keep_known_languages(table).filter("doc_id >= 900").select("doc_id").collect() == [(902,)]


def test_unlabelled_texts_keep_their_place(spark):
    table = spark.createDataFrame([(1, "some words", None), (2, "слова", None), (3, "12 ?!", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in languages.keep_known_languages(table).collect()) == [1, 2]


def test_signs_beyond_the_basic_scripts_are_no_letters():
    assert all(languages.features(text) is None for text in ("😀🎉", "。、「」", "１２３"))
    assert all(languages.features(text) is not None for text in ("漢字。", "한국어", "𠀀"))


def test_toxicity_on_held_out_texts(spark):
    """The words that mark a toxic text are made up; half of the later texts use endings never seen in training."""
    draw = random.Random(3)

    def text(toxic, endings):
        words = made_prose("en", draw, draw.randrange(20, 150)).split()
        for _ in range(3 * toxic):
            words[draw.randrange(len(words))] = "grumzo" + draw.choice(endings)
        return " ".join(words)

    made = [(i, text(i % 3 == 0, ["", "ka", "lum", "pi"]), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in made] + [(9999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made] + [(9999, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    scorer = toxicity.Scorer(toxicity.train(docs, labels))
    later = [(text(y, ["", "rok", "tan"]), y) for y in [0, 1] * 50]
    scores = scorer.scores([t for t, _ in later])
    assert np.mean((scores >= 0.3) == np.array([y for _, y in later])) >= 0.95
    assert all(0 <= s <= 1 for s in scorer.scores([None, "", "word " * 50_000]))


def test_network_gradients_match_differences():
    draw = np.random.default_rng(1)
    words = [b"alpha", b"beta", b"gamma", b"delta"]
    net = toxicity.Network({b"alpha": 1, b"beta": 2})
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    rows, letters = np.array([0, 1, 2, 0, 0]), toxicity.Letters([b"", *words])
    at = draw.integers(1, 5, (6, 3))
    at[4:, 1] = 0
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        x = net.inputs(rows, letters)
        states = np.concatenate([net.read((x @ net.p[f"w{s}"] + net.p[f"c{s}"])[at], at > 0, s) for s in "fb"], axis=2)
        p = toxicity.sigmoid(net.pool(states, at > 0)[0])
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    found = net.gradients(rows, letters, at, at > 0, labels)
    for name, value in net.p.items():
        place = np.unravel_index(np.argmax(np.abs(found[name])), value.shape)
        kept = value[place]
        value[place] = kept + 1e-2
        high = loss()
        value[place] = kept - 1e-2
        low = loss()
        value[place] = kept
        assert found[name][place] == pytest.approx((high - low) / 2e-2, rel=0.05, abs=1e-5), name


def test_licences_without_a_known_notice_are_not_inherited(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n1. Keep this."
    files = {
        "a/LICENSE": ("Released under the MIT License.", "MIT"),
        "a/plain.txt": ("Nothing here.", "MIT"),
        "a/see.py": ("Terms are in the LICENSE file.", "MIT"),
        "a/nc.txt": ("Some words.\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        "a/nd.txt": ("This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 Unported License.", "CC-BY-ND-3.0"),
        "a/epl.c": ("Licensed under the Eclipse Public License, version 2.0.", "EPL-2.0"),
        "a/lgpl.c": ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        "a/two.c": (bsd, "BSD-2-Clause"),
        "a/three.c": (bsd + "\n3. The name may not be used to endorse or promote products.", "BSD-3-Clause"),
        "a/own.txt": ("Only holders of a paid Acme licence may read this page.", "unknown"),
        "a/b/LICENSE": ("The Acme licence forbids everything on Sundays.", "unknown"),
        "a/b/plain.txt": ("Nothing here either.", "unknown"),
        "c/see.py": ("Terms are in the LICENSE file.", "unknown"),
        "c/plain.txt": ("Nothing.", None),
    }
    table = spark.createDataFrame([(i, path, text) for i, (path, (text, _)) in enumerate(files.items())], "doc_id long, path string, text string")
    assert {r["path"]: r["license"] for r in licenses.scan_licenses(table).collect()} == {path: name for path, (_, name) in files.items()}


def test_passwords_and_keys_of_any_form_are_removed(spark):
    # All credentials here are made up for the test.
    secrets = {
        'password = "S3cr3t!pw"': "S3cr3t!pw",
        "Server=db;Password=Qw7$kz.9;Database=x": "Qw7$kz.9",
        "db_secret = postgres://app:Zt4!mmx9@db.host/main": "Zt4!mmx9",
        "api_key: 'aB3d.Ef5$gH7!jK9@mN2pQ'": "aB3d.Ef5$gH7!jK9@mN2pQ",
        "token = qWzRtYpLsDfGhJkXcVbNmQa": "qWzRtYpLsDfGhJkXcVbNmQa",
        'token = "9f3a77c2be01d4586a9b0c1d2e3f4a5b6c7d8e9f"': "9f3a77c2be01d4586a9b0c1d2e3f4a5b6c7d8e9f",
    }
    plain = ["password: required", "the author: Smith", "password = os.environ[NAME]", "an internationalization of words", "max_tokens = 2048"]
    table = spark.createDataFrame([(i, t, "src/a.py") for i, t in enumerate([*secrets, *plain])], "doc_id long, text string, source string")
    clean = [r["text"] for r in secret_scan.redact_secrets(table).orderBy("doc_id").collect()]
    assert clean == [t.replace(s, "[removed]") for t, s in secrets.items()] + plain


def test_articles_in_wrappers_named_like_furniture():
    body = "".join(f"<p>Paragraph {i}, with words, and more words, to fill a line of the page.</p>" for i in range(4))
    lines = [f"Paragraph {i}, with words, and more words, to fill a line of the page." for i in range(4)]
    side = '<div class="sidebar"><p>Latest news, and other things.</p></div><div id="comments">' + "<p>Nice, really, very nice, thanks.</p>" * 40 + "</div>"
    for start, end in (('<div class="site-content sidebar-right">', "</div>"), ('<div class="post has-comments">', "</div>"), ('<div class="search"><article>', "</article></div>")):
        assert html_article.article_text(f"<body>{start}{body}{end}</body>").split("\n") == lines
        assert html_article.article_text(f"<body>{start}{body}{side}{end}</body>").split("\n") == lines
    assert html_article.article_text(f"<body><div>{body}</div>{side}</body>").split("\n") == lines
    sections = f"<div><section>{body * 3}</section><section><p>In short: it works.</p></section></div>"
    assert html_article.article_text(sections).split("\n") == [*lines * 3, "In short: it works."]


def test_empty_tables_give_empty_results(empty, spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0
    assert decontamination.remove_leaks(empty, benchmark).count() == 0
    assert sharding.shard_documents(empty).count() == packing.pack(empty).count() == quality.judge(empty).count() == 0
    assert languages.keep_known_languages(empty).count() == 0
    assert toxicity.Scorer(toxicity.train(empty, labels)).scores(["a"])[0] < 0.3


def test_job_results_have_the_same_rows_as_their_tables(spark, small):
    from partnerpay.llm import jobs

    n = jobs.read(spark, small, "documents").count()
    for job in (jobs.run_benchmark_leaks, jobs.run_languages, jobs.run_toxicity):
        assert job(spark, small).count() == n
    none = jobs.run_benchmark_leaks(spark, small).filter("n_items = 0").first()
    assert none["items_sha256"] == hashlib.sha256(b"").hexdigest()
