"""Every corpus operator on small made-up rows, odd ones included, against brute force, round trips or held-out rows."""

import gzip
import hashlib
import io
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from barsmith.llm import (decontamination, html_text, language, mixing, near_duplicates, secret_scan, syncmers, toxicity,
                          url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, score double"


def _words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, sources=None):
    rows = [(i, t, None, (sources or ["s"] * len(texts))[i], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(4)
    return [None, "", " \n\t", "x", "Ä", _words(rng, 20_000), "same words here", "same words here", "!" * 500]


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    texts = [_words(rng, rng.randint(1, 60)) for _ in range(900)] + [None, ""]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.mix_sources(_docs(spark, texts, sources)).collect()
    total = {}
    for r in rows:
        size, taken, _, _ = total.get(r.source, (0, 0, 0, 0))
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        total[r.source] = size + r.size, taken + r.taken, r.source_size, r.target
    assert sum(t[3] for t in total.values()) == pytest.approx(sum(t[0] for t in total.values()))
    for size, taken, source_size, target in total.values():
        assert size == source_size and target <= 3 * size + 1e-6 and abs(taken - target) <= 30
    again = mixing.mix_sources(_docs(spark, texts, sources)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows) == sorted((r.doc_id, r.taken) for r in again)


def test_groups_equal_brute_force(spark, odd_texts):
    rng = random.Random(2)
    base = _words(rng, 200).split()
    texts = list(odd_texts)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 8)):
            copy[rng.randrange(len(copy))] = _words(rng, 1)
        texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    measure = near_duplicates.Measure(words=3, percent=90)
    got = {r.doc_id: r for r in near_duplicates.link_groups(_docs(spark, texts), measure).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_leaks_are_found_and_clean_texts_left(spark, odd_texts):
    rng = random.Random(3)
    items = [_words(rng, n, "abcdefghijklmnop") for n in (16, 30, 50)]
    clean = [_words(rng, 150, "abcdefghijklmnop") for _ in range(40)]
    inside = [f"{clean[i]} {item} {clean[i + 1]}" for i, item in enumerate(items)]
    changed = items[2].split()
    changed[5] = changed[17] = "other"
    texts = list(odd_texts) + clean + inside + [clean[9] + " " + " ".join(changed)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(_docs(spark, texts), benchmark).collect()}
    first = len(odd_texts) + len(clean)
    assert found == {(first, 0), (first + 1, 1), (first + 2, 2), (first + 3, 2)}
    assert decontamination.find_leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_long_items_are_found(spark):
    rng = random.Random(31)
    items = [_words(rng, n, "abcdefghijklmnop") for n in (200, 700)]
    clean = [_words(rng, 150, "abcdefghijklmnop") for _ in range(40)]
    texts = clean + [f"{clean[i]} {item} {clean[i + 1]}" for i, item in enumerate(items)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(_docs(spark, texts), benchmark).collect()} == {(40, 0), (41, 1)}


def test_widely_copied_items_and_items_of_common_words_are_found(spark):
    rng = random.Random(32)
    common = _words(rng, 60).split()
    plain = lambda n: " ".join(rng.choices(common, k=n))
    items = [_words(rng, 30, "ijklmnop"), plain(24)]
    changed = items[0].split()
    changed[4] = changed[13] = "other"
    texts = [f"{plain(rng.randint(20, 90))} {items[0] if i % 3 == 0 else ''} {plain(50)}" for i in range(300)]
    texts += [f"{plain(45)} {' '.join(changed)} {plain(45)}", f"{plain(45)} {items[1]} {plain(45)}"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {(i, 0) for i in range(0, 300, 3)} | {(300, 0), (301, 1)}
    alone = decontamination.find_leaks(_docs(spark, texts), benchmark.where("item_id = 1"))
    assert [(r.doc_id, r.item_id) for r in alone.collect()] == [(301, 1)]


def test_language_of_texts_and_of_words(spark, odd_texts):
    rng = random.Random(5)
    texts = [(_words(rng, 40, "abcde"), "aa") for _ in range(60)] + [(_words(rng, 40, "vwxyz"), "zz") for _ in range(60)]
    model = language.train_language_model(spark.createDataFrame(texts, "text string, lang string"))
    switched = _words(rng, 15, "abcde") + " " + _words(rng, 15, "vwxyz")
    rows = [r.lang_pred for r in language.identify_languages(
        _docs(spark, [_words(rng, 30, "abcde"), _words(rng, 30, "vwxyz"), *odd_texts]), model).orderBy("doc_id").collect()]
    assert rows[:5] == ["aa", "zz", "und", "und", "und"] and rows[-1] == "und"
    (words, found), = language.label_texts([switched], model)
    labels = [model.languages[k] for k in found.argmax(axis=1)]
    assert sum(a == b for a, b in zip(labels, ["aa"] * 15 + ["zz"] * 15)) >= 28


def test_languages_of_many_copies_are_learned(spark, monkeypatch):
    texts = spark.createDataFrame([(f"l{i}", f"text {'abc'[k]} of {i}") for i in range(8) for k in range(3)], "lang string, text string")
    copies = texts.crossJoin(spark.range(400)).select("text", "lang")
    monkeypatch.setattr(language, "fit", lambda sample: sample)
    sample = language.train_language_model(copies)
    assert sorted(zip(sample["lang"], sample["text"])) == sorted((r.lang, r.text) for r in texts.collect())
    assert len(language.train_language_model(copies, 2)) == 16


def test_fingerprints(spark, odd_texts):
    rng = random.Random(6)
    texts = [*odd_texts, *[_words(rng, 300) for _ in range(20)]]
    rows = syncmers.edited_fingerprints(_docs(spark, texts)).orderBy(F.desc("doc_id")).collect()
    plain = [t or "" for t in texts][::-1]
    for row, own, other in zip(rows, plain, plain[1:] + plain[:1]):
        cut = len(own) // 3
        edited = own[:len(own) - cut] + other[:cut]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row.near_next <= 1 and (len(own) < 1000 or row.near_edited > 0.25)
    marks = {r.doc_id: r.fingerprint for r in rows}
    assert marks[6] == marks[7] != "" and marks[0] == marks[1] == ""
    assert syncmers.edited_fingerprints(_docs(spark, texts).limit(0)).count() == 0


def test_syncmers_equal_their_definition(spark):
    text = _words(random.Random(7), 60)
    words = text.split()
    pairs = spark.createDataFrame([(i, *words[i:i + 2]) for i in range(59)], "i int, a string, b string")
    hashes = [r[0] for r in pairs.orderBy("i").select(F.xxhash64("a", "b")).collect()]
    want = [i for i in range(56) if min(hashes[i:i + 4]) in (hashes[i], hashes[i + 3])]
    assert [x["at"] for x in spark.range(1).select(syncmers.syncmers(F.lit(text))).first()[0]] == want


def test_archives_round_trip(spark):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    rows = [(1, "http://a/", big), (2, None, big), (3, "http://b/\r\nX: y", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "")]
    path = tempfile.mkdtemp(prefix="run-warc-") + "/archives"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, per_archive=2)
    read = {int(r.record_id.rpartition(":")[2]): r for r in warc.read_archives(spark, path).collect()}
    assert read[1].record_type == "revisit" and read[1].refers_to.endswith(":2") and not read[1].payload
    for key, _, html in rows[1:]:
        raw = (html or "").encode()
        assert (read[key].record_type, bytes(read[key].payload)) == ("response", raw)
        assert (read[key].payload_bytes, read[key].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
    with pytest.raises(ValueError):
        list(warc.parse_archive(gzip.open(io.BytesIO(gzip.compress(b"no archive\r\n")))))


def test_urls(spark):
    cases = {
        "https://a.Example.COM/en/x?q": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "http://x.com/de": ("com/", "allow"), "http://x.net/es/1#t": ("net/es/", "block"), "http://x.org/a.com/en/": (None, "allow"),
        "http://notcom/": (None, "allow"), "http://best-casino.org/": (None, "block"), "http://x.com?u=/": (None, "allow"),
        "no url": (None, "allow"), "": (None, "allow"), None: (None, "allow"), "http://x.com/" + "y" * 5000: ("com/", "allow")}
    rows = spark.createDataFrame([(u, "clash") for u in cases], "url string, path string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(rows).collect()} == cases


def test_main_text(spark):
    page = ("<title>No</title><div class='top-menu'><a>Home</a></div><article><h1>A &amp; B</h1><p>One<b> two<br>three"
            "<p>Yes.<script>'</p>'</script></article><div id=comments><p>I liked this text very much!</div><footer>c</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<!-- open"), (5, "<a href='x")], "page_id long, html string")
    texts = [r.text for r in html_text.extract_text(rows).orderBy("page_id").collect()]
    assert texts[:4] == ["A & B\nOne two three\nYes.", "", "", ""]


def test_names_around_the_whole_page_keep_its_text(spark):
    layouts = [
        "<body class='has-sidebar'>{menu}<article>{text}</article>{rest}</body>",
        "<body class='has-sidebar'>{menu}{text}{rest}</body>",
        "<body><form id=aspnetForm>{menu}<div id=content>{text}</div>{rest}</form></body>",
        "<body><form id=aspnetForm>{menu}{text}{rest}</form></body>",
        "<body><div class='page has-sidebar'>{menu}<main class='share'>{text}</main>{rest}</div></body>",
        "<body>{menu}<article>{text}</article><div class=comments><article>{text2}</article></div>{rest}</body>"]
    text = "<h1>The old mill</h1><p>It has stood by the river since the town was founded, and it still grinds corn every autumn.</p>"
    fill = {"menu": "<div class=header><a>Home</a> <a>News</a></div>", "text": text, "text2": text.replace("mill", "well"),
            "rest": "<div class=footer>All rights reserved by the publisher of this page.</div>"}
    rows = spark.createDataFrame([(i, page.format(**fill)) for i, page in enumerate(layouts)], "page_id long, html string")
    want = "The old mill\nIt has stood by the river since the town was founded, and it still grinds corn every autumn."
    assert {r.page_id: r.text for r in html_text.extract_text(rows).collect()} == dict.fromkeys(range(len(layouts)), want)


def test_toxic_texts_held_out(spark):
    """The insults are made up for the test."""
    rng = random.Random(8)
    make = lambda bad: " ".join(_words(rng, 30).split() + (rng.sample(["qworzt", "zuxxok", "wyrrqu"], 2) if bad else []))
    learned = [(make(i % 3 == 0), i % 3 == 0) for i in range(300)]
    model = toxicity.fit(*zip(*learned))
    held = [make(i % 2 == 0) for i in range(40)]
    rows = toxicity.score_toxicity(_docs(spark, held + [None, ""]), model).orderBy("doc_id").collect()
    assert sum(r.predicted == (r.doc_id % 2 == 0) for r in rows[:40]) >= 38
    assert rows[40].predicted == rows[41].predicted == 0


def test_secrets_found_and_blanked(spark, odd_texts):
    """The credentials are made up for the test."""
    rng = random.Random(9)
    secret = hashlib.sha1(b"made up").hexdigest()
    texts = [*odd_texts, *[_words(rng, 50) + " " + _words(rng, 3).replace(" ", "") * 3 for _ in range(80)], f'x token = "{secret}" y {secret}']
    docs = _docs(spark, texts)
    found = secret_scan.scan_secrets(docs)
    assert {(r.doc_id, r.value) for r in found.collect()} == {(len(texts) - 1, secret)}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs.withColumn("secret_values", F.lit(1)), found).collect()}
    assert clean[len(texts) - 1] == 'x token = "[SECRET]" y [SECRET]'
    assert all(clean[i] == t for i, t in enumerate(texts[:-1]))


def test_secrets_and_what_looks_like_them(spark):
    """The credentials are made up for the test."""
    key = hashlib.sha256(b"made up too").hexdigest()
    true = {f"password={'p@ss!w0rd#1'} and": "p@ss!w0rd#1", f'api_key: "{key[:32]}"': key[:32], f"use AKIA{key[:16].upper()} here": "AKIA" + key[:16].upper()}
    false = ["call +1 (017) 555-7713 now", "phone 555-0142", f"commit {key[:40]} fixed it", "card 4929963689861572", "invoice 2024-000123",
             "the secret: nothing", "see 2024/05/12/report", "Donaudampfschifffahrt", ""]
    found = secret_scan.scan_secrets(_docs(spark, [*true, *false, None])).collect()
    assert [r.value for r in sorted(found)] == list(true.values())
    assert secret_scan.scan_secrets(_docs(spark, ["x"]).limit(0)).count() == 0


def test_languages_of_odd_texts(spark):
    rng = random.Random(12)
    learned = [(_words(rng, 30, letters), letters) for letters in ("abcde", "vwxyz") for _ in range(30)]
    model = language.train_language_model(spark.createDataFrame(learned, "text string, lang string"))
    docs = _docs(spark, [None, "", "½ ² ①", "12", _words(rng, 9, "abcde"), "vwxyzy" * 2000]).withColumn("identified", F.lit("kept"))
    rows = language.identify_languages(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["und"] * 4 + ["abcde", "vwxyz"] and {r.identified for r in rows} == {"kept"}
    ignorant = language.train_language_model(spark.createDataFrame([(None, "en"), ("x", None)], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(docs, ignorant).collect()} == {"und"}
