"""Each corpus operator against a plain version of itself, on small made-up rows with odd ones among them."""

import os
import random
import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import bpe, decontaminate, language, license_scan, neighbours, ppm, simhash, substrings, url_rules, warc, words

WORDS = [a + b + c for a in ("ba", "ke", "mi", "so") for b in ("la", "ne", "ru") for c in ("", "t", "nd", "s")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def by_id(rows, id="doc_id"):
    return {r[id]: r for r in rows.collect()}


def test_url_rules(spark):
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "EXAMPLE.com", "example.com:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/x", "/es/?q", "?/en/", "/fr/#a")] + [None, "example.com/en/", "http://com/"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("old"))
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = by_id(url_rules.apply_rules(rows, rules), "page_id")
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == (host, path, rule, verdict)


def test_license_notices(spark):
    texts = [None, "", "All rights reserved. CC BY-SA, all rights\nreserved", "cc b y general public licenses", "GENERAL public license",
             "Released under the new MIT license", "é cc by é"]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    told = lambda i: tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels"))
    assert told(0) == told(1) == (0, 0, None, None, "", "")
    assert told(2) == (9, 3, 0, 6, "cc-by,reserved", "cc-by,reserved")
    assert told(3) == (6, 0, None, None, "", "")
    assert told(4)[1:] == (1, 0, 0, "gpl", "gpl")
    assert told(5)[4:] == ("", "mit")
    assert told(6)[:4] == (4, 1, 1, 1)


def test_archives_round_trip(spark, tmp_path):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "http://a/\r\nx", trap * 30), (2, None, None), (3, "http://b", "é" * 900), (4, "http://c", "é" * 900), (5, "http://d", "x"), (6, "http://e", "x"), (7, "u", trap)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = by_id(warc.read_archives(spark, f"{tmp_path}/warc"), "id")
    assert len(got) == len(pages)
    for i, _, html in pages:
        if i != 3:
            assert bytes(got[str(i)]["payload"]).decode() == (html or "") and got[str(i)]["record_type"] == "response"
    assert (got["3"]["record_type"], got["3"]["refers_to"], got["3"]["payload_bytes"]) == ("revisit", "4", 1800)
    assert got["3"]["payload_digest"] == got["4"]["payload_digest"]


@pytest.mark.parametrize("radius", [3, 4])
def test_fingerprints_meet_within_the_radius(spark, radius):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    for _ in range(160):  # chains of values a few bits apart
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, rng.integers(1, 7), replace=False).astype(np.uint64))
        prints = np.append(prints, rng.choice(prints) ^ flips)
    prints = np.unique(prints)
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints) <= radius):
            root[max(find(i), find(j))] = min(find(i), find(j))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    links = simhash.near_links(rows, radius).collect()
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    assert all(find(place[a]) == find(place[b]) for a, b in links)
    joined = simhash.connected_labels(rows.withColumnRenamed("fingerprint", "key"), spark.createDataFrame(links, "a long, b long"))
    assert len({r["label"] for r in joined.collect()}) == len({find(i) for i in range(len(prints))})


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.standard_normal((300, 12))]
    vectors[50:80] = [vectors[0]] * 30
    vectors += [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0]]
    got = neighbours.nearest(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for q in range(0, 300, 50):
        a = np.array(vectors[:300])
        cosine = np.round(a @ a[q] / np.linalg.norm(a, axis=1) / np.linalg.norm(a[q]), 12)
        hits += len({i for i in np.lexsort((np.arange(300), -cosine)).tolist() if i != q}.intersection(r["vec_id"] for r in got if r["query_id"] == q) & set([i for i in np.lexsort((np.arange(300), -cosine)).tolist() if i != q][:5]))
    assert len(got) == 30 and hits >= 27
    assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 0] == [50, 51, 52, 53, 54]


def test_text_scores(spark):
    texts = [None, "", "The cat", "the  Cat sat", prose(1, 300), prose(2, 80), "new words"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(ppm.score_texts(rows, F.col("doc_id") != 6))
    split = lambda t: (t or "").lower().split() + [None]
    seen = Counter(w for t in texts[:-1] for w in split(t))
    total = sum(seen.values())
    for i, t in enumerate(texts):
        base = sum(log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in split(t))
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["n_known"] == sum(w in seen for w in split(t)) and got[i]["n_tokens"] == len(split(t))
        assert got[i]["score"] < 0
    assert got[4]["score"] / len(texts[4]) > got[6]["score"] / len(texts[6])  # learned from the one, not from the other
    after = [int.from_bytes(context, "big") << 8 for context in (b"\0\0\0\0\0", b"e cat", b"zzzzz", b"zz th")]
    asked = spark.createDataFrame([(a + byte, 0, 1) for a in after for byte in range(256)], "key long, n long, uses long")
    found = ppm.chances_of(ppm.counts_of(rows).where("kind = 1").select("key", "n", F.col("n").alias("uses")).union(asked))
    chances = {r["key"]: r["chance"] for r in found.collect()}
    for a in after:
        assert sum(10 ** chances[a + byte] for byte in range(256)) == pytest.approx(1, abs=1e-4)


def test_rare_contexts_count_in_scores(spark):
    texts = [prose(i, 60) for i in range(12)] + ["Zebra quartz", "zebra  quilt"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = F.col("doc_id") % 4 != 1
    whole = by_id(ppm.score_texts(rows, learned))
    for most in (0, 40):
        got = by_id(ppm.score_texts(rows, learned, front_grams=most))
        for i in range(len(texts)):
            assert got[i]["score"] == pytest.approx(whole[i]["score"]) and got[i]["n_known"] == whole[i]["n_known"]
    untaught = by_id(ppm.score_texts(rows, F.lit(False)))
    assert all(untaught[i]["score"] == pytest.approx(-(len(t) + 1) * log10(256)) for i, t in enumerate(texts))


@pytest.mark.parametrize("crowded", [substrings.CROWDED, 1, 3])
def test_repeated_passages(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    shared, twice = prose(5, 40), prose(6, 13)
    texts = [prose(1, 60), f"{shared} {prose(2, 20)}", f"{prose(3, 9)}\n{shared}", f"{twice} x {twice}", None, "", shared[:60], f"{prose(4, 5)} {twice}", shared]
    texts += [f"{prose(20 + i, 15)} {shared} {prose(60 + i, 15)}" for i in range(30)]
    got = by_id(substrings.remove_later_copies(spark.createDataFrame([*enumerate(texts), (None, shared)], "doc_id long, text string")))
    seen = {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone |= {*range(k, k + 13)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
        assert got[i]["kept_text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert got[None]["n_removed"] == 0


def test_encoding_equals_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", " \n", "I'll don't x123 Straße é İ 日本 🙂🙂 a\x1cb c", "<|endoftext|>a<|EndOfText|>", "a" * 3000, prose(1, 500)]
    got = by_id(bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path))
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids and got[i]["n_tokens"] == len(ids)
        assert got[i]["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_languages(spark):
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"], "cc": ["eau", "oir", "que"]}
    speak = lambda lang, seed: " ".join("".join(random.Random(seed * 100 + i).choices(sounds[lang], k=3)) for i in range(30))
    rows = [(i, speak(lang, i), lang) for i, lang in enumerate(random.Random(0).choices(list(sounds), k=90))]
    odd = [(100, None, "aa"), (101, "", None), (102, "12 !?", "bb"), (None, speak("aa", 7), None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = by_id(language.identify(documents, language.train(documents.where("doc_id < 60"))))
    assert all(got[i]["lang_pred"] == lang and not got[i]["ambiguous"] for i, _, lang in rows[60:])
    assert [got[i]["lang_pred"] for i in (100, 101, 102, None)] == ["und", "und", "und", "aa"]
    untaught = language.identify(documents, language.train(documents.where("false")))
    assert {r["lang_pred"] for r in untaught.collect()} == {"und"}


def test_language_scores_do_not_depend_on_neighbours(spark):
    rows = [(i, text, lang) for i, (text, lang) in enumerate([("Re.", "aa"), ("", None), ("a", "bb"), ("katomi kato", "aa"), ("é", None), ("schungver ung", "bb")])]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    model, turned = language.train(frame(rows)), language.train(frame(rows[::-1]))
    assert np.array_equal(model.weights, turned.weights)
    together = by_id(language.identify(frame(rows), model))
    for row in rows:
        alone = language.identify(frame([row]), model).first()
        assert alone["lang_pred"] == together[row[0]]["lang_pred"] and alone["score"] == pytest.approx(together[row[0]]["score"], abs=1e-9)


def test_benchmark_leaks(spark):
    items = [prose(10 + i, 30) for i in range(5)]
    edited = items[2].split()
    edited[7], edited[15:17] = "changed", ["two", "more", "words"]
    texts = [f"{prose(1, 50)} {items[1].upper()}", f"{' '.join(edited)}, {prose(2, 50)}", prose(3, 200), None, "", f"{items[0]} {items[4]}"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "too short"), (11, items[0])], "item_id long, text string")
    got = decontaminate.find_leaks(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(0, 1), (1, 2), (5, 0), (5, 4)}
    assert {r["first_word"] for r in got if r["doc_id"] == 0} == {50}
    assert not decontaminate.find_leaks(documents, benchmark.where("false")).collect()


def test_words_with_equal_hash_halves_are_not_copies(spark):
    around = prose(8, 12)
    rows = spark.createDataFrame([(1, f"{around} n31411"), (2, f"{around} n131958"), (3, f"{around}  n31411")], "doc_id long, text string")
    assert {i: r["n_removed"] for i, r in by_id(substrings.remove_later_copies(rows)).items()} == {1: 0, 2: 0, 3: 13}


def test_words_with_one_hash_get_numbers_of_their_own(monkeypatch):
    data = np.frombuffer(b"one two one three " + b"long" * 20 + b" " + b"long" * 19 + b"lond two", np.uint8)
    text = words.Texts(None, data, np.array([0, len(data)])).split(words.BLANK_PARTED)
    plain = data.tobytes().split()
    for hashes in (text.hashes(), np.zeros(len(plain), np.uint64)):
        monkeypatch.setattr(words.Texts, "hashes", lambda self, h=hashes: h)
        number = words.word_numbers(text)
        assert all((number[i] == number[j]) == (plain[i] == plain[j]) for i in range(len(plain)) for j in range(len(plain)))


def test_license_rows_keep_their_documents(spark):
    rows = [(i, "all rights reserved" if i % 3 == 0 else prose(i, i % 7)) for i in range(3000)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string").repartition(16)))
    assert len(got) == 3000 and all(got[i]["n_base"] == (i % 3 == 0) and got[i]["n_words"] == len(t.split()) for i, t in rows)


def test_license_words_out_of_order_are_no_notice(spark):
    apache = "licensed under the apache license version 2 0"
    turned = "2 0 x version 2 x license version x apache license x the apache x under the x licensed under"
    texts = ["2 0 " * 5, turned, f"{apache} {'2 0 ' * 50}", apache.replace("the", "the new"), f"{'2 0 ' * 300}{apache}", " ".join([apache] * 3)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(texts))] == ["", "", "apache", "apache", "apache", "apache"]
    assert (got[4]["spans"][0]["first"], got[4]["spans"][0]["last"]) == (600, 607)


def test_license_base_labels_against_a_plain_search(spark):
    pick = random.Random(11)
    vocabulary = ["cc", "by", "General", "public", "license", "ALL", "rights", "reserved", "é", "x-y", "\n"]
    texts = [" ".join(pick.choices(vocabulary, k=pick.randint(0, 40))) for _ in range(200)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [(at, label) for label, phrases in license_scan.BASE_PHRASES.items() for p in phrases for at in range(len(own)) if own[at : at + len(p.split())] == p.split()]
        expected = (len(own), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places})))
        assert tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == expected


def test_short_items_with_every_fourth_word_changed(spark):
    items = [prose(30 + i, 15) for i in range(4)]
    edited = [" ".join(f"new{k}" if k % 4 == 3 else w for k, w in enumerate(item.split())) for item in items]
    documents = spark.createDataFrame([(i, f"{prose(50 + i, 40)} {text} {prose(60 + i, 40)}") for i, text in enumerate(edited)], "doc_id long, text string")
    found = decontaminate.find_leaks(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} >= {(i, i) for i in range(4)}


def test_archives_of_payloads_that_look_like_records(spark, tmp_path):
    trap = "WARC/1.1\r\n" * 300_000
    pages = [(1, "http://a", trap), (2, "http://b", "x" * 70_000), (3, "http://c", "small")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = by_id(warc.read_archives(spark, f"{tmp_path}/warc"), "id")
    assert {i: bytes(r["payload"]).decode() for i, r in got.items()} == {str(i): html for i, _, html in pages}


def test_empty_tables(spark):
    none = lambda columns: spark.createDataFrame([], columns)
    documents = none("doc_id long, text string, lang string")
    assert not license_scan.scan_licenses(documents).collect()
    assert not simhash.near_duplicates(documents).collect()
    assert not substrings.remove_later_copies(documents).collect()
    assert not neighbours.nearest(none("vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    assert not url_rules.apply_rules(none("page_id long, url string"), spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")).collect()
    assert not bpe.encode_texts(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()


def test_repeated_rows(spark):
    shared = prose(70, 30)
    rows = [(1, shared), (1, shared), (2, shared), (2, shared)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    cut = substrings.remove_later_copies(documents).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in cut) == [(1, 0), (1, 0), (2, 30), (2, 30)]
    assert [r["component_id"] for r in simhash.near_duplicates(documents).collect()] == [1] * 4
    assert len(license_scan.scan_licenses(documents).collect()) == 4
    leaks = decontaminate.find_leaks(documents, spark.createDataFrame([(5, shared), (5, shared)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in leaks) == [(1, 5), (1, 5), (2, 5), (2, 5)]
