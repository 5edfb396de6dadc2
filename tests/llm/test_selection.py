"""Exact copies, resampling and hard negatives against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import random
import re
import zlib
from collections import Counter
from math import floor, isfinite, log

import pytest
from pyspark.sql import functions as F

from quire.llm import exact_copies, hard_negatives, resampling


def as_rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.mark.parametrize("table_bytes", [exact_copies.TABLE_BYTES, 8000])
def test_equal_texts(spark, table_bytes):
    pick = random.Random(1)
    texts = [None, "", " ", "a", "A", "long " * 5000, "long " * 5000 + "x", *("text %d" % i for i in range(60))]
    rows = [(i * 3 % 401, pick.choice(texts)) for i in range(400)] + [(None, "a"), (None, "only here"), (7, "twice"), (7, "twice")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, keep_id int, row string").repartition(5)
    got = exact_copies.equal_texts(documents, table_bytes=table_bytes).collect()
    ids, size = {}, Counter(t or "" for _, t in rows)
    for i, text in rows:
        ids[text or ""] = max(ids.get(text or "", -1), -1 if i is None else i)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = [(i, None if ids[t or ""] < 0 else ids[t or ""], size[t or ""], digest(t or "")) for i, t in rows]
    assert Counter(expected) == Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got)
    kept = [r for r in got if r["kept"]]
    assert len(kept) == len(size) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_equal_texts_of_an_empty_table(spark):
    assert not exact_copies.equal_texts(spark.createDataFrame([], "doc_id long, text string")).collect()


def plain_resample(documents, target, percent, least_words):
    def buckets(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        return len(words), [zlib.crc32(x) % 10000 for x in words + [a + b" " + b for a, b in zip(words, words[1:])]]

    s, t = (Counter(b for text in texts for b in buckets(text)[1]) for texts in ([x for _, x in documents], target))
    gain = lambda b: floor(1000 * log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out = []
    for i, text in documents:
        n, own = buckets(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append((i, n, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))))
    enough = sorted((r for r in out if r[1] >= least_words), key=lambda r: (-r[4], r[0] is None, r[0]))
    rank = {id(r): k + 1 for k, r in enumerate(enough[: percent * len(enough) // 100])}
    return [(i, n, weight, score, rank.get(id(r))) for r in out for i, _, n, weight, score in [r]]


def test_resampling(spark):
    pick = random.Random(2)
    words = ["the", "Cat", "sat", "É", "日本", "x1", "w" * 40, "on", "mat", "ÄRGER"]
    texts = [None, "", "one", "a " * 3000, *(" ,".join(pick.choices(words, k=pick.randint(1, 60))) for _ in range(200))]
    documents = [(pick.choice([i, i - 1000, i << 40]), t) for i, t in enumerate(texts)] + [(None, "the cat " * 20), (5, texts[30]), (5, texts[30])]
    target = ["the cat sat on the mat", None, "", "x1 the cat"]
    frame = spark.createDataFrame([(*r, 0.5) for r in documents], "doc_id long, text string, score double").repartition(3)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=40)
    assert as_rows(found) == sorted(plain_resample(documents, target, 40, 20), key=repr)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert not resampling.resample(nothing, nothing).collect()
    assert {r["weight"] for r in resampling.resample(frame.where("text is null"), nothing).collect()} == {0}


def test_radix_ranks_follow_the_keys(spark):
    pick = random.Random(3)
    values = [(pick.choice([-5, 0, 3, 1 << 40]), pick.randint(-(1 << 33), 1 << 33)) for _ in range(500)]
    rows = spark.createDataFrame(values, "a long, b long").repartition(4)
    ranked = resampling.radix_ranked(rows, [F.col("a"), F.col("b")]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 501))
    assert [(r["a"], r["b"]) for r in ranked] == sorted(values)


def plain_negatives(rows, anchor):
    good = {i: (str(label), tuple(floor(256 * x) for x in v)) for i, v, label in rows if None not in (i, v, label) and v and all(x is not None and isfinite(x) for x in v)}
    out = []
    for a in filter(anchor, good):
        label, own = good[a]
        scores = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in good.items() if i != a and len(v) == len(own))
        for p, i, _ in [x for x in scores if x[2] == label][:5]:
            inside = [(n, -s) for s, n, other in scores if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out += [(a, i, k + 1, n, -p, s) for k, (n, s) in enumerate(inside)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("block_numbers", [hard_negatives.BLOCK_NUMBERS, 30])
def test_hard_negatives(spark, block_numbers):
    pick = random.Random(4)
    rows = [(i, [pick.gauss(0.2, 1) for _ in range(6)], pick.randint(0, 3)) for i in range(300)]
    rows[100:140] = [(i, rows[0][1], i % 4) for i in range(100, 140)]  # many ties
    odd = [(1000, None, 1), (1010, [0.0] * 6, 1), (1020, [float("nan")] * 6, 1), (1030, [None] * 6, 1), (1040, [1.0, 2.0], 2), (1041, [1.0, 2.0], 2), (1042, [0.5, 1.0], 3), (1050, rows[0][1], None), (None, rows[0][1], 1), (1060, [], 1), (1070, rows[0][1], 77)]
    frame = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:20]], "vec_id long, embedding array<double>, label int, rank int").repartition(4)
    found = hard_negatives.mine(frame, F.col("vec_id") % 10 == 0, block_numbers=block_numbers)
    expected = plain_negatives(rows + odd, lambda i: i % 10 == 0)
    assert len(expected) > 300 and as_rows(found) == expected
    assert not hard_negatives.mine(frame.limit(0), F.col("vec_id") % 10 == 0).collect()
