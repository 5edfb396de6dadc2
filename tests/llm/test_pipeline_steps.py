"""Each step of the corpus pipeline on made-up documents, whose own columns are named like the steps' results."""

import random

import corpus_pipeline as P

SOUNDS = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ver"]}
SHAPE = "doc_id long, text string, lang string, source string, n_chars long, score int, n_words int"


def speak(lang, seed, n=30):
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SOUNDS[lang], k=4)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), 7, -1) for i, t, lang in texts], SHAPE)


def kept(rows, docs):
    assert rows.columns == docs.columns
    found = rows.collect()
    assert all((r.source, r.score, r.n_words) == ("web", 7, -1) for r in found)
    return {r.doc_id: r.text for r in found}


def test_known_language(spark):
    docs = documents(spark, [(i, speak(lang, i), lang) for i in range(40) for lang in [["aa", "bb"][i % 2]]] + [(90, None, None), (91, "12 !", "aa"), (92, speak("aa", 5), None)])
    assert set(kept(P.known_language(spark, docs, ""), docs)) == {*range(40), 92}
    unlabelled = documents(spark, [(1, "text", None), (2, None, None)])
    assert len(kept(P.known_language(spark, unlabelled, ""), unlabelled)) == 2


def test_one_of_each_group(spark):
    docs = documents(spark, [(3, speak("aa", 1), None), (1, speak("aa", 1).upper(), None), (2, speak("bb", 2), None), (5, None, None), (4, "", None), (1, speak("aa", 1).upper(), None)])
    found = P.one_of_each_group(spark, docs, "")
    assert set(kept(found, docs)) == {1, 2, 4} and found.count() == 4


def test_passages_once(spark):
    shared = speak("aa", 3, 20)
    docs = documents(spark, [(1, shared, None), (2, f"before  {shared} after", None), (3, shared, None), (4, " spaced  text ", None), (5, None, None)])
    found = P.passages_once(spark, docs, "")
    assert kept(found, docs) == {1: shared, 2: "before after", 4: " spaced  text ", 5: None}
    assert {r.doc_id: r.n_chars for r in found.collect()}[2] == len("before after")


def test_without_benchmarks(spark, tmp_path):
    item = speak("bb", 4, 20)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{speak('aa', 1)} {item}", None), (2, speak("aa", 2), None), (3, None, None)])
    assert set(kept(P.without_benchmarks(spark, docs, str(tmp_path)), docs)) == {2, 3}


def test_all_steps(spark, tmp_path):
    texts = [(i, speak(lang, i, 60), lang) for i in range(30) for lang in [["aa", "bb"][i % 2]]]
    documents(spark, [*texts, (50, texts[0][1], "aa"), (51, None, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, texts[1][1][:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = P.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {*range(30)} - {1} and all(4 * r.n_tokens == len(r.ids) > 0 for r in found)
