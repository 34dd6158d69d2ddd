"""Each stage of the corpus pipeline, and all of them in turn. All texts and addresses are made up for the test."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, score double, Lang_pred string, _terms string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklm", k=rng.randint(3, 8))) for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, 0.5, "own", "kept", None) for k, t, lang in rows], COLUMNS)


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "Some text", None), (2, "12 !", None), (3, None, None), (4, "Ж", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 4]


def test_language_stage_keeps_columns_named_like_its_own(spark):
    rows = [(k, f"{a} {k}", lang) for k, (a, lang) in enumerate([("the house and the tree", "en"), ("la casa y el arbol", "es")] * 20)]
    docs = documents(spark, [*rows, (90, "12 !", "en")])
    got = corpus_pipeline.known_language(spark, docs, "")
    assert got.columns == docs.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.where("doc_id < 90").collect()))


def test_one_of_each_group_stays_and_different_texts_with_one_id_too(spark):
    rng = random.Random(1)
    a, b, c = (words(rng, 80) for _ in range(3))
    docs = documents(spark, [(1, a, "en"), (2, a, "en"), (3, b, "en"), (3, b, "en"), (3, c, "en"), (4, None, None), (5, "", None)])
    got = corpus_pipeline.one_of_each(spark, docs, "")
    # without words, null and empty texts are near duplicates of each other
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == sorted([(1, a), (3, b), (3, c), (4, "")])


def test_personal_data_stage_keeps_columns_named_like_its_own(spark):
    docs = documents(spark, [(1, "Write to me@mail.example.com now", "en"), (2, None, "en")])
    got = {r.doc_id: r for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert got[1].text == "Write to [EMAIL] now" and got[1]["_terms"] == "kept" and got[1].n_chars == 20 and got[2].text is None


def test_whole_pipeline(spark, scratch):
    rng = random.Random(2)
    item = words(rng, 30)
    texts = [words(rng, 60) for _ in range(30)]
    rows = [(k, t, "en") for k, t in enumerate([*texts, texts[0], f"{words(rng, 20)} {item} {words(rng, 20)}", "123"])]
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in packed) == list(range(30))
