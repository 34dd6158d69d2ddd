"""The documents that the language model learns from."""

from contrail.llm import languages


def test_the_sample_is_bounded_without_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(languages, "LanguageModel", lambda x, langs: seen.append(langs))
    rows = [(None, f"text {'a' * (k % 50)} {k}", "en") for k in range(4000)] + [(None, "same", "fr")] * 3000
    languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 200 <= seen[0].count("en") <= 800 and seen[0].count("fr") <= 800
