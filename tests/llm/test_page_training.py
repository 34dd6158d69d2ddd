"""Which pages the main-text model learns from."""

from contrail.llm import main_text

SCHEMA = "page_id long, url string, html string"


def test_rare_labelled_pages_are_all_learned_from(spark):
    plain = '<div class="menu">Home</div><div class="story"><p>A long story about a town</div>'
    marked = '<div class="menu">Home</div><article class="story"><p>A long story about a town</article>'
    rows = [(k, "u", marked if k % 1000 == 7 else f"<!-- <main> -->{plain}" if k % 3 else plain) for k in range(5000)]
    got = {r.text for r in main_text.extract(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"A long story about a town"}


def test_without_labelled_pages_all_but_named_parts_is_kept(spark):
    rows = [(1, "u", "<nav>Home</nav><div><p>Text</div><div class=footer>End</div>")]
    assert main_text.extract(spark.createDataFrame(rows, SCHEMA)).first().text == "Text"


def test_the_sample_is_bounded_without_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(main_text, "TreeModel", seen.append)
    main_text.train(spark.createDataFrame([(None, "u", f"<main>{k % 3000}</main>") for k in range(6000)], SCHEMA))
    assert 200 <= len(seen[0]) <= 800
