"""The URL models against counts in plain dictionaries. All URLs are made up for the test."""

import random
from collections import Counter
from math import log

import pytest

from contrail.llm import url_filter


def test_ratios_follow_exact_counts_on_many_contexts(spark):
    rng = random.Random(3)
    rows = [("http://" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=50)), k % 3 > 0) for k in range(3000)]
    counts = {True: Counter(), False: Counter()}
    for url, accepted in rows:
        for k in range(len(url)):
            for n in range(6):
                context = n, url[max(0, k - n) : k]
                counts[accepted][context] += 1
                counts[accepted][context, url[k]] += 1
    assert len(counts[True]) > 1 << 18

    def chance(url, side):
        total = 0.0
        for k in range(len(url)):
            p = 1 / 256
            for n in range(6):
                context = n, url[max(0, k - n) : k]
                p = (counts[side][context, url[k]] + 2 * p) / (counts[side][context] + 2)
            total += log(p)
        return total / len(url)

    labelled = spark.createDataFrame(rows, "url string, accepted boolean")
    urls = [(k, url) for k, (url, _) in enumerate(rows[:40])] + [(40, "http://new.example/x"), (41, None)]
    got = url_filter.with_ratio(spark.createDataFrame(urls, "page_id long, url string"), url_filter.context_counts(labelled)).collect()
    assert {r.page_id: r.ratio for r in got} == pytest.approx({k: chance(u, True) - chance(u, False) if u else 0.0 for k, u in urls})


def test_a_few_labels_are_enough_for_a_threshold(spark):
    urls = [f"http://good{k}.org/{k}" for k in range(6)] + [f"http://bad{k}.com/de/win" for k in range(6)] + ["http://bad.net/de/win", "http://good7.net/7"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge(pages, {"org/": "allow", "com/de/": "block"}).collect()}
    assert (got[12], got[13]) == ("block", "allow")
