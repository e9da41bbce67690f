"""Corpus filters on tables whose extra columns have names they use themselves, and a very deep page."""

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import decontamination, pagetext, privacy, simhash, toxicity

EXTRA = "terms at_doc at_version toxicity spans version words whole kept_id rows fingerprint component_id tile host path rule cut place length bucket rank".split()


@pytest.fixture(scope="module")
def tables(spark):
    # made-up texts and addresses
    texts = ["mail a@b.cd now", None, "the quick brown fox sees a small red house", "mail a@b.cd now and then at the old pier"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(4)], "doc_id long, toxic int, quality int")
    bench = spark.createDataFrame([(1, texts[2])], "item_id long, text string")
    more = lambda frame: frame.withColumns({name: F.lit("own") for name in EXTRA})
    return more(docs), more(labels), more(bench)


def test_filters_keep_every_column(tables):
    docs, labels, bench = tables
    for kept in (simhash.keep_one_per_group(docs), decontamination.remove_leaked(docs, bench), privacy.sanitise(docs), toxicity.remove_toxic(docs, labels)):
        assert kept.columns == docs.columns
        assert all(row[name] == "own" for row in kept.collect() for name in EXTRA)


def test_deeply_nested_page():
    html = "<div class='x'>" * 50_000 + "deep <b>text</b>" + "</div>" * 50_000 + "<p>after"
    assert [text for _, _, text in pagetext.page_blocks(html)] == ["deep text", "after"]
