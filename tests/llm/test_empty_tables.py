"""Every corpus operator gives an empty result for empty tables, and a row per document without labels."""

import pytest

from fleetlake.llm import decontamination, language, licenses, packing, pagetext, privacy, quality, simhash, toxicity, urls

DOCS, PAGES = "doc_id long, text string, lang string", "page_id long, url string, html string"
LABELS, QUESTIONS = "doc_id long, toxic int, quality int", "item_id long, text string"

OPERATORS = {
    "packing": lambda t: packing.pack(t(DOCS), packing.vocabulary_file()),
    "near duplicates": lambda t: simhash.near_duplicates(t(DOCS)),
    "one per group": lambda t: simhash.keep_one_per_group(t(DOCS)),
    "licenses": lambda t: licenses.find_licenses(t(DOCS)),
    "page text": lambda t: pagetext.extract(t(PAGES)),
    "leaks": lambda t: decontamination.find_leaks(t(DOCS), t(QUESTIONS)),
    "without leaks": lambda t: decontamination.remove_leaked(t(DOCS), t(QUESTIONS)),
    "quality": lambda t: quality.judge(t(DOCS), t(LABELS)),
    "language": lambda t: language.identify(t(DOCS), language.train(t(DOCS))),
    "addresses": lambda t: urls.judge(t(PAGES)),
    "without toxic": lambda t: toxicity.remove_toxic(t(DOCS), t(LABELS)),
    "personal data": lambda t: privacy.find_personal_data(t(DOCS)),
    "sanitised": lambda t: privacy.sanitise(t(DOCS)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables(spark, name):
    assert OPERATORS[name](lambda schema: spark.createDataFrame([], schema)).collect() == []


def test_documents_without_labels_or_questions(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "en"), (3, "a few plain words", None)], DOCS)
    none = lambda schema: spark.createDataFrame([], schema)
    assert language.identify(docs, language.train(none(DOCS))).count() == 3
    assert quality.judge(docs, none(LABELS)).count() == 3
    assert decontamination.find_leaks(docs, none(QUESTIONS)).count() == 0
    assert decontamination.remove_leaked(docs, none(QUESTIONS)).count() == 3
    assert toxicity.score(docs, toxicity.train(docs, none(LABELS))).count() == 3
