from __future__ import annotations

import numpy as np

from martsmith.llm.language_id import LanguageFilters, grams, learn_languages, predict_language
from martsmith.llm.quality import FEATURES, fit_quality, learn_quality, quality_score, text_features
from tests.llm.conftest import prose

SYLLABLES = {"aa": "ba de fi lo mu ra to", "bb": "queux elle oi ment ré", "cc": "ba elle fi ung heit sch"}


def test_languages_of_unseen_texts(spark, no_docs, null_docs):
    known = [(n, prose(n, 80, SYLLABLES[la]), la) for la in SYLLABLES for n in range(40)]
    filters = learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert filters.languages == ["aa", "bb", "cc"]
    unseen = [(la, filters.predict(prose(n, 8, SYLLABLES[la]))) for la in SYLLABLES for n in range(100, 200)]
    assert np.mean([la == found for la, (found, _) in unseen]) > 0.97
    assert all(0 <= score <= 1 for _, (_, score) in unseen)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("日本語",)], "text string")
    got = [r.x.lang for r in odd.select(predict_language(odd.text, filters).alias("x")).collect()]
    assert got == ["und", "und", "und", "aa"]
    assert learn_languages(no_docs).predict("text") == ("und", 0.0)
    assert learn_languages(null_docs).languages == []


def test_filters_answer_for_more_than_eight_languages():
    known = {f"l{n:02}": grams(prose(n, 50, f"x{chr(97 + n)} {chr(97 + n)}y")) for n in range(20)}
    filters = LanguageFilters.build(known)
    assert all(filters.predict(prose(n + 50, 20, f"x{chr(97 + n)} {chr(97 + n)}y"))[0] == f"l{n:02}" for n in range(20))


def test_quality_learns_single_features_and_pairs():
    pick = np.random.default_rng(1)
    rows = pick.random((4000, len(FEATURES)))
    labels = ((rows[:, 0] > 0.3) & ((rows[:, 1] > 0.5) == (rows[:, 2] > 0.5))).astype(float)
    model = fit_quality(rows[:3000], labels[:3000])
    assert (1, 2) in model.pairs
    assert np.mean((model.score(rows[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_quality_of_documents(spark, docs, no_docs, null_docs):
    good = [(n, prose(n, 60) + ".") for n in range(60)]
    bad = [(n + 100, " ".join(w + "$$$" for w in prose(n, 60).split())) for n in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n < 100)) for n, _ in good[:40] + bad[:40]] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = learn_quality(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", quality_score(table.text, model).alias("s")).collect()}
    assert min(scores[n] for n, _ in good) > 0.5 > max(scores[n] for n, _ in bad)
    for odd in (docs, null_docs, no_docs):
        assert all(0 <= r.s <= 1 for r in odd.select(quality_score(odd.text, model).alias("s")).collect())
    untaught = learn_quality(no_docs, labels)
    assert untaught.score(np.array([text_features("x")])).tolist() == [0.5]
