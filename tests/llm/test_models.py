"""Quality and language models on documents they did not learn from."""

from __future__ import annotations

import random

from starmart.llm import language_spans, quality_model


def test_quality_of_unseen_documents(spark):
    # Made-up prose, and junk made of shouted words and signs.
    rng = random.Random(2)
    good = [" ".join("".join(rng.choices("aeioulnrst", k=5)) for _ in range(60)) for _ in range(60)]
    junk = [" ".join("".join(rng.choices("AEIOULNRST", k=5)) + "!!" for _ in range(60)) for _ in range(60)]
    rows = [(i, t, int(i < 60)) for i, t in enumerate(good + junk)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3] + [(None, 1), (1, None)], "doc_id long, label int")
    model = quality_model.fit(docs, labels)
    scores = {r.doc_id: r.quality_score for r in quality_model.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows)


def test_quality_without_labels_and_with_odd_rows(spark, docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    scored = quality_model.score(docs, quality_model.fit(docs, none))
    assert scored.columns == ["doc_id", "text", "part", "keys", "quality_score"]
    assert {r.quality_score for r in scored.collect()} == {0.5}
    assert quality_model.score(no_docs, quality_model.fit(no_docs, none)).count() == 0


ENGLISH = "the house and the garden are where the children play with their friends in the summer "
GERMAN = "das haus und der garten sind wo die kinder im sommer mit ihren freunden spielen "
RUSSIAN = "дом и сад где дети играют летом со своими друзьями "


def test_spans_of_mixed_text(spark, docs, no_docs):
    rows = [(ENGLISH * 3, "en"), (GERMAN * 3, "de"), (RUSSIAN * 3, "ru"), (None, "en"), ("x", None)]
    model = language_spans.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    mixed = ENGLISH + GERMAN + RUSSIAN
    table = spark.createDataFrame([(1, mixed), (2, None), (3, "123 !?"), (4, ""), (5, "漢字"), (6, GERMAN), (6, GERMAN)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_spans.label_spans(table, model).collect()}
    assert [s.lang for s in got[1].spans] == ["en", "de", "ru"]
    assert mixed[got[1].spans[2].start :][: got[1].spans[2].length] == RUSSIAN.strip()
    assert [got[i].lang_pred for i in (2, 3, 4, 6)] == ["und", "und", "und", "de"]
    assert got[5].lang_pred in model.languages
    assert language_spans.label_spans(docs, model).count() == docs.count()
    empty = language_spans.fit(no_docs.selectExpr("text", "part as lang"))
    assert {r.lang_pred for r in language_spans.label_spans(docs, empty).collect()} == {"und"}
