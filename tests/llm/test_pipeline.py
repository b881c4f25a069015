"""The corpus pipeline: every stage's decisions take effect on the rows of the one before."""

from __future__ import annotations

from corpus_pipeline import STAGES, keep_known_languages


def test_stages(spark, docs, texts):
    learned_from = docs.filter("doc_id >= 20").withColumn("lang", docs.source)
    current = learned_from.unionByName(docs.filter("doc_id < 20"))
    seen = []
    for name, stage in STAGES:
        following = stage(spark, current, "").cache()
        seen.append({r["doc_id"] for r in following.select("doc_id").collect()})
        if name != "tokens":
            assert following.columns == docs.columns
        current = following
    language, exact, near, mixed, tokens = seen
    assert {3, 7, 8}.isdisjoint(language) and set(range(20, 60)) <= language
    assert 24 in exact and 124 not in exact and exact < language
    assert near < exact and 24 in near
    assert mixed <= near and tokens == mixed


def test_documents_with_letters_stay_where_no_language_is_known(spark, docs, texts):
    want = {i for i, text in texts.items() if any(map(str.isalpha, text or ""))}
    numbers = spark.createDataFrame([(1, "12 34", "en")], "doc_id long, text string, lang string")
    for unlabelled in (docs, docs.unionByName(numbers, allowMissingColumns=True)):
        kept = keep_known_languages(spark, unlabelled, "")
        assert kept.columns == docs.columns
        assert {r["doc_id"] for r in kept.select("doc_id").collect()} == want
