"""Every operator gives a defined result for odd rows and for empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfspark.llm import decontamination, language_id, neighbours, packing, pii, repeated_bytes, simhash, token_counts, toxicity, url_filter


def operators(spark):
    labels = spark.createDataFrame([(5, 0, 1), (6, 1, 0), (6, 1, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (3, "one two three four five six")], "item_id bigint, text string")
    return {
        "toxicity": lambda d: toxicity.toxicity_scores(d, toxicity.train(d, labels)),
        "languages": lambda d: language_id.languages(d, language_id.train(d)),
        "near duplicates": simhash.near_duplicate_classes,
        "personal data": lambda d: pii.personal_data(d, pii.train(d)),
        "repeated bytes": repeated_bytes.without_repeats,
        "token counts": token_counts.token_counts,
        "packing": packing.pack_documents,
        "leaks": lambda d: decontamination.benchmark_leaks(d, items),
    }


@pytest.mark.parametrize("name", ["toxicity", "languages", "near duplicates", "personal data", "repeated bytes", "token counts", "packing", "leaks"])
def test_odd_and_empty_documents(spark, odd_documents, name):
    run = operators(spark)[name]
    found = run(odd_documents).collect()
    if name not in ("packing", "leaks"):
        assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd_documents.collect())
    empty = run(odd_documents.limit(0))
    assert empty.collect() == []


def test_stages_keep_odd_documents_and_columns(spark, odd_documents, scratch):
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    odd_documents.write.parquet(f"{scratch}/documents.parquet")
    # Names that the stages could use themselves.
    odd_documents = odd_documents.withColumns({name: F.lit(7) for name in ("found_id", "component_id", "item_id", "predicted", "root")})
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == odd_documents.columns
    # Null, empty and mark-only texts: the first two have no words and are one class.
    assert {r.doc_id for r in docs.select("doc_id").collect()} == {1, 3, 4, 5, 6, 7, None}
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == 7


def test_odd_addresses(spark):
    pages = spark.createDataFrame([(1, None, "h"), (2, "", "h"), (3, "no scheme", "h"), (4, "http://X.org", "h"), (5, "http://a.org/", "h"), (5, "http://a.org/", "h"), (None, "ftp://é.com/fr/ü?x#y", "h")], "page_id bigint, url string, host string")
    found = sorted((str(r.page_id), r.host, r.path, r.rule, r.verdict) for r in url_filter.url_verdicts(pages).collect())
    assert found == [
        ("1", "", "", None, "allow"), ("2", "", "", None, "allow"), ("3", "", "", None, "allow"), ("4", "x.org", "", None, "allow"),
        ("5", "a.org", "/", "org/", "allow"), ("5", "a.org", "/", "org/", "allow"), ("None", "é.com", "/fr/ü", "com/fr/", "allow"),
    ]
    assert url_filter.url_verdicts(pages.limit(0)).collect() == []


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0, 2.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").withColumn("node", F.lit("x"))
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 7, 2.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.col("vec_id") == 0).collect() == []


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "this is the one", "en"), (2, "das ist ein Haus", "de"), (3, "½ ²", None), (4, "Ⅷ 12", None), (5, "ª", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.languages(docs, language_id.train(docs)).collect()}
    assert found[3] == found[4] == "und" and found[5] != "und"
