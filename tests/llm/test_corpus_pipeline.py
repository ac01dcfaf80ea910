"""The whole way from documents to packed sequences."""

from pyspark.sql import functions as F

import corpus_pipeline

from made_texts import prose, tables_dir


def test_stages_keep_clean_documents_and_one_of_each_group(spark, tmp_path):
    folder = tables_dir("sf0.01")
    docs = first = spark.read.parquet(folder + "/documents.parquet")
    ids = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        if number < 4:
            assert docs.dtypes == first.dtypes
        ids[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
    assert ids["near duplicates"] == ids["source mixing"] == ids["packing"]
    good = {r.doc_id for r in spark.read.parquet(folder + "/labels.parquet").filter("quality = 1").collect()}
    assert len(good & ids["quality rules"]) > 0.9 * len(good)
    assert 0.8 * len(ids["quality rules"]) < len(ids["near duplicates"]) < len(ids["quality rules"])


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    folder = tables_dir("odd")
    for name, docs in (("odd", spark.read.parquet(folder + "/documents.parquet")), ("empty", spark.read.parquet(folder + "/documents.parquet").limit(0))):
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}{number}")
            docs = spark.read.parquet(f"{tmp_path}/{name}{number}")
        assert (docs.count() > 0) == (name == "odd")


def test_each_row_is_judged_by_its_own_text(spark):
    folder = tables_dir("sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet")
    good = corpus_pipeline.drop_poor_quality(spark, docs, folder).orderBy("doc_id").first()
    made = spark.createDataFrame([good, good], docs.schema).limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    poor = made.withColumns({"doc_id": F.lit(good.doc_id), "text": F.lit("too short")})
    kept = corpus_pipeline.drop_poor_quality(spark, docs.union(made).union(poor), folder)
    assert [r.text for r in kept.filter("doc_id is null").collect()] == [good.text]
    assert [r.text for r in kept.filter(F.col("doc_id") == good.doc_id).collect()] == [good.text]


def test_one_row_of_each_class_stays(spark, documents):
    """Made-up texts whose rows repeat ids or have none."""
    a, b, c, d = (prose(k, 80) for k in range(4))
    rows = [(1, a), (1, a), (None, a), (2, a + " x"), (2, b), (None, c), (None, c + " x"), (None, c), (3, d), (4, d)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text.removesuffix(" x")) for r in kept) == sorted([(1, a), (2, b), (0, c), (3, d)])


def test_every_repeated_passage_stays_somewhere(spark):
    """Made-up documents: the second is mostly a copy of the first, and the third repeats the rest of it."""
    long, short, own = prose(1, 400), prose(2, 60), prose(3, 100)
    rows = [(1, long), (5, f"{long}\n{short}"), (9, f"{short}\n{own}"), (11, long), (12, None), (13, "")]
    docs = spark.createDataFrame([(key, text, 7, key) for key, text in rows], "doc_id long, text string, n_words int, row_key long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    found = {r.doc_id: r for r in kept.collect()}
    assert sorted(found) == [1, 5, 9, 12, 13] and all(r.n_words == 7 and r.row_key == key for key, r in found.items())
    together = "\n".join(r.text or "" for r in found.values())
    assert [together.count(passage) for passage in (long, short, own)] == [1, 1, 1]
