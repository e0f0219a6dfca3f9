import corpus_pipeline as pipeline


def test_near_duplicates_are_judged_by_row(spark):
    """Two made-up texts share an id; only the one that is a copy goes."""
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, a), (5, a), (5, b), (9, b + " end"), (12, None), (None, "some other words of a text without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.near_duplicate_join(spark, docs, "")
    assert left.columns == docs.columns
    assert {(r.doc_id, r.text) for r in left.collect()} == {rows[0], rows[2], rows[4], rows[5]}
