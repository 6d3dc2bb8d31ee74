"""The quality model must learn from texts and score odd rows."""

import numpy as np

from quarry.llm.quality import fit_additive_model, keep_good_documents, score_quality


def test_model_learns_single_features_and_an_interaction():
    rng = np.random.default_rng(5)
    features = rng.random((6000, 4))
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)) | (features[:, 2] > 0.9)
    model = fit_additive_model(features[:4000], labels[:4000].astype(float))
    assert ((model.score(features[4000:]) >= 0.5) == labels[4000:]).mean() > 0.93


def test_held_out_documents_and_odd_rows(spark):
    # made-up texts: plain sentences are good, runs of marks are not
    rows = [(i, f"Some plain words number {i} in a row." if i % 3 else f"ab### cd### {i}### ***", "x") for i in range(600)]
    rows += [(None, "Some plain words in a row.", "x"), (700, None, None), (701, "", "x"), (5, rows[5][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(3, None), (None, 1), (999, 1)],
                                   "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in got if r.held_out and r.doc_id < 600)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {None, *(i for i in range(600) if i % 3)}


def test_empty_tables(spark):
    docs, labels = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "doc_id long, quality int"))
    assert score_quality(docs, labels).count() == 0
    one = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    assert [r.score for r in score_quality(one, labels).collect()] == [0.5]
