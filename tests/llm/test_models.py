import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import decontamination, language_id, language_model, toxicity

from .helpers import by_id, documents, prose


def test_gradients_match_differences():
    model = language_model.RecurrentModel(np.array([9.0, 5, 3, 2, 4]), units=3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    words = np.array([[0, 1], [2, 4], [3, 0], [1, 2]])
    start = np.full((2, 3), 0.2)
    _, gradients, _ = model.window_gradients(start, words[:-1], words[1:])
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(gradients[name]).argmax(), weights.shape)
        losses = []
        for shift in (1e-5, -2e-5):
            weights[at] += shift
            losses.append(model.window_gradients(start, words[:-1], words[1:])[0])
        weights[at] += 1e-5
        assert np.isclose((losses[0] - losses[1]) / 2e-5, gradients[name][at], rtol=1e-3), name


def test_weights_change_by_adams_rule():
    draw, n, rate = np.random.default_rng(2), 640, 0.01
    weights = draw.standard_normal((5, 4)).astype(np.float32)
    expected, first, second, mean, square = weights.astype(float), np.zeros_like(weights), np.zeros_like(weights), 0, 0
    for step in range(20):
        gradient = (draw.standard_normal((5, 4)) * 10.0 ** draw.integers(-6, 3, (5, 4))).astype(np.float32)
        mean, square = 0.9 * mean + 0.1 * gradient / n, 0.999 * square + 0.001 * (gradient / n) ** 2
        expected -= rate * mean / (np.sqrt(square) + 1e-7)
        language_model.RecurrentModel.adapt(weights, gradient, first, second, rate, n)
    assert np.allclose(weights, expected, atol=1e-5)


def test_predictions_match_plain_softmaxes():
    draw = np.random.default_rng(1)
    model = language_model.RecurrentModel(draw.integers(1, 1000, 300).astype(float))
    states, targets = draw.uniform(-1, 1, (5000, model.units)).astype(np.float32), draw.integers(0, 300, 5000)
    for scale in (1, 10, 200):  # odds of large weights have to be shifted row by row
        w = {k: v * np.float32(1 if "bias" in k else scale) for k, v in model.weights.items()}
        classes, members = model.class_of[targets], model.member_of[targets]
        expected = 0
        for odds, own in ((states @ w["class"] + w["class_bias"], classes),
                          (np.einsum("nu,num->nm", states, w["member"][classes]) + w["member_bias"][classes], members)):
            top = odds.max(axis=1)
            expected += odds[np.arange(5000), own] - top - np.log(np.exp(odds - top[:, None]).sum(axis=1))
        kept, model.weights = model.weights, w
        gradients = {}
        assert np.allclose(model.predict(states, targets)[0], expected, rtol=1e-4, atol=1e-4)
        back = model.predict(states, targets, gradients)[1]
        assert all(np.isfinite(g).all() for g in [back, *gradients.values()])
        model.weights = kept


def test_scores_of_odd_texts(spark):
    docs = documents(spark, [prose(i, 120) for i in range(30)] + [None, "", "never seen"], extra=True)
    got = by_id(language_model.score_documents(spark, docs, F.col("doc_id") < 30))
    assert len(got) == 33 and all(r.score < 0 for r in got.values())
    assert got[30].n_tokens == got[31].n_tokens == 1 and got[30].score == got[31].score
    assert (got[32].n_tokens, got[32].n_known, got[0].train_tokens) == (3, 1, 30 * 121)


def test_network_learns_from_every_training_document(spark):
    # Made-up documents of 300 kB: each repeats two long words of its own in turn.
    docs = documents(spark, [" ".join([f"{i}a".ljust(100, "x"), f"{i}b".ljust(100, "x")] * 1500) for i in range(24)])
    got = by_id(language_model.score_documents(spark, docs, F.lit(True)))
    assert all(r.score > 0.8 * r.base_score for r in got.values()), [r.score / r.base_score for r in got.values()]


def test_toxic_words_and_exceptions(spark):
    # Made-up words stand for insults here.
    toxic = [prose(i, 30) + " Grumbold " + prose(i + 50, 10) for i in range(20)]
    docs = documents(spark, toxic + [prose(i + 100, 40) for i in range(20)] + ["grumb0lding you", "the grumbold inn", None, ""], extra=True)
    labelled = docs.where("doc_id < 40").select("doc_id", "text", (F.col("doc_id") < 20).cast("int").alias("toxic"))
    got = by_id(toxicity.score_toxicity(docs, labelled, exceptions=("the grumbold inn",)))
    assert [got[i].predicted for i in range(44)] == [1] * 20 + [0] * 20 + [1, 0, 0, 0]
    assert toxicity.drop_toxic(docs, labelled, ("the grumbold inn",)).columns == docs.columns


def test_languages_of_held_out_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    odd = documents(spark, [None, "", "123 !"]).select(F.col("doc_id") + 10**9, "text", "lang", "source", "n_chars").toDF(*docs.columns)
    got = language_id.identify_languages(docs.union(odd), docs.where("doc_id % 5 > 0")).withColumnRenamed("doc_id", "id")
    rows = got.join(docs, F.col("id") == F.col("doc_id"), "left").where("id % 5 = 0 or id >= 1000000000").collect()
    assert {r.lang_pred for r in rows if r.text is None} == {"und"}
    known = [r.lang_pred == r.lang for r in rows if r.lang is not None]
    assert sum(known) / len(known) > 0.97


def test_items_inside_long_documents(spark):
    items = [prose(500 + i, 12 + 7 * i) for i in range(12)]
    texts = [prose(i, 3000) + f" {item.upper()} " + prose(i + 40, 500) for i, item in enumerate(items)] + [prose(90, 2000), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    docs = documents(spark, texts, extra=True)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()} == {(i, i) for i in range(12)}
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {12, 13, 14}
