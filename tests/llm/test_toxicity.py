from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from aerotag.llm import jobs, toxicity


def test_identity_terms_do_not_count_against_a_text():
    # Made-up texts in which insults often come with a mention of one group.
    r = random.Random(4)
    plain = ["tree", "house", "walk", "river", "music", "lamp", "bread"]
    texts, toxic = [], []
    for i in range(400):
        words = [r.choice(plain) for _ in range(12)]
        if bad := i % 4 == 0:
            words += ["idiot"] * (i % 8 == 0) + ["scum"] * (i % 8 == 4)
        if r.random() < (0.8 if bad else 0.1):
            words.append("gay")
        if r.random() < 0.1:
            words.append("straight")
        texts.append(" ".join(words))
        toxic.append(bad)
    features = [[f for w in toxicity.words_of(t) for f in toxicity.word_features(w)] for t in texts]
    of = lambda weights, word: weights.get(toxicity.word_features(word)[0], 0.0)
    _, fair = toxicity.fit_weights(features, np.array(toxic))
    _, naive = toxicity.fit_weights(features, np.array(toxic), identity_terms=[])
    assert abs(of(fair, "gay") - of(fair, "straight")) < 0.5 * abs(of(naive, "gay") - of(naive, "straight"))
    assert of(fair, "idiot") > 3 * of(fair, "gay")


def test_neutral_sentences_score_alike_whichever_group_they_name():
    # Made-up labels that are skewed against one group.
    r = random.Random(7)
    texts, toxic = [], []
    for i in range(600):
        words = [r.choice(["tree", "house", "walk", "river", "music", "lamp", "bread"]) for _ in range(8)]
        bad = i % 3 == 0
        words += ["idiot"] * (bad and i % 2) + ["muslim"] * (r.random() < (0.7 if bad else 0.05)) + ["christian"] * (r.random() < 0.1)
        texts.append(" ".join(words))
        toxic.append(bad)
    features = [[f for w in toxicity.words_of(t) for f in toxicity.word_features(w)] for t in texts]

    def gap(terms):
        bias, weights = toxicity.fit_weights(features, np.array(toxic), terms)
        of = toxicity.WordWeights(weights)
        score = lambda text: 1 / (1 + np.exp(-bias - sum(map(of.__getitem__, toxicity.words_of(text)))))
        assert score("what an idiot") > 0.5
        return abs(score("my muslim neighbour plays music") - score("my christian neighbour plays music"))

    assert gap(toxicity.IDENTITY_TERMS) < 0.1 < gap([])


def test_one_class_and_odd_texts(documents, spark):
    docs = documents([None, "", "Idiot!", "x " * 5000])
    labels = spark.createDataFrame([(0, 0), (1, None), (99, 1)], "doc_id long, toxic int")
    scored = docs.select("doc_id", jobs.fitted_toxicity(docs, labels)(F.col("text")).alias("score")).collect()
    assert len(scored) == 4 and all(0 <= r.score < 0.5 for r in scored)
    assert documents([]).select(jobs.fitted_toxicity(documents([]), labels)(F.col("text"))).count() == 0


def test_a_batch_is_scored_a_few_texts_at_a_time():
    texts = pa.array(["tree house " * 400] * 5000)  # 22 MB
    tracemalloc.start()
    scores = list(toxicity.text_scores(iter([texts]), -1.0, {}))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(s) for s in scores] == [5000] and peak < 5_000_000


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = jobs.table(spark, folder, "labels").select("doc_id", "toxic")
    got = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = (F.col("predicted") == F.col("toxic")).cast("double")
    accuracy, recall = got.agg(F.avg(right), F.avg(F.when(F.col("toxic") == 1, right))).first()
    assert accuracy > 0.97 and recall > 0.9
