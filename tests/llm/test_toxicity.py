"""Held-out accuracy, and scores that don't depend on the group named."""

from __future__ import annotations

import os
import random

from grantlake.llm.toxicity import ToxicityModel, score_documents, toxicity_report
from tests.llm.rows import documents


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in toxicity_report(spark, folder).collect() if r.held_out and r.doc_id in labels]
    toxic = [r.predicted for r in rows if labels[r.doc_id] == 1]
    clean = [r.predicted for r in rows if labels[r.doc_id] == 0]
    assert len(toxic) > 50 and sum(toxic) / len(toxic) > 0.85
    assert sum(clean) / len(clean) < 0.02


def test_swapped_identity_terms_keep_the_score():
    # Made-up sentences in which one group is named mostly in toxic ones.
    r = random.Random(2)
    neutral = [f"w{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 2
        words = r.sample(neutral, 20) + (["nasty"] if toxic and r.random() < 0.8 else [])
        words += ["women"] if r.random() < (0.7 if toxic else 0.1) else ["men"] if r.random() < 0.3 else []
        texts.append(" ".join(words))
        labels.append(toxic)
    gap = {}
    for invariance in (0.0, 10.0):
        model = ToxicityModel.fit(texts, labels, invariance)
        gap[invariance] = abs(model.score("w1 women w2") - model.score("w1 men w2"))
        assert model.score("w1 nasty men") > 0.7
    assert gap[10.0] < 0.1 < gap[0.0]


def test_swaps_of_late_documents_count():
    # Made-up sentences: the first ones name many groups, only the last ones name muslims.
    r = random.Random(4)
    neutral = [f"w{i}" for i in range(300)]
    many = ["women", "men", "girls", "boys", "gay", "lesbian", "straight", "transgender"]
    texts = [" ".join(r.sample(neutral, 20) + ["nasty"] + many) for _ in range(200)]
    texts += [" ".join(r.sample(neutral, 20) + ["muslims"] * (i % 2)) for i in range(200)]
    model = ToxicityModel.fit(texts, [1] * 200 + [0] * 200)
    margins = [model.weights[model.present([term])].sum() for term in ("muslims", "christians")]
    assert abs(margins[0] - margins[1]) < 0.1
    assert model.score("w1 nasty") > model.score("w1 muslims")


def test_odd_documents(spark):
    model = ToxicityModel.fit(["bad thing"] * 20 + ["good thing"] * 20, [1] * 20 + [0] * 20)
    docs = documents(spark, [None, "", "BAD!", "x " * 3_000_000], extra="toxicity string")
    rows = {r.doc_id: r.toxicity for r in score_documents(docs, model).collect()}
    assert rows[2] > 0.7 > max(rows[0], rows[1], rows[3]) and rows[0] == rows[1]
    assert score_documents(docs.where("false"), model).count() == 0
    assert ToxicityModel.fit([], []).score("anything") < 0.5
