"""What the line labeller learns from long and mixed texts, and how it decodes."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tillroll.llm import jobs
from tillroll.llm.line_labels import LineModel, apply_quality_rules, content_lines, line_features, train_line_model
from tillroll.llm.line_stats import line_stats
from tillroll.llm.texts import WordHashes


def test_boilerplate_at_the_end_of_long_texts_is_learnt(spark):
    # Made-up pages: bad ones open like good ones and end in link bars.
    draw = random.Random(3)
    prose = ["The " + " ".join("".join(draw.choices("aeinorst", k=5)) for _ in range(11)) + "." for _ in range(70)]
    bars = [f"Home{i} | Shop{i} | Cart{i} | Help{i} | Login{i}" for i in range(300)]
    rows = [(k, "\n".join(prose if k % 4 else prose + bars)) for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(20)], "doc_id long, quality int")
    model = train_line_model(docs, labels)
    pages = spark.createDataFrame([(1, "\n".join(prose[:30])), (2, "\n".join(bars[:30]))], "doc_id long, text string")
    kept = apply_quality_rules(pages, model, ["doc_id"]).select("row.doc_id", "result.kept").collect()
    assert {r.doc_id: r.kept for r in kept} == {1: True, 2: False}


def test_boilerplate_inside_good_texts_is_told_apart(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = jobs.table(spark, folder, "documents"), jobs.table(spark, folder, "labels")
    model = train_line_model(docs, labels)
    texts = {1: [], 0: []}
    for r in docs.join(labels, "doc_id").where("length(text) BETWEEN 100 AND 5000").select("text", "quality").collect():
        texts.get(r.quality, []).append(r.text.encode())
    missed = wrong = bad_lines = good_lines = 0
    for good, bad in zip(texts[1], texts[0]):
        n = len(line_stats([good], WordHashes()).words)
        both = line_stats([good + b"\n" + bad], WordHashes())
        content = content_lines(model, line_features(both), both.text_of)
        missed, bad_lines = missed + content[n:].sum(), bad_lines + len(content) - n
        wrong, good_lines = wrong + (~content[:n]).sum(), good_lines + n
    assert bad_lines > 50 and missed < 0.25 * bad_lines and wrong < 0.06 * good_lines


def test_viterbi_labels_are_the_likeliest_of_all(spark):
    draw = np.random.default_rng(8)
    model = LineModel(draw.normal(size=10), draw.normal(size=(2, 2)))
    text_of = np.repeat([0, 1, 3], [6, 1, 4])
    features = draw.normal(size=(len(text_of), 10))
    found = content_lines(model, features, text_of)
    for text in set(text_of):
        local = features[text_of == text] @ model.weights
        value = lambda labels: sum(x for x, on in zip(local, labels) if on) + sum(model.moves[a, b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product((0, 1), repeat=len(local)), key=value)
        assert tuple(found[text_of == text].astype(int)) == best
