"""Each stage of the corpus pipeline on what the stage before it kept."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_jaccard_join import brute_force
from tillroll.llm import jobs
from tillroll.llm.storage import materialise


@pytest.fixture(scope="module")
def stages(spark, data_root) -> list[list]:
    """The rows of the documents and of every stage after them."""
    folder = str(data_root / "sf0.01")
    docs = jobs.table(spark, folder, "documents")
    found = [docs.collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, folder), "test-stage")
        found.append(docs.collect())
    return found


@pytest.fixture(scope="module")
def quality(spark, data_root) -> dict[int, int]:
    return {r.doc_id: r.quality for r in jobs.table(spark, str(data_root / "sf0.01"), "labels").collect()}


def test_quality_stages_drop_bad_documents_and_leave_good_ones(stages, quality):
    documents, by_rules, by_model = ({r.doc_id: r for r in rows} for rows in stages[:3])
    assert all(documents[k] == r for k, r in by_rules.items()) and all(by_rules[k] == r for k, r in by_model.items())
    for k, r in documents.items():
        words = (r.text or "").split()
        seen = Counter(zip(*(words[i:] for i in range(5))))
        if len(words) < 10 or all(seen[w] > 1 for w in seen):
            assert k not in by_rules
    for kept, least_good, most_bad in ((by_rules, 0.95, 0.3), (by_model, 0.93, 0.1)):
        share = lambda label: np.mean([k in kept for k, q in quality.items() if q == label])
        assert share(1) > least_good and share(0) < most_bad


def test_one_document_of_each_group_of_near_copies_stays(stages):
    component = {k: c for k, (_, c, _) in brute_force([(r.doc_id, r.text) for r in stages[2]]).items()}
    assert sorted(r.doc_id for r in stages[3]) == sorted(set(component.values()))
    assert len(set(component.values())) < len(component)


def test_credentials_are_blanked_and_all_else_stays(stages):
    secret = re.compile(r"AKIA[A-Z0-9]{14,}|[0-9a-f]{16,}")
    before = {r.doc_id: r for r in stages[3]}
    assert before.keys() == {r.doc_id for r in stages[4]} and any(secret.search(r.text) for r in stages[3])
    for r in stages[4]:
        assert not secret.search(r.text) and r.n_chars == len(r.text)
        parts = re.split(r"\[(?:assign|access|hex|key|identity|endpoint)\]", r.text)
        assert re.fullmatch(".+?".join(map(re.escape, parts)), before[r.doc_id].text, re.S)


def test_every_token_of_the_kept_documents_is_packed(stages):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    packed, filled = Counter(), Counter()
    for r in stages[5]:
        packed[r.doc_id] += r.length
        filled[r.sequence_id] += r.length
    assert packed == {r.doc_id: len(tokenizer.encode(r.text, add_special_tokens=False).ids) + 1 for r in stages[4]}
    assert max(filled.values()) <= 2048 and len(filled) <= 1.02 * sum(filled.values()) / 2048 + 1
