"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tillroll.llm import jaccard_join, jobs


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int]]:
    sets = {}
    for k, text in rows:
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(set)
    for k, own in sets.items():
        for shingle in own:
            holders[shingle].add(k)
    parent = {k: k for k in sets}
    links = Counter()

    def root(k: int) -> int:
        while parent[k] != k:
            k = parent[k]
        return k

    for k, own in sets.items():
        for other in {o for shingle in own for o in holders[shingle] if o < k}:
            if 100 * len(own & sets[other]) >= 80 * len(own | sets[other]):
                links.update((k, other))
                a, b = root(k), root(other)
                parent[max(a, b)] = min(a, b)
    return {k: (len(own), root(k), links[k]) for k, own in sets.items()}


def found(df) -> dict[int, tuple[int, int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in df.collect()}


def test_components_of_the_sample_tables(spark, data_root):
    for folder in ("odd", "sf0.01"):
        docs = jobs.table(spark, str(data_root / folder), "documents")
        assert found(jaccard_join.link_documents(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_large_family_of_copies_with_outsiders(spark):
    # Made-up texts: a family of edited copies, some edited so much that they link with few others or none.
    draw = random.Random(5)
    base = [f"w{draw.randrange(10**6)}" for _ in range(120)]
    rows = []
    for k in range(420):
        words = list(base)
        for _ in range(draw.choice([0, 1, 1, 2, 3, 4, 6])):
            words[draw.randrange(120)] = f"x{k}y{draw.randrange(10**6)}"
        rows.append((1000 - k, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, "One two"), (2003, "one TWO"), (2004, "two one"), (2005, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    expected = brute_force(rows)
    assert len({c for _, c, _ in expected.values()}) > 8
    assert found(jaccard_join.link_documents(docs)) == expected


def test_every_two_blocks_of_a_cell_meet_once(spark):
    blocks = spark.createDataFrame([(n, b) for n in range(1, 8) for b in range(n)], "cell long, block long")
    met = sorted((r.cell, *sorted((r.block, r.other))) for r in jaccard_join._block_pairs(blocks).collect())
    assert met == [(n, a, b) for n in range(1, 8) for a in range(n) for b in range(a + 1, n)]


def test_empty_table_and_keep_first(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_documents(empty).count() == 0
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(3, text, "a"), (1, text, "b"), (None, text, "c"), (7, "", "d")], "doc_id long, text string, node string")
    assert sorted(r.node for r in jaccard_join.keep_first(docs).collect()) == ["b", "c", "d"]


def test_keep_first_judges_texts_of_one_id_apart(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (5, text, "b"), (5, "a text of its own", "c"), (None, text, "d")], "doc_id long, text string, node string")
    kept = jaccard_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(r.node for r in kept.collect()) == ["a", "c", "d"]
