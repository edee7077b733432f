"""Token ids of texts against the tokenizer itself."""

from __future__ import annotations

import json
from collections import Counter

from tokenizers import Tokenizer

from tillroll.llm import packing
from tillroll.llm.jobs import vocabulary

# Made up for the test: contractions, accents, special tokens' names, line ends and signs that are no Latin letters.
TEXTS = [
    "It's the story's end, IT'S; 'story' don't'll", "Über élan ÀÉÿ's naïve,naïve", "<|startoftext|> a<|endoftext|>b", "x²½ ©®x ªº a b\u0085c",
    "日本 日本x İstanbul ΣΑΣ áb", "a\x01b \x01 c\x1cd \x7f \x00", "12345,678\n\nend###", " \t\n", "", None,
]


def test_ids_equal_those_of_the_tokenizer(spark, scratch):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in packing.tokenize_texts(docs, definition).collect()} == expected

    # One that keeps capitals is left to cut its words itself.
    plain = json.loads(definition) | {"normalizer": None}
    tokenizer = Tokenizer.from_str(json.dumps(plain))
    assert packing.split_pattern(json.dumps(plain), tokenizer) is None
    tokenizer.encode_special_tokens = True
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r.ids for r in packing.tokenize_texts(docs, json.dumps(plain)).collect()} == expected


def test_pieces_shared_by_words_are_merged_once():
    merged = Counter()

    class Model:
        def tokenize(self, piece):
            merged[piece] += 1
            return []

    known = packing.PieceIds(Model())
    for piece in ["end", ",", "end", ".", "é", "é"]:
        assert known[piece] == b""
    assert merged == {"end": 1, ",": 1, ".": 1, "Ã©": 1}
