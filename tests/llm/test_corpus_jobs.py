"""Corpus jobs against plain one-row-at-a-time versions, over a small table with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tillroll.llm import jobs
from tillroll.llm.byte_bpe import PATTERN

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_tables(data_root) -> str:
    return str(data_root / "odd")


@pytest.fixture(scope="module")
def texts(spark, odd_tables) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in jobs.table(spark, odd_tables, "documents").collect()}


def by_id(df) -> dict[int, object]:
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_ids_equal_the_public_tokenizer_and_decode_to_the_text(spark, odd_tables, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(jobs.byte_bpe_round_trip(spark, odd_tables))
    assert found.keys() == texts.keys()
    for k, text in texts.items():
        ids = encoding.encode_ordinary(text)
        assert found[k].n_tokens == len(ids)
        assert found[k].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[k].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_shards_are_even_gapless_and_grow_only_into_the_new_one(spark, odd_tables, texts):
    found = by_id(jobs.shard_placement(spark, odd_tables))
    assert found.keys() == texts.keys()
    slots = defaultdict(list)
    for k, r in found.items():
        data = texts[k].encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8))
    for own in slots.values():
        assert sorted(own) == list(range(len(own)))
        assert 85 < len(own) < 170
    assert 70 < sum(r.grown_shard == 8 for r in found.values()) < 155


def test_packed_pieces_hold_every_token_once_and_fill_sequences(spark, odd_tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = jobs.packed_sequences(spark, odd_tables).collect()
    pieces, sequences, total = defaultdict(list), defaultdict(list), 0
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces[k], key=lambda r: r.piece)
        expected = [(i, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for i, s in enumerate(range(0, len(ids), 2048))]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == expected
        total += len(ids)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.01 * -(-total // 2048) + 1


def test_quality_scores_hold_on_documents_kept_from_training(spark, odd_tables, texts):
    found = by_id(jobs.quality_scores(spark, odd_tables))
    assert found.keys() == texts.keys()
    labels = {r.doc_id: r.quality for r in jobs.table(spark, odd_tables, "labels").collect() if r.quality is not None}
    right = []
    for k, r in found.items():
        assert r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out and k in labels:
            right.append(r.predicted == labels[k])
    assert np.mean(right) > 0.9


def test_plain_credentials_equal_a_direct_search(spark, odd_tables, texts):
    found = by_id(jobs.credential_spans(spark, odd_tables))
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    some = 0
    for k, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = [f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in sorted(spans)]
        count = Counter(kind for _, kind, _ in spans)
        assert (found[k].n_assign, found[k].n_access, found[k].n_hex) == (count[0], count[1], count[2])
        assert found[k].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[k].spans.split(","))
        some += len(spans)
    assert some > 10


def test_nearest_neighbours_find_nine_in_ten_of_the_true_ones(spark, odd_tables):
    vectors = {}
    for r in jobs.table(spark, odd_tables, "embeddings").collect():
        if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding):
            vectors[r.vec_id] = np.array(r.embedding, float)
    found = defaultdict(list)
    for r in sorted(jobs.embedding_neighbours(spark, odd_tables).collect(), key=lambda r: (r.query_id, r.rank)):
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert found.keys() == {k for k in vectors if k % 50 == 0}
    hits = 0
    for query, near in found.items():
        a = vectors[query]
        cosine = {k: float(a @ b / np.sqrt((a @ a) * (b @ b))) for k, b in vectors.items() if k != query}
        best = sorted(cosine, key=lambda k: (-round(cosine[k], 12), k))[:5]
        assert [r for r, _, _ in near] == [1, 2, 3, 4, 5]
        assert all(abs(score - cosine[k]) < 1e-12 for _, k, score in near)
        hits += len(set(best) & {k for _, k, _ in near})
    assert hits >= 0.9 * 5 * len(found)


def test_rule_counts_equal_a_direct_count(spark, odd_tables, texts):
    found = by_id(jobs.quality_rules(spark, odd_tables))
    labels = {r.doc_id: r.quality for r in jobs.table(spark, odd_tables, "labels").collect()}
    for k, text in texts.items():
        words = WORD.findall(text.encode())
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = text.split("\n")
        copies = sum(bool(WORD.search(line.encode())) and line in lines[:i] for i, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = found[k]
        assert (r.n_words, r.word_chars) == (len(words), sum(len(w.decode()) for w in words))
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated))
        assert r.base_failed == failed and not (failed and r.kept)
    good = [found[k].kept for k, q in labels.items() if q == 1 and not found[k].base_failed]
    bad = [found[k].kept for k, q in labels.items() if q == 0]
    assert np.mean(good) > 0.97 and np.mean(bad) < 0.5


def test_archived_pages_keep_their_payload_and_refer_to_the_largest_id(spark, odd_tables):
    pages = {r.page_id: (r.html or "").encode() for r in jobs.table(spark, odd_tables, "pages").collect()}
    last = {data: k for k, data in sorted(pages.items())}
    rows = jobs.archived_pages(spark, odd_tables).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r.page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = last[data] == r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", last[data]))


def test_every_speaker_gets_the_whole_dialogue_with_only_their_words_to_learn(spark, odd_tables):
    turns = jobs.table(spark, odd_tables, "conversations").collect()
    speakers, said = defaultdict(set), defaultdict(list)
    for r in turns:
        role = r.role if r.role is not None else "unknown"
        said[r.conv_id].append((role, r.text or ""))
        if role != "system":
            speakers[r.conv_id].add(role)
    rows = jobs.conversation_perspectives(spark, odd_tables).collect()
    assert {(r.conv_id, r.perspective) for r in rows} == {(c, s) for c, own in speakers.items() for s in own}
    for r in rows:
        if r.part == 0 and r.n_turns < 256:
            learnt = sorted(r.text[a:b] for a, b in r.loss_spans)
            assert learnt == sorted(f"{text}<|im_end|>" for role, text in said[r.conv_id] if role == r.perspective)
            assert r.n_turns == r.text.count("<|im_start|>") == len(said[r.conv_id])
