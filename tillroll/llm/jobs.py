"""Corpus jobs over a tables folder; each takes (spark, tables_dir) and returns a DataFrame.

A tables folder holds one Parquet dataset per table: `documents` (doc_id,
text), `labels` (doc_id, quality), `pages` (page_id, url, html), `embeddings`
(vec_id, embedding, label) and `conversations` (conv_id, turn, role, text). Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    additive_model, angular_negatives, byte_bpe, credentials, hash_tree, jaccard_join, license_scan, line_labels, packing, permutation_index,
    perspectives, warc, whitening,
)
from tillroll.llm.storage import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(spark, f"file://{vocabulary('byte_bpe_multi_50k.tiktoken')}")
    tokens = byte_bpe.encode_texts(table(spark, tables_dir, "documents"), ranks)
    decoded = byte_bpe.decode_ids(tokens, ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(F.array_join(F.col("ids").cast("array<string>"), ","), "UTF-8"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents on eight shards by their id, and say where they go with a ninth."""
    placed = hash_tree.shard_documents(table(spark, tables_dir, "documents"), hash_tree.even_tree(8))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more on five-word shingles."""
    return jaccard_join.link_documents(table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise documents and pack them into sequences of 2048 tokens."""
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as definition:
        tokens = packing.tokenize_texts(docs, definition.read())
    return packing.pack_pieces(packing.cut_pieces(tokens)).select(
        "doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn document quality from the labels and score every document."""
    return additive_model.score_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def credential_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the plain ones and all spans."""
    spans, kinds = F.col("result.spans"), F.col("result.spans.kind")
    base = F.filter(spans, lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return credentials.scan_credentials(table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "row.doc_id",
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in credentials.BASE_KINDS),
        F.sha2(F.encode(_listed(base), "UTF-8"), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return permutation_index.nearest_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of every document and whether its lines are mostly content."""
    docs = table(spark, tables_dir, "documents")
    model = line_labels.train_line_model(docs, table(spark, tables_dir, "labels"))
    return line_labels.apply_quality_rules(docs, model, ["doc_id"]).select(
        "row.doc_id",
        *(f"result.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share")),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive and read its records back."""
    pages = table(spark, tables_dir, "pages")
    path = new_folder(pages, "archive")
    warc.write_archive(pages, path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as chat text, once for each of its speakers."""
    return perspectives.render_perspectives(table(spark, tables_dir, "conversations"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100.

    One vector in seven gets the next label first, so that some near rows count as negatives.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return angular_negatives.mine_negatives(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, moved)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes, and the share of its words that do so."""
    places = F.col("result.places")
    phrases = F.filter(places, lambda p: p["is_phrase"])
    listed = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return license_scan.scan_licenses(table(spark, tables_dir, "documents"), ["doc_id"]).select(
        "row.doc_id",
        "result.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        listed(phrases).alias("base_labels"),
        listed(places).alias("labels"),
        F.col("result.share").alias("score"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the eight largest principal components, scaled to unit variance.

    A deviation that 64 bits cannot hold (from some millions of vectors on) is
    null here; the operator itself returns it as a decimal.
    """
    white = whitening.whiten(table(spark, tables_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))
