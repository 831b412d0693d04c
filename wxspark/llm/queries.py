"""The corpus operators applied to whole tables, one function of (spark, base_dir) each."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import (
    bpe,
    licenses,
    main_text,
    mixing,
    near_vectors,
    nearest_vectors,
    personal_data,
    quality_rules,
    similar_texts,
    token_store,
    toxicity,
)
from wxspark.llm.tables import fresh_dir, table

#: Languages and lengths of the default mixture; sources weigh the same.
MIX_LEVELS = ["form", "lang", "source"]
MIX_WEIGHTS = {"form": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
MIX_SHARE = 0.5


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_and_decode(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's word-BPE ids and of the text decoded from them."""
    file = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    decoded = bpe.decode_documents(bpe.encode_documents(table(spark, base_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


#: The id written after each document of the token store.
END_ID = 2


def store_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a new token store, and read back each one's place, length and checksum."""
    path = fresh_dir(spark, "token-store")
    file = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_tokens(table(spark, base_dir, "documents"), path, file, END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def rate_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the web policy for every document."""
    rated = quality_rules.ledger(table(spark, base_dir, "documents").select("doc_id", "text"))
    base = quality_rules.passes("base-1")
    return rated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~base).alias("base_failed"),
        (base & quality_rules.passes("web-1")).alias("kept"),
        "failures",
    )


def _joined(spans: str) -> str:
    return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.s, x.e)), ',')"


def list_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by fixed format, and all spans in code points."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")
    kinds = [kind for kind, *_ in personal_data.FORMATS]
    fixed = "filter(spans, x -> x.kind in ({}))".format(", ".join(f"'{k}'" for k in kinds))
    return found.select(
        "doc_id",
        *[F.expr(f"size(filter(spans, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(F.expr(_joined(fixed)), 256).alias("base_sha256"),
        F.expr(_joined("spans")).alias("spans"),
    )


def list_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, with the places of the plain phrases."""
    found = licenses.scan_licenses(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places.word").alias("first_word"),
        F.array_max("phrase_places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("phrase_places.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_places.label", "notices.label")), ",").alias("labels"),
        F.greatest(
            F.when(F.size("phrase_places") > 0, 0.9).otherwise(0.0), F.coalesce(F.array_max("notices.sure"), F.lit(0.0))
        ).alias("score"),
    )


def text_tokens(text: str = "text"):
    """A text's tokens as budgets count them: a quarter of its bytes, rounded up."""
    return F.ceil(F.octet_length(text) / 4)


def text_form(tokens):
    """``long`` from 1,000 tokens on, else ``short``."""
    return F.when(tokens >= 1000, "long").otherwise("short")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the default mixture: half of all tokens, short leaves read twice at most."""
    docs = table(spark, base_dir, "documents").select("doc_id", "lang", "source", text_tokens().alias("n_tokens"))
    formed = docs.withColumn("form", text_form(F.col("n_tokens")))
    return mixing.mix(formed, MIX_LEVELS, MIX_WEIGHTS, MIX_SHARE, F.col("n_tokens"), max_epochs=2)


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = main_text.extract_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def search_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_vectors.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def join_similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shingle count and group of similar texts of every document."""
    return similar_texts.group_similar(table(spark, base_dir, "documents"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labelled ones outside the held-out fifth."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    docs = table(spark, base_dir, "documents").select("doc_id", "text", held_out)
    scored = toxicity.score(docs, toxicity.fit(docs.where("not held_out"), table(spark, base_dir, "labels")))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def group_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label, and whether it stands for its group."""
    grouped = near_vectors.group_near(table(spark, base_dir, "embeddings"))
    return grouped.withColumn("kept", F.col("vec_id") == F.col("component_id"))
