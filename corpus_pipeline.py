"""From raw documents to token ids: a training corpus in five stages.

Each stage takes (spark, docs, base_dir) and returns the documents that it
keeps, with the columns of the documents table; the last one returns token
ids. Between stages the documents are written to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxspark.llm import bpe, mixing, personal_data, queries, similar_texts, toxicity
from wxspark.llm.tables import checkpoint, table

#: Share of all tokens that the mixture keeps.
MIX_SHARE = 0.8


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = toxicity.fit(docs, table(spark, base_dir, "labels"))
    return toxicity.score(docs, model, score_col="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar texts."""
    return similar_texts.keep_first(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = personal_data.redact(personal_data.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the default mixture, each once."""
    tokens = queries.text_tokens()
    formed = docs.withColumn("form", queries.text_form(tokens))
    return mixing.mix(formed, queries.MIX_LEVELS, queries.MIX_WEIGHTS, MIX_SHARE, tokens).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document, little-endian and 32 bits each."""
    return bpe.encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar texts", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of the corpus made from the documents table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
