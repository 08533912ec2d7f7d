"""From raw documents to token ids for training, in stages that are each written and read again.

Documents in no known language go first, then exact copies and near copies.
What remains is mixed so that good, poor and toxic text meet their shares of
the tokens, and is encoded.  Each stage takes the session, the documents that
its predecessor kept and the folder of input tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.lake import run_folder
from snapshot_lake.llm import bpe, exact_dedup, language, mixing, simhash
from snapshot_lake.llm.queries import MIXTURE, VOCABULARY, domain_labels
from snapshot_lake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the labelled ones explain."""
    return docs.where(language.identify("text", language.fit(docs))["accepted"])


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture asks for; a document can come more than once."""
    labels = domain_labels(read_table(spark, tables_dir, "labels"))
    return mixing.mix(docs, mixing.fit(docs, labels, MIXTURE))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to exactly its text."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode_and_check("text", tokens).alias("e"))
    return encoded.select("doc_id", "lang", "source", F.size("e.ids").alias("n_tokens"), F.col("e.ids").alias("token_ids"), "e.intact")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("mixing to target weights", mix_domains),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the encoded documents."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
