"""Corpus queries over a folder of tables, one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.lake import run_folder
from snapshot_lake.llm import bpe, exact_dedup, language, licenses, lines, mixing, quality, search, secrets, simhash, vectors, warc
from snapshot_lake.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

#: What `exact_duplicates` returns.
EXACT_DUPLICATES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
), g AS (
    SELECT text_sha256, max(doc_id) AS keep_id, count(*) AS group_size FROM d GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM d JOIN g USING (text_sha256)
"""


def fold(id: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its id."""
    return F.crc32(F.col(id).cast("string")) % folds


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays of its text."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", bpe.encode("text", tokens).alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", tokens), 256).alias("decoded_sha256"),
    )


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash and the least document that near fingerprints connect it to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def run_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def domain_labels(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, or else good or poor by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain"))


#: Shares of all tokens that training data should have by domain.
MIXTURE = {"good": 0.93, "poor": 0.05, "toxic": 0.02}


def run_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document so that the domains' tokens meet the mixture."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.weigh(mixing.fit(docs, domain_labels(read_table(spark, tables_dir, "labels")), MIXTURE))


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from two of three folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "quality")
    machine = quality.fit(docs, labels, "quality", metadata=("n_chars",))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(machine, metadata=("n_chars",)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near ones and the least that links connect it to."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def run_page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as its record in newly written WARC archives describes it; a page without an id has none there either."""
    folder = run_folder(spark, "archives")
    warc.register(spark)
    warc.to_records(read_table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    number = "^<urn:page:(-?[0-9]+)>$"
    return spark.read.format("warc").schema(warc.SCHEMA).load(folder).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).cast("long").alias("refers_to"),
    )


def run_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every document with the first line that it repeats, exactly or nearly."""
    return lines.repeated_lines(read_table(spark, tables_dir, "documents"))


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    kinds = F.array(*(F.lit(kind) for kind in secrets.KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or quotes.

    The score is the greatest part that the document holds of a template; a
    phrase that names a license is held whole.
    """
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    starts, named, quoted = F.col("phrases.start"), F.col("phrases.label"), F.col("matches.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
    )


def run_search_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best by its words."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
