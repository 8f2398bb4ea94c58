"""The operators applied to whole tables of a folder of Parquet files.

Each function takes a session and the folder and returns a DataFrame. Texts and ids, which
the operators give in full, are reduced here to counts and digests.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.jobs.common import table_path
from quarry.llm import bpe, language, near_copies, packing, pages, phrases, search, secrets, simhash, warc
from quarry.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of secrets by kind in each document, their places, and a digest of the places
    of those with a known format."""
    documents = _table(spark, tables_dir, "documents")
    found = documents.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "entropy")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    texts = pages.main_text(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


@F.arrow_udf(T.StringType())
def _ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each list of ids as little-endian unsigned 32-bit integers."""
    return pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in bpe.each_list(ids)], pa.string())


def token_ids_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of the bytes they decode to."""
    ranks = bpe.rank_file()
    tokens = bpe.tokenize(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _ids_digest("ids").alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and describe each capture."""
    folder = run_folder(spark, "web-archive")
    warc.write_captures(_table(spark, tables_dir, "pages"), folder, "page_id", "url", "html")
    records = warc.read_records(spark, folder)
    stored = F.col("type") == "response"
    described = records.select(
        "record_id", "type", "concurrent_to", "refers_to",
        F.when(stored, F.octet_length("block")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("block")).otherwise(F.col("payload_digest")).alias("payload_digest"),
    )
    captures = warc.assemble(described)
    return captures.select(
        warc.row_key(F.col("capture_id")).alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.row_key(F.col("response.refers_to")).alias("refers_to"),
    )


def languages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the held-out quarter."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes when they are packed into sequences."""
    placed = packing.pack_documents(_table(spark, tables_dir, "documents"), packing.vocabulary_file())
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), search.whole_numbers(F.col("embedding")).alias("vector")
    )
    found = search.top_k(vectors, vectors.where(F.col("id") % 50 == 0), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    groups = near_copies.near_copy_groups(_table(spark, tables_dir, "documents"), width=4, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def fingerprint_groups_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document over three-word shingles, and groups of
    documents whose fingerprints differ in at most three bits."""
    groups = simhash.near_copies_by_simhash(_table(spark, tables_dir, "documents"), width=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def set_phrases_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand together most beyond chance."""
    return phrases.set_phrases(_table(spark, tables_dir, "documents"), least=100, top=2000)
