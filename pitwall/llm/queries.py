"""The corpus operators applied to the tables of a corpus folder, with production parameters.

Each function takes a SparkSession and the folder that holds `documents.parquet`, `pages.parquet` and
`benchmark.parquet`, works on whole tables and whole texts, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe
from pitwall.llm.decontamination import leaked_items
from pitwall.llm.fill_in_middle import fill_in_middle, restored_texts
from pitwall.llm.html_text import page_texts
from pitwall.llm.jaccard_join import similar_documents
from pitwall.llm.language_id import learn, with_language
from pitwall.llm.licences import licence_notices
from pitwall.llm.simhash import similar_fingerprints
from pitwall.llm.substring_dedup import without_repeats
from pitwall.llm.warc import read_archives, write_archives
from pitwall.session import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item's words in common runs, with the item."""
    return leaked_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document loses to passages of 13 words found in earlier documents."""
    kept = without_repeats(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates and number of links: 3-word shingles with a Jaccard index of 0.9 or more."""
    return similar_documents(_table(spark, tables_dir, "documents"), k=3, percent=90)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives that store each payload once, and read every record back."""
    archives = fresh_path(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    `vocabulary` is the path of a rank file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    ranks = bpe.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, by paragraph."""
    return licence_notices(_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by id."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = learn(docs.filter(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network).select("doc_id", "held_out", "lang_pred", "score")


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of documents with near fingerprints."""
    found = similar_fingerprints(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, as digests of the result and of the text restored from it."""
    rows = restored_texts(fill_in_middle(_table(spark, tables_dir, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("text", 256).alias("restored_sha256"))
