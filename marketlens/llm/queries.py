"""Queries that run each operator on a full table in a folder and return verifiable metrics per input row."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.bpe import BytePairCodec
from marketlens.llm.embedding_dedup import find_embedding_duplicates
from marketlens.llm.encoding import resolve_tokenizer_path
from marketlens.llm.exact_dedup import TextIndex
from marketlens.llm.html_text import extract_main_text
from marketlens.llm.mixing import Mix, Weights
from marketlens.llm.quality import QualityRanking
from marketlens.llm.rows import pack_rows, text_or_empty, unpack_rows
from marketlens.llm.sharding import Sharding
from marketlens.llm.simhash import SimHashGroups
from marketlens.llm.token_files import TokenFiles
from marketlens.llm.warc import archive_pages, read_pages
from marketlens.sources.files import escape_glob, join_path
from marketlens.sources.scratch import scratch_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REVISIT_BYTES = 100
SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_COSINE = 0.93

# DuckDB SQL equivalents of ``warc_round_trip`` and ``exact_duplicates``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS first
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN first IS NULL THEN 'response' ELSE 'revisit' END AS record_type, first AS refers_to
FROM payloads
"""
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder."""
    return spark.read.parquet(escape_glob(join_path(folder, f"{name}.parquet")))


def repeating_weights(sources: list[str | None]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def with_tokens(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Add ``token_ids``, the token count, and SHA-256 digests of the ids and the decoded text."""
    codec = BytePairCodec(
        docs.sparkSession, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_folder)
    )
    tokenized = pack_rows(docs, coded=codec.round_trip("text")).selectExpr(
        "row",
        "coded.token_ids",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "sha2(array_join(CAST(coded.token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )
    return unpack_rows(tokenized, *tokenized.columns[1:])


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    tokenized = with_tokens(read_table(spark, folder, "documents"), tokenizer_folder)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality. A third are marked ``held_out`` and their labels are excluded from training."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    scores = QualityRanking(
        read_table(spark, folder, "documents"), labels=labels
    ).scores()
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("kept").cast("int").alias("predicted"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    members = SimHashGroups(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    ).members()
    return members.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC and read back each payload's size and digest, plus the original page id for revisits."""
    pages = read_table(spark, folder, "pages")
    archive_path = scratch_path(spark, "archive")
    archive_pages(pages, archive_path, min_revisit_bytes=MIN_REVISIT_BYTES)
    size = F.octet_length("payload").cast("long")
    digest = F.sha2("payload", 256)
    id_type = pages.schema["page_id"].dataType
    return read_pages(
        spark, archive_path, payload_bytes=size, payload_digest=digest
    ).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").cast(id_type).alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards and read back each document's shard, slot, text size and checksum.

    Shards are balanced by row count, so ``law`` is always "rows" and ``grown_shard`` is always null.
    """
    docs = read_table(spark, folder, "documents")
    stored = Sharding(docs, SHARDS, in_parquet=True).write(
        scratch_path(spark, "shards")
    )
    return stored.select(
        "doc_id",
        (F.octet_length(text_or_empty("text")).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix, with its source's size and target."""
    usage = Mix(
        read_table(spark, folder, "documents"), repeating_weights, max_epochs=MAX_EPOCHS
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates and the smallest id in its connected component."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), MIN_COSINE, label_column="label"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text digest, with the largest id and the size of its exact-duplicate group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = TextIndex(spark, scratch_path(spark, "index"), keep_largest=True).add(docs)
    matches = index.look_up(
        docs.withColumn("text_sha256", F.sha2(text_or_empty("text"), 256))
    )
    return matches.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_file_round_trip(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write the documents to token files and read back each document's stream offset, token count and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_folder)
    files = TokenFiles(spark, scratch_path(spark, "tokens"))
    stored = files.write(
        read_table(spark, folder, "documents"), tokenizer_path, end_id=END_ID
    ).documents(as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
