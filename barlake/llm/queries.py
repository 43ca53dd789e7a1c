"""Predefined queries over a corpus directory. Each applies one operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.capture_index import find_captures_by_url
from barlake.llm.corpus import in_fold, read_table
from barlake.llm.decontamination import find_benchmark_matches
from barlake.llm.embedding_dedup import find_near_duplicate_vectors
from barlake.llm.minhash_dedup import SimilarityConfig, near_duplicates
from barlake.llm.piece_model import read_piece_model
from barlake.llm.pieces import decode, encode
from barlake.llm.ppm import score_texts
from barlake.llm.sharding import assign_balanced_shards, text_size
from barlake.llm.surrogates import replace_personal_data, get_session_secret
from barlake.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from barlake.llm.warc import payload_digest, read_records, write_archive
from barlake.sources.scratch import scratch_path


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.95, its duplicate group, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    model = read_piece_model()
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.md5("text").alias("text_md5")
    )
    return decode(encode(docs, model), model).select(
        "doc_id",
        "token_ids",
        F.array_size("token_ids").alias("n_tokens"),
        F.md5("text").eqNullSafe(F.col("text_md5")).alias("round_trip"),
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and whether to keep it."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts adjacent.

    ``grown_shard`` is null because balancing by bytes does not guarantee where rows go when a shard is added.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        text_size().alias("size"),
        F.expr("crc32(coalesce(text, '')) AS text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_balanced_shards(
        docs, 8, F.col("size"), ["doc_id"], F.col("text_hash")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under byte and word models trained on six of seven folds."""
    held_out = in_fold(2, 7)
    scores = score_texts(read_table(spark, data_dir, "documents"), learn=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up their URLs in the index, and return metadata for the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    return read_records(find_captures_by_url(pages, archive_dir), archive_dir).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus their count, kinds and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_session_secret(spark)).withColumn(
        "n_surrogates", F.array_size("surrogates")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on the labels of two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with the match position and edit distance."""
    return find_benchmark_matches(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
