"""Convert raw documents to token IDs: filter toxicity, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the
last preserve the document columns.
"""

import argparse
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.corpus import read_table
from barlake.llm.decontamination import drop_contaminated
from barlake.llm.minhash_dedup import drop_near_duplicates
from barlake.llm.piece_model import read_piece_model
from barlake.llm.pieces import encode
from barlake.llm.surrogates import (
    SECRET_CONFIG_KEY,
    replace_personal_data,
    get_session_secret,
)
from barlake.llm.toxicity import fit_toxicity
from barlake.session import build_session
from barlake.sources.files import list_directory
from barlake.sources.scratch import scratch_path

log = logging.getLogger(__name__)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Drops nothing unless both classes are present."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a similarity threshold of 0.8 on five-word shingles.

    Documents with no words or no ID are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for the affected documents. No rows are dropped."""
    nested_df = docs.select(F.struct("*").dropFields("text").alias("row"), "text")
    pseudonymised_df = replace_personal_data(nested_df, get_session_secret(spark))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.array_size("surrogates") > 0, F.length("text")).otherwise(
            F.col("row.n_chars")
        )
        pseudonymised_df = pseudonymised_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return pseudonymised_df.select("row.*", "text").select(
        *(f"`{name}`" for name in docs.columns)
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, both null for null text. No rows are dropped."""
    return (
        encode(docs, read_piece_model())
        .withColumn("n_tokens", F.array_size("token_ids"))
        .drop("text")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", pseudonymise),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared scratch directory."""
    return run_with_checkpoints(spark, sf_dir, scratch_path(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, corpus_dir: str, folder: str
) -> DataFrame:
    """Run all stages, checkpointing to ``folder`` so that an interrupted job resumes after its last completed stage.

    Each stage attempt writes to a new subdirectory of ``<folder>/<stage>``, so nothing is ever deleted. Completed
    stages are reused as is: use a new ``folder`` if the corpus or secret changes.
    """
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        path = _find_successful_attempt(spark, f"{folder}/{name}")
        if path is None:
            path = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs, corpus_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        log.info("The result of %s is in %s", name, path)
    return docs


def _find_successful_attempt(spark: SparkSession, stage_folder: str) -> str | None:
    attempt_paths = (
        f"{stage_folder}/{name}" for name in sorted(list_directory(spark, stage_folder))
    )
    return next(
        (path for path in attempt_paths if "_SUCCESS" in list_directory(spark, path)),
        None,
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for each stage's result; name it again to resume",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {SECRET_CONFIG_KEY} to a private value, from which the surrogates follow"
        )
    log.info(
        "Encoded %d documents",
        run_with_checkpoints(spark, args.corpus, args.output).count(),
    )


if __name__ == "__main__":
    main()
