"""Detect the licence of each file in a source tree, using only built-in Spark functions.

Passages containing licence keywords are matched to templates by the cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. Passages are deduplicated, so a header shared by many files is scored once. A file
with no licence notice inherits the licence of its nearest ancestor directory that has a licence file.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.license_templates import load_default_templates
from barlake.operators.joins import join_skewed, join_lookup
from barlake.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

UNRECOGNISED = "NOASSERTION"

_LICENSE_KEYWORD_PATTERN = r"(?i)licen[sc]|rights reserved|public domain|permission (?:is|to)|redistribut|released under"
_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/.]*(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Detect the licence of each file, identified by its ``repo`` and slash-separated ``path``.

    The ``text`` column is replaced with four columns:

    * ``license``: the licence of the best match in ``templates`` (``license``, ``text``), or null if none applies.
    * ``origin``: ``header`` for a notice anywhere in the file, ``license_file``, ``inherited`` or ``none``.
    * ``license_path``: the path of the file that declares the licence.
    * ``cosine``: the cosine similarity between the notice and the template, at least ``min_cosine``.

    Each passage is matched to its most similar template. A file's passages, and a directory's licence files, are
    ranked by similarity times template norm, so a full grant outranks "all rights reserved". Ties are broken
    alphabetically by licence and path. An unmatched licence file is reported as ``NOASSERTION``, which is inherited
    like any other licence because its terms may differ from those of a parent directory.

    A null text is treated as having no notice. A file with a null ``repo`` or ``path`` neither inherits nor
    propagates a licence. All rows are preserved, including duplicates. Other columns pass through unless they
    share a name with one of the four output columns.
    """
    templates = (
        load_default_templates(files.sparkSession) if templates is None else templates
    )
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    parsed_files = materialize(
        files.select(
            F.struct(
                files.drop("text", "license", "origin", "license_path", "cosine")["*"]
            ).alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            "repo",
            _split_parent_path(F.col("path")).alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_passages(F.col("text"), is_license_file).alias("passages"),
        )
    )
    passages = parsed_files.select(
        "row_id", F.explode("passages").alias("text")
    ).withColumn("id", F.xxhash64("text"))
    template_matches = _match_templates(
        passages.select("id", "text").distinct(), templates, min_cosine
    )
    matched_passages = join_lookup(
        passages.select("row_id", "id"), template_matches, ["id"]
    )
    file_matches = matched_passages.groupBy("row_id").agg(F.min("match").alias("match"))
    unrecognised_expr = (
        f"struct(0D AS rank, '{UNRECOGNISED}' AS license, double(NULL) AS cosine)"
    )
    scanned = materialize(
        parsed_files.drop("passages")
        .join(file_matches, "row_id", "left")
        .withColumn(
            "match",
            F.expr(f"coalesce(match, IF(is_license_file, {unrecognised_expr}, NULL))"),
        )
    )
    direct_match_expr = "IF(match IS NULL, NULL, struct(match, row.path))"
    return (
        join_skewed(
            scanned,
            materialize(_resolve_inherited_licenses(scanned)),
            ["repo", "directory"],
            "left",
        )
        .withColumn("governing", F.expr(f"coalesce({direct_match_expr}, above)"))
        .selectExpr(
            "row.*",
            "governing.match.license",
            """CASE WHEN is_license_file THEN 'license_file' WHEN match IS NOT NULL THEN 'header'
                    WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
            "governing.path AS license_path",
            "governing.match.cosine",
        )
    )


def _split_parent_path(path: Column) -> Column:
    """Split a file's parent path into directory names. The array is empty for files at the repository root."""
    return F.filter(
        F.split(F.regexp_extract(path, r"(?s)^(.*)/", 1), "/"),
        lambda name: ~name.isin("", "."),
    )


def _extract_passages(text: Column, is_license_file: Column) -> Column:
    """Extract the sentences and paragraphs, including comment blocks, that contain a licence keyword.

    The full text of a licence file is also treated as a passage.
    """
    full_text = F.array(F.when(is_license_file, text))
    parts = F.concat(
        F.split(text, r"\n|(?<=[.!?])\s"), F.split(text, r"\n[ \t\r]*+\n"), full_text
    )
    return F.when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        F.array_distinct(
            F.filter(parts, lambda part: part.rlike(_LICENSE_KEYWORD_PATTERN))
        ),
    )


def _compute_term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each hashed unigram and bigram per ``id``."""
    normalised = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licence"), F.lit("license")),
        r"(?<=\d)\.0\b",
        "",
    )
    words = texts.select(
        "id",
        F.regexp_extract_all(normalised, F.lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias(
            "words"
        ),
    )
    bigrams = (
        "transform(slice(words, 2, size(words)), (word, i) -> xxhash64(words[i], word))"
    )
    terms = words.selectExpr(
        "id",
        f"explode(concat(transform(words, word -> xxhash64(word)), {bigrams})) AS term",
    )
    return terms.groupBy("id", "term").agg(F.expr("1 + ln(count(*)) AS tf"))


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``match`` for each passage ``id`` that reaches ``min_cosine``. A lower ``rank`` is better.

    IDF is computed from the templates only, so a file's result does not depend on the other files.
    """
    valid_templates = templates.select("license", "text").dropna().distinct()
    keyed_templates, n_templates = materialize_with_count(
        valid_templates.withColumn("id", F.xxhash64("license", "text"))
    )
    template_terms = materialize(_compute_term_frequencies(keyed_templates))
    idf = broadcast_if_small(
        template_terms.groupBy("term").agg(
            F.expr(f"1 + ln({1 + n_templates} / (1 + count(*))) AS idf")
        )
    )

    def compute_tfidf(terms: DataFrame) -> DataFrame:
        weight = F.col("tf") * F.coalesce("idf", F.lit(1 + math.log(1 + n_templates)))
        return terms.join(idf, "term", "left").select(
            "id", "term", weight.alias("weight")
        )

    def compute_norms(vectors: DataFrame) -> DataFrame:
        return vectors.groupBy("id").agg(F.expr("sqrt(sum(weight * weight)) AS norm"))

    template_vectors = compute_tfidf(template_terms)
    postings = (
        template_vectors.join(compute_norms(template_vectors), "id")
        .join(keyed_templates, "id")
        .selectExpr(
            "term",
            "id AS template",
            "license",
            "norm AS wording",
            "weight / norm AS unit_weight",
        )
    )
    # Repartition by id so that terms are counted and summed without another shuffle.
    passage_vectors = compute_tfidf(
        _compute_term_frequencies(passages.repartition("id"))
    )
    similarities = (
        passage_vectors.join(broadcast_if_small(postings), "term")
        .groupBy("id", "template", "license", "wording")
        .agg(F.expr("sum(weight * unit_weight) AS dot"))
        .join(compute_norms(passage_vectors), "id")
        .withColumn("cosine", F.expr("round(dot / norm, 9)"))
        .where(F.col("cosine") >= min_cosine)
    )
    match_expr = "struct(-round(cosine * wording, 6) AS rank, license, cosine)"
    return similarities.groupBy("id").agg(
        F.expr(f"min_by({match_expr}, struct(-cosine, license, template)) AS match")
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the nearest licence file for each ``repo`` and ``directory``, searching the directory and its ancestors.

    The file's match and path are returned in the ``above`` column.
    """
    files_by_directory = files.where("is_license_file").groupBy(
        "repo", F.col("directory").alias("ancestor")
    )
    directory_licenses = materialize(
        files_by_directory.agg(F.expr("min(struct(match, row.path)) AS above"))
    )
    ancestors_expr = "explode(transform(sequence(0, array_size(directory)), depth -> slice(directory, 1, depth)))"
    directory_ancestors = (
        files.select("repo", "directory")
        .distinct()
        .withColumn("ancestor", F.expr(ancestors_expr))
    )
    return (
        join_skewed(directory_ancestors, directory_licenses, ["repo", "ancestor"])
        .groupBy("repo", "directory")
        .agg(F.expr("max_by(above, size(ancestor)) AS above"))
    )
