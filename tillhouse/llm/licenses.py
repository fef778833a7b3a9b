"""Licence detection by canonical text digest, using only built-in Spark functions.

Normalization ignores case, whitespace, punctuation, list markers, copyright lines and spelling
variants, similar to the SPDX matching guidelines. Any other change in wording produces a different
digest, so a licence with an added condition never matches the original.

The full text is looked up to detect licence files, and each line is looked up to detect one-line
notices inside other documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.license_catalogue import known_digests, known_licenses
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

# Equivalent spellings as (variant, canonical) pairs, with spaces and hyphens removed.
EQUIVALENT_SPELLINGS = (
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("analyse", "analyze"),
    ("artefact", "artifact"),
    ("authoris", "authoriz"),
    ("cancelled", "canceled"),
    ("catalogue", "catalog"),
    ("centre", "center"),
    ("copyrightowner", "copyrightholder"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("https", "http"),
    ("judgement", "judgment"),
    ("labour", "labor"),
    ("licence", "license"),
    ("offence", "offense"),
    ("organis", "organiz"),
    ("practise", "practice"),
    ("programme", "program"),
    ("recognis", "recogniz"),
    ("utilis", "utiliz"),
    ("whilst", "while"),
)

# Match a copyright statement or list marker at the start of a line, after any comment characters.
_COPYRIGHT = r"(?:copyright\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})[^\n]*+"
_LIST_MARKER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_LINE_NOISE = rf"\n[^\p{{L}}\p{{N}}©\n]*?(?:{_COPYRIGHT}|{_LIST_MARKER})"
_PUNCTUATION = r"[^a-z0-9\n\p{L}\p{N}]++"
# This line is part of a licence's copyright statement, but also counts as a standalone notice.
_RIGHTS_RESERVED = "allrightsreserved"


def canonical_lines(text: str | Column) -> Column:
    """Normalize text to lowercase letters and digits and return the non-empty lines."""
    lowered = F.lower(F.coalesce(F.make_valid_utf8(text), F.lit("")))
    lines = F.concat(F.lit("\n"), F.replace(lowered, F.lit("\r"), F.lit("\n")))
    cleaned = F.replace(
        F.regexp_replace(lines, _LINE_NOISE, "\n"), F.lit("&"), F.lit("and")
    )
    canonical = F.regexp_replace(cleaned, _PUNCTUATION, "")
    for variant, replacement in EQUIVALENT_SPELLINGS:
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.array_remove(F.split(canonical, "\n"), "")


def canonical_digest(lines: Column) -> Column:
    """Return the SHA-256 digest of `canonical_lines` output, ignoring line breaks."""
    joined = F.array_join(F.array_remove(lines, _RIGHTS_RESERVED), "")
    # "copyright owner" is the only two-word variant and may have been split across lines.
    joined = F.replace(joined, F.lit("copyrightowner"), F.lit("copyrightholder"))
    return F.sha2(F.when(F.size(lines) == 1, F.get(lines, 0)).otherwise(joined), 256)


def scan_licenses(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, canonical ``digest``, ``license`` and ``notices`` for each document.

    ``license`` is the licence matching the full text, or null. If several match, the first id in
    sort order is used. ``notices`` is a sorted array of the licences matched by individual lines.
    ``licenses`` has ``license_id`` and ``text`` columns and defaults to all of `license_catalogue`.

    Text that is null or has no letters or digits gets the digest of the empty string and never
    matches. Output rows are deduplicated by id (including null) and digest.
    """
    spark = documents.sparkSession
    if licenses is None:
        license_digests = _license_digests(known_licenses(spark)).union(
            known_digests(spark)
        )
    else:
        license_digests = _license_digests(licenses)
    # Materialize so the lookup table has a known size and is only broadcast if it is small enough.
    license_lookup = materialize(
        license_digests.groupBy(F.col("digest").alias("part_digest"))
        .agg(F.min("license_id").alias("license_id"))
        .filter(F.col("part_digest") != F.sha2(F.lit(""), 256))
    )
    doc_digests = documents.select(
        "doc_id", canonical_lines("text").alias("lines")
    ).select(
        "doc_id",
        canonical_digest(F.col("lines")).alias("digest"),
        F.transform("lines", lambda line: F.sha2(line, 256)).alias("line_digests"),
    )
    parts = F.posexplode_outer(F.array_prepend("line_digests", F.col("digest")))
    is_full_text = F.col("part") == 0
    return (
        doc_digests.select("doc_id", "digest", parts.alias("part", "part_digest"))
        .transform(lookup, license_lookup, "part_digest", ["doc_id", "part"])
        .filter(is_full_text | F.col("license_id").isNotNull())
        .groupBy("doc_id", "digest")
        .agg(
            F.min(F.when(is_full_text, F.col("license_id"))).alias("license"),
            F.sort_array(
                F.collect_set(F.when(~is_full_text, F.col("license_id")))
            ).alias("notices"),
        )
    )


def _license_digests(licenses: DataFrame) -> DataFrame:
    normalized = licenses.select("license_id", canonical_lines("text").alias("lines"))
    return normalized.select(
        "license_id", canonical_digest(F.col("lines")).alias("digest")
    )
