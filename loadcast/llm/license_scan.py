"""Find known licences in documents by the digest of their whole normalised text.

Texts are compared as people compare licences: case, punctuation, line breaks, copyright lines and
equivalent spellings don't count, everything else does. A licence is looked for as the whole
document, as a paragraph and as a line, so a notice such as "Licensed under the Apache License,
Version 2.0." is found inside a document too. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.license_texts import known_licenses

# Spellings that licence texts use for the same word, after lower-casing and removal of punctuation.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "copyright owner": "copyright holder",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorise": "authorize",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "labelling": "labeling",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "organise": "organize",
    "per cent": "percent",
    "recognise": "recognize",
    "utilisation": "utilization",
    "whilst": "while",
    "https": "http",
}
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(copyright[ \t]*(\(c\)|©|[0-9<\[{])|\(c\)[ \t]*[0-9<\[{]|©|all rights reserved)[^\n]*$"
)


def normalised(text: Column) -> Column:
    """Lower case, without copyright lines, runs of anything but letters and digits as one space; line feeds stay."""
    out = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for other, usual in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(usual))
    return out


def one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \n]+", " "))


def unit(whole: bool, text: Column) -> Column:
    return F.struct(F.lit(whole).alias("whole"), text.alias("unit"))


def license_digests(licenses: DataFrame) -> DataFrame:
    """One row per digest, with the least ``license_id`` that has it; empty texts have none."""
    body = one_line(normalised(F.col("text")))
    return (
        licenses.select("license_id", body.alias("body"))
        .where("body <> '' AND license_id IS NOT NULL")
        .groupBy(F.sha2("body", 256).alias("digest"))
        .agg(F.min("license_id").alias("license_id"))
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``license_ids`` (sorted, without repeats), ``n_matches`` and ``whole_text_license`` per row of ``docs``.

    ``licenses`` has ``license_id`` and ``text``. A document without a licence, a null or an empty text
    gets an empty list, 0 and null. Rows that repeat a document get the same result each; matches are
    counted once per distinct unit of text.
    """
    text = docs.select("doc_id", normalised(F.coalesce("text", F.lit(""))).alias("body"))
    units = text.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(unit(True, one_line(F.col("body")))),
                F.transform(F.split("body", r"\n *\n"), lambda x: unit(False, one_line(x))),
                F.transform(F.split("body", "\n"), lambda x: unit(False, F.trim(x))),
            )
        ).alias("u"),
    ).where("u.unit <> ''")
    found = (
        units.select("doc_id", "u.whole", F.sha2("u.unit", 256).alias("digest"))
        .join(license_digests(licenses), "digest")
        .groupBy(F.col("doc_id").alias("found_id"))
        .agg(
            F.sort_array(F.collect_set("license_id")).alias("license_ids"),
            F.countDistinct("digest").alias("n_matches"),
            F.min(F.when(F.col("whole"), F.col("license_id"))).alias("whole_text_license"),
        )
    )
    return (
        docs.select("doc_id")
        .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
        .select(
            "doc_id",
            F.coalesce("license_ids", F.array().cast("array<string>")).alias("license_ids"),
            F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
            "whole_text_license",
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and licence notices in every row of ``documents``."""
    licenses = spark.createDataFrame(known_licenses(), "license_id string, text string")
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), licenses)
