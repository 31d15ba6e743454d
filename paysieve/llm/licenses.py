"""Find licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright lines and spelling variants don't
change a licence.  Without them, equal licences have equal digests, and a
hash join finds them however large the corpus is.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence.
EQUIVALENT = {
    "acknowledgement": "acknowledgment", "authorisation": "authorization", "authorised": "authorized", "favour": "favor",
    "fulfil": "fulfill", "honour": "honor", "initialise": "initialize", "judgement": "judgment", "labour": "labor",
    "licence": "license", "licenced": "licensed", "noncommercial": "non commercial", "organisation": "organization",
    "organisations": "organizations", "percent": "per cent", "programme": "program", "sublicence": "sublicense",
    "sub license": "sublicense", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}

#: Words that follow "copyright" or "(c)" within a sentence; anything else after them is a year or a holder.
GOES_ON = (
    r"(?:also|and|are|disclaimers?|doctrines?|holders?|if|interests?|laws?|licen[cs]es?|like|line|notices?|of|on|or|owners?|ownership|patents?|permissions?|"
    r"resulting|statements?|those|treat(?:y|ies)|the\s+(?:library|software|work))\b"
)
ITEM = r"(?:representations|the|under|you)\b"

#: Notices of one line that stand for a whole licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License.", "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License v3.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case words in one spelling; copyright lines are empty."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b(?!\W*" + GOES_ON + r")|\(c\)(?!\s*" + ITEM + r")|©|all rights reserved)[^\n]*$", " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for variant, common in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {common} "))
    return F.split(text, "\n")


def canonical(lines: Column) -> Column:
    """Canonical lines as one text with single spaces."""
    return F.trim(F.regexp_replace(F.array_join(lines, " "), " +", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, digest) of the texts in the folder license_texts and of ``NOTICES``.

    A text also counts without its title line and without what follows its terms.
    In a file's name, ~ and what follows tell apart versions of one licence.
    Creative Commons licences other than CC0 are known by their notices alone.
    """
    texts = []
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        text, end = path.read_text().strip(), "END OF TERMS AND CONDITIONS"
        title, _, rest = text.partition("\n\n")
        versions = [text, *([] if "\n" in title else [rest])]
        versions += [v[: v.index(end)] + tail for v in versions if end in v for tail in ("", end)]
        texts += [(path.stem.partition("~")[0], v) for v in versions]
    texts += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    known = spark.createDataFrame(texts, "license_id string, text string")
    return known.select("license_id", F.sha2(canonical(canonical_lines(F.col("text"))), 256).alias("digest")).distinct()


def find_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Documents, and lines of them, that are a known licence.

    Returns one row for each find: doc_id, line (from 1; 0 if the whole text
    is the licence), license_id and digest.  NULL and empty texts, and texts
    of copyright lines alone, are no licence.  Equal rows are found each.
    Other columns are ignored.  ``known`` is a list of licences, a few
    thousand rows at most, and is sent to every task.
    """
    lines = documents.select("doc_id", canonical_lines(F.col("text").cast("string")).alias("lines"))
    # The whole text comes first; a text of one line isn't looked up twice.
    whole = F.array(canonical(F.col("lines")))
    units = F.when(F.size("lines") > 1, F.concat(whole, "lines")).otherwise(whole)
    found = lines.select("doc_id", F.posexplode(units).alias("line", "unit")).withColumn("unit", F.trim("unit")).where("unit <> ''")
    digests = found.select("doc_id", "line", F.sha2("unit", 256).alias("digest"))
    return digests.join(F.broadcast(known), "digest").select("doc_id", "line", "license_id", "digest")
