"""Find documents that are a known licence text, or that carry a known licence notice as a line.

Texts are brought to a canonical form in which wording alone counts (case, punctuation, white space,
copyright lines, licence titles and equivalent spellings do not), and the digest of that form is
looked up among the digests of known licences. Only built-in expressions are used.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _gnu_lines(name: str) -> list[str]:
    """The SPDX lines of a GNU licence; a trailing plus is punctuation and needs no line of its own."""
    return [f"SPDX-License-Identifier: {name}{suffix}" for suffix in ("", "-only", "-or-later")]


#: One-line notices by which a document states its licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", *_gnu_lines("GPL-2.0")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", *_gnu_lines("GPL-3.0")],
    "LGPL-2.0": _gnu_lines("LGPL-2.0"),
    "LGPL-2.1": _gnu_lines("LGPL-2.1"),
    "LGPL-3.0": _gnu_lines("LGPL-3.0"),
    "CC0-1.0": ["SPDX-License-Identifier: CC0-1.0"],
    "ISC": ["SPDX-License-Identifier: ISC"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["Licensed under the Mozilla Public License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0"],
    "Unlicense": ["SPDX-License-Identifier: Unlicense"],
}

#: Spellings that mean the same in a licence: pattern, replacement.
EQUIVALENTS = {
    r"\b(sub)?licenc(e|es|ed|ing|or|ee)\b": "$1licens$2",
    r"\bcopyright (owner|author)(s?)\b": "copyright holder$2",
    r"\blibrary general public\b": "lesser general public",
    r"\bnon commercial\b": "noncommercial",
    r"\bnon infringement\b": "noninfringement",
    r"\b(recogni|organi|authori|utili)s(e|es|ed|ing|ation|ations)\b": "$1z$2",
    r"\bfavour": "favor",
    r"\bbehaviour": "behavior",
    r"\bhttps?\b": "http",
    r"\b(59 temple place|51 franklin st(reet)?|675 mass ave)\b[\p{L}\p{N} ]{0,60}? usa\b ?": "",
    r"\b(released|distributed|made available) under\b": "licensed under",
    r"^(this (work|file|software|document|text) is )?licensed under (the )?": "licensed under ",
}

#: Every known text must match this, so that texts without it need no canonical form.
MARKER = r"(?i)licen[sc]|permission|public domain|redistribution"

_SIGNS = r"[^\p{L}\p{N}\r\n]*"  # within one line
_COPYRIGHT_LINE = rf"(?m)^{_SIGNS}(copyright\b{_SIGNS}(\(c\)|©|<|\[|\d{{4}}|by\b)|\(c\){_SIGNS}\d|©).*$|^{_SIGNS}all rights reserved{_SIGNS}$"
#: Where the terms end; what follows tells how to apply them and is often left out.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_TITLE_LINE = r"\A\s*(the\s+)?(mit|isc|bsd\s+[23]-clause(\s+\W?\w+\W?)?)\s+licen[sc]e(\s+\(\w+\))?\s*\n"


def known_licenses() -> list[tuple[str, str]]:
    """(licence id, text) of every known full text, with and without what follows its terms, and of every notice."""
    folder = resources.files(__package__) / "license_texts"
    full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    full += [(name, text[: text.index(_END_OF_TERMS)] + end) for name, text in full if _END_OF_TERMS in text for end in ("", _END_OF_TERMS)]
    return sorted(full) + [(name, text) for name, texts in NOTICES.items() for text in texts]


def canonical(text: Column) -> Column:
    """The wording of a text: lower case words with single spaces, copyright and title lines removed."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " "), _TITLE_LINE, " ")
    out = F.regexp_replace(F.regexp_replace(out, r"&", " and "), r"[^\p{L}\p{N}]+", " ")
    out = F.trim(out)
    for pattern, replacement in EQUIVALENTS.items():
        out = F.regexp_replace(out, pattern, replacement)
    return out


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null for texts that cannot be a licence."""
    return F.when(text.rlike(MARKER), F.sha2(canonical(text), 256))


def scan_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """Add ``license_id`` and ``notice_ids`` to every row of ``docs``.

    ``license_id`` names the licence whose full text or notice the whole text is; null if none.
    ``notice_ids`` lists the licences of all lines that are a known text, sorted and without repeats;
    empty if none. Null and empty texts match nothing. Columns of ``docs`` with those two names are
    replaced; all other columns and all rows, repeated ones included, are kept as they are.

    ``known`` holds (licence id, text) pairs, each text matching :data:`MARKER`; their digests are a
    handful of rows, so the lookup is a broadcast hash join and a map.
    """
    spark = docs.sparkSession
    pairs = known_licenses() if known is None else known
    digests = (
        spark.createDataFrame(pairs, "license_id string, text string")
        .select("license_id", canonical_digest(F.col("text")).alias("_digest"))
        .groupBy("_digest")
        .agg(F.min("license_id").alias("license_id"))
        .collect()
    )
    if any(r["_digest"] is None for r in digests):
        raise ValueError("every known licence text must match MARKER")
    table = spark.createDataFrame([(r["_digest"], r["license_id"]) for r in digests], "_license_digest string, license_id string")
    by_digest = F.create_map(*[F.lit(v) for r in digests for v in (r["_digest"], r["license_id"])])
    lines = F.filter(F.split(F.col(text), r"\R"), lambda line: line.rlike(MARKER))
    found = F.filter(F.transform(lines, lambda line: by_digest[canonical_digest(line)]), lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    return (
        docs.drop("license_id", "notice_ids")
        .withColumn("notice_ids", F.when(F.col(text).rlike(MARKER), F.array_sort(F.array_distinct(found))).otherwise(empty))
        .withColumn("notice_ids", F.coalesce("notice_ids", empty))
        .withColumn("_license_digest", canonical_digest(F.col(text)))
        .join(F.broadcast(table), "_license_digest", "left")
        .drop("_license_digest")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence of every document: by its whole text and by the notices on its lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return scan_licenses(docs).select("doc_id", "license_id", "notice_ids", (F.col("license_id").isNotNull() | (F.size("notice_ids") > 0)).alias("licensed"))
