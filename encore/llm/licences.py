"""Finding licence texts and licence notices by canonical digests.

Copies of a licence differ in case, line breaks, punctuation, copyright lines and
spelling.  ``canonical`` removes all of that, so that equal licences get equal
digests and one hash join against the known ones finds them.  The known table
has one row per licence text or notice form: its size depends on this package
alone, so it is broadcast.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import table_path

#: Spellings that mean the same in a licence, after lower-casing; the left one becomes the right one.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "non-infringement": "noninfringement",
    "acknowledgement": "acknowledgment",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "merchantibility": "merchantability",
    "https": "http",
    "&": "and",
}

#: Names under which notices mention a licence, by its short identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause", "New BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"),
    "MIT": ("MIT License", "MIT Licence"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
}

#: How a notice leads to the name.
FORMS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
    "This software is licensed under {}",
    "This project is licensed under {}",
)

#: How licences go on after their copyright notice; where lines are joined, the notice ends here.
OPENINGS = (
    "everyone is permitted",
    "licensed under the",
    "permission is hereby",
    "permission to use",
    "redistribution and use",
    "this program comes with",
    "this program is free",
    "this software is provided",
)

_MARK = r"(copyright\s*(\(c\)|©|<|\[|\d{4})|\(c\)\s*(<|\[|\d{4})|©|all rights reserved)"

_GOES_ON = rf"\b({'|'.join(OPENINGS)})\b"

# The notice is a line, up to an opening on it, or starts within a line that holds an opening up to 300 characters later.
_COPYRIGHT = rf"(?m)^[^\p{{L}}\p{{N}}\n]*{_MARK}.*?(?={_GOES_ON}|$)|{_MARK}[^\n]{{0,300}}?(?={_GOES_ON})"

_LAST_TERM = "END OF TERMS AND CONDITIONS"

_UNITS = "array<struct<line:int,body:string>>"


def canonical(text: Column) -> Column:
    """Lower case without copyright notices, with one spelling, words parted by single spaces."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT, " ")
    for other, one in SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(one))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """digest, license_id, form: the licence texts of this package and all forms of notices."""
    texts = [(p.stem, "text", p.read_text(encoding="utf-8").strip()) for p in sorted(Path(__file__).with_name("licence_texts").glob("*.txt"))]
    texts += [(name, form, "".join(text.partition(_LAST_TERM)[:2])) for name, form, text in texts]  # copies often lack the appendix
    untitled = [(name, form, text.split("\n", 1)[1]) for name, form, text in texts]  # and the title line
    texts += untitled
    texts += [(name, form, " ".join(text.split())) for name, form, text in texts]  # all lines joined
    notices = [
        (name, "notice", form.format(article + title))
        for name, titles in NAMES.items()
        for title in titles
        for form in FORMS
        for article in ("", "the ")
    ]
    rows = spark.createDataFrame(texts + notices, "license_id string, form string, body string")
    return rows.select(F.sha2(canonical(F.col("body")), 256).alias("digest"), "license_id", "form").distinct()


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences in ``docs`` (doc_id, text): doc_id, line, digest, license_id, form.

    Line 0 is the whole text, one row per document, with a null license_id if it
    is no known licence.  Further rows are single lines that are known notices,
    numbered from 1.  Null and empty texts match nothing; repeated rows are
    scanned each; an empty table gives an empty result.
    """
    lines = F.transform(F.split("text", "\n"), lambda line, k: F.struct((k + 1).alias("line"), line.alias("body")))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("text").alias("body")))
    units = docs.select("doc_id", F.explode(F.concat(whole, F.coalesce(lines, F.array().cast(_UNITS)))).alias("unit"))
    digests = units.select("doc_id", "unit.line", F.sha2(canonical(F.col("unit.body")), 256).alias("digest"))
    named = known.select(F.col("digest").alias("_digest"), "license_id", "form")
    found = digests.join(F.broadcast(named), F.col("digest") == F.col("_digest"), "left").drop("_digest")
    return found.where("line = 0 or license_id is not null").select("doc_id", "line", "digest", "license_id", "form")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices among all documents."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")), known_licences(spark))
