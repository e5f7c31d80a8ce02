"""Licence texts and notices found by the digest of their canonical form.

A whole text, and each of its lines, is normalised: letters in lower case, copyright
lines removed, punctuation and runs of blanks as one blank, equivalent spellings as
one, and names of holders in warranty clauses left out. Its digest is then joined with
the digests of known licences, whose full texts are in ``license_texts``. Everything is
built from Spark's own functions.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The usual one-line notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]
#: Headings that may stand above a licence or be left out.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD 3-Clause New or Revised License"],
}

# Words that follow "copyright" at the start of a line where a licence speaks of it, not of its holder.
_SPOKEN = (
    "also|and|are|disclaimers?|doctrines|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|like|line|more|notices?|on|or|"
    "owners?|ownership|patent|permission|resulting|statements?|the|then|those|to|treaty"
)
# The GNU licences' own copyright lines, which are part of them.
_LICENSE_OWN = r" \(c\) (?:1989, 1991|1991, 1999|2007) free software\b"
_HOLDER_LINE = (
    r"(?md)^[^\p{L}\p{N}\n©(<]*(?:©|\(c\)(?!\s*(?:you|if|the|under)\b)|<copyright notice>|all rights reserved|"
    rf"copyright\b(?=[^\n]*[\p{{L}}\p{{N}}])(?![^\p{{L}}\p{{N}}\n©(<\[]*(?:{_SPOKEN})\b)(?!{_LICENSE_OWN}))[^\n]*$"
)
_HOLDER_NAME = r"(neither the names? of|software is provided by|in no event shall) .{1,200}? (nor the names of|as is|be liable)"


def canonical_lines(text: Column) -> Column:
    """The lines of a text in the form in which equal licences have equal characters."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), _HOLDER_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")
    plain = F.replace(F.replace(plain, F.lit("licenc"), F.lit("licens")), F.lit("https "), F.lit("http "))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _digest(text: Column) -> Column:
    plain = F.replace(F.concat(F.lit(" "), text, F.lit(" ")), F.lit(" version "), F.lit(" "))
    return F.sha2(F.regexp_replace(plain, _HOLDER_NAME, "$1 $2").cast("binary"), 256)


def _forms(name: str, text: str) -> set[str]:
    """A licence with and without its title, its list numbers and what follows its terms."""
    titles = TITLES.get(name, [])
    first, _, rest = text.partition("\n")
    body = rest if first.strip() in titles else text
    end = re.search("END OF TERMS AND CONDITIONS", body)
    bodies = [body, *([body[: end.start()], body[: end.end()]] if end else [])]
    if titles:
        bodies.append(re.sub(r"(?m)^\s*\d\. ", "", body))
    return {f"{title}\n{b}" for title in ["", *titles] for b in bodies}


def known_licenses(spark: SparkSession) -> DataFrame:
    """One-line notices and full licence texts as ``license``, an SPDX identifier, and ``text``."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("fraglens.llm").joinpath("license_texts").iterdir()]
    full = [(name, form) for name, text in sorted(texts) for form in sorted(_forms(name, text))]
    return spark.createDataFrame(NOTICES + full, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per text of ``docs`` (``doc_id``, ``text``): the ``licenses`` it carries, and ``license`` if it is one.

    ``license`` is set when the entire text equals a text of ``known`` (``license``,
    ``text``) in canonical form; ``licenses`` lists, sorted, those that a line or the
    entire text equals. Texts that are null or have neither letter nor digit carry none.
    Other columns are ignored.
    """
    # Known texts that differ only in form are one; equal forms under several names keep the first.
    form = F.array_join(canonical_lines(F.col("text")), " ")
    digests = known.where(form != "").groupBy(_digest(form).alias("digest")).agg(F.min("license").alias("license"))
    # Exploding a single array keeps Spark from normalising once for the lines and again for the whole.
    lined = docs.select("doc_id", F.explode(F.array(canonical_lines(F.col("text")))).alias("lines"))
    whole = F.struct(F.lit(True).alias("whole"), F.array_join("lines", " ").alias("part"))
    lines = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    parts = lined.select("doc_id", F.inline(F.concat(F.array(whole), lines)))
    found = (
        parts.select("doc_id", "whole", _digest(F.col("part")).alias("digest"))
        .join(digests, "digest")
        .groupBy("doc_id")
        .agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("license"), F.array_sort(F.collect_set("license")).alias("licenses"))
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", "license", F.coalesce("licenses", none).alias("licenses"))
