"""Licence scans by canonical digest: whole texts and lines that say the same as a known licence.

Case, punctuation, copyright lines and equivalent spellings are normalised away; what is left is hashed
and joined with the digests of the known texts, which pass through the same normalisation."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIT = """MIT License
Copyright (c) <year> <copyright holders>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC = """ISC License
Copyright (c) <year> <owner>
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""


def whole_texts() -> list[tuple[str, str]]:
    """The texts in license_texts by SPDX identifier, also without the notes around the terms themselves."""
    found = []
    for file in sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda x: x.name):
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = [text, terms, terms + end, max(re.split(r"(?m)^={60,}$", text), key=len)]
        found += [(file.name.removesuffix(".txt"), form) for form in dict.fromkeys(forms)]
    return found


#: Known licence texts and one-line notices, by SPDX identifier.
KNOWN = [
    ("MIT", MIT), ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *whole_texts(),
]
#: Lines that say whose copyright it is, in lower case; a sentence about copyright may also be wrapped before that word.
COPYRIGHT = (r"^\W*(?:copyright\b(?!\W*$|\W*(?:notice|holder|owner|law|license|interest|treaty|statement|disclaimer|"
             r"and|or|on|in|the(?:\W+software|\W*$)|more|then|also|like|those|are|if|including|resulting|patent|line|permission|ownership|doctrine)s?\b)"
             r"|\(c\)\W*(?:copyright|\d{4}|[<\[{])|©|all rights reserved\W*$)")
#: Spellings that mean the same, applied in order to lower-case words with single spaces: a string that every
#: match contains, so that most texts need no regular expression, the pattern, and what replaces it.
EQUIVALENT = [
    ("licence", r"\blicence(d?)\b", "license$1"), ("version ", r"\bversion (?=\d)", ""), ("ver ", r"\bver (?=\d)", ""),
    ("v", r"v(?=\d)(?<![\p{L}\p{N}]v)", ""), (" 0", r"\b(\d+) 0\b", "$1"),
    ("creative commons attribution", r"\bcreative commons attribution\b", "cc by"),
    ("commercial", r"\bnon ?commercial\b", "nc"), ("alike", r"\bshare ?alike\b", "sa"),
    (" under", r"\b(?:th[ei]s? (?:work|software|project|file|program|code) is )?(?:released|distributed|made available|available|licensed)"
     r" under(?: the)?(?: terms of the)?\b", "under"),
    ("https", r"\bhttps\b", "http"), ("redistributions", r"\b[12ab] redistributions\b", "redistributions"),
    ("neither the name", r"(?:\b[3c] )?\bneither the names? of .+? nor the names of\b", "neither the name nor the names of"),
    # Titles before a text; a line that is only a title stays.
    ("license", r"^(?:the )?(?:(?:mit|isc|apache|mozilla public|gnu (?:lesser |affero )?general public)|"
     r"(?:(?:bsd|[23]|clause|new|or|revised|modified|simplified) ?)+) license(?: (?:mit|isc|bsd|expat|x11))?(?: [23])?"
     r"(?: (?:\d+ )?(?:january|june) \d{4})?(?: http www apache org licenses)? (?=.)", ""),
    ("international", r"^(?:cc by|attribution)(?: (?:nc|nd|sa|noderivatives))* 4 international(?: public license)? (?=.)", ""),
    ("universal", r"^(?:creative commons legal code )?(?:creative commons )?cc0 1 universal (?=.)", ""),
]


def _respelled(needle: str, pattern: str, to: str) -> Callable[[Column], Column]:
    return lambda x: F.when(F.contains(x, F.lit(needle)), F.regexp_replace(x, pattern, to)).otherwise(x)


def canonical_parts(text: Column) -> Column:
    """A text in canonical words, however it was wrapped, and then each of its lines.

    Blank lines and copyright lines are left out."""
    lines = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"), lambda x: ~x.rlike(COPYRIGHT))
    words = F.split(F.regexp_replace(F.array_join(lines, "\n"), r"[^\p{L}\p{N}\n]+", " "), "\n")
    lines = F.filter(F.transform(words, lambda x: F.trim(x)), lambda x: x != "")
    # Inside a lambda the lines are computed once, though named twice.
    parts = F.flatten(F.transform(F.array(lines), lambda x: F.concat(F.array(F.array_join(x, " ")), x)))
    for same in EQUIVALENT:
        parts = F.transform(parts, _respelled(*same))
    return parts


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """(digest, license_id) of the known texts; the first named wins where two say the same."""
    rows = spark.createDataFrame([(i, *k) for i, k in enumerate(known)], "rank int, license_id string, text string")
    return (rows.withColumn("digest", F.sha2(canonical_parts(F.col("text"))[0], 256))
            .groupBy("digest").agg(F.min_by("license_id", "rank").alias("license_id")))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Every place where a document states a known licence: doc_id, license_id, scope, line.

    ``docs`` needs doc_id and text, ``known`` is from known_digests. Scope is ``text`` if the whole document
    is the licence (line 0), ``line`` if one line is, counted from 1 over the lines that are neither blank nor
    about copyright. Null and blank texts state nothing; repeated rows give repeated findings."""
    # Outer, as Spark would otherwise compute all parts a second time to see whether there are any.
    parts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.posexplode_outer(canonical_parts(F.col("text"))).alias("line", "part"))
    # Broadcast: one row for each known text, however many documents there are.
    return parts.select("doc_id", "line", F.sha2("part", 256).alias("digest")).join(F.broadcast(known), "digest").select(
        "doc_id", "license_id", F.when(F.col("line") == 0, "text").otherwise("line").alias("scope"), "line")
