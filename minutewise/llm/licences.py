"""Recognising licence texts by the digest of their canonical form.

Two copies of a licence differ in case, line breaks, quotes, copyright lines, spellings such as
"licence", the title and the names of the holders. The canonical form removes these differences, so a
digest of the whole text is enough to look a licence up by a hash join. Single lines are looked up the
same way, which finds one-line notices inside longer texts. All steps are built-in DataFrame functions.

The folder ``licence_texts`` holds whole licences, each in a file named after it.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from minutewise.session import bounded_broadcast

#: Spellings that licence comparison treats as equal, each with the form that stands for both.
EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze",
    "artefact": "artifact", "authorisation": "authorization", "authorised": "authorized",
    "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations",
    "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize",
    "modelled": "modeled", "modelling": "modeling", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
#: Lines that are a copyright notice. Licences also speak of copyright and have clauses "(c)", which may stand at
#: the start of a line, so a notice needs a sign, a year or a name as well.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*(?:"
    r"(?i:(?:portions |\(c\) ?)?copyright[ \t:]*(?:\(c\)|©)[ \t:]*[\p{L}\p{N}<\[{(]).*"
    r"|(?i:(?:portions |\(c\) ?)?copyright[ \t:]*[<\[{(]?(?:[0-9]{4}|year|yyyy)\b).*"
    r"|Copyright (?!(?i:licen|notice|holder|owner|law|act|interest|statement|disclaimer))\p{Lu}.*"
    r"|(?:©[ \t]*[\p{L}\p{N}]|\([cC]\)[ \t]*[0-9]{4}).*"
    r"|(?i:all rights reserved)[^\p{L}\p{N}\n]*$)")
APART_FROM_WORDS = r"[^\p{L}\p{N}\n]+"
#: A text whose first words have none of these is no copy of a licence that varies.
LICENCE_START = "permission|redistribution|license"
#: (pattern, replacement): what differs between whole copies of one licence, in canonical words.
LICENCE_VARIANTS = (
    # Titles, and the end of a copyright notice that goes on in a second line.
    (r"^(?:(?:the )?(?:(?:mit|expat|isc|bsd|zlib|new|modified|revised|simplified|[23]|two|three|clause) )+license "
     r"(?:(?:mit|expat|isc|bsd|[23]|clause) )*)?(?:(?:all )?rights reserved )?(?=permission |redistribution |this software is provided )", ""),
    (r"^apache license version 2 0 january 2004 (?:https? www apache org licenses )?(?=terms and conditions )", ""),
    (r"^gnu [a-z ]{1,30}license version .{1,420}?(?=preamble |0 preamble |this version of the gnu )", ""),
    (r"^mozilla public license version [0-9] [0-9] (?=1 definitions )", ""),
    # Advice on applying the licence, which copies fill in or leave out.
    (r" (?:appendix )?how to apply the apache license .{1,1300} limitations under the license$", ""),
    (r" (?:appendix )?how to apply these terms .{1,4000} (?:instead of this license|why not lgpl html|that s all there is to it)$", ""),
    (r" addendum how to use this license for your documents .{1,2500} use in free software$", ""),
    (r" exhibit a mozilla public license .{1,3000} for your modifications$", ""),
    (r" end of terms and conditions$", ""),
    (r"\bhttps\b", "http"),
    (r"\blibrary general public license instead\b", "lesser general public license instead"),
    # Clause marks and the holders' names in short licences.
    (r"(?<= )(?:[1-3]|[a-c]|i{1,3}) (?=redistributions (?:of source|in binary)|(?:neither )?the name)", ""),
    (r"\bneither the names? of .{1,200}? nor the names of (?:its|the|any|other) contributors\b", "neither name"),
    (r"\bthe names? of .{1,100}? may not be used to endorse\b", "neither name may be used to endorse"),
    (r"\bsoftware is provided by .{1,200}? as is and any\b", "software is provided as is and any"),
    (r"\bin no event shall .{1,200}? be liable\b", "in no event shall holders be liable"),
    (r"\bas is and .{1,100}? disclaims? all warranties\b", "as is without all warranties"),
    (r"\bmodify and or distribute this software\b", "modify and distribute this software"),
    (r"\bpermission notice including the next paragraph\b", "permission notice"),
)

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE
OR PERFORMANCE OF THIS SOFTWARE."""

#: (licence, text): short licence texts and the one-line notices that stand for a licence.
KNOWN_LICENCES = (
    ("MIT", MIT_TEXT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC_TEXT),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
)


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in texts as (licence, text); longer lists can be passed to ``scan_licences``."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    whole = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    return spark.createDataFrame([*KNOWN_LICENCES, *whole], "licence string, text string")


def canonical_lines(text: Column) -> Column:
    """A text's lines in lower case, as words with single spaces, without copyright lines."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), APART_FROM_WORDS, " ")
    swapped = plain
    for word, same in EQUIVALENT_WORDS.items():
        swapped = F.regexp_replace(swapped, rf"\b{word}\b", same)
    plain = F.when(plain.rlike(rf"\b(?:{'|'.join(EQUIVALENT_WORDS)})\b"), swapped).otherwise(plain)
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def with_digest(texts: DataFrame) -> DataFrame:
    """Add ``digest`` of the canonical text to rows with canonical ``lines``; null if there are no words."""
    joined = texts.withColumn("words", F.array_join("lines", " "))
    same = F.col("words")
    for pattern, replacement in LICENCE_VARIANTS:
        same = F.regexp_replace(same, pattern, replacement)
    same = F.when(F.substring("words", 1, 500).rlike(LICENCE_START), same).otherwise(F.col("words"))
    return joined.withColumn("digest", F.when(F.size("lines") > 0, F.sha2(same, 256))).drop("words")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Look every text of ``docs`` (doc_id, text) up among ``known`` (licence, text).

    Returns doc_id, digest (of the canonical text; null if it has no words), licence (if the whole text
    is one, else null) and notices: the licences whose whole text stands in single lines, sorted.
    """
    forms = with_digest(known.select("licence", canonical_lines(F.col("text")).alias("lines"))).where("digest is not null")
    forms = forms.groupBy(F.col("digest").alias("known_digest")).agg(F.min("licence").alias("licence"))
    forms = bounded_broadcast(forms)
    # Only licences of one line can stand in a line; there are few, so each row can hold them all.
    short = known.select("licence", canonical_lines(F.col("text")).alias("lines")).where("size(lines) = 1")
    notices = F.create_map(*(F.lit(x) for row in short.select(F.col("lines")[0], "licence").distinct().collect() for x in row))
    texts = with_digest(docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")))
    found = F.array_intersect("lines", F.map_keys(notices))
    looked_up = texts.select(
        "doc_id", "digest",
        F.coalesce(F.array_sort(F.array_distinct(F.transform(found, lambda line: F.element_at(notices, line)))),
                   F.array().cast("array<string>")).alias("notices"))
    return looked_up.join(forms, F.col("digest") == F.col("known_digest"), "left").select(
        "doc_id", "digest", "licence", "notices")
