"""Licence texts and notices in documents, found by digests of normalised text.

A document is looked up as a whole, line by line, and by runs of paragraphs that
are as long as a known text, so a licence inside a longer file is found too.
Before hashing, letters become lower case, copyright lines go, equivalent
spellings become one, names put into a licence do not count, and all else but
letters and digits turns into single spaces. The digests then meet those of the
known texts, normalised the same way, in a hash join. The table of known texts is
small by nature; Spark decides from its size how to join.

Null and empty texts match nothing. A document that repeats a notice has one
row for it with the number of lines. Repeated rows of one doc_id count together.
Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines that name who holds the rights, in lower-case text; other sentences on copyright stay.
RIGHTS_LINE = (r"(?m)^[ \t/*#;-]*+(?:copyright\b(?!,? (?:notice|holder|owner|licen|laws?\b|and\b|or\b|interest|treat|in\b|to\b|disclaim|permission|on\b|statement"
               r"|grant|protect|is\b|rights?\b)|[,.;])|\(c\) ?(?:copyright|\d{4})|©|all rights reserved).*$")

#: Spellings that mean the same in a licence, applied in this order to lower-case words between single spaces or line ends.
EQUIVALENT = (
    (r"licence", "license"),
    (r"\bsub\slicense", "sublicense"),
    (r"\bnon\scommercial", "noncommercial"),
    (r"\bversion\s(?=\d)|\bv(?=\d)", ""),
    (r"\bcreative\scommons\sattribution\b", "cc by"),
    (r"\bgnu\sgeneral\spublic\slicense\b|\bgnu\sgpl\b", "gpl"),
    (r"\bhttps?\b", "http"),
    (r"\bneither\sthe\snames?\sof\s(?:\S+\s){1,12}?nor\sthe\snames\sof\s(?:its|any)\b", "neither the holder nor its"),
    (r"\bsoftware\sis\sprovided\sby\s(?:\S+\s){1,12}?as\sis\b", "software is provided by the holder as is"),
    (r"\bin\sno\sevent\sshall\s(?:\S+\s){1,12}?be\sliable\b", "in no event shall the holder be liable"),
)

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
          "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
          "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
          "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")

#: Known licence texts and the notices that stand for them, by SPDX identifier.
KNOWN_TEXTS = (
    ("MIT", "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
            "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n\n" + _AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)

_DISCLAIMER = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
               "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
               "SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
               "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS "
               "INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE "
               "OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
_ISC = ("Permission to use, copy, modify, and{} distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL "
        "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
        "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.")

#: Where the longer licences begin after their headings, and where their terms end.
TERMS_BEGIN = r"(?m)^[ \t]*(?:Preamble|TERMS AND CONDITIONS.*|1\. Definitions|This version of the GNU Lesser.*|Statement of Purpose)$"
TERMS_END = r"(?m)(?<=END OF TERMS AND CONDITIONS)$|^(?=Exhibit A - )"


def full_texts() -> Iterator[tuple[str, str]]:
    """Full licence texts by SPDX identifier, with and without headings and appendices, in their usual layouts."""
    short = [("MIT", ("MIT License", "The MIT License (MIT)", "The MIT License"), KNOWN_TEXTS[0][1].split("\n\n", 1)[1])]
    short += [("ISC", ("ISC License", "The ISC License", "ISC License (ISC)"), _ISC.format(x)) for x in ("", "/or")]
    for n in (2, 3):
        for marks in ("123", "***"):
            for before, between in (("\n", "\n"), ("\n\n", "\n"), ("\n\n", "\n\n")):
                conditions = between.join(f"{m} {c}" for m, c in zip(marks, _CONDITIONS[:n], strict=False))
                text = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                        f"conditions are met:{before}{conditions}\n\n{_DISCLAIMER}")
                short.append((f"BSD-{n}-Clause", (f"BSD {n}-Clause License", f"The {n}-Clause BSD License"), text))
    for name, headings, text in short:
        yield name, text
        yield from ((name, f"{heading}\n\n{text}") for heading in headings)
    for file in sorted(files("txlake.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        begins = [m.start() for m in re.finditer(TERMS_BEGIN, text)] or [0]
        end = next((m.start() for m in re.finditer(TERMS_END, text)), len(text))
        for a, b in sorted({(0, len(text)), (0, end), (begins[0], len(text)), (begins[-1], end)}):
            yield file.name.removesuffix(".txt"), text[a:b]


def normalised(text: Column) -> Column:
    """One spelling for texts that say the same; lines stay apart, and blank ones between paragraphs stay."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), RIGHTS_LINE, "\n"), r"[^\p{L}\p{N}\n]+", " ")
    out = F.regexp_replace(out, r" ?\n ?", "\n")
    for spelling, one in EQUIVALENT:
        out = F.regexp_replace(out, spelling, one)
    return out


def _units(text: Column) -> Column:
    """Digests of a normalised text as a whole, of its lines, and of its paragraphs with their places."""

    def digest(unit: Column, whole: bool, at: Column) -> Column:
        return F.struct(F.sha2(unit, 256).alias("digest"), F.lit(whole).alias("whole"), at.cast("int").alias("at"))

    def parts(ends: str) -> Column:
        return F.filter(F.transform(F.split(text, ends), lambda x: F.btrim(F.regexp_replace(x, r"\s+", " "))), lambda x: x != "")

    whole = F.array(digest(F.btrim(F.regexp_replace(text, r"\s+", " ")), True, F.lit(-1)))
    return F.concat(whole, F.transform(parts("\n"), lambda x: digest(x, False, F.lit(-1))), F.transform(parts("\n\n+"), lambda x, i: digest(x, False, i)))


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``license_id, digest, known_at, known_text, n_paragraphs`` of the known texts; whole texts have ``known_at`` -1."""
    texts = tuple(dict.fromkeys((*KNOWN_TEXTS, *full_texts()))) if texts is None else texts
    rows = F.array(*[F.struct(F.lit(i).alias("license_id"), F.lit(t).alias("text"), F.lit(k).alias("known_text")) for k, (i, t) in enumerate(texts)])
    known = spark.range(1).select(F.inline(rows)).select("license_id", "known_text", normalised(F.col("text")).alias("text"))
    units = known.select("license_id", "known_text", F.filter(_units(F.col("text")), lambda u: u["whole"] | (u["at"] >= 0)).alias("units"))
    found = units.select("license_id", "known_text", (F.size("units") - 1).alias("n_paragraphs"), F.explode("units").alias("unit"))
    whole = F.col("unit.whole")
    return found.select("license_id", F.col("unit.digest").alias("digest"), F.col("unit.at").alias("known_at"), F.when(whole, -1).otherwise(F.col("known_text")).alias("known_text"),
                        F.when(whole, 0).otherwise(F.col("n_paragraphs")).alias("n_paragraphs")).distinct()


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license_id, whole_text, n_lines`` for each document and licence found in it.

    A licence that is neither the whole text nor a line is a run of paragraphs.
    """
    text = F.col("text").cast("string")
    # An outer explode adds no filter that would normalise every text a second time.
    units = docs.select("doc_id", F.xxhash64(text).alias("text_key"), normalised(text).alias("text")).select(
        "doc_id", "text_key", F.explode_outer(_units(F.col("text"))).alias("unit")).select("doc_id", "text_key", "unit.*")
    met = units.join(known, (units["digest"] == known["digest"]) & ((F.col("at") < 0) == (F.col("known_at") < 0)))
    begin = F.when(F.col("at") >= 0, F.col("at") - F.col("known_at"))
    runs = met.groupBy("doc_id", "text_key", "license_id", "known_text", "n_paragraphs", begin.alias("begin")).agg(
        F.max("whole").alias("whole"), F.count_if(~F.col("whole") & (F.col("at") < 0)).alias("n_lines"), F.size(F.collect_set("known_at")).alias("n_met"))
    return runs.where("begin IS NULL OR n_met = n_paragraphs").groupBy("doc_id", "license_id").agg(
        F.max("whole").alias("whole_text"), F.sum("n_lines").alias("n_lines"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents are, contain, or name in a line of their own."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"), known_digests(spark))
