"""Recognising known licence texts by a digest of their canonical form.

Case, punctuation, line breaks, copyright lines and equivalent spellings don't
change what a licence says, so they are removed before hashing. Whole
documents and single lines (short notices) are then looked up in the table of
known digests with one hash join.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.batches import quoted
from clientele.llm.columns import bound

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

#: Full licences, one file each, named by SPDX identifier.
FULL_TEXTS = Path(__file__).with_name("known_licences")

SHORT_TEXTS = [
    ("MIT", MIT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
]

#: What notices and headings call a licence.
NAMES = {
    "MIT": ["MIT", "MIT License", "MIT License (MIT)"],
    "ISC": ["ISC", "ISC License"],
    "0BSD": ["0BSD", "BSD Zero Clause License", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": [
        "BSD 3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"
    ],
    "Apache-2.0": ["Apache 2.0", "Apache 2.0 License", "Apache License 2.0", "Apache License, Version 2.0", "Apache License, Version 2.0 (the \"License\")"],
    "MPL-1.1": ["MPL 1.1", "Mozilla Public License 1.1", "Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "BSL-1.0": ["BSL 1.0", "Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "EPL-2.0": ["EPL 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib", "zlib License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
}
for _family, _short, _versions in (
    ("GNU General Public License", "GPL", ("2", "3")),
    ("GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    ("GNU Affero General Public License", "AGPL", ("3",)),
):
    for _v in _versions:
        _id = f"{_short}-{_v if '.' in _v else _v + '.0'}"
        _names = [f"{_family}{between}{_v}" for between in (" ", " v", ", version ", " version ")] + [f"{_short}{between}{_v}" for between in ("v", " v", " ")]
        NAMES[f"{_id}-only"] = [*_names, *(f"{n} only" for n in _names)]
        NAMES[f"{_id}-or-later"] = [f"{n} {later}" for n in _names for later in ("or later", "or any later version", "or (at your option) any later version")]
for _kind, _words in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _v, _scope in (("4.0", "International"), ("3.0", "Unported")):
        _names = [f"CC {_kind} {_v}", f"Creative Commons {_words} {_v}", f"Creative Commons {_words} {_v} {_scope}"]
        NAMES[f"CC-{_kind}-{_v}"] = [*_names, f"{_names[1]} License", f"{_names[2]} License", f"{_names[2]} Public License"]

_SUBJECTS = ("", *(f"This {thing} is " for thing in ("work", "software", "project", "program", "file", "document", "code", "content", "library", "package")))
OPENINGS = [f"{subject}{verb} under {the}" for subject in _SUBJECTS for verb in ("licensed", "released", "distributed", "available") for the in ("", "a ", "the ", "the terms of the ")]

OTHER_NOTICES = [
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

# The publisher's address in older copies of its licences.
ADDRESS = re.compile(r"51 Franklin St(?:reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA")
EARLIER_ADDRESS = "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA"
END_OF_TERMS = re.compile(r"(?<=END OF TERMS AND CONDITIONS)")


def known_texts() -> list[tuple[str, str]]:
    """Known texts by SPDX identifier: full licences, with or without heading and appendix, and notices that name one."""
    full = [*SHORT_TEXTS, *((path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in sorted(FULL_TEXTS.glob("*.txt")))]
    full += [(licence, ADDRESS.sub(EARLIER_ADDRESS, text)) for licence, text in full if ADDRESS.search(text)]
    full += [(licence, END_OF_TERMS.split(text)[0]) for licence, text in full if END_OF_TERMS.search(text)]
    headed = [(licence, f"{the}{name}\n{text}") for licence, text in full if len(text) < 4000 for name in NAMES[licence] for the in ("", "The ")]
    notices = [(licence, opening + name) for licence, names in NAMES.items() for name in names for opening in OPENINGS]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES]
    return [*full, *headed, *notices, *tags, *OTHER_NOTICES]


# Spellings that mean the same, as patterns over lower-case text, and the one kept.
SPELLINGS = [
    ("licenc", "licens"),
    ("non[- ]infring", "noninfring"),
    ("sub[- ]licens", "sublicens"),
    ("merchantibility", "merchantability"),
    ("copyright (owner|holder)", "copyright holder"),
    ("https://", "http://"),
    ("&", " and "),
]

# Canonical lines that say who holds the rights, not which. Licences have other words behind "copyright", also where a line is broken.
COPYRIGHT_LINE = (
    r"^ ?(copyright (?!$|(holders?|notices?|and|laws?|line|interest|disclaimer|the software|the library|resulting|permission|on|licens\w*|those|like"
    r"|patent|also|treaty|statement|ownership|or|of|if|doctrines|are)\b)|c [0-9]{4}|all rights reserved ?$)"
)

# Some licences name the holder in their terms.
HOLDER_NAMED = r"neither the names? of .{1,200}? nor the names of (its|their|any)( \w+)? contributors"


def canonical(text: Column) -> Column:
    """Lower-case words of ``text`` in one spelling, one space apart, line breaks kept."""
    out = F.lower(text)
    for pattern, kept in SPELLINGS:
        out = F.regexp_replace(out, pattern, kept) if pattern != "&" else F.replace(out, F.lit("&"), F.lit(kept))
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical_text: Column) -> Column:
    words = F.trim(F.regexp_replace(canonical_text, r"\s+", " "))
    return F.md5(F.regexp_replace(words, HOLDER_NAMED, "neither the name of the copyright holder nor the names of its contributors"))


def terms_digest(lines: Column) -> Column:
    """Digest of canonical lines without those that say who holds the rights."""
    return digest(F.array_join(F.filter(lines, lambda line: ~line.rlike(COPYRIGHT_LINE)), " "))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``digest`` of every known text, once each."""
    rows = spark.createDataFrame(known_texts() if texts is None else texts, "licence string, text string")
    whole = bound(F.split(canonical(F.col("text")), "\n"), lambda lines: F.when(F.size(lines) > 1, terms_digest(lines)).otherwise(digest(lines[0])))
    return rows.select(whole.alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per known text found: the document's id, ``licence`` and ``line``.

    ``line`` counts from 1 where a single line is a known text; it is 0 where
    the whole document is. Null and empty texts match nothing; each repeated
    row reports its own matches. ``known`` holds ``digest`` and ``licence``.
    """
    narrow = docs.select(F.col(quoted(document_id)).alias("_id"), F.col(quoted(text)).cast("string").alias("_text"))

    def digests(lines: Column) -> Column:
        return F.concat(F.array(terms_digest(lines)), F.transform(lines, lambda line: F.md5(F.trim(line))))

    units = narrow.where(F.length("_text") > 0).select(
        "_id", F.posexplode(bound(F.split(canonical(F.col("_text")), "\n"), digests)).alias("line", "digest")
    )
    return units.join(known, "digest").select(F.col("_id").alias(document_id), "licence", F.col("line").cast("long").alias("line"))
