"""Full licences and notices in documents."""

from __future__ import annotations

import re

from clientele.llm import licences


def test_full_licences_and_notices_are_found(spark):
    full = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in licences.FULL_TEXTS.glob("*.txt")}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "LGPL-2.1-only", "GPL-2.0-only", "GPL-3.0-only"} <= full.keys()
    wanted = [(name, 0, text) for name, text in full.items()]
    wanted += [(name, 0, "Copyright 2020 A. Nobody\n\n" + text.upper().replace("\n", "\r\n  ")) for name, text in full.items()]
    bsd = full["BSD-3-Clause"].replace("the copyright holder nor", "Nobody Inc. nor")
    wanted += [("BSD-3-Clause", 0, re.sub(r"\s+", "\n", bsd)), ("BSD-3-Clause", 0, "BSD 3-Clause License\n\nCopyright (c) 2020, Nobody\nAll rights reserved.\n\n" + bsd)]
    wanted += [("Apache-2.0", 0, full["Apache-2.0"].split("APPENDIX")[0])]
    notices = {
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "GPL-2.0-or-later": "This program is distributed under the terms of the GNU General Public License version 2 or later.",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "BSD-2-Clause": "SPDX-License-Identifier: BSD-2-Clause",
    }
    wanted += [(name, 2, f"Words.\n{notice}\nMore.") for name, notice in notices.items()]
    docs = spark.createDataFrame([(i, text) for i, (*_, text) in enumerate(wanted)], "doc_id long, text string")
    found = {(r.doc_id, r.licence, r.line) for r in licences.scan_licences(docs, licences.known_digests(spark)).collect()}
    assert {(i, name, line) for i, (name, line, _) in enumerate(wanted)} - found == set()
