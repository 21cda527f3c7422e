"""License notices in texts, recognised by conditional compression.

Sentences that speak of licensing are joined to blocks, over line breaks and over
the paragraphs and clauses of a license's text.  A block is compressed
on its own and with each license's wordings as a raw zstandard dictionary; the
licenses that save most are then compared with it word by word, and the
wording with the fewest differences wins if it has next to none.

Rules for odd rows: null and empty texts have no notices.  A block that no
license explains is reported with a null ``license``.  Repeated and null ids
keep their rows.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.text import documents, map_batches, read_table

NOTICE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("n_chars", T.IntegerType()),
        T.StructField("license", T.StringType()),
        T.StructField("saved", T.DoubleType()),
        T.StructField("differences", T.ArrayType(T.StringType())),
    ]
)

# Names of licenses as notices write them.
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
}
NOTICE_PHRASES = ("Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.")

BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
    "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
    "conditions:"
)
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
APACHE_NOTICE = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
    "compliance with the License."
)


def gnu_notice(title: str, version: str, later: bool) -> str:
    """The notice that files under a GNU license start with."""
    which = f"either version {version} of the License, or (at your option) any later version" if later else f"version {version} of the License"
    return (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
        f"published by the Free Software Foundation, {which}. This program is distributed in the hope that it will be "
        "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
        f"PARTICULAR PURPOSE. See the {title} for more details. You should have received a copy of the {title} along "
        "with this program. If not, see <https://www.gnu.org/licenses/>."
    )


# Wordings of licenses and notices that are printed in full, and openings that only one license has.
FULL_WORDINGS = {
    "MIT": [
        MIT_GRANT,
        f"{MIT_GRANT} The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS "
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
        "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
        "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        ISC_GRANT,
        f"{ISC_GRANT} THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
        "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
        "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
        "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
        "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    ],
    "BSD-2-Clause": [BSD_OPENING + BSD_DISCLAIMER],
    "BSD-3-Clause": [BSD_OPENING + BSD_NAMES + BSD_DISCLAIMER],
    "Apache-2.0": [
        APACHE_NOTICE,
        f"{APACHE_NOTICE} You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        "by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" "
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
        "language governing permissions and limitations under the License.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
} | {
    name: [gnu_notice(f"GNU {kind}General Public License", version, later) for later in (True, False)]
    for name, kind, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"))
}

KEYWORDS = r"(?is)licen[sc]|(?:permission|redistribution).{1,200}(?:granted|permitted)"
KEYWORD = re.compile(KEYWORDS)
# What only belongs to a notice beside a sentence with a keyword.
CONTINUED = re.compile(
    r"(?i)redistribut|(?:permission|copyright)\s[\s\W]*notice|free\s[\s\W]*software|warrant|in\s[\s\W]*no\s[\s\W]*event\s|neither\s[\s\W]*the\s[\s\W]*name|copy\s[\s\W]*of\s[\s\W]*the\s[\s\W]*mpl"
)
# A sentence that starts so on a line of its own starts a notice of its own.
OPENING = re.compile(
    r"(?i)[\W\d_]*(?:this\s+\w+\s+is\s+)?(?:(?:licensed|released|distributed)\s+under|permission\s+(?:is\s+hereby|to\s+use)|redistribution\s+and\s+use|this\s+\w+\s+is\s+free\s+software)"
)
SENTENCE_END = re.compile(r"[.:!?](?=\s)|\n[^\S\n]*(?=\n)")
LETTERS = re.compile(r"[^\W\d_]{2}")
# Candidates for the comparison of wordings, by size saved.
COMPARED = 3
# Share of a wording's words that may differ; short notices must match fully.
DIFFERENT_SHARE = 0.05


def wordings() -> dict[str, list[str]]:
    """Every known wording of each license."""
    found = {name: [phrase.format(title) for phrase in NOTICE_PHRASES] for name, title in LICENSE_NAMES.items()}
    for name, full in FULL_WORDINGS.items():
        found.setdefault(name, []).extend(full)
    return found


def plain_words(text: str) -> list[str]:
    return [word for word in (part.strip(".,;:()\"'*#/<>“”‘’") for part in text.lower().split()) if word]


def differences(wording: str, block: str) -> list[str]:
    """Words of a wording that a block lacks (-) and words put among them (+)."""
    known, found = plain_words(wording), plain_words(block)
    steps = difflib.SequenceMatcher(None, known, found, autojunk=False).get_opcodes()
    changed = []
    for i, (kind, a, b, c, d) in enumerate(steps):
        changed += [f"-{word}" for word in known[a:b]] if kind in ("delete", "replace") else []
        # What stands before or after the whole wording is no change to it.
        if kind in ("insert", "replace") and 0 < i < len(steps) - 1:
            changed += [f"+{word}" for word in found[c:d]]
    return changed


class LicenseMatcher:
    """Compressors that hold each license's wordings as a raw dictionary."""

    def __init__(self):
        self.wordings = wordings()
        self.alone = zstandard.ZstdCompressor(level=19, write_content_size=False)
        self.given = {
            name: zstandard.ZstdCompressor(
                level=19,
                write_content_size=False,
                dict_data=zstandard.ZstdCompressionDict("\n".join(texts).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for name, texts in self.wordings.items()
        }

    def match(self, block: str) -> tuple[str | None, float, list[str]]:
        """The license of a block, the share of its size that it saves, and the changed words."""
        data = block.encode()
        size = len(self.alone.compress(data))
        saved = {name: 1 - len(given.compress(data)) / size for name, given in self.given.items()}
        best = sorted(saved, key=lambda name: (-saved[name], name))
        # Licenses that save as much as the last one compared are compared too.
        bar = saved[best[min(COMPARED, len(best)) - 1]]
        tried = [
            (changed, name)
            for name in best
            if saved[name] >= bar
            for changed, total in [self.closest(name, block)]
            if len(changed) <= DIFFERENT_SHARE * total
        ]
        if not tried:
            return None, saved[best[0]], []
        changed, name = min(tried, key=lambda one: (len(one[0]), -saved[one[1]], one[1]))
        return name, saved[name], changed

    def closest(self, name: str, block: str) -> tuple[list[str], int]:
        """The fewest differences from any wording, and that wording's number of words."""
        tried = [(differences(text, block), len(plain_words(text))) for text in self.wordings[name]]
        return min(tried, key=lambda one: len(one[0]) / one[1])


@lru_cache(maxsize=1)
def matcher() -> LicenseMatcher:
    return LicenseMatcher()


@lru_cache(maxsize=20_000)
def license_of(block: str) -> tuple[str | None, float, list[str]]:
    return matcher().match(block)


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence; a line break does not end one, an empty line does.

    Numbers and marks of a list are left out.
    """
    ends = [hit.end() for hit in SENTENCE_END.finditer(text)]
    return [(start, end) for start, end in zip([0, *ends], [*ends, len(text)], strict=True) if LETTERS.search(text, start, end)]


def notice_blocks(text: str) -> list[tuple[int, str]]:
    """Notices with their places: neighbouring sentences on licensing, one of them with a keyword."""
    found = sentences(text)
    ends = [end for _, end in found]
    named = {bisect_right(ends, hit.start()) for hit in KEYWORD.finditer(text)}
    blocks: list[list[int]] = []
    last = -1
    for i, (start, end) in enumerate(found):
        if i not in named and not CONTINUED.search(text, start, end):
            continue
        line_break = i > 0 and "\n" in text[found[i - 1][1] : end - len(text[start:end].lstrip())]
        if blocks and last == i - 1 and not (line_break and OPENING.match(text, start, end)):
            blocks[-1][1:] = [end, blocks[-1][2] or i in named]
        else:
            blocks.append([start, end, i in named])
        last = i
    return [(end - len(text[start:end].lstrip()), text[start:end].strip()) for start, end, has_keyword in blocks if has_keyword]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for every license notice of the documents."""

    def scan(batch: pa.RecordBatch):
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            rows += [(doc_id, start, len(block), *license_of(block)) for start, block in notice_blocks(text.as_py())]
        columns = list(zip(*rows, strict=True)) or [[] for _ in NOTICE_SCHEMA]
        return {field.name: list(column) for field, column in zip(NOTICE_SCHEMA, columns, strict=True)}

    return map_batches(documents(docs).where(F.col("text").rlike(KEYWORDS)), scan, NOTICE_SCHEMA)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
