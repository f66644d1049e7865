"""Find licence notices by how well a known notice helps to compress them.

The words around each mention of licensing are aligned with the known notices, across line
breaks. An aligned span is compressed with each licence that fits it as a raw dictionary:
the one that saves most bytes is reported, with the words that differ.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package


@dataclass(frozen=True)
class Notice:
    """A usual notice. A span that lacks one of the `naming` words is of another licence or version."""

    licence: str  # SPDX identifier
    text: str
    naming: str = ""


_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. "
    "You should have received a copy of the GNU General Public License along with this program. If not, see "
    "<https://www.gnu.org/licenses/>."
)
NOTICES = (
    Notice("MIT", "Released under the MIT License.", "mit"),
    Notice("MIT", "Licensed under the MIT License.", "mit"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS "
        'PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT "
        "HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    Notice(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    Notice("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.", "gnu 3"),
    Notice("GPL-3.0", _GPL, "gnu 3"),
    Notice("LGPL-3.0", _GPL.replace("GNU General", "GNU Lesser General"), "gnu lesser 3"),
    Notice("AGPL-3.0", _GPL.replace("GNU General", "GNU Affero General"), "gnu affero 3"),
    Notice("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4.0"),
    Notice("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4.0"),
    Notice("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc by nc 4.0"),
    Notice(
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "attribution noncommercial 4.0",
    ),
    Notice("BSD-3-Clause", "Licensed under the BSD 3-Clause License.", "bsd 3 clause"),
    Notice(
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE "
        'COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL "
        "DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
        "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT "
        "(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
        "POSSIBILITY OF SUCH DAMAGE.",
    ),
)
MENTIONS = r"(?i)licen[sc]|copyright|permission is hereby|redistribut|creative commons|spdx"
LEAST_REDUCTION = 0.25
# Points of an alignment: a shared word, a foreign word in the text, a word of the notice left out.
# A span with more than one foreign word to four shared ones has none left.
SHARED, FOREIGN, LEFT_OUT = 10, 40, 1
LEAST_NAMED, LEAST_UNNAMED = 4 * SHARED, 12 * SHARED

_WORD = re.compile(r"[^\W_]+(?:\.[^\W_]+)*")
_MENTION = re.compile(MENTIONS)
_START_BITS = 32


class Matcher:
    """Compares texts with all notices."""

    def __init__(self, notices: tuple[Notice, ...]):
        self._notices = notices
        self._wording = [_WORD.findall(n.text.lower()) for n in notices]
        self._naming = [set(n.naming.split()) for n in notices]
        self._codes = {w: i for i, w in enumerate(sorted({w for words in self._wording for w in words}))}
        longest = max(map(len, self._wording))
        # A span has at most this many words, so all that holds a mention lies so near to it.
        self._reach = longest + longest * SHARED // FOREIGN
        codes = np.full((len(notices), longest), -1)
        for row, words in zip(codes, self._wording):
            row[: len(words)] = [self._codes[w] for w in words]
        self._places = [codes == code for code in range(len(self._codes))]
        self._left_out = (np.arange(longest + 1) * LEFT_OUT) << _START_BITS
        self._least = np.where([bool(n) for n in self._naming], LEAST_NAMED, LEAST_UNNAMED)[:, None] << _START_BITS
        options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self._plain = zstandard.ZstdCompressor(**options)
        self._primed = {}
        for licence in {n.licence for n in notices}:
            known = " ".join(w for n, words in zip(notices, self._wording) if n.licence == licence for w in words)
            dictionary = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._primed[licence] = zstandard.ZstdCompressor(dict_data=dictionary, **options)

    def find(self, text: str) -> list[tuple[int, str, float, str]]:
        """(line, licence, size reduction, differing words) of each notice in a text, in order."""
        places = [m.span() for m in _WORD.finditer(text)]
        ends = np.array([end for _, end in places])
        windows: list[list[int]] = []
        for mention in _MENTION.finditer(text):
            at = int(np.searchsorted(ends, mention.start(), side="right"))
            first, last = max(0, at - self._reach), min(len(places), at + self._reach)
            if windows and first <= windows[-1][1]:
                windows[-1][1] = last
            else:
                windows.append([first, last])
        found = []
        for first, last in windows:
            words = [text[a:b].lower() for a, b in places[first:last]]
            for start, *notice in self._choose(words):
                found.append((text.count("\n", 0, places[first + start][0]), *notice))
        return found

    def _align(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """(notice, start, stop) of the best alignment from each start.

        A cell of the table holds its points and, in the lower bits, where its span starts, so
        the larger of two cells is the better one.
        """
        cells = np.zeros((len(self._notices), len(self._left_out)), dtype=np.int64)
        ends: dict[tuple[int, int], tuple[int, int]] = {}
        for i, word in enumerate(words):
            np.maximum(cells, i, out=cells)
            code = self._codes.get(word)
            after = cells - (FOREIGN << _START_BITS)
            if code is not None:
                shared = np.where(self._places[code], cells[:, :-1] + (SHARED << _START_BITS), 0)
                np.maximum(after[:, 1:], shared, out=after[:, 1:])
                for notice, column in np.argwhere(shared >= self._least).tolist():
                    points, start = divmod(int(shared[notice, column]), 1 << _START_BITS)
                    if points > ends.get((notice, start), (0, 0))[0]:
                        ends[notice, start] = points, i + 1
                after += self._left_out
                np.maximum.accumulate(after, axis=1, out=after)
                after -= self._left_out
            cells = after
        for (notice, start), (_, stop) in ends.items():
            yield notice, start, stop

    def _choose(self, words: list[str]) -> list[tuple[int, str, float, str]]:
        """(start, licence, size reduction, differing words) of the spans that save most bytes and don't overlap."""
        fitting = []
        for notice, start, stop in self._align(words):
            if self._naming[notice] <= set(words[start:stop]):
                data = " ".join(words[start:stop]).encode()
                alone = len(self._plain.compress(data))
                saved = alone - len(self._primed[self._notices[notice].licence].compress(data))
                if saved >= LEAST_REDUCTION * alone:
                    fitting.append((-saved, start, stop, notice, saved / alone))
        taken = np.zeros(len(words), dtype=bool)
        chosen = []
        for _, start, stop, notice, reduction in sorted(fitting):
            if not taken[start:stop].any():
                taken[start:stop] = True
                blocks = SequenceMatcher(None, words[start:stop], self._wording[notice], autojunk=False).get_matching_blocks()
                shared = {start + i for b in blocks for i in range(b.a, b.a + b.size)}
                differs = " ".join(words[i] for i in range(start, stop) if i not in shared)
                chosen.append((start, self._notices[notice].licence, reduction, differs))
        return sorted(chosen)


def find_licences(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Every licence notice: doc_id, line (from 0) where it starts, licence, reduction and the words that differ.

    A notice may share its lines with other text or run over several. A null or empty text
    has none. Repeated rows give repeated notices.
    """
    ship_package(documents.sparkSession)
    mentioning = documents.where(F.col(text).rlike(MENTIONS)).select("doc_id", F.col(text).alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def match(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(notices)
        for frame in frames:
            found = frame["text"].map(matcher.find)
            ids = frame["doc_id"].repeat(found.str.len()).reset_index(drop=True)
            parts = pd.DataFrame([n for some in found for n in some], columns=["line", "licence", "reduction", "differs"])
            yield pd.concat([ids, parts], axis=1)

    return mentioning.mapInPandas(match, f"doc_id {id_type}, line int, licence string, reduction double, differs string")
