"""Licence notices and full licence texts in documents, found by likeness to templates.

A passage is any window of consecutive words, so line breaks and neighbouring
text don't matter. It is compared with a template by the Dice coefficient of
their word pairs: twice the number of shared pairs over the number of all pairs
in both. At a coefficient of ``t``, the smaller text has at least ``t / (2 - t)``
times the pairs of the larger. A document that shares fewer pairs with a template
has no such window, which rules out most templates before windows are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from platterstat.llm.words import raw_texts

MIN_DICE = 0.8
_GPL_HEADER = (
    "This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
    "Public License as published by the Free Software Foundation; either version {version} of the License, or (at "
    "your option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY "
    "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
    "{kind} Public License for more details.")


def _gnu(kind: str, version: str, work: str = "program") -> list[str]:
    return [f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"Licensed under the GNU {kind} Public License version {version}.",
            _GPL_HEADER.format(kind=kind, version=version, work=work)]


def _creative_commons(short: str, long: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.",
            f"This work is licensed under a Creative Commons {long} 4.0 International License."]


#: Usual notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license."],
    "ISC": ["Released under the ISC License.", "Licensed under the ISC License."],
    "GPL-3.0": _gnu("General", "3"),
    "GPL-2.0": _gnu("General", "2"),
    "LGPL-3.0": _gnu("Lesser General", "3", "library"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "library"),
    "AGPL-3.0": _gnu("Affero General", "3"),
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the 3-clause BSD license."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the 2-clause BSD license."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: Templates with more word pairs are full texts; shorter ones must agree in their version.
_NOTICE_PAIRS = 120
_PUNCTUATION = bytes(byte if chr(byte).isalnum() or byte >= 128 else 32 for byte in range(256))
_REST_OF_WORD = re.compile(rb"\S*")
_FOUND = ArrayType(StructType([StructField("license", StringType()), StructField("dice", DoubleType()),
                               StructField("passage", StringType())]))


def default_templates() -> dict[str, list[str]]:
    """The usual notices, and the full texts in the folder ``licenses``."""
    templates = {name: list(notices) for name, notices in NOTICES.items()}
    for path in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        templates.setdefault(path.stem, []).append(path.read_text("utf-8"))
    return templates


def normalized(text: bytes) -> bytes:
    """Text of the same length without case, punctuation or the British spelling of license."""
    return text.lower().translate(_PUNCTUATION).replace(b"licence", b"license")


class Templates:
    """Word pairs of the templates, numbered, and how often each template has them."""

    def __init__(self, templates: dict[str, list[str]], min_dice: float):
        self.min_dice, self.ratio = min_dice, min_dice / (2 - min_dice)
        self.names = [name for name, texts in templates.items() for _ in texts]
        words = [normalized(text.encode()).split() for texts in templates.values() for text in texts]
        self.number = {word: i for i, word in enumerate(dict.fromkeys(word for text in words for word in text))}
        keys = [self._keys(text) for text in words]
        self.pairs = np.unique(np.concatenate(keys))
        # The last column is for pairs that no template has.
        self.counts = np.array([np.bincount(np.searchsorted(self.pairs, own), minlength=len(self.pairs) + 1)
                                for own in keys])
        self.sizes = self.counts.sum(1)
        self.versions = [next((word for word in text if word.isdigit()), None) if len(text) <= _NOTICE_PAIRS else None
                         for text in words]

    def _keys(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        first, second = numbers[:-1], numbers[1:]
        return np.where((first >= 0) & (second >= 0), first * len(self.number) + second, -1)

    def windows(self, template: int, places: np.ndarray) -> Iterator[tuple[int, float, int, int]]:
        """The best window from each start, if it is similar enough: shared pairs,
        coefficient, first and last pair. ``places`` are the numbers of a text's pairs."""
        own, size = self.counts[template], self.sizes[template]
        hits = np.flatnonzero(own[places])
        # A pair counts unless the window already has it as often as the template.
        order = np.argsort(places[hits], kind="stable")
        kinds, at = places[hits][order], np.arange(len(hits))
        earlier = at - own[kinds]
        full = np.full(len(hits), -1)
        full[order] = np.where((earlier >= 0) & (kinds[earlier] == kinds), hits[order][earlier], -1)
        ends = np.searchsorted(hits, hits + int(size / self.ratio + 1e-9))
        for i in np.flatnonzero(ends - at >= self.ratio * size - 1e-9).tolist():
            start, end = hits[i], ends[i]
            shared = np.cumsum(full[i:end] < start)
            scores = 2 * shared / (size + hits[i:end] - start + 1)
            best = int(scores.argmax())
            if scores[best] >= self.min_dice:
                yield int(shared[best]), float(scores[best]), int(start), int(hits[i + best])

    def scan(self, text: bytes) -> list[dict]:
        """The best passage for each licence found.

        Where passages overlap, the one that shares most with its template counts,
        so a full text isn't taken for the notices in it or for a similar licence.
        """
        plain = normalized(text)
        words = plain.split()
        if len(words) < 2:
            return []
        keys = self._keys(words)
        places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        places = np.where(self.pairs[places] == keys, places, len(self.pairs))
        kinds, times = np.unique(places, return_counts=True)
        shared = np.minimum(self.counts[:, kinds], times).sum(1)
        matches = []
        for template in np.flatnonzero(shared >= np.maximum(self.ratio * self.sizes - 1e-9, 1)).tolist():
            name, version = self.names[template], self.versions[template]
            matches += [(common * score, name, score, start, end)
                        for common, score, start, end in self.windows(template, places)
                        if version is None or version in words[start:end + 2]]
        if not matches:
            return []
        matches.sort(key=lambda match: match[3])
        matches.sort(key=lambda match: match[:2], reverse=True)
        taken = np.zeros(len(words), bool)
        found: dict[str, tuple[float, int, int]] = {}
        for _, name, score, start, end in matches:
            if not taken[start:end + 2].any():
                taken[start:end + 2] = True
                if (score, -start) > (found[name][0], -found[name][1]) if name in found else True:
                    found[name] = score, start, end
        letters = np.frombuffer(plain, np.uint8)
        inside = ~np.isin(letters, np.frombuffer(b" \t\n\r\f\v", np.uint8))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        return [{"license": name, "dice": score,
                 "passage": text[edges[2 * start]:_REST_OF_WORD.match(text, edges[2 * end + 3]).end()].decode("utf-8", "replace")}
                for name, (score, start, end) in found.items()]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document and licence: ``doc_id, license, dice, passage``.

    Null and empty texts hold none; of equally similar passages the first counts,
    and of equally similar templates the name that sorts last. Repeated rows are
    scanned one by one.
    """
    notices = templates or default_templates()

    @F.arrow_udf(_FOUND)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Templates(notices, min_dice)
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("passage", pa.string())]))
        for texts in batches:
            yield pa.array([known.scan(text) for text in raw_texts(texts)], kind)

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(found(F.col(text_col))))
