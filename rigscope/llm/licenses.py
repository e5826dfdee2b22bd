"""Find licence texts and notices in documents.

Stretches of the text are compared with licence templates by the Dice coefficient
of their word bigrams, after case, marks and line breaks are normalised away. A
stretch begins and ends with a bigram of the template; where several templates
fit, the one that shares most and differs least names the licence. Licences of one
family differ in a word or a number, which the coefficient alone would forgive: what
tells a template from its siblings must stand in the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigscope.llm.tables import batch

MIN_DICE = 0.8
#: Templates of different licences that resemble each other so much are siblings.
_SIBLING_DICE = 0.4

_BSD_OPENING = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                "following conditions are met:")
_BSD_CONDITIONS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = " This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties"


def _gnu_notice(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.")


#: GNU licences: SPDX prefix, name, versions.
_GNU = (("GPL", "General Public", ("1", "2", "3")), ("LGPL", "Lesser General Public", ("2.1", "3")),
        ("LGPL", "Library General Public", ("2",)), ("AGPL", "Affero General Public", ("1", "3")))
#: Creative Commons licences by their conditions, and what their versions are called.
_CC_CONDITIONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                  "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _families() -> dict[str, list[str]]:
    """The notices of licences that come in many versions."""
    gnu = {f"{prefix}-{version if '.' in version else version + '.0'}": [
        f"This work is licensed under the GNU {name} License, version {version}.", _gnu_notice(name, version)]
        for prefix, name, versions in _GNU for version in versions}
    cc = {f"CC-{short}-{version}": [
        f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {conditions} {version} {kind} License.",
        f"This work is licensed under a Creative Commons {conditions} {version} License."]
        for short, conditions in _CC_CONDITIONS.items() for version, kind in _CC_VERSIONS.items()}
    return gnu | cc


#: SPDX identifier to the notices and paragraphs that state the licence.
TEMPLATES = _families() | {
    "Apache-1.0": ["Licensed under the Apache License, Version 1.0."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_OPENING,
        _BSD_OPENING + _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_OPENING + _BSD_CONDITIONS + _BSD_DISCLAIMER],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-1.1": ["Licensed under the Mozilla Public License 1.1."],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

_WORD = re.compile(r"[a-z0-9]+")
#: Marks that close a statement.
_MARKS = re.compile(r"[.:;)]*")
#: Keeps the places of all characters, which ``str.lower`` may not.
_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_MATCH = "doc_id long, license string, dice double, start long, end long"


def bigrams(text: str) -> set[tuple[str, str]]:
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


class LicenseMatcher:
    """Finds templates, a mapping from licence to its wordings, within texts."""

    def __init__(self, templates: dict[str, list[str]], min_dice: float):
        self._min = min_dice
        self._templates = [(name, bigrams(wording)) for name, wordings in templates.items() for wording in wordings]
        self._with = defaultdict(list)  # bigram to the templates that hold it
        for t, (_, pairs) in enumerate(self._templates):
            for pair in pairs:
                self._with[pair].append(t)
        #: Of each template, what tells it from each sibling.
        self._telling = [{frozenset(pairs - others) for other, others in self._templates if other != name
                          and pairs - others and 2 * len(pairs & others) >= _SIBLING_DICE * (len(pairs) + len(others))}
                         for name, pairs in self._templates]

    def _stretches(self, t: int, places: list[int], pairs: list[tuple[str, str]]) -> Iterator[tuple[int, float, str, int, int]]:
        """From each of ``places``, where bigrams of template ``t`` stand, the stretch
        that fits best: what it shares less what differs, coefficient, licence, first and last bigram."""
        name, wanted = self._templates[t]
        least = self._min / (2 - self._min) * len(wanted)
        longest = int(len(wanted) ** 2 / least) + 1
        for k, first in enumerate(places):
            if k + ceil(least) > len(places) or places[k + ceil(least) - 1] - first >= longest:
                continue
            seen: set[tuple[str, str]] = set()
            shared, at, best = 0, first, None
            for last in places[k:bisect_left(places, first + longest)]:
                shared += pairs[last] not in seen
                seen.update(pairs[at:last + 1])
                at = last + 1
                dice = 2 * shared / (len(seen) + len(wanted))
                if (dice >= self._min and (best is None or 3 * shared - len(seen) - len(wanted) > best[0])
                        and all(len(telling & seen) >= self._min * len(telling) for telling in self._telling[t])):
                    best = (3 * shared - len(seen) - len(wanted), dice, name, first, last)
            if best:
                yield best

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, coefficient and place of every stretch that states one, without overlaps."""
        lower = (text or "").translate(_LOWER)
        words = _WORD.findall(lower)
        pairs = list(zip(words, words[1:]))
        places = defaultdict(list)
        for i, pair in enumerate(pairs):
            if pair in self._with:
                for t in self._with[pair]:
                    places[t].append(i)
        fits = [fit for t, at in places.items() for fit in self._stretches(t, at, pairs)]
        if not fits:
            return []
        spans, found = [m.span() for m in _WORD.finditer(lower)], []
        taken = bytearray(len(words))
        for _, dice, name, first, last in sorted(fits, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if not any(taken[first:last + 2]):
                taken[first:last + 2] = b"\1" * (last + 2 - first)
                end = spans[last + 1][1]
                found.append((name, dice, spans[first][0], _MARKS.match(text, end).end()))
        return sorted(found, key=lambda f: f[2])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per licence statement: ``doc_id``, ``license``, ``dice``, and its
    ``start`` and ``end`` in characters.

    Documents without one, null and empty texts among them, have no row;
    repeated rows are reported each. Other columns of ``docs`` are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(templates, min_dice)
        for part in batches:
            yield batch(_MATCH, [(doc_id, *found) for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"])
                                 for found in matcher.find(text.as_py())])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _MATCH)
