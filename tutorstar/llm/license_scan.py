"""License notices in text, found through MinHash bands and confirmed by their word shingles.

A text is read in overlapping windows, and so is every license template. Windows are as long as a
part of the template that they can lie in as a whole, so a copied notice has windows that equal a
window of its template. The MinHash signature of a window is cut into bands; a template is retrieved
when a window shares a band with one of its own. With `BANDS` bands of `ROWS` hashes, windows of
similarity s meet with probability 1 - (1 - s**ROWS)**BANDS: 1 for equal ones, 0.98 at 0.8. What is
retrieved counts as a match if the words around it contain enough of the template's shingles. Licenses
share much of their wording. Where several match the same words, the one that explains them best counts.

Templates are the notices below and the license texts in the folder `licenses`, named by SPDX identifier.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS, ROWS = 4, 2

#: Notices by which projects state their license, by SPDX identifier.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met",),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    "LGPL-2.1": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",),
    "LGPL-3.0": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "AGPL-3.0": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License, Version 2.0."),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0"),
    "ISC": ("Released under the ISC License.", "Licensed under the ISC License."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("Licensed under CC0 1.0.", "Creative Commons CC0 1.0 Universal"),
} | {f"CC-{short}-4.0": (f"Licensed under CC {short} 4.0.", f"Creative Commons {name} 4.0 International License",
                         f"Creative Commons {name} 4.0 International Public License")
     for short, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}


def known_licenses() -> dict[str, tuple[str, ...]]:
    """Notices and full texts of every known license."""
    files = [f for f in (resources.files(__package__) / "licenses").iterdir() if f.name.endswith(".txt")]
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files}
    return {name: NOTICES.get(name, ()) + ((texts[name],) if name in texts else ()) for name in sorted(NOTICES | texts)}


# ASCII letters in lower case, digits as they are, other ASCII characters as blanks; lengths stay the same.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 1 << 62, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Characters whose words are searched together.
_BLOCK = 1 << 21


def _shingles(words: list[bytes]) -> np.ndarray:
    """Hash of the shingle that starts at each word."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    out = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        out = (out ^ (out >> np.uint64(29))) * _MIX + hashes[i:i + len(out)]
    return out


def _bands(shingles: np.ndarray, steps: Mapping[int, int]) -> dict[int, np.ndarray]:
    """Band keys of the windows of each size in `steps`, a power of two, that start at every step of shingles."""
    keys = {size: [] for size in steps if size <= len(shingles)}
    for band in range(BANDS):
        for row in range(ROWS):
            least = shingles * _FACTORS[band * ROWS + row]
            least ^= least >> np.uint64(31)
            least *= _MIX
            width = 1
            for size in sorted(keys):
                while width < size:
                    least = np.minimum(least[:-width], least[width:])
                    width *= 2
                chosen = least[::steps[size]]
                if row:
                    keys[size][band] = (keys[size][band] ^ (keys[size][band] >> np.uint64(29))) * _MIX + chosen
                else:
                    keys[size].append(chosen + np.uint64(band))
    return {size: np.stack(found, axis=1) for size, found in keys.items()}


def _best(found: list[tuple[int, int, int, int, float]]) -> list[tuple[int, int, int, int, float]]:
    """Of (first, end, template, surplus, contained), those whose words no match with a larger surplus explains."""
    kept: list[tuple[int, int, int, int, float]] = []
    for match in sorted(found, key=lambda m: (-m[3], m[0], m[2])):
        first, end, template, surplus, _ = match
        if not any((m[2], m[3]) != (template, surplus) and 2 * (min(end, m[1]) - max(first, m[0])) > end - first for m in kept):
            kept.append(match)
    return sorted(kept)


class Templates:
    """The windows of all license templates, by band."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]], least_contained: float):
        self.least = least_contained
        self.names, self.shingles, by_size = [], [], {}
        for name, texts in notices.items():
            for text in texts:
                shingles = _shingles(text.encode().translate(_PLAIN).split())
                if not len(shingles):
                    raise ValueError(f"a notice needs {SHINGLE_WORDS} words or more: {text!r}")
                # Windows begin every half of their size, so one of them lies inside a copy of 1.5 times the size.
                size = 1 << max(0, int(np.log2((len(shingles) + 1) / 1.5)))
                for key in np.unique(_bands(shingles, {size: 1})[size]).tolist():
                    by_size.setdefault(size, {}).setdefault(key, set()).add(len(self.names))
                self.names.append(name)
                self.shingles.append(np.unique(shingles))
        self.by_size = {size: (np.array(sorted(keys), np.uint64), keys) for size, keys in by_size.items()}
        self.steps = {size: max(1, size // 2) for size in by_size}

    def _retrieved(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(start of a window, template) where a window shares a band with the template."""
        found = set()
        for size, bands in _bands(shingles, self.steps).items():
            keys, owners = self.by_size[size]
            at = np.minimum(np.searchsorted(keys, bands), len(keys) - 1)
            for window, band in np.argwhere(keys[at] == bands).tolist():
                found.update((window * self.steps[size], template) for template in owners[int(bands[window, band])])
        return sorted(found)

    def matches(self, texts: list[str]) -> list[list[tuple[int, int, str, float]]]:
        """Of each text: (start, end, license, contained) in code points, by start."""
        out: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        words, ends = [], []
        for text in raw:
            words += text.translate(_PLAIN).split()
            ends.append(len(words))
        shingles, starts, best = _shingles(words), [0, *ends[:-1]], {}
        for window, template in self._retrieved(shingles):
            own, text = self.shingles[template], bisect_right(ends, window)
            # Only shingles that lie inside the window's own text count.
            first, last = max(starts[text], window - len(own)), min(ends[text] - SHINGLE_WORDS + 1, window + 2 * len(own))
            near = np.flatnonzero(np.isin(shingles[first:max(first, last)], own)) + first
            contained = len(np.unique(shingles[near])) / len(own)
            if contained >= self.least:
                place = (int(near[0]) - starts[text], template)
                there = best.setdefault(text, {})
                there[place] = max(there.get(place, (0.0, 0)), (contained, int(near[-1]) + SHINGLE_WORDS - starts[text]))
        for text, there in best.items():
            spans = [m.span() for m in _WORD.finditer(raw[text].translate(_PLAIN))]
            # How many more of the template's shingles are there than are missing.
            found = [(first, end, template, round((2 * contained - 1) * len(self.shingles[template])), contained)
                     for (first, template), (contained, end) in there.items()]
            for first, end, template, _, contained in _best(found):
                start, stop = (len(raw[text][:byte].decode("utf-8", "surrogatepass")) for byte in (spans[first][0], spans[end - 1][1]))
                out[text].append((start, stop, self.names[template], contained))
        return out


def _blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text or "")
        chars += len(block[-1])
        if chars >= _BLOCK:
            yield block
            block, chars = [], 0
    yield block


def scan_licenses(docs: DataFrame, notices: Mapping[str, tuple[str, ...]] | None = None, least_contained: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, licenses) of every row: the notices in its whole text, as (start, stop, license, contained).

    A notice matches if at least `least_contained` of its shingles of five words stand together.
    Case and punctuation don't count. Null and empty texts have no licenses. `notices` has the texts
    by license, all known ones if not given.
    """
    notices = known_licenses() if notices is None else notices

    @F.pandas_udf("array<struct<start: int, stop: int, license: string, contained: double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates(notices, least_contained)
        for texts in batches:
            yield pd.Series([[{"start": a, "stop": b, "license": name, "contained": part} for a, b, name, part in found]
                             for block in _blocks(texts) for found in templates.matches(block)], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("licenses"))
