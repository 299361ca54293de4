"""Tell each file's licence from its text, or from the nearest directory above that states one.

Every line, every paragraph and the whole of a text are compared with licence
notices by the cosine of their TF-IDF vectors.  The vectors are sparse: only
words of the notices meet a weight, all other words just lengthen the text's
vector.  Close licences differ in a few words, such as a version or "Lesser".  A
text only states a licence if it holds the same of these words as the notice,
so an unlisted version is left open.  A file without a notice of its own inherits the licence of the
nearest ancestor directory that holds a licence file (named LICENSE, LICENCE,
COPYING or NOTICE, with any ending), found by joins on directory paths.

Null and empty texts state nothing.  Rows without a path can't inherit.  Of
several licence files in a directory the one with the best match counts, then
the first by path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import ALPHANUMERIC, LOWER, groups, split_words
from starmart.session import broadcast_if_small, checkpoint_dir

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Notices and short full texts by which files declare public licences, by SPDX name.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU_LICENSES),
    *((name, f"This program is free software: {_GNU.format(title, version)}") for name, title, version in _GNU_LICENSES),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{short}-{v}", f"This work is licensed under a Creative Commons {title} {v} {kind} License.") for short, title in _CREATIVE_COMMONS for v, kind in (("3.0", "Unported"), ("4.0", "International"))),
    *((f"CC-{short}-{v}", f"Licensed under CC {short} {v}.") for short, _ in _CREATIVE_COMMONS for v in ("3.0", "4.0")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: Words that tell close licences apart: versions (in notices of several lines, numbers count conditions) and terms.
TELLING = "1 2 3 4 5 lesser affero sa nc nd sharealike noncommercial noderivatives neither endorse".split()

#: Least cosine that counts as a match.
MIN_COSINE = 0.75


def _template_vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray, float, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the notices' words, their weights, the notices' unit vectors, and an unknown word's weight.

    Then the telling words as bits: each known word's, those that each notice heeds, and those it holds.
    """
    words = split_words([text.encode() for _, text in NOTICES], ALPHANUMERIC, LOWER)
    telling = split_words([" ".join(TELLING).encode()], ALPHANUMERIC, LOWER).hashes
    known = np.sort(np.concatenate([words.hashes, telling]))
    known = known[np.diff(known, prepend=known[:1] + np.uint64(1)) != 0]
    counts = np.zeros((len(known), len(NOTICES)))
    np.add.at(counts, (np.searchsorted(known, words.hashes), words.text_index()), 1)
    rarity = np.log((1 + len(NOTICES)) / (1 + (counts > 0).sum(axis=1))) + 1
    vectors = counts * rarity[:, None]
    # One bit for each telling word.
    bits = np.zeros(len(known), np.int64)
    bits[np.searchsorted(known, telling)] = 1 << np.arange(len(telling))
    numbers = sum(1 << i for i, word in enumerate(TELLING) if word.isdigit())
    heeded = np.array([~numbers if "\n" in text else -1 for _, text in NOTICES])
    unknown = float(np.log(1 + len(NOTICES)) + 1)
    return known, rarity, vectors / np.linalg.norm(vectors, axis=0), unknown, bits, heeded, bits @ (counts > 0) & heeded


_KNOWN, _RARITY, _VECTORS, _UNKNOWN, _TELLING_BITS, _HEEDED, _NOTICE_BITS = _template_vectors()


def _best_of_segments(words: np.ndarray, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each segment (ascending numbers) with a match: its number, notice and cosine.

    ``words`` has each word's place among the known ones, or -1.
    """
    n = np.bincount(segments)
    hits = np.bincount(segments, weights=words >= 0, minlength=len(n))
    # Below this share of known words no cosine can reach the bar.
    near = (hits > 1) & (hits >= 0.25 * n)
    kept = near[segments] & (words >= 0)
    if not kept.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    keys = np.sort(segments[kept] * len(_KNOWN) + words[kept])
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    times, segment, word = np.diff(begin, append=len(keys)), keys[begin] // len(_KNOWN), keys[begin] % len(_KNOWN)
    weight = times * _RARITY[word]
    first = np.flatnonzero(np.diff(segment, prepend=-1))
    number = segment[first]
    length = np.sqrt(np.add.reduceat(weight**2, first) + (n - hits)[number] * _UNKNOWN**2)
    cosine = np.add.reduceat(weight[:, None] * _VECTORS[word], first, axis=0) / length[:, None]
    told = np.add.reduceat(_TELLING_BITS[word], first)
    cosine[told[:, None] & _HEEDED != _NOTICE_BITS] = 0
    best = cosine.argmax(axis=1)
    top = cosine[np.arange(len(best)), best]
    return number[top >= MIN_COSINE], best[top >= MIN_COSINE], top[top >= MIN_COSINE]


def match_notices(texts: list[str]) -> list[tuple[str, float] | None]:
    """The licence that each text states and the cosine of its notice, if it states one."""
    found = split_words([t.encode("utf-8", "replace") for t in texts], ALPHANUMERIC, LOWER)
    out: list[tuple[str, float] | None] = [None] * len(texts)
    if not len(found.hashes):
        return out
    at = np.minimum(np.searchsorted(_KNOWN, found.hashes), len(_KNOWN) - 1)
    words = np.where(_KNOWN[at] == found.hashes, at, -1)
    line_end = found.buffer == 10
    blank = line_end & np.concatenate([[False], line_end[:-1]])
    blank[found.offsets[1:] - 1] = True  # the end of each text
    text_of = found.text_index()
    for ends in (line_end, blank, None):
        segments = text_of if ends is None else np.cumsum(ends)[found.starts]
        text_at = np.zeros(int(segments[-1]) + 1, np.int64)
        text_at[segments] = text_of
        for number, notice, cosine in zip(*_best_of_segments(words, segments)):
            i = text_at[number]
            if out[i] is None or cosine > out[i][1]:
                out[i] = (NOTICES[notice][0], float(cosine))
    return out


def _stated(text: Column) -> Column:
    """The licence that a text states and the cosine of its notice; null if it states none."""

    @F.arrow_udf("struct<license:string,cosine:double>")
    def stated(texts: pa.Array) -> pa.Array:
        found = [m for group in groups(texts) for m in match_notices(group)]
        rows = [None if m is None else {"license": m[0], "cosine": m[1]} for m in found]
        return pa.array(rows, pa.struct([("license", pa.string()), ("cosine", pa.float64())]))

    return stated(text)


def _directory(path: Column) -> Column:
    """Path of the directory that holds a file; the top one is the empty path."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame, path: str = "path", text: str = "text") -> DataFrame:
    """``files`` without the text, with ``license``, ``cosine`` (of its notice) and ``stated_in``.

    ``stated_in`` is the path of the file that states the licence: the file
    itself or an ancestor directory's licence file.
    """
    kept = [c for c in files.columns if c not in (text, "license", "cosine", "stated_in")]
    checkpoint_dir(files.sparkSession)
    # Stored without the texts, which are read once.
    named = files.withColumn("__stated", _stated(F.col(text))).select(*kept, "__stated").withColumn("__dir", _directory(F.col(path))).checkpoint()
    is_licence_file = F.regexp_extract(F.col(path), "[^/]*$", 0).rlike(r"(?i)^(license|licence|copying|notice)([.\-_].*)?$")
    ranked = F.struct((-F.col("__stated.cosine")).alias("lowness"), F.col(path).alias("stated_in"), "__stated.license")
    best = F.min(ranked)
    holders = named.where(is_licence_file & F.col("__stated").isNotNull()).groupBy(F.col("__dir").alias("holder")).agg(best.alias("held"))
    # Directories are few beside files: only they are spread out over their ancestors.
    directories = named.where(F.col("__dir").isNotNull()).select("__dir").distinct()
    parts = F.split("__dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.when(F.col("__dir") == "", 0).otherwise(F.size(parts))), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        directories.select("__dir", F.explode(F.array_distinct(above)).alias("holder"))
        .join(holders, "holder")
        .groupBy("__dir")
        .agg(F.max_by("held", F.length("holder")).alias("__inherited"))
    )
    joined = named.join(broadcast_if_small(nearest), "__dir", "left")
    return joined.select(
        *kept,
        F.coalesce("__stated.license", "__inherited.license").alias("license"),
        F.col("__stated.cosine").alias("cosine"),
        F.when(F.col("__stated").isNotNull(), F.col(path)).otherwise(F.col("__inherited.stated_in")).alias("stated_in"),
    )
