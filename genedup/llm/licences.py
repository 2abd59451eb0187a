"""Licences of files: notices compared with templates, and inheritance from the nearest licensed directory.

A notice may be wrapped over many lines of a comment. Every run of neighbouring lines and sentences that begins at, or
shortly before, one that speaks of licensing is a passage; so is the whole text of a licence file, which is also compared
with full licence texts. Terms are weighted by how few licences hold them, and a passage is compared with each template by
the cosine of the sparse vectors. The nearest template of all passages gives the licence, if the passage also holds the
words and the version that name it in the template. A file without a notice of its
own takes the licence of the nearest directory above it that has a licence file.

Null and empty texts have no notice. A null path inherits nothing. If several templates or notices are equally near, the
licence first in alphabetical order is taken. Rows with the same doc_id count as one file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Published notices by licence identifier: how a file says that the licence applies. Full texts are in licence_texts.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "MIT": ["Released under the MIT License."],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
        "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
#: What notices call each licence. Versions are told apart, so that a notice is not taken for its nearest relative.
NAMES = {
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 License", "Creative Commons Zero 1.0 Universal License"],
    "CDDL-1.0": ["Common Development and Distribution License, version 1.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "EUPL-1.1": ["European Union Public Licence, version 1.1", "EUPL 1.1"],
    "EUPL-1.2": ["European Union Public Licence, version 1.2", "EUPL 1.2"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
for short, long, versions in [("GPL", "GNU General Public License", "123"), ("AGPL", "GNU Affero General Public License", "3"),
                              ("LGPL", "GNU Library General Public License", "2"), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                              ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3"))]:
    for version in versions:
        name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        NAMES[name] = [f"{long}, version {version}", f"{short} version {version}", f"{short}v{version}"]
        if short != "GFDL":
            TEMPLATES.setdefault(name, []).append(
                f"This program is free software; you can redistribute it and/or modify it under the terms of the {long} as published by "
                f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
for short, long in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        scope = {"3.0": "Unported ", "4.0": "International "}.get(version, "")
        NAMES[f"CC-{short}-{version}"] = [f"CC {short} {version}", f"Creative Commons {long} {version} {scope}License"]
#: Words of names that a notice may leave out.
FILLERS = {"license", "licence", "version", "v", "clause", "gnu", "international", "unported", "universal", "software", "and", "sil"}
NOTICE = r"(?i)licen[cs]e|copyright|redistribut|permission is hereby|free software"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.\w+)?$"
LEAST_COSINE = 0.7
#: Long licence texts share much of their wording, so a copy has to be nearer.
LEAST_LONG_COSINE = 0.93
#: A passage may begin so many lines or sentences before the one that speaks of licensing.
LINES_BEFORE = 2
#: Licence texts of more words are compared with whole licence files only; no other passage is longer.
PASSAGE_WORDS = 400


def terms(text: str) -> list[str]:
    """Words and version numbers in lower case; 2.0 is the same as 2."""
    return [re.sub(r"(\.0)+$", "", t) for t in re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())]


class Templates(NamedTuple):
    """Template vectors of length one, as the columns of a matrix with a row for each term."""

    licences: list[str]
    #: The least cosine that counts, for each template.
    least: np.ndarray
    place: dict[str, int]
    #: The weight of each term; any other term has the weight ``unseen``.
    rarity: dict[str, float]
    unseen: float
    vectors: np.ndarray
    #: The words naming the licence in each template, all of which a passage must hold.
    needed: list[set[str]]

    def dot(self, words: list[str]) -> np.ndarray:
        """The products of the weighted words with every template."""
        known = [t for t in words if t in self.place]
        return np.array([self.rarity[t] for t in known]) @ self.vectors[[self.place[t] for t in known]]

    def best(self, parts: list[list[str]], dots: np.ndarray) -> tuple[float, str] | None:
        """The best (-cosine, licence) of the first part, of the first two, and so on; ``dots`` are their products."""
        count, square, squares, first = Counter(), 0.0, [], {}
        for k, part in enumerate(parts):
            for t in part:
                square += self.rarity.get(t, self.unseen) ** 2 * (2 * count[t] + 1)
                count[t] += 1
                first.setdefault(t, k)
            squares.append(square)
        cosines = dots / np.sqrt(squares)[:, None]
        found = []
        for k in np.flatnonzero((cosines >= self.least).any(axis=0)):
            if self.needed[k] <= first.keys():
                cosine = cosines[max((first[t] for t in self.needed[k]), default=0):, k].max()
                if cosine >= self.least[k]:
                    found.append((-round(float(cosine), 9), self.licences[k]))
        return min(found, default=None)


def templates() -> tuple[Templates, Templates]:
    """The templates for passages, and those for whole licence files, with common weights."""
    texts = [(f.name.removesuffix(".txt"), terms(f.read_text("utf-8")))
             for f in sorted((resources.files(__package__) / "licence_texts").iterdir(), key=lambda f: f.name)]
    notices = [(name, terms(text)) for name, known in TEMPLATES.items() for text in known]
    for name, called in NAMES.items():
        notices += [(name, terms(text)) for n in called for text in (n, f"Licensed under the {n}.")]
        notices.append((name, terms(f"SPDX-License-Identifier: {name}")))
    naming = {name: {t for n in [name, *called] for t in terms(n)} - FILLERS for name, called in NAMES.items()}
    every = [(name, words, naming[name] & set(words)) for name, words in notices] + [(name, words, set()) for name, words in texts]
    held = Counter(t for _, t in {(name, t) for name, words, _ in every for t in words})
    total = len({name for name, _, _ in every})
    rarity = {t: 1 + math.log((1 + total) / (1 + n)) for t, n in held.items()}
    place = {t: k for k, t in enumerate(rarity)}

    def matrix(chosen: list[tuple[str, list[str], set[str]]]) -> Templates:
        vectors = np.zeros((len(place), len(chosen)))
        for k, (_, words, _) in enumerate(chosen):
            np.add.at(vectors[:, k], [place[t] for t in words], [rarity[t] for t in words])
        least = np.array([LEAST_COSINE if len(words) <= PASSAGE_WORDS else LEAST_LONG_COSINE for _, words, _ in chosen])
        return Templates([name for name, _, _ in chosen], least, place, rarity, 1 + math.log(1 + total),
                         vectors / np.sqrt((vectors ** 2).sum(axis=0)), [needed for _, _, needed in chosen])

    return matrix([x for x in every if len(x[1]) <= PASSAGE_WORDS]), matrix(every)


def nearest(text: str, whole: bool, short: Templates, full: Templates) -> tuple[float, str] | None:
    """The best (-cosine, licence) of all passages of a text, and of the text itself if ``whole``."""
    lines = [part for part in re.split(r"[\r\n]+|(?<=[.:;!?])\s+", text) if re.search("[A-Za-z0-9]", part)]
    parts = [terms(part) for part in lines]
    ends = np.cumsum([0, *map(len, parts)])
    speaking = [k for k, part in enumerate(lines) if re.search(NOTICE, part)]
    products: dict[int, np.ndarray] = {}
    found = []
    for start in sorted({max(0, k - before) for k in speaking for before in range(LINES_BEFORE + 1)}):
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + PASSAGE_WORDS, "right")) - 1)
        for k in range(start, end):
            if k not in products:
                products[k] = short.dot(parts[k])
        dots = np.cumsum([products[k] for k in range(start, end)], axis=0)
        found.append(short.best(parts[start:end], dots))
    if whole and parts:
        words = [t for part in parts for t in part]
        found.append(full.best([words], full.dot(words)[None, :]))
    return min(filter(None, found), default=None)


def own_licences(files: DataFrame) -> DataFrame:
    """(doc_id, licence, cosine) for the files of ``files`` (doc_id, path, text) that hold a notice."""
    # The templates are a few megabytes, whatever the size of the corpus.
    shared = files.sparkSession.sparkContext.broadcast(templates())

    @F.arrow_udf("struct<far double, licence string>")
    def best(texts: pa.Array, whole: pa.Array) -> pa.Array:
        found = [nearest(t.as_py(), bool(w.as_py()), *shared.value) for t, w in zip(texts, whole)]
        return pa.array([x and {"far": x[0], "licence": x[1]} for x in found], pa.struct({"far": pa.float64(), "licence": pa.string()}))

    found = files.where(F.col("text").rlike(NOTICE)).select("doc_id", best("text", F.col("path").rlike(LICENCE_FILE)).alias("best"))
    return (found.groupBy("doc_id").agg(F.min("best").alias("best")).where("best is not null")
            .select("doc_id", "best.licence", (-F.col("best.far")).alias("cosine")))


def licences(files: DataFrame) -> DataFrame:
    """(doc_id, licence, cosine, licence_dir) for every row of ``files`` (doc_id, path, text).

    ``licence_dir`` is the directory that an inherited licence comes from, and null for a notice of the file's own.
    """
    own = own_licences(files)
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    paths = files.select("doc_id", "path").join(own, "doc_id", "left")
    roots = (paths.where(F.col("path").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy(folder.alias("dir"))
             .agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("root")))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    # Files of one directory inherit alike, so directories are joined, not files.
    folders = paths.where("path is not null").select(folder.alias("folder"), above.alias("above")).distinct()
    inherited = (folders.select("folder", F.explode(F.array_distinct("above")).alias("dir")).join(roots, "dir")
                 .groupBy("folder").agg(F.max_by(F.struct("dir", "root.licence"), F.length("dir")).alias("from")))
    out = paths.withColumn("folder", folder).join(inherited, "folder", "left")
    return out.select("doc_id", F.coalesce("licence", "from.licence").alias("licence"), "cosine",
                      F.when(F.col("licence").isNull(), F.col("from.dir")).alias("licence_dir"))
