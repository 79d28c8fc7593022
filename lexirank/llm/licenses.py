"""Finds the licence of every file of a source tree.

Whole licence files and file headers are compared with the full licence texts and notices by the
cosine of sparse TF-IDF vectors; where none is close, single passages and then sentences are.  Files
that state no licence take that of the nearest directory above them that holds a
licence file.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.llm.spans import slices
from lexirank.llm.tables import stored

TEXTS = ["Apache-2.0", "MIT", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-3-Clause", "MPL-2.0"]

# Short statements and notices by which these licences are stated.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
        IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
        AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE."""),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, a Creative Commons Attribution License"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
GNU_ENDS = ["if not, see http://www.gnu.org/licenses/.",
            "if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."]

# A text that states a licence has one of these.  Looking ahead for their first letters saves half the time.
SIGNS = r"(?i)(?=[lprfc])(?:licen[cs]e|permission is hereby|permission to use|redistribution and use|free software|creative commons|CC BY)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)(\.[a-z]+)?$"
_SIGNS, _LICENCE_FILE = re.compile(SIGNS), re.compile(LICENCE_FILE)
# The licence identifier of a header; the first of several.
_IDENTIFIER = re.compile(r"SPDX-License-Identifier:\s*\(?([a-z0-9.-]+?)(?:-only|-or-later|\+)?(?![a-z0-9.+-])", re.IGNORECASE)
# A v at the start of a word; a pattern that starts with a letter is found much faster than one that starts with \b.
_VERSION = re.compile(r"v(?<!\wv)(?:ersion|\.)?\s*([0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)*")
_WORD = re.compile(r"version_[0-9.]*[0-9]|[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
_ASCII_WORD = re.compile(r"version_[0-9.]*[0-9]|[a-z]+|[0-9]+(?:\.[0-9]+)*")
_HEADER = re.compile(r"""(?:\s*(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:\#|//|--|;|%)[^\n]*))+""", re.DOTALL)
_COMMENT = re.compile(r"""^[ \t]*(?:/?\*+/?|//+|\#+|--+|;+|%+|<!--|\"{3}|'{3})?[ \t]*""", re.MULTILINE)
_UNDER = re.compile(r"\bunder(?:\s+\S+){1,8}", re.IGNORECASE)


def all_templates() -> list[tuple[str, str]]:
    """Licence names with their full texts, notices and short statements."""
    out = [(name, pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()) for name in TEXTS]
    for name, kind, version in GNU:
        grant = (f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
                 f"the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
        out += [(name, f"This work is licensed under the GNU {kind} Public License, version {version}"),
                (name, f"This program is free software; {grant}")]
        out += [(name, f"This program is free software; {grant} This program is distributed in the hope that it will be useful, but "
                       "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
                       f"PURPOSE. See the GNU {kind} Public License for more details. You should have received a copy of the GNU "
                       f"{kind} Public License along with this program; {end}") for end in GNU_ENDS]
    full = dict(out[:len(TEXTS)])
    # These texts differ from their relatives by a clause or a name.
    two_clauses = re.sub(r"\n\s*3\..*?(?=\n\s*\n)", "", full["BSD-3-Clause"], count=1, flags=re.DOTALL)
    affero = full["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace(
        "GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    return out + [("BSD-2-Clause", two_clauses), ("AGPL-3.0", affero)] + NOTICES


def terms(text: str) -> list[str]:
    """Words and numbers; the number of a version is a term of its own."""
    text = _VERSION.sub(r" version_\1 ", text.lower())
    return (_ASCII_WORD if text.isascii() else _WORD).findall(text)


def candidates(path: str, text: str) -> Iterator[tuple[int, str]]:
    """What may state the licence of a file: 0 the whole licence file or header, 1 passages, 2 sentences and lines."""
    if _LICENCE_FILE.search(path):
        yield 0, text
    elif (header := _HEADER.match(text)) and _SIGNS.search(header[0]):
        yield 0, _COMMENT.sub("", header[0])
    for passage in re.split(r"\n\s*\n", _COMMENT.sub("", text)):
        if _SIGNS.search(passage):
            yield 1, passage
            parts = {*passage.split("\n"), *re.split(r"(?<=[.;!?])\s+(?=[A-Z])", passage), *_UNDER.findall(passage)}
            # A passage of one part was given above.
            for part in parts - {passage}:
                # Without its version, a GNU licence can't be told from the others.
                if _SIGNS.search(part) and ("GNU" not in part or _VERSION.search(part.lower())):
                    yield 2, part


def document_frequencies(files: DataFrame) -> DataFrame:
    """``word, files``: in how many files each word occurs."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Counter()
                for text in part.column("text").to_pylist():
                    found.update(set(terms(text)))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                                 ["word", "files"])

    return files.select("text").mapInArrow(read, "word string, files bigint").groupBy("word").agg(F.sum("files").alias("files"))


def statements(files: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """``repo, path, license, similarity`` of files with a statement that is close to a template."""
    counts, total = stored(document_frequencies(files), "word-files"), files.count()
    texts = [Counter(terms(text)) for _, text in templates]
    # Words of many files are looked up in memory; the others join, and none of them has many rows.
    many = max(20, total // 1000)
    known = {w: 0 for text in texts for w in text}
    known |= {r.word: r.files for r in counts.where((F.col("files") >= many) | F.col("word").isin(list(known))).collect()}
    weight = lambda n: math.log(1 + (total + 1) / (n + 1))
    weights = {w: weight(n) for w, n in known.items()}
    rare, rarest = weight(many), weight(1)
    names, vectors = [name for name, _ in templates], {}
    for i, text in enumerate(texts):
        vector = {w: (1 + math.log(n)) * weights[w] for w, n in text.items()}
        size = math.sqrt(sum(x * x for x in vector.values()))
        for w, x in vector.items():
            vectors.setdefault(w, []).append((i, x / size))

    def compare(text: str) -> tuple[str, float, float, list[dict]] | None:
        """The closest template, its product with the text, the squares of known words, and the other words."""
        products, square, others = [0.0] * len(names), 0.0, []
        for w, n in Counter(terms(text)).items():
            n = 1 + math.log(n) if n > 1 else 1.0
            if w not in weights:
                others.append({"word": w, "n": n})
                continue
            weighted = n * weights[w]
            square += weighted * weighted
            if w in vectors:
                for i, x in vectors[w]:
                    products[i] += weighted * x
        best = max(range(len(names)), key=products.__getitem__)
        # Other words weigh at least ``rare``, so this bound is never too low.
        bound = math.sqrt(square + sum((o["n"] * rare) ** 2 for o in others))
        return (names[best], products[best], square, others) if products[best] and products[best] >= least * bound * 0.999999 else None

    identifiers = {name.lower(): name for name in names}

    def identified(text: str) -> Iterator[tuple]:
        """A licence that is named by its identifier matches entirely."""
        for identifier in _IDENTIFIER.findall(text):
            if identifier.lower() in identifiers:
                yield 0, identifiers[identifier.lower()], 1.0, 1.0, []

    def stated(path: str, text: str) -> Iterator[tuple]:
        """The close statements of a file; where one is sure to be close enough, narrower ones can't win and are left out."""
        named = list(identified(text))
        yield from named
        sure = 0 if named else 2
        for scope, piece in candidates(path, text):
            if scope > sure == 0:
                return
            if scope <= sure and (found := compare(piece)):
                yield scope, *found
                _, product, square, others = found
                # Other words weigh at most ``rarest``.
                if product >= least * math.sqrt(square + sum((o["n"] * rarest) ** 2 for o in others)) * 1.000001:
                    sure = scope

    schema = "repo string, path string, scope int, license string, product double, square double, others array<struct<word:string,n:double>>"
    kinds = [pa.string(), pa.string(), pa.int32(), pa.string(), pa.float64(), pa.float64(),
             pa.list_(pa.struct({"word": pa.string(), "n": pa.float64()}))]
    columns = ["repo", "path", "scope", "license", "product", "square", "others"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                files = zip(*(part.column(c).to_pylist() for c in ("repo", "path", "text")))
                rows = [(repo, path, *found) for repo, path, text in files for found in stated(path, text)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], columns)

    close = stored(files.select("repo", "path", "text").where(F.col("text").rlike(SIGNS)).mapInArrow(read, schema)
                   .withColumn("id", F.monotonically_increasing_id()), "licence-statements")
    squares = (close.select("id", F.explode("others").alias("o")).select("id", "o.*").join(counts, "word")
               .groupBy("id").agg(F.sum(F.pow(F.col("n") * F.log(1 + (total + 1) / (F.col("files") + 1)), 2)).alias("more")))
    similarity = F.col("product") / F.sqrt(F.col("square") + F.coalesce("more", F.lit(0.0)))
    return (close.join(squares, "id", "left").withColumn("similarity", similarity).where(F.col("similarity") >= least)
            .groupBy("repo", "path").agg(F.max(F.struct(-F.col("scope"), "similarity", "license")).alias("best"))
            .select("repo", "path", "best.license", "best.similarity"))


def file_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.6) -> DataFrame:
    """``repo, path, license, similarity, stated_in`` of every distinct file of ``repo, path, text``.

    ``stated_in`` is the file's own path or that of the licence file whose licence it inherits; all three are null
    where neither exists, and where the nearest licence file names no known licence.  A directory with several licence files gives the closest match.  Null
    repositories are one repository; files without a path are left out; other columns are ignored.
    """
    files = files.select(F.coalesce("repo", F.lit("")).alias("repo"), "path", "text").where("path is not null")
    own = statements(files.where("text is not null"), templates or all_templates(), least)
    parent = lambda path: F.regexp_replace(path, "(^|/)[^/]*$", "")
    # An unknown licence counts too: its directory doesn't inherit another one.
    given = (files.select("repo", "path").distinct().where(F.col("path").rlike(LICENCE_FILE)).join(own, ["repo", "path"], "left")
             .groupBy("repo", parent(F.col("path")).alias("above"))
             .agg(F.max(F.struct("similarity", "license", F.col("path").alias("stated_in"))).alias("given")))

    # Each directory once, with itself and all directories above it.
    paths = files.select("repo", "path").distinct().withColumn("folder", parent(F.col("path")))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = paths.select("repo", "folder").distinct().select("repo", "folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = (folders.join(given, ["repo", "above"]).groupBy("repo", "folder")
               .agg(F.max_by("given", F.length("above")).alias("given")))
    own = own.select("repo", "path", F.struct("similarity", "license", F.col("path").alias("stated_in")).alias("own"))
    return (paths.join(own, ["repo", "path"], "left").join(nearest, ["repo", "folder"], "left")
            .withColumn("found", F.coalesce("own", F.when(F.col("given.license").isNotNull(), F.col("given"))))
            .select("repo", "path", "found.license", "found.similarity", "found.stated_in"))
