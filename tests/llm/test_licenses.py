"""Licence statements and their inheritance.  The files are made up."""

from __future__ import annotations

from lexirank.llm.licenses import TEXTS, all_templates, candidates, file_licenses

FILES = [
    ("a", "LICENSE", "Released under the MIT License.\n\nCopyright someone"),
    ("a", "src/main.c", "int main;"),
    ("a", "src/own.c", "/* Licensed under the Apache License, Version 2.0. */\ncode"),
    ("a", "lib/x/COPYING.txt", "words\nThis work is licensed under the GNU General Public License, version 3."),
    ("a", "lib/x/deep/er/f.py", None),
    ("a", "lib/xy/f.py", "a license to print money is what the driver of this bus was given by his aunt"),
    ("b", "src/main.c", "int main;"),
    ("b", "LICENSE", "none"),
    (None, "license.md", "Licensed under CC BY-NC 4.0."),
    (None, "f", ""),
    ("b", None, "Released under the MIT License."),
]


def test_statements_and_inheritance(spark):
    rows = [(*f, 1) for f in FILES + FILES[:2]]
    files = spark.createDataFrame(rows, "repo string, path string, text string, license int")
    got = {(r.repo, r.path): (r.license, r.stated_in) for r in file_licenses(files).collect()}
    mit, gpl, cc = ("MIT", "LICENSE"), ("GPL-3.0", "lib/x/COPYING.txt"), ("CC-BY-NC-4.0", "license.md")
    assert got == {
        ("a", "LICENSE"): mit, ("a", "src/main.c"): mit, ("a", "src/own.c"): ("Apache-2.0", "src/own.c"),
        ("a", "lib/x/COPYING.txt"): gpl, ("a", "lib/x/deep/er/f.py"): gpl, ("a", "lib/xy/f.py"): mit,
        ("b", "src/main.c"): (None, None), ("b", "LICENSE"): (None, None), ("", "license.md"): cc, ("", "f"): cc}
    assert file_licenses(files).count() == len(got)
    assert file_licenses(files.limit(0)).count() == 0


def gnu_header(mark, kind, version):
    return "\n".join(f"{mark} {line}".rstrip() for line in f"""Parser of the made-up format, copyright 2020 Someone

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU {kind} Public License as published by
the Free Software Foundation; either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU {kind} Public License for more details.""".split("\n"))


def test_whole_headers_and_licence_files(spark):
    full = {name: text for name, text in all_templates() if len(text) > 900}
    assert {*TEXTS, "AGPL-3.0", "BSD-2-Clause"} <= set(full)
    files = {f"{name}/LICENSE": (name, text) for name, text in full.items()}
    for name, kind, version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
                                ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3")]:
        files[f"src/{name}.py"] = name, gnu_header("#", kind, version) + "\nimport os\n"
        files[f"src/{name}.c"] = name, "/*\n" + gnu_header(" *", kind, version) + "\n */\nint main;"
    files["src/plain.py"] = "Apache-2.0", "# The parser and its tests are licensed by their authors under the\n# Apache License, Version 2.0, as is the rest.\n"
    files |= {f"prose/{i}.txt": (None, f"the story of a man by the sea and for the {i} friends of his, without a license") for i in range(30)}
    rows = [("r", path, text) for path, (_, text) in files.items()]
    got = file_licenses(spark.createDataFrame(rows, "repo string, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, (name, _) in files.items()}


def test_identifiers_and_unknown_licences(spark):
    """Made-up headers; the licence file of ``own`` isn't known."""
    files = {"LICENSE": ("MIT", "Released under the MIT License."), "own/LICENSE": (None, "All rights are with the author's cat."),
             "own/a.c": (None, "int a;"), "own/deep/a.c": (None, ""), "a.c": ("MIT", "int a;"),
             "own/isc.c": ("ISC", "/* Permission to use, copy, modify, and/or distribute this software for any\n"
                                  " * purpose with or without fee is hereby granted. */")}
    for line, name in {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "GPL-2.0-only": "GPL-2.0", "GPL-3.0-or-later": "GPL-3.0",
                       "(bsd-3-clause OR MIT)": "BSD-3-Clause", "LGPL-2.1+": "LGPL-2.1", "Zlib": None, "MIT-0": None}.items():
        files[f"own/{line}.c"] = name, f"// SPDX-License-Identifier: {line}\nint a;"
    rows = [("r", path, text) for path, (_, text) in files.items()]
    got = file_licenses(spark.createDataFrame(rows, "repo string, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, (name, _) in files.items()}


def test_each_text_is_compared_once():
    """Made-up code; a file without blank lines is one passage and one sentence, compared once."""
    code = "a = b(c, 71)\nprint(license)\nd = e"
    assert sorted(candidates("a.py", code)) == [(1, code), (2, "print(license)")]
    assert list(candidates("a.py", "print(license)")) == [(1, "print(license)")]


def test_wider_statements_win(spark):
    """Made-up files that state one licence in their header or identifier and another one below."""
    below = "\n\nThis text is\n\nReleased under the MIT License\n"
    files = {"header.c": ("Apache-2.0", "/* Licensed under the Apache License, Version 2.0 */\nint a;" + below),
             "identifier.c": ("ISC", "int a; // SPDX-License-Identifier: ISC" + below), "neither.c": ("MIT", "int a;" + below)}
    rows = [("r", path, text) for path, (_, text) in files.items()]
    got = file_licenses(spark.createDataFrame(rows, "repo string, path string, text string")).collect()
    assert {r.path: r.license for r in got} == {path: name for path, (name, _) in files.items()}
