"""Tokenizer rules as Spark column expressions.

The counting jobs follow the JVM's ``String.split`` and ``String.trim`` rules,
which differ from Spark's plain ``split`` and ``trim``:

* splitting keeps leading and inner empty fields but drops trailing ones, an
  empty string gives one empty field and a string made only of separators
  gives no field at all;
* trimming removes every character from U+0000 to U+0020 (tabs, CR, other
  control characters) at both ends, while U+00A0 and other Unicode spaces stay.

Everything here is built-in Spark SQL, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters String.trim removes: U+0000 through U+0020.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# Line terminators of a text-file reader: CRLF first so it counts as one.
LINE_TERMINATOR = "\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def java_split(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator with trailing empty fields dropped.

    ``""`` gives ``[""]``, a string of separators only gives ``[]``, and
    leading or inner empty fields are kept.  NULL gives NULL.
    """
    if len(sep) != 1:
        raise ValueError("java_split takes a single-character separator")
    c = _col(c)
    pattern = re.escape(sep)
    without_trailing = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(without_trailing == "", F.array().cast("array<string>"))
        .otherwise(F.split(without_trailing, pattern, -1))
    )


def physical_lines(c: Column | str) -> Column:
    """Cut text at LF, CR and CRLF like a line reader.

    One final terminator starts no further piece; an empty value gives one
    empty piece; NULL gives NULL.
    """
    c = _col(c)
    body = F.regexp_replace(c, f"(?:{LINE_TERMINATOR})\\z", "")
    return F.split(body, LINE_TERMINATOR, -1)
