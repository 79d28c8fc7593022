"""Page identity of the closed link graph.

Titles are folded to a key (Unicode lower case, spaces removed) so case and
spacing variants of one title become one page.  The 32-bit string hash is the
identity older deployments used; it merges unrelated keys that collide, and is
offered as an alternative identity and as a data-quality check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def title_key(c: Column | str) -> Column:
    """Unicode default lower case with every U+0020 removed.

    Other white space and underscores are kept.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.replace(F.lower(c), F.lit(" "), F.lit(""))


def title_hash32(c: Column | str) -> Column:
    """The JVM string hash of ``c`` as a signed 32-bit value in a bigint.

    ``h = 31 * h + unit`` over the UTF-16 code units, modulo 2**32.  The text is
    read once, character by character; one beyond U+FFFF counts as its two
    surrogates.  The fold stays below 2**43, so a bigint never overflows.  The
    empty string gives 0.
    """
    c = F.col(c) if isinstance(c, str) else c

    def add(h: Column, char: Column) -> Column:
        point = F.ascii(char)
        # The surrogates are 0xD800 and 0xDC00 plus the upper and lower ten bits of point - 0x10000.
        high, low = F.shiftright(point, 10) + 0xD7C0, point.bitwiseAND(F.lit(0x3FF)) + 0xDC00
        return (F.when(point < 0x10000, h * 31 + point).otherwise(h * 961 + high * 31 + low)
                .bitwiseAND(F.lit(_TWO_32 - 1)))

    h = F.aggregate(F.split(c, ""), F.lit(0).cast("bigint"), add)
    return (h + _TWO_31).bitwiseAND(F.lit(_TWO_32 - 1)) - _TWO_31
