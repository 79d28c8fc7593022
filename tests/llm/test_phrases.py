"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import pytest

from lexirank.llm.phrases import collocations
from lexirank.llm.tables import documents


def plain(rows, least=10, longest=3, top=2000):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = {}
        for p, n in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i:i + k]] = max(n, covered.get(p[i:i + k], 0))
        rows = []
        for p, a in found.items():
            if 100 * covered.get(p, 0) < 50 * a:
                score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
                   for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


def found(docs, **options):
    return sorted(map(tuple, collocations(docs, **options).collect()))


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_equals_brute_force(spark, longest):
    rng = random.Random(longest)
    words = ["New", "york", "été", "Été", "a", "b", "c", "of", "the", "x1"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words[:rng.choice([3, 10])]) + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "; "])
                                                     for _ in range(rng.randint(0, 60)))) for _ in range(200)]
    rows += [("en", None), (None, ""), ("en", " ,.\n"), ("fr", "la la la " * 3000), ("it", "uno due")] + rows[:5]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert found(docs, longest=longest, top=25) == plain(rows, longest=longest, top=25)


def test_whole_table(spark, sf0001):
    docs = documents(spark, sf0001)
    rows = [(r.lang, r.text) for r in docs.collect()]
    assert found(docs) == plain(rows)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "lang string, text string")) == []
