import re
from collections import Counter, defaultdict

from dxspark.llm import collocations


def plain(rows, least, top):
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        inside = {}
        for p, a in f.items():
            if len(p) == 3 and a >= least:
                for q in (p[:2], p[1:]):
                    inside[q] = max(inside.get(q, 0), a)
        for p, a in f.items():
            if len(p) < 2 or a < least or 100 * inside.get(p, 0) >= 50 * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, b" ".join(p), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, size[lang], -score))
    return sorted(out)


def test_equals_plain_counts(spark, documents, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 5_000)
    monkeypatch.setattr(collocations, "HELD_ARCS", 2_000)
    made = [("en", "New  York\tcity, new york! City\nnew york city " * 30), ("", "a b c. a b c a b" * 12), (None, "x"), ("en", "É é É é " * 20)]
    docs = documents.select("lang", "text", "mix").union(spark.createDataFrame(made, "lang string, text string").selectExpr("*", "1")).repartition(5)
    rows = [(r["lang"], r["text"]) for r in docs.collect()]
    for least, top in ((10, 2000), (3, 7)):
        got = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
        assert got == plain(rows, least, top)
        assert got


def test_empty_table(spark, documents):
    assert collocations.collocations(documents.limit(0)).count() == 0
    assert collocations.collocations(documents.limit(1).selectExpr("null as lang", "string(null) as text")).count() == 0
