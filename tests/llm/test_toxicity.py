import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from dxspark.llm import toxicity


def made_up(insults, n=1500, seed=5):
    """Texts of random words; every fourth has two of the invented insults."""
    rng = np.random.default_rng(seed)
    words = ["w%d" % x for x in rng.pareto(0.5, 60 * n).clip(0, 1e9)]
    rows = []
    for i in range(n):
        text = words[60 * i : 60 * i + 60]
        if i % 4 == 0:
            text[5], text[20] = (f"Zz{x}" for x in rng.integers(0, insults, 2))
        rows.append((i, ", ".join(text), int(i % 4 == 0)))
    return rows


def cosines(rows, weights):
    """Plain vectors at unit length, as dicts."""
    out = []
    for _, text, _ in rows:
        v = {w: (1 + math.log(c)) * weights(w) for w, c in Counter(re.findall("[0-9a-z]+", text.lower())).items()}
        size = math.sqrt(sum(x * x for x in v.values())) or 1
        out.append({w: x / size for w, x in v.items() if x})
    return out


def plain_found(rows, nearest=15):
    """Toxic held-out texts that plain TF-IDF cosine finds at the share of toxic votes that errs least."""
    train, test = [r for r in rows if r[0] % 5], [r for r in rows if r[0] % 5 == 0]
    df = Counter(w for _, t, _ in train for w in set(re.findall("[0-9a-z]+", t.lower())))
    idf = lambda w: math.log((1 + len(train)) / df[w]) if w in df else 0.0
    known, votes = cosines(train, idf), []
    for v in cosines(test, idf):
        near = sorted(((sum(x * k.get(w, 0) for w, x in v.items()), r[2]) for k, r in zip(known, train)), reverse=True)[:nearest]
        votes.append(sum(c * t for c, t in near) / sum(c for c, _ in near))
    toxic = np.array([r[2] for r in test]) == 1
    best = max(sorted(votes), key=lambda t: ((np.array(votes) >= t) == toxic).mean())
    return int((np.array(votes)[toxic] >= best).sum())


def test_rare_insults_are_found(spark):
    rows = made_up(100)
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table.filter("doc_id % 5 != 0"))
    found = toxicity.score(table, model).join(table, "doc_id").filter("doc_id % 5 = 0").collect()
    assert sum(r["predicted"] and r.toxic for r in found) >= max(plain_found(rows), 0.9 * sum(r.toxic for r in found))
    assert sum(r["predicted"] and not r.toxic for r in found) <= 0.02 * len(found)


def test_search_equals_all_cosines():
    rows = made_up(20, 700)
    texts = pa.array([r[1] for r in rows])
    toxic = np.array([r[2] for r in rows], float)
    owner, key, count = toxicity.count_terms(texts)
    terms = toxicity.weigh_terms(toxic, owner, key)
    index = toxicity.Index(*terms.vectors(owner, key, count, len(rows)), np.arange(len(rows)), toxic, len(terms.keys))
    both, bad = (Counter(w for r in some for w in set(re.findall("[0-9a-z]+", r[1].lower()))) for some in (rows, [r for r in rows if r[2]]))
    n, share = len(rows), toxic.mean()
    lean = lambda w: math.log((bad[w] / share + toxicity.PRIOR) / ((both[w] - bad[w]) / (1 - share) + toxicity.PRIOR))
    plain = cosines(rows, lambda w: max(0.0, lean(w)) * math.log((1 + n) / both[w]))
    vectors = terms.vectors(owner, key, count, n)
    for i in range(0, n, 7):
        mine = vectors[0] == i
        places, cosine = index.nearest(vectors[1][mine], vectors[2][mine], 10, without=int(np.flatnonzero(index.ids == i)[0]))
        every = sorted((sum(x * v.get(w, 0) for w, x in plain[i].items()) for j, v in enumerate(plain) if j != i), reverse=True)
        assert np.allclose(np.append(cosine, np.zeros(10 - len(cosine))), every[:10], atol=1e-6)
        assert len(set(places)) == len(places)
