"""Merkle manifest against a plain version that builds whole trees in memory."""

import hashlib
import re
import zlib
from collections import defaultdict

import pytest

from dxspark.llm import jobs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row, text):
    return sha(*map(field, (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))


def tree(nodes):
    """Root, and for each node a list of (before, after)."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, above_owners = [], []
        for k in range(0, len(nodes), 16):
            run = nodes[k : k + 16]
            for i in range(len(run)):
                for o in owners[k + i]:
                    proofs[o].append(("".join(run[:i]), "".join(run[i + 1 :])))
            above.append(sha(*run))
            above_owners.append([o for own in owners[k : k + 16] for o in own])
        nodes, owners = above, above_owners
    return nodes[0], proofs


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["source"]].append((r["doc_id"], leaf(r, r["text"]), r))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[1] for x in sorted(groups[n], key=lambda x: x[:2])]) for n in names]
    root, tops = tree([t[0] for t in trees])
    out = []
    for name, (subroot, proofs), top in zip(names, trees, tops):
        for (doc_id, own, r), proof in zip(sorted(groups[name], key=lambda x: x[:2]), proofs):
            steps, text = proof + top, r["text"]
            if text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            folded = leaf(r, text)
            for before, after in steps:
                folded = sha(before, folded, after)
            out.append((doc_id, own, subroot, root, sha(*(a + b for a, b in steps)), folded, folded == root))
    return sorted(out)


def check(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = [r.asDict() for r in docs.collect()]
    got = sorted(tuple(r) for r in jobs.manifest_proofs(spark, str(tmp_path)).collect())
    assert got == (expected(rows) if rows else [])


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_equals_whole_trees(spark, tmp_path, sources):
    rows = [(i, "Some Text é" * (i % 4) if i % 7 else None, f"s{i * i % sources}" if i % 11 else None, "en", i) for i in range(700)]
    rows += [(5_000, "", "alone", None, None), (5_001, "x", "é", None, 3), (5_001, "x", "é", None, 3)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").selectExpr("*", "1 as leaf", "2 as path"), tmp_path)


@pytest.mark.parametrize("n", [0, 1, 2, 17])
def test_tiny_tables(spark, tmp_path, n):
    rows = [(i, "Text", "one", None, None) for i in range(n)]
    check(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long"), tmp_path)


def test_given_documents(spark, odd, tmp_path):
    check(spark, spark.read.parquet(f"{odd}/documents.parquet"), tmp_path)
