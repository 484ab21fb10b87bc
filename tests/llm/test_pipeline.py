from collections import Counter

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents: good ones, poor ones, exact copies and near copies, from two sources."""
    rng = np.random.default_rng(5)
    words = lambda n: ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(n)]
    rows = [(i, " ".join(words(120)), "ab"[i % 2], 1) for i in range(300)]
    rows += [(300 + i, " ".join(rng.choice(["BUY", "$$$", "!!", "#", "NOW"], 120)), "ab"[i % 2], 0) for i in range(100)]
    rows += [(400 + i, rows[i][1].replace(" ", "  ", 3), "ab"[i % 2], 1) for i in range(20)]
    rows += [(500 + i, rows[i][1] + " one more", "ab"[i % 2], 1) for i in range(20, 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    table.selectExpr("doc_id", "text", "source", "'en' AS lang", "length(text) AS n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    table.select("doc_id", "quality").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_every_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).cache()
        assert docs.columns == columns
        left[name] = Counter(r["doc_id"] for r in docs.select("doc_id").collect())
    good = {*range(300), *range(400, 420), *range(520, 540)}
    assert set(left["quality"]) == good
    assert set(left["exact dedup"]) == good - set(range(400, 420))
    assert left["near dedup"] == Counter(range(300))
    mixed = left["mix"]
    # Both sources are equally large, and the first is to give five sevenths.
    assert set(mixed) <= set(range(300)) and sum(mixed.values()) == pytest.approx(300, abs=10)
    assert sum(n for i, n in mixed.items() if i % 2 == 0) == pytest.approx(300 * 5 / 7, abs=10)


def test_whole_run_packs_what_the_mix_holds(spark, tables, tokenizers):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    text = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, tables).collect()
    total = 0
    for r in pieces:
        ids = [*plain.encode(text[r["doc_id"]], add_special_tokens=False).ids, 1]
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids[r["start"] : r["start"] + r["length"]]
        assert r["doc_tokens"] == len(ids)
        total += r["length"]
    assert len({r["sequence_id"] for r in pieces}) == -(-total // 2048)


def test_an_empty_table_gives_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
