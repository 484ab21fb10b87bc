import base64
import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dxspark.llm import exact_dedup, fingerprints, hypergeometric, jobs, lattice_lm, mixing, near_dedup, packing, quality, sharding, simple8b, text, token_files, toxicity


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def test_simple8b_round_trip():
    rng = np.random.default_rng(5)
    for n in (0, 1, 511, 512, 513, 4000):
        values = rng.integers(0, 2**64 - 1, n, dtype=np.uint64) >> rng.integers(0, 64, n).astype(np.uint64)
        packed = simple8b.pack(values)
        assert (simple8b.unpack(packed) == values).all()
        assert (simple8b.unpack(packed, 3, n - 2) == values[3 : max(3, n - 2)]).all()


def test_hypergeometric_counts_are_exact():
    rng = np.random.default_rng(5)
    leaves = hypergeometric.split_tree(rng, [7, 0, 100, 3], 6)
    assert np.sum(leaves, axis=0).tolist() == [7, 0, 100, 3]
    assert max(map(sum, leaves)) - min(map(sum, leaves)) <= 2
    huge = [hypergeometric.draw(rng, 3 * 10**10, 7 * 10**10, 10**6) for _ in range(200)]
    assert abs(np.mean(huge) - 3e5) < 200


def test_fingerprints_follow_order_and_edits(documents):
    rng = np.random.default_rng(5)
    parts = [bytes(rng.integers(97, 123, 700, dtype=np.uint8)) for _ in range(5)]
    a, moved, other = (fingerprints.fingerprint(b"".join(p)) for p in (parts[:4], parts[2:4] + parts[:2], parts[4:]))
    edited = fingerprints.fingerprint(b"".join([*parts[:3], parts[3][:600]]))
    assert 1.0 > fingerprints.likeness(a, edited) > fingerprints.likeness(a, moved) > fingerprints.likeness(a, other)
    unique = documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    rows = sorted(texts_of(unique))
    want = {i: hashlib.sha256((t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode()).hexdigest() for (i, t), (_, n) in zip(rows, rows[1:] + rows[:1])}
    assert {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_edits(unique).collect()} == want
    assert fingerprints.compare_with_edits(documents).count() == documents.count()


def test_token_files_and_packing_hold_every_id(spark, documents, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    plain = Tokenizer.from_file(path)
    special = [(910_001, "one<|endoftext|> two <|endoftext|>\n<|endoftext|>three")]
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    want = Counter((i, tuple(plain.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(documents))
    token_files.write_tokens(documents, str(tmp_path / "t"), path, 2, segment_ids=5000)
    rows = token_files.read_tokens(spark, str(tmp_path / "t")).collect()
    assert Counter((r["doc_id"], tuple(r["ids"][:-1])) for r in rows) == want
    at = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        assert r["start"] == at
        at += len(r["ids"])
    sums = {r["start"]: r["ids_crc32"] for r in token_files.token_checksums(spark, str(tmp_path / "t")).collect()}
    assert sums == {r["start"]: zlib.crc32(struct.pack(f"<{len(r['ids'])}I", *r["ids"])) for r in rows}
    windows, total = defaultdict(list), 0
    for r in packing.pack_documents(documents, path, 1, size=256).collect():
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        total += r["length"]
        assert len(r["ids"]) == 4 * r["length"]
    assert total == sum(len(ids) + 1 for _, ids in want.elements())
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert total / 256 / len(windows) > 0.97


def test_exact_copies(documents):
    groups = defaultdict(list)
    for i, t in texts_of(documents):
        groups[re.sub("[\x20\x09-\x0d]+", " ", t)].append(i)
    rows = exact_dedup.group_copies(documents).collect()
    assert len(rows) == documents.count() and sum(r["kept"] for r in rows) == len(groups)
    want = {i: (min((x for x in g if x is not None), default=None), len(g)) for g in groups.values() for i in g}
    assert all((r["keep_id"], r["group_size"]) == want[r["doc_id"]] for r in rows)
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns and left.count() == len(groups)


def test_near_copies_match_brute_force(spark, documents):
    base = [f"w{k}" for k in range(120)]
    made = [(5_000 + n, " ".join(base[:at] + [f"x{n}"] + base[at + 1 :])) for n, at in enumerate(range(0, 120, 4))]  # one word changed in each
    rows = documents.select("doc_id", "text").filter("doc_id is not null").dropDuplicates(["doc_id"]).union(spark.createDataFrame(made, "doc_id long, text string"))
    sets = {}
    for i, t in texts_of(rows):
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    for _ in range(4):
        for a in ids:
            for b in ids:
                if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.link_near_copies(rows).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert near_dedup.drop_near_copies(documents).columns == documents.columns


def test_shards_are_exact_and_repeatable(documents):
    rows = sharding.shuffle_into_shards(documents, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == documents.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(documents.repartition(3), 5)
    assert Counter(map(tuple, rows)) == Counter(map(tuple, again.collect()))


def test_shards_hold_whole_documents(documents):
    repeated = documents.filter("doc_id = 900006").limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(100)))).drop("n")
    table = documents.withColumn("shard", F.lit(7)).union(repeated.withColumn("shard", F.lit(7)))
    out = sharding.shuffle_into_shards(table, 5)
    assert out.columns == [*table.columns, "shard_", "slot"]
    assert Counter(map(tuple, out.select(*table.columns).collect())) == Counter(map(tuple, table.collect()))
    slots = defaultdict(list)
    for r in out.select("shard_", "slot").collect():
        slots[r["shard_"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_targets(documents):
    assert mixing.targets([10, 1000], [5, 2]) == [30.0, 980.0]
    mix = mixing.plan_mix(documents)[0].select("source", "mix_.*").collect()
    taken, target, longest = Counter(), {}, Counter()
    for r in mix:
        words = sum(d["words"] for d in r["draws"])
        assert words <= 3 * r["size"] and all(d["words"] == r["size"] for d in r["draws"])
        longest[r["source"]] = max(longest[r["source"]], r["size"])
        taken[r["source"]] += words
        target[r["source"]] = r["target"]
    assert len(mix) == documents.count() and all(abs(taken[s] - t) <= longest[s] / 2 + 1 for s, t in target.items())
    out = mixing.mixed(documents)
    assert out.columns == documents.columns
    assert sum(len(t.encode().split()) for _, t in texts_of(out)) == sum(taken.values())


def test_mix_takes_documents_whole(spark):
    # Made-up texts, one to a source; targets are 187.5, 75 and 37.5 words.
    texts = {source: f"{source} " * 100 for source in "abcdef"}
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts.items())], "doc_id long, text string, source string")
    assert Counter(r["text"] for r in mixing.mixed(docs).collect()) == {texts["a"]: 2, texts["b"]: 1, texts["d"]: 2, texts["e"]: 1}


def test_every_shard_has_the_mix(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "repeat('word ', 10) AS text", "substr('abc', 1 + id % 3, 1) AS source")
    blank = spark.range(100).selectExpr("id AS doc_id", "'' AS text", "'blank' AS source")
    words, empty = Counter(), Counter()
    for r in mixing.plan_mix(docs.union(blank))[0].select("source", F.explode("mix.draws").alias("draw")).collect():
        words[r["source"], r["draw"]["shard"]] += r["draw"]["words"]
        empty[r["draw"]["shard"]] += r["source"] == "blank"
    for source, share in zip("abc", (5, 2, 5)):
        assert all(words[source, shard] == pytest.approx(120_000 * share / 12 / 16, rel=0.4) for shard in range(16))
    assert sum(empty.values()) == 100 and set(empty) == set(range(16))


def test_large_shards_fill_several_partitions(documents, monkeypatch):
    whole = mixing.mixed(documents, 4)
    monkeypatch.setattr(mixing, "CELL_WORDS", 10_000)
    parts = mixing.mixed(documents, 4).withColumn("part", F.spark_partition_id())
    cells = mixing.plan_mix(documents, 4)[1]
    assert cells > 4 and parts.select("part").distinct().count() > 2 * 4
    of = lambda rows, width: Counter((r["part"] // width, r["doc_id"], r["text"]) for r in rows.collect())
    assert of(parts, cells) == of(whole.withColumn("part", F.spark_partition_id()), 1)


def test_mix_is_reported_from_its_copies(spark, tmp_path, monkeypatch):
    # Made-up texts: of two sources of equal size, the second is to give two sevenths.
    rows = [(i, f"some {i} words", "ab"[i % 2]) for i in range(400)] + [(None, None, "a")] * 2
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    mix = jobs.source_mix(spark, str(tmp_path)).collect()
    assert len(mix) == len(rows) and all(r["taken"] <= 3 * len(r["shards"]) for r in mix)
    assert sum(r["taken"] for r in mix) == pytest.approx(1200, abs=4) and sum(r["taken"] == 0 for r in mix) > 80
    deal = mixing.deal_copies
    monkeypatch.setattr(mixing, "deal_copies", lambda *a, **k: deal(*a, **k).withColumn("text", F.when(F.col("text").isNotNull(), "a copy of five words")))
    assert all(r["taken"] == 5 * len(r["shards"]) for r in jobs.source_mix(spark, str(tmp_path)).collect() if r["doc_id"] is not None)


def test_quality_of_odd_rows(spark, documents, odd):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    scored = quality.assess(documents, labels)
    assert scored.count() == documents.count() and scored.filter("quality_.score between 0 and 1").count() == documents.count()
    assert quality.drop_poor(documents, labels).columns == documents.columns
    assert quality.drop_poor(documents, labels.limit(0)).count() == documents.count()


def test_quality_tells_made_up_good_texts_from_bad(spark):
    rng = np.random.default_rng(5)
    # Made-up texts: sentences of varied words against repeated symbols and shouted words.
    good = lambda: " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(80)) + "."
    bad = lambda: " ".join(rng.choice(["BUY", "$$$", "!!", "#", "NOW"], 80))
    rows = [(i, bad() if i % 3 == 0 else good(), f"site{i % 4}", "en", int(i % 3 > 0)) for i in range(600)]
    # Of the last site nothing but good texts is known, and one document of its own says little.
    rows += [(600 + i, good(), "clean", "en", 1) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    docs = table.drop("quality")
    scored = quality.assess(docs, table.filter("doc_id % 5 != 0").select("doc_id", "quality")).join(table.select("doc_id", F.col("quality").alias("want")), "doc_id").collect()
    assert all((r["quality"]["score"] >= 0.5) == r["want"] for r in scored)
    prior = {r["source"]: r["quality"]["prior"] for r in scored}
    assert prior["clean"] > 0.9 and all(prior[f"site{k}"] == pytest.approx(2 / 3, abs=0.05) for k in range(4))
    assert quality.assess(docs.limit(0), table.select("doc_id", "quality")).count() == 0


def test_lattice_scores_match_plain_counts(documents, tokenizers):
    rows = documents.filter("doc_id is not null").dropDuplicates(["doc_id"]).withColumn("held_out", F.col("doc_id") % 5 == 1)
    scored = lattice_lm.score_documents(rows, f"{tokenizers}/byte_bpe_50k.tiktoken").collect()
    words = {i: [*t.encode().lower().split(), None] for i, t in texts_of(rows)}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(scored) == len(words)
    for r in scored:
        ws = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert np.isfinite(r["score"]) and r["score"] < 0


def test_lattice_sums_all_segmentations(tokenizers, monkeypatch):
    monkeypatch.setattr(lattice_lm, "LONG_STEP", 70)
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    hashes, widths = lattice_lm.read_pieces(path)
    with open(path, "rb") as lines:
        known = {base64.b64decode(line.split()[0]).lower().lstrip(b" ") for line in lines} | {bytes([b]) for b in range(256)}
    known = {p for p in known if p and not set(p) & set(b" \t\n\v\f\r")}
    assert len(known) + 6 == len(hashes)  # single bytes of white space are kept, though no word has them
    log_p = np.log(np.random.default_rng(5).dirichlet(np.ones(len(hashes) + 1), 2))
    place = {p: int(np.searchsorted(hashes, _raw_hash(p))) for p in known}
    words = [b"responsibilities", b"https://example.org/" + b"information" * 3 + b"-------", b"straightforward" * 10 + b"=" * 50, b"a", "日本語".encode() * 20]
    got = lattice_lm.Lattice(hashes, log_p, widths).words(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
    for word, mine in zip(words, got):
        for k in range(2):
            ahead = [0.0]
            for j in range(1, len(word) + 1):
                ahead.append(np.logaddexp.reduce([ahead[i] + log_p[k, place[word[i:j]]] for i in range(max(0, j - 128), j) if word[i:j] in place]))
            assert mine[k] == pytest.approx(ahead[-1] + log_p[k, -1] - np.log1p(-np.exp(log_p[k, -1])))


def test_long_words_teach_pieces_like_short_ones(tokenizers, monkeypatch):
    hashes, widths = lattice_lm.read_pieces(f"{tokenizers}/byte_bpe_50k.tiktoken")
    log_p = np.log(np.random.default_rng(6).dirichlet(np.ones(len(hashes) + 1), 2))
    words = [b"straightforward" * 20 + b"=" * 50, b"https://example.org/" + b"information" * 30, b"a"]
    data, at = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    seen, found = np.array([[True, False], [True, True], [False, True]]), []
    for whole, step in ((1000, 1 << 16), (48, 1 << 16), (48, 150), (0, 7)):
        monkeypatch.setattr(lattice_lm, "WHOLE", whole)
        monkeypatch.setattr(lattice_lm, "LONG_STEP", step)
        uses = np.zeros(log_p.shape)
        found.append((lattice_lm.Lattice(hashes, log_p, widths).words(data, at, seen, uses), uses))
    assert found[0][1].sum() > 50
    for scores, uses in found[1:]:
        assert np.allclose(scores, found[0][0]) and np.allclose(uses, found[0][1])


def _raw_hash(piece):
    data = np.frombuffer(piece, np.uint8)
    return text.hash_spans(data, np.array([0]), np.array([len(data)]), spread=False)[0]


def test_lattice_scores_beat_word_counts_on_new_documents(spark, tokenizers):
    rng = np.random.default_rng(5)
    # Two invented languages of unlike syllables; the second has no language code in half of its rows.
    syllables = [["ka", "to", "mi", "ru", "se", "no"], ["dech", "vorn", "glim", "stup", "wrax", "plon"]]
    rows = []
    for i in range(600):
        words = ["".join(rng.choice(syllables[i % 2], rng.integers(1, 5))) for _ in range(60)]
        rows.append((i, " ".join(words), "xa" if i % 2 == 0 else "xb" if i % 4 == 1 else None, i % 5 == 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, held_out boolean")
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    new = {r["doc_id"]: r for r in lattice_lm.score_documents(docs, path).filter("held_out").collect()}
    assert len(new) == 120 and np.mean([r["score"] > r["base_score"] for r in new.values()]) > 0.9
    # The language of a document that is only scored makes no difference.
    blind = lattice_lm.score_documents(docs.withColumn("lang", F.expr("if(held_out, 'xb', lang)")), path).filter("held_out")
    assert all(r["score"] == pytest.approx(new[r["doc_id"]]["score"]) for r in blind.collect())


@pytest.mark.parametrize("operator", [fingerprints.compare_with_edits, exact_dedup.group_copies, near_dedup.link_near_copies, sharding.shuffle_into_shards, mixing.mixed])
def test_empty_tables(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_empty_tables_with_models(spark, documents, tokenizers, tmp_path):
    none = documents.limit(0)
    assert packing.pack_documents(none, f"{tokenizers}/byte_bpe_50k.json", 1).count() == 0
    token_files.write_tokens(none, str(tmp_path / "t"), f"{tokenizers}/byte_bpe_50k.json", 2)
    assert token_files.read_tokens(spark, str(tmp_path / "t")).count() == 0
    assert lattice_lm.score_documents(none.withColumn("held_out", F.lit(False)), f"{tokenizers}/byte_bpe_50k.tiktoken").count() == 0
    model = toxicity.learn(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score(documents, model).count() == documents.count()
