"""Jobs over a folder of tables that apply the document operators to all of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dxspark.llm import collocations, exact_dedup, fingerprints, language, lattice_lm, manifest, mixing, near_dedup, packing, quality, sharding, token_files, toxicity
from dxspark.session import run_folder, ship_package
from dxspark.sources.tables import table_path

#: Token ids that close a document.
FILE_END = 2
PACK_END = 1


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(remainder: int) -> Column:
    """Whether a document lies in this of five fixed folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash fingerprint of every document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as Simple-8b token files and report, from the files, where each document lies."""
    path = run_folder(spark, "token-files") + "/tokens"
    token_files.write_tokens(_table(spark, data_dir), path, _vocabulary(tokenizers, "byte_bpe_50k.json"), FILE_END)
    return token_files.token_checksums(spark, path)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of equal text and mark the one of each group that stays."""
    return exact_dedup.group_copies(_table(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents that share at least 85% of their five-word runs and keep one of each linked group."""
    return near_dedup.link_near_copies(_table(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents uniformly into 16 shards with row counts at most one apart."""
    rows = sharding.shuffle_into_shards(_table(spark, data_dir))
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long").alias("size")
    return rows.select("doc_id", size, F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document from its nearest labelled examples; a fifth of all documents is held out from learning."""
    docs = _table(spark, data_dir)
    model = toxicity.learn(docs, _table(spark, data_dir, "labels").filter(~_fold(0)))
    return toxicity.score(docs, model).select("doc_id", _fold(0).alias("held_out"), "score", "predicted", "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text and from its source's and language's priors."""
    scored = quality.assess(_table(spark, data_dir).select("doc_id", "text", "source", "lang"), _table(spark, data_dir, "labels"))
    return scored.select("doc_id", "source", "lang", "quality.own", "quality.prior", "quality.score", (F.col("quality.score") >= 0.5).alias("kept"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to target weights and report, from the mixed copies, how many words of every document they hold."""
    planned, cells = mixing.plan_mix(_table(spark, data_dir).select("doc_id", "text", "source"))
    copies = mixing.deal_copies(planned.withColumn("row", F.monotonically_increasing_id()), "mix", cells=cells)
    found = copies.groupBy("row", "doc_id", "mix.size", "mix.source_size", "mix.target").agg(
        F.sum(mixing.count_words(F.col("text"))).alias("taken"), F.sort_array(F.collect_list("draw.shard")).alias("shards")
    )
    return found.drop("row")


def lattice_likelihood(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Probability of every document under subword lattices learned from four fifths of them."""
    docs = _table(spark, data_dir).select("doc_id", "text", "lang", F.coalesce(_fold(1), F.lit(False)).alias("held_out"))
    return lattice_lm.score_documents(docs, _vocabulary(tokenizers, "byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and list the pieces in each."""
    pieces = packing.pack_documents(_table(spark, data_dir), _vocabulary(tokenizers, "byte_bpe_50k.json"), PACK_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of all documents, and whether each as received still leads to the root.

    As a drill, a fifth of the documents are received with their letters A to Z in lower case.
    """
    docs = _table(spark, data_dir)
    fields = ["doc_id", "source", "lang", "n_chars"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    received = F.when(_fold(0), lower).otherwise(F.col("text"))
    rows = docs.select("doc_id", "source", manifest.row_hash(*fields, "text").alias("leaf"), manifest.row_hash(*fields, received).alias("received"))
    proved, root = manifest.prove(rows, "source", "doc_id", "leaf")
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    folded = manifest.fold(F.col("received"), F.col("proof"))
    out = proved.select("doc_id", "leaf", manifest.fold(F.col("leaf"), F.slice("proof", 1, F.col("steps"))).alias("subroot"), F.lit(root).cast("string").alias("root"), F.sha2(beside, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document from its text alone; a quarter of all documents is held out from learning."""
    docs = _table(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), language.learn(docs.filter(~held_out)))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of two and three words in each language."""
    return collocations.collocations(_table(spark, data_dir))
