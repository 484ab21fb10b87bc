import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, odd):
    """Small table with nulls and repeated rows, and made-up edge cases: blank, very long, equal texts and ids."""
    rows = spark.read.parquet(f"{odd}/documents.parquet").filter("doc_id < 150").select("doc_id", "text", "lang", "source")
    long = "lorem ipsum dolor " * 60_000
    odd_rows = [(900_001, "", None, None), (900_002, " \t\n", "en", None), (900_003, long, "en", "big"), (900_004, "a", None, "big"), (900_005, "A", "en", "big"), (900_006, None, "xx", "big"), (900_006, None, "xx", "big"), (None, "no key here at all", "en", "big")]
    return rows.union(spark.createDataFrame(odd_rows, rows.schema)).selectExpr("*", "1 AS mix", "2 AS quality", "'x' AS digest", "3 AS own").cache()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
