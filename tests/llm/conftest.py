from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, blanks, repeats, a long text and extra columns
    whose names the operators use themselves."""
    long = " ".join(f"w{i % 977}x{i % 613}" for i in range(40_000))
    texts = [None, "", " \n\t ", "one two", "one two", long, long + " end", "a\x1cb c d\u0085e", "ß" * 700,
             "the cat sat on the mat and the dog ran away from it all day long " * 5]
    rows = [(i, t, "en", "set_id", 1.0) for i, t in enumerate(texts)] + [(9, texts[9], "en", "set_id", 1.0), (None, "x y", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids string, score double")
