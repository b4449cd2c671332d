import os

import pytest

# Made-up rows: nulls in every column, empty, blank and very long texts, ties and repeated rows.
LONG = "the cat sat, on 12 mats. " * 8000 + "x" * 5000
ROWS = [
    (1, "The cat sat on the mat and the dog ran over the hill to see it. " * 6, "en", "a"),
    (2, "The cat sat on the mat and the dog ran over the hill to see it. " * 6, "en", "b"),
    (2, "The cat sat on the mat and the dog ran over the hill to see it. " * 6, "en", "b"),
    (3, "Le chat était là, à l'heure où il fallait  être çà et là.\n\n Oui !\n", "fr", "a"),
    (4, None, "fr", "a"),
    (5, "", None, "a"),
    (6, " \n\t ", "en", None),
    (7, "12 34 ## $$", "en", "a"),
    (None, "word", "en", "a"),
    (8, LONG, "en", "a"),
    (9, "<|endoftext|> </s>▁▁x\x1c 日本語 テキスト　全角 😀 ", None, None),
]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with further columns whose names the operators use inside."""
    rows = spark.createDataFrame(ROWS, SCHEMA)
    return rows.selectExpr("*", "1 AS id", "'k' AS key", "2 AS n", "0 AS `group`", "'w' AS word", "7L AS score").repartition(2)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
