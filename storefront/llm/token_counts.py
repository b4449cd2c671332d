"""Exact token counts with a whole-token shortcut for sentencepiece models.

Most words of running text are one token of the vocabulary. Which strings encode alone
as one token is settled once per model; such words then count 1 without any merging,
and only the other words go through the tokenizer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices, tokenizer_file

SPACE = "▁"
_UNITS = re.compile(" +[^ ]*")


class WordCounts(dict):
    """Number of tokens of a word that follows one space.

    Starts with the vocabulary strings that are one token by themselves; other words are
    encoded when they first appear and kept up to `limit` entries.
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor, limit: int = 500_000):
        self.processor = processor
        self.limit = limit
        self.whole = dict.fromkeys(whole_token_words(processor), 1)
        # No word: the text ends in one space.
        self.whole[""] = len(processor.encode("a ")) - len(processor.encode("a"))
        super().__init__(self.whole)

    def __missing__(self, word: str) -> int:
        n = len(self.processor.encode(word))
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.whole)
            self[word] = n
        return n


def whole_token_words(processor: sentencepiece.SentencePieceProcessor) -> list[str]:
    """Words (without their leading space mark) that the model encodes as exactly one token."""
    words = [
        piece[1:]
        for piece in map(processor.id_to_piece, range(processor.get_piece_size()))
        if piece.startswith(SPACE) and len(piece) > 1 and SPACE not in piece[1:]
    ]
    return [w for w, ids in zip(words, processor.encode(words, num_threads=1)) if len(ids) == 1]


def splits_at_spaces(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts can be cut before every run of spaces without changing their tokens.

    That holds when no piece continues past a space into another word and the model's
    normalization leaves the text as it is (one space mark in front aside).
    """
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return False
    probe = " é ﬁ  Ａ½ x "
    return processor.decode(processor.encode(probe)) == probe and len(processor.encode("a  ")) > len(
        processor.encode("a")
    )


@lru_cache(maxsize=1)
def _counter(model: bytes) -> tuple[WordCounts, bool]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return WordCounts(processor), splits_at_spaces(processor)


def count_tokens(text: str, counts: WordCounts, cut: bool = True) -> int:
    """Number of tokens of a whole text; 0 for an empty one."""
    if not text:
        return 0
    if not cut:
        return len(counts.processor.encode(text))
    words = text.replace(SPACE, " ").split(" ")
    if "" in words:
        # Runs of spaces belong to the word after them; the model adds the first space itself.
        words = [unit[1:] for unit in _UNITS.findall(" " + " ".join(words))]
    return sum(map(counts.__getitem__, words))


def token_counts(
    texts: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, as the sentencepiece model at `model_path` gives them.

    Returns id, n_bytes, n_tokens and over_limit (more than `limit` tokens), one row per
    input row. A null text counts as empty: 0 bytes, 0 tokens. Other columns are ignored.
    """
    model = tokenizer_file(model_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, cut = _counter(model)
        for part in slices(batches):
            found = [count_tokens(text or "", counts, cut) for text in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(found, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    rows = texts.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    counted = rows.mapInArrow(count, "id long, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
