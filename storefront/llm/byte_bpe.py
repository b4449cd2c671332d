"""Byte-pair encoding and decoding of whole texts by forced boundaries.

A pair of neighbouring bytes that no vocabulary token contains can never end up inside
one token, so the text may be cut there. Fragments between such cuts are encoded on
their own and their ids joined.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import FragmentIds, load_tokenizer, slices, tokenizer_file

# White space as the pre-tokenizer's \s sees it; Python's own \s adds four control characters.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def pairs_in_tokens(tokens: list[bytes]) -> np.ndarray:
    """256 x 256 table: whether two bytes stand next to each other inside any token."""
    table = np.zeros((256, 256), bool)
    for token in tokens:
        codes = np.frombuffer(token, np.uint8)
        table[codes[:-1], codes[1:]] = True
    return table


def certain_cuts(pairs: np.ndarray) -> re.Pattern[str]:
    """Finds the spaces before which a text may be cut, given the pairs inside tokens.

    No cut is certain after a character whose last byte occurs before a space in some token,
    nor after white space, where the pre-tokenizer looks at what follows.
    """
    joined = np.flatnonzero(pairs[:, 0x20])
    last = np.arange(0x10000)
    last = np.where(last < 0x80, last, 0x80 | last & 0x3F)
    characters = [c for c in np.flatnonzero(np.isin(last, joined)) if not 0xD800 <= c < 0xE000]
    above = r"\U00010000-\U0010ffff" if any(joined >= 0x80) else ""
    return re.compile(f"(?<![{WHITE}{''.join(re.escape(chr(c)) for c in characters)}{above}]) ")


class ByteBpe:
    """Encoder and decoder of one byte-level tokenizer file."""

    def __init__(self, content: bytes):
        tokenizer = load_tokenizer(content)
        spec = json.loads(content)
        codes = byte_characters()
        added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        plain = {i: bytes(map(codes.__getitem__, t)) for t, i in spec["model"]["vocab"].items() if i not in added}
        self.token_bytes = plain | added
        self.cuts = certain_cuts(pairs_in_tokens([*self.token_bytes.values()]))
        self.first = FragmentIds(tokenizer, limit=20_000)
        self.after_space = FragmentIds(tokenizer, prefix=" ")

    def encode(self, text: str) -> bytes:
        """Ids of the whole text as little-endian unsigned 32-bit integers."""
        first, *others = self.cuts.split(text)
        return self.first[first] + self.after_space.join(others)

    def decode(self, ids: bytes) -> str:
        """Text of such ids; bytes that are no valid UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_bpe(content: bytes) -> ByteBpe:
    return ByteBpe(content)


def encode_texts(texts: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text.

    Returns id and ids (binary, little-endian unsigned 32-bit), one row per input row. A
    null text counts as empty and has no ids. Special tokens written in a text are found as
    the tokenizer finds them by default; none are added. Other columns are ignored.
    """
    content = tokenizer_file(tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(content)
        for part in slices(batches):
            ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids as `encode_texts` returns them: id and text. Null ids give an empty text."""
    content = tokenizer_file(tokenizer_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(content)
        for part in slices(batches):
            texts = [bpe.decode(ids or b"") for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    rows = encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(decode, "id long, text string").withColumnRenamed("id", id_col)


def round_trip(texts: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digest of encoding and decoding every text, to compare against a reference copy.

    Returns id, n_tokens, ids_sha256 (of the little-endian ids) and decoded_sha256 (of the
    decoded text in UTF-8), both in lowercase hex. A null text counts as empty.
    """
    content = tokenizer_file(tokenizer_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(content)
        for part in slices(batches):
            found = []
            for text in part.column(1).to_pylist():
                ids = bpe.encode(text or "")
                decoded = bpe.decode(ids).encode()
                found.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            n, ids_hash, text_hash = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(ids_hash), pa.array(text_hash)],
                names=["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(digest, schema).withColumnRenamed("id", id_col)
