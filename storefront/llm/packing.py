"""Best-fit packing of documents into fixed-size training sequences.

Every document becomes a vector: its tokens, one document, and the cost of attention
inside it. A sequence has a capacity for each of the three, and a document goes to the
open sequence that it fills best among those with room for it in every respect.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.byte_bpe import byte_characters
from storefront.llm.fragments import FragmentIds, load_tokenizer, slices, tokenizer_file

# Separators that Python's split() takes for white space and tokenizers don't.
CONTROLS = "\x1c\x1d\x1e\x1f"
PIECES_PER_GROUP = 5000
PIECE_SCHEMA = "id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold.

    `attention` bounds the sum of squared piece lengths; None stands for the square of
    `tokens`, which a full sequence of one piece reaches. `weights` say how much the room
    for tokens, documents and attention counts in the choice; `rule` is "norm" (least
    remaining room) or "dot" (largest product of demand and room).
    """

    tokens: int = 4096
    documents: int = 4096
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: str = "norm"

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2], np.int64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, the longest pieces placed first.

    A piece that exceeds a capacity even alone gets a sequence of its own.
    """
    limits, weights = capacity.limits, np.array(capacity.weights)
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room = np.zeros((len(lengths), 3), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        left = room[:opened] - demands[i]
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if not len(fits):
            room[opened] = limits
            best, opened = opened, opened + 1
        elif capacity.rule == "dot":
            best = fits[np.argmax((room[fits] / limits * (demands[i] / limits)) @ weights)]
        else:
            best = fits[np.argmin((left[fits] / limits) ** 2 @ weights)]
        bins[i], offsets[i] = best, limits[0] - room[best, 0]
        room[best] -= demands[i]
    return bins, offsets


class WordIds(FragmentIds):
    """Ids by word for tokenizers that lower-case texts, drop white space and split off punctuation.

    Spellings of a word that differ in case, or in a full stop or comma at the end, share one
    encoding, and a word of letters goes straight to the tokenizer's merges.
    """

    def __init__(self, content: bytes):
        super().__init__(load_tokenizer(content))
        self.merges = self.tokenizer.model
        self.characters = {b: c for c, b in byte_characters().items()}
        # Whether the tokenizer works that way is tried out; if not, texts are encoded whole.
        whole = super().encode(" It's  a\n\tÉtÉ,ça 12, xylophones　y. ")
        words = [*map(super().encode, ["it's", "a"]), self.letters("été"), super().encode(","), self.letters("ça")]
        words += [*map(super().encode, ["12", ","]), self.letters("xylophones"), *map(super().encode, ["y", "."])]
        self.by_word = whole == b"".join(words) and not super().encode(" \n\t")

    def letters(self, word: str) -> bytes:
        """Ids of a word of lower-case letters."""
        found = self.merges.tokenize("".join(map(self.characters.__getitem__, word.encode())))
        return pack(f"<{len(found)}I", *[token.id for token in found])

    def encode(self, fragment: str) -> bytes:
        # Up to this letter, lower-casing and normalization go letter by letter.
        if not self.by_word or "<" in fragment or max(fragment) >= "\u0130":
            return super().encode(fragment)
        word, end = fragment.lower(), ""
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            word, end = word[:-1], word[-1]
        if word != fragment:
            return self[word] + self[end] if end else self[word]
        return self.letters(word) if word.isalpha() else super().encode(word)

    def text(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if not self.by_word or any(c in text for c in CONTROLS):
            return super().encode(text)
        return self.join(text.split())


@lru_cache(maxsize=1)
def word_ids(content: bytes) -> WordIds:
    return WordIds(content)


def token_pieces(
    texts: DataFrame, tokenizer_path: str, size: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text as token ids closed by `end_id`, cut into pieces of `size` tokens where longer."""
    content = tokenizer_file(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(content)
        for part in slices(batches):
            rows = []
            for row_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = known.text(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    rows.append((row_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )
        # Workers go on to other stages.
        known.forget()

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, PIECE_SCHEMA)


def pack_documents(
    texts: DataFrame,
    tokenizer_path: str,
    capacity: Capacity = Capacity(),
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Places every document, whole or in pieces, in training sequences.

    Only documents longer than a sequence are cut. Returns per piece: id, piece (from 0),
    start (the document's tokens before it), length, ids_crc32 (of its little-endian ids),
    sequence_id and offset (its place there, without gaps). A null or empty text is its end
    token alone; repeated rows are packed as often as they come. Other columns are ignored.

    Pieces are spread by hash over groups of about PIECES_PER_GROUP, each packed by itself,
    so no task's work grows with the table and each group leaves about one sequence unfilled.
    """
    total = texts.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(text_col)).alias("bytes")).first()
    # No token is shorter than a byte, so this bounds the pieces.
    most = total["rows"] + (total["bytes"] or 0) // capacity.tokens
    groups = max(1, math.ceil(most / PIECES_PER_GROUP))

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        # The order of rows from a shuffle isn't fixed; the content's order is.
        order = np.lexsort([table.column("ids_crc32").to_numpy(), table.column("piece").to_numpy(), lengths])
        table = table.take(pa.array(order))
        bins, offsets = best_fit(lengths[order], capacity)
        first = table.column("group")[0].as_py() << 32
        return (
            table.drop_columns(["group"])
            .append_column("sequence_id", pa.array(first + bins))
            .append_column("offset", pa.array(offsets))
        )

    pieces = token_pieces(texts, tokenizer_path, capacity.tokens, end_id, id_col, text_col)
    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    packed = pieces.select("*", group).groupBy("group").applyInArrow(pack_group, PACKED_SCHEMA)
    return packed.withColumnRenamed("id", id_col)
