"""Token ids of text fragments, kept between rows.

Natural text repeats its words. Where a tokenizer provably treats fragments apart,
each distinct fragment is encoded once and its ids are joined for every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path
from struct import pack

import pyarrow as pa
from tokenizers import Tokenizer

SLICE_ROWS = 500


class FragmentIds(dict):
    """Ids of each fragment after `prefix`, as little-endian unsigned 32-bit bytes.

    Holds fragments of at most 64 characters: up to `limit` recent ones and as many older
    ones. Memory stays bounded, and results never depend on what is held.
    """

    def __init__(self, tokenizer: Tokenizer, prefix: str = "", limit: int = 180_000):
        super().__init__()
        self.tokenizer, self.prefix, self.limit = tokenizer, prefix, limit
        self.older: dict[str, bytes] = {}

    def forget(self) -> None:
        """Drops all ids held."""
        self.clear()
        self.older = {}

    def encode(self, fragment: str) -> bytes:
        ids = self.tokenizer.encode(self.prefix + fragment, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, fragment: str) -> bytes:
        ids = self.older.get(fragment)
        if ids is None:
            ids = self.encode(fragment)
        if len(fragment) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[fragment] = ids
        return ids

    def join(self, fragments: list[str]) -> bytes:
        """Ids of a text, given as its fragments."""
        return b"".join(map(self.__getitem__, fragments))


def tokenizer_file(path: str) -> bytes:
    """Content of a tokenizer file, read once where the job starts and sent to the tasks."""
    return Path(path).read_bytes()


@lru_cache(maxsize=1)
def load_tokenizer(content: bytes) -> Tokenizer:
    """The tokenizer of a .json file without truncation or padding."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, which bounds what Python holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
