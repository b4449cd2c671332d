import hashlib
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from storefront.llm.byte_bpe import decode_ids, encode_texts, round_trip
from storefront.llm.packing import Capacity, best_fit, pack_documents
from storefront.llm.token_counts import token_counts
from tests.llm.conftest import ROWS


def test_token_counts_equal_the_library(odd_documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = []
    for doc_id, text, *_ in ROWS:
        n = len(model.encode(text or ""))
        expected.append((doc_id, len((text or "").encode()), n, n > 4096))
    found = [tuple(r) for r in token_counts(odd_documents, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_counts(no_documents, path).count() == 0


def test_byte_pairs_equal_the_library_and_come_back(odd_documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.append((doc_id, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    found = [tuple(r) for r in round_trip(odd_documents, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    texts = decode_ids(encode_texts(odd_documents, path), path).collect()
    assert sorted(r["text"] for r in texts) == sorted(text or "" for _, text, *_ in ROWS)
    assert round_trip(no_documents, path).count() == 0


def test_packing_keeps_every_token_once(odd_documents, no_documents, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            own = ids[start : start + 4096]
            expected.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    packed = pack_documents(odd_documents, path).toPandas()
    found = [tuple(r)[:5] for r in pack_documents(odd_documents, path).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 4096
        assert (own.offset == own.length.cumsum() - own.length).all()
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 4096)
    assert pack_documents(no_documents, path).count() == 0


def test_best_fit_respects_every_capacity():
    lengths = np.random.default_rng(0).integers(1, 100, 500)
    for capacity in (Capacity(100, 3, None), Capacity(100, 50, 4000), Capacity(100, 4, 5000, (1, 1, 1), "dot")):
        bins, _ = best_fit(lengths, capacity)
        for b in range(bins.max() + 1):
            own = lengths[bins == b]
            assert own.sum() <= 100 and len(own) <= capacity.documents
            assert len(own) == 1 or (own**2).sum() <= capacity.limits[2]
