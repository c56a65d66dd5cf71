import os
import random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from coinflow.config import fresh_folder
from coinflow.llm.packing import pack_documents
from coinflow.llm.text_arrays import chunks
from coinflow.llm.token_counts import token_counts
from coinflow.llm.token_ids import TextEncoder
from coinflow.llm.token_store import DirectCodes, read_documents, write_tokens

from .corpus import corpus, empty


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def ids_of(folder, name, text):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(f"{folder}/{name}").encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(folder, name):
    rng = random.Random(3)  # made-up character soup
    texts = ["".join(rng.choices(" abcT'sin\n\té-日01🎉\u00a0.,<|", k=rng.randint(0, 50))) for _ in range(500)]
    with open(f"{folder}/{name}", encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    got = [ids[a:b].tolist() for chunk in chunks(pa.array(texts), 700) for ids, first in [encoder.encode(chunk)]
           for a, b in zip(first[:-1], first[1:])]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert got == want


def test_counts_equal_the_library(spark, folder):
    import sentencepiece
    path = f"{folder}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs, texts = corpus(spark)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(docs, path, limit=100).collect()}
    for i, text in texts.items():
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 100)
    assert token_counts(empty(spark), path).count() == 0


def test_direct_codes_read_any_place():
    ids = np.random.default_rng(1).integers(0, [[200], [70_000], [2**32]], (3, 500)).ravel().astype(np.uint32)
    codes = DirectCodes.from_bytes(DirectCodes.encode(ids).to_bytes())
    places = np.random.default_rng(2).permutation(len(ids))
    assert (codes.take(places) == ids[places]).all() and len(codes) == len(ids)


def test_store_round_trip(spark, folder):
    docs, texts = corpus(spark)
    path = fresh_folder(spark, "tokens")
    write_tokens(docs, f"{folder}/byte_bpe_50k.json", path)
    got, start = {r.doc_id: tuple(r)[1:] for r in read_documents(spark, path).collect()}, 0
    for i in sorted(texts):
        ids = ids_of(folder, "byte_bpe_50k.json", texts[i]) + [2]
        assert got[i] == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packing_keeps_every_token_once(spark, folder):
    docs, texts = corpus(spark)
    rows = pack_documents(docs, f"{folder}/word_bpe_49k.json", length=256).toPandas()
    for i, text in texts.items():
        ids, at = np.array(ids_of(folder, "word_bpe_49k.json", text) + [2], "<u4"), 0
        for r in rows[rows.doc_id == i].sort_values("start").itertuples():
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 256 and own.length.sum() & (own.length.sum() - 1) == 0
    assert pack_documents(empty(spark), f"{folder}/word_bpe_49k.json").count() == 0


def test_packing_keeps_large_ids_next_to_null_ones(spark, folder):
    ids = [1152921504606846977, None, 3]
    docs = spark.createDataFrame([(i, "some words") for i in ids], "doc_id long, text string")
    assert {r.doc_id for r in pack_documents(docs, f"{folder}/word_bpe_49k.json").collect()} == set(ids)
