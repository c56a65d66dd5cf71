"""Alignment of two tokenizers against a plain-Python version over the libraries' own tokens."""
import os
import random
from collections import Counter, defaultdict

import pytest

from coinflow.llm.token_alignment import align_tokens

from .corpus import SCHEMA, corpus, empty


@pytest.fixture(scope="module")
def files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(files, texts):
    """Rows by position of the text, and links by pair of ids."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    # The library's own letters for every byte that UTF-8 uses.
    letter, split = {}, ByteLevel(add_prefix_space=False, use_regex=False)
    for point in [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]:
        letter.update(zip(split.pre_tokenize_str(chr(point))[0][0], chr(point).encode()))

    def spans(ids, pieces):
        at, out = 0, []
        for i, piece in zip(ids, pieces):
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out, b"".join(pieces)

    rows, links = [], []
    for text in texts:
        found, groups = Counter(), []
        whole = (" " + text).encode() if text else b""
        if text:
            e = a.encode(" " + text, add_special_tokens=False)
            x, bytes_a = spans(e.ids, [bytes(letter[c] for c in t) for t in e.tokens])
            ids = b.encode(text)
            y, bytes_b = spans(ids, [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                                     for i in ids for p in [b.id_to_piece(i)]])
        if not text or not bytes_a == bytes_b == whole:
            rows.append((0, 0, 0, ""))
            links.append(found)
            continue
        both = sorted({t[2] for t in x} & {t[2] for t in y})
        i = j = 0
        for end in both:
            own = [[], []]
            while i < len(x) and x[i][2] <= end:
                own[0].append(x[i])
                i += 1
            while j < len(y) and y[j][2] <= end:
                own[1].append(y[j])
                j += 1
            found.update((p[0], q[0]) for p in own[0] for q in own[1] if p[1] < q[2] and q[1] < p[2])
            groups.append("|".join(",".join(str(t[0]) for t in side) for side in own))
        rows.append((len(x), len(y), len(both), ";".join(groups)))
        links.append(found)
    total, best = Counter(), defaultdict(int)
    for found in links:
        total.update(found)
    for (_, q), n in total.items():
        best[q] = max(best[q], n)
    return [(*r[:3], sum(f.values()), r[3], sum(n for p, n in f.items() if total[p] == best[p[1]]),
             sum(n * total[p] for p, n in f.items())) for r, f in zip(rows, links)], total, links


def test_alignment_equals_the_plain_version(spark, files):
    rng = random.Random(4)  # made-up character soup, with the tokenizers' special strings
    _, texts = corpus(spark)
    texts = list(texts.values()) + ["".join(rng.choices(" aabcdT'sin\n\té-日01🎉  .,<|\u0000", k=rng.randint(0, 60))) for _ in range(400)]
    texts += ["a <|endoftext|> b</s> <s>", "▁", "a▁b", " ", "\n", "  x  ", "x ", "same text here"] * 2
    docs = spark.createDataFrame([(i if i % 7 else None, t, None, i, 2, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    rows, pairs = align_tokens(docs, *files, id_col="n")
    want, total, links = plain_alignment(files, texts)
    got = {r.n: tuple(r)[1:] for r in rows.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == want[i], text
    n_texts = Counter(p for found in links for p in found)
    assert {(r.a, r.b): (r.n_texts, r.n_links) for r in pairs.collect()} == {p: (n_texts[p], n) for p, n in total.items()}


def test_empty_table(spark, files):
    rows, pairs = align_tokens(empty(spark), *files)
    assert rows.count() == pairs.count() == 0
