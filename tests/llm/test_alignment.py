"""Token alignment against tokenizers applied to whole texts and plain loops."""

import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.rows import documents, odd_rows
from webtrace.llm import alignment


def plain_tokens(text, a, b, letters):
    """(token number, end) of both tokenizers, or None if one of them changes the text."""
    if not text:
        return None
    sides = []
    a_tokens = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]
    for tokens in (a_tokens, b_tokens):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return None
        at, side = 0, []
        for i, token in tokens:
            at += len(token)
            side.append((i, at))
        sides.append(side)
    return sides


def plain_alignment(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_BPE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_BPE))
    letters = alignment.byte_letters()
    found, pairs = [], Counter()
    for doc_id, text, _ in rows:
        sides = plain_tokens(text, a, b, letters)
        ends = {end: i for i, end in sides[1]} if sides else {}
        links = [(i, ends[end]) for i, end in sides[0] if end in ends] if sides else []
        pairs.update(links)
        found.append((doc_id, sides, links))
    best = {}
    for (_, j), n in pairs.items():
        best[j] = max(n, best.get(j, 0))
    out = []
    for doc_id, sides, links in found:
        if not sides:
            out.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        cuts = sorted({e for _, e in sides[0]} & {e for _, e in sides[1]})
        groups = [([], []) for _ in cuts]
        for side, tokens in enumerate(sides):
            for i, end in tokens:
                groups[bisect_left(cuts, end)][side].append(str(i))
        out.append((doc_id, len(sides[0]), len(sides[1]), len(cuts), len(links), sum(pairs[p] == best[p[1]] for p in links),
                    sum(pairs[p] for p in links), ";".join("|".join(map(",".join, g)) for g in groups)))
    return out


# Made up: special tokens, byte marks, odd white space and look-alike spaces that tokenizers may treat apart.
ODD_TEXTS = ["<|endoftext|> <s> </s> <unk> <0x41>", "a  b   c \n d\t e\n\nf ", "  lead", " ", "   ", "\n", "a▁b here", " x  y\x1c z\x85 w",
             "don't we'll I'M", "ﬁ é 中文文 \U0001f600\U0001f600", "\x00 \x7f", "x" * 3000 + " " * 3000 + "\n" * 50, "Same same Same same"]


def test_alignment_matches_whole_texts(spark):
    rows = odd_rows(30) + [(2000 + k, text, "s") for k, text in enumerate(ODD_TEXTS)]
    found = alignment.align_tokens(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(plain_alignment(rows), key=repr)


def test_links_by_bytes_and_groups():
    a, b = np.array([2, 1, 3, 2]), np.array([1, 2, 1, 4])  # ends 2 3 6 8 and 1 3 4 8
    links = alignment.link(a, b)
    assert list(zip(*map(np.ndarray.tolist, links.overlap))) == [(0, 0, 1), (0, 1, 1), (1, 1, 1), (2, 2, 1), (2, 3, 2), (3, 3, 2)]
    assert list(zip(*map(np.ndarray.tolist, links.ends))) == [(1, 1), (3, 3)]
    assert list(zip(*map(np.ndarray.tolist, links.in_groups()))) == [(i, j) for i in (0, 1) for j in (0, 1)] + [(i, j) for i in (2, 3) for j in (2, 3)]


def test_product_adds_up_rows():
    rng = np.random.default_rng(5)
    left, right = rng.integers(0, 2, (7, 9)), rng.integers(0, 2, (9, 5))

    def csr(m):
        return alignment.Csr(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1], m.shape[1])
    rows, columns, values = alignment.product(csr(left), csr(right))
    dense = np.zeros((7, 5), int)
    dense[rows, columns] = values
    assert (dense == left @ right).all() and (values > 0).all()
    assert (alignment.product(csr(right.T), csr(right.T).transposed())[2] > 0).all()


def test_no_texts(spark):
    assert alignment.align_tokens(documents(spark, [])).collect() == []
    assert [r.groups for r in alignment.align_tokens(documents(spark, [(1, None, "s"), (2, "", "s")])).collect()] == ["", ""]
