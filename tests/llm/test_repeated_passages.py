"""Removal of repeated passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from slopefit.llm.repeated_passages import remove_repeated_passages, word_codes

DOCS = "doc_id long, text string, spans string"


def expected(rows: list[tuple], size: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    split = [(i, [w for w in (text or "").encode().split()]) for i, text, _ in rows]
    for i, words in split:
        for at in range(len(words) - size + 1) if i is not None else ():
            run = tuple(words[at : at + size])
            first[run] = min(first.get(run, i), i)
    found = []
    for i, words in split:
        gone = set()
        for at in range(len(words) - size + 1) if i is not None else ():
            if first[tuple(words[at : at + size])] < i:
                gone |= set(range(at, at + size))
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        found.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def documents(seed: int) -> list[tuple]:
    """Made-up texts: shared passages in a small vocabulary, copies, near copies, odd white space and a text of one repeated word."""
    rng = random.Random(seed)

    def text(n: int) -> str:
        return "".join(rng.choice(["a", "b", "né", "Né"]) + rng.choice([" ", "\n", "  ", "\t", "\x0b"]) for _ in range(n))

    shared = [text(n) for n in (4, 7, 20, 150)]
    rows = [(i * 3, " ".join(rng.choice([text(rng.randrange(9)), *shared]) for _ in range(rng.randrange(6))), "x") for i in range(60)]
    rows += [(1000 + i, rows[5][1], "copy") for i in range(30)] + [(-i, rows[7][1] + f" {i} " + shared[3], "near") for i in range(1, 30)]
    rows += [(500, "la " * 300, "x"), (501, "la " * 200, "x"), (502, None, "x"), (503, "", "x"), (504, "\x1c ", "x"), (505, shared[3].replace(" ", " "), "x")]
    rows += [(3, shared[3], "same id"), (3, shared[3], "same row"), (3, shared[3], "same row"), (None, shared[3], "x")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("size, bits", [(6, 64), (13, 14)])
def test_equals_brute_force(spark, size, bits):
    """The second case starts with hashes so short that different passages collide."""
    rows = documents(size)
    found = remove_repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5), size, bits).collect()
    assert sorted((tuple(r)[:4] for r in found), key=str) == expected(rows, size)
    texts = {}
    for i, text, _ in rows:
        texts.setdefault(i, []).append((text or "").encode().split())
    for r in found:
        for start, end, source, at in r["spans"]:
            here = [words[start:end] for words in texts[r["doc_id"]]]
            assert any(words[at : at + end - start] in here for words in texts[source])
            assert source < r["doc_id"]


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_word_codes_over_pieces():
    """A text longer than a piece, with a word longer than one, hashes like its words alone."""
    texts = [b"x" * 3_000_000 + b" ab " + b"cd " * 500_000, b"", b"ab cd"]
    codes, offsets = word_codes(texts)
    assert offsets.tolist() == [0, 500_002, 500_002, 500_004]
    assert codes[1] == codes[-2] and (codes[2:500_002] == codes[-1]).all() and len(np.unique(codes)) == 3
