"""Token alignment against the two tokenizer libraries, text by text."""

from __future__ import annotations

import collections
import hashlib
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattflow.llm import token_alignment
from wattflow.llm.tokens import VOCABULARY, _letter_bytes

# Made up for the test: odd blanks, special tokens as text, texts that the pieces cannot give back, copies.
TEXTS = ["The quick brown fox, and the other fox.", "The quick brown fox, and the other fox.", None, "", " ", "  a  b \n\n c ", "\n", "\r\nx\r\n",
         "a<|endoftext|>b <s> </s> <unk>", "déjà vu 世界 🙂", "x  y    z", "under▁score", "tab\tand\x0bmore\x0c", "a\x00b",
         "word" * 300, "é don't", " leading and trailing  ", "long " + " ".join(f"w{i}" for i in range(3000))]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, VOCABULARY))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECES))
    letters, rows, counts = _letter_bytes(), [], collections.Counter()

    def part(i):
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + text).ids] if text else []
        b = [(i, part(i)) for i in two.encode(text)] if text else []
        links, groups = [], []
        if a and b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
            i = j = 0
            while i < len(a):
                left, right = [a[i]], [b[j]]
                while (m := sum(len(x) for _, x in left)) != (n := sum(len(x) for _, x in right)):
                    if m < n:
                        left.append(a[i + len(left)])
                    else:
                        right.append(b[j + len(right)])
                i, j = i + len(left), j + len(right)
                links.append((left[-1][0], right[-1][0]))
                groups.append("|".join(",".join(str(x) for x, _ in side) for side in (left, right)))
        else:
            a = b = []
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    top = collections.Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [(a, b, len(links), len(links), sum(counts[x] == top[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, links, digest in rows]


@pytest.mark.parametrize("part", [0, 1])
def test_measures_equal_those_of_the_libraries(spark, monkeypatch, part):
    texts = TEXTS + ["The same text again and again."] * 40
    docs = spark.createDataFrame([(i, t, b"clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, key binary, copies int")
    if part:                                          # a text with many copies is joined in parts
        monkeypatch.setattr(token_alignment, "LEAST_PART", 7)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.alignment_measures(docs).collect()}
    assert [found[i] for i in range(len(texts))] == expected(texts)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_measures(docs).collect() == []
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert sorted(map(tuple, token_alignment.alignment_measures(docs).collect()), key=str) == [
        (1, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, ""), (None, 0, 0, 0, 0, 0, 0, "")]
