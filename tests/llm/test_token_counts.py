"""Token counts against encoding each whole text at once.

All texts here are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from vellum.llm import token_counts

TEXTS = [
    (1, "Hello  world, it's 3 o'clock\n\n  now"), (2, None), (3, ""), (4, " \t \n"), (5, "x" * 5000),
    (6, "many words " * 3000), (7, "a<|endoftext|>b <|endoftext|> c"), (8, "日本語 の テキスト、 ünï çödé 🎉 " * 40),
    (9, "one\r\n two  \n\n three 'll we 've " * 50), (1, "again"), (1, "again"),
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_those_of_whole_texts(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7, "own") for i, t in TEXTS],
                                 "doc_id long, text string, n_tokens int, limit string").repartition(3)
    found = token_counts.count_tokens(docs, path, limit=100, longest=20, batch=64)
    expected = []
    for i, text in TEXTS:
        n = len(whole.encode(text or "", add_special_tokens=False))
        expected.append((i, len((text or "").encode()), n, n > 100))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def test_parts_end_after_letters_and_join_to_the_text():
    for _, text in TEXTS:
        pieces = list(token_counts.parts(text or "", 10))
        assert "".join(pieces) == (text or "")
        assert all(p[-1].isalpha() for p in pieces[:-1])
