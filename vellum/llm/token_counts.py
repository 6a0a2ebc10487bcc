"""Token counts of texts by a tokenizer file, without keeping any token."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from vellum.llm.tables import table
from vellum.llm.text import raw_bytes, slices

TOKENIZER_FILE = "byte_bpe_50k.json"
# Characters from which a text is cut at its next safe place.
LONGEST_PART = 1 << 16
# Characters encoded in one call; the library holds about 100 bytes a token meanwhile.
BATCH = 1 << 19
# Word parts end between a letter and white space, whatever stands around them.
SAFE = regex.compile(r"(?<=\p{L})(?=\s)")


@lru_cache(maxsize=2)
def _tokenizer(content: str) -> Tokenizer:
    # Spark gives a task one core; the library's own threads would take others.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def parts(text: str, longest: int = LONGEST_PART) -> Iterator[str]:
    """``text`` in pieces whose tokens are together those of the whole text.

    Each piece ends at the first safe place after ``longest`` characters; text
    without such a place stays in one piece.
    """
    start = 0
    while len(text) - start > longest and (cut := SAFE.search(text, start + longest)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _batches(texts: Iterable[str], longest: int, size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of all texts in batches of about ``size`` characters, with the row of each."""
    rows, pieces, held = [], [], 0
    for row, text in enumerate(texts):
        for part in parts(text, longest):
            rows.append(row)
            pieces.append(part)
            held += len(part)
            if held >= size:
                yield rows, pieces
                rows, pieces, held = [], [], 0
    if rows:
        yield rows, pieces


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, longest: int = LONGEST_PART,
                 batch: int = BATCH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens > ``limit``).

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library whose word
    parts end where white space follows a letter, as in all byte-level
    encodings. It is read once, where the job is started. No begin, end or
    other token is added; a special token's string inside a text counts as
    that token.

    Null and empty texts have no bytes and no tokens. Very long texts are
    encoded in pieces, so memory depends on the text itself only. Rows that
    share a doc_id are counted one by one; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(content)
        for piece in slices(batches):
            _, offsets = raw_bytes(piece.column("text"))
            tokens = np.zeros(piece.num_rows, dtype=np.int64)
            texts = (text.as_py() or "" for text in piece.column("text"))
            for rows, pieces in _batches(texts, longest, batch):
                encoded = tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
                np.add.at(tokens, rows, [len(e) for e in encoded])
            yield pa.record_batch([piece.column("doc_id"), pa.array(np.diff(offsets)), pa.array(tokens),
                                   pa.array(tokens > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    return count_tokens(table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
