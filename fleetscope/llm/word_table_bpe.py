"""BPE encoding and decoding through a table of distinct words.

The tokenizer lower-cases, drops white space and never merges across it, so a
text's ids are those of its words in order.  Every distinct word of the corpus
is encoded once and its ids are joined back to the texts by position; decoding
joins ids to pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.distinct_words import with_word_values


def load(path: str):
    """The tokenizer, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives a task one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=1)
def encoder(path: str):
    """The tokenizer, once per worker process."""
    return load(path)


@lru_cache(maxsize=1)
def pieces(path: str) -> dict[bytes, bytes]:
    """The pieces by id, once per worker process; the tokenizer is let go."""
    tokenizer = load(path)
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    return {str(i).encode(): (tokenizer.id_to_token(i) or "").encode() + b" " for i in range(size)}


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, ids (decimal, joined by one space) and decoded text.

    ``tokenizer`` is the path of a tokenizers JSON file that drops white space
    and has no decoder, so that decoding joins the pieces by one space.  A
    null, empty or blank text has no tokens and decodes to an empty text.
    Repeated rows and null ids stay; other columns are ignored.
    """

    def encode(words: list[bytes]) -> list[bytes]:
        found = encoder(tokenizer).encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return ["".join([f"{i} " for i in x.ids]).encode() for x in found]

    def write(part: pa.Table, words: Iterator[list[bytes]], ids_of: dict[bytes, bytes]) -> pa.Table:
        piece = pieces(tokenizer).__getitem__
        text_of = {word: b"".join(map(piece, ids.split())) for word, ids in ids_of.items()}
        ids, decoded = [], []
        for some in words:
            ids.append(b"".join(map(ids_of.__getitem__, some))[:-1])
            decoded.append(b"".join(map(text_of.__getitem__, some))[:-1])
        return pa.table({
            "doc_id": part.column("doc_id"),
            "n_tokens": pa.array([x.count(b" ") + 1 if x else 0 for x in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()).cast(pa.string()),
            "decoded": pa.array(decoded, pa.binary()).cast(pa.string())})

    return with_word_values(docs, bytes.split, encode, write,
                            "doc_id long, n_tokens long, ids string, decoded string")
