"""Token counts without token ids.

A sentence-piece model that marks spaces never merges a letter with the space
after it, so a text's pieces are those of its pre-tokens: runs of spaces with
what follows up to the next space.  Pieces are counted once per distinct
pre-token of the corpus, joined to each document's pre-token frequencies and
summed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import mul

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetscope.llm.distinct_words import with_word_values

LOOSE_SPACES = re.compile(b"^ |  | $")
SPACED = re.compile(b" +[^ ]*")
#: The model writes spaces as this character, so one that stands in a text is a space to it.
SPACE_MARK = "▁".encode()


def pre_tokens(text: bytes) -> list[bytes]:
    """The parts of a text whose pieces can be counted apart, each without the one space that the model adds."""
    text = text.replace(SPACE_MARK, b" ")
    if LOOSE_SPACES.search(text):
        return [x[1:] for x in SPACED.findall(b" " + text)]
    return text.split(b" ") if text else []


@lru_cache(maxsize=1)
def load(path: str):
    """The model, once per worker process."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(model.get_piece_size())):
        raise ValueError("this model has pieces that reach over a space")
    return model


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens under the sentence-piece file ``model``.

    Null and empty texts have no bytes and no tokens.  Repeated rows and null
    ids stay; other columns are ignored.
    """

    def count(words: list[bytes]) -> list[bytes]:
        ids = load(model).encode([x.decode() for x in words], num_threads=1) if words else []
        # A space with nothing after it is a piece of its own.
        return [str(len(x) if word else 1).encode() for word, x in zip(words, ids)]

    def add_up(part: pa.Table, words: Iterator[list[bytes]], counts: dict[bytes, bytes]) -> pa.Table:
        number = {word: int(n) for word, n in counts.items()}
        frequencies = map(Counter, words)
        return pa.table({
            "doc_id": part.column("doc_id"),
            "n_bytes": pa.array(map(len, part.column("text").to_pylist()), pa.int64()),
            "n_tokens": pa.array([sum(map(mul, map(number.__getitem__, f), f.values())) for f in frequencies],
                                 pa.int64())})

    return with_word_values(docs, pre_tokens, count, add_up, "doc_id long, n_bytes long, n_tokens long")
