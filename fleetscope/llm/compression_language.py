"""Language identification by compression.

A text compresses best against a dictionary of text in its own language.
Each language's dictionary is raw text of a bounded sample; a document is
compressed against each of them, piece by piece and whole, and the language
with the smallest total wins.  Only letters count: texts are lower-cased and
everything else becomes one space.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of each language's dictionary.
DICTIONARY_BYTES = 64 << 10
#: Texts sampled for one language and for all together, and the characters taken of each.
LANGUAGE_TEXTS = 96
SAMPLE_TEXTS = 4096
TEXT_CHARS = 3000
#: Bytes compressed at a time, so that a long text leans on the dictionary and not on itself.
PIECE_BYTES = 4096
#: Characters of a text that are cleaned at a time.
STRETCH_CHARS = 1 << 20
#: A language is rejected unless it saves at least this share of the next one's bytes.
NARROW = 0.01
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def only_letters(text: str) -> bytes:
    return NOT_LETTERS.sub(" ", text.lower()).strip().encode()


def sample_texts(labelled: DataFrame) -> dict[str, list[str]]:
    """Stretches of some distinct texts of each language, chosen and placed by hash.

    At most ``LANGUAGE_TEXTS`` a language and ``SAMPLE_TEXTS`` in all, shared
    evenly among languages.
    """
    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = (texts.select("lang", "hash").distinct().withColumn("place", place)
              .where(F.col("place") <= LANGUAGE_TEXTS).orderBy("place", "lang").limit(SAMPLE_TEXTS))
    start = F.pmod("hash", F.greatest(F.length("text") - TEXT_CHARS, F.lit(0)) + 1) + 1
    stretch = F.substring("text", start.cast("int"), F.lit(TEXT_CHARS))
    found: dict[str, list[str]] = {}
    for row in (texts.join(chosen, ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(stretch).alias("text"))
                .orderBy("lang", "hash").collect()):
        found.setdefault(row.lang, []).append(row.text)
    return found


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary for each language of ``labelled`` (lang, text) whose sample holds a letter."""
    samples = {lang: b" ".join(map(only_letters, texts))[:DICTIONARY_BYTES]
               for lang, texts in sample_texts(labelled).items()}
    return {lang: text for lang, text in samples.items() if text.strip()}


def compressors(dictionaries: dict[str, bytes]) -> dict:
    import zstandard as zstd

    made = {}
    for lang, text in dictionaries.items():
        settings = zstd.ZstdCompressionParameters.from_level(
            3, source_size=PIECE_BYTES, dict_size=len(text), strategy=zstd.STRATEGY_GREEDY, min_match=4, search_log=4,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        content = zstd.ZstdCompressionDict(text, dict_type=zstd.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(compression_params=settings)
        made[lang] = zstd.ZstdCompressor(dict_data=content, compression_params=settings)
    return made


def sizes(text: str, made: dict) -> dict[str, int]:
    """Compressed bytes of the whole text in each language; empty for a text without a letter."""
    total = dict.fromkeys(made, 0)
    letters = False
    for at in range(0, len(text), STRETCH_CHARS):
        words = only_letters(text[at:at + STRETCH_CHARS])
        letters = letters or any(map(str.isalpha, words.decode()))
        for start in range(0, len(words), PIECE_BYTES):
            piece = words[start:start + PIECE_BYTES]
            for lang, compressor in made.items():
                total[lang] += len(compressor.compress(piece))
    return total if letters else {}


def judged(size: dict[str, int]) -> tuple[str, float, bool]:
    """The language of the smallest size, how sure it is, and whether it is rejected as too close to the next."""
    if not size:
        return UNKNOWN, 0.0, True
    ranked = sorted(size, key=lambda lang: (size[lang], lang))
    best = size[ranked[0]]
    # Each byte that another language needs more halves its odds.
    score = 1 / sum(2.0 ** max(best - n, -1000) for n in size.values())
    return ranked[0], score, len(ranked) > 1 and size[ranked[1]] - best < NARROW * size[ranked[1]]


def predict(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1) and rejected.

    ``rejected`` marks predictions whose margin over the next language is
    narrow; equal sizes go to the first language in order.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if no
    language was learned.  Repeated rows and null ids stay; other columns are
    ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = compressors(dictionaries)
        for batch in batches:
            found = [judged(sizes(text.as_py() or "", made)) for text in batch.column("text")]
            lang, score, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, rejected boolean")
