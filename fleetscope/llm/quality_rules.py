"""Quality rules for texts: base rules on repetition, then divergence from what a language looks like.

A text is described by two histograms: its characters by class, and its words
by the commonest words of a language.  Summed over the corpus they also give
each language's own.  A text is kept if, for the language nearest to it, both
lie within a Jensen-Shannon distance; texts too short for a histogram to mean
anything skip that comparison.  A language whose common words aren't listed has
only its characters to be compared with.

Texts are read once.  All measures are built-in expressions over one row, so
only the small table of measures is written, summed and judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.texts import NO_ID, SPACE_CHARS, SPACE_PATTERN, plain_id, staged

#: The commonest words of each language, from general knowledge.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "was", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})
#: Capitals, digits, marks, symbols: what is not of the class is cut, the rest counted.
CLASSES = ["\\P{Lu}+", "[^0-9]+", "[^.,;:!?'\"()-]+", "[^#*$%&|<>]+"]

WINDOW = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Words from which on the character and the word histogram are compared, and the distances allowed.
MIN_CHAR_WORDS, MIN_COMMON_WORDS = 50, 100
MAX_CHAR_DISTANCE, MAX_WORD_DISTANCE = 0.3, 0.25


def spark_hash(word: str) -> int:
    """What Spark's xxhash64 gives for a string."""
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(word.encode(), 42)
    return value - 2**64 if value >= 2**63 else value


def text_measures(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc, crc (see ``texts.keyed``), lang and the measures that the rules need.

    ``chars`` counts small letters, white space, capitals, digits, marks,
    symbols and other characters; ``common`` counts each of ``WORDS``.  Each
    step is a projection of its own, so no costly expression is computed
    twice.  Words and windows are compared by 64-bit hashes.
    """
    text, words = F.col("text"), F.col("words")
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    out = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), lang.alias("lang"),
                      F.coalesce("text", F.lit("")).alias("text"))
    out = out.select(
        "doc", F.crc32(text.cast("binary")).alias("crc"), "lang",
        F.when(trimmed != "", F.split(trimmed, SPACE_PATTERN)).otherwise(F.array().cast("array<string>")).alias("words"),
        F.length(text).cast("long").alias("n_chars"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).alias("blanks"),
        F.regexp_replace(text, "[\\p{Ll} ]+", "").alias("rest"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))

    rest, lines = F.col("rest"), F.col("lines")
    spaces = F.col("blanks") + F.length(rest) - F.length(F.regexp_replace(rest, SPACE_PATTERN, ""))
    out = out.select("doc", "crc", "lang", "n_chars", F.length(rest).alias("n_rest"), "blanks", spaces.alias("spaces"),
                     (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                     F.array(*[F.length(F.regexp_replace(rest, c, "")) for c in CLASSES]).alias("classes"),
                     F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    fours = F.col("fours")
    out = out.withColumn("fours", F.transform(words, lambda h, i: F.xxhash64(
        h, F.get(words, i + 1), F.get(words, i + 2), F.get(words, i + 3))))
    # A text without a repeated window of half the length has none of the full length.
    eights = F.when(F.size(F.array_distinct(fours)) < F.size(fours), F.slice(
        F.transform(fours, lambda h, i: F.struct(F.xxhash64(h, F.get(fours, i + 4)).alias("h"), i.alias("i"))),
        F.lit(1), F.greatest(F.size(fours) - (WINDOW - 1), F.lit(0))))
    codes = [spark_hash(w) for w in WORDS]
    listed = F.filter(words, lambda h: h.isin(codes))
    n_chars, blanks, classes = F.col("n_chars"), F.col("blanks"), F.col("classes")
    others = n_chars - F.col("spaces") - (n_chars - F.col("n_rest") - blanks) - sum((classes[i] for i in range(1, 4)),
                                                                                   classes[0])
    out = out.select(
        "doc", "crc", "lang", F.size(words).cast("long").alias("n_words"),
        (n_chars - F.col("spaces")).alias("word_chars"), classes[3].cast("long").alias("n_symbols"), "n_dup_lines",
        F.concat(F.array(n_chars - F.col("n_rest") - blanks, F.col("spaces").cast("long")), classes,
                 F.array(others)).alias("chars"),
        listed.alias("listed"), F.sort_array(eights).alias("eights"))

    eights, listed, at = F.col("eights"), F.col("listed"), F.col("at")
    same = F.filter(eights, lambda x, i: (x["h"] == F.get(eights, i - 1)["h"]) | (x["h"] == F.get(eights, i + 1)["h"]))
    out = out.withColumns({
        "common": F.array(*[F.size(listed) - F.size(F.array_remove(listed, c)) for c in codes]),
        "at": F.sort_array(F.transform(same, lambda x: x["i"]))})
    covered = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")
    return out.withColumn("n_repeat_words", repeated).drop("listed", "eights", "at")


def language_references(measures: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per language, the shares of its character classes and common words over all its texts.

    Languages that ``COMMON_WORDS`` lacks have no shares of words.
    """
    sums = measures.where(F.col("lang").isNotNull()).groupBy("lang").agg(
        F.sum("n_words"), F.array(*[F.sum(F.col("chars")[i]) for i in range(7)]),
        F.array(*[F.sum(F.col("common")[i]) for i in range(len(WORDS))]))
    out = {}
    for lang, n_words, chars, common in sums.collect():
        if n_words:
            shares = [common[WORDS.index(w)] / n_words for w in COMMON_WORDS.get(lang, [])]
            out[lang] = ([c / sum(chars) for c in chars], [*shares, 1 - sum(shares)] if shares else [])
    return out


def distance(counts: Column, total: Column, reference: list[float] | Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of counts over ``total`` from shares that sum to 1."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    reference = reference if isinstance(reference, Column) else F.lit(reference)
    terms = F.zip_with(counts, reference, lambda c, q: part(c / total, q) + part(q, c / total))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2))


def judged(measures: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """``measures`` with base_failed, char_distance, word_distance and the verdict ``kept``.

    The distances are those to the language with the nearest common words.  A
    text in a language without listed words has only a char_distance, to that
    language; one that names no language has only a char_distance too.
    Distances are null, and don't count, for texts too short or without any
    reference.
    """
    n, chars = F.col("n_words"), F.col("chars")
    n_chars = F.aggregate(chars, F.lit(0).cast("long"), lambda a, x: a + x)
    unlisted = {lang: char_shares for lang, (char_shares, word_shares) in references.items() if not word_shares}
    listed = {lang: shares for lang, shares in references.items() if lang not in unlisted}
    near = []
    for lang, (char_shares, word_shares) in sorted(listed.items()):
        own = [F.col("common")[WORDS.index(w)] for w in COMMON_WORDS[lang]]
        counts = F.array(*own, n - sum(own[1:], own[0]))
        near.append(F.struct(distance(counts, n, word_shares).alias("word"),
                             distance(chars, n_chars, char_shares).alias("char")))
    none = F.lit(None).cast("double")
    best = F.when(n >= MIN_CHAR_WORDS, F.array_min(F.array(*near))) if near else F.struct(none.alias("word"),
                                                                                         none.alias("char"))
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    out = measures.withColumns({"best": best, "base_failed": failed})
    char = F.col("best")["char"]
    if unlisted:
        own = F.create_map(*[x for lang, shares in sorted(unlisted.items()) for x in (F.lit(lang), F.lit(shares))])
        char = F.when(F.col("lang").isin(list(unlisted)), F.when(
            n >= MIN_CHAR_WORDS, distance(chars, n_chars, own[F.col("lang")]))).otherwise(char)
    known = F.col("lang").isin(list(listed))
    out = out.withColumns({"char_distance": char,
                           "word_distance": F.when(known & (n >= MIN_COMMON_WORDS), F.col("best")["word"])})
    kept = (~F.col("base_failed") & F.coalesce(F.col("char_distance") <= MAX_CHAR_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return out.withColumn("kept", kept).drop("best")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the measures and the verdict.

    n_words, word_chars, n_symbols (characters of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in
    windows of 8 words that the text has twice or more), base_failed (fewer
    than 20 words, or over 30 per cent of them repeated), char_distance,
    word_distance and kept.  Null and blank texts have no words and fail.
    Repeated rows and null ids stay; other columns are ignored, but for
    ``lang``, which tells whose reference a text adds to.
    """
    measures = staged(text_measures(docs), "quality")
    out = judged(measures, language_references(measures))
    return out.select(plain_id().alias("doc_id"), "crc", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "n_repeat_words", "base_failed", "char_distance", "word_distance", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, as they are."""
    kept = quality_verdicts(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("crc").alias("kept_crc"))
    crc = F.crc32(F.coalesce(docs["text"], F.lit("")).cast("binary"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (crc == kept["kept_crc"]), "left_semi")
