"""Collocations, languages and hard negatives against plain computations over small rows, odd ones included."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetscope.llm import collocations, compression_language, hard_negatives

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def plain_collocations(docs, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= 80 * f[p[i:i + n]]}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0])
                 for i, x in enumerate(sorted(scored)[:top])]
    return sorted(rows)


#: Invented texts of few words, so that phrases repeat; with odd spaces, control characters and a long text.
def few_words(seed, n):
    rng = np.random.default_rng(seed)
    words = ["new", "York", "CITY", "hall", "a\x01b", "é", "of", " x", "a"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".\n", "\r\n\r\n", " ? ", "\x0b"]
    return "".join(words[min(int(w), 8)] + gaps[g] for w, g in zip(rng.exponential(3, n), rng.integers(0, len(gaps), n)))


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations(spark, top):
    docs = [(few_words(i, 200), ["en", "de", None, "und"][i % 4]) for i in range(40)] + [
        (None, "en"), ("", None), ("\n , ", "fr"), (few_words(99, 20000), "en")] + [("New York City hall", "en")] * 30
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in docs], "text string, lang string, f int, phrase string")
    got = sorted(tuple(r) for r in collocations.collocations(df.repartition(3), least=5, top=top).collect())
    assert got == plain_collocations(docs, 5, top)


def test_collocations_of_nothing(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).count() == 0


#: Invented sentences in the manner of three languages.
STEMS = {"en": "the of and with that house water from this which".split(), "de": "der die und nicht mit haus wasser von ist schön".split(),
         "fr": "le la et avec que maison eau dans être ça".split()}


def sentence(lang, seed, n=40):
    return " ".join(np.random.default_rng(seed).choice(STEMS[lang], n))


def test_languages(spark):
    known = [(sentence(lang, i), lang) for lang in STEMS for i in range(12)] + [
        (None, "en"), ("text", None), ("123", "xx")] + [(sentence("de", 5), "de")] * 50
    learned = compression_language.learn(spark.createDataFrame(known, "text string, lang string"))
    assert set(learned) == set(STEMS)
    texts = [(i, sentence(lang, 1000 + i), lang) for i, lang in enumerate(sorted(STEMS) * 10)] + [
        (100, None, "und"), (101, "", "und"), (102, "12 ½ ² _ !\n", "und"), (103, sentence("fr", 7).upper() + "!!", "fr"),
        (None, sentence("en", 8, 400_000), "en"), (3, sentence("de", 9), "de"), (3, sentence("de", 9), "de")]
    docs = spark.createDataFrame([(*t, 0.5) for t in texts], "doc_id long, text string, lang string, score double")
    got = compression_language.predict(docs.repartition(2), learned).collect()
    assert Counter((r.doc_id, r.lang_pred) for r in got) == Counter((i, lang) for i, _, lang in texts)
    assert all(0 <= r.score <= 1 and r.rejected == (r.lang_pred == "und") for r in got)


def test_narrow_margins_are_rejected():
    assert compression_language.judged({"a": 1000, "b": 1005}) == ("a", pytest.approx(1 / (1 + 2 ** -5)), True)
    assert compression_language.judged({"b": 1000, "a": 1000}) == ("a", 0.5, True)
    assert compression_language.judged({"a": 900, "b": 1000})[::2] == ("a", False)
    assert compression_language.judged({}) == ("und", 0.0, True)


def test_no_language_to_learn(spark):
    none = compression_language.learn(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [tuple(r) for r in compression_language.predict(docs, none).collect()] == [(1, "und", 0.0, True)]


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def plain_negatives(rows, scale=256):
    found = [(i, label, [int(np.floor(scale * float(x))) for x in vector]) for i, label, vector, _ in rows
             if None not in (i, label, vector) and vector and all(x is not None and np.isfinite(x) for x in vector)]
    anchors = {r[0] for r in rows if r[3]}
    out = set()
    for a, label, vector in found:
        if a not in anchors:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in found if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            out |= {(a, p, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits)}
    return out


def test_hard_negatives(spark, monkeypatch):
    """Small blocks and chunks, tied scores, copies of one vector in a third of the rows, unusable rows."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "ZONES_TOGETHER", 4)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 6] + rng.normal(size=5) * 0.3).round(2).tolist(), i % 10 == 0)
            for i in range(240)]
    rows += [(1000 + i, i % 3, [0.5, 0.5, 0.0, 0.0, 0.25], i % 40 == 0) for i in range(120)]
    rows += [(2000, None, [1.0] * 5, True), (2001, 1, None, True), (2002, 1, [1.0, None, 0.0, 0.0, 0.0], True),
             (2003, 1, [float("nan")] * 5, False), (2004, 1, [float("inf")] * 5, False), (None, 1, [1.0] * 5, True),
             (2005, 1, [1.0, 1.0], True), (2006, 2, [3e6] * 5, False), (2007, 7, [1.0] * 5, True), (2008, 1, [], True)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "id long, label int, vector array<float>, anchor boolean, score int")
    got = [tuple(r) for r in hard_negatives.mine(df.repartition(3)).collect()]
    assert len(set(got)) == len(got) > 500 and set(got) == plain_negatives(rows)


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, label int, vector array<float>, anchor boolean")
    assert hard_negatives.mine(empty).count() == 0
