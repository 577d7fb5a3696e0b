"""Corpus operators against plain computations over small rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import (byte_cnn, components, histogram_shards, phrase_index, piece_counts, quality_rules,
                            repeated_passages, simhash_groups, site_style_tree, token_files, word_table_bpe)
from fleetscope.session import work_dir

WORD = re.compile("[^\x20\x09-\x0D]+")
PROSE = " ".join(f"w{i % 97}x{i % 13}" for i in range(400))
SHARED = " ".join(f"passage{i}" for i in range(60))
#: Invented texts: null, empty, blank, odd spaces, special tokens, repeats, copies, a long one, non-ASCII characters.
TEXTS = [None, "", " \n\t ", "One two  three\n four ", "a<|endoftext|> b \n <|endoftext|>c", "the end.\nThe end.\nthe end.",
         PROSE, PROSE, "Intro words. " + SHARED + " outro", "Other start " + SHARED, "Été à la mer, ça va? ß 123 　x",
         "er " * 200, PROSE * 12, "x", "I'll say 'tis  fine\r\n\r\nYes!!", "\U0001f600 smile é <s> ▁ end ▁"]


@pytest.fixture(scope="module")
def docs(spark):
    """With extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)]
    schema = "doc_id long, text string, lang string, n_words long"
    return spark.createDataFrame(rows, schema).withColumns({"hits": F.lit(1), "removed": F.lit("x")}).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows."""
    rows = [(None, PROSE), (None, None), (3, PROSE), (3, PROSE), (3, "x y z"), (4, "")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def tokenizer(name):
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(path(name))
    found.no_truncation()
    found.no_padding()
    return found


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_measures(docs):
    got = by_id(quality_rules.quality_verdicts(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed")
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        grams = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        times = Counter(grams)
        hit = {k for j, g in enumerate(grams) if times[g] > 1 for k in range(j, j + 8)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")),
                          len(lines) - len(set(lines)), len(hit), len(words) < 20 or 100 * len(hit) > 30 * len(words)), i


def test_quality_keeps_prose_and_drops_symbols(spark):
    common = "the man of the town and a dog in it is what that was for on to".split()
    clean = [" ".join(np.random.default_rng(i).permutation(common * 8).tolist()) for i in range(20)]
    noisy = " ".join(f"{w}{i}***###" for i, w in enumerate(common * 8))
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*clean, noisy])], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(rows).collect()) == list(range(20))


def test_quality_keeps_languages_without_listed_words(spark):
    """Invented word lists in three languages and without one, and a noisy text in Finnish."""
    english = "the man of the town and a dog in it is what that was for on to".split()
    finnish = "talo on suuri ja vanha mutta koira juoksee metsässä kun aurinko paistaa järven yllä".split()
    russian = "дом стоит на берегу реки и собака бежит по лесу когда светит солнце".split()
    chinese = "房子 很 大 也 很 旧 但是 狗 在 森林 里 跑".split()
    rows = [(10 * k + i, " ".join(np.random.default_rng(i).permutation(words * 12).tolist()), lang)
            for k, (words, lang) in enumerate([(english, "en"), (finnish, "fi"), (russian, "ru"), (chinese, "zh"), (finnish, None)])
            for i in range(10)]
    noisy = (99, " ".join(f"{w}{i}***###" for i, w in enumerate(finnish * 12)), "fi")
    docs = spark.createDataFrame([*rows, noisy], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in quality_rules.keep_good(docs).collect()) == list(range(50))


def test_word_bpe_equals_library(docs):
    model = tokenizer("word_bpe_49k.json")
    got = by_id(word_table_bpe.encode_decode(docs, path("word_bpe_49k.json")), "n_tokens", "ids", "decoded")
    for i, text in enumerate(TEXTS):
        ids = model.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), " ".join(map(str, ids)), model.decode(ids, skip_special_tokens=False)), i


def test_piece_counts_equal_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    got = by_id(piece_counts.count_tokens(docs, path("piece_bpe_32k.model")), "n_bytes", "n_tokens")
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs):
    model = tokenizer("byte_bpe_50k.json")
    folder = f"{work_dir(spark, 'test-tokens')}/files"
    token_files.write_tokens(docs, folder, path("byte_bpe_50k.json"))
    got, start = by_id(token_files.read_tokens(spark, folder), "start", "ids"), 0
    for i, text in enumerate(TEXTS):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert got[i] == (start, ids.tobytes()), i
        start += len(ids)
    block = max(spark.read.parquet(folder).collect(), key=lambda r: r["n_tokens"]).asDict()
    whole = token_files.tokens_between(block, 0, block["n_tokens"])
    assert len(block["rules"]) and len(whole) == block["n_tokens"]
    for a, b in ((0, 1), (5, 90), (block["n_tokens"] - 3, block["n_tokens"])):
        assert token_files.tokens_between(block, a, b).tolist() == whole[a:b].tolist()


def test_token_files_replace_every_pair_that_occurs_twice():
    # Made-up ids: 40 texts without a common pair, and a passage that stands in two of them.
    ids = np.random.default_rng(5).permutation(20_000).astype(np.uint32)
    ids[900:1000] = ids[15_900:16_000]
    last = np.arange(1, 20_001) % 500 == 0
    rules, lengths, symbols, ends = token_files.repair(ids, last, 50_000)
    pairs = [p for p, end in zip(zip(symbols.tolist(), symbols[1:].tolist()), ends.tolist()) if not end]
    assert len(rules) and len(set(pairs)) == len(pairs)
    assert token_files.expanded(symbols, rules, lengths, 50_000).tolist() == ids.tolist()
    assert len(symbols) == 20_000 - 2 * 99 and lengths.max() == 100


def test_repeated_passages(docs):
    got = by_id(repeated_passages.remove_repeats(docs).select("doc_id", "text", "removed.*"), "n_words", "n_removed", "text")
    seen = set()
    for i, text in enumerate(TEXTS):
        words, gone = WORD.findall(text or ""), set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone |= set(range(j, j + 20))
            seen.add(window)
        assert got[i][:2] == (len(words), len(gone)), i
        assert WORD.findall(got[i][2] or "") == [w for j, w in enumerate(words) if j not in gone]


def test_document_landed_twice_keeps_its_text(spark):
    rows = [(3, SHARED), (3, SHARED), (None, PROSE), (None, PROSE), (5, "Start " + SHARED), (5, "Start " + SHARED)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 6):  # copies in one slice, and each in its own
        done = repeated_passages.remove_repeats(docs.repartition(parts)).select("doc_id", "text").collect()
        own = {3: SHARED, None: PROSE, 5: "Start"}
        assert sorted((r["doc_id"] or 0, r["text"].strip()) for r in done) == sorted((i or 0, own[i]) for i, _ in rows)


def test_benchmark_passages(spark, docs, monkeypatch):
    items = [("b1", SHARED), ("b2", " ".join(SHARED.split()[5:20])), ("b3", "MER, ça"), ("b4", None), ("b5", "?!"),
             ("b6", "not in any text of this table at all, never"), (None, "smile")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word, low = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {i: i + 32 for i in range(65, 91)}
    phrases = defaultdict(set)
    for item, text in items:
        words = word.findall((text or "").translate(low))
        for j in range(max(1, len(words) - 9) if words else 0):
            phrases[tuple(words[j:j + 10])] |= {item} - {None}
    for size in (phrase_index.BLOCK_BYTES, 100):  # at once, and in several blocks of items
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", size)
        got = by_id(phrase_index.find_passages(docs, benchmark, keep_text=True), "hits", "text")
        for i, text in enumerate(TEXTS):
            words, hit, named = word.findall((text or "").translate(low)), set(), set()
            for phrase, owners in phrases.items():
                for j in range(len(words) - len(phrase) + 1):
                    if tuple(words[j:j + len(phrase)]) == phrase:
                        hit |= set(range(j, j + len(phrase)))
                        named |= owners
            spans = [(s["start"], s["stop"]) for s in got[i][0]["spans"]]
            assert {k for a, b in spans for k in range(a, b)} == hit and got[i][0]["items"] == sorted(named), i
            left = word.findall((got[i][1] or "").translate(low))
            assert left == [w for j, w in enumerate(words) if j not in hit]


def test_simhash_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 150, dtype=np.int64)
    near = [int(x) ^ int(sum(1 << int(b) for b in rng.choice(63, k, replace=False))) for x in base for k in (1, 4, 5)]
    prints = sorted({*map(int, base), *near, 0, -1, -2**63})
    got = {tuple(r) for r in simhash_groups.linked(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()}
    assert got == {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}


def test_simhash_groups(docs):
    got = by_id(simhash_groups.near_duplicate_groups(docs), "fingerprint", "component_id")
    assert got[0] == got[1] == got[2] == (0, 0) and got[6] == got[7] and got[7][1] == 6
    assert all(got[i][0] & (2**64 - 1) == simhash_groups.simhash((t or "").encode(), 4) for i, t in enumerate(TEXTS))
    assert {r["doc_id"] for r in simhash_groups.keep_one_per_group(docs).collect()} == {c for _, c in got.values()}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (129, 300)]
    got = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 130), 300]}}


def test_classifier_on_held_out_texts():
    rng = np.random.default_rng(1)
    words = ["stone", "river", "cloud", "green", "walks", "under"]
    good = [(" ".join(rng.choice(words, 60)) + ". ").encode() for _ in range(120)]
    bad = [("*** ".join(rng.choice(words, 60)) + "### ").encode() for _ in range(120)]
    labels = np.repeat([1, 0], 80)
    network = byte_cnn.train(good[:80] + bad[:80], labels)
    right = np.append(byte_cnn.score(network, good[80:]) >= 0.5, byte_cnn.score(network, bad[80:]) < 0.5)
    assert right.mean() >= 0.95
    both = byte_cnn.score(network, [None, b"", good[0] * 50])
    assert both[0] == both[1] and ((0 <= both) & (both <= 1)).all()
    with pytest.raises(ValueError):
        byte_cnn.train(good[:5], np.ones(5, int))


def test_classifier_learns_from_long_texts(spark):
    """Invented texts, all longer than a sample, some landed twice."""
    rows = [(i, ("a plain text of words " if i % 2 else "$$ ## %% ** || ") * 3000) for i in range(12)] + [(3, "again")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)], "doc_id long, quality int")
    texts, marks = byte_cnn.training_sample(docs, labels, "quality")
    assert sorted(marks) == [0] * 6 + [1] * 6 and max(map(len, texts)) == byte_cnn.SAMPLE_BYTES
    assert all((b"plain" in t or t == b"again") == bool(m) for t, m in zip(texts, marks))


def test_histogram_shards(spark):
    sizes = [(i * 7, int(s)) for i, s in enumerate(np.random.default_rng(2).integers(16, 4000, 3000))]
    rows = spark.createDataFrame([*sizes, (None, 50), (7, 10), (7, None)], "doc_id long, size long").withColumn("slot", F.lit(1))
    shards = defaultdict(list)
    for r in histogram_shards.histogram_shards(rows, 9).collect():
        shards[r["shard"]].append(r)
    sums = [sum(r["size"] or 0 for r in shards[i]) for i in range(9)]
    assert max(sums) - min(sums) <= 2 * 4000
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    ends = [(min(r["doc_id"] or 0 for r in shards[i]), max(r["doc_id"] or 0 for r in shards[i])) for i in range(9)]
    assert all(a[1] < b[0] for a, b in zip(ends, ends[1:]))


def test_shards_part_rows_of_one_key(spark, monkeypatch):
    """Half of the rows have no id and are all the same; other columns have the names that the operator uses."""
    monkeypatch.setattr(histogram_shards, "PART_BYTES", 5000)
    rows = spark.range(4000).select(
        F.expr("if(id % 2 = 0, null, id)").alias("doc_id"), F.lit(100).alias("size"), F.lit("k").alias("key"),
        F.lit("t").alias("tie"), F.lit("r").alias("row"), F.lit("p").alias("part"), F.lit(0).alias("shard"),
        F.create_map(F.lit("a"), F.lit(1)).alias("meta.data"))
    placed = histogram_shards.histogram_shards(rows, 4)
    assert placed.columns == ["doc_id", "size", "key", "tie", "row", "part", "meta.data", "shard", "slot"]
    got = placed.collect()
    shards = [sorted(r["slot"] for r in got if r["shard"] == i) for i in range(4)]
    assert all(abs(len(s) - 1000) <= 2 and s == list(range(len(s))) for s in shards)
    assert sorted(r["doc_id"] or 0 for r in got) == sorted(i if i % 2 else 0 for i in range(4000))
    assert {r["meta.data"]["a"] for r in got} == {1} and {r["row"] for r in got} == {"r"}


def test_shards_hold_whole_documents(spark, sf001):
    from fleetscope.llm import queries

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sharded = queries.sharded_documents(spark, sf001)
    assert sharded.select(docs.columns).exceptAll(docs).count() == 0 and sharded.count() == docs.count()
    # The checksum is taken from the rows in the shards: above the exchange, not before it.
    plan = queries.shard_places(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("crc32(") < plan.index("Window")


def test_shards_of_very_long_documents(spark):
    """Invented texts of one source, every fiftieth of 2 MB."""
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"), F.expr(
        "repeat(concat('t', id % 10), if(id % 50 = 7, 1000000, 100))").alias("text"))
    placed = histogram_shards.histogram_shards(rows, 4, size=F.octet_length("text"))
    got = placed.select("doc_id", "shard", F.length("text").alias("n"), F.sha2("text", 256).alias("sha")).collect()
    want = {r["doc_id"]: r["sha"] for r in rows.select("doc_id", F.sha2("text", 256).alias("sha")).collect()}
    sums = Counter()
    for r in got:
        sums[r["shard"]] += r["n"]
    assert {r["doc_id"]: r["sha"] for r in got} == want and len(got) == 400
    assert max(sums.values()) - min(sums.values()) <= 2 * 2_000_000


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>x('<p>')</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
            "<article><h1>A &amp; B</h1><p><b>One\n two<br><p>Three &lt;4&gt;</p><aside>See also</aside></article>"
            "<div id='comments'><p>First!</p></div><footer>&copy; me</footer>")
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://a.example/2", "just text")]
    # A site without declared parts: one box is the same on all of its pages.
    rows += [(10 + i, f"https://b.example/{i}", f"<div class=x>Welcome here</div><div class=y><p>Story {i} of b</p></div>")
             for i in range(12)]
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\nOne two\nThree <4>" and got[2] == "" and got[3] == "just text"
    assert [got[10 + i] for i in range(12)] == [f"Story {i} of b" for i in range(12)]


def test_repeated_boxes_in_articles(spark):
    """Invented sites: one repeats a box inside main on every page, the other shows two articles on many pages."""
    rows = [(i, f"https://c.example/{i}", f"<main><div class=box>Call us now</div><div class=y><p>Story {i}</p></div></main>")
            for i in range(12)]
    rows += [(20 + i, f"https://d.example/{i}", f"<article><h1>Tale {i // 15}</h1><p>Text {i // 15}</p></article>")
             for i in range(30)]
    # A site that numbers its pages in a class of the body.
    rows += [(60 + i, f"https://e.example/{i}", f"<body class='single postid-{i}'><div class=box>Call us now</div>"
              f"<div class=y><p>Story {i} of e</p></div></body>") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in site_style_tree.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    assert [got[i] for i in range(12)] == [f"Story {i}" for i in range(12)]
    assert [got[60 + i] for i in range(12)] == [f"Story {i} of e" for i in range(12)]
    assert [got[20 + i] for i in range(30)] == [f"Tale {i // 15}\nText {i // 15}" for i in range(30)]


def test_boilerplate_names_never_cost_the_article():
    def text(html):
        return "\n".join(text for _, _, text in site_style_tree.Page(html).blocks)

    nav, story = "<nav>Home</nav>", "<p>A story of some length, told in full.</p>"
    told = "A story of some length, told in full."
    for page in (f"<main class='has-sidebar'>{story}</main>", f"<div class='content no-sidebar'>{story}</div>",
                 f"<form id=aspnetForm>{nav}<div>{story}</div></form><footer>(c)</footer>",
                 f"<form><article>{story}</article></form>", f"<article><form>{story}</form></article>",
                 f"<div class=search><main>{story}</main></div><div class=related><article>Else</article></div>",
                 f"<main class=banner>{story}</main><form>Your name</form><div class='box comments'>First!</div>"):
        assert text(nav + page) == told, page
    titled = "<article><h2 id='related-work'>Related</h2><h2 id=search>Search</h2><section id='search'>Methods</section>"
    assert text(titled + "<div id=comments>First!</div></article>") == "Related\nSearch\nMethods"


def test_odd_ids_and_empty_tables(spark, odd):
    benchmark = spark.createDataFrame([("b", PROSE)], "item_id string, text string")
    network = byte_cnn.train([], np.zeros(0, int))
    folder = work_dir(spark, "test-odd")
    operators = {
        "quality": quality_rules.quality_verdicts, "groups": simhash_groups.near_duplicate_groups,
        "passages": repeated_passages.remove_repeats, "hits": lambda d: phrase_index.find_passages(d, benchmark),
        "bpe": lambda d: word_table_bpe.encode_decode(d, path("word_bpe_49k.json")),
        "pieces": lambda d: piece_counts.count_tokens(d, path("piece_bpe_32k.model")),
        "scores": lambda d: byte_cnn.scored(d, network),
        "shards": lambda d: histogram_shards.histogram_shards(d.withColumn("size", F.length("text")), 3),
    }
    for name, operator in operators.items():
        assert operator(odd).count() == 6, name
        assert operator(odd.limit(0)).count() == 0, name
    for i, rows in enumerate((odd, odd.limit(0))):
        token_files.write_tokens(rows, f"{folder}/{i}", path("byte_bpe_50k.json"))
        assert token_files.read_tokens(spark, f"{folder}/{i}").count() == (6, 0)[i]


def test_digests_over_the_landed_documents(spark, sf001):
    """The query functions over a whole table, for the figures that a few lines of Python can state."""
    from fleetscope.llm import queries

    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    places = queries.shard_places(spark, sf001).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in places} == {
        i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    seen, kept = set(), {}
    for i in sorted(texts):
        words, gone = texts[i].split(), set()
        for j in range(len(words) - 19):
            window = tuple(words[j:j + 20])
            if window in seen:
                gone |= set(range(j, j + 20))
            seen.add(window)
        kept[i] = hashlib.sha256(b" ".join([w for j, w in enumerate(words) if j not in gone])).hexdigest()
    assert by_id(queries.repeated_passages_removed(spark, sf001), "kept_sha256") == {i: (k,) for i, k in kept.items()}


def test_pipeline(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert 0.7 * docs.count() < out.count() < docs.count() and out.columns == ["doc_id", "n_tokens", "ids", "decoded"]


def test_pipeline_passes_other_columns_on(spark, tmp_path):
    """Names that the operators use themselves, and a map, over invented documents."""
    import corpus_pipeline

    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    texts[1] += " " + SHARED
    texts[2] = "Start " + SHARED + " " + texts[2]
    texts[3] += " " + " ".join(f"exam{i}" for i in range(15))
    docs = spark.createDataFrame([(i, t, "xx", i, i + 1, [i], "h", "r", {"k": i}, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, crc int, doc int, runs array<int>, hits string, "
                                 "removed string, `a map` map<string,int>, n_chars long")
    spark.createDataFrame([("b", " ".join(f"exam{i}" for i in range(15)))], "item_id string, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert [(*r[3:8], r["a map"]) for _, r in sorted(rows.items())] == [(i, i + 1, [i], "h", "r", {"k": i}) for i in range(6)]
    assert "passage5" in rows[1]["text"] and "passage5" not in rows[2]["text"] and "exam3" not in rows[3]["text"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
