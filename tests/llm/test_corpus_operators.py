"""Operators on small odd rows: NULLs, empty texts, ties, repeats, clashing columns and empty tables."""

import datetime as dt
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import ngram_join
from shelfwise.llm.bpe import decode_ids, encode_texts
from shelfwise.llm.decontamination import find_passages
from shelfwise.llm.language_id import identify_languages, train_languages
from shelfwise.llm.language_model import States, count_pairs, pack_repeated, packed_by_bucket, pair_hash, score_texts, train, unpack_repeated
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.ngram_join import link_texts
from shelfwise.llm.quality import adaptive_quality
from shelfwise.llm.revisits import canonical_url, resolve_revisits
from shelfwise.llm.sharding import assign_shards, deal
from shelfwise.llm.substring_dedup import remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, `n` int, ids string"


def sentence(seed: int, words: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    common = "A line that two documents share"
    texts = [None, "", " \n\t", common + "\nmine", "x\n  " + common.upper() + " ", sentence(1), sentence(1), sentence(1) + " end", "é " * 300, "!!!"]
    rows = [(i, t, ["en", None, "fr"][i % 3], None if i == 4 else "web", i, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, *columns):
    return {r[0]: r[1] if len(columns) == 1 else tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_shared_lines_stay_in_the_first_document_only(docs):
    found = by_id(drop_shared_lines(docs, n_lines="n", n_dropped="gone"), "text", "n", "gone")
    assert found[0] == (None, 1, 0) and found[1] == ("", 1, 0)
    assert found[3] == ("A line that two documents share\nmine", 2, 0)
    assert found[4] == ("x", 2, 1)
    assert found[6] == ("", 1, 1)


def test_encoding_equals_the_library_and_decodes(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    encoded = encode_texts(docs, file)
    assert encoded.columns.count("ids") == 1
    for text, ids, decoded in encoded.select("text", "ids", decode_ids(F.col("ids"), file)).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_shards_are_equal_and_one_more_moves_few_rows(spark):
    rows = spark.range(3001).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), F.lit("a").alias("shard"))
    placed = assign_shards(rows, shards=7).toPandas()
    sizes = placed.groupby("shard").slot.agg(["count", "min", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all()
    counts = dict.fromkeys(range(0, 8192, 2), 100)
    where = lambda shards: {(c, r): s for c, a, b, s, _ in deal(counts, shards, 128, 0.1) for r in range(a, b)}
    seven, eight = where(7), where(8)
    assert sum(eight[k] not in (7, s) for k, s in seven.items()) < 0.25 * len(seven)


def test_near_copies_are_linked_through_others(spark):
    words = sentence(3, 200).split()
    edited = lambda *at: " ".join(w + "q" * (i in at) for i, w in enumerate(words))
    texts = {9: edited(), 4: edited(5, 50, 100), 7: edited(5, 50, 100, 150, 190), 5: sentence(4), 6: None, 8: "one two", 3: "One TWO", 2: ""}
    found = by_id(link_texts(spark.createDataFrame([*texts.items()], "doc_id long, text string")), "n_shingles", "component_id")
    assert [found[i][1] for i in (9, 4, 7)] == [4, 4, 4]
    assert found[5] == (37, 5) and found[6] == (0, 6) and found[2] == (0, 2)
    assert found[8] == found[3] == (1, 3)


def groups_by_comparing_all(texts, width, percent):
    """The smallest id of each text's group, from the similarity of every pair."""
    split = {i: t.lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} for i, w in split.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("percent", [80, 85])
def test_long_chains_of_versions_are_one_group(spark, percent):
    draw, words, texts = random.Random(1), sentence(11, 1000).split(), {}
    for version in range(150):
        texts[version] = " ".join(words)
        for at in draw.sample(range(1000), 2):
            words[at] = f"v{version}x{at}"
    texts |= {1000 + i: sentence(100 + i, 300) for i in range(5)}
    found = by_id(link_texts(spark.createDataFrame([*texts.items()], "doc_id long, text string"), percent=percent), "component_id")
    assert found == groups_by_comparing_all(texts, 4, percent)
    assert found[149] == 0


@pytest.mark.parametrize("block", [7, 2000])
def test_pages_built_from_common_blocks_lose_no_link(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    draw = random.Random(4)
    blocks = [[sentence(100 * place + variant, 8) for variant in range(3)] for place in range(10)]
    pages = []
    for _ in range(300):
        words = " ".join(draw.choice(variants) for variants in blocks).split()
        edited = [*words]
        edited[draw.randrange(80)] = sentence(draw.randrange(1 << 30), 1)
        pages += [" ".join(words), " ".join(edited)]
    draw.shuffle(pages)
    texts = dict(enumerate(pages))
    found = by_id(link_texts(spark.createDataFrame([*texts.items()], "doc_id long, text string"), percent=80), "component_id")
    assert found == groups_by_comparing_all(texts, 4, 80)


def test_repeated_rows_and_unknown_ids_keep_their_number(spark):
    text = sentence(12)
    rows = [(3, text), (3, text), (5, text), (5, text + " end"), (None, text), (None, None)]
    found = link_texts(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found)[2:] == [(3, 3), (3, 3), (5, 3), (5, 3)] and len(found) == 6


def test_short_texts_whose_ngrams_crowd_in_one_fragment_are_linked(spark):
    # Of 40,000 texts of ten words, these share no fragment with their first nine words.
    texts = [sentence(seed, 10) for seed in (2270, 2298, 5210, 7049, 8244, 14249, 17251, 21157)]
    rows = [(2 * i + k, t) for i, text in enumerate(texts) for k, t in enumerate((text, text.rsplit(" ", 1)[0]))]
    found = by_id(link_texts(spark.createDataFrame(rows, "doc_id long, text string")), "component_id")
    assert found == {i: i - i % 2 for i in range(16)}


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_passages_are_found_in_any_number_of_blocks(spark, block_bytes):
    passage = sentence(5, 12)
    docs = spark.createDataFrame([(1, f"before {passage.upper()}! after"), (2, None), (3, sentence(6)), (4, "Short item, twice: short ITEM")], "doc_id long, text string").withColumn("earlier", F.lit("kept"))
    items = spark.createDataFrame([(10, passage), (11, "short item"), (None, sentence(6)), (12, None), (13, sentence(7)), (14, passage)], "item_id long, text string")
    passages = find_passages(docs, items, block_bytes=block_bytes)
    assert {r.earlier for r in passages.collect()} == {"kept"}
    found = by_id(passages, "n_words", "n_hit", "items")
    assert found[1] == (14, 12, ["10", "14"])
    assert found[2] == (0, 0, []) and found[3] == (40, 40, []) and found[4] == (5, 4, ["11"])


def test_languages_of_mixed_and_empty_texts(spark):
    # Made-up training rows: two languages with letters of their own.
    rows = [(i, " ".join(["the and of"] * 20) if i % 2 else " ".join(["uno dos que"] * 20), "en" if i % 2 else "es") for i in range(20)]
    train = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(train)
    tested = spark.createDataFrame([(1, "the and the of"), (2, None), (3, "12 !"), (4, "the and of " * 60 + "uno dos que " * 50)], "doc_id long, text string")
    found = by_id(identify_languages(tested, model), "lang_pred", "languages")
    assert found[1][0] == "en" and found[2] == ("und", {}) and found[3] == ("und", {})
    assert found[4][0] == "en" and set(found[4][1]) == {"en", "es"}
    assert by_id(identify_languages(tested, train_languages(train.limit(0))), "lang_pred")[1] == "und"


def test_all_languages_of_a_text_are_found(spark):
    # Made-up languages of three words each.
    words = {"en": "the and of ", "es": "uno dos que ", "fi": "kyll hyv jos ", "pl": "wszy czem prz "}
    model = train_languages(spark.createDataFrame([(i, w * 20, name) for i, (name, w) in enumerate(words.items())], "doc_id long, text string, lang string"))
    tested = {1: words["en"] * 40 + words["es"] * 35 + words["fi"] * 30, 2: "".join(w * 40 for w in words.values()), 3: words["pl"] * 40}
    found = by_id(identify_languages(spark.createDataFrame([*tested.items()], "doc_id long, text string"), model), "languages")
    assert [{*found[i]} for i in (1, 2, 3)] == [{"en", "es", "fi"}, {*words}, {"pl"}]


def test_scores_sum_over_tokens_and_prefer_seen_texts(spark):
    rows = [(i, f"{sentence(i % 3)} {i}", i != 7) for i in range(12)] + [(20, None, False), (21, "unseen words only", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, t boolean")
    found = by_id(score_texts(docs, F.col("t")), "n_tokens", "n_known", "base_score", "score")
    assert found[20][:2] == (1, 1) and found[21][:2] == (4, 1) and found[7][:2] == (42, 41)
    assert found[7][3] > found[7][2] and all(np.isfinite(v[3]) for v in found.values())


def test_token_counts_and_base_scores_match_a_recount(spark):
    texts = ["The cat sat. The cat\tRAN", "the dog", None, "", " \x0b ", "a cat and a dog", "new words here", "the dog", "x" * 300_000 + " cat"]
    learned = [True, True, True, False, True, True, False, None, True]
    docs = spark.createDataFrame([*zip(range(len(texts)), texts, learned)], "doc_id long, text string, t boolean")
    lists = [re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower()) + ["\n"] for t in texts]
    counts = Counter(w for words, t in zip(lists, learned) if t for w in words)
    total = sum(counts.values())
    found = by_id(score_texts(docs, F.col("t")), "n_tokens", "n_known", "train_tokens", "base_score")
    for i, words in enumerate(lists):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i][:3] == (len(words), sum(counts[w] > 0 for w in words), total)
        assert found[i][3] == pytest.approx(base)


def test_counted_pairs_leave_little_to_store_for_each_block():
    draw = np.random.default_rng(3)
    rows, follows = [], Counter()
    for block in range(3):
        # Made-up codes, a tenth of them of rare words.
        contexts, words = np.unique(np.where(draw.random((2, 20_000)) < 0.1, -draw.integers(1, 1 << 62, (2, 20_000)), draw.integers(0, 100, (2, 20_000))), axis=1)
        contexts, words = (codes[np.argsort(pair_hash(contexts, words))] for codes in (contexts, words))
        rows.append(packed_by_bucket(pair_hash(contexts, words), 1, block, contexts=contexts, words=words, customers=np.ones(len(words), np.int64)))
        follows.update(zip(contexts.tolist(), words.tolist()))
    counted = count_pairs(pa.Table.from_batches(rows)).to_pylist()
    assert {(r["context"], r["word"]): r["customers"] for r in counted if r["block"] is None} == {pair: n for pair, n in follows.items() if n > 1}
    places = [r for r in counted if r["block"] is not None]
    assert [r["block"] for r in places] == [0, 1, 2] and sum(r["size"] for r in places) == follows.total()
    assert sum(len(r["places"]) for r in places) < follows.total()


def test_repeated_numbers_are_packed_without_loss():
    for values in ([], [0.3], [1.5, 1e-9, 1.5, -2.0] * 50):
        assert unpack_repeated(pack_repeated(np.array(values)), len(values)).tolist() == values


def test_word_probabilities_of_a_context_sum_to_one(spark, tmp_path):
    draw = np.random.default_rng(5)
    # Negative codes are rare words, which no broadcast table holds.
    codes = [*range(12), *range(-8, 0)]
    text = draw.choice(codes, 4000, p=np.arange(20, 0, -1) / 210).tolist()
    text = [0, *text, 0]
    follows = Counter(zip(text, text[1:]))
    singles = [pair for pair, n in follows.items() if n == 1]
    counted = [(*pair, n) for pair, n in follows.items() if n > 1] + [(c, None, n) for c, n in Counter(c for c, _ in singles).items()] + [(None, w, n) for w, n in Counter(w for _, w in singles).items()]
    words = spark.createDataFrame([*Counter(text[1:]).items()], "code long, n long")
    model = train(spark.createDataFrame(counted, "context long, word long, customers long"), words, str(tmp_path), sweeps=3, discount=0.7, strength=2.0)
    own = dict.fromkeys(singles, 0.3) | {(r.context, r.word): r.own for r in model.pairs.collect()}
    table = model.words.toPandas()
    states = States.of(*(table[c].to_numpy() for c in ("code", "n", "opened", "p")), model.fresh)
    # One word is unknown, as a context and as a word.
    every = np.array([*codes, 99])
    for context in every:
        p = states.probabilities(np.array([own.get((context, w), 0.0) for w in every]), np.full(len(every), context), every, 0.7, 2.0)
        assert p.min() > 0 and p.sum() == pytest.approx(1)


def test_repeated_strings_are_cut_inside_and_across_texts(spark):
    long = sentence(8, 60)[:250]
    texts = {1: f"one {long} 1", 2: f"two {long} 2", 3: sentence(9, 80), 4: None, 5: "a" * 201, 6: "b" * 200, 7: long[:199], 8: sentence(10, 90), 9: sentence(10, 90)}
    found = by_id(remove_repeats(spark.createDataFrame([*texts.items()], "doc_id long, text string")), "kept")
    # The blank on either side is shared, too.
    assert (found[1], found[2]) == (b"one1", b"two2")
    assert found[3] == texts[3].encode() and found[4] == b"" and found[5] == b"" and found[6] == b"b" * 200
    assert found[7] == texts[7].encode() and found[8] == found[9] == b""


def test_quality_thresholds_follow_the_group(spark):
    rows = [(i, sentence(i, 60), "en", "a") for i in range(150)] + [(200, "#%&$ " * 60 + sentence(1, 60), "en", "a"), (201, None, None, None), (202, sentence(3, 60), None, None)]
    found = by_id(adaptive_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "base_failed", "kept")
    assert all(found[i] == (False, True) for i in range(150))
    assert not found[200][1] and found[201] == (True, False) and found[202] == (False, True)


def test_quality_of_a_small_group_follows_its_language(spark):
    plain = [(i, sentence(i, 60), "en", "a") for i in range(30)]
    # Made-up junk from sources of one or two documents, and clean texts beside it.
    noisy = [(100, "#%&$ " * 60 + sentence(1, 60), "en", "b"), (101, sentence(40, 60), "en", "b"), (102, "#%&$ " * 60 + sentence(2, 60), "en", None)]
    schema = "doc_id long, text string, lang string, source string"
    found = by_id(adaptive_quality(spark.createDataFrame(plain + noisy, schema)), "kept")
    assert {i for i, kept in found.items() if not kept} == {100, 102}


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    page, again = "http://Site.example:80", "http://site.example/#part"
    rows = [
        ("r1", "response", page, day(1), 200, {"ETag": '"1"', "Content-Type": "text/html"}, "old"),
        ("r2", "response", page, day(3), 200, {"ETag": '"2"', "Date": "then"}, "new"),
        ("r2", "response", page, day(3), 200, {"ETag": '"2"', "Date": "then"}, "new"),
        ("v1", "revisit", again, day(2), 304, {"etag": 'W/"1"', "Content-Type": "no"}, None),
        ("v2", "revisit", again, day(3, 5), 304, {"DATE": "now"}, None),
        ("v3", "revisit", again, day(4), 304, {"ETag": '"1"'}, None),
        ("v4", "revisit", again, day(1), 304, None, None),
        ("v5", "revisit", None, day(5), 304, None, None),
    ]
    schema = "record_id string, record_type string, url string, captured_at timestamp, status int, headers map<string,string>, content string"
    resolved = resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    found = {r.record_id: r for r in resolved}
    assert len(resolved) == len(found) == 5
    assert (found["v1"].content, found["v1"].headers) == ("old", {"etag": 'W/"1"', "content-type": "text/html"})
    assert (found["v2"].content, found["v2"].headers) == ("new", {"etag": '"2"', "date": "now"})
    assert [found[v].outcome for v in ("v3", "v4", "v5")] == ["changed", "no earlier response", "no earlier response"]


def test_canonical_addresses(spark):
    urls = ["HTTPS://me@A.example.:443?", "http://a.example:8080/B?q=1#x", "no address", None]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()]
    assert found == ["https://a.example/", "http://a.example:8080/B?q=1", "no address", None]


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        drop_shared_lines(none), encode_texts(none, file), assign_shards(none), link_texts(none), adaptive_quality(none),
        find_passages(none, none.select(F.col("doc_id").alias("item_id"), "text")), score_texts(none, F.lit(True)), remove_repeats(none),
    ):
        assert result.count() == 0
