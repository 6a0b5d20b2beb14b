"""Corpus operators against plain versions of what they compute. All texts are made up for these tests."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from herdlake.llm import chat, components, language, neighbours, packing, quality, sharding, simhash, token_counts, transducer, urls

DOCS = "doc_id long, text string, lang string, source string, n_tokens long"
R = random.Random(7)
PARTS = ["a", "b", "th", "e", " ", " ", "  ", "in", "er", "\n", "the", "é", "=", "-", "0", "'s", "'", "S", "日", "😀", ".", "\t", "\x85", "\x1c"]
ODD = [None, "", " ", "a", " a", "a ", "\n", "x" * 3000, "ab" * 2000, " " * 300, "a" + " " * 77 + "b\n\n\n c", "<|endoftext|> <s> x<|endoftext|>",
       "ΑΣΣ ΟΔΟΣ İ", "e\u0301 \u0301x", "日本語 😀😀", "\t\tif x:\r\n", "the\x00the", "same text here", "same text here"]
ODD += ["".join(R.choice(PARTS) for _ in range(R.randint(1, 80))) for _ in range(300)]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(n, t, None, None, -1) for n, t in enumerate(ODD)], DOCS).repartition(3).cache()


def rows(frame, *keys):
    return sorted(frame.collect(), key=lambda r: tuple(str(r[k]) for k in keys))


def test_token_counts_equal_the_library(spark, odd):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, path).collect()}
    assert got == {n: len(library.encode(t or "")) for n, t in enumerate(ODD)}
    assert token_counts.count_tokens(odd.limit(0), path).count() == 0


def test_codec_equals_the_library(spark, odd):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in transducer.encode_decode(odd, path).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.encoded.ids, "<u4").tolist() == ids
        assert row.encoded.decoded == library.decode(ids, skip_special_tokens=False)


def test_transducer_streams_long_words():
    codec = transducer.codec(vocabulary("word_bpe_49k.json"))
    word = "".join(R.choice("etaoinshrdlu") for _ in range(3 * codec.transducer.ahead)).encode()
    symbols = [*map(codec.inner.__getitem__, word[:-1]), codec.final[word[-1]]]
    assert list(codec.transducer.run(symbols)) == codec.transducer.merged(symbols[:])


def test_packing_keeps_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs, sequences = {}, {}
    for r in packing.pack(odd, path, size=64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        docs.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert len(docs) == len(ODD)
    for key, pieces in docs.items():
        whole = library.encode(ODD[key] or "", add_special_tokens=False).ids + [0]
        assert [i for _, ids, _ in sorted(pieces) for i in ids] == whole
        assert {total for *_, total in pieces} == {len(whole)}
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert 0 < at <= 64


def test_cuts_cost_the_least():
    places, penalty, size = np.array([2, 3, 5, 8, 9, 12, 14]), np.array([8, 0, 3, 0, 8, 3, 0]), 6

    def cost(cuts):
        ends = [0, *places[list(cuts)]]
        return sum(size - b + a for a, b in zip(ends, ends[1:])) + sum(penalty[list(cuts)])

    ways = [(*c, 6) for n in range(7) for c in combinations(range(6), n)]
    ways = [w for w in ways if max(np.diff([0, *places[list(w)]])) <= size]
    chosen = packing.choose_cuts(places, penalty, size)
    assert cost(np.searchsorted(places, chosen)) == min(map(cost, ways))


def plain_measures(text):
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures(spark, odd):
    repeated = "one two three four five six seven eight nine\n" * 3
    more = spark.createDataFrame([(9999, repeated, None, None, 0)], DOCS)
    for r in quality.judge(odd.union(more), ["doc_id"]).collect():
        assert r[1:6] == plain_measures(repeated if r.doc_id == 9999 else ODD[r.doc_id] or "")


def prose(words, seed):
    random_words = random.Random(seed)
    return " ".join("".join(random_words.choice("abcdefgh") for _ in range(5)) for _ in range(words))


def test_common_lines_reject_depleted_documents_but_not_copies(spark):
    notice = "\n".join(prose(12, f"notice {n}") for n in range(4))
    hollow = [(n, notice + "\n" + prose(4, n), "en", "host", 0) for n in range(10)]
    whole = [(100 + n, notice + "\n" + "\n".join(prose(30, f"{n} {m}") for m in range(4)), "en", "host", 0) for n in range(90)]
    copies = [(200 + n, "\n".join(prose(15, f"copy {m}") for m in range(6)) + (f" {n}" if n % 2 else ""), "en", None, 0) for n in range(60)]
    docs = spark.createDataFrame(hollow + whole + copies, DOCS)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {n for n in range(100, 190)} | {n for n in range(200, 260)}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_common_lines_are_found_beside_a_large_group_of_copies(spark):
    notice = "\n".join(prose(12, f"notice {n}") for n in range(4))
    copied = notice + "\n" + "\n".join(prose(30, f"copied {m}") for m in range(4))
    copies = [(n, copied, "en", "host", 0) for n in range(300)]
    whole = [(1000 + n, notice + "\n" + "\n".join(prose(30, f"{n} {m}") for m in range(4)), "en", "host", 0) for n in range(60)]
    hollow = [(2000 + n, notice + "\n" + prose(4, n), "en", "host", 0) for n in range(10)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(copies + whole + hollow, DOCS)).collect()}
    assert kept == {*range(300), *range(1000, 1060)}


@pytest.mark.parametrize("own_words", [4, 20, 60])
def test_one_of_many_hollow_pages_stays(spark, own_words):
    template = "\n".join(prose(12, f"template {n}") for n in range(15))
    pages = [(n, template + "\n" + prose(own_words, n), "en", "host", 0) for n in range(200)]
    assert quality.keep_good(spark.createDataFrame(pages, DOCS)).count() == 1


def test_languages_are_told_apart(spark):
    syllables = {"xx": "ka lo mi ta ru".split(), "yy": "schen gert wolf ung".split(), "zz": "ção ñu éa ès".split()}

    def text(lang, n):
        return " ".join("".join(R.choice(syllables[lang]) for _ in range(R.randint(1, 4))) for _ in range(n))

    docs = spark.createDataFrame([(n, text(lang, R.randint(3, 60)), lang, None, 0) for n, lang in enumerate([*syllables] * 60)], DOCS)
    model = language.fit(docs.where("doc_id < 120").union(spark.createDataFrame([(0, None, "xx", None, 0), (0, "ka", None, None, 0)], DOCS)))
    found = language.identify(docs.where("doc_id >= 120"), model).collect()
    assert all(r.language.lang == r.lang and r.language.accepted and 0 <= r.language.score <= 1 for r in found)
    strange = spark.createDataFrame([(1, None, "", "", 0), (2, "12 .. 😀", "", "", 0), (3, "qqqq wwww jjjj " * 30, "", "", 0)], DOCS)
    found = {r.doc_id: r.language for r in language.identify(strange, model).collect()}
    assert found[1][:2] == found[2][:2] == ("und", 0.0) and not any(f.accepted for f in found.values())
    assert language.identify(docs.limit(2), language.fit(docs.limit(0))).first().language.lang == "und"


def test_texts_are_accepted_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some words", None, None, 0), (2, "12 ..", None, None, 0), (3, None, None, None, 0)], DOCS)
    found = {r.doc_id: tuple(r.language) for r in language.identify(docs, language.fit(docs)).collect()}
    assert found == {1: ("und", 0.0, True), 2: ("und", 0.0, False), 3: ("und", 0.0, False)}


def test_simhash_groups(spark, odd):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {n: plain(t or "") for n, t in enumerate(ODD)}
    root = {n: n for n in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if root[a] != root[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
        if all(root[root[n]] == root[n] for n in root):
            break
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(odd).collect()}
    assert got == {n: (prints[n], root[n]) for n in prints}
    kept = simhash.keep_first(odd)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values())) and kept.columns == odd.columns
    assert simhash.keep_first(odd.union(odd)).count() == kept.count()


@pytest.mark.parametrize("largest", [30, 100_000])
def test_close_fingerprints_are_all_found(spark, largest):
    near = [R.getrandbits(64)] * 3
    keys = {n ^ (1 << R.randrange(64)) ^ (1 << R.randrange(64)) for n in near for _ in range(40)} | {R.getrandbits(64) for _ in range(100)} | {0, 1}
    signed = {k: k - (1 << 64) if k >> 63 else k for k in keys}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    got = {frozenset(tuple(r)) for r in simhash.close_pairs(frame, 2, largest=largest).collect()}
    assert got == {frozenset((signed[a], signed[b])) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= 2}


def test_components_of_chains(spark):
    links = [(n, n + 1) for n in range(-30, 30)] + [(100, 90), (90, 95), (7, 7)]
    got = {r.u: r.root for r in components.components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {n: -30 for n in range(-29, 31)} | {95: 90, 100: 90}
    assert components.components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_nearest_neighbours_are_exact(spark):
    random_numbers = np.random.default_rng(2)
    vectors = random_numbers.normal(size=(400, 12)).round(2)
    vectors[50:150] = vectors[40]  # a large group of copies
    data = [(n, v.tolist()) for n, v in enumerate(vectors)]
    data += [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [1.0]), (1080, [None] * 12), (None, [1.0] * 12), data[3]]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(frame, every=20, k=7, reach=10).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == set(range(0, 400, 20))
    for query, found in got.items():
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [n for n in np.lexsort((np.arange(400), -scores)) if n != query][:7]
        assert sorted(found) == [(i, n, pytest.approx(scores[n])) for i, n in enumerate(best, 1)]
    assert neighbours.nearest_neighbours(frame.limit(0), every=20).count() == 0
    assert neighbours.nearest_neighbours(frame.where("vec_id in (20, 21)"), every=20).count() == 1


@pytest.mark.parametrize("partitions", [4, 200])
def test_runs_do_not_follow_partitions(spark, partitions, monkeypatch):
    """Each run gives a query k rows at most, so their number must not grow with that of partitions."""
    vectors = np.random.default_rng(3).normal(size=(300, 6))
    vectors[100:200] = vectors[7]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(partitions)
    made = []
    search = neighbours.search_runs
    monkeypatch.setattr(neighbours, "search_runs", lambda *sides: made.append((sides[1].count(), search(*sides))) or made[0][1])
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest_neighbours(frame, every=20, k=5).collect()}
        ((count, found),) = made
        assert count == 1 and found.count() <= 15 * 5
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        expected = [n for n in np.lexsort((np.arange(300), -scores)) if n != query][:5]
        assert [got[query, n] for n in range(1, 6)] == expected


def test_hilbert_curve_visits_neighbours(spark):
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    place = neighbours.hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()
    table = {r.cell: r.place for r in sharding.curve(spark, 3, 3).collect()}
    assert [table[x << 6 | y << 3 | z] for x, y, z in cells] == place.tolist()


@pytest.mark.parametrize("largest", [3, 100_000])
def test_fingerprints_that_differ_in_eight_blocks_are_found(spark, largest):
    keys = [0, sum(1 << 8 * n for n in range(8)), sum(2 << 8 * n for n in range(7)), 255, (1 << 62) - 1]
    frame = spark.createDataFrame([(k,) for k in keys], "fingerprint long")
    got = {frozenset(r) for r in simhash.close_pairs(frame, 8, largest=largest).collect()}
    assert got == {frozenset(p) for p in combinations(keys, 2) if (p[0] ^ p[1]).bit_count() <= 8}


def test_shards_are_equal(spark, odd):
    size = F.length(F.coalesce("text", F.lit("")))
    dimensions = {"size": size, "source": sharding.as_number(F.col("source"))}
    got = sharding.shard(odd.withColumn("shard", F.lit("old")), dimensions, 7, [F.crc32("text"), F.col("doc_id")]).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(ODD) and set(slots) == set(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard(odd.limit(0), dimensions, 7, [F.col("doc_id")]).count() == 0


def test_sources_that_begin_alike_are_ordered(spark):
    sources = [None, "", *(f"https://www.{a}.example/{b}" for a in "cab" for b in range(9)), "é"]
    frame = spark.createDataFrame([(s,) for s in sources * 3], "source string").repartition(4)
    order = {r.source: r.at for r in sharding.with_order(frame, "source", "at").collect()}
    assert order.pop(None) is None and len(set(order.values())) == len(order) == len(sources) - 1
    assert sorted(order) == sorted(order, key=order.get)
    assert sharding.with_order(frame, "source", "at").count() == 3 * len(sources)


def test_only_longest_conversations_are_rendered(spark):
    def log(conv, *said):
        return [(conv, turn, "user" if turn % 2 else None, text, "x") for turn, text in enumerate(said)]

    turns = log(1, "hi") + log(2, "hi", "yes") + log(3, "hi", "yes", None) + log(4, "hi", "yes", None) + log(5, "hi", "no") + log(None, "lost")
    frame = spark.createDataFrame(turns + turns[:2], "conv_id long, turn long, role string, text string, place string")
    got = {(r.conv_id, r.part): r for r in chat.format_conversations(frame, turns_per_part=2).collect()}
    assert set(got) == {(3, 0), (3, 1), (5, 0), (None, 0)}
    assert got[5, 0].text == "<|im_start|>\nhi<|im_end|>\n<|im_start|>user\nno<|im_end|>\n"
    assert got[3, 0].turns == 2 and got[3, 1].text == "<|im_start|>\n<|im_end|>\n"
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_url_rules_and_templates(spark):
    pages = [(n, f"http://A.shop.test/item/{n}?q") for n in range(40)] + [(100 + n, f"https://shop.test/spam/{n}/x") for n in range(40)]
    pages += [(200, None), (201, "no scheme"), (202, "ftp://x.test"), (203, "http://u.test:80/a?b#c")]
    rules = {"shop.test/": "allow", "shop.test/spam/": "block", "shop.test/spam/7": "allow"}
    frame = spark.createDataFrame(pages, "page_id long, url string").withColumn("host", F.lit("old"))
    got = {r.page_id: r for r in urls.filter_urls(frame, rules).collect()}
    assert len(got) == len(pages)
    assert got[3][:] and (got[3].host, got[3].path, got[3].rule, got[3].verdict) == ("a.shop.test", "/item/3", "shop.test/", "allow")
    assert (got[101].rule, got[101].verdict, got[107].verdict) == ("shop.test/spam/", "block", "allow")
    assert [(got[n].host, got[n].path) for n in (200, 201, 202, 203)] == [("", ""), ("", ""), ("x.test", ""), ("u.test:80", "/a")]
    assert all(got[n].rule is None and got[n].verdict == "allow" for n in (200, 201, 202, 203))
    # Learned: what rules block on most labelled pages of a template is blocked on its other pages.
    labelled = spark.createDataFrame(
        [("h", f"/bad/{n}", "block" if n % 2 else None) for n in range(40)] + [("h", f"/good/{n}", None) for n in range(40)],
        "host string, path string, label string",
    )
    found = {r.template: r.verdict for r in urls.judge_templates(urls.with_template(labelled)).collect()}
    assert found == {"bad/*": "block", "good/*": "allow"}
    assert urls.filter_urls(frame.limit(0), rules).count() == 0


@pytest.mark.parametrize("size", [1, 100])
def test_rare_sections_are_not_blocked_with_others(spark, size):
    sections = {"es": 4, "de": 4, "news": 46, "shop": 46}
    pages = [(f"http://a.net/{s}/{n}",) for s, share in sections.items() for n in range(share * size)]
    got = urls.filter_urls(spark.createDataFrame(pages, "url string"), {"net/es/": "block"})
    found = {(r.path.split("/")[1], r.verdict) for r in got.select("path", "verdict").distinct().collect()}
    assert found == {("es", "block"), ("de", "allow"), ("news", "allow"), ("shop", "allow")}


def test_sections_that_differ_far_down_are_told_apart(spark):
    sizes = {"bad": 40, "good": 40, "rare": 3, "odd": 3, "end" + "/x" * 1200: 40}
    labelled = [("h", f"/a/b/c/d/{s}/{n}", "block" if s in ("bad", "odd") else None) for s, size in sizes.items() for n in range(size)]
    frame = urls.with_template(spark.createDataFrame(labelled, "host string, path string, label string"))
    found = urls.judge_templates(frame).join(frame, ["host", "template"]).select("path", "verdict").collect()
    assert len(found) == len(labelled)
    assert {r.path.split("/")[5] for r in found if r.verdict == "block"} == {"bad"}


def test_few_blocked_pages_do_not_reject_a_template(spark):
    labelled = [("h", f"/{n}", "block" if n < 20 else None) for n in range(1000)]
    frame = urls.with_template(spark.createDataFrame(labelled, "host string, path string, label string"))
    assert [r.verdict for r in urls.judge_templates(frame).collect()] == ["allow"]


def test_pipeline_keeps_documents_with_their_columns(spark, data_root):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/odd")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), f"{data_root}/odd").count() == 0
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 0


def test_checksums_of_encoded_documents(spark, data_root):
    from herdlake.llm import queries

    row = queries.encoded_documents(spark, f"{data_root}/sf0.001").orderBy("doc_id").first()
    text = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id").first().text
    codec = transducer.codec(vocabulary("word_bpe_49k.json"))
    ids = codec.encode(text)
    assert row[1:] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest())


def test_token_ids_of_odd_white_space_in_shared_batches():
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    library, tokens = Tokenizer.from_file(path), packing.Tokens(path)
    parts = ["one", "two's", " ", "\n", "\xa0", "\u2003", "\t", "\x85", "\r", "\x1c", "<|endoftext|>", "é", "<|", "日", "\u3000", "."]
    texts = ["one\n\xa0<|endoftext|>", "after it"]
    texts += ["".join(R.choice(parts) + R.choice(["", " "]) for _ in range(R.randint(1, 12))) for _ in range(20_000)]
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        expected = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(batch, add_special_tokens=False)]
        wrong = [text for text, ids, right in zip(batch, tokens.encode(batch), expected) if ids != right]
        assert not wrong


def test_languages_of_few_repeated_texts_are_learned(spark):
    """Made-up languages: one of many texts, one of five texts with 30,000 copies, and one whose copies outnumber its other texts."""

    def text(letters):
        return " ".join("".join(R.choice(letters) for _ in range(R.randint(2, 7))) for _ in range(40))

    many, few, mixed = ([text(letters) for _ in range(n)] for letters, n in (("aeioulmn", 300), ("krtzuypo", 5), ("bdfghjqs", 80)))
    rows = spark.createDataFrame([(t, "many") for t in many] + [(t, "mixed") for t in mixed], "text string, lang string")
    copies = spark.createDataFrame([(t, "few") for t in few] + [(mixed[0], "mixed")], "text string, lang string")
    copies = copies.crossJoin(spark.range(6000)).drop("id")
    model = language.fit(rows.union(copies), per_language=50)
    assert set(model.languages) == {"many", "few", "mixed"}
    for letters, name in (("aeioulmn", "many"), ("krtzuypo", "few"), ("bdfghjqs", "mixed")):
        assert all(model.predict(text(letters))[0] == name for _ in range(20))


def test_shards_keep_copies_together_and_can_be_skipped(spark):
    """Made-up rows: a fifth are copies with other metadata, and a column has the name of a helper."""
    kinds = [(lang, source) for lang in ("de", "en", None) for source in ("a", "b", "c")]
    data = [(n, n % 700 if n % 5 == 0 else n + 1000, *R.choice(kinds), R.randint(1, 500), "kept") for n in range(3500)]
    data = [(n, text, lang, source, text % 97 if n % 5 == 0 else size, place) for n, text, lang, source, size, place in data]
    docs = spark.createDataFrame(data, "doc_id long, text long, lang string, source string, size long, place string").repartition(5)
    docs = sharding.alike(docs, ["text", "size"], ["lang", "source"])
    dimensions = {"lang": sharding.as_number(F.col("lang")), "source": sharding.as_number(F.col("source")), "size": F.col("size")}
    got = sharding.shard(docs, dimensions, 12, [F.col("text"), F.col("doc_id")]).collect()
    assert len(got) == 3500 and {r.place for r in got} == {"kept"}
    shards = {}
    for r in got:
        shards.setdefault(r.text, set()).add(r.shard)
    assert sum(len(found) > 1 for found in shards.values()) <= 11

    # A reader of one language and source, or of large rows, skips shards whose minimum and maximum lie elsewhere.
    def read(column, low, high):
        spans = {}
        for r in got:
            spans.setdefault(r.shard, []).append(r[column] or "")
        return {shard for shard, values in spans.items() if min(values) <= high and max(values) >= low}

    assert len(read("lang", "de", "de") & read("source", "a", "a")) <= 6
    assert len(read("lang", "en", "en")) <= 8
