"""The corpus operators on small made-up rows, against plain computations of the same thing."""

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import (
    components, decontaminate, hamming_search, language_model, length_histogram, line_runs, mixing, quality, simhash,
    token_cache, token_records, toxicity)
from reelrank.llm.token_cache import TokenCache, default_tokenizer

ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "One two three"), (4, "One two three"), (5, "\0 é <|endoftext|>  x\n\n y "), (None, "lost id")]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.getrandbits(64) - (1 << 63)) for i in range(300)] + [(1000 + i, 5) for i in range(40)]
    codes = spark.createDataFrame(rows, "id bigint, code bigint")
    asked = codes.where("id % 50 = 0")
    found = hamming_search.nearest_codes(codes, asked, 5).orderBy("query_id", "rank").collect()
    for own, code in ((i, c) for i, c in rows if i % 50 == 0):
        best = sorted((((code ^ c) & (1 << 64) - 1).bit_count(), i) for i, c in rows if i != own)[:5]
        assert [(r.distance, r.neighbor_id) for r in found if r.query_id == own] == best


def test_no_codes_no_neighbors(spark):
    none = spark.createDataFrame([], "id bigint, code bigint")
    assert hamming_search.nearest_codes(none, none, 3).count() == 0
    odd = spark.createDataFrame([(1, None), (None, [1.0]), (2, [float("nan"), 1.0]), (3, [])], "v bigint, e array<float>")
    assert {r.id for r in hamming_search.sign_codes(odd, "v", "e").collect()} == {2, 3}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 10) for i in range(10, 41)} | {(i, 100) for i in range(100, 130)}


def test_every_close_pair_of_halves_shares_an_anchor():
    flips, rng = simhash._flips(2), random.Random(1)

    def anchors(value):
        return {value ^ f for f in flips[simhash._parity(tuple(p for p in range(31) if value >> p & 1))]}

    for _ in range(3000):
        value = rng.getrandbits(32)
        other = value ^ sum(1 << p for p in rng.sample(range(32), 2))
        assert anchors(value) & anchors(other)


def test_near_duplicates_equal_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 3)
    texts = [(i, words(i, 60)) for i in range(10, 30)]
    texts += [(100 + i, t.rsplit(" ", i % 3)[0]) for i, t in texts] + [(200 + i, words(10, 60)) for i in range(5)]
    docs = make_docs(*texts, *ODD)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode(), 4) & (1 << 64) - 1 for i, t in texts + ODD if i is not None}
    for i, print_ in prints.items():
        reached, queue = {i}, [i]
        while queue:
            at = queue.pop()
            near = {j for j, p in prints.items() if (p ^ prints[at]).bit_count() <= 4} - reached
            reached |= near
            queue += near
        assert (found[i].fingerprint, found[i].component_id) == (f"{print_:016x}", min(reached))
    kept = [r.doc_id for r in simhash.keep_first(docs).collect()]
    assert sorted(x for x in kept if x is not None) == sorted({r.component_id for i, r in found.items() if i is not None})
    assert kept.count(None) == 1


def test_token_cache_equals_the_tokenizer(monkeypatch):
    cache, rng = TokenCache(default_tokenizer()), random.Random(2)
    parts = [" ", "  ", "\n", "a", "Bc", "é", "'s", "\t", "12", ".", "<|endoftext|>", "　", "\0", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(4000)] + [None, words(1, 3000), words(1, 3000)]
    for generation in (20, 250_000):
        monkeypatch.setattr(token_cache, "GENERATION", generation)
        for text, ids in zip(texts, cache.encode(texts), strict=True):
            assert ids.tolist() == cache.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_records_round_trip(spark, make_docs):
    docs = make_docs(*ODD, *((i, words(i, i)) for i in range(10, 60)))
    found = sorted(token_records.token_summary(docs).collect(), key=lambda r: r.start)
    cache, start = TokenCache(default_tokenizer()), 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    assert [r.doc_id for r in found] == [r.doc_id for r in rows]
    for row, ids, got in zip(rows, cache.encode(r.text for r in rows), found):
        ids = np.append(ids, 0).astype("<u4")
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_records.token_summary(docs.limit(0)).count() == 0


def test_damaged_records_are_noticed():
    data = bytearray(token_records.frame(b"12345678"))
    assert token_records.unframe(bytes(data)) == b"12345678"
    for at in range(len(data)):
        data[at] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(bytes(data))
        data[at] ^= 1


def test_repeated_lines_go_except_in_the_last_document(make_docs):
    common, rare = "This line is long enough to count, and common.", "This line is long enough too, but it is rare!!"
    rows = [(i, f"{words(i, 9)}\n \t{common.upper() if i % 2 else common}\r\nshort\nshort") for i in range(10, 20)]
    rows += [(20 + i, f"{rare}\n{rare}") for i in range(4)]
    found = {r.doc_id: r for r in line_runs.without_repeated_lines(make_docs(*rows, *ODD)).collect()}
    for i, text in rows + ODD:
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != common.lower() or i == 19]
        assert (found[i].kept, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_line_dedup_equals_a_plain_count(make_docs):
    rng, pool = random.Random(6), [words(i, 12) for i in range(60)] + ["short", "", "\t", "É" * 39, "é" * 40]
    rows = [(i, "\n".join(rng.choice(["", " ", "\x0b"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randint(0, 12))))
            for i in range(150)]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for i, text in rows:
        for line in set(map(key, text.split("\n"))):
            holders.setdefault(line, []).append(i)
    found = {r.doc_id: r.kept for r in line_runs.without_repeated_lines(make_docs(*rows)).collect()}
    for i, text in rows:
        assert found[i] == "\n".join(x for x in text.split("\n")
                                     if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)]))


def test_quality_tells_held_out_documents_apart(spark, make_docs):
    rows = [(i, words(i, 80) if i % 2 else " | ".join(words(i, 80).upper().split())) for i in range(10, 130)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 100)] + [(7777, 1), (11, None)], "doc_id bigint, label int")
    docs = make_docs(*rows, *ODD)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(spark, quality.fit(docs, labels)).alias("score")).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 130)) and all(0 <= s <= 1 for s in scores.values())
    assert docs.where(quality.quality_score(spark, quality.fit(docs, labels.limit(0))) == 0.5).count() == docs.count()


def test_toxicity_catches_unseen_forms(spark, make_docs):
    # Made up for the test: "grubble..." stands for abuse.
    rows = [(i, words(i, 60) + (f" grubble{words(i, 1)} grubble{words(i + 1, 1)} grubbled" if i % 3 == 0 else "")) for i in range(10, 310)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(10, 250)], "doc_id bigint, label int")
    docs = make_docs(*rows, *ODD)
    scores = {r.doc_id: r.score for r in toxicity.toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == (i % 3 == 0) for i in range(250, 310)) and scores[1] < 0.5
    assert toxicity.toxicity(docs, labels.where("label = 0")).where("score = 0").count() == docs.count()


def test_toxicity_catches_threats_made_of_ordinary_words(spark, make_docs):
    # Made up for the test: a threat, and the same words in other orders.
    threat, rows = "we know where you sleep tonight".split(), []
    for i in range(10, 410):
        rng, own = random.Random(i), threat * 2
        if i % 3:
            while any(own[j : j + 2] == threat[k : k + 2] for j in range(11) for k in range(5)):
                rng.shuffle(own)
        rows.append((i, f"{words(i, 40)} {' '.join(own)} {words(-i, 40)}"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(10, 330)], "doc_id bigint, label int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity(make_docs(*rows), labels).collect()}
    assert sum((scores[i] >= 0.5) == (i % 3 == 0) for i in range(330, 410)) >= 76


def test_toxicity_learns_from_every_letter_sequence(spark):
    rng = random.Random(8)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(70_000))
    found = toxicity._count(spark.createDataFrame([(text, 0), ("你好", 1)], "text string, label int"))
    expected = {s for word in text.split() for s in toxicity.sequences(word)}
    assert len(expected) > 600_000 and set(found.sequence[found.label == 0]) == expected and (found.label == 1).sum() == 3


def test_language_model_counts_and_probabilities(make_docs):
    rows = [(i, words(i % 7, 40)) for i in range(10, 60)] + [(70, "Never seen before")] + ODD
    docs = make_docs(*rows).withColumn("training", F.coalesce(F.col("doc_id") < 50, F.lit(True)))
    counts = Counter(w for i, t in rows if i is None or i < 50 for w in [*(t or "").encode().lower().split(), 0])
    total, kinds = sum(counts.values()), len(counts)
    texts = {i: [*(t or "").encode().lower().split(), 0] for i, t in rows}
    found = language_model.score_texts(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        own = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own), rel_tol=1e-9)
    assert all(r.score > r.base_score for r in found if r.doc_id and 50 <= r.doc_id < 60)


def test_language_model_scores_a_block_in_little_memory():
    rng = np.random.default_rng(5)
    known = np.unique(rng.integers(0, 1 << 63, 20_000).astype(np.uint64))
    refs, lengths = rng.integers(0, 500, 300_000), np.full(300, 1_000)
    ones = {"words": language_model.pack(np.ones(len(known), "<u8")),
            "pairs": language_model.pack(np.ones(len(np.unique(language_model.pairs_of(known, refs))), "<u8"))}
    block = SimpleNamespace(words=language_model.pack(known), refs=language_model.pack(refs.astype("<u4")), lengths=lengths,
                            training=np.ones(300, dtype=bool), totals=[ones])
    tracemalloc.start()
    docs, *counts = language_model._counted(block)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * len(refs) and all((count == 1).all() for count in counts) and (np.bincount(docs) == lengths).all()


def test_mixing_meets_its_target(spark, make_docs):
    rows = [(i, words(i, 20), "large" if i % 10 else "small") for i in range(1000)] + [(2000, "", "empty"), (2001, None, None)]
    docs = make_docs(*rows)
    placed = mixing.mixed(docs, max_passes=2.0)
    tokens = {r.source: r[1] for r in placed.groupBy("source").agg(F.sum(mixing.token_count())).collect()}
    assert tokens["large"] == 18_000 and abs(tokens["small"] - 4_000) <= 20 and placed.select("doc_id").distinct().count() == len(rows)
    blocks = mixing.mixed(docs, max_passes=2.0, block_tokens=5_500).where("source in ('large', 'small')") \
        .groupBy("block", "source").agg(F.sum(mixing.token_count()).alias("n")).collect()
    share = {(r.block, r.source): r.n for r in blocks}
    assert {b for b, _ in share} == set(range(4))
    assert all(0.1 < share[b, "small"] / (share[b, "small"] + share[b, "large"]) < 0.27 for b in range(4))  # 4 of 22 overall
    shares = spark.createDataFrame([(0.9,), (0.1,)], "share double")
    x = mixing.mixing_exponent(shares, entropy=0.5)
    weights = np.array([0.9, 0.1]) ** x / (0.9**x + 0.1**x)
    assert math.isclose(-(weights * np.log(weights)).sum(), 0.5, abs_tol=1e-5)
    assert mixing.mixed(docs.limit(0), max_passes=2.0).count() == 0


def test_leaks_are_found_and_edits_counted(spark, make_docs):
    item = words(1, 30)
    edited = item.split()
    edited[5:6], edited[20:21] = ["other"], []
    benchmark = spark.createDataFrame([(1, item), (2, words(2, 18)), (3, None), (4, "too short")], "item_id bigint, text string")
    docs = make_docs((10, f"{words(3, 50)} {item.upper()}, {words(4, 50)}"), (11, f"{words(5, 7)} {' '.join(edited)}"),
                     (12, words(6, 500)), (13, " ".join(item.split()[:15])), *ODD)
    assert {(r.doc_id, r.item_id, r.edits) for r in decontaminate.leaks(docs, benchmark).collect()} == {(10, 1, 0), (11, 1, 2)}
    assert decontaminate.without_leaks(docs, benchmark).count() == docs.count() - 2
    assert decontaminate.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_whole(spark, make_docs):
    items = [(n, words(40 + n, n)) for n in range(1, 6)]
    docs = make_docs(*((30 + n, f"{words(n, 30)} ({item.upper()}). {words(n + 9, 30)}") for n, item in items),
                     *((10 + n, " x ".join(item.split())) for n, item in items if n > 1), *((20 + n, item) for n, item in items), *ODD)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = {r.doc_id: " ".join(r.text.lower().translate(str.maketrans("().", "   ")).split()) for r in docs.where("text <> ''").collect()}
    there = {(d, i) for d, text in texts.items() for i, item in items if f" {item} " in f" {text} "}
    assert len(there) >= 10
    found = {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()}
    assert {x for x in found if x[1] < 5} == {x for x in there if x[1] < 5} and found >= there
    kept = {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()}
    assert kept == {r.doc_id for r in docs.collect()} - {d for d, i in found if i >= 4}


def test_leak_recall_within_the_allowed_edits():
    rng = random.Random(4)
    items = [words(i, rng.randint(16, 60)) for i in range(150)]
    hashed, edges = decontaminate.word_hashes(pa.array(items), decontaminate.SEPARATORS)
    sketches = decontaminate.Sketches(list(range(150)), [hashed[a:b] for a, b in zip(edges, edges[1:])])
    texts = []
    for item in items:
        parts = item.split()
        for _ in range(len(parts) // 10):
            parts[rng.randrange(len(parts))] = "changed"
        texts.append(f"{words(rng.random(), 20)} {' '.join(parts)} {words(rng.random(), 40)}")
    found = sketches.matches(pa.array(texts))
    assert sum(i in row for i, row in enumerate(found)) >= 0.9 * len(items)


@pytest.mark.parametrize("shortest, longest, count", [(5, 9, 200), (10, 60, 200), (200, 300, 40)])
def test_leak_recall_at_the_limit_of_edits(shortest, longest, count):
    rng = random.Random(4)
    items = [words(i, rng.randint(shortest, longest)) for i in range(count)]
    hashed, edges = decontaminate.word_hashes(pa.array(items), decontaminate.SEPARATORS)
    sketches = decontaminate.Sketches(list(range(count)), [hashed[a:b] for a, b in zip(edges, edges[1:])])
    texts = []
    for item in items:
        parts = [[word] for word in item.split()]
        for at in rng.sample(range(len(parts)), len(parts) // 5):
            parts[at] = rng.choice([["changed"], [], [*parts[at], "added"]])
        texts.append(f"{words(rng.random(), 20)} {' '.join(word for part in parts for word in part)} {words(rng.random(), 40)}")
    found = sketches.matches(pa.array(texts))
    assert sum(i in row for i, row in enumerate(found)) >= 0.95 * count
    whole = sketches.matches(pa.array([f"{words(rng.random(), 20)} {item} {words(rng.random(), 40)}" for item in items]))
    assert all(row.get(i) == 0 for i, row in enumerate(whole))


def test_length_curve_answers_every_limit(make_docs):
    docs = make_docs(*((i, words(i, i % 40)) for i in range(10, 200)), *ODD)
    cache = TokenCache(default_tokenizer())
    lengths = np.array([len(ids) for ids in cache.encode(r.text for r in docs.collect())])
    curve = length_histogram.length_curve(length_histogram.length_histogram(docs, default_tokenizer()))
    for r in curve.collect():
        assert (r.longer_documents, r.truncated_tokens) == ((lengths > r.n_tokens).sum(), np.minimum(lengths, r.n_tokens).sum())
    assert length_histogram.truncated_total(curve, 33) == np.minimum(lengths, 33).sum()


def test_whole_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    described = corpus_pipeline.run(spark, folder)
    kept = spark.read.parquet(f"{folder}/documents.parquet").join(described, "doc_id", "left_semi")
    assert 0 < kept.count() <= described.count()
    assert described.agg(F.sum("n_tokens")).first()[0] == described.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0]


def test_columns_of_the_documents_come_through(spark, make_docs):
    rows = [(i, words(i, 80) if i % 2 else " | ".join(words(i, 80).upper().split())) for i in range(60)]
    names = ["score", "label", "a", "b", "passes", "last", "turns", "source_id", "block", "document"]
    docs = make_docs(*rows, *ODD).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id bigint, label int")
    benchmark = spark.createDataFrame([(1, words(3, 80))], "item_id bigint, text string")
    own = {tuple(r) for r in docs.collect()}
    for kept in (quality.keep_good(docs, labels), simhash.keep_first(docs), decontaminate.without_leaks(docs, benchmark),
                 mixing.repeated(docs, max_passes=2.0), line_runs.without_repeated_lines(docs).select(docs.columns)):
        found = kept.collect()
        assert kept.columns == docs.columns and found and {tuple(r) for r in found} <= own
    assert toxicity.toxicity(docs, labels, 50).select("label", "a").where("label <> concat('label', doc_id)").count() == 0


def test_no_documents_and_one_very_long_text(spark, make_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, label int")
    long = "\n".join(words(i, 100) for i in range(2_000))
    for docs, count in ((make_docs((1, "none")).limit(0), 0), (make_docs((1, long), (2, words(5, 20))), 2)):
        assert quality.keep_good(docs, labels.limit(0)).count() == 0
        assert simhash.near_duplicates(docs).count() == count
        assert line_runs.without_repeated_lines(docs).count() == count
        assert toxicity.toxicity(docs, labels).count() == count
        assert language_model.score_texts(docs.withColumn("training", F.lit(True))).count() == count
        assert token_records.token_summary(docs).count() == count
        assert length_histogram.length_curve(length_histogram.length_histogram(docs, default_tokenizer())).count() == count
