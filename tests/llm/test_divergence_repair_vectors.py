"""Source divergence, conversation repair and near vectors on small made-up rows, against plain computations."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import product

import numpy as np
import pytest

from reelrank.llm import conversation_repair, projection_links, source_divergence

DOCUMENTS = "doc_id bigint, text string, lang string, source string, value string, rank int"


def plain_divergences(rows, min_documents, top):
    held, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in terms]
        held[lang].update(set(terms))
        counts[lang, source].update(terms)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [term for term, n in held[lang].items() if n >= min_documents]

        def shares(own):
            total = sum(own[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (own[term] + 5) // total for term in kept}

        common = shares(sum((counts[lang, name] for name in names), Counter()))
        parts = {name: shares(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(other, sum(abs(parts[name][t] - parts[other][t]) for t in kept)) for other in names - {name}]
            terms = [(t, parts[name][t] - common[t]) for t in kept if counts[lang, name][t] and parts[name][t] > common[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
                out |= {(lang, name, part, item, value, rank) for rank, (item, value) in enumerate(ordered, 1)}
    return out


def test_source_divergences_equal_exact_sums(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "CELLS", 50)
    rng = random.Random(1)
    vocabulary = ["One", "one", "two", "élan", "Élan", "x1y", "don't", "语言", "three", "four", " "]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice("aaaab") if i % 7 else None, "extra", 1) for i in range(300)]
    rows += [(900, "one " * 50_000, "en", "long", None, None), (901, "rare", "de", "only", None, None), (901, None, "de", "b", None, None), (901, None, "de", "b", None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(5)
    found = source_divergence.divergences(docs, min_documents=30, top_terms=4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergences(rows, 30, 4)
    assert source_divergence.divergences(docs.limit(0)).count() == 0


def plain_repair(turns):
    """One heap over whole conversations, ordered by cost and then by letters."""
    follows = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
    faults, seen = [], set()
    for role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        faults.append("b" if not body else "d" if (role, text) in seen else "t" if body[-1] not in ".!?" else "-")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while heap:
        cost, audit, at, state, lines = heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in (0, 3):
            digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
            roles = [role[:1] for role, _ in turns]
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            return (*map(faults.count, "bdt"), illegal, cost, audit, digest)
        speaker, after = ("assistant", 3) if state == 2 else ("user", 2)
        heappush(heap, (cost + 3, audit + "I", at, after, (*lines, f"{speaker}:")))
        if at < len(turns):
            (role, text), extra = turns[at], 3 * (faults[at] == "t")
            heappush(heap, (cost + 4, audit + "D", at + 1, state, lines))
            if faults[at] not in "bd":
                heappush(heap, (cost + 3 + extra, audit + "R", at + 1, after, (*lines, f"{speaker}:{text}")))
                if role[:1] in follows[state]:
                    heappush(heap, (cost + extra, audit + "K", at + 1, follows[state][role[:1]], (*lines, f"{role}:{text}")))


# Made-up chat turns: odd roles, blank, repeated and unfinished texts.
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
TEXTS = ["Hello.", "Why?", "Fine! ", "no end", "", " \n", None, "é.", "Yes.", "No."]


def made_up_turns(seed, n, roles=ROLES, texts=TEXTS):
    rng = random.Random(seed)
    return [(turn, rng.choice(roles), rng.choice(texts)) for turn in range(n)]


@pytest.mark.parametrize("piece_bits", [1, 8])
def test_repairs_equal_one_plain_search(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", piece_bits)
    talks = {i: made_up_turns(i, i % 9 + 1) for i in range(150)}
    talks |= {200: made_up_turns(1, 400, ["user", "assistant"], [f"{i}." for i in range(900)] + ["cut"] * 90), None: [(0, "user", "Hi." * 100_000), (3, "assistant", "Ho.")]}
    talks[150] = [(None, "user", "First."), *talks[3]]
    rows = [(conv, turn, role, text, "extra") for conv, turns in talks.items() for turn, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, piece string")
    found = {r.conv_id: r for r in conversation_repair.repaired(table.repartition(4)).collect()}
    assert len(found) == len(talks)
    for conv, turns in talks.items():
        r, numbers = found[conv], [turn for turn, _, _ in turns if turn is not None]
        expected = plain_repair([(role if role is not None else " ", text if text is not None else " ") for _, role, text in turns])
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == expected
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(numbers)
    assert conversation_repair.repaired(table.limit(0)).count() == 0


def test_every_short_conversation_is_repaired_at_least_cost():
    for n in range(5):
        for turns in product(["s-", "u-", "ut", "a-", "ad"], repeat=n):
            initials, faults = "".join(t[0] for t in turns), "".join(t[1] for t in turns)
            heap, done = [(0, "", 0, 0)], set()
            while True:
                cost, audit, at, state = heappop(heap)
                if at == n and state in (0, 3):
                    break
                if (at, state) in done:
                    continue
                done.add((at, state))
                steps = [(a, c, letter, at) for b, a, c, letter in conversation_repair.INSERTS if b == state]
                if at < n:
                    steps += [(a, c, letter, at + 1) for b, a, c, letter in conversation_repair.turn_edits(*turns[at]) if b == state]
                for after, more, letter, to in steps:
                    heappush(heap, (cost + more, audit + letter, to, after))
            assert conversation_repair.cheapest(initials, faults, 0, (0, 3), True) == (cost, audit)


def test_damage_follows_the_checksum(spark):
    rows = [(1, turn, None if turn == 5 else "assistant", f"Turn {turn}. Done!") for turn in range(200)] + [(1, None, "user", None)]
    out = defaultdict(list)
    for r in conversation_repair.damaged(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect():
        out[r.turn].append((r.role, r.text))
    for _, turn, role, text in rows:
        role, text = role or " ", text or " "
        kind = zlib.crc32(f"1:{' ' if turn is None else turn}".encode()) % 20
        expected = {0: [], 1: [(role, "")], 2: [(role, re.sub("[.!?]", "", text))], 3: [(role, text)] * 2, 4: [("user", text)]}
        assert out[turn] == expected.get(kind, [(role, text)])


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(projection_links, "CELL", 40)
    monkeypatch.setattr(projection_links, "BLOCK", 60)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((60, 32))
    rows = [centres[i % 60] + rng.standard_normal(32) * rng.choice([0.02, 0.1, 0.2]) for i in range(300)]
    rows += [centres[0] + rng.standard_normal(32) * 0.1 for _ in range(200)] + [centres[1] * 3] * 30
    rows = [(i * 3, [float(x) for x in row], "extra") for i, row in enumerate(rows)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 32), (5003, [float("nan")] * 32), (5004, [1.0, None]), (5005, [float("inf"), 1.0]), (None, [1.0] * 32), (5006, [1.0] * 32)]
    table = spark.createDataFrame(rows + [(*r, None) for r in odd], "vec_id bigint, embedding array<float>, links string")
    found = {r.vec_id: r for r in projection_links.near_vectors(table, "vec_id", "embedding").collect()}
    vectors = np.array([r[1] for r in rows], dtype="float32").astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.95
    np.fill_diagonal(near, False)
    links = np.array([found[r[0]].n_links for r in rows])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.98 * near.sum()
    root, changed = np.arange(len(rows)), True
    while changed:
        least = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
        root, changed = least, (least != root).any()
    same = sum(found[r[0]].component_id == rows[c][0] for r, c in zip(rows, root))
    assert same >= 0.98 * len(rows)
    for key, _ in odd:
        assert (found[key].n_links, found[key].component_id, found[key].kept) == (0, key, True)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert projection_links.near_vectors(table.limit(0), "vec_id", "embedding").count() == 0
