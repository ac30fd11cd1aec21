"""Operators that find shared text, each against a brute-force version on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import xxhash

from tidewater.llm import components, decontaminate, repeats, simhash, superminhash

SCHEMA = "doc_id long, text string, h int, start string, fp int, words string"


def _documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", 1, "y") for i, t in texts], SCHEMA).repartition(3)


def _prose(rng, n):
    return [rng.choice("tide boat reef sand palm wind ferry island guide lamp shore".split()) + str(rng.randrange(9))
            for _ in range(n)]


def _smallest_reachable(nodes, linked):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    found = components.connected_components(spark.createDataFrame(links + [(None, 5)], "a long, b long"))
    expected = _smallest_reachable({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found.collect()} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(3)
    base = _prose(rng, 400)
    texts = [(i, " ".join(w if rng.random() > 0.004 else "new" for w in base)) for i in range(120)]
    texts += [(200 + i, " ".join(_prose(rng, rng.randrange(60)))) for i in range(60)]
    texts += [(300, None), (301, ""), (302, " \n"), (303, "Word"), (304, "wORD"), (305, "É a"), (306, "é a"), (300, None)]
    prints = {i: _plain_fingerprint(t) for i, t in texts}
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = _smallest_reachable(prints, linked)
    rows = simhash.near_duplicates(_documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert simhash.near_duplicates(_documents(spark, [])).count() == 0


def test_keys_meet_for_every_error_pattern():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 300, np.uint64)
    table = simhash.codeword_table()

    def keys(value):
        parts = [int(value) >> 16 * i & 0xFFFF for i in range(4)]
        return {(i, parts[i], k) for i in range(4) for k in table[parts[(i + 1) % 4]] if k >= 0}

    for value in base:
        bits = rng.choice(64, rng.integers(1, 4), replace=False)
        assert keys(value) & keys(int(value) ^ sum(1 << int(b) for b in bits))


def test_fingerprint_of_a_text_longer_than_a_block(monkeypatch):
    text = " ".join(_prose(random.Random(5), 900)).encode()
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "blocks", lambda data: simhash_blocks(data, 50))
    assert simhash.fingerprint(text, 3) == whole == _plain_fingerprint(text.decode())


def simhash_blocks(data, size):
    from tidewater.llm.words import blocks
    return blocks(data, size)


def _plain_without_repeats(texts, length):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, words in split:
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = {at + k for at in range(len(words) - length + 1) if first[tuple(words[at:at + length])] < i
                for k in range(length)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in gone)
        out.append((i, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_repeats_match_plain_search(spark):
    rng = random.Random(4)
    shared = [_prose(rng, n) for n in (12, 13, 14, 60, 200)]
    texts = []
    for i in range(80):
        words = _prose(rng, rng.randrange(40))
        for passage in rng.sample(shared, rng.randrange(3)):
            start = rng.randrange(len(passage) - 8)
            words += passage[start:] + _prose(rng, rng.randrange(5))
        texts.append((i * 7 % 101, "\n".join(words)))
    texts += [(500, None), (501, ""), (502, " "), (503, "same " * 40), (504, "same " * 30), (505, "é x " * 20),
              (texts[5][0], texts[5][1]), (600, texts[6][1]), (601, texts[6][1]), (602, "few words"), (603, "few words")]
    kept = repeats.remove_repeats(_documents(spark, texts)).collect()
    found = sorted((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in kept)
    assert found == _plain_without_repeats(texts, 13)
    assert repeats.remove_repeats(_documents(spark, [])).count() == 0


def test_words_with_equal_hashes_are_told_apart(spark):
    """The two long words have the same polynomial hash for every odd base modulo 2 ** 64."""
    bits = [i.bit_count() % 2 for i in range(4096)]
    first, second = ("".join("ab"[bit ^ flip] for bit in bits) for flip in (0, 1))
    rest = " ".join(f"w{i}" for i in range(12))
    texts = [(1, f"{first} {rest}"), (2, f"{second} {rest}"), (3, f"so {first} {rest}")]
    kept = {r.doc_id: r.text for r in repeats.remove_repeats(_documents(spark, texts)).collect()}
    assert kept == {1: texts[0][1], 2: texts[1][1], 3: "so"}


def test_spans_name_their_source(spark):
    passage = _prose(random.Random(6), 50)
    texts = [(1, "one two " + " ".join(passage)), (2, " ".join(passage) + " end"), (3, "short")]
    rows = [tuple(r) for r in repeats.repeated_spans(_documents(spark, texts)).collect()]
    assert rows == [(2, 0, 50, 1, 2)]


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(8)
    items = [(i, " ".join(_prose(rng, n))) for i, n in enumerate((13, 40, 8, 3))] + [(9, None), (None, "")]
    words = items[1][1].split()
    near, far = list(words[5:18]), list(words[5:18])
    for at in (3, 9):
        near[at] = "other"
    for at in (2, 6, 9):
        far[at] = "other"
    filler = " ".join(_prose(rng, 30))
    texts = [(1, f"{filler} {items[0][1].upper()}! {filler}"), (2, f"{filler} {', '.join(near)} {filler}"),
             (3, f"{filler} {' '.join(far)} {filler}"), (4, items[2][1]), (5, items[3][1]), (6, None), (7, ""), (8, filler),
             (1, f"{filler} {items[0][1]} {filler}")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(_documents(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (4, 2), (5, 3)}
    assert (found[2, 1].doc_start, found[2, 1].item_start, found[2, 1].n_words, found[2, 1].n_equal) == (30, 5, 13, 11)
    assert decontaminate.contaminated(_documents(spark, []), benchmark).count() == 0
    assert decontaminate.contaminated(_documents(spark, texts), benchmark.where("false")).count() == 0


def test_masks_survive_any_two_replaced_words():
    for wrong in itertools.combinations(range(decontaminate.WINDOW_WORDS), 2):
        assert any(all(start + at not in wrong for at in mask) for mask in decontaminate.MASKS
                   for start in range(decontaminate.WINDOW_WORDS - mask[-1]))


def test_short_masks_survive_every_allowed_replacement():
    for length in range(1, decontaminate.WINDOW_WORDS):
        allowed = length - math.ceil(length * decontaminate.SIMILARITY)
        for wrong in itertools.combinations(range(length), allowed):
            assert any(not set(mask) & set(wrong) for mask in decontaminate.short_masks(length))


def test_short_items_are_found_with_every_allowed_replacement(spark):
    items, texts, expected = [], [], set()
    for length in range(1, decontaminate.WINDOW_WORDS):
        words = [f"w{length}x{at}" for at in range(length)]
        items.append((length, " ".join(words)))
        allowed = length - math.ceil(length * decontaminate.SIMILARITY)
        for n in (allowed, allowed + 1):
            for wrong in itertools.combinations(range(length), n):
                if n == allowed:
                    expected.add((len(texts), length))
                texts.append((len(texts), " ".join(["so", *("other" if at in wrong else w for at, w in enumerate(words)), "on"])))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contaminated(_documents(spark, texts), benchmark).select("doc_id", "item_id").collect()
    assert {tuple(r) for r in found} == expected


def _shingle_groups(texts, percent):
    """Every pair compared on its sets; texts of fewer than five words are one shingle."""
    sets = {}
    for i, text in texts:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in itertools.combinations(sets, 2)
              if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, _smallest_reachable(sets, linked)


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for base in (_prose(rng, 300), _prose(rng, 120), _prose(rng, 40)):
        for _ in range(70):  # chains of copies that drift apart around the limit
            base = [w if rng.random() > 0.012 else "new" + str(rng.randrange(999)) for w in base]
            texts.append((rng.randrange(10 ** 9), " ".join(base)))
    texts += [(1000 + i, " ".join(_prose(rng, rng.randrange(60)))) for i in range(60)]
    texts += [(7, None), (3, None), (8, ""), (9, " \n"), (5, "Word"), (4, "wORD"), (10, "É a"), (11, "é a"),
              (12, texts[0][1].upper()), (13, texts[0][1]), (14, "same " * 50), (15, "same " * 9), (13, texts[0][1])]
    sets, expected = _shingle_groups(texts, 85)
    rows = superminhash.near_duplicates(_documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert superminhash.near_duplicates(_documents(spark, [])).count() == 0


def test_large_buckets_are_compared_block_by_block(spark, monkeypatch):
    """Texts that change step by step, so most are linked with a few others only."""
    monkeypatch.setattr(superminhash, "BLOCK_ROWS", 5)
    rng = random.Random(12)
    words, texts = _prose(rng, 200), []
    for i in range(24):
        words = [*words]
        words[i * 8] = f"other{i}"
        texts.append((i * 5 % 24, " ".join(words)))
    assert {r.doc_id: r.component_id for r in superminhash.near_duplicates(_documents(spark, texts)).collect()} == (
        _shingle_groups(texts, 85)[1])


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2 ** 63, 1200, np.uint64)
    first, second = pool[:1000], pool[200:]
    both = superminhash.signatures(np.repeat([0, 1], 1000), np.r_[first, second], 2)
    assert abs((both[0] == both[1]).mean() - 800 / 1200) < 0.1
    parts = [superminhash.signatures(np.zeros(len(x), int), x, 1) for x in (first[:3], first[3:])]
    assert (np.minimum(*parts) == both[:1]).all()
