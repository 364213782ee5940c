"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from restock.llm import simhash


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    root = {i: i for i in prints}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in prints:
        for j in prints:
            if (prints[i] ^ prints[j]).bit_count() <= 2 and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i in prints}


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choice(["the", "of", "Über", "cat", "dog", "x y", "sat", "mat"]) for _ in range(300)) for _ in range(12)]
    texts = [None, "", " \n\t", "one", "One two", "one two three", "a b c d", "a b c d"]
    for b in base:  # near copies made up for the test: a few words changed
        for _ in range(12):
            words = b.split(" ")
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = draw.choice(["cat", "dog"])
            texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 3, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i + 3: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    groups = slow_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(texts)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_chains_of_fingerprints(spark):
    values = [(1 << k) - 1 for k in range(0, 60)] + [0xFFFF << 40, (0xFFFF << 40) ^ 3, -1]
    prints = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    groups = {r.fingerprint: r.component_id for r in simhash.group_table(prints).collect()}
    want = slow_groups({i: v & (1 << 64) - 1 for i, v in enumerate(values)})
    assert [groups[v] for v in values] == [want[i] for i in range(len(values))]
    one = simhash.fingerprint_links(prints, 1)
    assert {tuple(sorted(r)) for r in one.collect() if r.a != r.b} == {tuple(sorted((a, b))) for a in values for b in values if a != b and ((a ^ b) & (1 << 64) - 1).bit_count() == 1}


def test_links_of_crowded_halves(spark):
    draw = random.Random(11)
    base = draw.getrandbits(64)
    values = {base} | {draw.getrandbits(64) for _ in range(40)}
    for _ in range(250):  # neighbours that share their upper, their lower or neither half
        bits = draw.choice([range(32), range(32, 64), range(64)])
        values.add(draw.choice(sorted(values)) ^ sum(1 << b for b in draw.sample(bits, draw.randint(1, 3))))
    values = sorted(values)
    signed = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    want = slow_groups(dict(enumerate(values)))
    for crowded in (1000, 8, 0):
        links = [(signed.index(r.a), signed.index(r.b)) for r in simhash.fingerprint_links(prints, 2, crowded).collect()]
        assert all((values[a] ^ values[b]).bit_count() <= 2 for a, b in links)
        root = {i: i for i in range(len(values))}
        for _ in values:
            low = {i: min([root[i], *(root[a] for a, b in links if b == i), *(root[b] for a, b in links if a == i)]) for i in root}
            if low == root:
                break
            root = low
        assert root == want
        one = {frozenset(r) for r in simhash.fingerprint_links(prints, 1, crowded).collect()}
        assert one == {frozenset((signed[i], signed[j])) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() == 1}
        assert simhash.fingerprint_links(prints, 0, crowded).count() == 0


def test_null_ids_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "e f g h"), (4, "a b c d"), (4, "a b c d"), (None, "e f g h")], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect() if r.doc_id) == [(4, "a b c d")]
    assert simhash.drop_near_duplicates(docs).filter(F.col("doc_id").isNull()).count() == 1
    assert simhash.near_duplicate_groups(docs).count() == 5
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
