import itertools
import random

import numpy as np

from carelake.llm import simhash
from tests.llm.texts import SCHEMA, rows


def _plain_fingerprint(spark, text):
    """The same rule with Spark's own XXH64 (seed 42)."""
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 4]).decode() for k in range(max(1, len(words) - 3))] if words else []
    if not shingles:
        return 0
    hashes = [r[0] for r in spark.createDataFrame([(s,) for s in shingles], "s string").selectExpr("xxhash64(s)").collect()]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_majority_of_hash_bits(spark):
    for text in (None, "", " \t", "One", "one two three", "Some words, É and SOME words and some words, é"):
        assert simhash.fingerprint(text) % 2**64 == _plain_fingerprint(spark, text)


def test_close_fingerprints_share_a_key():
    rng = random.Random(5)
    pairs = []
    for _ in range(4000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            b ^= 1 << bit
        pairs += [a, b]
    at, keys = simhash.keys_of(np.array(pairs, np.uint64).view(np.int64))
    own = {}
    for k, key in zip(at.tolist(), keys.tolist(), strict=True):
        own.setdefault(k, set()).add(key)
    assert all(own[k] & own[k + 1] for k in range(0, len(pairs), 2))
    assert len(keys) < 70 * len(pairs)
    unlike = [own[k] & own[k + 2] for k in range(0, len(pairs) - 2, 2)]
    assert not any(unlike)


def _expected(made):
    prints = [simhash.fingerprint(text) % 2**64 for _, text, *_ in made]
    parent = list(range(len(made)))

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(range(len(made)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            parent[top(a)] = top(b)
    low = {}
    for k, (i, *_) in enumerate(made):
        low[top(k)] = min((x for x in (low.get(top(k)), i) if x is not None), default=None)
    return sorted(((i, f"{prints[k]:016x}", low[top(k)]) for k, (i, *_) in enumerate(made)), key=str)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    made = rows()
    found = simhash.near_copies(spark.createDataFrame(made, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == _expected(made)


def test_a_large_group_of_near_copies(spark, monkeypatch):
    """Made-up pages that differ in one word or two, so that many share keys and only some are linked."""
    monkeypatch.setattr(simhash, "GROUP", 4)
    rng = random.Random(3)
    base = [f"w{rng.randrange(10**6)}" for _ in range(150)]
    made = []
    for k in range(300):
        words = list(base)
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        made.append((k, " ".join(words), None, None, None))
    found = simhash.near_copies(spark.createDataFrame(made, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == _expected(made)


def test_empty_table(spark):
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_growing_tables_are_not_broadcast(spark):
    """A broadcast table passes through the driver, whose memory does not grow with the input."""
    from carelake.llm import components

    links = spark.range(100).selectExpr("id AS u", "id + 1 AS v")
    members = spark.range(100).selectExpr("id % 9 AS key", "id AS fp", "id AS component")
    for table in (components._star(links, larger=True), components._star(links, larger=False), simhash._close_pairs(members, ["key"])):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
