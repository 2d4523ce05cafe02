import hashlib
import random
import re

import pytest

from carelake.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _made(seed):
    """Made-up chat turns: shared openings, equal conversations, nulls, and ids that are listed without turns."""
    rng = random.Random(seed)
    rows = []
    for c in range(150):
        for t in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((c, t, "user" if t % 2 == 0 else "assistant", f"say {'again ' * t}{rng.choice([0, 0, 0, 1, 2]) if t < 4 else 0}", "x"))
    rows += [(200, None, None, None, None), (200, 1, "user", "", None), (201, None, "", "", None), (None, 1, "user", "lost", None)]
    rows += [(300 + c, 0, "user", f"only {c}", None) for c in range(300)]
    return rows, [(c,) for c in [*range(150), 500, 501, None]]


def _plain(rows, listed):
    turns = {c: [] for (c,) in listed if c is not None}
    for c, t, role, text, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    paths = {c: tuple((role, text) for _, role, text in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    out, totals = [], {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        own = (len(members[path]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        totals[path] = (sum(totals[b][0] for b in below) or 1, own + sum(totals[b][1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
        parent = min(members[path[:-1]]) if path else None
        out.append((min(members[path]), len(path), parent, len(members[path]), len(below), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_a_dictionary_of_all_openings(spark, seed):
    rows, listed = _made(seed)
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(listed, "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == _plain(rows, listed)


def test_parts_of_a_tree_give_the_whole_tree():
    """Cutting the sorted keys anywhere changes no node."""
    rng = random.Random(4)
    keys = sorted({b"".join(bytes([rng.choice((1, 2, 77))]) * 16 for _ in range(rng.randint(0, 6))) for _ in range(200)} | {bytes([k]) * 16 for k in range(256)})
    parts = lambda chosen: [prefix_trie.Part(k, [3] * (len(k) // 16), 2, i, ends=str(i)) for i, k in enumerate(keys) if k in chosen]
    whole, rest = prefix_trie.nodes(parts(set(keys)), ())
    assert not rest and len(whole) == len({k[: 16 * d] for k in keys for d in range(len(k) // 16 + 1)})
    key = lambda row: tuple(str(row[c]) for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
    for step in (1, 7, 60):
        complete, left = [], []
        for k in range(0, len(keys), step):
            some = keys[k : k + step]
            done, more = prefix_trie.nodes(parts(set(some)), (some[0], some[-1]))
            complete, left = complete + done, left + more
        top, none = prefix_trie.nodes(left, ())
        assert not none and sorted(map(key, complete + top)) == sorted(map(key, whole))
        names = {row["key"]: row["conv_id"] for row in complete + top if row["key"] is not None}
        parent = lambda row: row["parent_conv_id"] if row["parent_key"] is None else names[row["parent_key"]]
        assert sorted((*key(r), str(parent(r))) for r in complete + top) == sorted((*key(r), str(parent(r))) for r in whole)


def test_trees_of_few_keys_carry_open_nodes_on(monkeypatch):
    keys = sorted({bytes([a]) * 16 + bytes([b]) * 16 * (b % 3) for a in range(4) for b in range(9)})
    rows = [{"key": k, "words": [2] * (len(k) // 16), "first": i, "convs": 1, "ids": str(i)} for i, k in enumerate(keys)]
    grown = []
    for at_once in (2, 3, 50_000):
        monkeypatch.setattr(prefix_trie, "KEYS_AT_ONCE", at_once)
        out = [r for b in prefix_trie._grow(iter([prefix_trie._batch(rows, prefix_trie.PIECE)])) for r in b.to_pylist()]
        top = prefix_trie._finish(iter([prefix_trie._batch([r for r in out if r["words"] is not None], prefix_trie.PARTIAL)]))
        complete = [r for r in out if r["words"] is None] + [r for b in top for r in b.to_pylist()]
        grown.append(sorted(str([r[c] for c in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")]) for r in complete))
    assert grown[0] == grown[1] == grown[2]


def test_very_long_conversations_do_not_recurse():
    keys = [b"\1" * 16 * k for k in range(1, 3000, 7)]
    done, _ = prefix_trie.nodes([prefix_trie.Part(k, [1] * (len(k) // 16), 1, i) for i, k in enumerate(keys)], ())
    assert len(done) == len(keys[-1]) // 16 + 1 and all(row["n_leaves"] == 1 for row in done)


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
