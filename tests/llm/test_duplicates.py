import hashlib
import itertools

import pytest

from carelake.llm import near_duplicates, repeated_passages
from carelake.llm.components import components
from carelake.llm.scratch import Scratch
from tests.llm.texts import SCHEMA, rows, shingles, spaced


def _groups(ids, links):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, seed):
    made = rows(seed)
    sets = {i: shingles(text) for i, text, *_ in made if i is not None}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = _groups(sets, linked)
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, SCHEMA)).collect()
    assert len(found) == len(made)
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], row.doc_id == group[row.doc_id])


def test_copies_that_only_meet_through_other_copies_are_connected(spark):
    """A chain: each text shares 75 per cent with the next, less with the others."""
    made = [(k, " ".join(f"w{x}" for x in range(12 * k, 12 * k + 100)), None, None, None) for k in range(12)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, SCHEMA)).collect()
    assert {row.component_id for row in found} == {0}


def test_filtering_keeps_columns_and_one_document_of_each_group(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.schema == docs.schema
    texts = [row.text for row in kept.collect()]
    assert sum(text == rows()[25][1] for text in texts) == 2  # the original, and the row without an id


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, 100 + k) for k in range(1, 9)] + [(7, 7), (201, 200), (200, 202), (202, 201)]
    found = components(spark.createDataFrame(links, "u long, v long"), Scratch(spark, "test"))
    expected = _groups({x for link in links for x in link}, links)
    assert {row.u: row.v for row in found.collect()} == {a: b for a, b in expected.items() if a != b}


def test_repeated_passages_equal_a_search_of_all_windows(spark):
    made = rows()
    words = {i: spaced(text) for i, text, *_ in made if i is not None}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    removed_any = 0
    for row in repeated_passages.remove_repeats(spark.createDataFrame(made, SCHEMA), with_text=True).collect():
        if row.doc_id is None:
            assert row.n_removed == 0
            continue
        own = words[row.doc_id]
        gone = set()
        for k in range(len(own) - 12):
            if first[tuple(own[k : k + 13])] < row.doc_id:
                gone.update(range(k, k + 13))
        kept = " ".join(word for k, word in enumerate(own) if k not in gone)
        assert (row.n_words, row.n_removed, row.kept_text) == (len(own), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        removed_any += len(gone)
    assert removed_any > 300
