import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelake.llm import packing, token_counts, token_files
from carelake.llm.scratch import Scratch
from carelake.llm.tokens import Encoder
from tests.llm.texts import SCHEMA, rows

END = 2


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def expected():
    """Ids of every row's text by the library itself, and the end id."""
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids + [END] for _, text, *_ in rows()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_whole_texts(name):
    texts = [text for _, text, *_ in rows()] + ["A1, x.. don't, it's. X<|ENDOFTEXT|>.", "\x1c a\x0bb", "İ, ẞ. ΑΣ, ñandú.", ".", "a.b,"]
    ids, bounds = Encoder(_file(name)).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(_file(name))
    for k, text in enumerate(texts):
        assert ids[bounds[k] : bounds[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_with_any_latin_letter_get_the_ids_of_the_library():
    letters = [chr(k) for k in range(0x180) if chr(k).isalpha()]
    words = [word for x in letters for word in (x, f"{x}stanbul", f"stan{x}bul", f"STAN{x}")]
    ids, bounds = Encoder(_file("word_bpe_49k.json")).encode(pa.array(words))
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    wrong = [word for k, word in enumerate(words) if ids[bounds[k] : bounds[k + 1]].tolist() != tokenizer.encode(word, add_special_tokens=False).ids]
    assert wrong == []


def test_an_encoder_forgets_its_words_and_finds_them_again():
    encoder, texts = Encoder(_file("word_bpe_49k.json")), pa.array(["some words, some more", None])
    before = encoder.encode(texts)[0].tolist()
    assert encoder._known
    encoder.forget()
    assert not encoder._known and encoder.encode(texts)[0].tolist() == before


def test_packing_places_every_id_once_without_gaps(spark, expected):
    docs = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(rows())], SCHEMA)
    pieces = packing.pack(docs, _file("word_bpe_49k.json"), END, capacity=512).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        own = np.array(expected[p.doc_id][p.start : p.start + p.length], "<u4")
        assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(own), len(expected[p.doc_id]))
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in (*by_doc.values(), *by_sequence.values()):
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
    assert {k: sum(n for _, n in v) for k, v in by_doc.items()} == {k: len(ids) for k, ids in enumerate(expected)}
    filled = [sum(n for _, n in v) for v in by_sequence.values()]
    assert max(filled) <= 512 and sum(filled) / (512 * len(filled)) > 0.9


def test_balancing_is_near_equal():
    sizes = np.random.default_rng(0).integers(1, 1000, 300)
    totals = np.bincount(packing.balance(sizes.tolist(), 40), sizes, 40)
    assert totals.sum() == sizes.sum() and totals.max() - totals.min() < 20


def test_token_files_give_back_all_ids_in_order(spark, expected):
    path = f"{Scratch(spark, 'test').path}/tokens"
    token_files.write_tokens(spark.createDataFrame(rows(), SCHEMA), path, _file("word_bpe_49k.json"), END)
    found = sorted(token_files.read_tokens(spark, path).collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    at, seen = 0, []
    for row in found:
        assert row.start == at
        at += row.n_tokens
        seen.append((row.doc_id, row.n_tokens, row.ids_crc32))
    wanted = [(row[0], len(own), zlib.crc32(np.array(own, "<u4"))) for row, own in zip(rows(), expected, strict=True)]
    assert sorted(map(str, seen)) == sorted(map(str, wanted))


def test_chosen_documents_ids_are_read_from_token_files(spark, expected):
    path = f"{Scratch(spark, 'test').path}/tokens"
    token_files.write_tokens(spark.createDataFrame(rows(), SCHEMA), path, _file("word_bpe_49k.json"), END)
    chosen = token_files.read_tokens(spark, path).where("doc_id % 2 = 0 or doc_id is null")
    found = [(row.doc_id, row.ids) for row in token_files.read_ids(spark, path, chosen).collect()]
    wanted = [(row[0], ids) for row, ids in zip(rows(), expected, strict=True) if row[0] is None or row[0] % 2 == 0]
    assert sorted(map(str, found)) == sorted(map(str, wanted))


@pytest.mark.parametrize("values", [[], [0], [7], [0, 0, 0], list(range(1000)), [3, 3, 10**9], [5 * k * k for k in range(3000)]])
def test_elias_fano_round_trip_and_select(values):
    coded = token_files.ef_encode(np.array(values, np.int64))
    assert token_files.ef_decode(coded).tolist() == values
    for k in range(0, len(values), 97):
        assert token_files.ef_select(coded, k) == values[k]
    with pytest.raises(IndexError):
        token_files.ef_select(coded, len(values))


def test_token_counts_are_those_of_the_library_and_are_kept(spark):
    import sentencepiece

    path, cache = _file("piece_bpe_32k.model"), Scratch(spark, "test").path
    docs = spark.createDataFrame(rows(), SCHEMA)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    wanted = sorted(str((i, len((t or "").encode()), n := len(processor.encode(t or "")), n > 4096)) for i, t, *_ in rows())
    for _ in range(2):
        found = token_counts.token_counts(spark, docs, path, cache).collect()
        assert sorted(str(tuple(row)) for row in found) == wanted
        stored = spark.read.parquet(cache)
        assert stored.count() == len({t or "" for _, t, *_ in rows()})  # the second run adds nothing
