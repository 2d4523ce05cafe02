import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from carelake.llm import decontamination, fingerprints, language, personal_data, quality
from tests.llm.texts import FOLD, SCHEMA, rows, shingles


def test_fingerprints_estimate_resemblance_containment_and_size(spark):
    made = [row for row in rows() if row[0] is not None]
    docs = spark.createDataFrame(made, SCHEMA).select("doc_id", "text", fingerprints.fingerprint(F.col("text")).alias("f")).dropDuplicates(["doc_id"])
    a, b = docs.toDF("a", "ta", "fa"), docs.toDF("b", "tb", "fb").where("b >= 60")
    pairs = a.join(b, F.col("a") < F.col("b")).select(
        "ta", "tb", fingerprints.resemblance(F.col("fa"), F.col("fb")).alias("j"), fingerprints.containment(F.col("fa"), F.col("fb")).alias("c"),
        fingerprints.distinct_shingles(F.col("fa")).alias("n"), (fingerprints.from_text(fingerprints.as_text(F.col("fa"))) == F.col("fa")).alias("same"))
    for row in pairs.collect():
        x, y = shingles(row.ta), shingles(row.tb)
        assert row.same
        assert row.j == pytest.approx(len(x & y) / len(x | y) if x | y else 1.0, abs=0.15)
        assert row.n == pytest.approx(len(x), rel=0.35)
        if len(x) < 128 and len(y) < 128:
            assert row.c == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=0.15)


def test_edited_texts_take_the_next_documents_start(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "DOCS_PER_RANGE", 7)  # several ranges of ids
    made = sorted({row[0]: row for row in rows() if row[0] is not None}.values(), reverse=True)
    found = {row.doc_id: row for row in fingerprints.compare_edited(spark.createDataFrame(made, SCHEMA)).collect()}
    for row, following in zip(made, made[1:] + made[:1], strict=True):
        text, after = row[1] or "", following[1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        own = found[row[0]]
        assert (own.n_chars, own.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (own.near_next == 1.0) == (own.fingerprint == found[following[0]].fingerprint)
    assert fingerprints.compare_edited(spark.createDataFrame(rows(), SCHEMA)).count() == len(rows())
    assert fingerprints.compare_edited(spark.createDataFrame([], SCHEMA)).count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


@pytest.mark.parametrize("bytes_per_part", [decontamination.BYTES_PER_PART, 300])
def test_contamination_equals_a_search_of_all_windows(spark, monkeypatch, bytes_per_part):
    monkeypatch.setattr(decontamination, "BYTES_PER_PART", bytes_per_part)
    made = rows()
    items = [(1, " ".join(made[3][1].split()[:25])), (2, "two words"), (3, made[36][1].split(" ", 20)[-1]), (10, made[36][1]), (4, None), (5, "..."), (6, "one")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(len(words) - 9, bool(words))):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    docs, benchmark = spark.createDataFrame(made, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    wanted = []
    for i, text, *_ in made:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    found |= own
                    hit.update(range(k, k + size))
        wanted.append(str((i, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))))
    assert sorted(str(tuple(row)) for row in decontamination.contamination(docs, benchmark).collect()) == sorted(wanted)

    clean = decontamination.without_passages(docs, benchmark)
    assert clean.schema == docs.schema
    assert decontamination.contamination(clean, benchmark).where("n_hit > 30").count() == 0
    untouched = {row[1] for row, w in zip(made, wanted, strict=True) if w.endswith("False)")}
    assert untouched <= {row.text for row in clean.collect()}


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, match):
    digits = re.sub(r"\D", "", match)
    if kind == "ip":
        return all(len(part) < 9 and int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers for the test.
    texts = ["mail a.b+c@x-y.example.com, or @@a@b.c@d.e", "1.2.3.4.5.6.7.8 300.1.2.3 0255.1.1.1", "card 4111 1111-1111 1111 5", "4111111111111111 and 4111111111111112",
             "+1 (988) 555-2485 or +12", "é 10.0.0.1 é@b.co", "9" * 6000 + ".1.1.1", None, "", "nothing here"]
    rng = random.Random(4)
    texts += ["".join(rng.choice("a1.@+- 2") for _ in range(200)) for _ in range(60)]
    found = {row.doc_id: row for row in personal_data.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    some = 0
    for k, text in enumerate(texts):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text or "") if _valid(kind, m.group())]
        wanted = ",".join(span for _, _, span in sorted(spans))
        assert found[k].spans == wanted
        assert found[k].base_sha256 == hashlib.sha256(wanted.encode()).hexdigest()
        assert found[k].n_email == wanted.count("email")
        some += len(spans)
    assert some > 50


def test_contexts_reveal_identifiers_that_the_patterns_miss(spark):
    # Made-up addresses for the test.
    seeds = [(k, f"text {k} please write to user{k}@mail.example.com today") for k in range(40)]
    docs = spark.createDataFrame([*seeds, (100, "please write to user7@localhost today"), (101, "we walk to user8 often")], "doc_id long, text string")
    contexts = personal_data.learn_contexts(docs)
    assert {row.context: row.kind for row in contexts.collect()} == {"write to": "email"}
    found = {row.doc_id: row.spans for row in personal_data.find(docs, contexts).collect()}
    assert found[100] == "email:16:31" and found[101] == ""
    masked = {row.doc_id: row.text for row in personal_data.masked(docs, contexts).collect()}
    assert masked[100] == "please write to [EMAIL] today" and masked[101] == "we walk to user8 often"


def test_contexts_reveal_numbers_written_with_spaces(spark):
    # Made-up phone and card numbers for the test.
    cards = [c for k in range(200) if _valid("card", c := f"4111 1111 1111 {1000 + k}")]
    texts = [f"text {k} please call me +1 (974) 555-{3000 + k} today" for k in range(20)] + [f"text {k} we charged card {c} today" for k, c in enumerate(cards)]
    unseen = ["please call me (974) 555 3436 today", "we charged card 4111 1111 1111 today"]
    docs = spark.createDataFrame(list(enumerate(unseen + texts)), "doc_id long, text string")
    masked = {row.doc_id: row.text for row in personal_data.masked(docs, personal_data.learn_contexts(docs)).collect()}
    assert masked[0] == "please call me [PHONE] today" and masked[1] == "we charged card [CARD] today"
    assert masked[2] == "text 0 please call me [PHONE] today"


def test_contexts_stay_when_other_documents_are_added(spark):
    # Made-up addresses for the test.
    few = [f"please write to user{k}@mail.example.com today" for k in range(6)] + ["please write to user7@localhost today"]
    many = [f"{a}{b} knows: {a}{b}@example.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in range(60)]
    docs = spark.createDataFrame(list(enumerate(few + many)), "doc_id long, text string")
    contexts = personal_data.learn_contexts(docs)
    assert ("write to", "email") in {tuple(row) for row in contexts.collect()}
    assert {row.doc_id: row.text for row in personal_data.masked(docs, contexts).collect()}[6] == "please write to [EMAIL] today"


def test_language_profiles_tell_held_out_documents_apart(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    profiles = language.learn_profiles(docs.where(~held_out))
    judged = language.identify(docs.where(held_out), profiles).join(docs, "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = language.identify(spark.createDataFrame(rows(), SCHEMA), profiles)
    assert odd.count() == len(rows()) and odd.where("score not between 0 and 1").count() == 0
    assert language.identify(spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string"), profiles).where("lang_pred = 'und'").count() == 3
    assert language.learn_profiles(docs.limit(0)) == {}


def test_profiles_count_every_document(spark):
    """Of 20,000 made-up texts three have a letter of their own."""
    docs = spark.range(20_000).selectExpr("'xx' AS lang", "CASE id WHEN 5000 THEN 'q' WHEN 11000 THEN 'w' WHEN 19000 THEN 'z' ELSE 'a b' END AS text")
    assert {ord(letter) for letter in "abqwz"} <= set(language.learn_profiles(docs)["xx"])


def test_all_profiles_are_learned_in_one_pass_and_texts_scored_together_as_alone(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    profiles, _ = language._profiles(docs.select("text", "lang").mapInArrow(counted, "text string, lang string"), F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    assert read.value == docs.count()
    assert profiles == language.learn_profiles(docs)
    comparer = language.Comparer(profiles)
    texts = [(row["text"] or "").lower().encode() for row in docs.limit(50).collect()] + [b"", b"12", b"a", "é".encode()]
    together = list(zip(*(list(x) for x in comparer.best(texts))))
    assert together == [tuple(x[0] for x in comparer.best([text])) for text in texts]


def test_texts_in_an_unlisted_language_are_dropped_and_short_listed_ones_stay(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").where("length(text) > 500")
    listed = docs.where("lang != 'es'")
    profiles, least = language.learn_profiles(listed), language.learn_least_scores(listed)
    kept = {row["lang"]: row["count"] for row in language.in_known_languages(docs, profiles, least).groupBy("lang").count().collect()}
    total = {row["lang"]: row["count"] for row in docs.groupBy("lang").count().collect()}
    assert kept.pop("es", 0) < 0.05 * total.pop("es")
    assert sum(kept.values()) > 0.99 * sum(total.values())
    short = listed.withColumn("text", F.substring_index("text", " ", 6))
    assert language.in_known_languages(short, profiles, least).count() > 0.98 * short.count()


def test_quality_is_learned_for_held_out_documents(spark, medium):
    docs, labels = (spark.read.parquet(f"{medium}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    weights = quality.train(docs, labels.where(~held_out))
    judged = quality.score(docs.where(held_out), weights).join(labels, "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    odd = quality.score(spark.createDataFrame(rows(), SCHEMA), weights)
    assert odd.count() == len(rows()) and odd.where("score is null or score not between 0 and 1").count() == 0


def test_digits_with_spaces_are_taken_to_the_last():
    text = "please call me 9 7 4 5 5 5 3 4 3 6, or not"  # made up
    found = {start: spaced for _, start, _, spaced in personal_data._identifiers(text, [])}
    assert text[15 : found[15]] == "9 7 4 5 5 5 3 4 3 6" and set(found.values()) == {found[15]}
    table = "see numbers " + "12 345 " * 200_000
    assert sum(1 for _ in personal_data._identifiers(table, [])) == 400_000


def test_ranges_with_few_scores_follow_their_neighbours():
    least = language._least_scores({2: (500, 0.4), 3: (10, 0.5), 5: (500, 0.5)})
    assert least == pytest.approx([0.36, 0.36, 0.36, 0.36, 0.36, *[0.45] * 6])
    assert language._least_scores({1: (3, 0.5), 4: (9, 0.45)}) == pytest.approx([0.405] * 11)
    assert language._least_scores({}) == [language.LEAST_SCORE] * 11
