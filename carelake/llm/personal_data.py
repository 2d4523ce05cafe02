"""Personal data in texts: fixed patterns, and lexical contexts learned from what they find.

Matches of the fixed patterns are seeds. The words before a seed form a context; contexts
that introduce several different seeds are counted in all texts, and contexts and the
identifiers they introduce score each other over a few rounds in Spark. Identifiers that
only a trusted context reveals are added to the fixed patterns' matches. Contexts are
Spark tables throughout, so their number has no bound.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.scratch import Scratch

KINDS = ("email", "ip", "card", "phone")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
#: A number's match always begins where its digits do, so later digits need no try.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Words of a context, and the different seeds that one must introduce.
CONTEXT_WORDS = 2
LEAST_SEEDS = 5
#: Rounds of scoring, and the trust a context needs.
ROUNDS = 3
LEAST_TRUST = 0.8
#: Contexts are counted only if they fall into the slot of a candidate; the rest of the choice is a join.
SLOTS = 1 << 20
#: Characters of text whose contexts are counted at a time (a longer text is taken whole).
SLICE_CHARS = 1 << 20
_MARKED = re.compile(r"[0-9@]\S*")
#: What a context may introduce: a run without white space that holds a digit or an at sign, less its marks.
_IDENTIFIER = re.compile(r"[^\s\"'(<]*[0-9@][^\s\"')>]*[^\s\"')>.,;:!?]")
#: After contexts of these kinds also groups of digits with single spaces between them, up to the last.
SPACED_KINDS = ("card", "phone")
_GROUPS = re.compile(r"\+?(?:\([0-9]+\)|[0-9]+)(?:[\x20.-]?\([0-9]+\)|[\x20.-]?(?<=[\x20.)-])[0-9]+)*+")
#: Longer runs of digits are compared by their beginning and length.
LONGEST_NAME = 200

#: Columns added to documents for a while.
REVEALED, TEXT_KEY = "_revealed_spans", "_text_key"

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from each at sign so that texts without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and _LOCAL.match(text[begin - 1]):
            begin -= 1
        found = _EMAIL.match(text, begin) if begin < at else None
        if found:
            yield found.start(), found.end(), "email"
        done = found.end() if found else at + 1
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start and then kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [(m.start(), m.end(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m.group().split("."))]
        for m in _CARD.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), m.end(), "card"))
        spans += [(m.start(), m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(re.sub("[^0-9]", "", m.group())) <= 15]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def _context(text: str, start: int) -> str | None:
    """The words before a place, in lower case."""
    width = 80
    while start and text[start - 1].isspace():
        begin = max(0, start - width)
        words = text[begin:start].split()
        if len(words) > CONTEXT_WORDS or (not begin and len(words) == CONTEXT_WORDS):
            return " ".join(words[-CONTEXT_WORDS:]).lower()
        if not begin:
            break
        width *= 4
    return None


def _identifiers(text: str, base: list[Span]) -> Iterator[tuple[str, int, int, int]]:
    """Context, start and end of every identifier after white space, and its end after a context of ``SPACED_KINDS``.

    Spans in ``base`` are taken whole.
    """
    ends = {start: end for start, end, _ in base}
    run_end = 0  # of the last groups; those that begin within them end there too
    for found in _MARKED.finditer(text):
        start = found.start()
        while start and not text[start - 1].isspace():
            start -= 1
        if context := _context(text, start):
            plain = _IDENTIFIER.match(text, start)
            end = ends.get(start) or (plain.end() if plain else start)
            if start >= run_end and start not in ends and (groups := _GROUPS.match(text, start)):
                run_end = groups.end()
            spaced_end = end if start in ends else max(end, run_end)
            if spaced_end > start:
                yield context, start, end, spaced_end


def _name(text: str, start: int, end: int) -> str | None:
    """An entity as its text, or as the beginning and the length of a very long one."""
    return text[start:end] or None if end - start <= LONGEST_NAME else f"{text[start : start + LONGEST_NAME]} {end - start}"


INTRODUCED = "context string, entity string, spaced string, kind string, n long"


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers with their contexts, and seeds (which have a kind) with theirs or none, counted by batch."""
    for batch in batches:
        rows: Counter = Counter()
        for text in filter(None, batch.column(0).to_pylist()):
            base = base_spans(text)
            rows.update((context, _name(text, start, end), _name(text, start, spaced), None) for context, start, end, spaced in _identifiers(text, base))
            rows.update((_context(text, start), _name(text, start, end), None, kind) for start, end, kind in base)
        columns = [pa.array([row[k] for row in rows], pa.string()) for k in range(4)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(rows.values(), pa.int64())], names=[c.split()[0] for c in INTRODUCED.split(", ")])


def _slot(context: str) -> Column:
    """The slot that ``_occurrences`` gives a context."""
    words = F.split(context, " ")
    return (F.crc32(words[0]) * 31 + F.crc32(words[1])) % SLOTS


def _slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Words of several texts in lower case, with an empty one after each text."""
    words: list[str] = []
    size = 0
    for text in filter(None, texts):
        words += text.lower().split()
        words.append("")
        size += len(text)
        if size >= SLICE_CHARS:
            yield words
            words, size = [], 0
    if words:
        yield words


def _occurrences(wanted: np.ndarray):
    """Counts contexts in ``wanted`` slots that a word follows, by slice of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _slices(batch.column(0).to_pylist()):
                distinct = pa.array(words, pa.string()).dictionary_encode()
                hashes = np.array([zlib.crc32(word.encode()) for word in distinct.dictionary.to_pylist()], np.int64)[distinct.indices.to_numpy()]
                found = np.flatnonzero(wanted[(hashes[:-2] * 31 + hashes[1:-1]) % SLOTS]).tolist()
                counts = Counter(f"{words[k]} {words[k + 1]}" for k in found if words[k] and words[k + 1] and words[k + 2])
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["context", "n"])

    return run


def learn_contexts(docs: DataFrame) -> DataFrame:
    """Contexts that reliably introduce personal data, with its kind: context and kind.

    A context's trust is the mean trust of what follows it, where seeds count 1, other words 0
    and unknown identifiers the highest trust of the contexts that introduce them.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    introduced = scratch.store(docs.select("text").mapInArrow(_introduced, INTRODUCED), "introduced")
    seeds = introduced.where("kind is not null")
    counts = seeds.where("context is not null").groupBy("context", "kind").agg(F.sum("n").alias("n"), F.countDistinct("entity").alias("entities"))
    first = F.row_number().over(Window.partitionBy("context").orderBy(F.desc("n"), "kind"))
    candidates = scratch.store(counts.where(F.col("entities") >= LEAST_SEEDS).withColumn("place", first).where("place = 1").select("context", "kind"), "candidates")
    wanted = np.zeros(SLOTS, bool)
    wanted[candidates.select(_slot("context").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    if not wanted.any():
        return candidates
    totals = docs.select("text").mapInArrow(_occurrences(wanted), "context string, n long").groupBy("context").agg(F.sum("n").alias("total"))
    totals = scratch.store(candidates.join(totals, "context"), "totals")
    entity = F.when(F.col("kind").isin(*SPACED_KINDS), F.col("spaced")).otherwise(F.col("entity"))
    follows = introduced.where("kind is null").drop("kind").join(candidates, "context").select("context", entity.alias("entity"), "n")
    follows = follows.where("entity is not null").groupBy("context", "entity").agg(F.sum("n").alias("n"))
    known = seeds.select("entity").distinct().withColumn("seed", F.lit(1.0))
    graph = scratch.store(follows.join(known, "entity", "left"), "graph")
    trust = F.coalesce("seed", F.lit(0.0))
    rated, trusted = graph, None
    for k in range(ROUNDS):
        sums = rated.groupBy("context").agg(F.sum(F.col("n") * trust).alias("sum"))
        trusted = scratch.store(totals.join(sums, "context").select("context", "kind", (F.col("sum") / F.col("total")).alias("context_trust")), f"trust-{k}")
        backed = graph.join(trusted, "context").groupBy("entity").agg(F.max("context_trust").alias("backing"))
        rated, trust = graph.join(backed, "entity"), F.coalesce("seed", "backing")
    return trusted.where(F.col("context_trust") >= LEAST_TRUST).select("context", "kind")


def _candidate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers outside the fixed patterns' spans: text_key, context, start, end and spaced_end."""
    for batch in batches:
        rows = []
        for key, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            base = base_spans(text)
            taken = {start for start, _, _ in base}
            rows += [(key, *found) for found in _identifiers(text, base) if found[1] not in taken]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(types)], names=["text_key", "context", "start", "end", "spaced_end"])


def _with_revealed(docs: DataFrame, contexts: DataFrame | None) -> DataFrame:
    """``docs`` with a last column of what ``contexts`` reveal in each text: a list of (start, end, kind), or null.

    Texts are matched by digest, as ids may be missing or repeated.
    """
    shape = "array<struct<start:bigint,end:bigint,kind:string>>"
    if contexts is None or contexts.isEmpty():
        return docs.withColumn(REVEALED, F.lit(None).cast(shape))
    texts = docs.select(F.sha2("text", 256).alias("text_key"), "text").where("text is not null")
    spans = texts.mapInArrow(_candidate_spans, "text_key string, context string, start long, end long, spaced_end long").distinct().join(contexts, "context")
    end = F.when(F.col("kind").isin(*SPACED_KINDS), F.col("spaced_end")).otherwise(F.col("end"))
    spans = spans.select("text_key", F.struct("start", end.alias("end"), "kind").alias("span")).where("span.end > span.start")
    revealed = spans.groupBy("text_key").agg(F.sort_array(F.collect_list("span")).cast(shape).alias(REVEALED))
    revealed = Scratch(docs.sparkSession, "revealed").store(revealed.withColumnRenamed("text_key", TEXT_KEY), "spans")
    return docs.withColumn(TEXT_KEY, F.sha2("text", 256)).join(revealed, TEXT_KEY, "left").drop(TEXT_KEY)


def all_spans(base: list[Span], revealed: list[dict] | None) -> list[Span]:
    """The fixed patterns' spans and those that contexts reveal elsewhere in the text."""
    added: list[Span] = []
    for start, end, kind in (span.values() for span in revealed or ()):
        if not any(a < end and start < b for a, b, _ in base + added[-1:]):
            added.append((start, end, kind))
    return sorted(base + added, key=lambda span: (span[0], KINDS.index(span[2])))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


FOUND = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def find(docs: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """Personal data in every text: doc_id, counts by kind, base_sha256 and spans.

    Counts and the digest are of the fixed patterns; ``spans`` lists all as kind:start:end in
    code points, joined by commas. Null texts count as empty. One row per row of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = np.zeros((batch.num_rows, len(KINDS)), np.int64), [], []
            for k, (text, revealed) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                base = base_spans(text or "")
                for _, _, kind in base:
                    counts[k, KINDS.index(kind)] += 1
                digests.append(hashlib.sha256(_listed(base).encode()).hexdigest())
                spans.append(_listed(all_spans(base, revealed)))
            columns = [batch.column(0), *map(pa.array, np.ascontiguousarray(counts.T)), pa.array(digests, pa.string()), pa.array(spans, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in FOUND.split(", ")])

    return _with_revealed(docs.select(docs["doc_id"].cast("long"), docs["text"]), contexts).mapInArrow(run, FOUND)


def masked(docs: DataFrame, contexts: DataFrame | None = None) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind in brackets; other columns stay."""
    at = docs.columns.index("text")

    def mask(text: str | None, revealed: list[dict] | None) -> str | None:
        parts, done = [], 0
        for start, end, kind in all_spans(base_spans(text), revealed) if text else ():
            if start >= done:
                parts += [text[done:start], f"[{kind.upper()}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(map(mask, batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()))
            batch = batch.select(range(batch.num_columns - 1))
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return _with_revealed(docs, contexts).mapInArrow(run, docs.schema)
