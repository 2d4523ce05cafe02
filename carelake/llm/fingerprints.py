"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint holds the ``size`` smallest distinct shingle hashes in ascending order, or
all of them if there are fewer. Fingerprints of parts merge to that of the whole, and two of
them tell how much of their texts' shingles are shared. Everything here is a column
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]+"
#: Documents in a range of ids when the next document is looked up; beyond 2**12 ranges they grow instead.
DOCS_PER_RANGE = 2_000
MOST_RANGES_LOG2 = 12


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once a row, not once for each use."""
    return F.transform(F.array(value), body)[0]


def fingerprint(text: Column, size: int = SIZE, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as ``array<bigint>``; null texts count as empty and have none.

    Words are split at ASCII white space and compared in lower case. A text with fewer than
    ``words`` words has one shingle, its whole sequence.
    """
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACE), "")

    def shingles(hashes: Column) -> Column:
        each = F.transform(F.sequence(F.lit(1), F.size(hashes) - (words - 1)), lambda k: F.xxhash64(*[F.get(hashes, k + (j - 1)) for j in range(words)]))
        return F.when(F.size(hashes) >= words, each).when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return smallest(_let(F.transform(split, lambda word: F.xxhash64(word)), shingles), size)


def smallest(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes, ascending."""
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts taken together, without shingles that span both."""
    return smallest(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both texts (0 to 1).

    Two texts without shingles are alike (1); one without is unlike any other (0).
    """
    both = F.size(merge(a, b, size))
    shared = F.size(F.array_intersect(merge(a, b, size), F.array_intersect(a, b)))
    return F.when(both == 0, F.lit(1.0)).otherwise(shared / both)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint is not full."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second one has too (0 to 1)."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(a, F.hex), ",")


def from_text(text: Column) -> Column:
    """The fingerprint that ``as_text`` wrote."""
    hashes = F.transform(F.array_remove(F.split(text, ","), ""), lambda x: F.conv(x, 16, -10).cast("bigint"))
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _ranges(docs: DataFrame) -> Column:
    """Number of the range of ids that a row falls into, by descending doc_id; null ids fall into the last.

    The borders are quantiles of the ids, so ranges hold about equally many documents.
    """
    steps, rows = 1, docs.count()
    while 2**steps * DOCS_PER_RANGE < rows and steps < MOST_RANGES_LOG2:
        steps += 1
    shares = [k / 2**steps for k in range(2**steps - 1, 0, -1)]
    borders = F.lit(docs.agg(F.percentile_approx(docs["doc_id"], shares, 10 * 2**steps)).first()[0] or []).cast("array<bigint>")
    search = F.array(*[F.lit(2**k) for k in reversed(range(steps))])
    # Binary search for the number of borders above the id.
    return F.aggregate(search, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(borders, at + step - 1) > docs["doc_id"], docs["doc_id"].isNull()), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts beside those of their next documents.

    Returns doc_id, text, fingerprint, next_text and next_fingerprint. The next document is
    that with the next lower doc_id; after the last comes the first. Rows that share a
    doc_id are ordered by text; rows without one come last. Only one row of each range of
    ids crosses its border, so no task sees all rows and texts are shuffled once.
    """
    docs = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    dealt = docs.withColumn("range", _ranges(docs))
    within = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), F.desc("text"))
    rows = dealt.withColumn("next_text", F.lead("text").over(within)).withColumn("fingerprint", fingerprint(F.col("text")))
    rows = rows.withColumn("next_fingerprint", F.lead("fingerprint").over(within))

    # The first row of each range, handed to the range before it; one row a range, so these are few.
    tops = dealt.groupBy("range").agg(F.max("doc_id").alias("top"))
    heads = dealt.join(F.broadcast(tops), "range").where(F.col("doc_id").eqNullSafe(F.col("top"))).groupBy("range").agg(F.max("text").alias("head"))
    in_order = Window.orderBy("range")
    first = F.first("head").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select("range", F.coalesce(F.lead("head").over(in_order), first).alias("head"))
    heads = heads.withColumn("head_fingerprint", fingerprint(F.col("head")))
    return rows.join(heads, "range").select(
        "doc_id", "text", "fingerprint", F.coalesce("next_text", "head").alias("next_text"), F.coalesce("next_fingerprint", "head_fingerprint").alias("next_fingerprint")
    )


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The copy's last floor(n / 2) code points are replaced by the first as many (or all) of
    the next document (see ``with_next``). Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (see ``as_text``), near_edited and near_next.
    """
    rows = with_next(docs)
    size = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int")), F.substring("next_text", F.lit(1), F.floor(size / 2).cast("int")))
    rows = rows.withColumn("edited", edited).withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"), as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
