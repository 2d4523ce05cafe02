"""Bronze -> silver: exact-duplicate removal, typing and validation with quarantine.

Columns are typed by name, whatever the source, and a rule applies only where its
columns exist. The rules run in a fixed order: duplicates, care levels, hourly
rate, dates, numbers, acuity range (quarantine, keep the row), community id
(quarantine, drop the row).

Duplicates are removed with one aggregation over all raw columns that also keeps
each row's copy count, so the rule statistics need no second pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.parsing import (
    DATE_FORMAT,
    canonical_care_level,
    is_valid_community,
    parse_date,
    parse_number,
    resolve_hourly_rate,
)
from carelake.sources.exports import data_columns

# Columns read as dates wherever they occur.
DATE_COLUMNS = [
    "dob", "admit_date", "discharge_date", "change_date", "incident_date",
    "move_in_date", "move_out_date", "shift_date", "review_date", "responded_at",
    "created_date", "tour_date", "deposit_date", "snapshot_date",
]

# Columns read as decimal numbers wherever they occur.
NUMBER_COLUMNS = ["acuity_score", "severity", "hours_worked", "monthly_rate", "monthly_rent", "rating"]

# Columns holding a care level.
CARE_LEVEL_COLUMNS = ["care_level", "previous_level", "new_level"]

# Documented acuity range, both ends included.
ACUITY_RANGE = (1.0, 10.0)

# The operator's fourteen communities, C001 to C014, matched exactly.
COMMUNITY_ID_PATTERN = r"^C(00[1-9]|01[0-4])$"

# Quarantine reasons as the quarantine log writes them.
ACUITY_REASON = "Acuity score outside documented 1-10 range"
COMMUNITY_REASON = "Community ID outside C001-C014"

# Rows that one task removes duplicates from. Well compressed rows take up to 650 bytes each while
# they are grouped, so the size of shuffled data says little about the memory a task needs.
ROWS_PER_TASK = 500_000

COPIES = "_copies"
BAD_ACUITY = "_bad_acuity"
BAD_COMMUNITY = "_bad_community"
_FLAGS = [COPIES, BAD_ACUITY, BAD_COMMUNITY]


def dedup_exact(bronze: DataFrame) -> DataFrame:
    """One row per distinct raw row (source_file included), with its copy count.

    Equal rows of different files both stay. The shuffle is hashed on every raw
    column, so no single key can concentrate the data. It comes before the counting:
    hardly any rows are equal, so counting a part of a file first would hold all its
    rows in memory, and well compressed files have very many.

    The rows are counted when this is called, which stored tables answer from their
    metadata. Larger tables then get more tasks, not larger ones.
    """
    keys = data_columns(bronze) + ["source_file"]
    rows = bronze.select(*keys)
    tasks = -(-bronze.count() // ROWS_PER_TASK)
    if tasks > 1:
        dealt = rows.repartition(max(tasks, bronze.sparkSession.sparkContext.defaultParallelism), *keys)
    else:
        dealt = rows.repartition(*keys)
    return dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES))


def type_columns(df: DataFrame, date_formats: Sequence[str] = (DATE_FORMAT,)) -> DataFrame:
    """Care levels canonical, hourly rate resolved, dates and numbers parsed."""
    cols = set(df.columns)
    exprs = []
    for c in df.columns:
        if c in CARE_LEVEL_COLUMNS:
            e = canonical_care_level(c)
        elif c == "hourly_rate" and "role" in cols:
            e = resolve_hourly_rate("hourly_rate", "role")
        elif c in DATE_COLUMNS:
            e = parse_date(c, date_formats)
        elif c in NUMBER_COLUMNS:
            e = parse_number(c)
        else:
            e = F.col(c)
        exprs.append(e.alias(c))
    return df.select(*exprs)


def flag_rules(typed: DataFrame) -> DataFrame:
    """Adds the acuity and community rule flags (false where the column is absent)."""
    cols = set(typed.columns)
    lo, hi = ACUITY_RANGE
    if "acuity_score" in cols:
        a = F.col("acuity_score")
        bad_acuity = F.coalesce(a.isNotNull() & ~a.between(lo, hi), F.lit(False))
    else:
        bad_acuity = F.lit(False)
    if "community_id" in cols:
        c = F.col("community_id")
        bad_comm = F.coalesce(c.isNotNull() & ~is_valid_community(c, COMMUNITY_ID_PATTERN), F.lit(False))
    else:
        bad_comm = F.lit(False)
    return typed.withColumn(BAD_ACUITY, bad_acuity).withColumn(BAD_COMMUNITY, bad_comm)


def _output_columns(flagged: DataFrame) -> list[str]:
    return [c for c in flagged.columns if c not in _FLAGS]


def _with_acuity_rule(flagged: DataFrame) -> list:
    """Output columns with a quarantined acuity nulled (the row itself stays)."""
    out = []
    for c in _output_columns(flagged):
        if c == "acuity_score":
            out.append(F.when(~F.col(BAD_ACUITY), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return out


@dataclass
class CleanResult:
    """The cleaned form of one source and the sets its rules set aside."""

    source: str
    bronze: DataFrame
    flagged: DataFrame

    @property
    def silver(self) -> DataFrame:
        """Typed rows that passed the community check, bad acuity nulled."""
        return self.flagged.filter(~F.col(BAD_COMMUNITY)).select(*_with_acuity_rule(self.flagged))

    @property
    def acuity_quarantine(self) -> DataFrame:
        """Rows whose parsed acuity lies outside the range, value kept."""
        return self.flagged.filter(F.col(BAD_ACUITY)).select(*_output_columns(self.flagged))

    @property
    def community_quarantine(self) -> DataFrame:
        """Full typed rows removed by the community check (acuity rule already applied)."""
        return self.flagged.filter(F.col(BAD_COMMUNITY)).select(*_with_acuity_rule(self.flagged))

    @property
    def has_acuity_rule(self) -> bool:
        return "acuity_score" in self.flagged.columns

    @property
    def has_community_rule(self) -> bool:
        return "community_id" in self.flagged.columns

    def stats(self) -> DataFrame:
        """One row: source_name, bronze_rows, duplicate_rows, acuity_quarantined,
        community_dropped, silver_rows (one pass over the deduplicated rows)."""
        s = self.flagged.agg(
            F.sum(COPIES).cast("long").alias("bronze_rows"),
            F.count(F.lit(1)).alias("_distinct"),
            F.count_if(F.col(BAD_ACUITY)).cast("long").alias("acuity_quarantined"),
            F.count_if(F.col(BAD_COMMUNITY)).cast("long").alias("community_dropped"),
        )
        return s.select(
            F.lit(self.source).alias("source_name"),
            F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("long").alias("bronze_rows"),
            (F.coalesce(F.col("bronze_rows"), F.lit(0)) - F.col("_distinct")).cast("long").alias("duplicate_rows"),
            F.col("acuity_quarantined"),
            F.col("community_dropped"),
            (F.col("_distinct") - F.col("community_dropped")).cast("long").alias("silver_rows"),
        )


def clean_source(source: str, bronze: DataFrame, date_formats: Sequence[str] = (DATE_FORMAT,)) -> CleanResult:
    """Applies the rule chain to one source's bronze rows."""
    deduped = dedup_exact(bronze)
    typed = type_columns(deduped.select(*data_columns(bronze), "source_file", COPIES), date_formats)
    return CleanResult(source, bronze, flag_rules(typed))


def valid_community_ids(bronze: DataFrame) -> DataFrame:
    """``community_id`` values of the rows that pass the community check.

    Removing exact duplicates never changes which values occur, so the distinct
    ids of the cleaned rows can be read from this one-column projection of the
    raw rows without deduplicating whole rows first.
    """
    c = F.col("community_id")
    return bronze.select(c).filter(c.isNotNull() & is_valid_community(c, COMMUNITY_ID_PATTERN))


def community_quarantine_records(source: str, quarantined: DataFrame) -> DataFrame:
    """``source_name, source_file, record_id, community_id`` of rows the community check removed.

    ``record_id`` is the value of the source's first column (its natural id).
    """
    return quarantined.select(
        F.lit(source).alias("source_name"),
        "source_file",
        F.col(data_columns(quarantined)[0]).cast("string").alias("record_id"),
        F.col("community_id").cast("string").alias("community_id"),
    )
