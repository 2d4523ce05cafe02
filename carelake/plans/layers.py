"""Bronze and silver processing of one source, shared by the full rebuild and the
incremental load, which differ only in how they store tables.

Per source: write bronze; clean it into the silver table; if a rule sets rows aside, clean
those again and keep them in the shared checkpoint folder until both quarantine sets are
written. Few rows are set aside, so this moves far less than storing every cleaned row
twice. Independent sources run as concurrent Spark jobs, so small sources do not wait on
large ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.parsing import DATE_FORMAT
from carelake.operators.cleanse import (
    ACUITY_REASON,
    BAD_ACUITY,
    BAD_COMMUNITY,
    COMMUNITY_REASON,
    CleanResult,
    clean_source,
    flag_rules,
    type_columns,
)
from carelake.session import checkpoint_dir
from carelake.sources.exports import to_bronze
from carelake.sources.storage import delete_folder

# How many sources are processed at once.
SOURCE_PARALLELISM = 8


@dataclass
class LayerStore:
    """Where one job keeps its tables: each function writes a frame and returns it read back."""

    bronze: Callable[[DataFrame, str], DataFrame]
    silver: Callable[[DataFrame, str], DataFrame]
    quarantine: Callable[[DataFrame, str, str], None]
    empty_sets: bool = True  # whether quarantine sets without rows are written too


@dataclass
class SourceOutcome:
    source: str
    bronze_files: list[tuple[str, int]] = field(default_factory=list)
    stats: tuple | None = None
    silver: DataFrame | None = None
    bronze: DataFrame | None = None
    quarantine_hits: list[tuple[str, int]] = field(default_factory=list)
    quarantined: dict[str, DataFrame] = field(default_factory=dict)
    failure: str | None = None
    bronze_failed: bool = False

    @property
    def bronze_rows(self) -> int:
        return sum(n for _, n in self.bronze_files)


def _reason(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def process_source(spark: SparkSession, source: str, raw: DataFrame, run_ts: str, store: LayerStore,
                   clean: bool = True, date_formats: Sequence[str] = (DATE_FORMAT,)) -> SourceOutcome:
    """Bronze (and, with ``clean``, silver and quarantine) for one source."""
    out = SourceOutcome(source)
    try:
        out.bronze = store.bronze(to_bronze(raw, run_ts), source)
    except Exception as exc:  # the source could not be loaded; the others go on
        out.failure = _reason(exc)
        out.bronze_failed = True
        return out
    data = out.bronze.drop("ingestion_timestamp")
    if not clean:
        counts = out.bronze.groupBy("source_file").count().collect()
        out.bronze_files = sorted((r.source_file, int(r["count"])) for r in counts)
        return out
    once = f"{checkpoint_dir(spark)}/carelake-cleaned-{uuid.uuid4().hex}"
    try:
        result = clean_source(source, data, date_formats)
        out.silver = store.silver(result.silver, source)
        # The rules look at one row at a time, so they can be counted before duplicates are removed.
        per_file = flag_rules(type_columns(data, date_formats)).groupBy("source_file").agg(
            F.count(F.lit(1)).alias("bronze_rows"), F.count_if(F.col(BAD_ACUITY) | F.col(BAD_COMMUNITY)).alias("set_aside")
        ).collect()
        out.bronze_files = sorted((r.source_file, int(r.bronze_rows)) for r in per_file)
        aside = result.flagged.filter(F.col(BAD_ACUITY) | F.col(BAD_COMMUNITY))
        acuity = community = 0
        if any(r.set_aside for r in per_file):
            aside.write.parquet(once)
            aside = spark.read.schema(result.flagged.schema).parquet(once)
            acuity, community = aside.agg(F.count_if(BAD_ACUITY), F.count_if(BAD_COMMUNITY)).first()
        else:
            aside = result.flagged.limit(0)
        done = CleanResult(source, data, aside)
        kept = out.silver.count()
        out.stats = (source, out.bronze_rows, out.bronze_rows - kept - community, acuity, community, kept)
        if done.has_acuity_rule:
            out.quarantined["acuity"] = done.acuity_quarantine
            if acuity or store.empty_sets:
                store.quarantine(done.acuity_quarantine, source, "acuity")
            if acuity:
                out.quarantine_hits.append((ACUITY_REASON, acuity))
        if done.has_community_rule:
            out.quarantined["community"] = done.community_quarantine
            if community or store.empty_sets:
                store.quarantine(done.community_quarantine, source, "community")
            if community:
                out.quarantine_hits.append((COMMUNITY_REASON, community))
    except Exception as exc:  # the source is reported REJECTED; the others go on
        out.failure = _reason(exc)
        if not out.bronze_files:
            counts = out.bronze.groupBy("source_file").count().collect()
            out.bronze_files = sorted((r.source_file, int(r["count"])) for r in counts)
    finally:
        delete_folder(spark, once)
    return out


def process_sources(spark: SparkSession, raw: dict[str, DataFrame], run_ts: str, store: LayerStore,
                    parallelism: int = SOURCE_PARALLELISM, clean: bool = True,
                    date_formats: Sequence[str] = (DATE_FORMAT,)) -> list[SourceOutcome]:
    """Runs ``process_source`` for every source, concurrently; results keep the input order."""
    checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(raw)))) as pool:
        futures = [pool.submit(process_source, spark, s, df, run_ts, store, clean, date_formats) for s, df in raw.items()]
        return [f.result() for f in futures]


def run_in_parallel(tasks: list[Callable[[], object]], parallelism: int = SOURCE_PARALLELISM) -> list:
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks) or 1))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]
