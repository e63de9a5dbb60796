"""Stored tables that take in weekly dumps one at a time.

For every dump, in date order, there is one state: what the table holds after
that dump. A state is named by a digest of all dumps up to it, by their dates and
lines. So a dump that is applied already is recognised and left alone, and a
dump that came late or was replaced leads to new states from there on; those
before it still hold.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.projects import dump_date
from quarry.session import path_exists


def dump_digests(lines: DataFrame) -> list[tuple]:
    """(dump_date, digest) of every dump in date order; the digest depends on all its lines, not on their order."""
    line = F.xxhash64("path", "line_no", "line_id", "value")
    dumps = lines.groupBy(dump_date("path").alias("dump_date")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(line).alias("x"), F.sum(F.pmod(line, F.lit(1 << 31))).alias("s")
    )
    # one row for each dump
    rows = dumps.filter(F.col("dump_date").isNotNull()).orderBy("dump_date").collect()
    return [(r.dump_date, f"{r.n}:{r.x}:{r.s}") for r in rows]


def _log(spark: SparkSession, store: str, dumps: list[tuple], folders: list[str]) -> None:
    """Notes the dumps of the present table in ``applied``, if they aren't there already."""
    path = f"{store}/applied"
    if path_exists(spark, f"{path}/_SUCCESS") and {r.state for r in spark.read.parquet(path).collect()} == set(folders):
        return
    entries = [(date, folder) for (date, _), folder in zip(dumps, folders, strict=True)]
    spark.createDataFrame(entries, "dump_date date, state string").coalesce(1).write.mode("overwrite").parquet(path)


def stored_states(
    spark: SparkSession,
    lines: DataFrame,
    rows: DataFrame,
    store: str,
    apply: Callable[[DataFrame | None, DataFrame], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> list[str]:
    """Folders of the states after each dump of ``lines``, in date order; missing ones are computed.

    ``rows`` are the lines' records, with ``dump_date``. ``apply`` takes the state
    before a dump (None at first) and the dump's rows, and returns the new state.
    ``applied`` below ``store`` lists the dumps and their states.
    """
    folders, digest = [], ""
    dumps = dump_digests(lines)
    for date, content in dumps:
        digest = hashlib.sha1(f"{digest}|{date}|{content}".encode()).hexdigest()
        folders.append(f"{store}/states/{date}-{digest[:20]}")
    done = [path_exists(spark, f"{folder}/_SUCCESS") for folder in folders]
    first = done.index(False) if False in done else len(done)
    if first == len(dumps):
        _log(spark, store, dumps, folders)
        return folders
    # parsed once; each step then reads the files of its own dump
    landed = f"{store}/rows/{folders[-1].rpartition('/')[2]}"
    pending = rows.filter(F.col("dump_date") >= F.lit(dumps[first][0]))
    pending.repartition("dump_date", F.pmod(F.xxhash64(*rows.columns), F.lit(8))).write.mode("overwrite").partitionBy("dump_date").parquet(landed)
    new = spark.read.schema(rows.schema).parquet(landed)
    before = spark.read.parquet(folders[first - 1]) if first else None
    for (date, _), folder in list(zip(dumps, folders, strict=True))[first:]:
        state = apply(before, new.filter(F.col("dump_date") == F.lit(date)))
        state.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
        before = spark.read.schema(state.schema).parquet(folder)
    _log(spark, store, dumps, folders)
    return folders
