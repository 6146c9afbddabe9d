"""What the ledgers and the quarantine table store, and the checksums they compare."""

from __future__ import annotations

import hashlib

from barflow.operators.ledger import month_checksums
from barflow.plans import bars, jobs, months
from barflow.schemas import PROCESSED_FILES
from barflow.sources import store, tables
from tests.conftest import tables_dir


def test_entries_are_appended(spark, tmp_path):
    d, path = tables_dir("sf0.001"), str(tmp_path / "ledger")
    tables.file_log(spark, d).write.parquet(path)
    before = spark.read.parquet(path).count()
    entries = months.accepted_file_entries(spark, d)
    current = jobs.record_entries(spark, entries, path, PROCESSED_FILES)
    assert entries.count() > 0
    assert spark.read.parquet(path).count() == before + entries.count()
    assert current.exceptAll(months.upsert_file_ledger(spark, d)).isEmpty()


def test_month_checksum_depends_on_the_rows_alone(spark):
    def checksum(rows):
        frame = spark.createDataFrame([(2026, 7, *r) for r in rows], "year int, month int, ticker string, close double")
        return month_checksums(frame, ["ticker", "close"]).first()["checksum"]

    rows = [("A", 1.0), ("B", 2.0), ("C", None)]
    same = checksum(rows)
    assert checksum(rows[::-1]) == same
    others = [[("A", 1.5), *rows[1:]], [*rows[:2], ("C", 0.0)], [*rows, rows[0]], [*rows, rows[0], rows[0]], rows[:2]]
    assert len({same, *map(checksum, others)}) == 6
