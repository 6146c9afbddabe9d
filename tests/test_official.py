"""The official daily series, what derives from it, and the raw-zone reports."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest
from barflow.plans import bars
from tests.conftest import duck, tables_dir


def trades_one_by_one(rows):
    """The trades of one ticker's rows, taken in order."""
    entry, out = None, []
    for i, r in enumerate(rows):
        equal = abs(r.ma10 - r.ma20) <= 1e-9 * max(abs(r.ma10), abs(r.ma20))
        if entry is None and not equal and r.ma10 > r.ma20:
            entry = i
        elif entry is not None and not equal and r.ma10 < r.ma20:
            out.append((r.ticker, rows[entry].trade_date, r.trade_date, i - entry, False))
            entry = None
    if entry is not None:
        out.append((rows[0].ticker, rows[entry].trade_date, rows[-1].trade_date, len(rows) - 1 - entry, True))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_accounts_for_every_line(spark, folder):
    d = tables_dir(folder)
    audit = bars.raw_zone_audit(spark, d).toPandas()
    assert audit.file_path.is_unique
    assert (audit.n_lines == audit.n_no_ticker + audit.n_bad_date + audit.n_repeated + audit.n_bars).all()
    assert audit.n_bars.sum() == bars.clean_bars(spark, d).count()
    rejected = {r.source_file for r in bars.quarantine_files(spark, d).collect()}
    assert set(audit[audit.state == "rejected"].file_path) == rejected


def test_recovered_bars_are_those_with_further_formats_only(spark):
    d = tables_dir("sf0.01")
    con = duck(d)
    month_first = con.execute(
        r"SELECT count(*) FROM feed_rows WHERE regexp_matches(trim(date_text), '^\d{2}/\d{2}/\d{4}$')"
    ).fetchone()[0]
    recovered = bars.recover_dropped_bars(spark, d)
    keys = ["date", "ticker", "source_file"]
    assert 0 < recovered.count() <= month_first
    assert recovered.join(bars.clean_bars(spark, d), keys, "left_semi").isEmpty()
    assert recovered.where("date_format(date, 'HH:mm:ss') != '00:00:00'").isEmpty()
    assert bars.recover_dropped_bars(spark, d, ()).isEmpty()


def test_oversized_series_fit_their_blocks(spark):
    d = tables_dir("sf0.001")
    sizes = bars.clean_bars(spark, d).groupBy("ticker").count().toPandas().set_index("ticker")["count"]
    found = bars.oversized_series(spark, d, 100).toPandas().set_index("ticker")
    assert set(found.index) == set(sizes[sizes > 100].index)
    assert (found.rows_per_block <= 100).all() and (found.n_blocks * found.rows_per_block >= found.n_bars).all()
    assert ((found.n_blocks - 1) * 100 < found.n_bars).all()
