"""Jobs that write: the feature table, the ledgers, the raw zone and landing copies.

Every job takes its inputs as DataFrames or paths and its run time as a value.
Writes follow one rule: data first, ledger second. A job that stops between
the two is rerun with the same pending inputs and rewrites the same months, so
it converges without duplicates. Intermediate results are staged as Parquet in
a fresh folder under the checkpoint root (shared storage on a cluster), which
also cuts lineage so a lost executor recomputes from the staged files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.functions.periods import month_index
from barflow.operators import clean, ledger
from barflow.operators.incremental import first_new_rows
from barflow.operators.features import add_features
from barflow.operators.joins import join_summary
from barflow.operators.refresh import refreshed_months
from barflow.operators.snapshot import parse_snapshot
from barflow.schemas import (
    CLEAN_BARS,
    FEATURE_COLUMNS,
    MONTHLY_INGESTIONS,
    PROCESSED_FILES,
    QUARANTINE,
    STOCK_DATA,
    TABLES,
    conform,
)
from barflow.session import ensure_utc, new_work_dir
from barflow.sources import jdbc, landed_months, month_files, raw_csv, store
from barflow.sources.listing import file_checksums


def utc_literal(when: dt.datetime | str) -> Column:
    """A UTC instant as a timestamp literal, whatever the session zone."""
    text = when if isinstance(when, str) else when.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_utc_timestamp(F.lit(text).cast("timestamp_ntz").cast("timestamp"), F.current_timezone())


def _stage(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job created in this run."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def _ledger_entries(files: DataFrame, run_time: Column) -> DataFrame:
    return ledger.ledger_entries(
        files.select(F.col("file_path").alias("file_name"), "etag"), ["file_name"], F.col("etag"), run_time
    )


def transform_pending(
    spark: SparkSession,
    raw_rows: DataFrame,
    listing: DataFrame,
    feature_path: str,
    ledger_path: str,
    run_time: dt.datetime | str,
    quarantine_path: str | None = None,
    block_rows: int | None = None,
    replayed_only: bool = False,
) -> DataFrame:
    """Load every new or changed raw file into the feature table.

    ``raw_rows`` are the raw zone's data lines (values mapped by header name) and
    ``listing`` its objects with ``file_path``, ``etag`` and ``header``. Files are
    pending when the file ledger's current checksum differs from their etag (or
    they are new). Rejected files are written to the quarantine table and stay
    pending. Affected months are replaced, then the accepted files are recorded.
    Returns the feature table after the run, or with ``replayed_only`` just the
    rows whose values were recomputed (kept in a staged table).
    """
    ensure_utc(spark)
    stamp = utc_literal(run_time)
    current = ledger.current_entries(store.read_table(spark, ledger_path, PROCESSED_FILES), ["file_name"])
    flagged = ledger.with_pending_flag(listing, current)
    pending = flagged.where(F.col("pending"))
    pending_rows = join_summary(raw_rows, pending.select(F.col("file_path").alias("source_file")), "source_file", "left_semi")
    rejected, rejected_path = _stage(spark, clean.rejected_files(pending_rows, listing), "rejected-files")
    accepted = pending.join(rejected.select(F.col("source_file").alias("file_path")), "file_path", "left_anti")
    accepted, accepted_path = _stage(spark, accepted.select("file_path", "etag"), "accepted-files")
    try:
        stored = store.read_table(spark, feature_path, STOCK_DATA)
        # Rejected files replace their earlier rows as well: with none.
        replaced = pending.select(F.col("file_path").alias("source_file"))
        new_bars, bars_path = _stage(spark, clean.clean_bars(pending_rows, listing), "new-bars")
        months = refreshed_months(stored, new_bars, replaced, block_rows)
        staged, staged_path = _stage(spark, months, "feature-months")
        _remove_own(spark, bars_path)
        if not staged.isEmpty():
            store.replace_months(staged.drop("_replayed"), feature_path)
        _record_rejects(rejected, quarantine_path, stamp)
        if not accepted.isEmpty():
            store.append(_ledger_entries(accepted, stamp), ledger_path)
        if replayed_only:
            return staged.where(F.col("_replayed")).drop("_replayed")
        _remove_own(spark, staged_path)
    finally:
        _remove_own(spark, accepted_path)
        _remove_own(spark, rejected_path)
    return store.read_table(spark, feature_path, STOCK_DATA)


def record_entries(spark: SparkSession, entries: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Append entries to the ledger at ``path`` and return its current entry per key."""
    store.append(conform(entries, schema), path)
    keys = [f.name for f in schema.fields if f.name not in ("checksum", "processed_date")]
    return ledger.current_entries(store.read_table(spark, path, schema), keys)


def quarantine_files(spark: SparkSession, raw_rows: DataFrame, listing: DataFrame, path: str,
                     run_time: dt.datetime | str) -> DataFrame:
    """Write the files rejected whole, with the reason, to the quarantine table at
    ``path`` and return what it holds."""
    _record_rejects(clean.rejected_files(raw_rows, listing), path, utc_literal(run_time))
    return store.read_table(spark, path, QUARANTINE)


def _record_rejects(rejected: DataFrame, quarantine_path: str | None, stamp: Column) -> None:
    if quarantine_path is None:
        return
    rows = conform(rejected.select("source_file", "reason", "n_rows", stamp.alias("recorded_at")), QUARANTINE)
    if not rows.isEmpty():
        store.append(rows, quarantine_path)


def rebuild_feature_table(
    spark: SparkSession,
    raw_rows: DataFrame,
    listing: DataFrame,
    feature_path: str,
    ledger_path: str,
    run_time: dt.datetime | str,
    quarantine_path: str | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Recompute the whole feature table from every file now in the raw zone,
    overwrite it, and record every loaded file with its etag at the run time."""
    ensure_utc(spark)
    stamp = utc_literal(run_time)
    bars = clean.clean_bars(raw_rows, listing)
    features = add_features(bars, sizing=clean.bar_sizing(raw_rows, listing), block_rows=block_rows)
    store.overwrite_table(features.select(*FEATURE_COLUMNS), feature_path)
    rejected = clean.rejected_files(raw_rows, listing)
    _record_rejects(rejected, quarantine_path, stamp)
    loaded = listing.join(rejected.select(F.col("source_file").alias("file_path")), "file_path", "left_anti")
    store.append(_ledger_entries(loaded, stamp), ledger_path)
    return store.read_table(spark, feature_path, STOCK_DATA)


def land_snapshot(spark: SparkSession, snapshot: DataFrame, landing_path: str) -> DataFrame:
    """Copy the full-history source to ``landing_path`` as CSV unless a copy is
    already there; return the landed copy. What a stopped write left is no copy."""
    if not store.holds_files(spark, landing_path):
        raw_csv.write_snapshot(snapshot, landing_path, mode="append")
    return raw_csv.read_snapshot(spark, landing_path)


def write_month_chunks(spark: SparkSession, month_rows: DataFrame, chunk_root: str) -> DataFrame:
    """Write months as CSV with a header, one folder each; months whose folder exists
    are left untouched. Returns what the chunk root holds."""
    held = month_files.held_months(spark, chunk_root)
    month_files.write_months(month_rows.join(F.broadcast(held), ["year", "month"], "left_anti"), chunk_root)
    return month_files.read_months(spark, chunk_root)


def publish_if_absent(spark: SparkSession, month_rows: DataFrame, raw_root: str) -> DataFrame:
    """Add each month of ``month_rows`` to the raw zone unless it holds the month.

    Returns one row per candidate month with action 'skipped' or 'published'.
    """
    existing = month_files.held_months(spark, raw_root).withColumn("_held", F.lit(True))
    candidates = month_rows.select("year", "month").distinct()
    actions = candidates.join(existing, ["year", "month"], "left").select(
        "year", "month", F.when(F.col("_held"), F.lit("skipped")).otherwise(F.lit("published")).alias("action")
    )
    # Staged so the returned actions stay as decided before the write below.
    actions, _ = _stage(spark, actions, "publish-actions")
    published = actions.where(F.col("action") == "published").select("year", "month")
    write_month_chunks(spark, month_rows.join(published, ["year", "month"], "left_semi"), raw_root)
    return actions


def ingest_months(
    spark: SparkSession,
    snapshot: DataFrame,
    month_log_path: str,
    raw_root: str,
    run_time: dt.datetime | str,
    k: int | None = 1,
) -> DataFrame:
    """Release the next ``k`` months of a full-history source; see :func:`release_months`."""
    ensure_utc(spark)
    parsed = parse_snapshot(snapshot)
    return release_months(spark, parsed, ledger.month_checksums(parsed), month_log_path, raw_root, run_time, k)


def release_months(
    spark: SparkSession,
    rows: DataFrame,
    months: DataFrame,
    month_log_path: str,
    raw_root: str,
    run_time: dt.datetime | str,
    k: int | None = 1,
) -> DataFrame:
    """Release the next ``k`` months with data after the ledger's high-water mark
    (all of them when ``k`` is None) into the raw zone, then record them.

    ``months`` has each month's fingerprint; a month is skipped when the ledger's current
    checksum is equal. Of ``rows`` only the released months are read, if it is partitioned by
    year and month. They are published before the ledger entry is written.
    Returns the released source rows with their ``round`` (1 = earliest month).
    """
    ensure_utc(spark)
    stamp = utc_literal(run_time)
    log = store.read_table(spark, month_log_path, MONTHLY_INGESTIONS)
    index = month_index(F.col("year"), F.col("month"))
    after = months.where(index > F.coalesce(ledger.high_water_index(log), F.lit(-1)))
    # One row per calendar month: a window over a set bounded by the calendar.
    ranked = after.withColumn("round", F.row_number().over(Window.orderBy("year", "month")).cast("int"))
    chosen = ranked if k is None else ranked.where(F.col("round") <= k)
    rounds = chosen.select("year", "month", "round")
    todo = ledger.pending_months(chosen, ledger.current_entries(log, ["year", "month"])).join(rounds, ["year", "month"])
    # Fixed before the ledger changes, since the selection reads it.
    todo, todo_path = _stage(spark, todo.select("year", "month", "round", "checksum"), "release-months")
    first, last = todo.agg(F.min(index), F.max(index)).first()
    due = rows.where(index.between(first, last) if first is not None else F.lit(False))
    released, _ = _stage(spark, due.join(F.broadcast(todo.drop("checksum")), ["year", "month"]), "released-rows")
    if first is not None:
        write_month_chunks(spark, released, raw_root)
        store.append(
            ledger.ledger_entries(todo, ["year", "month"], F.col("checksum"), stamp).select(
                *[f.name for f in MONTHLY_INGESTIONS.fields]
            ),
            month_log_path,
        )
    _remove_own(spark, todo_path)
    return released


def ensure_tables(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Create the feature table and both ledgers when absent (never drops or
    truncates) and describe their columns."""
    for name, schema in TABLES.items():
        parts = ("year", "month") if name == "stock_data" else ()
        store.ensure_table(spark, f"{warehouse_root.rstrip('/')}/{name}", schema, parts)
    rows = [
        (name, f.name, i + 1, f.dataType.simpleString(), f.nullable)
        for name, schema in TABLES.items()
        for i, f in enumerate(schema.fields)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )


def evolve_month_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Add the nullable ``checksum`` column to a month ledger written before it
    existed, keeping every row; return the ledger read with the current schema."""
    stored = spark.read.parquet(path)
    if "checksum" not in [c.lower() for c in stored.columns]:
        # A schema-only file: readers that merge schemas see the new column as NULL.
        spark.createDataFrame([], MONTHLY_INGESTIONS).coalesce(1).write.mode("append").parquet(path)
    return store.read_table(spark, path, MONTHLY_INGESTIONS)


WAREHOUSE_COLUMNS = [
    "date", "ticker", "source_file", "close", "prev_close", "daily_return", "trend_label",
    "ma10", "ma20", "volatility_10d", "year", "month",
]


def warehouse_append(spark: SparkSession, features: DataFrame, url: str, table: str = "stock_data",
                     properties: dict | None = None) -> DataFrame:
    """Create the warehouse feature table with its key when absent, append the rows, and read the table back.

    The rows go to a table of this run over several connections, and one statement then
    adds them all. A repeated key is refused, and a failed append leaves the table as it was.
    """
    key = ["date", "ticker", "source_file"]
    jdbc.create_table(spark, url, table, STOCK_DATA, key, properties)
    scratch = f"appended_{uuid.uuid4().hex[:12]}"
    jdbc.create_table(spark, url, scratch, STOCK_DATA, key, properties)
    try:
        jdbc.append(features.select(*FEATURE_COLUMNS), url, scratch, properties)
        jdbc.execute_all(spark, url, [jdbc.copy_sql(table, scratch, STOCK_DATA.names)], properties)
    finally:
        jdbc.execute(spark, url, f"DROP TABLE {scratch}", properties)
    return jdbc.read_by_month(spark, url, table, properties)


# Numbers closer than this count as equal when stored rows are compared with new ones.
SAME_WITHIN = 1e-6


def _differs(name: str, kind: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if kind == "double":
        return ~F.coalesce(F.abs(old - new) < SAME_WITHIN, old.eqNullSafe(new))
    return ~old.eqNullSafe(new)


def warehouse_upsert(spark: SparkSession, features: DataFrame, url: str, table: str = "stock_data",
                     properties: dict | None = None) -> DataFrame:
    """Make the warehouse table hold exactly ``features``, by (date, ticker, source_file).

    Only rows that differ travel: they go to a table of this run over several
    connections, and one transaction then applies them, so a failed merge leaves the
    table as it was. Returns the table read back, with the ``action`` of each row:
    'inserted', 'updated' or 'kept'.
    """
    key = ["date", "ticker", "source_file"]
    jdbc.create_table(spark, url, table, STOCK_DATA, key, properties)
    new = conform(features, STOCK_DATA)
    old = jdbc.read_by_month(spark, url, table, properties)
    values = [f for f in STOCK_DATA.fields if f.name not in key]
    differs = F.lit(False)
    for f in values:
        differs = differs | _differs(f.name, f.dataType.simpleString())
    joined = old.alias("old").join(new.alias("new"), key, "full")
    # year is never NULL in a feature row, so it tells which side a row has.
    action = (
        F.when(F.col("new.year").isNull(), "deleted").when(F.col("old.year").isNull(), "inserted")
        .when(differs, "updated")
    )
    changes = joined.select(*key, *[F.col(f"new.{f.name}") for f in values], action.alias("action"))
    changes, _ = _stage(spark, changes.where(F.col("action").isNotNull()), "warehouse-changes")
    if not changes.isEmpty():
        scratch = f"changes_{uuid.uuid4().hex[:12]}"
        jdbc.create_table(spark, url, scratch, changes.schema, key, properties, compared=["action"])
        try:
            jdbc.append(changes, url, scratch, properties)
            jdbc.execute_all(spark, url, jdbc.merge_sql(table, scratch, STOCK_DATA.names, key), properties)
        finally:
            jdbc.execute(spark, url, f"DROP TABLE {scratch}", properties)
    stored = jdbc.read_by_month(spark, url, table, properties)
    return stored.join(changes.select(*key, "action"), key, "left").select(
        *STOCK_DATA.names, F.coalesce("action", F.lit("kept")).alias("action")
    )


def warehouse_lookback(spark: SparkSession, new_bars: DataFrame, url: str, history_table: str,
                       n: int = 20, properties: dict | None = None) -> DataFrame:
    """Each new ticker's ``n`` latest stored rows strictly before its first new
    bar, read from the warehouse with the ticker filter and ranking done there.

    The first new row per ticker is written to a table of this run, joined in
    the database, and dropped afterwards. A failed read raises.
    """
    firsts = first_new_rows(new_bars).select(
        "ticker", F.col("_first.date").alias("first_date"), F.col("_first.source_file").alias("first_file")
    )
    scratch = f"first_rows_{uuid.uuid4().hex[:12]}"
    schema = firsts.schema
    jdbc.create_table(spark, url, scratch, schema, ["ticker"], properties, compared=["first_file"])
    try:
        jdbc.append(firsts, url, scratch, properties)
        out = jdbc.read_query(spark, url, jdbc.lookback_sql(url, history_table, scratch, n), properties)
        out = out.select("ticker", "date", "source_file", "close", F.col("rank").cast("int").alias("rank"))
        # Staged before the scratch table is dropped, so the result stays readable.
        result, _ = _stage(spark, out, "warehouse-lookback")
        return result
    finally:
        jdbc.execute(spark, url, f"DROP TABLE {scratch}", properties)


def daily_run(
    spark: SparkSession,
    snapshot: DataFrame,
    raw_rows: DataFrame,
    listing: DataFrame,
    warehouse_root: str,
    landing_path: str,
    raw_root: str,
    run_time: dt.datetime | str,
) -> DataFrame:
    """The daily entry point: ensure tables, land the full-history source, release
    its next month into the raw zone with a ledger entry, then load every pending
    raw file (the given ones plus released months) into the feature table."""
    root = warehouse_root.rstrip("/")
    ensure_tables(spark, root)
    landed = land_snapshot(spark, snapshot, landing_path)
    rows, months = landed_months.by_month(spark, landed, f"{root}/landed_months")
    release_months(spark, rows, months, f"{root}/monthly_ingestions", raw_root, run_time, k=1)
    month_rows, month_listing = pending_month_files(spark, root, raw_root)
    return transform_pending(
        spark,
        raw_rows.select(*month_rows.columns).unionByName(month_rows),
        listing.select("file_path", "etag", "header").unionByName(month_listing),
        f"{root}/stock_data", f"{root}/processed_files", run_time, f"{root}/quarantine",
    )


def pending_month_files(spark: SparkSession, warehouse_root: str, raw_root: str) -> tuple[DataFrame, DataFrame]:
    """Data lines and listing of the released months that the feature table lacks or holds in an older version."""
    months = store.read_table(spark, f"{warehouse_root}/monthly_ingestions", MONTHLY_INGESTIONS)
    files = store.read_table(spark, f"{warehouse_root}/processed_files", PROCESSED_FILES)
    listing = month_files.month_listing(spark, raw_root, ledger.current_entries(months, ["year", "month"]))
    pending = ledger.with_pending_flag(listing, ledger.current_entries(files, ["file_name"])).where("pending")
    # One name per calendar month, so that only these months' folders are read.
    names = [r.file_path for r in pending.select("file_path").collect()]
    rows = month_files.month_raw_rows(spark, raw_root, [n.removesuffix(".csv") for n in names])
    return rows, listing.where(F.col("file_path").isin(names))


def backfill_history(
    spark: SparkSession, snapshot: DataFrame, warehouse_root: str, raw_root: str, run_time: dt.datetime | str
) -> DataFrame:
    """Release every month of the full-history source that is still due and load them all
    into the feature table in one run. Returns the table.

    The result equals that of one daily run per month. A second run changes nothing,
    and one after a stop completes the rest.
    """
    root = warehouse_root.rstrip("/")
    ensure_tables(spark, root)
    ingest_months(spark, snapshot, f"{root}/monthly_ingestions", raw_root, run_time, k=None)
    rows, listing = pending_month_files(spark, root, raw_root)
    return transform_pending(
        spark, rows, listing, f"{root}/stock_data", f"{root}/processed_files", run_time, f"{root}/quarantine"
    )


def republish_corrected_months(
    spark: SparkSession, snapshot: DataFrame, month_log_path: str, raw_root: str, run_time: dt.datetime | str
) -> DataFrame:
    """Publish every source month that is new to the month ledger or has changed since,
    before or after its latest month, and record it.

    Each month is replaced whole; a rerun after a stop publishes the unrecorded ones again.
    Returns the published rows as the raw zone holds them, with the month's ``status``.
    """
    ensure_utc(spark)
    parsed = parse_snapshot(snapshot)
    current = ledger.current_entries(store.read_table(spark, month_log_path, MONTHLY_INGESTIONS), ["year", "month"])
    # Staged, as the selection reads the ledger that is written below.
    todo, _ = _stage(spark, ledger.pending_months(ledger.month_checksums(parsed), current), "changed-months")
    if not todo.isEmpty():
        due = F.broadcast(todo.select("year", "month"))
        month_files.write_months(parsed.join(due, ["year", "month"], "left_semi"), raw_root)
        entries = ledger.ledger_entries(todo, ["year", "month"], F.col("checksum"), utc_literal(run_time))
        store.append(conform(entries, MONTHLY_INGESTIONS), month_log_path)
    published = month_files.read_months(spark, raw_root)
    status = F.broadcast(todo.select("year", "month", "status"))
    return published.join(status, ["year", "month"]).select(*published.columns, "status")


def load_raw_files(
    spark: SparkSession,
    raw_root: str,
    bars_path: str,
    ledger_path: str,
    run_time: dt.datetime | str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Add the clean bars of new and changed CSV files under ``raw_root`` to the table at ``bars_path``; returns what it holds.

    Files without a date column or without any ticker go to the quarantine table and are
    tried again next time; all others are recorded in the file ledger after the bars are written.
    Months that hold bars of a changed file are replaced.
    """
    ensure_utc(spark)
    rows, listing = pending_raw_files(spark, raw_root, ledger_path)
    rejected, _ = _stage(spark, clean.rejected_files(rows, listing), "rejected-files")
    new, _ = _stage(spark, clean.clean_bars(rows, listing), "new-bars")
    stored = store.read_table(spark, bars_path, CLEAN_BARS)
    replaced = listing.select(F.col("file_path").alias("source_file"))
    # Months that gain or lose bars; at most one row per calendar month.
    touched = new.select("year", "month").union(stored.join(replaced, "source_file", "left_semi").select("year", "month"))
    touched, _ = _stage(spark, touched.distinct(), "bar-months")
    kept = stored.join(F.broadcast(touched), ["year", "month"], "left_semi").join(replaced, "source_file", "left_anti")
    months = conform(kept, CLEAN_BARS).union(conform(new, CLEAN_BARS)).union(store.emptied_months(touched, CLEAN_BARS))
    months, _ = _stage(spark, months, "month-bars")
    if not touched.isEmpty():
        store.replace_months(months, bars_path)
    _record_rejects(rejected, quarantine_path, utc_literal(run_time))
    loaded = listing.join(rejected.select(F.col("source_file").alias("file_path")), "file_path", "left_anti")
    if not loaded.isEmpty():
        store.append(_ledger_entries(loaded, utc_literal(run_time)), ledger_path)
    return store.read_table(spark, bars_path, CLEAN_BARS)


def pending_raw_files(spark: SparkSession, raw_root: str, ledger_path: str) -> tuple[DataFrame, DataFrame]:
    """Data lines and listing of the CSV files under ``raw_root`` whose MD5 differs from the file ledger's entry, or that have none."""
    # Staged, since finding the pending files reads the checksums twice.
    sums, _ = _stage(spark, file_checksums(spark, raw_root).select("file_path", "size_bytes", F.col("md5").alias("etag")), "raw-sums")
    current = ledger.current_entries(store.read_table(spark, ledger_path, PROCESSED_FILES), ["file_name"])
    pending, _ = _stage(spark, ledger.with_pending_flag(sums, current).where("pending"), "pending-files")
    layouts, _ = _stage(spark, raw_csv.file_layouts(spark, raw_root, pending), "raw-layouts")
    listing, _ = _stage(spark, pending.select("file_path", "etag").join(layouts.select("file_path", "header"), "file_path", "left"),
                        "raw-listing")
    # Parsed once and staged, so later plans read Parquet instead of text.
    rows, _ = _stage(spark, raw_csv.read_listed_files(spark, raw_root, layouts), "raw-rows")
    return rows, listing


def transform_raw_zone(
    spark: SparkSession,
    raw_root: str,
    feature_path: str,
    ledger_path: str,
    run_time: dt.datetime | str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Bring the feature table up to date with the CSV files under ``raw_root``.

    Files whose MD5 differs from the file ledger's entry, or that have none, are
    parsed; all others are only hashed. See :func:`transform_pending` for the rest.
    """
    ensure_utc(spark)
    rows, listing = pending_raw_files(spark, raw_root, ledger_path)
    return transform_pending(spark, rows, listing, feature_path, ledger_path, run_time, quarantine_path)
