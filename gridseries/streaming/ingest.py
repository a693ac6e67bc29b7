"""Structured Streaming over a landing folder of fetch results.

Response files land in a folder as they arrive (Parquet files of response
rows with the ``api_responses`` columns).  The file source hands each new file
to exactly one micro-batch, and the checkpoint records which files were
handled, so a restarted query continues after the last handled file.

Every ``foreachBatch`` writer here is idempotent per batch: its outputs go to
``.../batch=<id>`` folders written with overwrite, and reads of earlier state
skip the current batch.  A batch replayed after a crash therefore replaces its
own partial output instead of adding to it.  Each batch also leaves a small
state for the next one (the current decision per unit, a one-row progress
record), so a batch reads state the size of the unit table, not the stream's
whole history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridseries.operators import documents
from gridseries.operators.energy import energy_points
from gridseries.operators.joins import broadcast_if_small
from gridseries.operators.rowindex import number_by_global_order
from gridseries.sources import archive as store
from gridseries.sources.ledger import LedgerStore
from gridseries.sources.response_files import empty_files, stream_response_files

RESPONSE_SCHEMA = ("response_id bigint, zone string, year int, period_start bigint, "
                   "period_end bigint, fetch_state string, body string, fetched_at timestamp, "
                   "landed_at timestamp, file_name string")
UNIT = ["zone", "year"]
ARRIVAL_COLUMNS = ["response_id", *UNIT, "fetched_at", "landed_at"]
# Landed files that one micro-batch may take; results do not depend on it.
FILES_PER_BATCH = 1000


def read_landing(spark: SparkSession, landing_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of response rows, oldest files first."""
    return (spark.readStream.schema(RESPONSE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_path))


def _earlier_batches(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """Rows of a batch-partitioned table written by batches before ``batch_id``."""
    try:
        df = spark.read.schema(schema + ", batch bigint").parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col("batch") < F.lit(batch_id)).drop("batch")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _previous_batch(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """What batch ``batch_id - 1`` left in ``path`` for its successor, or None.

    Batch ids of a query rise by one and a failed batch is replayed under its own
    id, so a batch that ran to the end always finds its predecessor's state; each
    batch then reads one small state instead of the whole history.
    """
    if batch_id <= 0:
        return None
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch={batch_id - 1}")
    except AnalysisException:
        return None


PROGRESS_SCHEMA = "n_handled bigint, last_seq bigint"


def _progress(spark: SparkSession, output_path: str, batch_id: int,
              recount) -> tuple[int, int]:
    """(responses handled, highest entry number) before ``batch_id``: from the previous
    batch's progress record, else ``recount()`` over the full history."""
    prev = _previous_batch(spark, f"{output_path}/progress", PROGRESS_SCHEMA, batch_id)
    row = prev.first() if prev is not None else None
    if row is None:
        return recount()
    return int(row["n_handled"]), int(row["last_seq"])


def _write_progress(spark: SparkSession, output_path: str, batch_id: int,
                    n_handled: int, last_seq: int) -> None:
    one = spark.createDataFrame([(n_handled, last_seq)], PROGRESS_SCHEMA)
    _write_batch(one.coalesce(1), f"{output_path}/progress", batch_id)


# --- the ingest stream ----------------------------------------------------------------

DECISION_SCHEMA = ("zone string, year int, response_id bigint, fetched_at timestamp, "
                   "outcome string, status int, n_rows bigint")
DECISION_COLUMNS = [*UNIT, "response_id", "fetched_at", "outcome", "status", "n_rows"]


def _newer(candidates: DataFrame, current: DataFrame | None) -> DataFrame:
    """Candidates fetched later than what ``current`` holds for their unit (ties: highest id)."""
    if current is None:
        return candidates
    held = current.select(*UNIT, F.struct("fetched_at", "response_id").alias("_cur"))
    return (candidates.join(held, UNIT, "left")
            .where(F.col("_cur").isNull() | (F.struct("fetched_at", "response_id") > F.col("_cur")))
            .drop("_cur"))


def _state(spark: SparkSession, path: str, history: str, batch_id: int) -> DataFrame | None:
    """One row per unit as the previous batch left it in ``path``; rebuilt from all earlier
    rows of ``history`` only when that state is missing."""
    state = _previous_batch(spark, path, DECISION_SCHEMA, batch_id)
    if state is None:
        earlier = _earlier_batches(spark, history, DECISION_SCHEMA, batch_id)
        if earlier is not None:
            state = documents.latest_per_unit(earlier).select(*DECISION_COLUMNS)
    return state


def _ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_path: str,
                  ledger: LedgerStore) -> None:
    decisions_path, current_path = f"{output_path}/decisions", f"{output_path}/current"
    archived_path = f"{output_path}/archived"
    attempts = documents.classify_outcomes(batch).select(*DECISION_COLUMNS).checkpoint()
    prior = _state(spark, current_path, decisions_path, batch_id)
    classified = _newer(documents.latest_per_unit(attempts).select(*DECISION_COLUMNS), prior).checkpoint()

    # The archive holds each unit's newest written response, even when a newer answer was
    # empty or failed.  So it does not depend on which files share a batch.
    held = _state(spark, archived_path, archived_path, batch_id)
    written = attempts.where(F.col("outcome") == "WRITTEN")
    to_archive = _newer(documents.latest_per_unit(written).select(*DECISION_COLUMNS), held).checkpoint()
    bodies = batch.join(to_archive.select("response_id"), "response_id", "left_semi")
    rows = documents.normalize_responses(bodies).drop("response_id")
    empty = to_archive.where(F.col("n_rows") == 0).select(*UNIT)
    store.write_units(rows, f"{output_path}/archive", empty_units=None if empty.isEmpty() else empty)
    now_held = to_archive if held is None else held.unionByName(to_archive)
    _write_batch(documents.latest_per_unit(now_held).select(*DECISION_COLUMNS), archived_path, batch_id)

    _write_batch(classified, decisions_path, batch_id)
    merged = classified if prior is None else prior.unionByName(classified)
    _write_batch(documents.latest_per_unit(merged).select(*DECISION_COLUMNS), current_path, batch_id)

    n_handled, last_seq = _progress(spark, output_path, batch_id,
                                    lambda: (0, ledger.max_seq()))
    n_new = classified.count()
    entries = number_by_global_order(classified, ["year", "zone"], "entry_seq", start=last_seq + 1)
    ledger.append(entries.select("entry_seq", F.lit(None).cast("long").alias("run_id"), *UNIT,
                                 "outcome", "status", "n_rows",
                                 F.current_timestamp().alias("logged_at")),
                  f"stream-{batch_id}")
    _write_progress(spark, output_path, batch_id, n_handled + n_new, last_seq + n_new)


def ingest_stream(spark: SparkSession, landing_path: str, output_path: str, checkpoint_path: str,
                  files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep the archive and unit status current as response files land.

    Per unit the response with the latest ``fetched_at`` (ties: highest id) among
    everything landed decides; a late file with an older fetch never replaces a
    newer one.  The archive holds the newest ``WRITTEN`` response of each unit (so a
    ``NO_DATA`` unit keeps its older rows), and every decision is appended to the
    ledger.  Status and archive are the same however the files fall into batches.
    """
    ledger = LedgerStore(spark, f"{output_path}/ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(spark, batch, batch_id, output_path, ledger)

    writer = (read_landing(spark, landing_path, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_unit_status(spark: SparkSession, output_path: str) -> DataFrame:
    """Current decision per unit of an ingest stream."""
    decisions = spark.read.schema(DECISION_SCHEMA + ", batch bigint").parquet(
        f"{output_path}/decisions")
    return documents.latest_per_unit(decisions).select(*UNIT, "response_id", "outcome", "status",
                                                       "n_rows")


# --- raw response files -----------------------------------------------------------------

CHOSEN_SCHEMA = "zone string, year int, response_id bigint, fetched_at timestamp"
CHOSEN_COLUMNS = [*UNIT, "response_id", "fetched_at"]
GENERATION_SCHEMA = ("zone string, year int, response_id bigint, row_index bigint, production_type string, "
                     "plant_name string, quantity double, unit string, timestamp timestamp")


def _files_batch(spark: SparkSession, batch: DataFrame, batch_id: int, empty: DataFrame | None, output_path: str) -> None:
    chosen_path = f"{output_path}/chosen"
    held = _previous_batch(spark, chosen_path, CHOSEN_SCHEMA, batch_id)
    landed = batch.select(*CHOSEN_COLUMNS)
    if empty is not None:
        landed = landed.unionByName(empty.select(*CHOSEN_COLUMNS))
    newest = documents.latest_per_unit(landed).select(*CHOSEN_COLUMNS)
    newer = _newer(newest, held).checkpoint()
    bodies = batch.join(broadcast_if_small(newer.select("response_id")), "response_id", "left_semi")
    _write_batch(documents.normalize_responses(bodies), f"{output_path}/rows", batch_id)
    if held is not None:
        newer = held.join(newer.select(*UNIT), UNIT, "left_anti").unionByName(newer)
    _write_batch(newer, chosen_path, batch_id)


def ingest_response_files(spark: SparkSession, folder: str, output_path: str, checkpoint_path: str,
                          files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep the generation rows of a folder of raw response files current as files land.

    A unit's newest file by fetch time counts, even if it is damaged and gives no rows.  Each batch
    adds the rows of files that are newer than what their unit had; rows of replaced files are
    skipped when the table is read.
    """
    listed = False

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Batches lack empty files, which count too.  They are looked for whenever the stream lists the
        # folder: once, before the first batch, if it ends with the files that have landed by then.
        nonlocal listed
        empty = None if listed and available_now else empty_files(spark, folder)
        _files_batch(spark, batch, batch_id, empty, output_path)
        listed = True

    writer = (stream_response_files(spark, folder, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_generation(spark: SparkSession, output_path: str) -> DataFrame:
    """The generation table as the last finished batch left it."""
    chosen = spark.read.schema(CHOSEN_SCHEMA + ", batch bigint").parquet(f"{output_path}/chosen")
    last = chosen.agg(F.max("batch")).first()[0]
    current = chosen.where(F.col("batch") == F.lit(last)).select(*UNIT, "response_id")
    rows = spark.read.schema(GENERATION_SCHEMA + ", batch bigint").parquet(f"{output_path}/rows").drop("batch")
    return rows.join(broadcast_if_small(current), [*UNIT, "response_id"], "left_semi")


# --- energy totals -----------------------------------------------------------------------

ENERGY_SCHEMA = ("zone string, year int, production_type string, response_id bigint, "
                 "energy_mwh double, n_points bigint")


def _energy_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_path: str) -> None:
    counted_path, totals_path = f"{output_path}/counted", f"{output_path}/totals"
    held = _state(spark, counted_path, counted_path, batch_id)
    written = documents.classify_outcomes(batch).where(F.col("outcome") == "WRITTEN").select(*DECISION_COLUMNS)
    newer = _newer(documents.latest_per_unit(written.checkpoint()).select(*DECISION_COLUMNS), held).checkpoint()
    bodies = batch.join(newer.select("response_id"), "response_id", "left_semi")
    points = energy_points(documents.normalize_responses(bodies, extra=("resolution",)), "resolution")
    totals = points.groupBy(*UNIT, "production_type", "response_id").agg(
        F.sum("energy_mwh").alias("energy_mwh"), F.count(F.lit(1)).alias("n_points"))
    before = _previous_batch(spark, totals_path, ENERGY_SCHEMA, batch_id)
    if before is not None:
        totals = before.join(newer.select(*UNIT), UNIT, "left_anti").unionByName(totals)
    _write_batch(totals, totals_path, batch_id)
    now_held = newer if held is None else held.join(newer.select(*UNIT), UNIT, "left_anti").unionByName(newer)
    _write_batch(now_held.select(*DECISION_COLUMNS), counted_path, batch_id)


def stream_energy_totals(spark: SparkSession, landing_path: str, output_path: str, checkpoint_path: str,
                         files_per_batch: int = FILES_PER_BATCH, available_now: bool = True) -> StreamingQuery:
    """Keep energy per unit and production type current as response files land.

    A unit counts with its newest ``WRITTEN`` response.  When a newer one lands, all totals of
    the unit are replaced, so nothing of the old response remains; empty, failed or older
    answers change nothing.  Each batch reads only the totals its predecessor left.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _energy_batch(spark, batch, batch_id, output_path)

    writer = (read_landing(spark, landing_path, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def energy_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The totals as the last finished batch left them."""
    counted = spark.read.schema(DECISION_SCHEMA + ", batch bigint").parquet(f"{output_path}/counted")
    last = counted.agg(F.max("batch")).first()[0]
    totals = spark.read.schema(ENERGY_SCHEMA + ", batch bigint").parquet(f"{output_path}/totals")
    return totals.where(F.col("batch") == F.lit(last)).drop("batch")


# --- running outcome counts -----------------------------------------------------------

def stream_outcome_counts(spark: SparkSession, landing_path: str, output_path: str,
                          checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH,
                          available_now: bool = True) -> StreamingQuery:
    """Running count of outcomes per zone, kept in the state store.

    The result table (zones x outcomes, small) is rewritten after each batch.
    """
    counts = (documents.classify_outcomes(read_landing(spark, landing_path, files_per_batch))
              .groupBy("zone", "outcome").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/outcome_counts")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- late arrivals ----------------------------------------------------------------------

LATE_AFTER_HOURS = 24.0
ARRIVAL_SCHEMA = "response_id bigint, zone string, year int, fetched_at timestamp, landed_at timestamp"
LATE_SCHEMA = ARRIVAL_SCHEMA + ", delay_hours double, superseded boolean"


def _late_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_path: str) -> None:
    arrivals_path = f"{output_path}/arrivals"
    new = batch.select(*ARRIVAL_COLUMNS).withColumn("_new", F.lit(True))
    earlier = _earlier_batches(spark, arrivals_path, ARRIVAL_SCHEMA, batch_id)
    if earlier is not None:
        earlier = earlier.join(new.select(*UNIT).distinct(), UNIT, "left_semi")
        new = new.unionByName(earlier.withColumn("_new", F.lit(False)))
    fetch = F.struct("fetched_at", "response_id")
    landed_by_then = Window.partitionBy(*UNIT).orderBy("landed_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(3.6e9)
    flagged = (new.withColumn("superseded", F.max(fetch).over(landed_by_then) > fetch)
               .withColumn("delay_hours", delay).checkpoint())
    # Files of an earlier batch are reported again only if a file handled late supersedes them.
    late = flagged.where((F.col("delay_hours") > LATE_AFTER_HOURS) & (F.col("_new") | F.col("superseded")))
    _write_batch(late.select(*ARRIVAL_COLUMNS, "delay_hours", "superseded"), f"{output_path}/late", batch_id)
    _write_batch(flagged.where("_new").select(*ARRIVAL_COLUMNS), arrivals_path, batch_id)


def stream_late_arrivals(spark: SparkSession, landing_path: str, output_path: str,
                         checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH,
                         available_now: bool = True) -> StreamingQuery:
    """Flag files landing more than a day after their fetch, as they arrive.

    A late file is *superseded* when a newer fetch of the same unit landed no later than it.
    Arrivals are kept without their bodies, so the flags are right in whatever order files are
    handled; a batch reads the earlier arrivals of its own units.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _late_batch(spark, batch, batch_id, output_path)

    writer = (read_landing(spark, landing_path, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def late_arrivals(spark: SparkSession, output_path: str) -> DataFrame:
    """All late files flagged so far, each once."""
    late = spark.read.schema(LATE_SCHEMA + ", batch bigint").parquet(f"{output_path}/late")
    return late.groupBy(*ARRIVAL_COLUMNS, "delay_hours").agg(F.bool_or("superseded").alias("superseded"))


# --- ledger entries per landed file -----------------------------------------------------

ENTRY_SCHEMA = ("response_id bigint, zone string, year int, outcome string, status int, "
                "n_rows bigint, entry_rank bigint, entry_seq bigint")


def _ledger_batch(spark: SparkSession, batch: DataFrame, batch_id: int, output_path: str,
                  ledger: LedgerStore) -> None:
    entries_path = f"{output_path}/entries"

    def recount() -> tuple[int, int]:
        prior = _earlier_batches(spark, entries_path, ENTRY_SCHEMA, batch_id)
        if prior is None:
            return 0, 0
        row = prior.agg(F.count(F.lit(1)).alias("n"), F.max("entry_seq").alias("m")).first()
        return int(row["n"]), int(row["m"] or 0)

    done, last_seq = _progress(spark, output_path, batch_id, recount)
    classified = documents.classify_outcomes(batch).select(
        "response_id", *UNIT, "landed_at", "outcome", "status", "n_rows")
    ranked = number_by_global_order(classified, ["landed_at", "response_id"], "_rank", bits=32)
    entries = ranked.select("response_id", *UNIT, "outcome", "status", "n_rows",
                            (F.col("_rank") + done).alias("entry_rank"),
                            (F.col("_rank") + last_seq).alias("entry_seq")).checkpoint()
    n_new = entries.count()
    _write_batch(entries, entries_path, batch_id)
    ledger.append(entries.select("entry_seq", F.lit(None).cast("long").alias("run_id"), *UNIT,
                                 "outcome", "status", "n_rows",
                                 F.current_timestamp().alias("logged_at")),
                  f"stream-{batch_id}")
    _write_progress(spark, output_path, batch_id, done + n_new, last_seq + n_new)


def stream_ledger_append(spark: SparkSession, landing_path: str, output_path: str,
                         checkpoint_path: str, files_per_batch: int = FILES_PER_BATCH,
                         available_now: bool = True) -> StreamingQuery:
    """Append one ledger entry per landed response, numbered in landing order."""
    ledger = LedgerStore(spark, f"{output_path}/ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ledger_batch(spark, batch, batch_id, output_path, ledger)

    writer = (read_landing(spark, landing_path, files_per_batch).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ledger_entries(spark: SparkSession, output_path: str) -> DataFrame:
    """Entries appended by a ledger stream so far."""
    return spark.read.schema(ENTRY_SCHEMA + ", batch bigint").parquet(
        f"{output_path}/entries").drop("batch")
