"""Structured Streaming jobs that keep the queues current as ERP rows arrive.

Each job reads one ERP table as a file stream with its declared schema (new
files in the table's folder are new rows, in arrival order) and joins it
with static tables.  Jobs that change a state table do so in
``foreachBatch`` through the versioned store: a micro-batch commits one store
version tagged with its batch id, so a batch replayed after a failure, or
after a restart from the checkpoint, finds its id already committed and adds
nothing.  No watermark is used: late rows are rows like any other, and none
is dropped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.plans import orders as od
from binwise.plans import tags as tg
from binwise.plans.cycle import ERP_TABLES, current_run_ts, refresh_cycle
from binwise.plans.stock import count_rows
from binwise.schemas import TABLES
from binwise.session import new_run_folder
from binwise.sources.sinks import append_sink
from binwise.sources.store import TableStore
from binwise.sources.tables import read_table, table_path


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a table's Parquet files, with the table's schema.

    ``path`` is the table's folder; new files appearing in it are new rows.
    A table stored as a single local file is streamed from its folder with a
    file-name filter, since a file stream watches folders.
    """
    reader = spark.readStream.schema(TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def writer_id(job: str, checkpoint: str) -> str:
    """The name under which a stream records its batches.

    Batch ids begin at 0 with every new checkpoint, so they are told apart by it.
    """
    return f"{job}:{checkpoint}"


def _once_per_batch(store: TableStore, writer: str,
                    body: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a foreachBatch body so each batch id changes the store at most once.

    The store object is the table's single writer, so its manifest in memory
    is current; a restarted job opens the store again and reads the last
    committed batch id from the log.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_batch(writer):
            return
        body(batch, batch_id)
    return run


def _materialise(store: TableStore, name: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write lookups over static tables once, below the store, and read them back.

    Every micro-batch then joins the written lookups instead of recomputing
    them from the static tables.
    """
    out = {}
    for key, df in frames.items():
        path = f"{store.root}/lookups/{name}-{uuid.uuid4().hex[:12]}/{key}"
        df.write.mode("errorifexists").parquet(path)
        out[key] = store.spark.read.parquet(path)
    return out


def _run(stream_df: DataFrame, body, checkpoint: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = stream_df.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# -- put-away queue --------------------------------------------------------

def stream_tag_queue(tags_stream: DataFrame, static: dict[str, DataFrame], store: TableStore,
                     checkpoint: str, stamp: Callable[[], object] = current_run_ts, phase_cap: int | None = tg.PHASE_ROW_CAP,
                     available_now: bool = True, processing_time: str = "270 seconds"):
    """Append each micro-batch's eligible, unqueued tags to the put-away queue.

    A batch is refreshed against the queue as it then stands, so a tag added
    by an earlier batch is not added again.
    """
    writer = writer_id("stream_tag_queue", checkpoint)
    lookups = _materialise(store, "tag_lookups", tg.tag_lookups(
        static["erp_skus"], static["erp_phase_moves"], static["erp_tag_reads"], static["erp_epc"], phase_cap))

    def body(batch: DataFrame, batch_id: int) -> None:
        new = tg.tag_queue_rows(batch, lookups, static["bin_tags"], store.read("tag_queue"), stamp())
        append_sink(store, "tag_queue", new, writer=writer, batch_id=batch_id)

    return _run(tags_stream, _once_per_batch(store, writer, body), checkpoint,
                available_now, processing_time)


def stream_inventory_purge(scans_stream: DataFrame, store: TableStore, checkpoint: str,
                           available_now: bool = True, processing_time: str = "270 seconds"):
    """Remove queued tags as stock-count scans arrive.

    The queue is written anew only by batches that hold a stock count.
    """
    writer = writer_id("stream_inventory_purge", checkpoint)

    def body(batch: DataFrame, batch_id: int) -> None:
        if count_rows(batch).isEmpty():
            store.commit({}, writer=writer, batch_id=batch_id)
            return
        kept = tg.inventory_purge(store.read("tag_queue"), batch)
        folder = store.write_folder("tag_queue", kept)
        store.commit({"tag_queue": ("replace", [folder], store.folder_rows(folder))},
                     writer=writer, batch_id=batch_id)

    return _run(scans_stream, _once_per_batch(store, writer, body), checkpoint,
                available_now, processing_time)


def stream_epc_reads(reads_stream: DataFrame, epc: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True, processing_time: str = "270 seconds"):
    """RFID codes of qualifying reads, appended to a Parquet table as reads arrive.

    A stream-static inner join with no watermark: a read that arrives days
    late joins like any other.  The file sink's commit log gives exactly-once
    output across restarts.
    """
    out = tg.tag_epc_extract(reads_stream, epc)
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# -- picking queue and order lines -----------------------------------------

def stream_pick_queue(sugg_stream: DataFrame, orders: DataFrame, store: TableStore, checkpoint: str,
                      stamp: Callable[[], object] = current_run_ts, header_cap: int | None = od.HEADER_CAP,
                      available_now: bool = True, processing_time: str = "270 seconds"):
    """Append each batch's newly open orders to the picking queue as it then stands."""
    writer = writer_id("stream_pick_queue", checkpoint)
    lookups = _materialise(store, "order_lookups", od.order_lookups(orders, header_cap))

    def body(batch: DataFrame, batch_id: int) -> None:
        new = od.pick_queue_rows(batch, lookups, store.read("pick_queue"), stamp())
        append_sink(store, "pick_queue", new, writer=writer, batch_id=batch_id)

    return _run(sugg_stream, _once_per_batch(store, writer, body), checkpoint,
                available_now, processing_time)


STREAM_START_LINES, WAITING_LINES = "order_lines_at_start", "lines_without_suggestion"


def _read_if_any(store: TableStore, table: str, schema) -> DataFrame:
    folders = store.folders(table) if table in store.tables() else []
    return store.spark.read.schema(schema).parquet(*folders) if folders else store.spark.createDataFrame([], schema)


def stream_order_lines(lines_stream: DataFrame, sugg_stream: DataFrame, load_sugg: Callable[[], DataFrame],
                       store: TableStore, checkpoint: str, stamp: Callable[[], object] = current_run_ts,
                       available_now: bool = True, processing_time: str = "270 seconds"):
    """Append open lines of orders that were not stored when the stream began.

    Newness stays per order, as in the batch increment, but is judged against
    the lines stored before the stream's first batch: lines of one new order
    that arrive in different batches are all kept.  The starting lines are
    recorded once as a table of the store that references the same folders,
    so restarts judge against the same set.

    A line and the suggestion of its order may arrive in either order.  Each
    batch reads the suggestions anew with ``load_sugg``; lines without any are
    kept in a table of waiting lines, published together with the stored
    lines, and every later batch tries them again.  ``sugg_stream`` makes newly
    arrived suggestions start a batch even if no line comes with them.
    """
    writer = writer_id("stream_order_lines", checkpoint)
    at_start, waiting = f"{STREAM_START_LINES}:{checkpoint}", f"{WAITING_LINES}:{checkpoint}"
    if at_start not in store.tables():
        store.commit({at_start: ("replace", store.folders("order_lines"), None)}, writer=writer)
    schema = TABLES["erp_suggestion_lines"]
    arrivals = lines_stream.select(F.struct(*schema.names).alias("line"))
    arrivals = arrivals.unionByName(sugg_stream.select(F.lit(None).cast(arrivals.schema["line"].dataType).alias("line")))

    def body(batch: DataFrame, batch_id: int) -> None:
        lines = (od.own(batch.where("line is not null").select("line.*"))
                 .unionByName(_read_if_any(store, waiting, schema)))
        sugg = load_sugg()
        new = od.order_line_increment(od.open_line_snapshot(lines, sugg, stamp()),
                                      _read_if_any(store, at_start, TABLES["order_lines"]))
        added = store.write_folder("order_lines", new)
        left = store.write_folder("waiting_lines", lines.join(sugg, ["company", "order_id"], "left_anti").select(*schema.names))
        store.commit({"order_lines": ("append", [added], store.folder_rows(added)), waiting: ("replace", [left], None)},
                     writer=writer, batch_id=batch_id)

    return _run(arrivals, _once_per_batch(store, writer, body), checkpoint,
                available_now, processing_time)


# -- scheduled refresh -----------------------------------------------------

def scheduled_refresh(spark: SparkSession, load_erp: Callable[[], dict[str, DataFrame]],
                      store: TableStore, checkpoint: str, interval: str = "270 seconds",
                      max_cycles: int | None = None, published: list[int] | None = None, **caps):
    """Run a full refresh cycle on every tick of a micro-batch timer.

    The ticks come from the ``rate-micro-batch`` source, one row per batch;
    the trigger interval sets the period.  Each tick re-reads the ERP and
    commits one cycle tagged with the batch id, so after a restart from the
    checkpoint a tick that was already published is not run again.  Each
    version that this run publishes is added to ``published``; with
    ``max_cycles``, ticks after that many do nothing.
    """
    writer = writer_id("scheduled_refresh", checkpoint)
    published = published if published is not None else []
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def body(batch: DataFrame, batch_id: int) -> None:
        if max_cycles is None or len(published) < max_cycles:
            refresh_cycle(store, load_erp(), current_run_ts(), writer=writer, batch_id=batch_id, **caps)
            published.append(store.version)

    return _run(ticks, _once_per_batch(store, writer, body), checkpoint,
                available_now=False, processing_time=interval)


# -- jobs over a table folder ---------------------------------------------
#
# Each takes the folder of a store and of a checkpoint to go on from an earlier
# run; by default both are new.  Without an interval a job handles the files that
# are there and returns; with one it keeps running until it is stopped.

def _store(spark: SparkSession, base_dir: str, root: str | None) -> TableStore:
    from binwise.jobs import open_store
    return open_store(spark, base_dir, root)


def _static(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def _pace(interval: str | None) -> dict:
    return {"available_now": interval is None, "processing_time": interval}


def stream_tag_queue_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                         checkpoint: str | None = None, interval: str | None = None,
                         phase_cap: int | None = tg.PHASE_ROW_CAP) -> DataFrame:
    """Stream the tag table through the put-away refresh; return the final queue."""
    store = _store(spark, base_dir, store_root)
    static = _static(spark, base_dir, "erp_skus", "erp_phase_moves", "erp_tag_reads", "erp_epc", "bin_tags")
    q = stream_tag_queue(read_stream(spark, table_path(base_dir, "erp_tags"), "erp_tags"), static, store,
                         checkpoint or new_run_folder(spark, "ckpt-stream-tag-queue"), phase_cap=phase_cap,
                         **_pace(interval))
    q.awaitTermination()
    return store.read("tag_queue")


def stream_epc_reads_job(spark: SparkSession, base_dir: str, sink: str | None = None,
                         checkpoint: str | None = None, interval: str | None = None) -> DataFrame:
    """Stream the tag reads through the RFID extract; return the sink table."""
    sink = sink or new_run_folder(spark, "stream-epc-reads")
    q = stream_epc_reads(read_stream(spark, table_path(base_dir, "erp_tag_reads"), "erp_tag_reads"),
                         read_table(spark, base_dir, "erp_epc"), sink,
                         checkpoint or new_run_folder(spark, "ckpt-stream-epc-reads"), **_pace(interval))
    q.awaitTermination()
    return spark.read.parquet(sink)


def stream_inventory_purge_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                               checkpoint: str | None = None, interval: str | None = None) -> DataFrame:
    """Stream the scans through the inventory purge; return the final queue."""
    store = _store(spark, base_dir, store_root)
    q = stream_inventory_purge(read_stream(spark, table_path(base_dir, "bin_tags"), "bin_tags"), store,
                               checkpoint or new_run_folder(spark, "ckpt-stream-inventory-purge"), **_pace(interval))
    q.awaitTermination()
    return store.read("tag_queue")


def stream_pick_queue_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                          checkpoint: str | None = None, interval: str | None = None,
                          header_cap: int | None = od.HEADER_CAP) -> DataFrame:
    """Stream suggestions into the picking queue; return its orders with their earliest date."""
    store = _store(spark, base_dir, store_root)
    q = stream_pick_queue(read_stream(spark, table_path(base_dir, "erp_suggestions"), "erp_suggestions"),
                          read_table(spark, base_dir, "erp_orders"), store,
                          checkpoint or new_run_folder(spark, "ckpt-stream-pick-queue"), header_cap=header_cap,
                          **_pace(interval))
    q.awaitTermination()
    return store.read("pick_queue").groupBy("order_id").agg(F.min("created_on").alias("created_on"))


def stream_order_lines_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                           checkpoint: str | None = None, interval: str | None = None) -> DataFrame:
    """Stream suggestion lines into the stored lines; return the final lines."""
    store = _store(spark, base_dir, store_root)
    q = stream_order_lines(
        read_stream(spark, table_path(base_dir, "erp_suggestion_lines"), "erp_suggestion_lines"),
        read_stream(spark, table_path(base_dir, "erp_suggestions"), "erp_suggestions"),
        lambda: read_table(spark, base_dir, "erp_suggestions"), store,
        checkpoint or new_run_folder(spark, "ckpt-stream-order-lines"), **_pace(interval))
    q.awaitTermination()
    return store.read("order_lines")


def scheduled_refresh_job(spark: SparkSession, base_dir: str, store_root: str | None = None,
                          checkpoint: str | None = None, interval: str = "270 seconds", cycles: int | None = 1,
                          phase_cap: int | None = tg.PHASE_ROW_CAP,
                          header_cap: int | None = od.HEADER_CAP) -> DataFrame:
    """Refresh the warehouse every ``interval``; return the summary rows of every cycle in the store.

    Returns after ``cycles`` cycles; with None it runs until it is stopped.  The
    first cycle begins at once.  cycle_version is the version that a cycle published.
    """
    store, published = _store(spark, base_dir, store_root), []
    q = scheduled_refresh(spark, lambda: _static(spark, base_dir, *ERP_TABLES), store,
                          checkpoint or new_run_folder(spark, "ckpt-scheduled-refresh"), interval, max_cycles=cycles,
                          published=published, phase_cap=phase_cap, header_cap=header_cap)
    try:
        while cycles is None or len(published) < cycles:
            if q.awaitTermination(1):
                break
    finally:
        q.stop()
    version = F.regexp_extract("_metadata.file_path", r"/refresh_summary/v([0-9]+)-", 1)
    return store.read("refresh_summary").withColumn("cycle_version", version.try_cast("bigint"))
