"""Loads: raw exports into stored warehouse tables.

The warehouse is a folder of tables (see :mod:`starmart.sources.store`): ``dim_user``, ``dim_country``,
``dim_device``, ``dim_campaign``, ``dim_marketing``, ``fact_events`` and ``rejected_events``.  A full load replaces them; further
loads add rows under a name of their own, and one that was stopped is simply run again.  The event load reads the
dimensions back from storage, so the keys in the fact are exactly the stored ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions import int_text
from starmart.operators.profile import row_counts
from starmart.plans import cleaning, dimensions, fact, history, lookups
from starmart.plans.duckdb_sql import FEED_UNION
from starmart.sources.readers import union_feeds
from starmart.sources.schemas import USERS_SCHEMA, WAREHOUSE_TABLES
from starmart.sources.store import LOAD, read_table, rewrite_table, scratch_path, table_exists, write_load, write_parts, write_table

USER_DIMENSIONS = ("dim_user", "dim_country", "dim_device")
CAMPAIGN_DIMENSIONS = ("dim_campaign", "dim_marketing")

# Beside the warehouse tables: the newest snapshot of each user, and rejected events as they were last matched again.
USER_STATE, REPLAYS = "user_latest", "replayed_events"
USER_BUCKETS = 64


@dataclass(frozen=True)
class FactFormat:
    """How the fact is stored: the files' format, and columns to lay them out by."""

    fmt: str = "parquet"
    partition_by: Sequence[str] = ()


PARQUET = FactFormat()


def table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def stored(spark: SparkSession, warehouse: str, name: str, fmt: str = "parquet", with_load: bool = False) -> DataFrame:
    """The contents of one warehouse table; ``with_load`` adds which load each row came with."""
    return read_table(spark, table(warehouse, name), WAREHOUSE_TABLES[name], fmt, with_load)


def stored_counts(spark: SparkSession, warehouse: str, names, fact_format: FactFormat = PARQUET) -> DataFrame:
    """(table_name, row_count) of stored warehouse tables, counted from the stored files."""
    return row_counts({n: stored(spark, warehouse, n, fact_format.fmt if n == "fact_events" else "parquet") for n in names})


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written to a new folder below the shared checkpoint folder and
    read back, so several outputs -- and tasks retried after a lost executor -- reuse it."""
    spark = df.sparkSession
    cut = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(cut)
    return spark.read.schema(df.schema).parquet(cut)


def _store_user_dimensions(clean: DataFrame, warehouse: str, partitions: int | None) -> None:
    for name in USER_DIMENSIONS:
        write_table(getattr(dimensions, name)(clean), table(warehouse, name), partitions=partitions)


def _store_campaign_dimensions(clean: DataFrame, warehouse: str, partitions: int | None) -> None:
    for name in CAMPAIGN_DIMENSIONS:
        write_table(getattr(dimensions, name)(clean), table(warehouse, name), partitions=partitions)


def load_user_dimensions(users: DataFrame, warehouse: str, partitions: int | None = None) -> DataFrame:
    """Clean users once and store dim_user, dim_country and dim_device."""
    _store_user_dimensions(cut_lineage(cleaning.clean_users(users), "clean-users"), warehouse, partitions)
    return stored_counts(users.sparkSession, warehouse, USER_DIMENSIONS)


def load_campaign_dimensions(campaigns: DataFrame, warehouse: str, partitions: int | None = None) -> DataFrame:
    """Clean campaigns once and store dim_campaign and dim_marketing."""
    _store_campaign_dimensions(cut_lineage(cleaning.clean_campaigns(campaigns), "clean-campaigns"), warehouse, partitions)
    return stored_counts(campaigns.sparkSession, warehouse, CAMPAIGN_DIMENSIONS)


def _resolve(clean_events: DataFrame, clean_users: DataFrame, clean_campaigns: DataFrame, warehouse: str) -> DataFrame:
    """Events matched to users and campaigns, with the keys of the stored dimensions."""
    spark = clean_events.sparkSession
    dims = [stored(spark, warehouse, name) for name in (*USER_DIMENSIONS, "dim_marketing")]
    return fact.resolve_events(clean_events, lookups.user_lookup(clean_users, *dims[:3]), lookups.campaign_lookup(clean_campaigns, dims[3]))


def _store_events(events: DataFrame, clean_users: DataFrame, clean_campaigns: DataFrame, warehouse: str,
                  partitions: int | None, fact_format: FactFormat) -> None:
    """Store the fact and the rejects of ``events``.

    The resolved events feed both tables, so they are computed once (:func:`cut_lineage`).
    """
    spark = events.sparkSession
    resolved = cut_lineage(_resolve(cleaning.clean_events(events), clean_users, clean_campaigns, warehouse), "resolved-events")
    write_table(fact.rejected_rows(resolved), table(warehouse, "rejected_events"), partitions=partitions)
    write_table(fact.number_fact(fact.fact_rows(resolved), from_files=True), table(warehouse, "fact_events"),
                fmt=fact_format.fmt, partitions=partitions, partition_by=fact_format.partition_by)
    if table_exists(spark, table(warehouse, REPLAYS)):  # they belong to the rejects that were just replaced
        write_table(resolved.limit(0), table(warehouse, REPLAYS))


def load_event_fact(feeds: Mapping[str, DataFrame] | DataFrame, users: DataFrame, campaigns: DataFrame,
                    warehouse: str, partitions: int | None = None, fact_format: FactFormat = PARQUET) -> DataFrame:
    """Resolve all events against the stored dimensions; store the fact and the rejects.

    Returns one row: events read, fact rows and rejected rows as stored.
    """
    spark = users.sparkSession
    events = union_feeds(feeds) if isinstance(feeds, Mapping) else feeds
    _store_events(events, cleaning.clean_users(users), cleaning.clean_campaigns(campaigns), warehouse, partitions, fact_format)
    return events.agg(F.count(F.lit(1)).alias("events_read")).select(
        "events_read",
        stored(spark, warehouse, "fact_events", fact_format.fmt).select(F.count(F.lit(1))).scalar().alias("fact_rows"),
        stored(spark, warehouse, "rejected_events").select(F.count(F.lit(1))).scalar().alias("rejected_rows"),
    )


def build_warehouse(users: DataFrame, campaigns: DataFrame, feeds: Mapping[str, DataFrame], warehouse: str,
                    partitions: int | None = None, fact_format: FactFormat = PARQUET) -> DataFrame:
    """Full load of the six raw tables; one (table_name, row_count) row per stored table."""
    clean_users = cut_lineage(cleaning.clean_users(users), "clean-users")
    clean_campaigns = cut_lineage(cleaning.clean_campaigns(campaigns), "clean-campaigns")
    _store_user_dimensions(clean_users, warehouse, partitions)
    _store_campaign_dimensions(clean_campaigns, warehouse, partitions)
    _store_events(union_feeds(feeds), clean_users, clean_campaigns, warehouse, partitions, fact_format)
    return stored_counts(users.sparkSession, warehouse, WAREHOUSE_TABLES, fact_format)


def _add_to_fact(rows: DataFrame, warehouse: str, load: str, partitions: int | None, fact_format: FactFormat = PARQUET) -> None:
    """Number a load's fact rows, read from stored files, after those of the other loads and add them.

    A load that is run again keeps the number it began with, whatever was added after it.
    """
    spark, path, first = rows.sparkSession, table(warehouse, "fact_events"), 1
    if table_exists(spark, path):
        own = F.col(LOAD) == load
        began, last = stored(spark, warehouse, "fact_events", fact_format.fmt, with_load=True).agg(
            F.min(F.when(own, F.col("fact_key"))), F.max(F.when(~own, F.col("fact_key")))).first()
        first = began or (last or 0) + 1
    write_load(fact.number_fact(rows, start=first, from_files=True), path, load, fact_format.fmt, partitions, fact_format.partition_by)


def append_event_batch(events: DataFrame, users: DataFrame, campaigns: DataFrame, warehouse: str,
                       batch_id: str, partitions: int | None = None) -> None:
    """Add one batch of events to the stored fact and rejects, continuing the fact key.

    The batch is resolved on its own against the stored dimensions.  Rows of other loads are never
    rewritten, and a batch that is run again replaces its own, so restarting a stopped batch adds nothing
    twice.  This holds for the first batch of an empty warehouse as well.
    """
    resolved = cut_lineage(
        _resolve(cleaning.clean_events(events), cleaning.clean_users(users), cleaning.clean_campaigns(campaigns), warehouse), "resolved-events")
    write_load(fact.rejected_rows(resolved), table(warehouse, "rejected_events"), batch_id, partitions=partitions)
    _add_to_fact(fact.fact_rows(resolved), warehouse, batch_id, partitions)


def replay_rejected_events(users: DataFrame, campaigns: DataFrame, warehouse: str, load: str, partitions: int | None = None,
                           fact_format: FactFormat = PARQUET) -> None:
    """Match the stored rejected events again, after their users or campaigns have arrived.

    Events that match now are added to the fact as load ``load``; rows already there stay as they are.  The others
    stay rejected.  Load the dimensions of ``users`` and ``campaigns`` first.

    What became of each event is stored before the fact and the rejects change.  A replay that is run again under its
    name goes on from there, so wherever it was stopped, no event is lost or added twice.
    """
    spark, path = users.sparkSession, table(warehouse, REPLAYS)
    rejects = stored(spark, warehouse, "rejected_events")
    resolved = _resolve(rejects.drop("reject_reason"), cleaning.clean_users(users), cleaning.clean_campaigns(campaigns), warehouse)
    schema = resolved.schema

    def outcome() -> DataFrame:
        return read_table(spark, path, schema, with_load=True).where(F.col(LOAD) == load).drop(LOAD)

    if not table_exists(spark, path) or outcome().isEmpty():
        write_load(resolved, path, load, partitions=partitions)
    _add_to_fact(fact.fact_rows(outcome()), warehouse, load, partitions, fact_format)
    write_table(fact.rejected_rows(outcome()), table(warehouse, "rejected_events"), load=load, partitions=partitions)


def restate_campaigns(users: DataFrame, campaigns: DataFrame, warehouse: str, load: str,
                      partitions: int | None = None, fact_format: FactFormat = PARQUET) -> None:
    """Carry a corrected campaign export into the stored warehouse.

    The campaign dimensions are replaced.  Stored fact rows keep their keys and take over what changed about their campaign, a
    renumbered marketing key included; loads without such a row aren't written.  Rejected events that match now are added
    as load ``load``, numbered after the others.  Give each correction a load of its own.  Running one again changes
    nothing, and completes a run that was stopped.

    A fact row can't turn back into the event that it came from.  So a correction that takes away a campaign, or its team,
    that stored rows belong to raises ``ValueError`` before anything changes.
    """
    spark, path, schema = users.sparkSession, table(warehouse, "fact_events"), WAREHOUSE_TABLES["fact_events"]
    clean = cut_lineage(cleaning.clean_campaigns(campaigns), "clean-campaigns")
    lookup = cut_lineage(lookups.campaign_lookup(clean, dimensions.dim_marketing(clean)), "campaign-lookup")
    facts = stored(spark, warehouse, "fact_events", fact_format.fmt, with_load=True)
    about = [c for c in schema.names if c in fact.CAMPAIGN_COLUMNS]
    found = fact.restated_campaigns(facts.select(LOAD, *about).distinct(), lookup)
    per_load = found.groupBy(LOAD).agg(F.count_if(~F.col("known")).alias("lost"), F.bool_or("restated").alias("restated")).collect()
    lost = sum(r.lost for r in per_load)
    if lost:
        raise ValueError(f"the corrected campaigns lack {lost} that stored fact rows belong to")
    _store_campaign_dimensions(clean, warehouse, partitions)
    touched = [r[LOAD] for r in per_load if r.restated]
    if touched:
        rows = fact.restated_campaigns(facts.where(F.col(LOAD).isin(*touched)), lookup).select(*schema.names, LOAD)
        rewrite_table(rows, path, touched, fact_format.fmt, fact_format.partition_by)
    replay_rejected_events(users, campaigns, warehouse, load, partitions, fact_format)


def erase_users(requested: DataFrame, warehouse: str, fact_format: FactFormat = PARQUET) -> None:
    """Remove people from the stored warehouse; ``requested`` has their ``user_id`` as numbers.

    They leave the user dimension.  Their events stay, in the fact as among the rejects, but no longer say whose they are, so
    totals don't change.  Only loads that hold such people are written anew.  Running it again changes nothing, and
    completes an erasure that was stopped.  Scratch folders below the checkpoint folder lie outside the warehouse: let them
    expire.
    """
    spark = requested.sparkSession
    asked = cut_lineage(requested.select(F.col("user_id").cast("bigint").alias("_asked")).where("_asked is not null").distinct(), "erasure")

    def rewrite(name: str, schema: StructType, forget: Sequence[str], number=F.col("user_id"), stored_as: FactFormat = PARQUET) -> None:
        path = table(warehouse, name)
        if not table_exists(spark, path):
            return
        rows = read_table(spark, path, schema, stored_as.fmt, with_load=True)
        found = rows.join(asked, number == F.col("_asked"), "left_semi")
        touched = [r[0] for r in found.select(LOAD).distinct().collect()]  # one for each load
        if not touched:
            return
        marked = rows.where(F.col(LOAD).isin(*touched)).join(asked, number == F.col("_asked"), "left")
        gone = F.col("_asked").isNotNull()
        if forget:
            kept = marked.withColumns({c: F.when(~gone, F.col(c)) for c in forget})
        else:
            kept = marked.where(~gone)
        rewrite_table(kept.select(*schema.names, LOAD), path, touched, stored_as.fmt, stored_as.partition_by)

    text_id = int_text("user_id")
    rewrite("fact_events", WAREHOUSE_TABLES["fact_events"], ("user_key", "user_id", "user_name"), stored_as=fact_format)
    rewrite("rejected_events", WAREHOUSE_TABLES["rejected_events"], ("user_id", "user_name"))
    if table_exists(spark, table(warehouse, REPLAYS)):
        replays = spark.read.parquet(table(warehouse, REPLAYS)).drop(LOAD).schema
        rewrite(REPLAYS, replays, ("user_id", "user_name", *(c for c in replays.names if c.startswith("u_"))))
    rewrite(USER_STATE, USERS_SCHEMA, (), text_id)
    rewrite("dim_user", WAREHOUSE_TABLES["dim_user"], (), text_id)


def upsert_user_dimension(batch: DataFrame, warehouse: str, partitions: int | None = None) -> DataFrame:
    """Merge a batch of user snapshots into the stored user dimension.

    The warehouse keeps ``user_latest`` -- the newest snapshot per user id -- beside ``dim_user``.  Both are split by a hash of the
    id, and only the parts that the batch touches are merged and written, so users are inserted, replaced or
    removed exactly as a full rebuild would.  Merging the same batch again leaves equal tables.
    """
    spark, state, dim = batch.sparkSession, table(warehouse, USER_STATE), table(warehouse, "dim_user")
    part = F.concat(F.lit("part"), F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("string"))
    first = not table_exists(spark, state)
    arrived = cut_lineage(cleaning.keep_latest(batch), "snapshots")
    touched = [r[0] for r in arrived.select(part).distinct().collect()]  # at most one for each part
    known = arrived.limit(0) if first else read_table(spark, state, USERS_SCHEMA, with_load=True).where(F.col(LOAD).isin(*touched)).drop(LOAD)
    latest = cut_lineage(history.merge_latest(known, arrived).withColumn(LOAD, part), "user-latest")
    users = history.dimension_from_latest(latest.drop(LOAD)).withColumn(LOAD, part)
    if first:
        write_parts(latest, state)
        write_parts(users, dim)
    else:
        rewrite_table(latest, state, touched)
        rewrite_table(users, dim, touched)
    return stored(spark, warehouse, "dim_user")


def _counts_sql(names) -> str:
    """DuckDB statement of the stored row count of each named warehouse table."""
    contents = {
        "dim_user": dimensions.DIM_USER_SQL, "dim_country": dimensions.DIM_COUNTRY_SQL,
        "dim_device": dimensions.DIM_DEVICE_SQL, "dim_campaign": dimensions.DIM_CAMPAIGN_SQL,
        "dim_marketing": dimensions.DIM_MARKETING_SQL, "fact_events": fact.FACT_ROWS_SQL,
        "rejected_events": fact.REJECTED_EVENTS_SQL,
    }
    return " UNION ALL ".join(
        f"(WITH t AS ({contents[n]}) SELECT '{n}' AS table_name, count(*) AS row_count FROM t)" for n in names
    )


WAREHOUSE_COUNTS_SQL = _counts_sql(WAREHOUSE_TABLES)
USER_DIMENSION_COUNTS_SQL = _counts_sql(USER_DIMENSIONS)
CAMPAIGN_DIMENSION_COUNTS_SQL = _counts_sql(CAMPAIGN_DIMENSIONS)


def _event_load_sql() -> str:
    return f"""SELECT (SELECT count(*) FROM {FEED_UNION}) AS events_read,
  (WITH t AS ({fact.FACT_ROWS_SQL}) SELECT count(*) FROM t) AS fact_rows,
  (WITH t AS ({fact.REJECTED_EVENTS_SQL}) SELECT count(*) FROM t) AS rejected_rows"""


EVENT_LOAD_COUNTS_SQL = _event_load_sql()
