"""Streaming jobs that follow orders: their current state and history, stalls, activity and impossible messages,
and topic-b messages with their order's last topic-a one.

Each micro-batch stores what it adds; readers combine the micro-batches. So
late messages find their place, and a replayed micro-batch replaces its own
rows only.

One order can hold a large share of all messages. So nothing here sorts an
order's whole time line: it is cut into pieces of some minutes, messages are
compared within a piece, and one row per order and piece carries over what
later pieces need to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.json import parse_messages
from eddy.functions.text import bucket, floor_div
from eddy.streaming.jobs import Job, distinct_arrivals, start
from eddy.streaming.sinks import EpochTable
from eddy.streaming.timelines import TimelineTable

# Sorts messages from old to new: time, then Kafka ids.
AGE = ["timestamp", "src_topic", "src_partition", "src_offset"]


def order_messages(records: DataFrame, *wanted: str) -> DataFrame:
    """Accepted messages whose JSON topic is one of ``wanted`` ignoring case, with their order fields."""
    msgs = records.select(
        F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"), "timestamp", "value",
    )
    parsed = parse_messages(msgs, text_fields=("topic", "orderId", "messageType", "brokerId"), int_fields=())
    return parsed.where(F.lower("topic").isin([w.lower() for w in wanted])).select(
        F.lower("topic").alias("topic"), *AGE, "orderId", "messageType", "brokerId")


def combined_orders(parts: DataFrame) -> DataFrame:
    """One partial state per order from those of several micro-batches."""
    return parts.groupBy("orderId").agg(
        F.sum("messages").cast("long").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("latest").alias("latest"))


def current_orders(parts: DataFrame) -> DataFrame:
    """The state of each order as readers see it."""
    return parts.select("orderId", "messages", "first_ts", F.col("latest.timestamp").alias("last_ts"),
                        "latest.messageType", "latest.brokerId")


def order_state_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "orders_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Keep each order's latest topic-a message type and broker, its message count and time span."""
    sink = EpochTable(table_dir, view, project=current_orders, combine=combined_orders)

    def write(df: DataFrame, epoch: int) -> None:
        rows = order_messages(df, "a").where("orderId is not null")
        sink.write(rows.groupBy("orderId").agg(
            F.count("*").alias("messages"), F.min("timestamp").alias("first_ts"),
            F.max(F.struct(*AGE, "messageType", "brokerId")).alias("latest")), epoch)

    stream = distinct_arrivals(records, repeats_within)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def with_latest_a(messages: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Each topic-b message with the latest topic-a message of its order up to its time.

    An order can hold a large share of all messages, so its time line is cut
    into blocks: ordered windows run within a block, and the latest topic-a
    message of earlier blocks comes from one row per order and block.
    """
    m = messages.withColumn("_block", floor_div(F.unix_seconds("timestamp"), block_seconds)).withColumn(
        "_a", F.when(F.col("topic") == "a", F.struct(*AGE, "messageType")))
    known = m.where("orderId is not null")
    until = Window.partitionBy("orderId", "_block").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("orderId").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = known.groupBy("orderId", "_block").agg(F.max("_a").alias("_last")).select(
        "orderId", "_block", F.max("_last").over(earlier).alias("_carried"))
    found = known.withColumn("_here", F.max("_a").over(until)).where("topic = 'b'").join(blocks, ["orderId", "_block"])
    lone = m.where("orderId is null and topic = 'b'").withColumn("_latest", F.lit(None).cast(m.schema["_a"].dataType))
    both = found.withColumn("_latest", F.coalesce("_here", "_carried")).select(*lone.columns).union(lone)
    return both.select(
        "src_topic", "src_partition", "src_offset", F.col("timestamp").alias("ts"), "orderId",
        F.col("_latest.src_topic").alias("a_topic"), F.col("_latest.src_partition").alias("a_partition"),
        F.col("_latest.src_offset").alias("a_offset"), F.col("_latest.timestamp").alias("a_ts"),
        F.col("_latest.messageType").alias("a_type"))


def order_topics_join_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "order_updates_live",
    trigger: dict | None = None, repeats_within: str | None = None,
) -> Job:
    """Store topic-a and topic-b messages as they come; the view joins them, so late ones correct earlier rows."""
    sink = EpochTable(table_dir, view, project=with_latest_a)
    stream = distinct_arrivals(records, repeats_within)
    query = start(stream.writeStream.foreachBatch(
        lambda df, epoch: sink.write(order_messages(df, "a", "b"), epoch)), checkpoint, trigger)
    return Job(query, sink)


def stalls(parts: DataFrame, pause_seconds: int) -> DataFrame:
    """When orders went silent for longer than the pause, from their first and last message in each piece.

    Pieces are as long as the pause, so messages of one piece can't be further
    apart. A piece without an order stands for all messages without one; they
    only tell how far time has come.
    """
    def later(ts: str) -> F.Column:
        return F.col(ts) + F.make_dt_interval(secs=F.lit(pause_seconds))

    newest = parts.agg(F.max("latest.timestamp")).scalar()
    resumed = F.lead("first_ts").over(Window.partitionBy("orderId").orderBy("piece"))
    ends = parts.where("orderId is not null").select(
        "orderId", F.col("latest.timestamp").alias("last_ts"), F.col("latest.messageType").alias("last_type"),
        later("latest.timestamp").alias("alert_ts"), resumed.alias("resumed_ts"))
    return ends.where((F.coalesce("resumed_ts", newest) > F.col("alert_ts")) & ~F.col("last_type").eqNullSafe("delete"))


def stalled_orders_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "stalled_orders_live", trigger: dict | None = None,
    repeats_within: str | None = None, pause_seconds: int = 1800,
) -> Job:
    """Report orders that went silent before they were deleted, as soon as the pause has passed.

    The view compares each order's last message with the newest of all, so an
    order shows while it is still silent, and a late message withdraws or
    corrects its stall.
    """
    def combine(parts: DataFrame) -> DataFrame:
        return parts.groupBy("orderId", "piece").agg(F.min("first_ts").alias("first_ts"), F.max("latest").alias("latest"))

    sink = EpochTable(table_dir, view, combine=combine, project=lambda parts: stalls(parts, pause_seconds))

    def write(df: DataFrame, epoch: int) -> None:
        piece = F.when(F.col("orderId").isNotNull(), bucket("timestamp", pause_seconds))
        sink.write(combine(order_messages(df, "a").select(
            "orderId", piece.alias("piece"), F.col("timestamp").alias("first_ts"), F.struct(*AGE, "messageType").alias("latest"))), epoch)

    stream = distinct_arrivals(records, repeats_within)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


def active_orders(hours: DataFrame, span: int = 24) -> DataFrame:
    """How many different orders were active in the hour and in the ``span`` hours before each full hour.

    ``hours`` has one row per order and hour. An active hour counts until the
    order's next one or until it leaves the span, whichever comes first, so
    adding up where orders enter and leave gives exact distinct counts.
    """
    following = F.lead("hour").over(Window.partitionBy("orderId").orderBy("hour"))
    active = hours.select("hour", F.least(F.col("hour") + span, following).alias("left"))
    changes = active.select("hour", F.lit(1).alias("now"), F.lit(1).alias("change")).union(
        active.select("left", F.lit(0), F.lit(-1))).groupBy("hour").agg(F.sum("now").alias("now"), F.sum("change").alias("change"))
    bounds = hours.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null")
    every = bounds.select(F.explode(F.sequence("a", "b")).alias("hour"))
    # One row per hour of the whole time span, however many orders there are.
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(changes, "hour", "left").select(
        ((F.col("hour") + 1) * 3600).alias("window_end_s"), F.coalesce("now", F.lit(0)).cast("long").alias("active_1h"),
        F.coalesce(F.sum("change").over(upto), F.lit(0)).cast("long").alias(f"active_{span}h"))


def active_orders_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "active_orders_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Count every hour the different orders of the last hour and the last 24, exactly.

    The table holds each order once per hour in which it was active, so any
    range of whole hours can be counted without the messages.
    """
    sink = EpochTable(table_dir, view, keys=["hour", "orderId"], values=["messages"], project=active_orders)

    def write(df: DataFrame, epoch: int) -> None:
        rows = order_messages(df, "a").where("orderId is not null")
        sink.write(rows.groupBy(bucket("timestamp", 3600).alias("hour"), "orderId").agg(F.count("*").alias("messages")), epoch)

    stream = distinct_arrivals(records, repeats_within)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), sink)


PIECE = 300  # seconds; divides the hours in which timelines are stored


def _impossible(before: F.Column) -> F.Column:
    """An ``add`` of a live order, or anything else of one that isn't; ``before`` is the latest earlier add or delete."""
    return (F.col("messageType") == "add") == before.eqNullSafe("add")


def suspects(messages: DataFrame) -> DataFrame:
    """Messages that are impossible within their piece or have no earlier add or delete there, and each piece's last one.

    Rows without a time end an order's piece: their ``prev_type`` is its last
    add or delete, null if it had only updates.
    """
    m = messages.where("orderId is not null and messageType in ('add', 'update', 'delete')").withColumn("piece", bucket("timestamp", PIECE))
    switch = F.when(F.col("messageType") != "update", F.col("messageType"))
    before = Window.partitionBy("orderId", "piece").orderBy(*AGE).rowsBetween(Window.unboundedPreceding, -1)
    open_or_wrong = m.withColumn("prev_type", F.last(switch, ignorenulls=True).over(before)).where(
        F.col("prev_type").isNull() | _impossible(F.col("prev_type")))
    ends = m.groupBy("hour", "orderId", "piece").agg(
        F.max(F.when(switch.isNotNull(), F.struct(*AGE, "messageType"))).getField("messageType").alias("prev_type"))
    return open_or_wrong.select("hour", "orderId", "piece", *AGE, "messageType", "prev_type").unionByName(ends, allowMissingColumns=True)


def impossible_messages(rows: DataFrame) -> DataFrame:
    """What remains impossible once each piece knows how the order's earlier pieces ended."""
    earlier = Window.partitionBy("orderId").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where("timestamp is null").select(
        "orderId", "piece", F.last("prev_type", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.where("timestamp is not null").join(carried, ["orderId", "piece"]).withColumn("prev_type", F.coalesce("prev_type", "carried"))
    return found.where(_impossible(F.col("prev_type"))).select(
        *AGE[1:], F.col("timestamp").alias("ts"), "orderId", "messageType", "prev_type")


def order_lifecycle_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "impossible_messages_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Quarantine messages that an order's life cycle (add, update, delete) doesn't allow where they stand."""
    return _timeline_job(records, TimelineTable(table_dir, suspects, impossible_messages, view), checkpoint, trigger, repeats_within)


def state_changes(messages: DataFrame) -> DataFrame:
    """Where an order's message type or broker changes within a piece; each piece starts with a change."""
    m = messages.where("orderId is not null").withColumn("piece", bucket("timestamp", PIECE)).withColumn("state", F.struct("messageType", "brokerId"))
    line = Window.partitionBy("orderId", "piece").orderBy(*AGE)
    # Of messages at one time only the last sets a state.
    m = m.withColumn("next", F.lead("timestamp").over(line)).where("next is null or next > timestamp")
    changes = m.withColumn("before", F.lag("state").over(line)).where(~F.col("before").eqNullSafe(F.col("state")))
    return changes.select("hour", "orderId", "piece", F.col("timestamp").alias("valid_from"),
                          F.lead("timestamp").over(line).alias("valid_to"), "state")


def order_history(changes: DataFrame) -> DataFrame:
    """Every state of every order with its time, from the changes within pieces."""
    pieces = changes.groupBy("orderId", "piece").agg(
        F.min(F.struct("valid_from", "state")).alias("first"), F.max(F.struct("valid_from", "state")).alias("last"),
        F.min("valid_to").alias("second_from"))
    line = Window.partitionBy("orderId").orderBy("piece")
    same = F.lag("last.state").over(line).eqNullSafe(F.col("first.state"))
    pieces = pieces.withColumn("goes_on", same).withColumn("changed", F.when(F.col("goes_on"), F.col("second_from")).otherwise(F.col("first.valid_from")))
    after = line.rowsBetween(1, Window.unboundedFollowing)
    pieces = pieces.select("orderId", "piece", "goes_on", F.col("first.valid_from").alias("first_from"),
                           F.first("changed", ignorenulls=True).over(after).alias("next_from"))
    rows = changes.join(pieces, ["orderId", "piece"]).where("not (goes_on and valid_from = first_from)")
    return rows.select("orderId", "valid_from", F.coalesce("valid_to", "next_from").alias("valid_to"), "state.messageType", "state.brokerId")


def order_history_job(
    records: DataFrame, table_dir: str, checkpoint: str, view: str | None = "order_history_live", trigger: dict | None = None,
    repeats_within: str | None = None,
) -> Job:
    """Keep every state an order has had and how long it held, to query orders as of any past moment."""
    return _timeline_job(records, TimelineTable(table_dir, state_changes, order_history, view), checkpoint, trigger, repeats_within)


def _timeline_job(records: DataFrame, table: TimelineTable, checkpoint: str, trigger: dict | None, repeats_within: str | None) -> Job:
    stream = distinct_arrivals(records, repeats_within)
    write = lambda df, epoch: table.write(order_messages(df, "a").drop("topic"), epoch)
    return Job(start(stream.writeStream.foreachBatch(write), checkpoint, trigger), table)
