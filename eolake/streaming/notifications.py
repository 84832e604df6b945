"""Streams over availability notifications: a listener for single messages and one for whole forecast runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eolake.functions.times import parse_day
from eolake.session import work_dir
from eolake.sources import stream_table
from eolake.streaming.sinks import MergedTable, call_each, run_available

HANDED_ON = "msg_id bigint, date_iso string, time string, step string, param string"
COMPLETED = "run_time timestamp_ntz, param string, complete_at timestamp_ntz"
FORECAST_STEPS = tuple(range(0, 97, 6))


def request_matches(request: dict[str, str]) -> Column:
    """Every request field equals the message field after trimming and lower-casing the message."""
    cond = F.lit(True)
    for field, value in request.items():
        cond = cond & (F.lower(F.trim(F.col(field))) == F.lit(value))
    return cond


def reformat_date(message: dict) -> dict:
    """Default callback: hand a message on with its date as yyyy-MM-dd."""
    return {**{name: message[name] for name in ("msg_id", "time", "step", "param")}, "date_iso": message["day"].isoformat()}


def _source(callback: Callable) -> str:
    return f"{callback.__module__}.{callback.__qualname__}"


def notification_listener(
    spark: SparkSession,
    data_dir: str,
    request: dict[str, str],
    start: str,
    end: str,
    callback: Callable[[dict], dict] = reformat_date,
    schema: str = HANDED_ON,
) -> DataFrame:
    """What `callback` returned for each message matching `request` and dated within [start, end].

    The callback runs in the tasks, once for each message, with the message and its `day` as a dictionary, and
    returns the columns of `schema`.  Messages delivered again are dropped however late they come.  What it
    returned is stored with the number of the stream's batch, and a batch found stored after a restart is not
    handed on again.  Only messages of tasks that were lost before their results were stored are repeated.
    """
    root = work_dir(spark, "handed_on", data_dir, repr(sorted(request.items())), start, end, _source(callback), schema)
    handed_on = MergedTable(f"{root}/rows", schema)
    messages = stream_table(spark, data_dir, "notifications").withColumn("day", parse_day(F.col("date")))
    wanted = request_matches(request) & F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))

    def hand_on(batch: DataFrame, batch_id: int) -> None:
        if handed_on.has(batch.sparkSession, batch_id):
            # The stream still has to note which messages it has seen.
            batch.write.format("noop").mode("overwrite").save()
        else:
            handed_on.add(batch_id, call_each(batch, callback, schema))

    run_available(messages.where(wanted).dropDuplicates(["msg_id"]), "notification_listener", f"{root}/checkpoint", hand_on)
    return handed_on.read(spark)


def run_messages(messages: DataFrame, request: dict[str, str]) -> DataFrame:
    """Messages matching `request` with the `run_time` of their forecast run and a whole `step`; unreadable run times drop."""
    clock = F.when(F.rlike("time", F.lit("^([01][0-9]|2[0-3])[0-5][0-9]$")), F.col("time"))
    since_midnight = F.make_dt_interval(F.lit(0), F.left(clock, F.lit(2)).cast("int"), F.right(clock, F.lit(2)).cast("int"))
    run_time = parse_day(F.col("date")).cast("timestamp_ntz") + since_midnight
    rows = messages.where(request_matches(request)).withColumn("run_time", run_time).where("run_time is not null")
    return rows.withColumn("step", F.expr("try_cast(trim(step) as int)"))


def step_arrivals(messages: DataFrame, steps: Sequence[int]) -> DataFrame:
    """When each expected step of a run's parameter was first announced: (run_time, param, arrivals)."""
    firsts = [F.min(F.when(F.col("step") == step, F.col("received_at"))) for step in steps]
    return messages.groupBy("run_time", "param").agg(F.array(*firsts).alias("arrivals"))


def completeness(arrivals: DataFrame, steps: Sequence[int]) -> DataFrame:
    """How far the steps of each run's parameter are complete, from `step_arrivals`."""
    known = F.array(*map(F.lit, steps))
    missing = F.filter(known, lambda step, i: F.get("arrivals", i).isNull())
    # Everything before the first missing step is there.
    ahead = F.when(F.size(missing) == 0, len(steps)).otherwise(F.array_position(known, F.get(missing, F.lit(0))) - 1)
    return arrivals.select(
        "run_time",
        "param",
        (len(steps) - F.size(missing)).alias("n_steps"),
        missing.alias("missing_steps"),
        F.get(known, ahead.cast("int") - 1).alias("ready_until"),
        F.when(F.size(missing) == 0, F.array_max("arrivals")).alias("complete_at"),
    )


def announce(complete: dict) -> dict:
    """Default callback of a completed run's parameter: keep it as it is."""
    return complete


def forecast_completeness(
    spark: SparkSession,
    data_dir: str,
    request: dict[str, str],
    steps: Sequence[int] = FORECAST_STEPS,
    callback: Callable[[dict], dict] = announce,
    schema: str = COMPLETED,
) -> tuple[DataFrame, DataFrame]:
    """Completeness of every forecast run and parameter, and what `callback` returned for the complete ones.

    The stream keeps the first arrival of each of the `steps`, which neither order nor repeated delivery changes.
    The callback is called once when the last missing step of a parameter has come, with its run_time, param and
    complete_at, and returns the columns of `schema`.
    """
    root = work_dir(spark, "forecast_completeness", data_dir, repr(sorted(request.items())), repr(tuple(steps)), _source(callback), schema)
    keys = ["run_time", "param"]
    current = MergedTable(f"{root}/current", "run_time timestamp_ntz, param string, arrivals array<timestamp_ntz>", keys)
    told = MergedTable(f"{root}/told", "run_time timestamp_ntz, param string", keys)
    results = MergedTable(f"{root}/results", schema)

    def watch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        current.add(batch_id, batch)
        if not results.has(session, batch_id):
            complete = completeness(batch, steps).where("complete_at is not null").select(*keys, "complete_at").alias("new")
            old = told.read(session, before=batch_id).alias("old")
            same = [F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}")) for key in keys]
            fresh = complete.join(old, same, "left_anti").persist()
            told.add(batch_id, fresh.select(*keys))
            results.add(batch_id, call_each(fresh, callback, schema))
            fresh.unpersist()
        batch.unpersist()

    messages = run_messages(stream_table(spark, data_dir, "notifications"), request)
    run_available(step_arrivals(messages, steps), "forecast_completeness", f"{root}/checkpoint", watch, "update")
    return completeness(current.read(spark), steps), results.read(spark)
