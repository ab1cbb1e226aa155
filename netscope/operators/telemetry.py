"""Host telemetry: mpstat snapshots and heartbeat messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netscope.functions.text import first_group, split_lines, strip_trailing_ws, strip_ws
from netscope.operators.flows import parse_double
from netscope.operators.ordered import with_next

# --- mpstat snapshots -------------------------------------------------------

_DATE = r"(\d{2}/\d{2}/\d{4})"
_TOKENS = r"[ \t]+"


def _tokens(line: Column) -> Column:
    return F.split(strip_ws(line), _TOKENS)


def cpu_records(snapshots: DataFrame) -> DataFrame:
    """Every snapshot with its parsed fields and a reject ``reason`` (null when usable).

    Line 1 is the banner (the date is its first dd/dd/dddd group), line 3 the
    header and line 4 the values; tokens pair up by position.  A header token
    with ':' names the time, one with 'M' the AM/PM marker, and every other
    token (without '%') becomes a metrics key; a repeated key keeps its first
    value.  Values stay text.
    """
    lines = split_lines(F.col("output"))
    header = _tokens(F.get(lines, 2))
    values = _tokens(F.get(lines, 3))
    pairs = F.arrays_zip(header.alias("h"), values.alias("v"))
    d = snapshots.select(
        "snapshot_id", "instance", F.col("collected_at").cast("timestamp").alias("collected_at"),
        F.col("output").isNull().alias("_null"), F.size(lines).alias("_n"), F.get(lines, 0).alias("_banner"),
        header.alias("_h"), values.alias("_v"), pairs.alias("_p"))
    reason = (F.when(F.col("_null") | (F.col("_n") < 4), F.lit("too few lines"))
              .when(F.size("_h") != F.size("_v"), F.lit("token count mismatch")))

    def is_time(p):
        return p["h"].contains(":")

    def is_ampm(p):
        return ~p["h"].contains(":") & p["h"].contains("M")

    metric = F.filter("_p", lambda p: ~p["h"].contains(":") & ~p["h"].contains("M"))
    keyed = F.transform(metric, lambda p: F.struct(F.replace(p["h"], F.lit("%"), F.lit("")).alias("k"),
                                                   p["v"].alias("v")))
    keys = F.transform(keyed, lambda e: e["k"])
    first_only = F.filter(keyed, lambda e, i: F.array_position(keys, e["k"]) == i + 1)
    return d.select(
        "snapshot_id", "instance", "collected_at",
        first_group(F.col("_banner"), _DATE).alias("date"),
        F.try_element_at(F.transform(F.filter("_p", is_time), lambda p: p["v"]), F.lit(-1)).alias("time"),
        F.try_element_at(F.transform(F.filter("_p", is_ampm), lambda p: p["v"]), F.lit(-1)).alias("ampm"),
        F.map_from_entries(first_only).alias("metrics"),
        reason.alias("reason"),
    )


CPU_COLUMNS = ("snapshot_id", "instance", "date", "time", "ampm", "metrics")


def parse_cpu_snapshots(snapshots: DataFrame) -> DataFrame:
    """One record per usable snapshot: instance, date, time, AM/PM and a metrics map."""
    return cpu_records(snapshots).where(F.col("reason").isNull()).select(*CPU_COLUMNS)


def cpu_busy(records: DataFrame) -> DataFrame:
    """Records with a numeric idle percentage (decimal comma accepted) and busy = 100 - idle."""
    idle = parse_double(F.replace(F.col("metrics")["idle"], F.lit(","), F.lit(".")))
    return (records.withColumn("idle", idle)
            .where(F.col("idle").isNotNull() & ~F.isnan("idle"))
            .withColumn("busy", F.lit(100.0) - F.col("idle")))


def cpu_usage_per_minute(records: DataFrame) -> DataFrame:
    """Samples, mean and maximum busy CPU per sensor and minute of collection."""
    return (cpu_busy(records)
            .groupBy("instance", F.date_trunc("minute", F.col("collected_at")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("samples"), F.avg("busy").alias("avg_busy"),
                 F.max("busy").alias("max_busy")))


# --- heartbeats -------------------------------------------------------------

# Hours to subtract from each zone's local time to get UTC.
ZONE_OFFSETS = {"UTC": 0, "CET": 1, "EST": -5, "EDT": -4}
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
HEARTBEAT_SUFFIX = "-heartbeat"

_BEAT = (r"^(?:" + "|".join(WEEKDAYS) + r") (" + "|".join(MONTHS) + r") ( \d|[1-3]\d) "
         r"(\d{2}):(\d{2}):(\d{2}) (" + "|".join(ZONE_OFFSETS) + r") (\d{4}): beep$")


def instance_of_topic(topic: Column) -> Column:
    return F.regexp_replace(topic, HEARTBEAT_SUFFIX + "$", "")


def beat_time(value: Column) -> Column:
    """UTC time of a ``<date>: beep`` message, null when it is not one."""
    v = strip_trailing_ws(value)

    def g(i):
        return F.regexp_extract(v, _BEAT, i)

    month = (F.instr(F.lit("".join(MONTHS)), g(1)) + 2) / 3
    offset = F.lit(None).cast("int")
    for zone, hours in ZONE_OFFSETS.items():
        offset = F.when(g(6) == zone, F.lit(hours)).otherwise(offset)
    local = F.try_make_timestamp(g(7).try_cast("int"), month.cast("int"), F.trim(g(2)).try_cast("int"),
                                 g(3).try_cast("int"), g(4).try_cast("int"), g(5).try_cast("decimal(8,6)"))
    utc = F.timestamp_micros(F.unix_micros(local) - offset.cast("long") * F.lit(3_600_000_000))
    return F.when(v.rlike(_BEAT), utc)


def parse_heartbeats(messages: DataFrame) -> DataFrame:
    """instance, kafka_offset and UTC beat time of every well-formed heartbeat message."""
    return (messages.select(instance_of_topic(F.col("topic")).alias("instance"), "kafka_offset",
                            beat_time(F.col("value")).alias("ts"))
            .where(F.col("ts").isNotNull()))


def heartbeat_gaps(beats: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per sensor, each silence between consecutive distinct beats longer than the threshold."""
    ts = beats.select("instance", "ts").distinct()
    d = with_next(ts, ["instance"], "ts", "_next", bucket="day")
    gap = (F.unix_micros("_next") - F.unix_micros("ts")) / F.lit(1e6)
    return (d.where(F.col("_next").isNotNull())
            .select("instance", F.col("ts").alias("gap_start"), F.col("_next").alias("gap_end"),
                    gap.alias("gap_seconds"))
            .where(F.col("gap_seconds") > F.lit(float(threshold_seconds))))


def sensor_liveness(beats: DataFrame, sensors: DataFrame, as_of: str = "2024-03-11 00:00:00",
                    threshold_seconds: float = 60.0) -> DataFrame:
    """Per sensor, its last beat not after ``as_of`` and whether it is silent then."""
    t = F.lit(as_of).cast("timestamp")
    last = (beats.where(F.col("ts") <= t).groupBy("instance")
            .agg(F.max("ts").alias("last_beat"), F.count_distinct("ts").alias("beats")))
    out = sensors.select("sensor").join(last, sensors["sensor"] == last["instance"], "left")
    silent = F.col("last_beat").isNull() | ((F.unix_micros(t) - F.unix_micros("last_beat")) > F.lit(threshold_seconds * 1e6))
    return out.select("sensor", "last_beat", F.coalesce(F.col("beats"), F.lit(0)).cast("long").alias("beats"),
                      silent.alias("silent"))


def heartbeat_messages(beats: DataFrame) -> DataFrame:
    """Messages ``<date>: beep`` in UTC on each sensor's heartbeat topic."""
    ts = F.col("ts")
    value = F.concat(F.date_format(ts, "EEE MMM "), F.lpad(F.date_format(ts, "d"), 2, " "),
                     F.date_format(ts, " HH:mm:ss"), F.lit(" UTC "), F.date_format(ts, "yyyy"), F.lit(": beep"))
    return beats.select(F.concat(F.col("instance"), F.lit(HEARTBEAT_SUFFIX)).alias("topic"),
                        value.alias("value"), "kafka_offset")


# --- combined ---------------------------------------------------------------

WEEK = ("2024-03-04 00:00:00", "2024-03-10 23:00:00")


def sensor_health_hourly(beats: DataFrame, cpu: DataFrame, packets: DataFrame, sensors: DataFrame,
                         first_hour: str = WEEK[0], last_hour: str = WEEK[1]) -> DataFrame:
    """Per sensor and hour: distinct beats, CPU samples, mean busy CPU and packets."""
    lo, hi = F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp")
    grid = sensors.select("sensor", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour"))

    def hour(c):
        return F.date_trunc("hour", F.col(c))

    b = (beats.groupBy(F.col("instance").alias("sensor"), hour("ts").alias("hour"))
         .agg(F.count_distinct("ts").alias("beats")))
    c = (cpu_busy(cpu).groupBy(F.col("instance").alias("sensor"), hour("collected_at").alias("hour"))
         .agg(F.count(F.lit(1)).alias("samples"), F.avg("busy").alias("avg_busy")))
    p = (packets.where(F.col("ts").isNotNull()).groupBy("sensor", hour("ts").alias("hour"))
         .agg(F.count(F.lit(1)).alias("packets")))
    out = grid.join(b, ["sensor", "hour"], "left").join(c, ["sensor", "hour"], "left").join(p, ["sensor", "hour"], "left")

    def z(n):
        return F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)

    return out.select("sensor", "hour", z("beats"), z("samples"), "avg_busy", z("packets"))
