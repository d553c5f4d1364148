"""Jobs that extract, replicate, upsert, retain and reshape tables.

Jobs whose contract includes side effects (saving a cursor, creating or
updating a table) perform them in a fresh run folder under the session's
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline import storage
from emberline.functions.timecols import bucket_start, epoch_us, micros, utc_day, utc_micros
from emberline.operators.archive import AVRO_FORMAT
from emberline.operators.readings import distinct_readings
from emberline.operators.tables import (CursorStore, DayPartitionedTable, UpsertTable,
                                        timestamp_cursor_filter, timestamp_id_cursor_filter)
from emberline.sources import SCHEMAS, read_table

DB_COLUMNS = ["reading_id", "reading_guid", "reading_timestamp", "reading_value",
              "reading_description", "sensor_id"]


def _db(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "db_readings")


def _write_then_save_cursor(spark: SparkSession, rows: DataFrame, run_dir: str, cursor: dict):
    rows.write.mode("overwrite").parquet(f"{run_dir}/output")
    CursorStore(spark, f"{run_dir}/cursor").save(cursor)
    return spark.read.parquet(f"{run_dir}/output")


def extract_after_id(source: DataFrame, key: str, cursor: int) -> DataFrame:
    """Rows inserted after the id cursor (sees inserts only); the filter reaches the scan."""
    return source.filter(F.col(key) > cursor)


def extract_incrementing(spark: SparkSession, base_dir: str, cursor: int = 150) -> DataFrame:
    """Rows of db_readings past the id cursor; the next cursor is saved after the write."""
    rows = extract_after_id(_db(spark, base_dir), "reading_id", cursor)
    run_dir = storage.new_run_dir(spark, "extract_incrementing")
    out = _write_then_save_cursor(spark, rows, run_dir, {"reading_id": cursor})
    top = out.agg(F.max("reading_id")).first()[0]
    CursorStore(spark, f"{run_dir}/cursor").save({"reading_id": int(top if top is not None
                                                                    else cursor)})
    return out.select(*DB_COLUMNS)


def extract_timestamp(spark: SparkSession, base_dir: str, cursor: str = "2025-03-10 00:00:00",
                      until: str = "2025-03-17 00:00:00") -> DataFrame:
    """Rows modified after the timestamp cursor, up to the bound; the bound is the next cursor."""
    rows = _db(spark, base_dir).filter(timestamp_cursor_filter(
        "reading_timestamp", utc_micros(cursor), utc_micros(until)))
    run_dir = storage.new_run_dir(spark, "extract_timestamp")
    return _write_then_save_cursor(spark, rows, run_dir, {"reading_timestamp_us": utc_micros(until)}
                                   ).select(*DB_COLUMNS)


def next_ts_id_cursor(rows: DataFrame, ts: str, key: str) -> tuple[int, int] | None:
    top = rows.agg(F.max(F.struct(epoch_us(ts).alias("t"), F.col(key).alias("i")))).first()[0]
    return None if top is None else (int(top["t"]), int(top["i"]))


def extract_timestamp_incrementing(spark: SparkSession, base_dir: str,
                                   cursor_ts: str = "2025-03-10 12:00:00",
                                   cursor_id: int = 150) -> DataFrame:
    """Rows after the (timestamp, id) cursor; ties on the timestamp are neither lost nor repeated."""
    rows = _db(spark, base_dir).filter(timestamp_id_cursor_filter(
        "reading_timestamp", "reading_id", utc_micros(cursor_ts), cursor_id))
    run_dir = storage.new_run_dir(spark, "extract_timestamp_incrementing")
    out = _write_then_save_cursor(spark, rows, run_dir,
                                  {"t_us": utc_micros(cursor_ts), "i": cursor_id})
    nxt = next_ts_id_cursor(out, "reading_timestamp", "reading_id")
    if nxt is not None:
        CursorStore(spark, f"{run_dir}/cursor").save({"t_us": nxt[0], "i": nxt[1]})
    return out.select(*DB_COLUMNS)


def time_cuts(rows: DataFrame, ts: str, max_rows: int) -> list[int]:
    """Ends, in epoch microseconds, of successive time ranges that hold at most ``max_rows`` rows each.

    Rows are counted by hour, and by second in hours that hold more. A single second with more
    rows than that is a range of its own. The end itself lies outside its range.
    """
    def counted(part: DataFrame, width: str) -> list[tuple[int, int]]:
        start = epoch_us(bucket_start(ts, width)).alias("start")
        return [(r["start"], r["count"]) for r in part.groupBy(start).count().collect()]

    pieces = [(start, micros("1h"), n) for start, n in counted(rows, "1h")]
    full = [start for start, _, n in pieces if n > max_rows]
    if full:
        busy = counted(rows.where(epoch_us(bucket_start(ts, "1h")).isin(full)), "1s")
        pieces = [p for p in pieces if p[2] <= max_rows] + [(start, micros("1s"), n) for start, n in busy]
    cuts, held, end = [], 0, None
    for start, width, n in sorted(pieces):
        if held and held + n > max_rows:
            cuts.append(end)
            held = 0
        held, end = held + n, start + width
    return cuts + [end] if held else cuts


def replicate(spark: SparkSession, source: DataFrame, run_dir: str, start: tuple[int, int],
              max_rows: int | None = None, max_increments: int | None = None) -> DataFrame:
    """Incremental replication: extract past the cursor, publish, upsert, then save the cursor.

    Each increment is a time range of about ``max_rows`` rows (all that is left when None), so
    its scan skips what lies outside, and nothing is sorted. The cursor is saved only after the
    replica write, so a stop between the two repeats an increment, which the upsert absorbs.
    Calling again with the same ``run_dir`` resumes from the saved cursor.
    """
    cursors = CursorStore(spark, f"{run_dir}/cursor")
    replica = UpsertTable(spark, f"{run_dir}/replica", ["reading_id"], ["reading_timestamp"])
    replica.create_if_missing(SCHEMAS["db_readings"])
    saved = cursors.load()
    t_us, i = (saved["t_us"], saved["i"]) if saved else start
    seq = saved["seq"] + 1 if saved else 0
    past = lambda: source.filter(timestamp_id_cursor_filter("reading_timestamp", "reading_id", t_us, i))
    cuts = [None] if max_rows is None else time_cuts(past(), "reading_timestamp", max_rows)
    for until in cuts[:max_increments]:
        increment = past() if until is None else past().filter(F.col("reading_timestamp") < F.timestamp_micros(F.lit(until)))
        staged = f"{run_dir}/topic/increment={seq:06d}"
        records = increment.select(F.col("reading_id").cast("string").alias("msg_key"),
                                   F.to_json(F.struct(*DB_COLUMNS),
                                             {"ignoreNullFields": "false"}).alias("value"),
                                   *DB_COLUMNS)
        records.write.mode("overwrite").parquet(staged)
        published = spark.read.parquet(staged)
        nxt = next_ts_id_cursor(published, "reading_timestamp", "reading_id")
        if nxt is None:
            break
        replica.upsert(published.select(*DB_COLUMNS), f"{seq:06d}")
        cursors.save({"t_us": nxt[0], "i": nxt[1]})
        t_us, i = nxt
        seq += 1
    return replica.read()


def replicate_readings(spark: SparkSession, base_dir: str, max_rows: int = 1_000_000) -> DataFrame:
    """The replica of db_readings past the starting cursor, built by repeated increments."""
    run_dir = storage.new_run_dir(spark, "replicate_readings")
    start = (utc_micros("2025-03-10 00:00:00"), 0)
    return replicate(spark, _db(spark, base_dir), run_dir, start, max_rows).select(*DB_COLUMNS)


def sensor_pressure_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current pressure per sensor number after upserting every change (last write wins)."""
    changes = read_table(spark, base_dir, "pressure_updates").filter(F.col("sensor_num").isNotNull())
    run_dir = storage.new_run_dir(spark, "sensor_pressure_upsert")
    table = UpsertTable(spark, f"{run_dir}/sensor_pressure", ["sensor_num"],
                        ["updated_ts", "update_id"])
    table.create_if_missing(changes.select("sensor_num", "updated_ts", "update_id",
                                           "pressure").schema)
    table.upsert(changes.select("sensor_num", "updated_ts", "update_id", "pressure"), "changes")
    return table.read().select("sensor_num", "pressure", "updated_ts", "update_id")


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change per reading id: greatest (update_ts, update_id); copies count once."""
    last = F.max(F.struct("update_ts", "update_id", "reading_value", "reading_description"))
    return (distinct_readings(updates, "update_id").groupBy("reading_id").agg(last.alias("_u"))
            .select("reading_id", F.col("_u.update_ts").alias("_u_ts"),
                    F.col("_u.reading_value").alias("_u_value"),
                    F.col("_u.reading_description").alias("_u_desc"), F.lit(True).alias("_hit")))


def update_matched(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite value and description of matched rows; unmatched changes are ignored."""
    joined = target.join(latest_changes(updates), "reading_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "reading_id", "reading_guid", "reading_timestamp",
        F.when(hit, F.col("_u_value")).otherwise(F.col("reading_value")).alias("reading_value"),
        F.when(hit, F.col("_u_desc")).otherwise(F.col("reading_description"))
        .alias("reading_description"), "sensor_id")


def reading_updates_apply(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the matched readings of db_readings; the table ``readings`` is its
    new version."""
    out_dir = out_dir or storage.new_run_dir(spark, "reading_updates_apply")
    return storage.write_back(update_matched(_db(spark, base_dir), read_table(spark, base_dir, "reading_updates")),
                              f"{out_dir}/readings")


def upsert_changes(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace matched readings' values and timestamp; insert readings that do not exist."""
    joined = target.join(latest_changes(updates), "reading_id", "full")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(
        "reading_id", "reading_guid",
        F.when(hit, F.col("_u_ts")).otherwise(F.col("reading_timestamp")).alias("reading_timestamp"),
        F.when(hit, F.col("_u_value")).otherwise(F.col("reading_value")).alias("reading_value"),
        F.when(hit, F.col("_u_desc")).otherwise(F.col("reading_description"))
        .alias("reading_description"), "sensor_id")


def reading_changes_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the change feed into db_readings by reading id; the table ``readings`` is its new
    version. Applying the feed to that version again changes nothing."""
    out_dir = out_dir or storage.new_run_dir(spark, "reading_changes_upsert")
    return storage.write_back(upsert_changes(_db(spark, base_dir), read_table(spark, base_dir, "reading_updates")),
                              f"{out_dir}/readings")


def reading_changes_compact(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The latest change of every reading, from an upsert table that gets one batch a day and is
    then compacted into a single one. Nulls are values like others and hide older changes."""
    out_dir = out_dir or storage.new_run_dir(spark, "reading_changes_compact")
    table = UpsertTable(spark, f"{out_dir}/reading_changes", ["reading_id"], ["update_ts", "update_id"])
    table.upsert_batches(read_table(spark, base_dir, "reading_updates"), utc_day("update_ts"))
    table.compact()
    return table.read().select("reading_id", "update_id", "reading_value", "reading_description", "update_ts")


def apply_retention(spark: SparkSession, base_dir: str, now: str = "2025-03-31 00:00:00",
                    keep: str = "1d") -> DataFrame:
    """Store the readings by day, delete everything older than ``keep`` before ``now``, read back."""
    run_dir = storage.new_run_dir(spark, "apply_retention")
    readings = distinct_readings(read_table(spark, base_dir, "sensor_readings"))
    table = DayPartitionedTable.create(spark, readings, "event_ts", run_dir, "readings")
    table.apply_retention(now, micros(keep))
    return table.read().select(*SCHEMAS["sensor_readings"].names)


def as_db_readings(readings: DataFrame) -> DataFrame:
    """Readings mapped by name onto the source database's readings table."""
    return readings.select("reading_id", F.lit(None).cast("string").alias("reading_guid"),
                           F.col("event_ts").alias("reading_timestamp"),
                           F.col("temperature").alias("reading_value"),
                           F.col("location").alias("reading_description"), "sensor_id")


def append_rows(df: DataFrame, target: str, batch_rows: int = 1000,
                jdbc: dict | None = None) -> None:
    """Append to a table in commits of ``batch_rows``: JDBC batches, or files of that many rows."""
    if jdbc:
        (df.write.format("jdbc").options(**jdbc).option("batchsize", str(batch_rows))
         .mode("append").save())
    else:
        df.write.mode("append").option("maxRecordsPerFile", str(batch_rows)).parquet(target)


def table_append_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading appended once to a table shaped like the database readings table."""
    run_dir = storage.new_run_dir(spark, "table_append_readings")
    rows = as_db_readings(distinct_readings(read_table(spark, base_dir, "sensor_readings")))
    append_rows(rows, f"{run_dir}/sensor_reading")
    return spark.read.parquet(f"{run_dir}/sensor_reading").select(*DB_COLUMNS)


ENVELOPE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def wrap_envelope(df: DataFrame, columns: list[str], key: str, block: str = "data") -> DataFrame:
    """One message per row: ``{"<block>": [{...row...}]}`` keyed by ``key``; nulls kept."""
    body = F.to_json(F.struct(F.array(F.struct(*[F.col(c) for c in columns])).alias(block)),
                     ENVELOPE_OPTIONS)
    return df.select(F.col(key).alias("msg_key"), body.alias("value"), *columns)


def unwrap_envelope(messages: DataFrame, schema: T.StructType, block: str = "data") -> DataFrame:
    """Rows back from envelopes: parse with the row schema and expand the record list."""
    envelope = T.StructType([T.StructField(block, T.ArrayType(schema))])
    parsed = messages.select(F.from_json("value", envelope, ENVELOPE_OPTIONS).alias("_e"))
    return parsed.select(F.inline(f"_e.{block}"))


def json_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each db_readings row wrapped in a one-record JSON envelope keyed by its guid."""
    wrapped = wrap_envelope(_db(spark, base_dir), DB_COLUMNS, "reading_guid")
    return wrapped.select("reading_id", "msg_key", "value")


_CONNECT_TYPES = {"LongType": "int64", "IntegerType": "int32", "DoubleType": "float64",
                  "FloatType": "float32", "StringType": "string", "BooleanType": "boolean",
                  "TimestampType": "int64", "BinaryType": "bytes"}


def connect_schema(schema: T.StructType, name: str) -> dict:
    """A record schema in the JSON-with-schema message format (timestamps as epoch millis)."""
    fields = []
    for f in schema.fields:
        entry = {"type": _CONNECT_TYPES.get(type(f.dataType).__name__, "string"),
                 "optional": f.nullable, "field": f.name}
        if isinstance(f.dataType, T.TimestampType):
            entry["name"] = "org.apache.kafka.connect.data.Timestamp"
            entry["version"] = 1
        fields.append(entry)
    return {"type": "struct", "fields": fields, "optional": False, "name": name}


def record_value(df: DataFrame, mode: str, name: str = "record"):
    """Message value of each row: 'text', 'json', or 'json_with_schema' (schema + payload)."""
    if mode == "text":
        cells = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
        return F.concat(F.lit("Struct{"), F.concat_ws(",", *[
            F.concat(F.lit(f"{c}="), cell) for c, cell in zip(df.columns, cells)]), F.lit("}"))
    if mode == "json":
        return F.to_json(F.struct(*df.columns), ENVELOPE_OPTIONS)
    if mode == "json_with_schema":
        payload_cols = [F.unix_millis(F.col(f.name)).alias(f.name)
                        if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                        for f in df.schema.fields]
        schema_text = json.dumps(connect_schema(df.schema, name), separators=(",", ":"))
        payload = F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"})
        return F.concat(F.lit('{"schema":' + schema_text + ',"payload":'), payload, F.lit("}"))
    raise ValueError(f"unknown mode {mode!r}")


def convert_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """db_readings rendered as message values in all three modes: (reading_id, mode, value)."""
    db = _db(spark, base_dir)
    modes = ["text", "json", "json_with_schema"]
    rendered = db.select("reading_id", F.array(*[
        F.struct(F.lit(m).alias("mode"), record_value(db, m).alias("value")) for m in modes
    ]).alias("_r"))
    return rendered.select("reading_id", F.inline("_r"))


def reading_status() -> F.Column:
    """Validation status of a reading: the first failing rule, else 'ok'."""
    t = F.col("temperature")
    return (F.when(F.col("sensor_id").isNull() | ~F.col("sensor_id").rlike(r"\Asensor_[0-9]+\z"),
                   "bad_sensor_id")
            .when(t.isNull(), "missing_temperature")
            .when(t == -999.0, "sensor_error")
            .otherwise("ok"))


def ingest_readings(spark: SparkSession, log: DataFrame, run_dir: str,
                    load_id: str | None = None) -> DataFrame:
    """Load the at-least-once log into a readings table (each id once) and a quarantine table.

    The readings table is an upsert table keyed by reading id, so loading the
    same log again, or a log in which rows arrive again, leaves it unchanged.
    Each load is stored beside the earlier ones; a load that is repeated after a
    failure may pass its ``load_id`` again to replace what it left behind.
    """
    checked = distinct_readings(log).withColumn("status", reading_status())
    table = UpsertTable(spark, f"{run_dir}/readings", ["reading_id"], ["arrival_ts"])
    table.upsert(checked, load_id or uuid.uuid4().hex)
    stored = table.read()
    stored.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{run_dir}/quarantine")
    return stored


def readings_ingest_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading once with its validation status, as stored by the ingest job."""
    run_dir = storage.new_run_dir(spark, "readings_ingest_validate")
    stored = ingest_readings(spark, read_table(spark, base_dir, "sensor_readings"), run_dir)
    return stored.select(*SCHEMAS["sensor_readings"].names, "status")


def avro_schema_of(columns: list[tuple[str, str]], name: str = "Customer") -> str:
    """An Avro record schema (all fields nullable unions) for (name, avro type) pairs."""
    fields = [{"name": c, "type": ["null", t], "default": None} for c, t in columns]
    return json.dumps({"type": "record", "name": name, "namespace": "emberline", "fields": fields})


def avro_roundtrip(spark: SparkSession, df: DataFrame, run_dir: str, avro_schema: str,
                   level: int = 9) -> DataFrame:
    """Write ``df`` as deflate-compressed Avro files, read them back with the reader schema,
    and dump the records as JSON lines beside them."""
    previous = spark.conf.get("spark.sql.avro.deflate.level", None)
    spark.conf.set("spark.sql.avro.deflate.level", str(level))
    try:
        (df.write.format(AVRO_FORMAT).option("compression", "deflate")
         .option("avroSchema", avro_schema).mode("overwrite").save(f"{run_dir}/avro"))
    finally:
        if previous is None:
            spark.conf.unset("spark.sql.avro.deflate.level")
        else:
            spark.conf.set("spark.sql.avro.deflate.level", previous)
    back = spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema).load(f"{run_dir}/avro")
    dump = back.select(F.to_json(F.struct(*back.columns), ENVELOPE_OPTIONS).alias("value"))
    dump.write.mode("overwrite").text(f"{run_dir}/json")
    return back


CUSTOMER_AVRO_FIELDS = [("partition", "int"), ("offset", "long"), ("schema_id", "int"),
                        ("first_name", "string"), ("last_name", "string"), ("age", "int"),
                        ("height", "float"), ("weight", "float"), ("phone_number", "string"),
                        ("email", "string")]


def customer_avro_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded schema-2 customers written as deflate Avro files and read back unchanged."""
    from emberline.plans.customers import customer_topic_decode
    run_dir = storage.new_run_dir(spark, "customer_avro_roundtrip")
    schema = avro_schema_of(CUSTOMER_AVRO_FIELDS)
    back = avro_roundtrip(spark, customer_topic_decode(spark, base_dir), run_dir, schema)
    return back.select(*[c for c, _ in CUSTOMER_AVRO_FIELDS])
