"""Jobs over the framed customer topic: audit, decoding, evolution, nesting, Avro files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline import storage
from emberline.functions import json as J
from emberline.functions.timecols import utc_day
from emberline.operators.archive import RecordArchive
from emberline.operators.records import (FieldSpec, RecordSchema, classify_frames, encode_frames,
                                         resolve)
from emberline.sources import read_table

MISSING_EMAIL = "missing@example.com"
# Address kinds of the nested customer record.
ADDRESS_TYPES = ["PO BOX", "RESIDENTIAL", "ENTERPRISE"]

ADDRESS = "struct<address:string,city:string,postcode:string,type:string>"

_COMMON = (FieldSpec("first_name", "text", "string"), FieldSpec("last_name", "text", "string"),
           FieldSpec("age", "integer", "int"), FieldSpec("height", "number", "float"),
           FieldSpec("weight", "number", "float"))
CUSTOMER_V1 = RecordSchema(1, _COMMON + (FieldSpec("automated_email", "boolean", "boolean", True),))
CUSTOMER_V2 = RecordSchema(2, _COMMON + (FieldSpec("phone_number", "text_or_null", "string", None),
                                         FieldSpec("email", "text", "string", MISSING_EMAIL)))
CUSTOMER_V3 = RecordSchema(3, _COMMON + (FieldSpec("automated_email", "boolean", "boolean", True),
                                         FieldSpec("customer_emails", "list", "array<string>", None),
                                         FieldSpec("customer_address", "object", ADDRESS),
                                         FieldSpec("signup_ts", "integer", "bigint")))
REGISTRY = {1: CUSTOMER_V1, 2: CUSTOMER_V2, 3: CUSTOMER_V3}
DECODED_COLUMNS = ["partition", "offset", "schema_id", "first_name", "last_name", "age", "height",
                   "weight", "phone_number", "email"]


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "customer_frames")


def classified(frames: DataFrame) -> DataFrame:
    return classify_frames(frames, REGISTRY)


def quarantine(frames: DataFrame) -> DataFrame:
    """Frames that failed decoding or validation, with the reason."""
    return (classified(frames).filter(F.col("outcome") != "ok")
            .select("topic", "partition", "offset", "msg_key", "value", "log_ts", "schema_id",
                    F.col("outcome").alias("reason")))


def decode_to_v2(frames: DataFrame) -> DataFrame:
    """Valid frames of any version resolved to schema 2."""
    valid = classified(frames).filter(F.col("outcome") == "ok")
    return resolve(valid, REGISTRY, CUSTOMER_V2).select(*DECODED_COLUMNS)


def customer_topic_decode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the valid customer records of every version, resolved to schema 2, to the table
    ``customers``, and the other frames with the reason to the table ``quarantine``."""
    out_dir = out_dir or storage.new_run_dir(spark, "customer_topic_decode")
    frames = _frames(spark, base_dir)
    storage.write_back(quarantine(frames), f"{out_dir}/quarantine")
    return storage.write_back(decode_to_v2(frames), f"{out_dir}/customers")


def customer_read_as_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid customer records of every version read with schema 1."""
    valid = classified(_frames(spark, base_dir)).filter(F.col("outcome") == "ok")
    return resolve(valid, REGISTRY, CUSTOMER_V1).select(
        "partition", "offset", "schema_id", *CUSTOMER_V1.names())


def customer_archive_evolution(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the valid customer records as Avro files of their own schemas, then read the whole
    archive with schema 1 and with schema 2: two rows a record, told apart by ``reader_schema``."""
    archive = RecordArchive(spark, f"{out_dir or storage.new_run_dir(spark, 'customer_archive')}/customers",
                            REGISTRY, {"partition": "int", "offset": "bigint"})
    archive.add(classified(_frames(spark, base_dir)).filter(F.col("outcome") == "ok"))
    both = (archive.read(reader).withColumn("reader_schema", F.lit(reader.schema_id)) for reader in (CUSTOMER_V1, CUSTOMER_V2))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), both).select(
        "partition", "offset", "reader_schema", "schema_id", *(f.name for f in _COMMON), "automated_email", "phone_number", "email")


def customer_frame_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames per UTC day, schema id and outcome."""
    out = classified(_frames(spark, base_dir))
    return (out.groupBy(utc_day("log_ts").alias("day"), "schema_id", "outcome")
            .agg(F.count("*").alias("n")))


def customer_nested_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid schema-3 records flattened to one row per listed email with address fields."""
    valid = classified(_frames(spark, base_dir)).filter(
        (F.col("outcome") == "ok") & (F.col("schema_id") == 3))
    v = F.col("_v")
    typed = valid.select(
        "partition", "offset", J.get(v, "$.first_name", "string").alias("first_name"),
        J.get(v, "$.last_name", "string").alias("last_name"),
        J.get(v, "$.customer_address.address", "string").alias("address"),
        J.get(v, "$.customer_address.city", "string").alias("city"),
        J.get(v, "$.customer_address.postcode", "string").alias("postcode"),
        J.get(v, "$.customer_address.type", "string").alias("address_type"),
        F.timestamp_millis(J.get(v, "$.signup_ts", "bigint")).alias("signup_ts"),
        J.get(v, "$.customer_emails", "array<string>").alias("_emails"))
    typed = typed.filter(F.col("address_type").isin(*ADDRESS_TYPES))
    exploded = typed.select("*", F.posexplode_outer("_emails").alias("email_pos", "customer_email"))
    return exploded.select("partition", "offset", F.col("email_pos").cast("int"), "customer_email",
                           "first_name", "last_name", "address", "city", "postcode",
                           "address_type", "signup_ts")


def framed_records(records: DataFrame, schema_id: int = 2) -> DataFrame:
    """Resolved records serialized as registry frames under ``schema_id``."""
    fields = REGISTRY[schema_id].names()
    return records.select("partition", "offset", F.lit(schema_id).alias("schema_id"),
                          encode_frames(records, schema_id, fields).alias("value"))


def framed_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded schema-2 customers re-encoded as registry-framed messages."""
    return framed_records(decode_to_v2(_frames(spark, base_dir)))
