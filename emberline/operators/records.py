"""Schema-governed records in registry-framed messages.

A frame is a zero byte, a 4-byte big-endian schema id and a JSON body. Each
frame is classified in one pass of column expressions (no per-row Python):
header checks, UTF-8 and JSON-object checks, and validation against the
writer schema - required fields present with the right JSON type, optional
fields of the right type when present, and no field outside the schema.
Valid records are then resolved to a reader schema: fields the reader lacks are
dropped, fields the writer lacks take the reader's default.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions import json as J

NO_DEFAULT = object()

# JSON kinds a field may hold, as type names reported for a parsed VARIANT.
_KIND_CHECKS = {
    "text": lambda v, p: J.is_text(v, p),
    "integer": lambda v, p: J.is_integer(v, p),
    "number": lambda v, p: J.is_number(v, p),
    "boolean": lambda v, p: J.is_boolean(v, p),
    "text_or_null": lambda v, p: J.is_text(v, p) | J.is_null(v, p),
    "object": lambda v, p: F.coalesce(J.json_type(v, p).startswith("OBJECT<"), F.lit(False)),
    "list": lambda v, p: F.coalesce(J.json_type(v, p).startswith("ARRAY<"), F.lit(False)),
}


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str
    spark_type: str
    default: object = NO_DEFAULT

    @property
    def required(self) -> bool:
        return self.default is NO_DEFAULT


@dataclass(frozen=True)
class RecordSchema:
    schema_id: int
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def get(self, name: str) -> FieldSpec | None:
        return next((f for f in self.fields if f.name == name), None)


def frame_parts(frames: DataFrame, value: str = "value") -> DataFrame:
    """Add ``n_bytes``, ``schema_id`` (null under 5 bytes), ``_body`` text and ``_v`` variant."""
    v = F.col(value)
    n = F.coalesce(F.length(v), F.lit(0))
    unsigned = F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")
    schema_id = F.when(n >= 5, F.when(unsigned >= 1 << 31, unsigned - (1 << 32)).otherwise(unsigned))
    body = F.when(n >= 5, F.substr(v, F.lit(6)).cast("string"))
    return (frames.withColumn("n_bytes", n).withColumn("schema_id", schema_id.cast("int"))
            .withColumn("_magic_ok", F.substring(v, 1, 1) == F.unhex(F.lit("00")))
            .withColumn("_body", body)
            .withColumn("_v", F.when(F.is_valid_utf8("_body"), J.parse("_body"))))


def record_valid(v: Column, body: Column, schema: RecordSchema) -> Column:
    """Writer-schema validation of a parsed JSON object."""
    ok = F.lit(True)
    for f in schema.fields:
        path = f"$.{f.name}"
        typed = _KIND_CHECKS[f.kind](v, path)
        ok = ok & (typed if f.required else (~J.is_present(v, path) | typed))
    allowed = F.array(*[F.lit(n) for n in schema.names()])
    unknown = F.array_except(F.json_object_keys(body), allowed)
    return ok & (F.size(unknown) == 0)


def classify_frames(frames: DataFrame, registry: dict[int, RecordSchema]) -> DataFrame:
    """Add ``outcome``: short_frame, bad_magic, unknown_schema, bad_json, invalid_record or ok."""
    parts = frame_parts(frames)
    v, body, sid = F.col("_v"), F.col("_body"), F.col("schema_id")
    valid = None
    for schema_id, schema in registry.items():
        cond = record_valid(v, body, schema)
        valid = F.when(sid == schema_id, cond) if valid is None else valid.when(sid == schema_id, cond)
    outcome = (F.when(F.col("n_bytes") < 5, "short_frame")
               .when(~F.col("_magic_ok"), "bad_magic")
               .when(~sid.isin(*registry.keys()), "unknown_schema")
               .when(v.isNull() | ~J.is_object(v), "bad_json")
               .when(~F.coalesce(valid.otherwise(F.lit(False)), F.lit(False)), "invalid_record")
               .otherwise("ok"))
    return parts.withColumn("outcome", outcome)


def resolve(valid: DataFrame, registry: dict[int, RecordSchema], reader: RecordSchema) -> DataFrame:
    """Columns of ``reader`` for valid records of any writer schema in ``registry``."""
    v, sid = F.col("_v"), F.col("schema_id")
    cols = []
    for f in reader.fields:
        value = F.lit(None).cast(f.spark_type)
        for schema_id, writer in registry.items():
            if writer.get(f.name) is not None:
                got = J.get(v, f"$.{f.name}", f.spark_type)
                if f.default is not NO_DEFAULT:
                    got = F.when(J.is_present(v, f"$.{f.name}"), got).otherwise(
                        F.lit(f.default).cast(f.spark_type))
            elif f.default is not NO_DEFAULT:
                got = F.lit(f.default).cast(f.spark_type)
            else:
                got = F.raise_error(F.lit(f"schema {schema_id} cannot be read: no default "
                                          f"for {f.name}")).cast(f.spark_type)
            value = F.when(sid == schema_id, got).otherwise(value)
        cols.append(value.alias(f.name))
    return valid.select("*", *cols)


def encode_frames(records: DataFrame, schema_id: int, columns: list[str]) -> Column:
    """Frame expression: zero byte, 4-byte big-endian id, JSON body of ``columns`` (nulls kept)."""
    header = F.unhex(F.lit("00" + f"{schema_id:08x}"))
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return F.concat(header, F.encode(body, "UTF-8"))
