"""An archive of records in Avro files that stays readable while their schema changes.

Every record is stored under the schema it was written with. A reader names the schema it wants, and
Avro resolves each file to it: fields that the reader lacks are skipped, and fields that the file
lacks take the reader's default. So nothing is rewritten when a schema gets a new version.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.records import NO_DEFAULT, RecordSchema, resolve

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
_PRIMITIVES = {"string": "string", "int": "int", "bigint": "long", "float": "float", "double": "double", "boolean": "boolean"}


def avro_type(data_type: T.DataType, name: str) -> object:
    """The Avro type of a Spark type; ``name`` names the records in it."""
    if isinstance(data_type, T.ArrayType):
        return {"type": "array", "items": ["null", avro_type(data_type.elementType, name)]}
    if isinstance(data_type, T.StructType):
        return {"type": "record", "name": name, "fields": [
            {"name": f.name, "type": ["null", avro_type(f.dataType, f"{name}_{f.name}")], "default": None} for f in data_type]}
    return _PRIMITIVES[data_type.simpleString()]


def avro_schema(schema: RecordSchema, position: Mapping[str, str]) -> str:
    """``schema`` as an Avro record, after the fields that tell a record's ``position`` in its log.

    Every field may hold null. Avro wants the type of a default first among the types of a field.
    """
    fields: list[dict] = [{"name": n, "type": _PRIMITIVES[t]} for n, t in position.items()]
    for f in schema.fields:
        own = avro_type(T.DataType.fromDDL(f.spark_type), f.name)
        if f.default is NO_DEFAULT:
            fields.append({"name": f.name, "type": ["null", own]})
        else:
            fields.append({"name": f.name, "type": ["null", own] if f.default is None else [own, "null"], "default": f.default})
    return json.dumps({"type": "record", "name": "Record", "fields": fields})


@dataclass
class RecordArchive:
    """Avro files below ``path``, in a folder for each schema of ``registry``."""

    spark: SparkSession
    path: str
    registry: dict[int, RecordSchema]
    position: Mapping[str, str]

    def add(self, valid: DataFrame) -> None:
        """Append classified, valid records, each under the schema that it names."""
        for schema_id, schema in self.registry.items():
            own = resolve(valid.where(F.col("schema_id") == schema_id), {schema_id: schema}, schema)
            (own.select(*self.position, *schema.names()).write.format(AVRO_FORMAT)
             .option("avroSchema", avro_schema(schema, self.position)).mode("append").save(f"{self.path}/schema_id={schema_id}"))

    def read(self, reader: RecordSchema) -> DataFrame:
        """All records with the fields of ``reader``, and ``schema_id``, under which each was written."""
        return (self.spark.read.format(AVRO_FORMAT).option("avroSchema", avro_schema(reader, self.position))
                .load(self.path).select(*self.position, "schema_id", *reader.names()))
