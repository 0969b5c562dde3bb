"""Declarative JSON codecs that generate serialization and deserialization expressions for nested records.

`to_json` alone cannot write an array of objects with different keys, hex-encode bytes, or protect 64-bit
integers from precision loss in consumers. Codecs build SQL strings because a full block has hundreds of
fields, and a single expression is much faster to pass to the planner than that many Column objects.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, sha2, to_json, unhex
from pyspark.sql.types import StructType


class JsonCodec(NamedTuple):
    """Codec for values of the Spark type `typed`, which `from_json` reads as the type `parsed`.

    `write` serializes a `typed` SQL expression to JSON text, preserving nulls. `restore` converts a `parsed`
    SQL expression back to `typed`.
    """

    typed: str
    parsed: str
    write: Callable[[str], str]
    restore: Callable[[str], str] = str


def scalar_codec(dtype: str) -> JsonCodec:
    """Build a codec for a JSON number or boolean."""
    return JsonCodec(dtype, dtype, "cast({} AS STRING)".format)


def integer_string_codec(dtype: str) -> JsonCodec:
    """Build a codec that serializes an integer as a decimal string."""
    return JsonCodec(
        dtype,
        "STRING",
        """concat('"', cast({} AS STRING), '"')""".format,
        f"cast({{}} AS {dtype})".format,
    )


BYTES_CODEC = JsonCodec(
    "BINARY",
    "STRING",
    """concat('"0x', lower(hex({})), '"')""".format,
    "unhex(substr({}, 3))".format,
)
TEXT_CODEC = JsonCodec("STRING", "STRING", "btrim(to_json(array({})), '[]')".format)


def array_codec(item_codec: JsonCodec) -> JsonCodec:
    """Build a codec for a JSON array."""
    return JsonCodec(
        f"ARRAY<{item_codec.typed}>",
        f"ARRAY<{item_codec.parsed}>",
        lambda value: f"concat('[', array_join(transform({value}, item -> {item_codec.write('item')}), ',', 'null'), ']')",
        lambda value: f"transform({value}, item -> {item_codec.restore('item')})",
    )


def struct_codec(fields: Mapping[str, JsonCodec]) -> JsonCodec:
    """Build a codec for a JSON object that writes all fields in order, including null ones."""

    def serialize(value: str) -> str:
        field_exprs = {
            key: codec.write(f"{value}.`{key}`") for key, codec in fields.items()
        }
        members = ", ',', ".join(
            f"""'"{key}":', coalesce({expr}, 'null')"""
            for key, expr in field_exprs.items()
        )
        return f"if({value} IS NULL, NULL, concat('{{', {members}, '}}'))"

    def deserialize(value: str) -> str:
        members = ", ".join(
            f"'{key}', " + codec.restore(f"{value}.`{key}`")
            for key, codec in fields.items()
        )
        return f"if({value} IS NULL, NULL, named_struct({members}))"

    typed_ddl = ", ".join(f"`{key}`: {codec.typed}" for key, codec in fields.items())
    parsed_ddl = ", ".join(f"`{key}`: {codec.parsed}" for key, codec in fields.items())
    return JsonCodec(
        f"STRUCT<{typed_ddl}>", f"STRUCT<{parsed_ddl}>", serialize, deserialize
    )


def tagged_union_codec(
    variants: Mapping[str, Sequence[str]],
    get_codec: Callable[[str], JsonCodec],
    tag: str = "type",
) -> JsonCodec:
    """Build a codec for a JSON object whose first key, `tag`, selects the other keys. Unknown variants write only the tag."""

    def build_codec(keys: Sequence[str]) -> JsonCodec:
        return struct_codec({tag: TEXT_CODEC, **{key: get_codec(key) for key in keys}})

    def serialize(value: str) -> str:
        cases = " ".join(
            f"WHEN '{name}' THEN {build_codec(keys).write(value)}"
            for name, keys in variants.items()
        )
        return f"CASE {value}.{tag} {cases} ELSE {build_codec([]).write(value)} END"

    return build_codec([key for keys in variants.values() for key in keys])._replace(
        write=serialize
    )


def encode_json_lines(df: DataFrame, codec: JsonCodec) -> DataFrame:
    """Replace each row's `document` with its JSON `payload` and a SHA-256 `fingerprint` of its values."""
    passthrough_schema = df.drop("document").schema
    conformed_df = df.to(
        StructType(
            [*passthrough_schema, *StructType.fromDDL(f"document {codec.typed}")]
        )
    )
    return conformed_df.select(
        *passthrough_schema.names,
        F.expr(codec.write("document")).alias("payload"),
        _document_fingerprint(),
    )


def decode_json_lines(df: DataFrame, codec: JsonCodec) -> DataFrame:
    """Add a typed `document` column decoded from `payload`."""
    parsed_df = df.withColumn("document", from_json("payload", codec.parsed))
    return parsed_df.withColumn("document", F.expr(codec.restore("document")))


def write_json_lines(encoded_df: DataFrame, codec: JsonCodec, output_dir: str) -> None:
    """Write materialized `encode_json_lines` output as text files to a new directory; raise if it does not round-trip."""
    encoded_df.select("payload").write.text(output_dir)
    decoded_df = decode_json_lines(
        encoded_df.sparkSession.read.text(output_dir).toDF("payload"), codec
    )
    fingerprints_df = encoded_df.select("fingerprint", lit(1).alias("side")).union(
        decoded_df.select(_document_fingerprint(), lit(-1))
    )
    if (
        mismatch_count := fingerprints_df.groupBy("fingerprint")
        .agg(F.sum("side").alias("net"))
        .filter("net != 0")
        .count()
    ):
        raise ValueError(
            f"{mismatch_count} records are either only in {output_dir} or only among those that were encoded"
        )


def _document_fingerprint() -> Column:
    return unhex(sha2(to_json("document"), 256)).alias("fingerprint")
