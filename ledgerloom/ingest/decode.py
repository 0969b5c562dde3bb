"""Decode JSON payloads against a record spec. Invalid payloads get an error reason and never fail the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    size,
    to_json,
    transform,
    when,
)

from ledgerloom.functions.columns import map_values_by_lookup
from ledgerloom.ingest.shapes import RecordSpec
from ledgerloom.ingest.values import (
    JsonValue,
    is_object,
    get_object_keys,
    member,
    parse_object,
)


class Decoder:
    """Decoder for one record spec. Its column expressions are built once and reused for every batch."""

    def __init__(self, spec: RecordSpec) -> None:
        self._parsed = {"_parsed": parse_object(col("payload"))}
        parsed = col("_parsed")

        # Parsers reference each value several times, so extract the values in a separate projection.
        self._members = {
            f"_member_{key}": member(parsed, lit(key)) for key in spec.fields
        }
        self._tag, self._fields, errors = {}, {}, []
        if spec.variants:
            type_by_tag = {tag: variant.name for tag, variant in spec.variants.items()}
            self._tag["type"] = map_values_by_lookup(
                member(parsed, lit("type"))["text"], type_by_tag
            )
            errors.append(when(isnull("type"), "type is missing or malformed"))
        for key, parser in spec.fields.items():
            value = JsonValue(col(f"_member_{key}"))
            column = spec.renamed.get(key, key)
            required = _is_required(spec, key, value)
            self._fields[column] = when(required, parser(value))
            errors.append(
                when(required & isnull(column), f"{key} is missing or malformed")
            )

        known_keys = [*spec.fields, *(["type"] if spec.variants else [])]
        matched_keys = F.filter(
            get_object_keys(parsed), lambda key: key.isin(known_keys)
        )
        errors.append(
            when(
                size(matched_keys) > size(array_distinct(matched_keys)),
                "a declared key is repeated",
            )
        )
        self._findings = {
            "reason": when(is_object(parsed), coalesce(*errors)).otherwise(
                "not a JSON object"
            ),
            "rescued": _to_json_object(
                parsed, array_except(get_object_keys(parsed), lit(known_keys))
            ),
        }

    def decode(self, df: DataFrame) -> DataFrame:
        """Add the spec's fields, decoded from `payload`, along with `reason` and `rescued`.

        `reason` is null for a valid record and otherwise holds its first validation error; the fields of an invalid
        record are not meaningful. `rescued` is a JSON object of the fields not declared in the spec, if any.
        """
        for columns in (
            self._parsed,
            self._members,
            self._tag,
            self._fields,
            self._findings,
        ):
            df = df.withColumns(columns)
        return df.drop(*self._parsed, *self._members)


def _to_json_object(parsed: Column, keys: Column) -> Column:
    """Serialize the given keys of a parsed object as a JSON object, or return null if `keys` is empty."""

    def to_json_string(text: Column) -> Column:
        return btrim(to_json(array(text)), lit("[]"))

    def serialize_entry(key: Column) -> Column:
        value = JsonValue(member(parsed, key))
        return concat_ws(
            ":",
            to_json_string(key),
            coalesce(value.unquoted, to_json_string(value.string)),
        )

    return when(
        size(keys) > 0,
        concat(lit("{"), array_join(transform(keys, serialize_entry), ","), lit("}")),
    )


def _is_required(spec: RecordSpec, key: str, value: JsonValue) -> Column:
    required = lit(True)
    if spec.variants:
        required = col("type").isin(
            *(variant.name for variant in spec.variants.values() if key in variant.keys)
        )
    return required & ~spec.optional[key](value) if key in spec.optional else required
