"""Parsing and serialization of JSON columns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from mixledger.functions.lists import bind_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = uuid.uuid4().hex


def parse_json_strictly(text: Column, kind: str) -> Column:
    """Parse ``text`` as type ``kind``; return null unless it is exactly one valid JSON value.

    ``from_json`` alone stops after the first value and ignores trailing content. Wrapping the input
    in an envelope makes trailing content fail the parse. The envelope is parsed as a map to detect
    injected keys, and the input cannot close it early without guessing the random sentinel key.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_SENTINEL_KEY}":[]}}'))
    envelope = F.from_json(wrapped, f"map<string, array<{kind}>>", _STRICT_JSON_OPTIONS)

    def extract_single_value(parsed: Column) -> Column:
        is_intact = F.map_keys(parsed) == F.lit(["values", _SENTINEL_KEY])
        return F.when(
            is_intact & (F.array_size(parsed["values"]) == 1),
            F.get(parsed["values"], 0),
        )

    return bind_once(envelope, extract_single_value)


def parse_json_objects(variants: Column, array_type: str) -> Column:
    """Convert an array of variants to an array of structs. Non-object elements become null."""

    def parse_object(variant: Column) -> Column:
        wrapped = F.concat(F.lit("["), F.to_json(variant), F.lit("]"))
        return F.when(
            wrapped.startswith("[{"), F.get(F.from_json(wrapped, array_type), 0)
        )

    return F.transform(variants, parse_object)


def to_position_keyed_json(values: Column, first: int = 1) -> Column:
    """Serialize the elements from position ``first`` onward as a JSON object keyed by position.

    Return ``{}`` if there are no such elements.
    """
    tail = F.slice(values, first, F.array_size(values))
    positions = F.transform(tail, lambda _, index: (index + first).cast("string"))
    json_text = F.to_json(
        F.map_from_arrays(positions, tail), {"ignoreNullFields": "false"}
    )
    return F.when(F.array_size(values) >= first, json_text).otherwise("{}")
