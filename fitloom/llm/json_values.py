"""Strict JSON parsing, canonical serialisation, and validation against a core subset of JSON Schema."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from typing import Any

# Maximum nesting depth of arrays and objects.
MAX_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# The lower-bound and upper-bound schema keywords for each type.
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = {
    *(
        "type",
        "enum",
        "pattern",
        "items",
        "properties",
        "required",
        "additionalProperties",
        "anyOf",
    ),
    *(keyword for pair in _BOUNDS.values() for keyword in pair),
    *("$schema", "title", "description", "default", "examples", "format"),
}


def parse_strict_json(text: str) -> Any:
    """Parse JSON, reading whole numbers in any notation as exact integers and other numbers as the nearest double.

    Raises ValueError for input with no canonical form: duplicate keys, numbers outside the range of a
    double, lone surrogates and nesting deeper than `MAX_DEPTH`.
    """
    try:
        number_hooks = dict.fromkeys(
            ["parse_int", "parse_float", "parse_constant"], _parse_number
        )
        value = json.loads(
            text, object_pairs_hook=_reject_duplicate_keys, **number_hooks
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    if _nesting_depth(value) > MAX_DEPTH:
        raise ValueError("nested too deeply")
    canonical_json(value).encode()
    return value


def canonical_json(value: Any) -> str:
    """Serialise a value as canonical JSON: keys in code point order, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def check_schema(schema: Mapping | bool) -> None:
    """Raise ValueError if the schema uses keywords that `violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    for subschema in (*schema.get("properties", {}).values(), *schema.get("anyOf", ())):
        check_schema(subschema)
    for keyword in ("items", "additionalProperties"):
        check_schema(schema.get(keyword, True))


def violations(value: Any, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Validate `value` against `schema`, yielding the path and failing keyword of each violation."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} not allowed"]
        return

    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        yield f"{path} enum"
    if all(any(violations(value, option)) for option in schema.get("anyOf", [True])):
        yield f"{path} anyOf"
    if type(value) in _BOUNDS:
        (min_key, max_key), actual = _BOUNDS[type(value)], (
            len(value) if isinstance(value, str | list) else value
        )
        if not schema.get(min_key, actual) <= actual <= schema.get(max_key, actual):
            yield f"{path} {min_key if actual < schema.get(min_key, actual) else max_key}"

    match value:
        case str() if not re.search(schema.get("pattern", ""), value):
            yield f"{path} pattern"
        case list():
            for index, item in enumerate(value):
                yield from violations(
                    item, schema.get("items", True), f"{path}[{index}]"
                )
        case dict():
            yield from (
                f"{path}.{name} required"
                for name in schema.get("required", ())
                if name not in value
            )
            for name in sorted(value):
                subschema = schema.get("properties", {}).get(
                    name, schema.get("additionalProperties", True)
                )
                yield from violations(value[name], subschema, f"{path}.{name}")


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("repeated key")
    return members


def _nesting_depth(value: Any) -> int:
    depth, level = 0, [value]
    while containers := [item for item in level if isinstance(item, list | dict)]:
        level = [
            child
            for item in containers
            for child in (item.values() if isinstance(item, dict) else item)
        ]
        depth += 1
    return depth


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError("number is not finite")
    if not number.is_integer():
        return number
    return round(Decimal(text)) if number else 0
