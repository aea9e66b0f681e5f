"""Parse, sort and validate the tool calls in a single turn, and serialize canonical JSON."""

from __future__ import annotations

import heapq
import json
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPENING_TAG = "<tool_call>"
CLOSING_TAG = "</tool_call>"
_MAX_NESTING_DEPTH = 100
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords for the minimum and maximum value or length, by type.
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}


class ToolCall(NamedTuple):
    id: str
    name: str
    arguments: dict

    @property
    def needs(self) -> set[str]:
        """IDs of the calls this call depends on, as referenced in its arguments."""
        return set(_iter_references(self.arguments))


def canonical_json(value: Any) -> str:
    """Serialize to deterministic JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_json_object(text: Any) -> dict | None:
    """Parse a JSON object, converting whole-number floats to integers.

    Return None if the input is not a valid object, is nested too deeply or has no canonical form.
    """
    try:
        value = json.loads(text, parse_float=_number)
        canonical_json(value).encode()
    except (TypeError, ValueError, RecursionError):
        return None
    return (
        value
        if isinstance(value, dict) and not _exceeds_depth(value, _MAX_NESTING_DEPTH)
        else None
    )


def parse_tool_calls(text: str) -> tuple[str, list[ToolCall], int]:
    """Extract the tool calls from a turn, leaving malformed ones in the text.

    Return the remaining text, the parsed calls and the number of malformed calls.
    """
    leading_text, *blocks = text.split(OPENING_TAG)
    text_parts, calls = [leading_text], []
    for block in blocks:
        body, closing_tag, trailing_text = block.partition(CLOSING_TAG)
        fields = (parse_json_object(body) if closing_tag else None) or {}
        arguments = fields.get("arguments", {})
        arguments = (
            arguments if isinstance(arguments, dict) else parse_json_object(arguments)
        )
        call = ToolCall(fields.get("id"), fields.get("name"), arguments)
        if (
            isinstance(call.id, str)
            and isinstance(call.name, str)
            and arguments is not None
        ):
            calls.append(call)
            text_parts.append(trailing_text)
        else:
            text_parts += [OPENING_TAG, block]
    return "".join(text_parts).strip(), calls, len(blocks) - len(calls)


def topological_sort(
    calls: Sequence[ToolCall],
) -> tuple[list[ToolCall], list[ToolCall]]:
    """Return the calls in dependency order and those blocked by cycles. IDs must be unique."""
    index_by_id = {call.id: index for index, call in enumerate(calls)}
    in_degrees = [0] * len(calls)
    dependents = defaultdict(list)
    for index, call in enumerate(calls):
        for dependency_id in call.needs & index_by_id.keys():
            in_degrees[index] += 1
            dependents[dependency_id].append(index)
    ordered = []
    ready = [index for index, degree in enumerate(in_degrees) if not degree]
    while ready:
        ordered.append(calls[heapq.heappop(ready)])
        for index in dependents[ordered[-1].id]:
            in_degrees[index] -= 1
            if not in_degrees[index]:
                heapq.heappush(ready, index)
    return ordered, [call for call, degree in zip(calls, in_degrees) if degree]


def find_schema_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each JSON Schema violation. References are not validated.

    Supports ``type``, ``enum``, ``required``, ``properties``, ``additionalProperties``,
    ``items``, and inclusive bounds on numbers and on string and array lengths.
    """
    if schema is False:
        yield f"{path} not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    type_names = schema.get("type", _JSON_TYPES)
    type_names = [type_names] if isinstance(type_names, str) else type_names
    if not any(type(value) in _JSON_TYPES[name] for name in type_names):
        yield f"{path} type"
        return
    if canonical_json(value) not in map(canonical_json, schema.get("enum", [value])):
        yield f"{path} enum"
    if type(value) in _BOUND_KEYWORDS:
        size = len(value) if isinstance(value, str | list) else value
        min_key, max_key = _BOUND_KEYWORDS[type(value)]
        if not schema.get(min_key, size) <= size <= schema.get(max_key, size):
            yield f"{path} {min_key if size < schema.get(min_key, size) else max_key}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} required"
            for name in schema.get("required", ())
            if name not in value
        )
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for name, item in value.items():
            yield from find_schema_violations(
                item, properties.get(name, additional), f"{path}.{name}"
            )


def _number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value


def _child_values(value: Any) -> Sequence:
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else ()


def _exceeds_depth(value: Any, max_depth: int) -> bool:
    return max_depth < 0 or any(
        _exceeds_depth(child, max_depth - 1) for child in _child_values(value)
    )


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def _iter_references(value: Any) -> Iterator[str]:
    if _is_reference(value):
        yield value["$ref"]
    for child in _child_values(value):
        yield from _iter_references(child)
