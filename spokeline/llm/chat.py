"""Convert conversation logs with tool calls into canonical JSON for training.

A log has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. An assistant turn may hold
``<tool_call>{"id": ..., "name": ..., "arguments": {...}}</tool_call>`` blocks. In the arguments,
``{"$ref": id}`` references the result of another call. The text of a ``tool`` turn is
``{"id": ..., "content": ...}``. Results may arrive late and out of order.

Calls and results are hash-joined on conversation and call id, so no task needs a full conversation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spokeline.llm.shards import annotate, as_strings
from spokeline.llm.tool_calls import (
    OPENING_TAG,
    canonical_json,
    topological_sort,
    parse_tool_calls,
    parse_json_object,
    find_schema_violations,
)
from spokeline.operators.lookup import lookup, materialize, salted_join
from spokeline.storage import checkpoint, spill

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROLES = ("system", "user", "assistant", "tool")
_TURN = ["conv_id", "turn_key"]
_CALL = ["conv_id", "call_id"]
_OUTPUT_SCHEMA = (
    "messages array<string>, n_calls bigint, n_results bigint, errors array<string>"
)
_OPENING, _CLOSING = '{"messages":[', "]}"


def link_tool_calls(turns: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Join tool calls to their results and render each turn as canonical JSON.

    Returns ``messages``, ``n_calls``, ``n_results`` and ``errors`` for each turn.

    ``schemas`` maps each tool to the JSON Schema of its arguments. An assistant turn lists its
    calls in topological order, followed by their results in the same order; the original result
    turns are dropped. A call may depend on calls from the same or an earlier turn. An id belongs to
    the first call that uses it and is matched to the first result at or after that turn. Ties are
    broken by content.

    No other rows are dropped. Problems are reported in ``errors``: ``malformed_call``,
    ``duplicate_id``, ``unknown_tool``, ``invalid_arguments``, ``unknown_reference``, ``cycle``,
    ``unanswered``, ``unlinked_result``, ``unknown_role`` and ``no_turn_number``. Null text is
    treated as empty, null turn numbers sort first, and null ids form one conversation. Duplicate
    rows are preserved, other columns are ignored, and empty input produces empty output.
    """
    turns = turns.select("conv_id", F.col("turn").cast("bigint"), "role", "text")
    turns = turns.withColumn(
        "turn_key", struct("turn", xxhash64("text").alias("content"))
    )
    is_result = F.col("role").eqNullSafe("tool")
    has_calls = F.col("role").eqNullSafe("assistant") & F.col("text").contains(
        OPENING_TAG
    )
    is_tool_event = is_result | has_calls.eqNullSafe(True)

    id_schema = "ids array<string>, needs array<string>"
    tool_events = spill(
        annotate(
            turns.where(is_tool_event), ["text", "role"], _extract_call_ids, id_schema
        )
    )
    call_turns = tool_events.where(~is_result)
    results = tool_events.where(is_result).withColumn("call_id", get("ids", 0))

    def explode_ids(column: str) -> DataFrame:
        return call_turns.select(
            *_TURN, explode(column).alias("call_id"), lit(column).alias("use")
        )

    owners = explode_ids("ids").groupBy(*_CALL).agg(F.min("turn_key").alias("owner"))
    owners = checkpoint(owners)
    current_turn = struct("turn_key.turn")
    owner_turn = struct("owner.turn")
    eligible_results = _hash_join(results, owners, _CALL).where(
        current_turn >= owner_turn
    )
    first_result = F.min(struct("turn_key", "text")).alias("answer")
    matched_results = spill(eligible_results.groupBy(*_CALL, "owner").agg(first_result))

    # Collect what each turn needs from other turns: ids that were defined earlier, and its results.
    id_usages = _hash_join(
        explode_ids("ids").union(explode_ids("needs")).distinct(), owners, _CALL
    )
    is_earlier = when(F.col("use") == "ids", F.col("owner") < F.col("turn_key"))
    earlier_ids = id_usages.where(
        is_earlier.otherwise(owner_turn < current_turn)
    ).select(*_TURN, "call_id")
    result_links = matched_results.select(
        "conv_id", F.col("owner").alias("turn_key"), "call_id", "answer.text"
    )
    links = result_links.unionByName(earlier_ids, allowMissingColumns=True).groupBy(
        *_TURN
    )
    links = links.agg(collect_set(struct("call_id", "text")).alias("links"))

    linked_turns = _hash_join(call_turns, links, _TURN, "left")
    unmatched_results = _hash_join(
        results, matched_results.select("conv_id", "answer.turn_key"), _TURN, "anti"
    )
    other_turns = turns.where(~is_tool_event).unionByName(
        unmatched_results.select(turns.columns)
    )
    all_turns = linked_turns.select(*turns.columns, "links").unionByName(
        other_turns, allowMissingColumns=True
    )
    rendered = annotate(
        all_turns,
        ["text", "role", "turn", "links"],
        partial(_render_turns, schemas),
        _OUTPUT_SCHEMA,
    )
    return rendered.drop("text", "turn_key", "links")


def assemble_conversations(
    linked_turns: DataFrame, *, record_bytes: int = 4 << 20
) -> DataFrame:
    """Aggregate linked turns into ``{"messages": [...]}`` records, ordered by turn number.

    Returns ``conv_id``, ``first_turn``, ``json``, ``n_messages``, ``n_calls``, ``n_results``,
    sorted ``errors``, ``valid`` (true if there are no errors), zero-based ``part`` and ``n_parts``.
    Turns are deduplicated, and ties on turn number are broken by content.

    Each conversation is one record unless its JSON exceeds ``record_bytes``, in which case each
    part takes as many consecutive turns as fit. A turn and its results are never split, even if
    they exceed the limit. Later parts get the ``continuation`` error because they may depend on a
    prompt or call in another part.
    """
    turn = struct("turn", "messages", "n_calls", "n_results", "errors").alias("entry")
    # Each turn's size includes a trailing comma, which the last turn of a record omits.
    size = (octet_length(array_join("messages", ",")) + 1).alias("size")
    max_payload_bytes = record_bytes - len(_OPENING + _CLOSING) + 1
    entries = spill(linked_turns.select("conv_id", turn, size))
    sizes = entries.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized = materialize(
        sizes.where(F.col("size") > max_payload_bytes).drop("size"), found=count("*")
    )
    with_parts = entries.selectExpr("*", "0L AS part", "1L AS n_parts")
    if oversized.totals.found:
        split_entries = _with_part_numbers(
            lookup(entries, oversized, ["conv_id"], "semi"), max_payload_bytes
        )
        with_parts = lookup(with_parts, oversized, ["conv_id"], "anti").unionByName(
            split_entries
        )
    records = with_parts.groupBy("conv_id", "part", "n_parts")
    records = records.agg(sort_array(collect_set("entry")).alias("turns"))

    def sum_field(name: str):
        return aggregate(
            f"turns.{name}", lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias(name)

    messages = flatten("turns.messages")
    continuation_error = when(F.col("part") > 0, array(lit("continuation"))).otherwise(
        array()
    )
    errors = sort_array(array_union(flatten("turns.errors"), continuation_error))
    return records.select(
        "conv_id",
        F.col("turns.turn")[0].alias("first_turn"),
        concat(lit(_OPENING), array_join(messages, ","), lit(_CLOSING)).alias("json"),
        F.size(messages).cast("bigint").alias("n_messages"),
        sum_field("n_calls"),
        sum_field("n_results"),
        errors.alias("errors"),
        (F.size(errors) == 0).alias("valid"),
        "part",
        "n_parts",
    )


def _with_part_numbers(entries: DataFrame, room: int) -> DataFrame:
    """Add ``part`` and ``n_parts``, shuffling only a conversation's turn sizes to a single task."""
    join_keys = ["conv_id", "turn", "tie"]
    tiebreaker = row_number().over(
        Window.partitionBy("conv_id", "turn").orderBy("entry")
    )
    turns = spill(
        entries.distinct().select("*", "entry.turn").withColumn("tie", tiebreaker)
    )
    sizes = (
        turns.select(*join_keys, "size")
        .repartition("conv_id")
        .sortWithinPartitions(*join_keys)
    )
    schema = sizes.selectExpr(*join_keys, "0L AS part").schema
    parts = sizes.mapInArrow(partial(_assign_parts, room), schema)
    parts = parts.withColumn(
        "n_parts", F.max("part").over(Window.partitionBy("conv_id")) + 1
    )
    return lookup(turns, parts, join_keys).drop("turn", "tie")


def _assign_parts(
    room: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_conv_id, part, used_bytes = object(), 0, 0
    for batch in batches:
        parts = []
        for conv_id, size in zip(
            batch["conv_id"].to_pylist(), batch["size"].to_pylist()
        ):
            if conv_id != current_conv_id:
                current_conv_id, part, used_bytes = conv_id, 0, 0
            elif used_bytes + size > room:
                part, used_bytes = part + 1, 0
            used_bytes += size
            parts.append(part)
        yield batch.drop_columns("size").append_column(
            "part", pa.array(parts, pa.int64())
        )


def _hash_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    return salted_join(left, right, on, how, hint="shuffle_hash")


def _extract_call_ids(texts: pa.Array, roles: pa.Array) -> tuple:
    """Return the call ids that each turn defines or responds to, and those its calls depend on."""
    ids, dependencies = [], []
    for text, role in zip(as_strings(texts), roles.to_pylist()):
        calls = parse_tool_calls(text)[1] if role == "assistant" else []
        result_id = (
            (parse_json_object(text) or {}).get("id") if role == "tool" else None
        )
        ids.append(
            [result_id]
            if isinstance(result_id, str)
            else sorted({call.id for call in calls})
        )
        dependencies.append(sorted({ref_id for call in calls for ref_id in call.needs}))
    return ids, dependencies


def _render_turns(schemas: Mapping, texts: pa.Array, *columns: pa.Array) -> tuple:
    rows = []
    for text, role, turn, links in zip(
        as_strings(texts), *(col.to_pylist() for col in columns)
    ):
        if role == "assistant" and OPENING_TAG in text:
            messages, errors = _render_exchange(
                text, {link["call_id"]: link["text"] for link in links or ()}, schemas
            )
        else:
            messages = [{"role": role, "content": text}]
            errors = ["unlinked_result"] * (role == "tool") + ["unknown_role"] * (
                role not in ROLES
            )
        errors += ["no_turn_number"] * (turn is None)
        n_calls = len(messages[0].get("tool_calls", ()))
        rows.append(
            (list(map(canonical_json, messages)), n_calls, len(messages) - 1, errors)
        )
    return tuple(zip(*rows))


def _render_exchange(
    text: str, links: Mapping[str, str | None], schemas: Mapping
) -> tuple[list, list]:
    """Return the messages and validation errors for an assistant turn and its tool results.

    A None value in ``links`` marks an id defined in an earlier turn.
    """
    content, calls, malformed = parse_tool_calls(text)
    calls_by_id, duplicates = {}, []
    for call in calls:
        if call.id in calls_by_id or (call.id in links and links[call.id] is None):
            duplicates.append(call)
        else:
            calls_by_id[call.id] = call
    ordered, cyclic = topological_sort(list(calls_by_id.values()))

    errors = ["malformed_call"] * malformed
    errors += [f"duplicate_id {call.id}" for call in duplicates]
    errors += [f"cycle {call.id}" for call in cyclic]
    errors += [
        f"unanswered {call_id}" for call_id in calls_by_id if call_id not in links
    ]
    for call in calls:
        if call.name not in schemas:
            errors.append(f"unknown_tool {call.id}")
        if any(
            ref_id not in calls_by_id and ref_id not in links for ref_id in call.needs
        ):
            errors.append(f"unknown_reference {call.id}")
        violations = find_schema_violations(
            call.arguments, schemas.get(call.name, True)
        )
        errors += [
            f"invalid_arguments {call.id} {violation}" for violation in violations
        ]

    tool_calls = [call._asdict() for call in ordered + cyclic + duplicates]
    results = [
        {
            "role": "tool",
            "tool_call_id": call.id,
            "content": parse_json_object(links[call.id]).get("content"),
        }
        for call in ordered + cyclic
        if call.id in links
    ]
    return [
        {"role": "assistant", "content": content, "tool_calls": tool_calls},
        *results,
    ], errors
