"""Convert conversation logs with tool calls into validated, ordered lines of canonical JSON.

Uses only DataFrame operations. Linking and ordering run on event metadata, so the message text is
shuffled only once, at the end. Conversations are routed by size: a short one is ordered in a single
task, while a long one is distributed across all tasks. Both paths produce the same result.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbook.core.columns import conform_schema, with_column_no_pushdown
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import dedup_keep_first, add_group_row_number
from quarterbook.core.storage import materialize, materialize_unless_empty
from quarterbook.llm.call_order import (
    CYCLIC_DEPTH,
    order_calls_with_joins,
    order_calls_with_arrays,
)
from quarterbook.llm.json_schema import (
    REFERENCE_PATTERN,
    to_canonical_json,
    parsed,
    find_violations,
)

MESSAGE = "message"
CALL = "tool_call"
RESULT = "tool_result"
TOOL_ROLE = "tool"

# Maximum size of a short conversation, counted as events plus references between calls.
MAX_SHORT_CONVERSATION_SIZE = 4096

_MESSAGE_SCHEMA = (
    "turn long, role string, text string, tool_call_id string,"
    " tool_calls array<struct<id: string, name: string, arguments: string>>"
)
_EVENT_KEY = ["conversation", "place"]
_CALL_KEY = ["conversation", "call_id"]
_SORT_COLUMNS = ["anchor", "depth", "call_place", "is_result"]


def build_tool_table(spark: SparkSession, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Build the ``tools`` input of ``link_tool_calls`` from each tool's argument JSON Schema."""
    tools_json = json.dumps(
        [{"name": name, "parameters": schema} for name, schema in schemas.items()]
    )
    tools = F.from_json(
        F.lit(tools_json), "array<struct<name: string, parameters: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(tools))


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """Conform messages to ``_MESSAGE_SCHEMA`` and add a non-null ``conversation`` key."""
    if "tool_calls" in messages.columns:
        non_null_calls = F.array_compact("tool_calls")
        normalized_calls = F.transform(
            non_null_calls, lambda call: F.struct(call.id, call["name"], call.arguments)
        )
        messages = messages.withColumn("tool_calls", normalized_calls)
    conformed = conform_schema(
        messages, StructType.fromDDL(_MESSAGE_SCHEMA), keep=["conv_id"]
    )
    return conformed.withColumn("conversation", F.struct("conv_id")).drop("conv_id")


def _explode_events(messages: DataFrame) -> DataFrame:
    """Return one row per message, call and result, with ``place`` as the log-order sort key."""
    is_result = F.col("role").eqNullSafe(TOOL_ROLE)
    calls = F.coalesce(F.when(~is_result, F.col("tool_calls")), F.array())
    has_own_event = F.col("text").isNotNull() | (F.size(calls) == 0)
    part = F.col("part")
    call = F.get(calls, part - 1)
    content_hash = F.xxhash64(
        F.to_json(F.struct("role", "text", "tool_call_id", "tool_calls"))
    )
    parts = F.explode(F.sequence(F.when(has_own_event, 0).otherwise(1), F.size(calls)))
    exploded = messages.withColumn("content", content_hash).withColumn("part", parts)
    return exploded.select(
        "conversation",
        F.struct("turn", "content", "part").alias("place"),
        F.when(part > 0, CALL).when(is_result, RESULT).otherwise(MESSAGE).alias("kind"),
        "role",
        F.when(part == 0, F.col("text")).alias("text"),
        F.when(is_result, F.col("tool_call_id")).otherwise(call["id"]).alias("call_id"),
        call["name"].alias("name"),
        call["arguments"].alias("arguments"),
    )


def _extract_references(arguments: Column) -> Column:
    quoted_ids = F.regexp_extract_all(
        to_canonical_json(parsed(arguments)), F.lit(REFERENCE_PATTERN), 1
    )
    ids = F.transform(
        F.array_distinct(quoted_ids),
        lambda quoted_id: F.parse_json(quoted_id).cast("string"),
    )
    return F.coalesce(ids, F.array())


def _pairs(event_metadata: DataFrame) -> DataFrame:
    """Pair the first call for each ID with the ``place`` of its first result, if any."""

    def first_per_call_id(kind: str, *columns: str) -> DataFrame:
        events = event_metadata.filter(
            (F.col("kind") == kind) & F.col("call_id").isNotNull()
        )
        return dedup_keep_first(
            events.select(*_CALL_KEY, "place", *columns), _CALL_KEY, ["place"]
        )

    results = first_per_call_id(RESULT).withColumnRenamed("place", "result_place")
    return first_per_call_id(CALL, "name", "references").join(
        results.hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _links(ordered_pairs: DataFrame) -> DataFrame:
    """Return the sort keys, tool name and link errors (``faults``) of each linked call and result."""
    link_errors = F.array(
        F.when(F.col("result_place").isNull(), "missing_result"),
        F.when(F.col("dangles"), "unknown_reference"),
        F.when(F.col("depth") == CYCLIC_DEPTH, "cyclic_reference"),
    )
    call_and_result = F.array(
        F.struct("place", F.array_compact(link_errors).alias("faults")),
        F.struct(F.col("result_place").alias("place"), F.array().alias("faults")),
    )
    return ordered_pairs.select(
        "conversation",
        "anchor",
        "depth",
        F.col("place").alias("call_place"),
        F.col("name").alias("called"),
        F.inline(call_and_result),
    ).filter("place is not null")


def _merge_events_and_links(events_and_links: DataFrame) -> DataFrame:
    """Merge each event with its duplicates and its link, and populate all ``_SORT_COLUMNS``."""
    value_columns = events_and_links.drop(*_EVENT_KEY).columns
    return (
        events_and_links.groupBy(*_EVENT_KEY)
        .agg(*(F.first(name, ignorenulls=True).alias(name) for name in value_columns))
        .withColumns(
            {
                "anchor": F.coalesce("anchor", "place"),
                "depth": F.coalesce("depth", F.lit(0)),
                "call_place": F.coalesce("call_place", "place"),
                "is_result": F.col("kind") == RESULT,
            }
        )
    )


def _order_short_conversations(
    messages: DataFrame, event_metadata: DataFrame
) -> DataFrame:
    """Co-partition messages with their ordered calls, then explode and number events locally."""
    links = _links(order_calls_with_arrays(_pairs(event_metadata)))
    events = _explode_events(messages.repartition("conversation"))
    # Both sides are partitioned by conversation, so their union is too.
    combined = events.unionByName(links, allowMissingColumns=True)
    position = F.row_number().over(
        Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    )
    return (
        _merge_events_and_links(combined)
        .withColumn("position", position.cast("long"))
        .drop(*_SORT_COLUMNS)
    )


def _order_long_conversations(
    messages: DataFrame, event_metadata: DataFrame
) -> DataFrame:
    """Number the event metadata across partitions, then join the full events on the event key."""
    links = _links(order_calls_with_joins(_pairs(event_metadata)))
    combined = event_metadata.select(*_EVENT_KEY, "kind").unionByName(
        links, allowMissingColumns=True
    )
    numbered = add_group_row_number(
        materialize(_merge_events_and_links(combined)),
        ["conversation"],
        _SORT_COLUMNS,
        "position",
    )
    return (
        _explode_events(messages)
        .dropDuplicates(_EVENT_KEY)
        .join(numbered.drop("kind", *_SORT_COLUMNS), _EVENT_KEY)
    )


def _order_events(messages: DataFrame, max_short_size: int) -> DataFrame:
    """Return each distinct event with its ``position`` and its link details from ``_links``."""
    references = _extract_references(F.col("arguments")).alias("references")
    event_metadata = materialize(
        _explode_events(messages).select(
            *_EVENT_KEY, "kind", "call_id", "name", references
        )
    )
    sizes = event_metadata.groupBy("conversation").agg(
        F.sum(1 + F.size("references")).alias("size")
    )
    long_conversations = materialize_unless_empty(
        sizes.filter(F.col("size") > max_short_size).drop("size")
    )
    if long_conversations is None:
        return _order_short_conversations(messages, event_metadata)

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        filter_join = partial(
            lookup_join, lookup=long_conversations, on=["conversation"], how=how
        )
        return filter_join(messages, spread_by=messages.columns), filter_join(
            event_metadata, spread_by=["place"]
        )

    return _order_short_conversations(*filter_inputs("anti")).unionByName(
        _order_long_conversations(*filter_inputs("semi"))
    )


def _collect_errors() -> Column:
    is_call = F.col("kind") == CALL
    is_linked = F.col("faults").isNotNull()
    value, schema = F.col("value"), F.col("schema")
    event_errors = F.array(
        F.when(is_call & F.col("call_id").isNull(), "missing_id")
        .when(is_call & ~is_linked, "repeated_id")
        .when((F.col("kind") == RESULT) & ~is_linked, "unexpected_result"),
        F.when(is_call & schema.isNull(), "unknown_tool"),
        F.when(is_call & value.isNull(), "malformed_arguments"),
    )
    violations = F.when(
        is_call & value.isNotNull() & schema.isNotNull(), find_violations(value, schema)
    )
    return F.flatten(
        F.array_compact(F.array(F.array_compact(event_errors), "faults", violations))
    )


def _serialize_event() -> Column:
    """Serialize an event as JSON with keys sorted at every level and null fields omitted."""
    fields = {
        "arguments": F.col("value"),
        "content": F.col("text"),
        "id": F.col("call_id"),
        "name": F.col("name"),
        "raw_arguments": F.when(F.col("value").isNull(), F.col("arguments")),
        "role": F.col("role"),
        "type": F.col("kind"),
    }
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(record, {"ignoreNullFields": "true"})


def link_tool_calls(
    messages: DataFrame,
    tools: DataFrame,
    max_short_size: int = MAX_SHORT_CONVERSATION_SIZE,
) -> DataFrame:
    """Link, order, validate and serialize messages, tool calls and tool results, one row each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. A row may have ``tool_calls``,
    each with an ``id``, a ``name`` and ``arguments`` as a JSON string. A row with role ``tool`` is
    the result of call ``tool_call_id``. An argument ``{"$ref": id}`` references that call's result.
    ``tools`` has each tool's ``name`` and the JSON Schema of its ``parameters``, as a string.

    Returns ``conv_id``, a 1-based ``position``, the logged ``turn``, ``kind``, ``call_id``,
    ``name``, ``problems``, ``is_valid`` and ``json``. Each call comes after the calls it references
    and is immediately followed by its result; other events keep their original order.
    ``problems`` lists schema violations and these error codes:

    - ``missing_id``, ``repeated_id``: only the first call per ID in a conversation is linked;
    - ``unexpected_result``: the result matches no call, or the call already has a result;
    - ``missing_result``, ``unknown_reference``, ``cyclic_reference``;
    - ``unknown_tool``, which also covers an unparseable schema, and ``malformed_arguments``.

    Invalid events are kept and nothing is truncated. Rows with a null ``conv_id`` form one
    conversation, null turns sort first, and ties on turn are broken by a content hash. Duplicate
    rows count once. If a tool has several schemas, the lexicographically smallest is used. Null
    fields are omitted from the JSON. Empty input gives empty output, and extra columns are ignored.

    ``max_short_size`` limits how much of a conversation one task holds. It never affects the result.
    """
    schemas = tools.groupBy("name").agg(parsed(F.min("parameters")).alias("schema"))
    ordered = _order_events(_normalize_messages(messages), max_short_size)
    enriched = lookup_join(
        ordered, schemas, ["name"], spread_by=_EVENT_KEY, bounded_by=tools
    )
    enriched = with_column_no_pushdown(enriched, "value", parsed(F.col("arguments")))
    return (
        with_column_no_pushdown(enriched, "problems", _collect_errors())
        .withColumn("name", F.coalesce("name", "called"))
        .select(
            "conversation.conv_id",
            "position",
            "place.turn",
            "kind",
            "call_id",
            "name",
            "problems",
            (F.size("problems") == 0).alias("is_valid"),
            _serialize_event().alias("json"),
        )
    )
