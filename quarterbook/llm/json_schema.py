"""JSON parsing and JSON Schema validation, implemented as column expressions over variants.

The schema is also a column, so one query plan handles any number of schemas. These keywords are
validated at any depth: type, enum, const, minimum, maximum, exclusiveMinimum, exclusiveMaximum,
minLength, maxLength, minItems, maxItems, uniqueItems, required, properties, additionalProperties
and items.

A ``$ref`` can point to any part of the schema by JSON pointer and can be chained to any depth;
unresolved references are reported as violations. ``anyOf`` and ``oneOf`` are applied only when at
most one alternative matches the value's type, as with an optional argument. If several match, they
are ignored, like all unsupported keywords.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterbook.llm.spans import let

# Matches a reference to another call's result in canonical JSON and captures the call id.
REFERENCE_PATTERN = r'\{"\$ref":("(?:[^"\\]++|\\.)*+")\}'

# Maps the first character of a JSON value to its type. Any other value is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_OBJECT_TYPE = "map<string, variant>"

# Read exclusive bounds as strings: early drafts use booleans, which would be cast to numbers.
_KEYWORDS_SCHEMA = f"""struct<
    type: variant, enum: array<variant>, const: variant,
    minimum: double, maximum: double, exclusiveMinimum: string, exclusiveMaximum: string,
    minLength: long, maxLength: long, minItems: long, maxItems: long, uniqueItems: boolean,
    required: array<string>, properties: {_OBJECT_TYPE}, additionalProperties: variant, items: variant,
    `$ref`: string, anyOf: array<variant>, oneOf: array<variant>
>"""

# Matches keywords in canonical JSON that apply a subschema to the same value.
_SUBSCHEMA_KEYWORD_PATTERN = r'"(?:\$ref|anyOf|oneOf)":'


def parsed(text: Column) -> Column:
    """Parse JSON text into a variant, returning null if it is malformed or has duplicate keys.

    Spark's parser stops after the first value, so a checksum is appended as a sentinel to detect
    trailing content.
    """
    checksum = F.xxhash64(text)
    return let(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
        ),
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "long") == checksum,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def to_canonical_json(value: Column) -> Column:
    """Serialize a variant as compact JSON with sorted keys and normalized string escapes."""
    return F.to_json(value)


def _parse_keywords(schema: Column) -> Column:
    """Parse all schema keywords in one pass. Missing or wrongly typed keywords are null."""
    return F.try_variant_get(schema, "$", _KEYWORDS_SCHEMA)


def _object_members(value: Column) -> Column:
    return F.try_variant_get(value, "$", _OBJECT_TYPE)


def _array_items(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _parse_number(text: Column) -> Column:
    """Parse a number from canonical JSON. Other types are skipped because failed casts are slow."""
    return F.when(
        ~F.substring(text, 1, 1).isin(*_TYPE_BY_FIRST_CHAR), text.try_cast("double")
    )


def _type_names(text: Column) -> Column:
    """Return the JSON Schema types that a value matches, given its canonical JSON."""
    map_args = (F.lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
    type_name = F.try_element_at(F.create_map(*map_args), F.substring(text, 1, 1))
    is_integer = _parse_number(text) % 1 == 0
    return F.array(
        F.coalesce(type_name, F.lit("number")),
        F.when(is_integer, "integer").otherwise(""),
    )


def _has_wrong_type(text: Column, rules: Column) -> Column:
    type_list, single_type = (
        F.try_variant_get(rules.type, "$", dtype)
        for dtype in ("array<string>", "string")
    )
    return F.arrays_overlap(
        F.coalesce(type_list, F.array(single_type)), _type_names(text)
    ).eqNullSafe(False)


def _node_violations(node: Column) -> Column:
    rules = node.rules
    number = _parse_number(node.text)
    enum_values = F.transform(rules.enum, to_canonical_json)
    length = F.when(node.text.startswith('"'), F.length(node.value.try_cast("string")))
    size = F.when(node.text.startswith("["), F.size(_array_items(node.value)))
    has_duplicates = size > F.size(
        F.array_distinct(F.transform(_array_items(node.value), to_canonical_json))
    )
    # Keep each keyword on the left so the comparison short-circuits when the keyword is null.
    checks = {
        "has an unresolved schema": node.schema.isNull(),
        "is not allowed": ~F.try_variant_get(node.schema, "$", "boolean"),
        "has the wrong type": _has_wrong_type(node.text, rules),
        "is not among the choices": ~F.array_contains(enum_values, node.text),
        "is not the one value allowed": to_canonical_json(rules.const) != node.text,
        "is too small": (rules.minimum > number)
        | (_parse_number(rules.exclusiveMinimum) >= number),
        "is too large": (rules.maximum < number)
        | (_parse_number(rules.exclusiveMaximum) <= number),
        "is too short": rules.minLength > length,
        "is too long": rules.maxLength < length,
        "has too few items": rules.minItems > size,
        "has too many items": rules.maxItems < size,
        "repeats an item": F.when(rules.uniqueItems, has_duplicates),
    }
    missing_keys = F.array_except(
        rules.required, F.map_keys(_object_members(node.value))
    )
    missing_errors = F.transform(
        missing_keys, lambda name: F.format_string(".%s is missing", name)
    )
    errors = F.array_compact(
        F.array(*(F.when(failed, f" {message}") for message, failed in checks.items()))
    )
    return F.transform(
        F.concat(errors, F.coalesce(missing_errors, F.array())),
        lambda suffix: F.concat(node.path, suffix),
    )


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    fields = {"path": path, "value": value, "text": to_canonical_json(value)}
    fields |= {"schema": schema, "rules": _parse_keywords(schema)}
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _child_nodes(node: Column) -> Column:
    """Return nodes for the object members or array items that have a schema.

    References to another call's result are skipped because they are valid against any schema.
    """

    def make_member_node(entry: Column) -> Column:
        property_schema = F.try_element_at(node.rules.properties, entry.key)
        schema = F.coalesce(property_schema, node.rules.additionalProperties)
        return _make_node(
            F.concat(node.path, F.lit("."), entry.key), entry.value, schema
        )

    def make_item_node(value: Column, index: Column) -> Column:
        path = F.concat(node.path, F.lit("["), index.cast("string"), F.lit("]"))
        return _make_node(path, value, node.rules.items)

    members = F.transform(F.map_entries(_object_members(node.value)), make_member_node)
    return F.filter(
        F.coalesce(
            members, F.transform(_array_items(node.value), make_item_node), F.array()
        ),
        lambda child: child.schema.isNotNull()
        & ~child.text.rlike(rf"\A{REFERENCE_PATTERN}\z"),
    )


def _definition(ref: Column, root: Column) -> Column:
    """Resolve ``ref`` to a schema within ``root``, returning null if there is none."""

    def resolve_token(parent: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        item = F.get(_array_items(parent), token.try_cast("int"))
        return F.coalesce(F.try_element_at(_object_members(parent), name), item)

    def resolve_pointer(tokens: Column) -> Column:
        target = F.aggregate(F.slice(tokens, 2, F.size(tokens)), root, resolve_token)
        return F.when(F.get(tokens, 0) == "#", target)

    decoded = F.try_url_decode(F.replace(ref, F.lit("+"), F.lit("%2B")))
    return let(
        let(F.split(F.coalesce(decoded, ref), "/"), resolve_pointer),
        lambda target: F.when(
            F.substring(to_canonical_json(target), 1, 1).isin("{", "t", "f"), target
        ),
    )


def _select_alternative(text: Column, alternatives: Column) -> Column:
    """Return the alternative matching the value's type: the first if none do, null if several."""
    return let(
        F.filter(
            alternatives, lambda schema: ~_has_wrong_type(text, _parse_keywords(schema))
        ),
        lambda matches: F.when(
            F.size(matches) <= 1, F.get(F.concat(matches, alternatives), 0)
        ),
    )


def _has_subschemas(node: Column) -> Column:
    rules = node.rules
    return rules["$ref"].isNotNull() | rules.anyOf.isNotNull() | rules.oneOf.isNotNull()


def _resolve_subschemas(text: Column, rules: Column, root: Column) -> Column:
    """Return the subschemas ``rules`` apply to a value, as JSON; an unresolved ``$ref`` is null."""
    refs = F.array_compact(F.array(rules["$ref"]))
    resolved = F.transform(refs, lambda ref: to_canonical_json(_definition(ref, root)))
    combinators = F.array(rules.anyOf, rules.oneOf)
    selected = F.transform(
        combinators,
        lambda options: to_canonical_json(_select_alternative(text, options)),
    )
    return F.concat(resolved, F.array_compact(selected))


def _expand_subschemas(nodes: Column, root: Column) -> Column:
    """Append after each node one node per subschema reachable via references and alternatives.

    Schemas are deduplicated per node, which breaks cycles. Each ``_SUBSCHEMA_KEYWORD_PATTERN``
    match in ``root`` therefore adds at most one schema, so the match count bounds the iterations.
    """

    def expand_node(node: Column, steps: Column) -> Column:
        def visit_schema(seen: Column, index: Column) -> Column:
            rules = _parse_keywords(F.try_parse_json(F.get(seen, index)))
            subschemas = let(
                rules, lambda keywords: _resolve_subschemas(node.text, keywords, root)
            )
            return F.when(
                index < F.size(seen), F.array_union(seen, subschemas)
            ).otherwise(seen)

        schema_texts = F.aggregate(
            steps, F.array(to_canonical_json(node.schema)), visit_schema
        )
        schemas = F.transform(schema_texts, lambda text: F.try_parse_json(text))
        expanded = F.transform(
            schemas, lambda schema: _make_node(node.path, node.value, schema)
        )
        return F.when(_has_subschemas(node), expanded).otherwise(F.array(node))

    expansions = let(
        F.sequence(
            F.lit(0),
            F.regexp_count(to_canonical_json(root), F.lit(_SUBSCHEMA_KEYWORD_PATTERN)),
        ),
        lambda steps: F.transform(nodes, lambda node: expand_node(node, steps)),
    )
    return F.when(F.exists(nodes, _has_subschemas), F.flatten(expansions)).otherwise(
        nodes
    )


def find_violations(value: Column, schema: Column) -> Column:
    """Validate ``value`` against ``schema``, returning violations like ``$.limit is too large``.

    Both arguments are variants. The value is traversed breadth-first until no nodes with a schema
    remain.
    """

    def make_state(nodes: Column, violations: Column) -> Column:
        return F.struct(nodes.alias("nodes"), violations.alias("found"))

    def visit_level(state: Column, _: Column) -> Column:
        def validate_nodes(nodes: Column) -> Column:
            violations = F.concat(
                state.found, F.flatten(F.transform(nodes, _node_violations))
            )
            return make_state(F.flatten(F.transform(nodes, _child_nodes)), violations)

        nodes = _expand_subschemas(state.nodes, schema)
        return F.when(F.size(state.nodes) > 0, let(nodes, validate_nodes)).otherwise(
            state
        )

    def traverse(root: Column) -> Column:
        levels = F.array_repeat(
            F.lit(0), F.regexp_count(root.text, F.lit(r"[\[{]")) + 1
        )
        initial_state = make_state(F.array(root), F.array().cast("array<string>"))
        return F.array_distinct(F.aggregate(levels, initial_state, visit_level).found)

    return let(_make_node(F.lit("$"), value, schema), traverse)
