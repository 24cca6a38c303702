"""Validate tool call arguments against the tools' JSON schemas, using built-in Spark functions.

Arguments and schema are traversed together, breadth-first and to any depth. The supported JSON Schema keywords
are `type`, `enum`, `minimum`, `maximum`, `minLength`, `maxLength`, `items`, `minItems`, `maxItems`, `properties`,
`required` and `additionalProperties`. Other keywords are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    concat,
    concat_ws,
    exists,
    flatten,
    length,
    lit,
    map_keys,
    map_values,
    parse_json,
    regexp_count,
    sequence,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from quipuflow.llm.expressions import bind_once

# Maps the first character of a serialized value to its JSON type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_NESTED_SCHEMA_PATTERN = r'"(properties|additionalProperties|items)":\{'
_MEMBERS = "map<string, variant>"
_ITEMS = "array<variant>"


def parse_tools(tools: DataFrame) -> DataFrame:
    """Parse `parameters` into one `schema` per distinct tool `name`. An unparseable schema accepts any object."""
    root = coalesce(try_parse_json(F.min("parameters")), parse_json(lit("{}")))
    max_depth = regexp_count(to_json(root), lit(_NESTED_SCHEMA_PATTERN)) + 1
    schema = struct(root.alias("root"), max_depth.alias("most_levels"))
    return tools.where("name IS NOT NULL").groupBy("name").agg(schema.alias("schema"))


def _build_node(path: Column, value: Column, schema: Column) -> Column:
    """Build a traversal node holding an argument value, its `path`, JSON `text`, `type` and subschema."""

    def build_struct(text: Column) -> Column:
        type_cases = (
            when(text.startswith(prefix), name)
            for prefix, name in _JSON_TYPE_BY_FIRST_CHAR.items()
        )
        return struct(
            path.alias("path"),
            value.alias("value"),
            text.alias("text"),
            coalesce(*type_cases, lit("number")).alias("type"),
            schema.alias("schema"),
        )

    return bind_once(coalesce(to_json(value), lit("null")), build_struct)


def _get_schema_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return try_variant_get(node["schema"], f"$.{name}", data_type)


def _value(node: Column, data_type: str) -> Column:
    return try_variant_get(node["value"], "$", data_type)


def _has_wrong_type(node: Column) -> Column:
    def matches_type(type_name: Column) -> Column:
        return (type_name == node["type"]) | (
            (type_name == "integer") & node["text"].rlike(r"\A-?\d+(\.0)?\z")
        )

    allowed = coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        array(_get_schema_keyword(node, "type", "string")),
    )
    return ~exists(allowed, matches_type)


def _validate_value(node: Column) -> Column:
    """Return a value's first constraint violation, or null if there is none. Nested values are not checked."""

    def is_out_of_range(
        json_type: str, measure: Column, min_key: str, max_key: str
    ) -> Column:
        violates_bounds = (measure < _get_schema_keyword(node, min_key, "double")) | (
            measure > _get_schema_keyword(node, max_key, "double")
        )
        return (node["type"] == json_type) & violates_bounds

    is_in_enum = exists(
        _get_schema_keyword(node, "enum", _ITEMS),
        lambda choice: to_json(choice) == node["text"],
    )
    problem = (
        when(_has_wrong_type(node), "wrong_type:")
        .when(~is_in_enum, "not_allowed:")
        .when(
            is_out_of_range("number", _value(node, "double"), "minimum", "maximum"),
            "out_of_range:",
        )
        .when(
            is_out_of_range(
                "string", length(_value(node, "string")), "minLength", "maxLength"
            ),
            "wrong_length:",
        )
        .when(
            is_out_of_range(
                "array", size(_value(node, _ITEMS)), "minItems", "maxItems"
            ),
            "wrong_length:",
        )
    )
    return concat(problem, coalesce(node["path"], lit("")))


def _validate_node(node: Column) -> Column:
    def format_problems(problem: str, names: Column) -> Column:
        paths = transform(
            names,
            lambda name: concat(lit(f"{problem}:"), concat_ws(".", node["path"], name)),
        )
        return coalesce(when(node["type"] == "object", paths), array())

    actual_keys = map_keys(_value(node, _MEMBERS))
    declared_keys = coalesce(
        map_keys(_get_schema_keyword(node, "properties", _MEMBERS)), array()
    )
    forbids_extra_keys = ~_get_schema_keyword(node, "additionalProperties", "boolean")
    return concat(
        array_compact(array(_validate_value(node))),
        format_problems(
            "missing_argument",
            array_except(
                _get_schema_keyword(node, "required", "array<string>"), actual_keys
            ),
        ),
        format_problems(
            "unexpected_argument",
            when(forbids_extra_keys, array_except(actual_keys, declared_keys)),
        ),
    )


def _children(node: Column) -> Column:
    """Return nodes for the object members or array items that have a subschema. Items use their array's path."""

    def build_members(properties: Column) -> Column:
        def build_member(name: Column, value: Column) -> Column:
            schema = coalesce(
                try_element_at(properties, name),
                _get_schema_keyword(node, "additionalProperties"),
            )
            return _build_node(concat_ws(".", node["path"], name), value, schema)

        return map_values(transform_values(_value(node, _MEMBERS), build_member))

    items = transform(
        _value(node, _ITEMS),
        lambda item: _build_node(
            node["path"], item, _get_schema_keyword(node, "items")
        ),
    )
    children = (
        when(
            node["type"] == "object",
            bind_once(_get_schema_keyword(node, "properties", _MEMBERS), build_members),
        )
        .when(node["type"] == "array", items)
        .otherwise(array())
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def validate_arguments(arguments: Column, schema: Column) -> Column:
    """Validate JSON `arguments` against a `schema` from `parse_tools`.

    Return the distinct problems, such as `missing_argument:filter.year`, outermost first. A null schema produces
    `unknown_tool`, and arguments that are null or not a JSON object produce `bad_arguments`.
    """

    def build_state(nodes: Column, problems: Column) -> Column:
        return struct(nodes.alias("level"), problems.alias("found"))

    def validate_level(state: Column, _: Column) -> Column:
        problems = concat(
            state["found"], flatten(transform(state["level"], _validate_node))
        )
        return build_state(flatten(transform(state["level"], _children)), problems)

    def validate_tree(root: Column) -> Column:
        initial_state = build_state(array(root), array().cast("array<string>"))
        problems = aggregate(
            sequence(lit(1), schema["most_levels"]), initial_state, validate_level
        )["found"]
        return (
            when(schema.isNull(), lit(["unknown_tool"]))
            .when(root["type"] != "object", lit(["bad_arguments"]))
            .otherwise(array_distinct(problems))
        )

    return bind_once(
        _build_node(
            lit(None).cast("string"), try_parse_json(arguments), schema["root"]
        ),
        validate_tree,
    )
