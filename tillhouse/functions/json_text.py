"""Strict parsing of JSON objects whose schema is not known in advance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    explode,
    map_entries,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_SIMPLE_OBJECT_PATTERN = r'\A\{"\w++":(?:"[^"\\\x00-\x1f]*+"|0|[1-9]\d*+)\}\z'
_FLOAT_VALUE_PATTERN = r"[:,\[]\s*+(-0|-?\d++[.eE])"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_PATTERN = f'"{_STRING_TAIL_PATTERN}'
_NEXT_UNQUOTED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*+:)'
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"


def _parse_object(json_expr: str) -> str:
    """Build a SQL expression that parses a single JSON object into a map.

    Spark ignores trailing content after the first value. To detect it, wrap the input in an array
    and append a sentinel string longer than any the input could contain. If the sentinel is
    parsed, the entire input was consumed.
    """
    wrapped_json = (
        f"""concat('[', _json, ',{{"":"', space(octet_length(_json)), '"}}]')"""
    )
    is_fully_parsed = "size(_pair) = 2 AND length(_pair[1]['']) = octet_length(_json)"
    parsed_pair = f"from_json({wrapped_json}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    return _let(
        "_json",
        json_expr,
        _let("_pair", parsed_pair, f"if({is_fully_parsed}, _pair[0], NULL)"),
    )


def _parse_preserving_numbers(json_expr: str) -> str:
    """Like `_parse_object`, but preserve numeric literals exactly as written.

    Each number is wrapped in markers and quoted before parsing, then unwrapped afterwards. The
    marker uses the input's own hash so that it does not collide with the content.
    """
    quoted_json = f"""regexp_replace({json_expr}, r'{_NEXT_UNQUOTED_NUMBER_PATTERN}', concat('$1"', _mark, '$2', _mark, '"'))"""
    restored_value = (
        """replace(replace(replace(_value, '"' || _mark), _mark || '"'), _mark)"""
    )
    parsed_map = f"transform_values({_parse_object(quoted_json)}, (_name, _value) -> {restored_value})"
    return _let("_mark", f"concat('<', md5({json_expr}), '>')", parsed_map)


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def members(json_expr: str) -> Column:
    """Parse a JSON object's top-level members into a string map; return null unless the input is one valid object.

    Strings are unquoted, nested values are compact JSON, and numbers stay as written at any depth.
    Spark parses fractional numbers as doubles, so inputs that contain one are parsed with their
    numbers quoted. About 90% of events have a single simple member and take a substring fast path
    that is much cheaper than the parser. For duplicate keys, a lookup returns the first value.
    """
    colon_pos = f"instr({json_expr}, ':')"
    key = f"substr({json_expr}, 3, {colon_pos} - 4)"
    value = (
        f"substr({json_expr}, {colon_pos} + 1, length({json_expr}) - {colon_pos} - 1)"
    )
    return F.expr(f"""
        CASE WHEN {json_expr} RLIKE r'{_SIMPLE_OBJECT_PATTERN}' THEN map({key}, replace({value}, '"'))
             WHEN {json_expr} RLIKE r'{_FLOAT_VALUE_PATTERN}' THEN {_parse_preserving_numbers(json_expr)}
             ELSE {_parse_object(json_expr)} END
        """)


def is_object(json_expr: str) -> Column:
    """Check whether the input is a valid JSON object. Simple single-member objects only need a regex match."""
    return when(
        F.expr(f"{json_expr} RLIKE r'{_SIMPLE_OBJECT_PATTERN}'"), True
    ).otherwise(members(json_expr).isNotNull())


def parse_typed_members(json_expr: str) -> Column:
    """Parse a JSON object into an array of (`name`, `value`, JSON `type`) structs. For duplicate keys, keep the last."""
    # Once string values are emptied, the first character of a value identifies its JSON type.
    blanked_json = rf"""regexp_replace({json_expr}, r'({_STRING_PATTERN}\s*+:)|("){_STRING_TAIL_PATTERN}', '$1$2$2')"""
    json_types = f"""
        transform(map_values({_parse_object(blanked_json)}), _bare ->
            decode(left(_bare, 1), NULL, 'null', '', 'string', '{{', 'object', '[', 'array',
                   't', 'boolean', 'f', 'boolean', 'number'))
    """
    typed_members = zip_with(
        map_entries(members(json_expr)),
        F.expr(json_types),
        lambda entry, json_type: struct(
            entry["key"].alias("name"),
            entry["value"].alias("value"),
            json_type.alias("type"),
        ),
    )

    def deduplicate_by_name(entries: Column) -> Column:
        reversed_names = reverse(entries["name"])
        deduplicated = F.filter(
            entries,
            lambda entry, i: array_position(reversed_names, entry["name"])
            == size(entries) - i,
        )
        return when(
            size(array_distinct(reversed_names)) < size(entries), deduplicated
        ).otherwise(entries)

    return transform(array(typed_members), deduplicate_by_name)[0]


def to_json_object(typed_members: str) -> Column:
    """Serialize the output of `parse_typed_members` as a compact JSON object."""

    def to_json_string(expr: str) -> str:
        return f"btrim(to_json(array({expr})), '[]')"

    value = f"if(_member.type = 'string', {to_json_string('_member.value')}, coalesce(_member.value, 'null'))"
    serialized_members = f"transform({typed_members}, _member -> {to_json_string('_member.name')} || ':' || {value})"
    return F.expr(f"'{{' || array_join({serialized_members}, ',') || '}}'")


def with_members(
    df: DataFrame, json_expr: str, output_col: str = "members"
) -> DataFrame:
    """Add `members(json_expr)` as a column that is parsed once per row.

    The single-element `explode` prevents the optimizer from inlining the parse expression into
    every downstream filter and join condition that reads a member.
    """
    return df.withColumn(output_col, explode(array(members(json_expr))))


def member_names(map_expr: str) -> Column:
    """Return the distinct keys of a member map in their original order."""
    return F.expr(f"array_distinct(map_keys({map_expr}))")


def minify_json(json_expr: str) -> Column:
    """Remove the whitespace between the tokens of valid JSON, producing a single line."""
    return F.expr(rf"regexp_replace({json_expr}, r'({_STRING_PATTERN})|\s++', '$1')")


def as_integer(expr: str, sql_type: str = "int") -> Column:
    """Cast a string to `sql_type`; return null if it is not an integer or overflows."""
    return F.expr(
        f"if({expr} RLIKE r'{_INTEGER_PATTERN}', try_cast({expr} AS {sql_type}), NULL)"
    )


def as_decimal(expr: str, sql_type: str) -> Column:
    """Cast a string to `sql_type`, rounding half-up; return null if it is not numeric or overflows."""
    return F.expr(
        f"if({expr} RLIKE r'{_NUMBER_PATTERN}', try_cast({expr} AS {sql_type}), NULL)"
    )
