"""Predicates and violation counts for schema constraints. Parquet does not enforce them, so jobs must."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillhouse.operators.ordered import first_per_group
from tillhouse.sources.schema import MONEY, PRODUCTS, Field, Table

RULES = ("required", "allowed_values", "quantity", "money", "length")
EXAMPLES_IN_ERROR = 10


class CheckFailed(Exception):
    """Raised when data violates a rule that the job was asked to enforce."""


def fail_on_rows(violations: DataFrame, message: str) -> None:
    """Raise `CheckFailed` with a few example rows if `violations` is not empty."""
    examples = violations.take(EXAMPLES_IN_ERROR)
    if examples:
        raise CheckFailed(f"{message}: {[row.asDict() for row in examples]}")


def fits_money_type(*amounts: str) -> Column:
    """Return a predicate that is true if all amounts can be cast to the schema's money type."""
    return expr(
        " AND ".join(f"try_cast({amount} AS {MONEY}) IS NOT NULL" for amount in amounts)
    )


def _field_violation_sql(field: Field, rule: str, value: str) -> str | None:
    """Return a SQL predicate that is true where `value` violates the rule, or None if the field has no such rule."""
    if field.elements:
        nested_sql = _sql_or(
            _field_violation_sql(element, rule, f"element.{element.name}")
            for element in field.elements
        )
        return nested_sql and f"exists({value}, element -> {nested_sql})"
    match rule:
        case "required" if field.required:
            return f"{value} IS NULL"
        case "allowed_values" if field.allowed:
            return f"{value} NOT IN ({', '.join(map(repr, field.allowed))})"
        case "quantity" if field.minimum is not None:
            return f"{value} < {field.minimum}"
        case "money" if field.type == MONEY:
            return f"{value} < 0"
        case "length" if field.max_length:
            return f"length({value}) > {field.max_length}"
    return None


def _sql_or(conditions: Iterable[str | None]) -> str | None:
    return " OR ".join(filter(None, conditions)) or None


def rule_violation_sql(table: Table, rule: str) -> str:
    """Return a SQL predicate that is true if any column violates `rule`, which is one of `RULES`."""
    return f"coalesce({_sql_or(_field_violation_sql(field, rule, field.name) for field in table.fields) or 'false'}, false)"


def with_rejection_reason(df: DataFrame, table: Table) -> DataFrame:
    """Add `refusal`: the reason the warehouse rejects a row, or null if the row is accepted.

    Only values that downstream jobs cannot interpret are rejected: unknown statuses and types, invalid
    quantities and overlong product names. Other violations are loaded and left to the checks to report.
    """
    scalar_fields = [field for field in table.fields if not field.elements]
    enforced_rules = [
        (field, rule)
        for field in scalar_fields
        for rule in ("allowed_values", "quantity")
    ]
    if table == PRODUCTS:
        enforced_rules.append((PRODUCTS.field("name"), "length"))
    reasons = [
        f"if({condition}, '{field.name}:{rule}', NULL)"
        for field, rule in enforced_rules
        if (condition := _field_violation_sql(field, rule, field.name))
    ]
    return df.selectExpr(
        "*", f"nullif(concat_ws(',', {', '.join(reasons) or 'NULL'}), '') AS refusal"
    )


def deduplicate_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Deduplicate on the table's key, choosing deterministically between conflicting rows.

    If no duplicates are expected, the key column is checked first, which usually avoids shuffling full rows.
    """
    if table.redelivered:
        return df.distinct()
    if find_duplicates(df.select(table.key)).isEmpty():
        return df
    return first_per_group(df, [table.key], ", ".join(table.columns))


def count_references(references: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Sum `n_checked` by the foreign `key` and all other columns, counting orphaned references as `violations`.

    References are aggregated before the join, so a heavily referenced parent does not cause skew.
    """
    group_cols = [column for column in references.columns if column != "n_checked"]
    reference_counts = (
        references.dropna(subset=[key])
        .groupBy(*group_cols)
        .agg(expr("sum(n_checked) AS n_checked"))
    )
    return reference_counts.join(
        parent.selectExpr(key, "true AS is_known"), key, "left"
    ).selectExpr(
        f"* EXCEPT ({key}, is_known)", "if(is_known, 0, n_checked) AS violations"
    )


def find_duplicates(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their `count`. Rows containing nulls are ignored."""
    return df.dropna().groupBy(*df.columns).count().where("count > 1")
