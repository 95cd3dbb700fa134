"""Queries on product spec documents."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, explode_outer, expr, lit

from tillhouse.functions.json_text import member_names
from tillhouse.operators.specs import current_specs, with_attributes
from tillhouse.sources.shop import Source, open_shop

DEFAULT_ATTRIBUTE_FILTERS = MappingProxyType({"color": "Blue", "size": "L"})
APPEARANCE_ATTRIBUTES = ("color", "size", "material")


def category_specs(
    spark: SparkSession, source: Source, category: str = "Fashion"
) -> DataFrame:
    """Explode a category's specs into one row per attribute. A spec with no attributes keeps one row."""
    specs = with_attributes(
        open_shop(spark, source).specs.where(col("category") == category)
    )
    exploded = specs.withColumn("attribute", explode_outer(member_names("attributes")))
    return exploded.selectExpr(
        "doc_id", "sku", "category", "attribute", "attributes[attribute] AS value"
    )


def specs_matching_any(
    spark: SparkSession,
    source: Source,
    category: str = "Fashion",
    any_of: Mapping[str, str] = DEFAULT_ATTRIBUTE_FILTERS,
    fields: Sequence[str] = APPEARANCE_ATTRIBUTES,
) -> DataFrame:
    """Return a category's specs that match at least one attribute value in `any_of`, with `fields` as columns."""
    specs = with_attributes(
        open_shop(spark, source).specs.where(col("category") == category)
    )
    attributes = col("attributes")
    predicate = lit(False)
    for name, value in any_of.items():
        predicate |= attributes[name] == value
    field_columns = (attributes[name].alias(name) for name in fields)
    return specs.where(predicate).select("doc_id", "sku", "category", *field_columns)


def spec_attribute_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the current specs by category and attribute: coverage, cardinality and most frequent value."""
    specs = current_specs(open_shop(spark, source).specs)
    attribute_values = (
        specs.withColumn("attribute", explode(member_names("attributes")))
        .selectExpr("category", "attribute", "attributes[attribute] AS value")
        .where("value IS NOT NULL")
    )
    profiles = (
        attribute_values.groupBy("category", "attribute", "value")
        .count()
        .groupBy("category", "attribute")
        .agg(
            expr("sum(count) AS n_skus"),
            expr("count(*) AS n_values"),
            expr("min_by(value, struct(-count, value)) AS top_value"),
            expr("max(count) AS top_count"),
        )
    )
    category_counts = (
        specs.groupBy("category").count().toDF("sized_category", "n_documents")
    )
    return profiles.join(
        category_counts, expr("category <=> sized_category")
    ).selectExpr(
        "category",
        "attribute",
        "n_skus",
        "n_skus / n_documents AS coverage",
        "n_values",
        "top_value",
        "top_count",
    )


def return_rates_by_attribute(
    spark: SparkSession,
    source: Source,
    attributes: Sequence[str] = APPEARANCE_ATTRIBUTES,
) -> DataFrame:
    """Compute the order line return rate by category, attribute and attribute value."""
    shop = open_shop(spark, source)
    returned_lines = shop.return_items.selectExpr(
        "order_item_id", "true AS is_returned"
    ).distinct()
    sku_counts = (
        shop.order_items.join(returned_lines, "order_item_id", "left")
        .groupBy("sku")
        .agg(expr("count(*) AS n_lines"), expr("count(is_returned) AS n_returned"))
    )
    return (
        current_specs(shop.specs)
        .join(sku_counts, "sku")
        .withColumn("attribute", explode(lit(list(attributes))))
        .withColumn("value", expr("attributes[attribute]"))
        .where("value IS NOT NULL")
        .groupBy("category", "attribute", "value")
        .agg(expr("sum(n_lines) AS n_lines"), expr("sum(n_returned) AS n_returned"))
        .selectExpr("*", "n_returned / n_lines AS return_rate")
    )
