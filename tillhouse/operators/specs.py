"""Operators for product spec documents, whose attributes vary by category."""

from pyspark.sql import DataFrame

from tillhouse.functions.json_text import with_members
from tillhouse.operators.ordered import first_per_group


def with_attributes(specs: DataFrame) -> DataFrame:
    """Parse `attributes_json` into the string map `attributes`, or null if it is not a valid JSON object."""
    return with_members(specs, "attributes_json", "attributes")


def latest_specs(specs: DataFrame) -> DataFrame:
    """Return the latest document for each SKU. Missing values are not filled from older documents."""
    return first_per_group(
        specs.where("sku != ''"), ["sku"], "updated_at DESC NULLS LAST, doc_id DESC"
    )


def current_specs(specs: DataFrame) -> DataFrame:
    """Return the `latest_specs` with their parsed `attributes`."""
    return with_attributes(latest_specs(specs))
