"""Read and write the spec collection as JSON Lines, the import and export format of document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    map_from_entries,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.functions.json_text import as_integer, minify_json, parse_typed_members
from tillhouse.sources.schema import SPECS
from tillhouse.sources.store import FORMAT_OPTIONS, Store

COLLECTION = "spec_documents"
DOCUMENT_SCHEMA = "sku string, doc_id bigint, category string, updated_at timestamp, attributes map<string,string>"


def specs_to_documents(specs: DataFrame) -> DataFrame:
    """Serialize each `current_specs` row to a single-line JSON `document`, alongside its `sku` and `doc_id`.

    Attributes are embedded as raw JSON, so numbers and booleans keep their types.
    """
    envelope = to_json(
        struct("sku", "doc_id", "category", "updated_at"), FORMAT_OPTIONS["json"]
    )
    attributes = when(
        expr("attributes IS NOT NULL"), minify_json("attributes_json")
    ).otherwise("{}")
    document_expr = """concat(left(envelope, length(envelope) - 1), ',"attributes":', attributes, '}') AS document"""
    return specs.withColumns(
        {"envelope": envelope, "attributes": attributes}
    ).selectExpr("sku", "doc_id", document_expr)


def write_documents(store: Store, specs: DataFrame) -> None:
    """Overwrite the entire stored collection."""
    store.replace(COLLECTION, specs_to_documents(specs).select("document"), "text")


def read_documents(store: Store) -> DataFrame:
    """Read the stored collection with `attributes` as a map of strings."""
    return store.read(COLLECTION, DOCUMENT_SCHEMA, "json")


def read_as_specs(store: Store) -> DataFrame:
    """Read the stored collection using the schema of the exported spec table."""
    documents = store.read(
        COLLECTION, SPECS.ddl.replace("attributes_json", "attributes"), "json"
    )
    return documents.toDF(*SPECS.columns)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a document store export, parsing `attributes` with `parse_typed_members`.

    Invalid records get a rejection reason in `refusal` and keep the raw `line`. IDs and timestamps may
    be plain values or Extended JSON. An ObjectId is truncated to its leading digits, which follow insertion order.
    """

    def extract_extended_json(field_name: str, *type_keys: str) -> str:
        json_path = "".join(f"['${type_key}']" for type_key in type_keys)
        return f"""get_json_object(document['{field_name}'].value, "${json_path}")"""

    members_by_name = map_from_entries(
        transform(
            parse_typed_members("line"), lambda member: struct(member["name"], member)
        )
    )
    lines = spark.read.text(str(path), recursiveFileLookup=True).toDF("line")
    documents = lines.withColumn(
        "document", explode(array(members_by_name))
    ).selectExpr(
        "*",
        f"""coalesce({extract_extended_json("_id", "numberLong")}, conv(left({extract_extended_json("_id", "oid")}, 15), 16, 10),
                     document['_id'].value) AS id""",
        f"""coalesce({extract_extended_json("updated_at", "date", "numberLong")}, {extract_extended_json("updated_at", "date")},
                     document['updated_at'].value) AS moment""",
        "if(document['attributes'].type = 'object', document['attributes'].value, NULL) AS attributes_json",
        """CASE WHEN document IS NULL THEN 'bad_json' WHEN coalesce(document['sku'].value, '') = '' THEN 'no_sku' END
           AS refusal""",
    )
    epoch_millis = r"if(moment RLIKE r'\A-?\d{1,15}\z', bigint(moment), NULL)"
    return documents.select(
        as_integer("id", "bigint").alias("doc_id"),
        *(col("document")[name]["value"].alias(name) for name in ("sku", "category")),
        expr(
            f"coalesce(timestamp_millis({epoch_millis}), try_cast(moment AS timestamp)) AS updated_at"
        ),
        parse_typed_members("attributes_json").alias("attributes"),
        "refusal",
        expr("if(refusal IS NULL, NULL, line) AS line"),
    )
