"""Declared schemas of the inputs and of the business record.

Every reader uses one of these explicitly; nothing is inferred.
"""

from pyspark.sql import types as T

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

REVISIT_SCHEMA = T.StructType([*FETCH_SCHEMA.fields, T.StructField("final_url", T.StringType())])

SITE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("base_url", T.StringType()),
        T.StructField("root_url", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("languages", T.ArrayType(T.StringType())),
        T.StructField("detail_marker", T.StringType()),
        T.StructField("next_labels", T.ArrayType(T.StringType())),
        T.StructField("entity_types", T.ArrayType(T.StringType())),
    ]
)

POSTAL_LINE_SCHEMA = T.StructType(
    [
        T.StructField("list_id", T.IntegerType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SEARCH_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("site_id", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("postal_list_id", T.IntegerType()),
        T.StructField("max_retries", T.IntegerType()),
        T.StructField("max_search_pages", T.IntegerType()),
        T.StructField("max_detail_pages", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# The eight exported fields of a business record, in export order.
RECORD_FIELDS = ["source_url", "name", "address", "zipcode", "city", "phone", "email", "website"]
# The seven fields that extraction fills (all but the key).
CONTACT_FIELDS = RECORD_FIELDS[1:]

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in RECORD_FIELDS])
