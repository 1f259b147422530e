"""Table definitions: feeds, lineage and the wide master.

A feed is a keyed batch source with a declared business schema.  Stored
tables add the two lineage columns.  The master's shape is the ordered,
first-wins union of the feeds' columns (names compared ignoring case), then
lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

GROUP_ID = "group_id"
EVENT_ID = "event_id"
LINEAGE_FIELDS = [
    T.StructField(GROUP_ID, T.StringType(), True),
    T.StructField(EVENT_ID, T.StringType(), True),
]
LINEAGE_COLUMNS = [GROUP_ID, EVENT_ID]

# Change-feed metadata columns, as a table format with change capture adds them.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"

INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"


@dataclass(frozen=True)
class FeedSpec:
    """A keyed feed: its name, key column and declared business schema."""

    name: str
    schema: T.StructType
    key: str = "id"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        """Business columns other than the key: the ones a change test compares."""
        return [c for c in self.columns if c.lower() != self.key.lower()]

    @property
    def stored_schema(self) -> T.StructType:
        """Business schema plus lineage: the shape of the feed's staging table."""
        return decorate(self.schema)


def decorate(schema: T.StructType) -> T.StructType:
    """Append the lineage columns to a business schema, unless already present."""
    return union_schemas(schema, T.StructType(LINEAGE_FIELDS))


def union_schemas(*schemas: T.StructType) -> T.StructType:
    """Ordered union on column name, ignoring case; the first definition wins."""
    seen: set[str] = set()
    out: list[T.StructField] = []
    for schema in schemas:
        for f in schema.fields:
            if f.name.lower() in seen:
                continue
            seen.add(f.name.lower())
            out.append(T.StructField(f.name, f.dataType, True, f.metadata))
    return T.StructType(out)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def schema_of(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."`` (simple types only)."""
    fields = []
    for part in spec.split(","):
        name, type_ = part.split()
        fields.append(T.StructField(name, _TYPES[type_], True))
    return T.StructType(fields)


# Declared schemas of the two employee feeds: column names, order and types.
ENTITY_FEED = FeedSpec(
    "emp",
    schema_of("id string, name string, email string, age int, salary double, created_at timestamp, is_active boolean"),
)
LOCATION_FEED = FeedSpec(
    "emp_location",
    schema_of("id string, location string, address1 string, address2 string, city string, state string, zip string"),
)
FEEDS = {ENTITY_FEED.name: ENTITY_FEED, LOCATION_FEED.name: LOCATION_FEED}


# Stored table names used by the employee jobs.
MASTER_TABLE = "emp_global"
KEY_LOG_TABLE = "emp_cdc"


def master_schema(feeds=(ENTITY_FEED, LOCATION_FEED)) -> T.StructType:
    """The wide master: ordered first-wins union of the feeds, then lineage."""
    return decorate(union_schemas(*[f.schema for f in feeds]))


def key_log_schema(key: str = "id") -> T.StructType:
    """The key log stores only the key and the lineage of each change."""
    return T.StructType([T.StructField(key, T.StringType(), True)] + LINEAGE_FIELDS)


def type_name(dt: T.DataType) -> str:
    """Short SQL name of a type: string, int, double, timestamp, boolean, ..."""
    return dt.simpleString()
