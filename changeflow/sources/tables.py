"""Named tables: Parquet folders registered in the session catalog.

A table is a folder under the store's root.  The folder is the durable truth:
its data files, ``_schema.json`` (the declared schema, which may be wider than
older files) and ``_table_properties.json``.  Catalog entries are external
tables pointing at the folder, so dropping a name never deletes data, and a
new session can register every table again from its folder.

Schemas evolve additively: declared columns a table lacks are added at the
end (names compared ignoring case) and older files read NULL in them; nothing
is dropped, renamed or retyped.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.sources import files

SCHEMA_FILE = "_schema.json"
PROPERTIES_FILE = "_table_properties.json"


class TableNotFound(LookupError):
    """Raised when reading a table name that was never stored."""


class SchemaEvolutionError(RuntimeError):
    """Raised when declared columns cannot be added to a stored table."""


class TableStore:
    """Named Parquet tables under ``root``, registered in database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"changeflow_{uuid.uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"bad database name {self.database!r}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    # -- names and folders -------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stored(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.location(name)}/{SCHEMA_FILE}")

    def schema(self, name: str) -> T.StructType:
        text = files.read_text(self.spark, f"{self.location(name)}/{SCHEMA_FILE}")
        if text is None:
            raise TableNotFound(name)
        return T.StructType.fromJson(json.loads(text))

    def _save_schema(self, name: str, schema: T.StructType, location: str | None = None) -> None:
        files.write_text(self.spark, f"{location or self.location(name)}/{SCHEMA_FILE}", schema.json())

    # -- create, write, register -------------------------------------------------
    def create(self, name: str, schema: T.StructType, properties: dict | None = None) -> bool:
        """Create an empty table unless it is stored already; returns True when created."""
        if self.stored(name):
            self.register(name)
            return False
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.location(name))
        self._save_schema(name, schema)
        self.register(name)
        if properties:
            self.set_properties(name, properties)
        return True

    def write(self, name: str, df: DataFrame, location: str | None = None) -> None:
        """Store ``df`` as the table's rows (at ``location`` or the default folder)."""
        target = location or self.location(name)
        df.write.mode("overwrite").parquet(target)
        self._save_schema(name, df.schema, target)
        if location is None:
            self.register(name)

    def register(self, name: str, location: str | None = None) -> None:
        """Point the name at the files stored at ``location`` (default: the table's
        folder), replacing any stale entry; the files are never deleted."""
        location = location or self.location(name)
        text = files.read_text(self.spark, f"{location}/{SCHEMA_FILE}")
        schema = T.StructType.fromJson(json.loads(text)) if text else None
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        ddl = ""
        if schema is not None:
            ddl = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} {ddl} USING parquet LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        props = self._stored_properties(location)
        if props:
            self._apply_properties(name, props)

    def read(self, name: str) -> DataFrame:
        """The table's current rows by name; raises TableNotFound for unknown names."""
        if not self.spark.catalog.tableExists(f"{self.database}.{name}"):
            if self.stored(name):
                self.register(name)
            else:
                raise TableNotFound(f"table {name} does not exist")
        return self.spark.table(self.qualified(name))

    # -- schema evolution --------------------------------------------------------
    def evolve(self, name: str, declared: T.StructType) -> list[str]:
        """Add declared columns the table lacks (ignoring case); returns their names."""
        current = self.schema(name)
        have = {f.name.lower() for f in current.fields}
        missing = [f for f in declared.fields if f.name.lower() not in have]
        if not missing:
            return []
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        try:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({cols})")
        except Exception as exc:
            raise SchemaEvolutionError(f"cannot add {cols} to {name}: {exc}") from exc
        widened = T.StructType(list(current.fields) + [T.StructField(f.name, f.dataType, True) for f in missing])
        self._save_schema(name, widened)
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        return [f.name for f in missing]

    # -- properties --------------------------------------------------------------
    def _stored_properties(self, location: str) -> dict:
        text = files.read_text(self.spark, f"{location}/{PROPERTIES_FILE}")
        return json.loads(text) if text else {}

    def _apply_properties(self, name: str, props: dict) -> None:
        pairs = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(props.items()))
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({pairs})")

    def set_properties(self, name: str, props: dict) -> None:
        merged = self._stored_properties(self.location(name))
        merged.update({k: str(v) for k, v in props.items()})
        files.write_text(self.spark, f"{self.location(name)}/{PROPERTIES_FILE}", json.dumps(merged, sort_keys=True))
        self._apply_properties(name, merged)

    def properties(self, name: str) -> DataFrame:
        """(property, value) rows of the properties stored with the table."""
        names = sorted(self._stored_properties(self.location(name)))
        shown = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}")
        return shown.where(shown["key"].isin(*names)).selectExpr("key AS property", "value")

    def describe(self, name: str) -> list[tuple[int, T.StructField]]:
        """(1-based position, field) of the table's columns, from its stored schema."""
        return list(enumerate(self.schema(name).fields, start=1))
