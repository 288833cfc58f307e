"""Raw table schemas and checked readers."""

from sellerlens.sources.tables import SchemaError, Tables, check_schema, declared_ddl, read_batch, read_table
from sellerlens.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "SchemaError", "Tables", "check_schema", "declared_ddl", "read_batch", "read_table"]
