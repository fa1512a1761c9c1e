"""Entry points for validation and warehouse loads. Each reads a source directory; any writes go to a new workspace."""

from pyspark.sql import DataFrame, SparkSession

from studytide.plans.warehouse import loads
from studytide.plans.warehouse.ingest import ingest
from studytide.plans.warehouse.integrity import audit_references
from studytide.plans.warehouse.loader import Warehouse
from studytide.sources.replicas import Replicas
from studytide.sources.tables import Workspace


def replica_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and ingest the eleven source tables, and count the rows loaded, quarantined and dropped."""
    return ingest(data_dir, Workspace.scratch(spark, "ingest"))


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, dangling and cross-tenant references in the source tables."""
    return audit_references(Replicas.from_folder(spark, data_dir))


def warehouse_hierarchy_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tenants' hierarchies and return each node's outcome and keys."""
    warehouse = Warehouse(Workspace.scratch(spark, "warehouse"))
    return loads.load_hierarchy(warehouse, Replicas.from_folder(spark, data_dir))


def warehouse_interaction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all posts into the interaction fact table and return each post's keys."""
    warehouse = Warehouse(Workspace.scratch(spark, "warehouse"))
    return loads.load_interactions(warehouse, Replicas.from_folder(spark, data_dir))
