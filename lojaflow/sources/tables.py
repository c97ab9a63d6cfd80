"""Declared schemas of the ERP extract and readers for a folder of ``<table>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the shop's tables, as DDL. Times are local shop time without a zone.
SCHEMAS: dict[str, str] = {
    "products": (
        "product_id bigint, code string, name string, ean string, alt_code string, ncm string, "
        "tax_class_in int, tax_class_out int, unit string, active boolean, changed_at timestamp_ntz"),
    "parties": (
        "party_id bigint, name string, cnpj string, cpf string, city string, state string, "
        "is_customer boolean, is_supplier boolean, created_at timestamp_ntz"),
    "movements": (
        "movement_id bigint, branch_id int, party_id bigint, seller_id int, operation_id int, "
        "moved_at timestamp_ntz, changed_at timestamp_ntz, status string, net decimal(19,4), "
        "discount decimal(19,4)"),
    "movement_lines": (
        "line_id bigint, movement_id bigint, product_id bigint, branch_id int, posted_at timestamp_ntz, "
        "quantity decimal(15,3), unit_price decimal(19,4), gross decimal(19,4), discount_pct decimal(7,4), "
        "discount decimal(19,4), net decimal(19,4), cost decimal(19,4), ncm string, cest string, cfop string, "
        "cst string, icms_pct decimal(7,4), icms decimal(19,4), icms_st_pct decimal(7,4), mva_pct decimal(7,4), "
        "pis_pct decimal(7,4), cofins_pct decimal(7,4), cbs_pct decimal(7,4), ibs_state_pct decimal(7,4), "
        "ibs_city_pct decimal(7,4), icms_st decimal(19,4), icms_withheld decimal(19,4), "
        "icms_substitute decimal(19,4), icms_effective decimal(19,4), pis decimal(19,4), pis_st decimal(19,4), "
        "cofins decimal(19,4), cofins_st decimal(19,4), ipi decimal(19,4), iss decimal(19,4), "
        "fcp_st decimal(19,4), cbs decimal(19,4), ibs decimal(19,4)"),
    "product_prices": (
        "price_id bigint, product_id bigint, price_list int, price decimal(14,2), changed_at timestamp_ntz"),
    "product_photos": "photo_id bigint, product_id bigint, position int, is_main boolean, photo string",
    "tax_items": (
        "item_id bigint, invoice string, product_code string, ncm string, regime string, operation string, "
        "revenue_nature string, origin_state string, dest_state string, city string, quantity decimal(12,3), "
        "unit_price decimal(14,2), discount decimal(14,2), freight decimal(14,2), insurance decimal(14,2), "
        "expenses decimal(14,2), issued_at timestamp_ntz"),
    "fetch_blocks": (
        "fetch_id bigint, product_code string, kind string, url string, block_no int, "
        "fetched_at timestamp_ntz, body string"),
    "price_history": (
        "id bigint, product_id bigint, product_code string, product_name string, ean string, alt_code string, "
        "competitor string, url string, site string, city string, state string, photo_path string, "
        "photo_link string, price decimal(14,2), cash_price decimal(14,2), pix_price decimal(14,2), "
        "original_price decimal(14,2), discount_pct decimal(6,2), available boolean, "
        "collected_at timestamp_ntz, price_date date"),
    "sync_log": "file_name string, line_no int, line string",
    "tax_classes": (
        "class_id int, name string, cst string, icms_pct decimal(7,4), pis_pct decimal(7,4), "
        "cofins_pct decimal(7,4), icms_st_pct decimal(7,4), cbs_pct decimal(7,4), ibs_state_pct decimal(7,4), "
        "ibs_city_pct decimal(7,4)"),
    "ncm_rules": (
        "id int, ncm string, service_code string, levies_cbs boolean, levies_ibs boolean, "
        "credit_cbs decimal(7,4), credit_ibs decimal(7,4), base_reduction decimal(7,4), valid_from date, "
        "valid_to date"),
    "tax_benefits": (
        "benefit_id bigint, code string, kind string, ncm string, product_code string, value decimal(7,4), "
        "valid_from date, valid_to date, active boolean"),
}
SCHEMAS["replica_movements"] = SCHEMAS["movements"]

# The ERP tables that the replication and reconciliation jobs copy.
ERP_TABLES = ["products", "parties", "movements", "movement_lines", "product_prices", "product_photos",
              "tax_items", "tax_classes"]

# Every table the catalog profiles.
CATALOG_TABLES = ["products", "parties", "movements", "movement_lines", "product_prices", "product_photos",
                  "tax_items", "fetch_blocks", "price_history", "sync_log", "tax_classes", "ncm_rules"]

# Primary keys and change columns of the ERP tables.
PRIMARY_KEYS: dict[str, list[str]] = {
    "products": ["product_id"], "parties": ["party_id"], "movements": ["movement_id", "changed_at"],
    "movement_lines": ["line_id"], "product_prices": ["price_id"], "product_photos": ["photo_id"],
    "tax_items": ["item_id"], "fetch_blocks": ["fetch_id"], "price_history": ["id"],
    "sync_log": ["file_name", "line_no"], "tax_classes": ["class_id"], "ncm_rules": ["id"],
}
CHANGE_COLUMNS: dict[str, str] = {"products": "changed_at", "movements": "changed_at",
                                  "product_prices": "changed_at"}


def schema_of(name: str) -> T.StructType:
    return T.DataType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; the shop's own tables with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared schema, readable without a Spark session."""
    import re
    return re.findall(r"(\w+) ([a-z_]+(?:\(\d+,\d+\))?)", SCHEMAS[name])
