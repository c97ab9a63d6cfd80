"""Data catalog jobs over the shop's tables: profiles, rules, links, documents, Q&A pairs and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lojaflow.operators import catalog
from lojaflow.sources.store import VersionedTable
from lojaflow.sources.tables import CATALOG_TABLES, PRIMARY_KEYS, declared_columns, read_tables


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, CATALOG_TABLES)


def run_column_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact column profile; with ``out_dir`` merged into the column catalog by (table, column)."""
    profile = catalog.column_profile(_tables(spark, data_dir))
    if out_dir:
        VersionedTable(spark, f"{out_dir}/column_catalog").merge(profile, ["table_name", "column_name"])
    return profile


def run_approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.approx_column_profile(_tables(spark, data_dir))


def run_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.frequent_values(_tables(spark, data_dir))


def run_approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.approx_frequent_values(_tables(spark, data_dir))


def run_dominant_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dominant_value_rules(_tables(spark, data_dir))


def run_table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.table_catalog(_tables(spark, data_dir), PRIMARY_KEYS)


def _columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    cols = catalog.column_catalog(spark, tables, PRIMARY_KEYS)
    meanings = catalog.column_meanings(cols).select("table_name", "column_name", "meaning")
    return cols.join(meanings, ["table_name", "column_name"], "left")


def run_column_meanings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return catalog.column_meanings(catalog.column_catalog(spark, tables, PRIMARY_KEYS))


def run_relationship_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return catalog.relationship_discovery(catalog.column_catalog(spark, tables, PRIMARY_KEYS))


def run_entity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return catalog.entity_map(spark, catalog.table_catalog(tables, PRIMARY_KEYS))


def run_table_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    cols = catalog.column_catalog(spark, tables, PRIMARY_KEYS)
    return catalog.table_documents(catalog.table_catalog(tables, PRIMARY_KEYS), cols,
                                   catalog.relationship_discovery(cols))


def run_catalog_qa_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    cols = _columns(spark, tables)
    ents = catalog.entity_map(spark, catalog.table_catalog(tables, PRIMARY_KEYS))
    return catalog.catalog_qa_pairs(ents, cols, catalog.relationship_discovery(cols), PRIMARY_KEYS)


def build_catalog(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every catalog table, computed from the data under ``data_dir``."""
    tables = _tables(spark, data_dir)
    cols = _columns(spark, tables)
    cat = catalog.table_catalog(tables, PRIMARY_KEYS)
    rels = catalog.relationship_discovery(cols)
    ents = catalog.entity_map(spark, cat)
    return {"tables": cat, "columns": cols, "relationships": rels, "entities": ents,
            "qa_pairs": catalog.catalog_qa_pairs(ents, cols, rels, PRIMARY_KEYS),
            "documents": catalog.table_documents(cat, cols, rels),
            "rules": catalog.dominant_value_rules(tables)}


def search(spark: SparkSession, data_dir: str, questions: DataFrame) -> DataFrame:
    """Scored catalog hits for a table of (qid, question)."""
    c = build_catalog(spark, data_dir)
    return catalog.catalog_search(questions, c["tables"], c["columns"], c["entities"], c["qa_pairs"])


def answer(spark: SparkSession, data_dir: str, questions: DataFrame) -> DataFrame:
    """One nested answer row per (qid, question)."""
    c = build_catalog(spark, data_dir)
    hits = catalog.catalog_search(questions, c["tables"], c["columns"], c["entities"], c["qa_pairs"])
    return catalog.catalog_answers(questions, hits, c["documents"], c["relationships"], c["rules"])


# Independent SQL statements of the exact profiles, built from the declared schemas.

def _render_sql(col: str, dtype: str) -> str:
    if dtype.startswith("timestamp"):
        return (f"CASE WHEN microsecond({col}) % 1000000 = 0 THEN strftime({col}, '%Y-%m-%d %H:%M:%S') "
                f"ELSE strftime({col}, '%Y-%m-%d %H:%M:%S.%f') END")
    if dtype == "boolean":
        return f"CASE WHEN {col} THEN 'true' WHEN NOT {col} THEN 'false' END"
    return f"CAST({col} AS VARCHAR)"


def _value_counts_sql() -> str:
    parts = []
    for t in CATALOG_TABLES:
        for name, dt in declared_columns(t):
            parts.append(f"SELECT '{t}' AS table_name, '{name}' AS column_name, {_render_sql(name, dt)} AS value "
                         f"FROM {t}")
    return " UNION ALL ".join(parts)


def _catalog_sql() -> str:
    rows = []
    for t in CATALOG_TABLES:
        for i, (name, dt) in enumerate(declared_columns(t)):
            dt = dt.replace("timestamp_ntz", "timestamp")
            rows.append(f"('{t}', '{name}', {i + 1}, '{dt}')")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS c(table_name, column_name, ordinal, data_type)"


COLUMN_PROFILE_SQL = f"""
WITH v AS ({_value_counts_sql()}),
g AS (SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
             count(DISTINCT value) AS distinct_count FROM v GROUP BY 1, 2)
SELECT c.table_name, c.column_name, CAST(c.ordinal AS INTEGER) AS ordinal, c.data_type, g.rows,
       CAST(g.nulls AS DOUBLE) / g.rows AS null_fraction, g.distinct_count
FROM ({_catalog_sql()}) c JOIN g USING (table_name, column_name)
"""

_COUNTS = f"""
v AS ({_value_counts_sql()}),
n AS (SELECT table_name, column_name, value, count(*) AS rows FROM v GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY rows DESC, value) AS rank
      FROM n WHERE value IS NOT NULL)"""

FREQUENT_VALUES_SQL = f"""
WITH {_COUNTS}
SELECT table_name, column_name, CAST(rank AS INTEGER) AS rank, substr(value, 1, 300) AS value, rows
FROM r WHERE rank <= 3
"""

DOMINANT_VALUE_RULES_SQL = f"""
WITH {_COUNTS},
t AS (SELECT table_name, column_name, sum(rows) AS total FROM n GROUP BY 1, 2)
SELECT table_name, column_name, substr(value, 1, 300) AS value, CAST(rows AS DOUBLE) / total AS share,
       0.9 AS confidence
FROM r JOIN t USING (table_name, column_name) WHERE rank = 1 AND CAST(rows AS DOUBLE) / total > 0.85
"""

