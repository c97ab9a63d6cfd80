"""The data catalog: profiles of every table and column, inferred rules and links, documents, question/answer
pairs and a scored search over all of it.

Profiles are computed from the data itself: each table is scanned once and unpivoted into (column, value) pairs
whose counts (aggregated map-side) give null fractions, distinct counts, frequent values and dominant values.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lojaflow.functions.sizing import broadcast_if_small
from lojaflow.operators.reconcile import sql_type

VALUE_TEXT_LIMIT = 300


def render(col: str, dtype: T.DataType) -> Column:
    """A value as catalog text: strings as stored, numbers in decimal with all scale digits, dates ISO,
    timestamps 'YYYY-MM-DD HH:MM:SS' with a fraction only when non-zero, booleans 'true'/'false'."""
    c = F.col(col)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.unix_micros(c.cast("timestamp")) % 1_000_000 if isinstance(dtype, T.TimestampNTZType) else \
            F.unix_micros(c) % 1_000_000
        return F.when(micros == 0, base).otherwise(F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    return c.cast("string")


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, digest, rows): rows per rendered value of every column, nulls included as a
    null value. One scan per table; the counts combine map-side before the shuffle.

    A text is told apart by its first VALUE_TEXT_LIMIT characters and, if it is longer, by a digest of all of it, so long
    texts such as page bodies and photos are never shuffled.
    """
    text = F.col("value")
    digest = F.when(F.length(text) > VALUE_TEXT_LIMIT, F.unhex(F.sha2(text, 256))).alias("digest")
    parts = []
    for name, df in sorted(tables.items()):
        pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), render(f.name, f.dataType).alias("value"))
                          for f in df.schema.fields])
        values = df.select(F.inline(pairs)).select("column_name", F.substring(text, 1, VALUE_TEXT_LIMIT).alias("value"), digest)
        parts.append(values.groupBy("column_name", "value", "digest")
                     .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame],
                   keys: dict[str, list[str]] | None = None) -> DataFrame:
    """(table_name, column_name, ordinal, data_type, nullable, is_key) from the schemas."""
    keys = keys or {}
    rows = [(name, f.name, i + 1, sql_type(f.dataType), f.nullable, f.name in keys.get(name, []))
            for name, df in sorted(tables.items()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string, "
                                       "nullable boolean, is_key boolean")


def column_profile(tables: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Exact profile per column: type, rows, null fraction and distinct non-null values."""
    spark = next(iter(tables.values())).sparkSession
    counts = counts if counts is not None else value_counts(tables)
    per = counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("nulls"),
        F.count("value").alias("distinct_count"))
    cat = column_catalog(spark, tables).select("table_name", "column_name", "ordinal", "data_type")
    return cat.join(per, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "ordinal", "data_type", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.col("nulls"), F.lit(0)) / F.col("rows")).cast("double").alias("null_fraction"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


def approx_column_profile(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Profile per column with the distinct count estimated by an HLL sketch of 2^``lg_k`` buckets (14 gives a
    relative standard error near 0.8%, keeping estimates within 5% of the exact count); rows and null fractions
    stay exact.

    Each table is one aggregate over its rows: every column's 64-bit value hash feeds its own sketch, sketches
    are filled map-side and merged, and no value is shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in sorted(tables.items()):
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            h = F.when(F.col(f.name).isNotNull(), F.xxhash64(F.col(f.name)))
            aggs += [F.count(F.col(f.name)).alias(f"_n{i}"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(h, lg_k)).alias(f"_d{i}")]
        one = df.agg(*aggs)
        cols = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"_n{i}").alias("nn"),
                                  F.col(f"_d{i}").alias("d")) for i in range(len(fields))])
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cols)))
    stats = reduce(DataFrame.unionByName, parts)
    cat = column_catalog(spark, tables).select("table_name", "column_name", "ordinal", "data_type")
    out = cat.join(stats, ["table_name", "ordinal"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    return out.select("table_name", "column_name", F.col("ordinal").cast("int"), "data_type",
                      rows.cast("bigint").alias("rows"),
                      F.when(rows > 0, (rows - F.col("nn")) / rows).cast("double").alias("null_fraction"),
                      F.coalesce(F.col("d"), F.lit(0)).cast("double").alias("distinct_estimate"))


def frequent_values(tables: dict[str, DataFrame], k: int = 3, counts: DataFrame | None = None) -> DataFrame:
    """The k most common non-null values per column (ties by text), cut to 300 characters."""
    counts = counts if counts is not None else value_counts(tables)
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("rows"), F.asc("value"))
    top = counts.where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(w)) \
        .where(F.col("rank") <= k)
    return top.select("table_name", "column_name", F.col("rank").cast("int"),
                      "value", F.col("rows").cast("bigint"))


def approx_frequent_values(tables: dict[str, DataFrame], k: int = 3, tracked: int = 10_000) -> DataFrame:
    """The k most common non-null values per column, estimated: one aggregate per table keeps a frequent-items
    sketch of ``tracked`` items per column, merged across partitions, so no value is shuffled. Counts are exact
    while a column has fewer distinct values than ``tracked``. The sketch keeps k + 1 items so that a null item
    can be dropped; ties are then ordered by text, as in the exact profile."""
    parts = []
    for name, df in sorted(tables.items()):
        fields = df.schema.fields
        if not fields:
            continue
        one = df.select(*[render(f.name, f.dataType).alias(f"_v{i}") for i, f in enumerate(fields)]).agg(
            *[F.expr(f"approx_top_k(_v{i}, {int(k) + 1}, {int(tracked)})").alias(f"_t{i}")
              for i in range(len(fields))])
        cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_t{i}").alias("top"))
                         for i, f in enumerate(fields)])
        items = one.select(F.inline(cols)).select(F.lit(name).alias("table_name"), "column_name",
                                                  F.explode("top").alias("item"))
        parts.append(items.select("table_name", "column_name", F.col("item.item").alias("value"),
                                  F.col("item.count").cast("bigint").alias("rows")).where(F.col("value").isNotNull()))
    out = reduce(DataFrame.unionByName, parts)
    # At most k + 1 rows per column, so this window is small.
    w = Window.partitionBy("table_name", "column_name").orderBy(F.desc("rows"), F.asc("value"))
    ranked = out.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("table_name", "column_name", F.col("rank").cast("int"),
                         F.substring("value", 1, VALUE_TEXT_LIMIT).alias("value"), "rows")


def dominant_value_rules(tables: dict[str, DataFrame], share: float = 0.85) -> DataFrame:
    """Columns whose most common value covers strictly more than ``share`` of all rows (nulls counted).

    A value with more than half of the rows can't escape a small frequent-items sketch, so each table's first pass names one
    candidate per column and the second one counts just these exactly. No value is shuffled.
    """
    if share < 0.5:
        raise ValueError("only a value with at least half of the rows is dominant")
    parts = []
    for name, df in sorted(tables.items()):
        fields = df.schema.fields
        values = df.select(*(render(f.name, f.dataType).alias(f"_v{i}") for i, f in enumerate(fields)))
        common = [F.filter(F.expr(f"approx_top_k(_v{i}, 2, 32)"), lambda top: top["item"].isNotNull()) for i in range(len(fields))]
        named = [F.get(top, F.lit(0))["item"].alias(f"_c{i}") for i, top in enumerate(common)]
        counted = values.crossJoin(F.broadcast(values.agg(*named))).agg(
            F.count("*").alias("all"), *(F.struct(F.first(f"_c{i}").alias("value"), F.count_if(F.col(f"_v{i}") == F.col(f"_c{i}")).alias("rows")).alias(f"_t{i}")
                                         for i in range(len(fields))))
        columns = F.array(*(F.struct(F.lit(f.name).alias("column_name"), F.col(f"_t{i}").alias("top")) for i, f in enumerate(fields)))
        parts.append(counted.select(F.lit(name).alias("table_name"), "all", F.inline(columns)))
    covered = F.try_divide("top.rows", "all")
    found = reduce(DataFrame.unionByName, parts).where(covered > share)
    return found.select(
        "table_name", "column_name", F.substring("top.value", 1, VALUE_TEXT_LIMIT).alias("value"), covered.cast("double").alias("share"),
        F.lit(0.9).alias("confidence"),
        F.format_string("%s.%s is almost always '%s' (%.1f%% of rows)", F.col("table_name"), F.col("column_name"),
                        F.substring("top.value", 1, 60), 100 * covered).alias("meaning"))


# Module of a table: the first rule whose pattern matches its lower-cased name; otherwise "general".
MODULE_RULES = [
    (1, "prefix", "part", "customers"),
    (2, "prefix", "product", "products/stock"),
    (3, "prefix", "movement", "movements"),
    (4, "prefix", "tax", "fiscal"),
    (5, "contains", "ncm", "fiscal"),
    (6, "contains", "price_history", "competitor prices"),
    (7, "prefix", "fetch", "competitor prices"),
    (8, "prefix", "sync", "replication"),
    (9, "prefix", "config", "configuration"),
]

TABLE_DESCRIPTIONS = {
    "products": "registered products with barcode, tax code and tax classes",
    "parties": "customers and suppliers with company or personal tax ids",
    "movements": "sale headers, one row per saved version",
    "movement_lines": "sale lines with quantities, values and taxes",
    "product_prices": "product prices per price list",
    "product_photos": "product photos as base64 text",
    "tax_items": "invoice items to be taxed under the reform",
    "fetch_blocks": "raw payloads of web searches and page fetches",
    "price_history": "competitor price observations",
    "sync_log": "replicator log lines",
    "tax_classes": "configured tax classes and rates per CST",
    "ncm_rules": "reform rules per NCM code",
}


def module_of(name: Column, rules=MODULE_RULES) -> Column:
    out = F.lit("general")
    low = F.lower(name)
    for _, kind, pattern, module in sorted(rules, key=lambda r: -r[0]):
        cond = low.startswith(pattern) if kind == "prefix" else low.contains(pattern)
        out = F.when(cond, F.lit(module)).otherwise(out)
    return out


def table_fingerprints(columns: DataFrame) -> DataFrame:
    """A SHA-256 fingerprint of each table's ordered column definitions."""
    return columns.groupBy("table_name").agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
        F.struct("ordinal", "column_name", "data_type")))), 256).alias("fingerprint"))


def stored_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, size_bytes): the length of each table's input files, listed without reading them."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in sorted(tables.items()):
        files = df.inputFiles()
        if files:
            parts.append(spark.read.format("binaryFile").load(files).agg(
                F.sum("length").cast("bigint").alias("size_bytes")).select(F.lit(name).alias("table_name"),
                                                                            "size_bytes"))
    if not parts:
        return spark.createDataFrame([], "table_name string, size_bytes bigint")
    return reduce(DataFrame.unionByName, parts)


def table_catalog(tables: dict[str, DataFrame], keys: dict[str, list[str]], previous: DataFrame | None = None,
                  descriptions: dict[str, str] | None = None, rules=MODULE_RULES) -> DataFrame:
    """Per table: rows, columns, estimated size, keys, description, module and importance (high above 100,000
    rows, medium above 10,000); confidence starts at 0.5 and gains 0.05 per schema change, up to 1."""
    spark = next(iter(tables.values())).sparkSession
    descriptions = descriptions if descriptions is not None else TABLE_DESCRIPTIONS
    from lojaflow.operators.reconcile import row_counts
    counts = row_counts(tables)
    meta = spark.createDataFrame(
        [(n, len(df.columns), list(keys.get(n, [])), descriptions.get(n, "")) for n, df in sorted(tables.items())],
        "table_name string, columns int, keys array<string>, description string")
    meta = meta.join(stored_sizes(tables), "table_name", "left")
    fp = table_fingerprints(column_catalog(spark, tables))
    out = counts.join(meta, "table_name").join(fp, "table_name").select(
        "table_name", F.col("rows").cast("bigint"), "columns", "size_bytes", "keys", "description",
        module_of(F.col("table_name"), rules).alias("module"),
        F.when(F.col("rows") > 100000, "high").when(F.col("rows") > 10000, "medium").otherwise("low")
        .alias("importance"), "fingerprint", F.lit(0.5).alias("confidence"))
    if previous is None:
        return out
    prev = previous.select("table_name", F.col("fingerprint").alias("_pf"), F.col("confidence").alias("_pc"))
    j = out.join(prev, "table_name", "left")
    conf = F.when(F.col("_pc").isNull(), F.lit(0.5)) \
        .when(F.col("_pf") != F.col("fingerprint"), F.least(F.col("_pc") + 0.05, F.lit(1.0))) \
        .otherwise(F.col("_pc"))
    return j.withColumn("confidence", conf).drop("_pf", "_pc")


def schema_history(current: DataFrame, previous: DataFrame) -> DataFrame:
    """New, changed and removed tables between two column catalogs, by fingerprint."""
    a = table_fingerprints(current).withColumnRenamed("fingerprint", "after")
    b = table_fingerprints(previous).withColumnRenamed("fingerprint", "before")
    j = a.join(b, "table_name", "full_outer")
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "removed") \
        .when(F.col("before") != F.col("after"), "changed")
    return j.select("table_name", change.alias("change"), "before", "after").where(F.col("change").isNotNull())


# Meaning of a column: the first dictionary entry that its lower-cased name equals or starts with.
COLUMN_DICTIONARY = [
    ("product_id", "product key"), ("product_code", "product shop code"), ("party_id", "customer/supplier key"),
    ("movement_id", "sale header key"), ("seller_id", "seller key"), ("operation_id", "operation type"),
    ("branch_id", "branch key"), ("line_id", "sale line key"), ("price_list", "price list"),
    ("cash_price", "cash price"), ("pix_price", "instant-payment price"), ("cost", "cost price"),
    ("ncm", "NCM tax code"), ("ean", "EAN barcode"), ("cfop", "CFOP operation code"), ("cest", "CEST code"),
    ("cst", "tax situation code"), ("quantity", "quantity"), ("net", "net value"), ("gross", "gross value"),
    ("discount", "discount"), ("price", "price"), ("cnpj", "company tax id"), ("cpf", "personal tax id"),
    ("city", "city"), ("state", "state"), ("status", "status"), ("active", "active flag"), ("name", "name"),
    ("code", "code"), ("changed_at", "last change time"), ("id", "identifier"),
]


def column_meanings(columns: DataFrame, dictionary=COLUMN_DICTIONARY) -> DataFrame:
    """Tag each column with the first dictionary prefix of its lower-cased name, else by its type."""
    spark = columns.sparkSession
    d = spark.createDataFrame([(i, p, m) for i, (p, m) in enumerate(dictionary)],
                              "ord int, prefix string, meaning string")
    c = columns.select("table_name", "column_name", "data_type", F.lower("column_name").alias("_l"))
    j = c.join(broadcast_if_small(d), F.col("_l").startswith(F.col("prefix")), "left") \
        .groupBy("table_name", "column_name", "data_type").agg(F.min_by("meaning", "ord").alias("meaning"))
    t = F.col("data_type")
    by_type = (F.when(t.rlike("^(decimal|int|bigint|smallint|tinyint|double|float)"), "numeric value")
               .when(t.rlike("^(timestamp|date)"), "date/time").when(t == "boolean", "flag").otherwise("text"))
    return j.select("table_name", "column_name", "data_type", F.coalesce("meaning", by_type).alias("meaning"),
                    F.when(F.col("meaning").isNotNull(), "dictionary").otherwise("type").alias("source"))


# Declared foreign keys of the shop's tables: (table, column, referenced table, referenced column).
DECLARED_FOREIGN_KEYS = [
    ("movements", "party_id", "parties", "party_id"),
    ("movement_lines", "movement_id", "movements", "movement_id"),
    ("movement_lines", "product_id", "products", "product_id"),
    ("product_prices", "product_id", "products", "product_id"),
    ("product_photos", "product_id", "products", "product_id"),
    ("price_history", "product_id", "products", "product_id"),
]


def relationship_discovery(columns: DataFrame, foreign_keys=DECLARED_FOREIGN_KEYS) -> DataFrame:
    """Declared keys at confidence 1, and at 0.7 columns named like another table's key column (its first
    column, ending in '_id'); values are not checked."""
    spark = columns.sparkSession
    fk = spark.createDataFrame(list(foreign_keys), "table_name string, column_name string, ref_table string, "
                                                   "ref_column string")
    declared = fk.select("*", F.lit("fk").alias("kind"), F.lit(1.0).alias("confidence"))
    key_cols = columns.where((F.col("ordinal") == 1) & F.lower("column_name").endswith("_id")).select(
        F.col("table_name").alias("ref_table"), F.col("column_name").alias("ref_column"),
        F.lower("column_name").alias("_k"))
    cand = columns.select("table_name", "column_name", F.lower("column_name").alias("_k"))
    inferred = cand.join(key_cols, "_k").where(F.col("table_name") != F.col("ref_table")).select(
        "table_name", "column_name", "ref_table", "ref_column", F.lit("inferred").alias("kind"),
        F.lit(0.7).alias("confidence"))
    inferred = inferred.join(fk.select("table_name", "column_name", "ref_table"),
                             ["table_name", "column_name", "ref_table"], "left_anti")
    return declared.unionByName(inferred)


# Business entities and their tables, in order of importance.
ENTITY_DEFINITIONS = [
    ("sale", "sales to customers: headers and lines", ["movements", "movement_lines"]),
    ("product", "products, their prices and photos", ["products", "product_prices", "product_photos",
                                                      "stock_entries"]),
    ("customer", "customers and suppliers", ["parties"]),
    ("tax", "tax classes, NCM rules and invoice items under the reform", ["tax_items", "tax_classes",
                                                                         "ncm_rules", "tax_benefits"]),
    ("competitor price", "competitor prices collected from the web", ["price_history", "fetch_blocks"]),
    ("replication", "replication of the ERP tables", ["sync_log"]),
]


def entity_map(spark: SparkSession, catalog: DataFrame, definitions=ENTITY_DEFINITIONS,
               known: DataFrame | None = None) -> DataFrame:
    """Per entity, its listed tables that exist in the catalog, in the listed order; confidence 0.8. Entities
    already in ``known`` are left alone."""
    defs = spark.createDataFrame([(e, d, t) for e, d, t in definitions],
                                 "entity string, description string, tables array<string>")
    ex = defs.select("entity", "description", F.posexplode("tables").alias("pos", "table_name"))
    present = ex.join(catalog.select("table_name").distinct(), "table_name", "left_semi")
    out = present.groupBy("entity", "description").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "table_name"))), lambda x: x["table_name"])
        .alias("tables")).withColumn("confidence", F.lit(0.8))
    if known is not None:
        out = out.join(known.select("entity"), "entity", "left_anti")
    return out


def table_documents(catalog: DataFrame, columns: DataFrame, relationships: DataFrame) -> DataFrame:
    """One Markdown text per table: module, rows, columns in order and declared keys."""
    cols = columns.groupBy("table_name").agg(F.array_join(F.transform(F.array_sort(F.collect_list(
        F.struct("ordinal", "column_name", "data_type"))), lambda x: F.concat(
        F.lit("- "), x["column_name"], F.lit(" ("), x["data_type"], F.lit(")"))), "\n").alias("_cols"))
    fks = relationships.where(F.col("kind") == "fk").groupBy("table_name").agg(F.array_join(F.array_sort(
        F.collect_list(F.concat(F.lit("- "), F.col("column_name"), F.lit(" -> "), F.col("ref_table"), F.lit("."),
                                F.col("ref_column")))), "\n").alias("_fks"))
    j = catalog.join(cols, "table_name", "left").join(fks, "table_name", "left")
    text = F.concat(F.lit("# "), F.col("table_name"), F.lit("\n\nModule: "), F.col("module"),
                    F.lit("\n\nRows: "), F.col("rows").cast("string"),
                    F.lit("\n\n"), F.coalesce(F.col("description"), F.lit("")),
                    F.lit("\n\n## Columns\n\n"), F.coalesce(F.col("_cols"), F.lit("")),
                    F.lit("\n\n## Keys\n\n"), F.coalesce(F.col("_fks"), F.lit("(none)")), F.lit("\n"))
    return j.select("table_name", text.alias("document"))


def catalog_qa_pairs(entities: DataFrame, columns: DataFrame, relationships: DataFrame,
                     keys: dict[str, list[str]]) -> DataFrame:
    """Questions that the catalog itself can answer, as (entity, question, answer, confidence).

    Per entity: what is held on it (0.8). Per table: what tells its rows apart (0.8). Per column that is a key or
    has a stated meaning: that meaning and the type (0.6). Per declared foreign key: how the tables join (0.7).
    """
    spark = entities.sparkSession
    held = entities.where(F.size("tables") > 0).select(
        "entity", F.format_string("What is recorded on %s?", "entity").alias("question"),
        F.concat_ws(" ", "description", F.concat(F.lit("See "), F.array_join("tables", ", "))).alias("answer"),
        F.lit(0.8).alias("confidence"))
    identity = spark.createDataFrame(
        [(table, f"What tells the rows of {table} apart?", ", ".join(names), 0.8) for table, names in keys.items()],
        "entity string, question string, answer string, confidence double")
    meaning = columns.where(F.col("is_key") | F.col("meaning").isNotNull()).select(
        F.col("table_name").alias("entity"),
        F.format_string("What does %s say in %s?", "column_name", "table_name").alias("question"),
        F.concat(F.coalesce("meaning", "column_name"), F.lit(", stored as "), "data_type").alias("answer"),
        F.lit(0.6).alias("confidence"))
    joins = relationships.where(F.col("kind") == "fk").select(
        F.col("table_name").alias("entity"),
        F.format_string("How do %s and %s join by %s?", "table_name", "ref_table", "column_name").alias("question"),
        F.format_string("%s.%s = %s.%s", "table_name", "column_name", "ref_table", "ref_column").alias("answer"),
        F.lit(0.7).alias("confidence"))
    return held.unionByName(identity).unionByName(meaning).unionByName(joins).dropDuplicates(["entity", "question"])


def stop_words(languages: Iterable[str] = ("english", "portuguese")) -> list[str]:
    """Spark's own stop words of some languages, without accents."""
    words = {word for language in languages for word in StopWordsRemover.loadDefaultStopWords(language)}
    return sorted({word.lower().translate(str.maketrans(ACCENTED, UNACCENTED)) for word in words})


ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucn"


def fold(col: Column) -> Column:
    """Lower case without accents."""
    return F.translate(F.lower(col), ACCENTED, UNACCENTED)


def question_terms(questions: DataFrame, ignored: list[str] | None = None) -> DataFrame:
    """(qid, term_no, term): accent-folded lower-case words of 3+ characters without those ignored, by default
    the stop words of English and Portuguese; repeats are kept."""
    words = F.split(F.trim(F.regexp_replace(fold(F.col("question")), r"[^a-z0-9 ]+", " ")), r"\s+")
    ex = questions.select("qid", F.posexplode(words).alias("term_no", "term"))
    return ex.where((F.length("term") >= 3) & ~F.col("term").isin(stop_words() if ignored is None else ignored))


def name_score(name: Column, term: Column) -> Column:
    """100 equal, 80 name starts with term, 60 term starts with name, 50 name contains term, 30 term contains
    name, else 0; an empty name scores 0."""
    n = fold(F.coalesce(name, F.lit("")))
    return (F.when(n == "", 0).when(n == term, 100).when(n.startswith(term), 80).when(term.startswith(n), 60)
            .when(n.contains(term), 50).when(term.contains(n), 30).otherwise(0))


def hit(text: Column, term: Column) -> Column:
    return F.when(fold(F.coalesce(text, F.lit(""))).contains(term), 1).otherwise(0)


def name_touches(name: Column, term: Column) -> Column:
    """True exactly when :func:`name_score` is positive: a non-empty name containing the term or contained in it."""
    n = fold(F.coalesce(name, F.lit("")))
    return (n != "") & (n.contains(term) | term.contains(n))


def text_touches(text: Column, term: Column) -> Column:
    """True exactly when :func:`hit` is 1."""
    return fold(F.coalesce(text, F.lit(""))).contains(term)


def _scored(terms: DataFrame, items: DataFrame, key: list[str], score: Column, n: int, kind: str,
            touches: Column, candidate: Column | None = None, bonus: Column | None = None) -> DataFrame:
    """Sum ``score`` over a question's terms for every item, keep items with a positive score (and, with
    ``candidate``, only items some term matches), and rank the best ``n`` per question.

    ``touches`` holds exactly for the (term, item) pairs whose score is not 0, so the join on it emits only the
    pairs that add to a sum; the catalog side is broadcast only when its row count is within the limit."""
    items = broadcast_if_small(items)
    pairs = terms.join(items, touches)
    per = pairs.groupBy("qid", *key).agg(F.sum(score).alias("score"))
    if bonus is not None:
        per = per.join(items.select(*key, bonus.alias("_bonus")), key).withColumn(
            "score", F.col("score") + F.col("_bonus")).drop("_bonus")
    if candidate is not None:
        ok = terms.join(items, candidate).select("qid", *key).distinct()
        per = per.join(ok, ["qid", *key], "left_semi")
    w = Window.partitionBy("qid").orderBy(F.desc("score"), *[F.asc(k) for k in key])
    top = per.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return top.select("qid", F.lit(kind).alias("kind"), F.col("rank").cast("int"),
                      F.concat_ws(".", *[F.col(k).cast("string") for k in key]).alias("item"),
                      F.col("score").cast("double"))


def catalog_search(questions: DataFrame, tables: DataFrame, columns: DataFrame, entities: DataFrame,
                   qa_pairs: DataFrame, row_weight: float = 0.001) -> DataFrame:
    """Per question, the best 15 tables, 30 columns, 10 entities and 10 Q&A pairs:
    tables 2*m(name) + m(module) + c(description) + row_weight*rows (a term must occur in name, module or
    description); columns 3*m(name) + m(meaning) + c(table) (a term must occur in name or meaning); entities
    2*m(name) + c(description or tables); pairs 4*m(question) + c(answer) + m(entity). m is the name score and
    c counts the terms a text contains; only positive scores count."""
    terms = question_terms(questions)
    t = F.col("term")
    tab = tables.select("table_name", F.coalesce("module", F.lit("")).alias("module"),
                        F.coalesce("description", F.lit("")).alias("description"), "rows")
    tables_top = _scored(
        terms, tab, ["table_name"],
        2 * name_score(F.col("table_name"), t) + name_score(F.col("module"), t) + hit(F.col("description"), t),
        15, "table",
        touches=name_touches(F.col("table_name"), t) | name_touches(F.col("module"), t)
        | text_touches(F.col("description"), t),
        candidate=fold(F.col("table_name")).contains(t) | fold(F.col("module")).contains(t)
        | fold(F.col("description")).contains(t),
        bonus=F.lit(row_weight) * F.col("rows"))
    col = columns.select("table_name", "column_name", F.coalesce("meaning", F.lit("")).alias("meaning"))
    cols_top = _scored(
        terms, col, ["table_name", "column_name"],
        3 * name_score(F.col("column_name"), t) + name_score(F.col("meaning"), t) + hit(F.col("table_name"), t),
        30, "column",
        touches=name_touches(F.col("column_name"), t) | name_touches(F.col("meaning"), t)
        | text_touches(F.col("table_name"), t),
        candidate=fold(F.col("column_name")).contains(t) | fold(F.col("meaning")).contains(t))
    ent = entities.select("entity", F.coalesce("description", F.lit("")).alias("description"),
                          F.array_join("tables", " ").alias("_tabs"))
    ents_top = _scored(
        terms, ent, ["entity"],
        2 * name_score(F.col("entity"), t)
        + F.when(fold(F.col("description")).contains(t) | fold(F.col("_tabs")).contains(t), 1).otherwise(0),
        10, "entity",
        touches=name_touches(F.col("entity"), t) | text_touches(F.col("description"), t)
        | text_touches(F.col("_tabs"), t))
    qa = qa_pairs.select("entity", F.col("question").alias("q"), "answer")
    qa_top = _scored(terms, qa, ["q"],
                     4 * name_score(F.col("q"), t) + hit(F.col("answer"), t) + name_score(F.col("entity"), t),
                     10, "qa", touches=name_touches(F.col("q"), t) | text_touches(F.col("answer"), t)
                     | name_touches(F.col("entity"), t))
    return tables_top.unionByName(cols_top).unionByName(ents_top).unionByName(qa_top)


def catalog_answers(questions: DataFrame, hits: DataFrame, documents: DataFrame, relationships: DataFrame,
                    rules: DataFrame) -> DataFrame:
    """One nested row per question: its hits (10 tables, 20 columns, 5 entities), the top table's document,
    all relationships of the top table or naming a term and all rules naming a term; questions without
    terms get status 'no_terms'."""
    terms = question_terms(questions)
    has_terms = terms.select("qid").distinct().withColumn("_ok", F.lit(True))

    def listed(kind: str, n: int) -> DataFrame:
        return hits.where((F.col("kind") == kind) & (F.col("rank") <= n)).groupBy("qid").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda x: x["item"]).alias(kind + "s"))

    top_table = hits.where((F.col("kind") == "table") & (F.col("rank") == 1)).select(
        "qid", F.col("item").alias("top_table"))
    doc = top_table.join(documents.withColumnRenamed("table_name", "top_table"), "top_table", "left")
    rel = relationships.select(F.concat_ws(" ", "table_name", "column_name", "ref_table", "ref_column").alias("rel"),
                               "table_name", "column_name", "ref_table")
    rel_top = top_table.join(rel, (F.col("top_table") == F.col("table_name")) |
                             (F.col("top_table") == F.col("ref_table"))).select("qid", "rel")
    rel_term = terms.join(broadcast_if_small(rel), fold(F.col("table_name")).contains(F.col("term")) |
                          fold(F.col("ref_table")).contains(F.col("term")) |
                          fold(F.col("column_name")).contains(F.col("term"))).select("qid", "rel")
    rels = rel_top.unionByName(rel_term).dropDuplicates().groupBy("qid").agg(
        F.array_sort(F.collect_list("rel")).alias("relationships"))
    rl = rules.select(F.concat_ws(" ", "table_name", "column_name", "value").alias("rule"), "meaning")
    rule_hits = terms.join(broadcast_if_small(rl), fold(F.col("rule")).contains(F.col("term")) |
                           fold(F.col("meaning")).contains(F.col("term"))).select("qid", "rule").dropDuplicates() \
        .groupBy("qid").agg(F.array_sort(F.collect_list("rule")).alias("rules"))
    out = questions.select("qid", "question").join(has_terms, "qid", "left")
    for part in [listed("table", 10), listed("column", 20), listed("entity", 5), doc.select("qid", "top_table",
                                                                                              "document"),
                 rels, rule_hits]:
        out = out.join(part, "qid", "left")
    return out.select("qid", "question", F.when(F.col("_ok"), "ok").otherwise("no_terms").alias("status"),
                      "top_table", "tables", "columns", "entitys", "document", "relationships", "rules") \
        .withColumnRenamed("entitys", "entities")
