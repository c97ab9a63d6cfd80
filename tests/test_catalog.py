import os

import pytest

from lojaflow.operators import catalog
from lojaflow.plans import catalog as jobs
from tests.oracle import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_same(jobs.run_column_profile(spark, d), jobs.COLUMN_PROFILE_SQL, d)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_values_match_sql(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    assert_same(jobs.run_frequent_values(spark, d), jobs.FREQUENT_VALUES_SQL, d)


def test_dominant_rules_match_sql(spark, sf001):
    got = jobs.run_dominant_value_rules(spark, sf001).drop("meaning")
    assert_same(got, jobs.DOMINANT_VALUE_RULES_SQL, sf001)


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {(r.table_name, r.column_name): r for r in jobs.run_column_profile(spark, sf001).collect()}
    approx = jobs.run_approx_column_profile(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert r.rows == e.rows and abs(r.null_fraction - e.null_fraction) < 1e-12
        if e.distinct_count == 0:
            assert r.distinct_estimate == 0
        else:
            assert abs(r.distinct_estimate - e.distinct_count) <= 0.05 * e.distinct_count


def test_catalog_tables_and_links(spark, sf001):
    cat = {r.table_name: r for r in jobs.run_table_catalog(spark, sf001).collect()}
    assert cat["movement_lines"].module == "movements" and cat["parties"].module == "customers"
    assert cat["tax_classes"].importance == "low" and cat["products"].keys == ["product_id"]
    rels = jobs.run_relationship_discovery(spark, sf001).collect()
    inferred = {(r.table_name, r.column_name, r.ref_table) for r in rels if r.kind == "inferred"}
    assert ("tax_items", "item_id", "tax_items") not in inferred
    assert all(r.confidence == 1.0 for r in rels if r.kind == "fk")
    ents = {r.entity: r.tables for r in jobs.run_entity_map(spark, sf001).collect()}
    assert ents["product"] == ["products", "product_prices", "product_photos"]
    docs = {r.table_name: r.document for r in jobs.run_table_documents(spark, sf001).collect()}
    assert docs["movement_lines"].startswith("# movement_lines") and "movement_id -> movements" in \
        docs["movement_lines"]


def test_schema_history_detects_changes(spark):
    cur = spark.createDataFrame([("a", "x", 1, "int"), ("b", "y", 1, "string"), ("c", "z", 1, "int")],
                                "table_name string, column_name string, ordinal int, data_type string")
    prev = spark.createDataFrame([("a", "x", 1, "int"), ("b", "y", 1, "int"), ("d", "w", 1, "int")],
                                 "table_name string, column_name string, ordinal int, data_type string")
    out = {r.table_name: r.change for r in catalog.schema_history(cur, prev).collect()}
    assert out == {"b": "changed", "c": "new", "d": "removed"}


def test_search_scores_by_hand(spark):
    q = spark.createDataFrame([(1, "Onde ficam os preços dos produtos?"), (2, "de o a")], "qid int, question string")
    tables = spark.createDataFrame([("products", "products/stock", "registered products", 10),
                                    ("parties", "customers", "customers", 5)],
                                   "table_name string, module string, description string, rows bigint")
    cols = spark.createDataFrame([("products", "price", "price")], "table_name string, column_name string, "
                                                                   "meaning string")
    ents = spark.createDataFrame([("product", "products", ["products"])],
                                 "entity string, description string, tables array<string>")
    qa = spark.createDataFrame([("product", "Where is product?", "Main table: products")],
                               "entity string, question string, answer string")
    hits = {(r.qid, r.kind, r.item): r.score for r in catalog.catalog_search(q, tables, cols, ents, qa).collect()}
    # terms: onde, ficam, precos, produtos ("os" and "dos" are dropped)
    assert (1, "table", "parties") not in hits
    assert all(k[0] == 1 for k in hits)
    terms = [r.term for r in catalog.question_terms(q).orderBy("term_no").collect()]
    assert terms == ["onde", "ficam", "precos", "produtos"]


def test_search_and_answers_on_catalog(spark, sf001):
    q = spark.createDataFrame([(1, "ncm rules of the products"), (2, "a o")], "qid int, question string")
    ans = {r.qid: r for r in jobs.answer(spark, sf001, q).collect()}
    assert ans[2].status == "no_terms" and ans[2].tables is None
    assert ans[1].status == "ok" and ans[1].tables[0] in ("ncm_rules", "products")
    assert ans[1].document.startswith("# " + ans[1].top_table)


def test_approx_frequent_values_agree_with_exact_on_small_columns(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", 5), (3, "b", 5), (4, "a", 5), (5, "c", 7), (6, "b", None)],
                               "id bigint, s string, n int")
    approx = {(r.column_name, r.rank): (r.value, r.rows) for r in catalog.approx_frequent_values({"t": df}).collect()}
    assert approx[("s", 1)] == ("a", 3) and approx[("s", 2)] == ("b", 2) and approx[("s", 3)] == ("c", 1)
    assert approx[("n", 1)] == ("5", 3) and approx[("n", 2)] == ("7", 1) and ("n", 3) not in approx
    exact = {(r.column_name, r.rank): (r.value, r.rows) for r in catalog.frequent_values({"t": df}).collect()
             if r.column_name in ("s", "n")}
    assert exact == {k: v for k, v in approx.items() if k[0] in ("s", "n")}


def test_approx_profile_all_null_column_and_empty_table(spark):
    full = spark.createDataFrame([(1, None), (2, None), (2, None)], "id bigint, note string")
    empty = spark.createDataFrame([], "id bigint, note string")
    got = {(r.table_name, r.column_name): (r.rows, r.null_fraction, r.distinct_estimate)
           for r in catalog.approx_column_profile({"full": full, "empty": empty}).collect()}
    assert got[("full", "note")] == (3, 1.0, 0.0)
    assert got[("full", "id")][:2] == (3, 0.0) and round(got[("full", "id")][2]) == 2
    assert got[("empty", "id")] == (0, None, 0.0) and got[("empty", "note")] == (0, None, 0.0)


def test_dominant_values_just_above_the_share(spark):
    rows = [(i, "x" if i < 86 else f"v{i}", "y" if i < 85 else f"v{i}", None if i < 10 else "z", "p" * 400 + ("q" if i < 90 else str(i))) for i in range(100)]
    table = spark.createDataFrame(rows, "id int, above string, at string, nulls string, long string")
    found = {(r.column_name, r.value, r.share) for r in catalog.dominant_value_rules({"t": table, "empty": table.limit(0)}).collect()}
    assert found == {("above", "x", 0.86), ("nulls", "z", 0.9), ("long", "p" * 300, 0.9)}


def test_long_texts_are_told_apart_by_their_ends(spark):
    table = spark.createDataFrame([("p" * 400 + end,) for end in "aabccc"], "text string")
    assert [(r.value, r.rows) for r in catalog.frequent_values({"t": table}).orderBy("rank").collect()] == [("p" * 300, n) for n in (3, 2, 1)]
    assert catalog.column_profile({"t": table}).first().distinct_count == 3
