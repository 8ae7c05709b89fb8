"""CSV reading, product typing, the validated loader and its restart."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapse.sources import incremental, ingest, loader
from lapse.sources.keys import with_surrogate_key
from lapse.sources.schemas import LOAD_ORDER, RAW
from lapse.sources.tables import Tables
from tests.conftest import data_dir
from tests.hand_fixture import hand_tables


def test_csv_export_binds_by_name_and_keeps_quoted_text(spark, tmp_path):
    # Made-up review rows: a comma, a doubled quote, a line break and a trailing backslash.
    text = ('order_id,review_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'o1,r1,5,,"ok, ""great""\r\nsecond line \\",2018-01-02 00:00:00,\n'
            'o2,r2,x,t,plain,2018-01-03 00:00:00,2018-01-04 10:00:00\n')
    path = tmp_path / "reviews.csv"
    path.write_text(text, encoding="utf-8")
    df = ingest.read_csv_export(spark, str(path), "order_reviews", multi_line=True)
    assert df.columns == RAW["order_reviews"].fieldNames()
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].review_comment_message == 'ok, "great"\r\nsecond line \\'
    assert rows["r1"].review_score == 5 and rows["r2"].review_score is None
    assert rows["r2"].review_answer_timestamp.hour == 10


def test_typed_products_flags_fractions(spark):
    rows = [("p1", "a", 40.0, None, 1.0, 40.5, 1.0, 2.0, 3.0),
            ("p2", None, None, 10.0, 2.0, 0.0, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, RAW["products"])
    got = {r.product_id: r for r in ingest.typed_products(df).collect()}
    assert got["p1"].product_name_lenght == 40 and got["p1"].product_weight_g is None
    assert got["p1"].type_error is True and got["p2"].type_error is False
    assert got["p2"].product_weight_g == 0


def _dirty_tables(spark):
    # Made-up rows that each break one load rule.
    sellers = [("s1", 1, "c", "SP "), ("s2", 2, "c", "ABC")]
    customers = [("c1", "u1", 1, "x", "SP"), ("c2", None, 1, "x", "SP"),
                 ("c3", "u3", 1, "x", "RJ"), ("c3", "u3", 1, "x", "RJ"),
                 ("c4", "u4", 1, "x", "MG"), ("c4", "u5", 1, "x", "MG")]
    orders = [("o1", "c1", "delivered", None, None, None, None, None),
              ("o2", "c2", "delivered", None, None, None, None, None),
              ("o3", None, "delivered", None, None, None, None, None),
              ("o4", "c4", "delivered", None, None, None, None, None)]
    items = [("o1", 1, "p1", "s1", None, Decimal("1.00"), Decimal("1.00")),
             ("o2", 1, "p1", "s1", None, Decimal("1.00"), Decimal("1.00")),
             ("o1", 2, "p1", "s2", None, Decimal("1.00"), Decimal("1.00"))]
    products = [("p1", "cat", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
                ("p2", "cat", 1.0, 1.0, 1.0, 1.5, 1.0, 1.0, 1.0)]
    frames = {
        "category_translation": spark.createDataFrame([("cat", "cat")],
                                                      RAW["category_translation"]),
        "sellers": spark.createDataFrame(sellers, RAW["sellers"]),
        "products": spark.createDataFrame(products, RAW["products"]),
        "customers": spark.createDataFrame(customers, RAW["customers"]),
        "shop_orders": spark.createDataFrame(orders, RAW["shop_orders"]),
        "order_items": spark.createDataFrame(items, RAW["order_items"]),
        "order_payments": spark.createDataFrame([], RAW["order_payments"]),
        "order_reviews": spark.createDataFrame(
            [("r1", "o1", 5, None, None, None, None)] * 2, RAW["order_reviews"]),
        "geolocation": spark.createDataFrame([(1, 0.0, 0.0, "x", "SP")] * 2,
                                             RAW["geolocation"]),
    }
    return Tables.of(spark, **frames)


def test_loader_rejects_in_rule_order_and_cascades(spark, tmp_path):
    t = _dirty_tables(spark)
    out = str(tmp_path / "load")
    counts = {r.table_name: (r.rows_read, r.rows_loaded) for r in
              loader.load_dataset(t, out).collect()}
    assert counts["sellers"] == (2, 1)            # ABC is too long; 'SP ' is kept
    assert counts["products"] == (2, 1)           # 1.5 g is not an int
    assert counts["customers"] == (6, 2)          # null person, duplicate, conflicting key
    assert counts["shop_orders"] == (4, 2)        # o2 and o4 lose their customer; null passes
    assert counts["order_items"] == (3, 1)        # o2 cascades, s2 was rejected
    assert counts["order_reviews"] == (2, 2) and counts["geolocation"] == (2, 2)
    sellers = spark.read.parquet(f"{out}/sellers").collect()
    assert [r.seller_state for r in sellers] == ["SP"]
    rules = {(r.table_name, r.rule, r.copies) for r in
             spark.read.parquet(f"{out}/_quarantine/customers").collect()}
    assert rules == {("customers", "null_person", 1), ("customers", "duplicate_row", 1),
                     ("customers", "conflicting_key", 1)}
    pks = sorted(r.review_pk for r in spark.read.parquet(f"{out}/order_reviews").collect())
    assert pks == [1, 2]
    assert dict(spark.read.parquet(f"{out}/products").dtypes)["product_weight_g"] == "int"


def test_restart_gives_the_uninterrupted_tables(spark, tmp_path):
    t = Tables.read(spark, data_dir("odd"))
    whole = str(tmp_path / "whole")
    expected = {r.table_name: r.rows_loaded for r in loader.load_dataset(t, whole).collect()}
    out = str(tmp_path / "restart")
    loader.load_dataset(t, out, tables=LOAD_ORDER[:3])
    t.orders.limit(5).write.mode("overwrite").parquet(f"{out}/shop_orders")
    loader.load_dataset(t, out)
    got = {r.table_name: r.rows_loaded for r in loader.stored_row_counts(spark, out).collect()}
    assert got == expected
    pks = spark.read.parquet(f"{out}/order_reviews").agg(
        F.min("review_pk"), F.max("review_pk"), F.count_distinct("review_pk")).first()
    assert tuple(pks) == (1, expected["order_reviews"], expected["order_reviews"])


def test_restart_checks_no_table_again(spark, tmp_path, monkeypatch):
    (tmp_path / "input").write_text("unchanged")
    t, out, inputs = _dirty_tables(spark), str(tmp_path / "out"), [str(tmp_path / "input")]
    checked, classify = [], loader.classify
    monkeypatch.setattr(loader, "classify", lambda name, *rest: (
        checked.append(name), classify(name, *rest))[1])
    loader.load_dataset(t, out, tables=LOAD_ORDER[:4], inputs=inputs)
    counts = {r.table_name: (r.rows_read, r.rows_loaded) for r in
              loader.load_dataset(t, out, inputs=inputs).collect()}
    assert checked == list(LOAD_ORDER)
    assert counts["customers"] == (6, 2) and counts["order_items"] == (3, 1)
    # Changed input is checked anew.
    (tmp_path / "input").write_text("changed input")
    loader.load_dataset(t, out, inputs=inputs)
    assert checked == list(LOAD_ORDER) * 2


def test_surrogate_key_is_one_to_n(spark):
    df = Tables.read(spark, data_dir("odd")).reviews
    keyed = with_surrogate_key(df)
    n = df.count()
    stats = keyed.agg(F.min("review_pk"), F.max("review_pk"), F.count_distinct("review_pk"))
    assert tuple(stats.first()) == (1, n, n)
    assert keyed.drop("review_pk").exceptAll(df).count() == 0
    assert df.exceptAll(keyed.drop("review_pk")).count() == 0


def test_append_binds_by_name_and_upsert_is_idempotent(spark, tmp_path):
    orders = Tables.read(spark, data_dir("sf0.001")).orders
    path = str(tmp_path / "orders")
    early = F.col("order_purchase_timestamp") < F.lit("2023-01-01").cast("timestamp_ntz")
    orders.where(early).write.parquet(path)
    batch = orders.where(~early)
    stored = incremental.append_rows(spark, path, batch.select(*reversed(batch.columns)))
    assert stored.exceptAll(orders).count() == 0 and orders.exceptAll(stored).count() == 0
    table = incremental.VersionedTable(spark, str(tmp_path / "versioned"))
    table.replace(incremental.collapse_orders(orders.where(early)))
    once = incremental.upsert(table, orders.where(~early))
    twice = incremental.upsert(table, orders.where(~early))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert twice.count() == twice.select("order_id").distinct().count()
    with pytest.raises(ValueError):
        incremental.append_rows(spark, path, batch.drop("order_status"))


def test_load_counts_match_reference_sql(spark, tmp_path):
    from tests.oracle import assert_same, duck
    path = data_dir("odd")
    counts = loader.load_dataset(Tables.read(spark, path), str(tmp_path / "out"))
    assert_same(counts, loader.LOAD_DATASET_SQL, duck(path))


def test_exports_found_by_suffix_and_loaded_from_csv(spark, tmp_path):
    t = Tables.read(spark, data_dir("sf0.001"))
    exports = tmp_path / "exports"
    for name, suffix in ingest.EXPORT_SUFFIXES.items():
        df = t.table(name)
        # Columns written in reverse order: reading must bind them by header name.
        pdf = df.select(*reversed(df.columns)).toPandas()
        pdf.to_csv(exports / f"b_{suffix}.csv" if exports.exists() else _mk(exports, suffix),
                   index=False, date_format="%Y-%m-%d %H:%M:%S")
    (exports / "a_sellers_dataset.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\nx,01037,NA,SP\n")
    assert [path.rsplit("/", 1)[1] for path in ingest.find_exports(
        spark, str(exports), "sellers_dataset")] == ["a_sellers_dataset.csv", "b_sellers_dataset.csv"]
    with pytest.raises(FileNotFoundError):
        ingest.find_exports(spark, str(exports), "missing_dataset")
    csv = ingest.read_csv_exports(spark, str(exports))
    assert csv.sellers.count() == t.sellers.count() + 1
    added = csv.sellers.where("seller_id = 'x'").first()
    assert (added.seller_zip_code_prefix, added.seller_city) == (1037, None)
    for name in ("shop_orders", "order_items", "products"):
        got, want = csv.table(name), t.table(name)
        assert got.schema == want.schema
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _mk(folder, suffix):
    folder.mkdir()
    return folder / f"b_{suffix}.csv"


def _write_export(folder, name, rows, part="a"):
    columns = RAW[name].names
    text = [",".join(columns)] + [",".join(row) for row in rows]
    folder.mkdir(exist_ok=True)
    (folder / f"{part}_{ingest.EXPORT_SUFFIXES[name]}.csv").write_text("\n".join(text) + "\n")


# Made-up exports with a record for every outcome.
EXPORTS = {
    "category_translation": [["cat", "Category"]],
    "sellers": [["s1", "1037.0", "' x '", "SP"], ["s2", "1.5", "x", "SP"], ["s3", "1", "x", "ABC"]],
    "products": [["p1", "cat"] + ["40.0"] * 7, ["p2", "NA"] + ["40.5"] * 7, ["p3", ""] + ["abc"] * 7],
    "customers": [["c1", "u1", "1", "x", "SP"], ["c2", "null", "1", "x", "SP"],
                  ["c3", "u3", "1", "x", "SP"], ["c3", "u3", "1.0", "x", "SP"],
                  ["c4", "u4", "1", "x", "SP"], ["c4", "u5", "1", "x", "SP"]],
    "shop_orders": [["o1", "c1", "delivered"] + ["2021-03-01 10:00:00"] * 5,
                    ["o2", "c4", "delivered"] + ["2021-03-01 10:00:00"] * 5,
                    ["o3", "c1", "delivered"] + ["yesterday"] * 5],
    "order_items": [["o1", "1", "p1", "s1", "", "1.00", "2.00"],
                    ["o1", "2", "p1", "s1", "", "123456789.00", "2.00"],
                    ["o1", "3", "p1", "s3", "", "1.00", "2.00"], ["o1", "4"]],
    "order_payments": [["o1", "1", "voucher", "1", "x"]],
    "order_reviews": [["r1", "o1", "5", "", '"two\nlines, ""quoted"""', "", ""]],
    "geolocation": [["1", "0.5", "0.5", "x", "SP"]] * 2,
}
OUTCOMES = {
    ("category_translation", "loaded", 1), ("sellers", "loaded", 1), ("sellers", "unparsable", 1),
    ("sellers", "domain", 1), ("products", "loaded", 1), ("products", "domain", 1),
    ("products", "unparsable", 1), ("customers", "loaded", 2), ("customers", "person", 1),
    ("customers", "key", 3), ("shop_orders", "loaded", 1), ("shop_orders", "reference", 1),
    ("shop_orders", "unparsable", 1), ("order_items", "loaded", 1), ("order_items", "unparsable", 2),
    ("order_items", "reference", 1), ("order_payments", "unparsable", 1),
    ("order_reviews", "loaded", 1), ("geolocation", "loaded", 2)}


def test_every_csv_record_is_accounted_for(spark, tmp_path):
    for name, rows in EXPORTS.items():
        _write_export(tmp_path / "one", name, rows)
        _write_export(tmp_path / "two", name, rows[::2], "a")
        _write_export(tmp_path / "two", name, rows[1::2], "b")
    for folder in ("one", "two"):
        out = str(tmp_path / f"out-{folder}")
        got = loader.load_csv_exports(spark, str(tmp_path / folder), out)
        assert set(map(tuple, got.collect())) == OUTCOMES
        again = loader.load_csv_exports(spark, str(tmp_path / folder), out)
        assert set(map(tuple, again.collect())) == OUTCOMES
    review = spark.read.parquet(f"{out}/order_reviews").first()
    assert review.review_comment_message == 'two\nlines, "quoted"'
    assert spark.read.parquet(f"{out}/sellers").first().seller_city == "' x '"
    kept = {r._record: r.rule for r in spark.read.parquet(f"{out}/_quarantine/customers").collect()}
    assert kept['"c3","u3","1.0","x","SP"'] == "duplicate_row"
    bad = spark.read.parquet(f"{out}/_quarantine/order_payments").first()
    assert bad._record == '"o1","1","voucher","1","x"' and bad.payment_value is None


def test_key_checks_move_rows_once(spark):
    customers = hand_tables(spark).customers
    plan = loader.classify("customers", customers, {})._jdf.queryExecution().executedPlan()
    assert plan.toString().count("Exchange hashpartitioning") == 1


def test_records_carry_only_text_that_values_lack(spark, tmp_path):
    # Made-up records: one as Spark writes it, the others with texts that their values lose.
    rows = [["1037", "0.5", "1.5", "x", "SP"], ["01037", "-0.0", "NA", "x", ""], ["1", "0.5"]]
    _write_export(tmp_path, "geolocation", rows)
    path = ingest.find_exports(spark, str(tmp_path), ingest.EXPORT_SUFFIXES["geolocation"])[0]
    records = ingest.read_records(spark, path, "geolocation")
    plain = records.where("geolocation_zip_code_prefix = 1037 and geolocation_lng = 1.5").first()
    assert plain[ingest.RECORD] is None
    texts = {r[0] for r in records.select(ingest.record_text("geolocation")).collect()}
    assert texts == {'"1037","0.5","1.5","x","SP"', '"01037","-0.0","NA","x",""', "1,0.5"}
