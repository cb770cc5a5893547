"""CSV exports read back exactly, and streaming jobs equal their batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators import cleaning
from orderlens.operators.delivery import with_delivery_metrics
from orderlens.schemas import RAW_SCHEMAS
from orderlens.plans.layout import write_buckets
from orderlens.session import new_run_dir
from orderlens.sources import csv
from orderlens.sources.raw import read_raw
from orderlens.sources.tables import hadoop_fs, list_files
from orderlens.streaming import jobs
from tests.helpers import assert_same_rows


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up review texts with the awkward characters real exports carry.
    rows = [("r1", "o1", 5, None, "line one\r\nline two", "2018-01-01 00:00:00", "x"),
            ("r2", "o2", 1, "  spaced  ", 'say "hi"', "2018-01-02", None),
            ("r3", "o3", None, "", "emoji 😀 and ção", None, "y"),
            ("r4", "o4", 3, "NA", "null", "N/A", "NaN")]
    source = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_reviews"])
    run = new_run_dir(spark, "test-csv")
    csv.write_csv(source.select(*reversed(source.columns)).repartition(2), f"{run}/export")
    back = csv.read_csv_typed(spark, f"{run}/export", RAW_SCHEMAS["raw_order_reviews"])
    expected = [r[:3] + tuple(None if v in ("NA", "N/A", "NaN", "null") else v for v in r[3:])
                for r in rows]
    assert back.columns == source.columns
    assert_same_rows(back.collect(), expected, "csv")


def test_large_csv_file_is_read_by_many_tasks(spark, monkeypatch):
    # Made-up texts whose line breaks, quotes and commas stand at every place of a block.
    texts = ['a\n"b",\n\nc', None, "", 'x\r\n""', "plain, text", "\n" * 700, '",\n"']
    source = spark.createDataFrame([(n, texts[n % 7], texts[n % 5], "end") for n in range(300)],
                                   "n int, a string, b string, c string")
    run = new_run_dir(spark, "test-large")
    csv.write_csv(source.coalesce(1), f"{run}/export")
    monkeypatch.setattr(csv, "BLOCK_BYTES", 5000)
    back = csv.read_csv_typed(spark, f"{run}/export", source.schema)
    assert back.select(F.spark_partition_id()).distinct().count() > 2
    assert_same_rows(back.collect(), source.collect(), "large file")


def test_large_csv_file_with_other_line_ends_and_bare_quotes(spark, monkeypatch, tmp_path):
    # A made-up file as other programs write them.
    lines = ['{n},5" pipe,x', '{n},"a\r\nb, ""q""",', "", '{n}, "k",m"', "{n},short"]
    text = "\r\n".join(["n,a,b", *[lines[n % 5].format(n=n) for n in range(400)]]) + "\r\n"
    (tmp_path / "other.csv").write_bytes(text.encode())
    whole = csv.read_csv_strings(spark, str(tmp_path / "other.csv")).collect()
    monkeypatch.setattr(csv, "BLOCK_BYTES", 1000)
    assert len(whole) == 320
    assert_same_rows(csv.read_csv_strings(spark, str(tmp_path / "other.csv")).collect(), whole, "other line ends")


def test_csv_folder_load_reads_only_csv_files(spark, small_dir):
    run = new_run_dir(spark, "test-folder")
    folder = f"{run}/landing"
    csv.write_csv(read_raw(spark, small_dir, "raw_sellers").coalesce(1), f"{run}/w")
    part = [n for n in list_files(spark, f"{run}/w") if n.endswith(".csv")][0]
    fs, _ = hadoop_fs(spark, folder)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))
    fs.rename(jvm.org.apache.hadoop.fs.Path(f"{run}/w/{part}"),
              jvm.org.apache.hadoop.fs.Path(f"{folder}/raw_sellers.csv"))
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/notes.txt"), True).close()
    got = [tuple(r) for r in csv.load_csv_folder(spark, folder).collect()]
    assert got == [("raw_sellers", read_raw(spark, small_dir, "raw_sellers").count(), 4)]
    assert spark.table("raw_sellers").count() == got[0][1]


def _arrive(spark, df, run, files=4):
    df.repartition(files).write.parquet(f"{run}/feed")
    names = sorted(n for n in list_files(spark, f"{run}/feed") if n.endswith(".parquet"))
    fs, _ = hadoop_fs(spark, run)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{run}/landing"))

    def move(batch):
        for n in batch:
            fs.rename(jvm.org.apache.hadoop.fs.Path(f"{run}/feed/{n}"),
                      jvm.org.apache.hadoop.fs.Path(f"{run}/landing/{n}"))
    return names, move


def test_orders_stream_with_restart_equals_batch(spark, odd_dir):
    raw = read_raw(spark, odd_dir, "raw_orders")
    run = new_run_dir(spark, "test-stream")
    names, move = _arrive(spark, raw, run)
    landing = f"{run}/landing"
    for batch in (names[:2], names[2:]):
        move(batch)
        jobs.ingest_orders(spark, landing, f"{run}/staged", f"{run}/ck1", 1)
        jobs.order_status_counts(spark, landing, f"{run}/counts", f"{run}/ck2", 1)
        jobs.late_delivery_alerts(spark, landing, f"{run}/alerts", f"{run}/ck3", 1)
    clean = cleaning.clean_orders(raw)
    assert_same_rows(jobs.read_appended(spark, f"{run}/staged").collect(), clean.collect(),
                     "ingest")
    metrics = with_delivery_metrics(clean)
    expected = metrics.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"),
                               "clean_order_status").agg(F.count(F.lit(1)).alias("orders"))
    got = jobs.latest_groups(spark, f"{run}/counts")
    assert_same_rows(got.collect(), expected.collect(), "counts")
    alerts = metrics.filter("is_late = 1").select(*jobs.ALERT_COLUMNS)
    assert_same_rows(jobs.read_appended(spark, f"{run}/alerts").collect(), alerts.collect(),
                     "alerts")


def test_items_and_reviews_streams_with_restart_equal_batch(spark, odd_dir):
    orders = cleaning.clean_orders(read_raw(spark, odd_dir, "raw_orders"))
    raw_items, raw_reviews = (read_raw(spark, odd_dir, f"raw_order_{name}") for name in ("items", "reviews"))
    run = new_run_dir(spark, "test-items")
    item_names, move_items = _arrive(spark, raw_items, f"{run}/items")
    review_names, move_reviews = _arrive(spark, raw_reviews, f"{run}/reviews")
    for part in (slice(0, 2), slice(2, None)):
        move_items(item_names[part])
        jobs.item_daily_revenue(spark, f"{run}/items/landing", orders, f"{run}/revenue", f"{run}/ck1", 1)
        move_reviews(review_names[part])
        jobs.review_daily_scores(spark, f"{run}/reviews/landing", f"{run}/scores", f"{run}/ck2", 1)
    # A replay of a batch leaves a second finished attempt, which must not count.
    batches = jobs.finished_batches(spark, f"{run}/revenue")
    jobs.write_attempt(spark.read.parquet(batches[0]), f"{run}/revenue", 0)

    sold = cleaning.clean_order_items(raw_items).join(orders, "order_id")
    revenue = sold.groupBy(F.to_date("order_purchase_timestamp")).agg(
        F.count(F.lit(1)), F.sum(F.col("price") + F.col("freight_value")))
    assert_same_rows(jobs.daily_revenue(spark, f"{run}/revenue").collect(), revenue.collect(), "revenue")
    scores = cleaning.clean_order_reviews(raw_reviews).groupBy(F.to_date("review_creation_date")).agg(
        F.count(F.lit(1)), F.avg("review_score"), F.count_if(F.col("review_score") <= 2))
    assert_same_rows(jobs.latest_groups(spark, f"{run}/scores").collect(), scores.collect(), "scores")


def test_item_batches_leave_bucketed_orders_in_place(spark, small_dir):
    run = new_run_dir(spark, "test-buckets")
    orders = cleaning.clean_orders(read_raw(spark, small_dir, "raw_orders"))
    stored = write_buckets(orders, f"{run}/orders", f"orders_{run[-12:]}", "order_id", 6)
    items = cleaning.clean_order_items(read_raw(spark, small_dir, "raw_order_items"))
    # Without broadcasts, as with orders that are too many for them.
    joined = jobs.sold_orders(items, 6).join(stored.hint("merge"), "order_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    names, move = _arrive(spark, read_raw(spark, small_dir, "raw_order_items"), f"{run}/items")
    move(names)
    for name, table, buckets in (("plain", orders, None), ("dealt", stored, 6)):
        jobs.item_daily_revenue(spark, f"{run}/items/landing", table, f"{run}/{name}", f"{run}/ck-{name}", buckets=buckets)
    assert_same_rows(jobs.daily_revenue(spark, f"{run}/dealt").collect(), jobs.daily_revenue(spark, f"{run}/plain").collect())


def test_csv_scan_typed_or_inferred(spark, small_dir):
    run = new_run_dir(spark, "test-scan")
    payments = read_raw(spark, small_dir, "raw_order_payments")
    csv.write_csv(payments, f"{run}/export")
    typed = csv.csv_scan(spark, f"{run}/export", RAW_SCHEMAS["raw_order_payments"])
    assert typed.schema == RAW_SCHEMAS["raw_order_payments"]
    assert_same_rows(typed.collect(), payments.collect(), "typed")
    inferred = csv.csv_scan(spark, f"{run}/export")
    assert dict(inferred.dtypes)["payment_installments"] == "int"
    assert inferred.count() == payments.count()
