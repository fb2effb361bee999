import datetime
import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from lapsewatch.plans import io_jobs, feature_jobs, order_jobs, stream_jobs
from lapsewatch.sources import csv_io, json_records
from lapsewatch.sources.schemas import CUSTOMER_FEATURES, ORDER_REVIEWS, PURCHASES
from lapsewatch.sources.tables import read_raw_tables
from lapsewatch.streaming import incremental

from conftest import assert_same_rows, duck_for


def test_review_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up review rows with awkward text: CR/LF inside quotes, padding, quotes, emoji.
    rows = [("r1", "o1", 5.0, "  padded title ", "line one\r\nline two\n\"quoted\", comma 😀 é",
             datetime.datetime(2023, 1, 1), datetime.datetime(2023, 1, 2, 3, 4, 5)),
            ("r2", "o2", None, "", None, datetime.datetime(2023, 1, 1), None),
            ("r3", "o3", 3.0, "NA", "\n", datetime.datetime(2023, 1, 1), datetime.datetime(2023, 1, 2, 3, 4, 5))]
    df = spark.createDataFrame(rows, ORDER_REVIEWS)
    csv_io.write_csv_table(df, str(tmp_path / "x"), timestamp_format="yyyy-MM-dd HH:mm:ss")
    back = csv_io.read_csv_table(spark, str(tmp_path / "x"), ORDER_REVIEWS).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_csv_keeps_quoted_tokens_apart_from_missing_ones(spark, tmp_path):
    # A made-up export with CRLF line ends, columns in another order, and blocks far smaller than a record.
    (tmp_path / "a.csv").write_bytes(b'"n","text","day"\r\n1,"NA",2023-01-02 03:04:05\r\nNA,NA,NA\r\n,"",\r\n'
                                     b'-2,"' + b'one ""two"",\r\n\r\n' * 40 + b'",2023-01-02 03:04:05.000006\r\n\r\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = csv_io.read_csv_table(spark, str(tmp_path / "a.csv"), StructType.fromDDL("text string, n int, day timestamp_ntz")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    moment = datetime.datetime(2023, 1, 2, 3, 4, 5)
    want = [("NA", 1, moment), (None, None, None), ("", None, None), ('one "two",\r\n\r\n' * 40, -2, moment.replace(microsecond=6))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_order_master_of_csv_exports_equals_that_of_the_tables(spark, data_root, tmp_path):
    for folder in ("sf0.001", "odd"):
        tables = read_raw_tables(spark, f"{data_root}/{folder}")
        for name, table in tables.items():
            csv_io.write_csv_table(table.repartition(3), f"{tmp_path}/{folder}/{name}.csv")
        got = order_jobs.csv_order_master(spark, f"{tmp_path}/{folder}", f"{tmp_path}/{folder}-typed")
        for name, table in read_raw_tables(spark, f"{tmp_path}/{folder}-typed").items():
            assert table.exceptAll(tables[name]).isEmpty() and table.count() == tables[name].count()
        want = order_jobs.order_master(spark, f"{data_root}/{folder}")
        assert got.schema.simpleString() == want.schema.simpleString()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_features_csv_round_trip_is_exact(spark, sf0001, tmp_path):
    feats = feature_jobs.load_features(spark, sf0001)
    back = io_jobs.features_file_roundtrip(spark, sf0001, str(tmp_path / "f"))
    assert back.count() == feats.count()
    assert back.exceptAll(feats).count() == 0 and feats.exceptAll(back).count() == 0


def test_json_records_decode_to_the_row(spark, sf0001):
    feats = feature_jobs.load_features(spark, sf0001)
    rec = io_jobs.feature_json_records(spark, sf0001)
    one = json.loads(rec.first().record)
    assert set(one) == set(CUSTOMER_FEATURES.fieldNames())
    decoded = rec.select(json_records.from_json_record("record", CUSTOMER_FEATURES).alias("r")).select("r.*")
    assert decoded.exceptAll(feats).count() == 0 and feats.exceptAll(decoded).count() == 0


def _write_purchases(spark, folder, pdf):
    folder.mkdir(parents=True)
    pq.write_table(pa.Table.from_pandas(pdf, preserve_index=False), str(folder / "purchases.parquet"))


def test_status_stream_restarts_without_double_counting(spark, sf0001, tmp_path):
    src = spark.read.schema(PURCHASES).parquet(f"{sf0001}/purchases.parquet").toPandas()
    half = len(src) // 2
    _write_purchases(spark, tmp_path / "src" / "a", src.iloc[:half])
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    stream_jobs.streaming_status_counts(spark, str(tmp_path / "src"), store, ckpt).collect()
    # New file arrives; the stream resumes from its checkpoint.
    _write_purchases(spark, tmp_path / "src" / "b", src.iloc[half:])
    stream_jobs.streaming_status_counts(spark, str(tmp_path / "src"), store, ckpt).collect()
    # A restart with nothing new changes nothing.
    out = stream_jobs.streaming_status_counts(spark, str(tmp_path / "src"), store, ckpt)
    assert_same_rows(out, duck_for(sf0001), stream_jobs.STREAMING_STATUS_COUNTS_SQL)


def test_files_that_wait_together_are_merged_together(spark, sf0001, tmp_path):
    for name, table in read_raw_tables(spark, sf0001, incremental.ORDER_TABLES).items():
        table.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    store = str(tmp_path / "s")
    got = stream_jobs.streaming_order_master(spark, str(tmp_path), store)
    assert incremental.OrderStore(spark, store).last_batch() == 0
    want = order_jobs.order_master(spark, sf0001)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_streamed_master_and_features_equal_batch(spark, sf0001, tmp_path):
    store = str(tmp_path / "s")
    master = stream_jobs.streaming_order_master(spark, sf0001, store, f"{store}/ckpt")
    con = duck_for(sf0001)
    from lapsewatch.plans.feature_jobs import CUSTOMER_FEATURES_SQL
    from lapsewatch.plans.order_jobs import ORDER_MASTER_SQL
    assert_same_rows(master, con, ORDER_MASTER_SQL)
    assert_same_rows(incremental.read_features(spark, store), con, CUSTOMER_FEATURES_SQL)
