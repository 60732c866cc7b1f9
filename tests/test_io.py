"""Readers and sinks: CSV binding by name, lake reads, catalog tables and publish targets."""

import gzip
import os

import pytest

from riskpair.sources.readers import MissingColumnError, header_groups, read_lake, read_messages, read_transactions
from tests.helpers import rows_of

# Made-up messages for the test: quotes, commas, line breaks, padding, Unicode.
ODD_MESSAGES = [
    ("u1", "m1", 'He said "wire it", then left'),
    ("u1", "m2", "line one\nline two\r\nthree"),
    ("u2", "m3", ""),
    ("u2", "m4", None),
    (" u3 ", "m5", "  padded  "),
    ("007", "m6", "emoji 🚀 and 中文, ÜRGENT"),
    ("u4", None, "\ttab"),
]


def _csv(spark, rows, schema, folder, order):
    df = spark.createDataFrame(rows, schema).select(*order)
    df.coalesce(2).write.options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                                 ignoreTrailingWhiteSpace="false").csv(folder)
    return folder


def test_messages_csv_round_trip(spark, scratch):
    schema = "user_id string, message_id string, message_text string"
    path = _csv(spark, [r + ("x",) for r in ODD_MESSAGES], schema + ", extra string",
                f"{scratch}/m", ["message_text", "extra", "message_id", "user_id"])
    got = read_messages(spark, path)
    assert got.columns == ["user_id", "message_id", "message_text"]
    assert rows_of(got) == rows_of(spark.createDataFrame(ODD_MESSAGES, schema))


def test_transactions_csv_keep_text(spark, scratch):
    rows = [("007", "t1", " 12.00 ", "TRUE"), ("u1", "t2", "", "false"), ("u1", None, None, " true"),
            ("u2", "t3", "1,200.00", "yes")]
    schema = "user_id string, transaction_id string, amount string, is_new_recipient string"
    path = _csv(spark, rows, schema, f"{scratch}/t", ["amount", "is_new_recipient", "user_id", "transaction_id"])
    got = read_transactions(spark, path)
    assert rows_of(got) == rows_of(spark.createDataFrame(rows, schema))


def test_missing_column_fails(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/x.csv", "w") as fh:
        fh.write("user_id,transaction_id,amount\nu1,t1,5\n")
    with pytest.raises(MissingColumnError):
        read_transactions(spark, f"{scratch}/bad")


def test_each_file_has_its_own_column_order(spark, scratch):
    os.makedirs(f"{scratch}/mixed")
    files = {
        "a.csv": 'user_id,transaction_id,amount,is_new_recipient\nu1,t1,5,true\n',
        "b.csv": 'amount,"a ""note"",\nof two lines",is_new_recipient,transaction_id,user_id\n6,"x\ny",false,t2,u2\n,,,t3,""\n',
        "c.csv": 'user_id,transaction_id,amount,is_new_recipient\r\nu4,t4,7,\r\n',
        "d.csv": "",
    }
    for name, text in files.items():
        with open(f"{scratch}/mixed/{name}", "w", newline="") as fh:
            fh.write(text)
    with gzip.open(f"{scratch}/mixed/e.csv.gz", "wt") as fh:
        fh.write("is_new_recipient,amount,transaction_id,user_id\nyes,8,t5,ü5\n")
    assert sorted(map(len, header_groups(spark, f"{scratch}/mixed").values())) == [1, 1, 2]
    rows = [("u1", "t1", "5", "true"), ("u2", "t2", "6", "false"), ("", "t3", None, None), ("u4", "t4", "7", None), ("ü5", "t5", "8", "yes")]
    assert sorted(tuple(r) for r in read_transactions(spark, f"{scratch}/mixed").collect()) == sorted(rows)
    with open(f"{scratch}/mixed/f.csv", "w") as fh:
        fh.write("user_id,transaction_id,amount\nu6,t6,5\n")
    with pytest.raises(MissingColumnError, match="f.csv"):
        read_transactions(spark, f"{scratch}/mixed")


def test_read_lake_selects_and_casts(spark, scratch):
    df = spark.createDataFrame([("u1", "t1", 12.5, True, "x")],
                               "user_id string, transaction_id string, amount double, is_new_recipient boolean, z string")
    df.write.parquet(f"{scratch}/lake/tx")
    got = read_lake(spark, f"{scratch}/lake", "tx")
    assert got.columns == ["user_id", "transaction_id", "amount", "is_new_recipient"]
    assert [tuple(r) for r in got.collect()] == [("u1", "t1", "12.5", "true")]
