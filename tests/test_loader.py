"""Publishing and loading: all-or-nothing, idempotent, restartable."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ordermart import jobs
from ordermart.schema import RAW_COLUMNS
from ordermart.session import Files, new_run_folder
from ordermart.sources.csv_folder import delivered_files, store_files

HEADER = ",".join(RAW_COLUMNS)


def record(i: int) -> str:
    # Made-up order record number i.
    return f'{i},Name {i},p,e{i}@example.test,{i},2024-01-05,1.00,"[{{""product_id"":""A"",""product_name"":""a"",""quantity"":1,""price"":1}}]"'


def snapshot(*ids: int) -> bytes:
    return ("\n".join([HEADER] + [record(i) for i in ids]) + "\n").encode()


def files_df(spark, items: list[tuple[str, bytes]]):
    base = dt.datetime(2024, 1, 1)
    rows = [(n, base + dt.timedelta(days=k), bytearray(b)) for k, (n, b) in enumerate(items)]
    return spark.createDataFrame(rows, "file_name string, delivered_at timestamp, content binary")


def test_jobs_on_delivered_files(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    published = sorted(tuple(r) for r in jobs.snapshot_publish(spark, folder).collect())
    restarted = sorted(tuple(r) for r in jobs.snapshot_load_restart(spark, folder).collect())
    assert published == restarted
    report = jobs.snapshot_load(spark, folder).collect()
    valid = [r for r in report if r.valid]
    assert all(r.published and r.rows_loaded == r.source_rows for r in valid)
    assert len(published) == max(valid, key=lambda r: r.file_name).source_rows


def test_csv_files_of_a_folder(spark):
    folder, files = new_run_folder(spark, "tests"), Files(spark)
    # Made-up names with characters that paths treat specially.
    names = ["_first 100%+é.csv", ".second/=x.csv", "third.csv"]
    for _ in range(2):  # as when tasks are repeated
        store_files(files_df(spark, [(name, snapshot(day)) for day, name in enumerate(names)]), folder)
    store_files(files_df(spark, [("_first 100%+é.csv", snapshot(0))]), f"file://{folder}")
    assert len(files.list_names(folder)) == 3
    got = {r.file_name: (r.delivered_at, bytes(r.content)) for r in delivered_files(spark, folder).collect()}
    assert {k: v[1] for k, v in got.items()} == {n: snapshot(i) for i, n in enumerate(names)}
    assert sorted(got, key=lambda n: got[n][0]) == names
    assert [r.order_id for r in jobs.load_csv_folder(spark, folder).collect()] == ["2"]
    files.write_bytes(f"{folder}/plain.csv", snapshot(9))  # modified now, so delivered last
    assert [r.order_id for r in jobs.load_csv_folder(spark, folder).collect()] == ["9"]


def test_a_folder_without_files_gives_no_rows(spark):
    folder = new_run_folder(spark, "tests")
    store_files(files_df(spark, [("a.csv", b"")]).limit(0), folder)
    assert jobs.load_csv_folder(spark, folder).count() == 0
