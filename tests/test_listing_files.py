"""Loading a landing folder again reads only what is new."""

from __future__ import annotations

import datetime as dt
import json

from lakesmith.plans.listing_files_job import USA_COLUMNS, load_folder
from lakesmith.plans.listings_job import ListingTables
from lakesmith.workspace import Workspace


def put_csv(path, *ids):
    """A made-up feed file with one listing per ID."""
    rows = [f"{i},Ann,House,Austin,TX,USA,3,2,1500,{1000 + i},2024-01-05,Active,,,2024-01-06" for i in ids]
    path.write_text("\n".join([",".join(USA_COLUMNS), *rows]) + "\n")


def test_a_second_load_reads_only_new_and_changed_files(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    put_csv(folder / "a.csv", 1, 2)
    put_csv(folder / "b.csv", 3)
    put_csv(folder / "gone.csv", 9)
    (folder / "c.json").write_text(json.dumps([{"listing_id": "E1", "city": "Rome", "asking_price": 5.0}]))
    ws = Workspace(str(tmp_path / "tables"))

    def load(day):
        got = load_folder(spark, str(folder), ws, f"run-{day}", dt.datetime(2024, 2, day, tzinfo=dt.timezone.utc)).collect()
        return {r.path: r.rows_read for r in got}

    def staged():
        rows = spark.read.parquet(ws.table("staging", "listings_csv"))
        return {tuple(sorted(r.ids)) for r in rows.groupBy("load").agg({"ListingID": "collect_list"}).toDF("load", "ids").collect()}

    assert load(1) == {"a.csv": 2, "b.csv": 1, "gone.csv": 1, "c.json": 1}
    assert staged() == {("1", "2", "3", "9")}
    put_csv(folder / "b.csv", 3, 4)
    put_csv(folder / "d.csv", 5)
    (folder / "gone.csv").unlink()
    assert load(2) == {"a.csv": 2, "b.csv": 2, "c.json": 1, "d.csv": 1}
    assert staged() == {("1", "2", "3", "9"), ("3", "4", "5")}
    bronze = spark.read.parquet(ListingTables.in_workspace(ws).bronze)
    assert sorted(r.ListingID for r in bronze.select("ListingID").collect()) == ["1", "2", "3", "4", "5", "E1"]
    assert load(3) == load(2)
    assert staged() == {("1", "2", "3", "9"), ("3", "4", "5")}
