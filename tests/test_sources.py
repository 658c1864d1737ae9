"""Round trips through real CSV, JSON, Parquet and a file listing."""

from __future__ import annotations

import json
import os
import tempfile

from lakesmith.operators.conform import cast_columns, drop_columns, pad_columns, rename_columns, union_sources
from lakesmith.sources.files import list_files, read_csv, read_json, read_parquet


def test_csv_binds_by_position_and_keeps_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('id,price,note\n1,"$450,000","said ""hi"""\n2,3.0,\n')
    df = read_csv(spark, folder, ["ListingID", "ListingPrice", "Notes"], escape='"')
    rows = sorted(df.collect())
    assert rows[0].ListingPrice == "$450,000" and rows[0].Notes == 'said "hi"'
    assert rows[1].ListingPrice == "3.0" and rows[1].Notes is None


def test_json_array_of_objects(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "e.json"), "w") as f:
        json.dump([{"listing_id": "E1", "area_sqm": 100.0}, {"listing_id": "E2"}], f)
    df = read_json(spark, folder, "listing_id string, area_sqm double")
    assert sorted((r.listing_id, r.area_sqm) for r in df.collect()) == [("E1", 100.0), ("E2", None)]


def test_parquet_files_of_differing_types_become_one_table(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    values = {"int": "7", "double": "1.5", "string": "'2.25'", "decimal(12,2)": "3.10"}
    for i, (kind, value) in enumerate(values.items()):
        extra = "'v' as note" if i else "1 as other"
        spark.sql(f"select cast({value} as {kind}) as WeightKG, {extra}").write.parquet(f"{folder}/{i}")
    spark.sql("select 'heavy' as WeightKG, 'v' as note").write.parquet(f"{folder}/9")
    rows, types = read_parquet(spark, [f"{folder}/{i}" for i in (0, 1, 2, 3, 9)], "WeightKG double, note string")
    assert sorted((r.WeightKG or 0, r.note or "") for r in rows.collect()) == [(0, "v"), (1.5, "v"), (2.25, "v"), (3.1, "v"), (7, "")]
    found = {(r.column_name, r.data_type): r.files for r in types.collect()}
    assert found[("WeightKG", "string")] == 2 and found[("WeightKG", "int")] == 1 and found[("note", None)] == 1
    assert read_parquet(spark, [], "WeightKG double")[0].count() == 0


def test_list_files_reads_metadata_only(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    for name, body in (("a.csv", "x"), ("b.json", "[]"), ("_hidden.csv", "y"), ("empty.txt", "")):
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    files = list_files(spark, folder)
    names = sorted(os.path.basename(r.path) for r in files.collect())
    # Spark's lister skips names starting with '_' and zero-byte files.
    assert names == ["a.csv", "b.json"]
    assert files.columns == ["path", "modificationTime", "length"]


def test_conform_helpers(spark):
    a = spark.createDataFrame([("1", "x")], "listing_id string, extra string")
    b = spark.createDataFrame([("2", 3)], "ListingID string, Bedrooms int")
    a2 = pad_columns(drop_columns(rename_columns(a, {"listing_id": "ListingID", "gone": "X"}), ["extra"]),
                     {"Bedrooms": "int"})
    both = union_sources([cast_columns(a2, {"Bedrooms": "int"}), b])
    assert sorted(tuple(r) for r in both.collect()) == [("1", None), ("2", 3)]
