"""A landing folder with files of different types, damage and origin. All files are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sluice.operators.contracts import POS
from sluice.plans import build
from tests.test_merges import sale


def put(folder: Path, name: str, rows: list[dict], turn: bool = False, **columns) -> Path:
    """Write sales as one file, with its columns in another order if asked, and some columns in other types."""
    table = pa.Table.from_pylist(rows)
    for column, kind in columns.items():
        table = table.set_column(table.column_names.index(column), column, table[column].cast(kind))
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.select(table.column_names[::-1]) if turn else table, path)
    return path


def test_a_folder_is_loaded_file_by_file(spark, tmp_path):
    folder, day = tmp_path / "a folder+", "pos_transactions/ingest_date=2025-11-04"
    sales = [sale(f"t{i}", "2025-11-04") for i in range(5)]
    put(folder, f"raw/{day}/whole.parquet", sales)
    put(folder, f"raw/{day}/text.parquet", [*sales[:2], sales[2] | {"txn_line_no": -(2**40)}, sales[3] | {"quantity_units": "many"}], True, txn_line_no=pa.string())
    put(folder, f"{day}/small numbers.parquet", [s | {"quantity_units": 2, "note": 1.5} for s in sales], txn_line_no=pa.int32(), quantity_units=pa.int16())
    put(folder, f"raw/{day}/short.parquet", [{"txn_id": "t", "Txn": 1}])
    put(folder, f"raw/{day}/twice.parquet", [{"txn_id": "t", "TXN_ID": "t"}])
    broken = put(folder, f"raw/{day}/broken.parquet", sales)
    content = broken.read_bytes()
    footer = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    broken.write_bytes(content[:4] + bytes(footer - 4) + content[footer:])
    (folder / f"raw/{day}/empty.parquet").touch()
    (folder / f"raw/{day}/cut.parquet").write_bytes(content[:99])
    (folder / f"raw/{day}/_unfinished").write_bytes(content)
    put(folder, "raw/other_feed/ingest_date=2025-11-04/a.parquet", sales)

    out = str(tmp_path / "out")
    run = build.ingest_folder(spark, str(folder), out)
    found = {r.source_file.rsplit("/")[-1]: r for r in build.file_audit(spark, out, run).collect()}
    assert {name.split(".")[0]: (r.observed_rows, r.accepted_rows) for name, r in found.items() if r.status == "OK"} == {"whole": (5, 5), "text": (4, 3), "small numbers": (5, 5)}
    assert {name.split(".")[0] for name, r in found.items() if r.schema_version == "unknown"} == {"twice", "empty", "cut"} and len(found) == 8
    assert found["short.parquet"].extra_columns == ["Txn"] and "outlet_code" in found["short.parquet"].missing_columns
    assert found["broken.parquet"].bytes == len(content) and found["small numbers.parquet"].extra_columns == ["note"]

    raw = spark.read.parquet(f"{out}/runs/{run}/raw/{POS.name}")
    text = raw.where("landing_file like '%/text.parquet'").orderBy("landing_row").collect()
    assert [(r.landing_row, r.txn_id, r.txn_line_no) for r in text] == [(1, "t0", 1), (2, "t1", 1), (3, "t2", -(2**40))]
    assert {r.ingest_date for r in text} == {dt.date(2025, 11, 4)}
    # A redelivery in other types is a copy of the same sale.
    same = raw.where("txn_id = 't0' and landing_file not like '%small%'")
    assert (same.count(), same.select("payload_hash").distinct().count()) == (2, 1)
    # The other five feeds have no file.
    assert build.latest_status(spark, out) == (run, build.FAILED)
