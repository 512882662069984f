"""Landing and silver layouts on small hand-built feeds."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starling.plans import ingest
from starling.sources.tables import SchemaMismatch
from tests.test_streams import ARROW_SCHEMA, _at, _row, _write


def test_landing_refuses_columns_of_the_wrong_type(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    bad = pa.schema([f if f.name != "Revenue" else pa.field("Revenue", pa.string()) for f in ARROW_SCHEMA])
    row = _row("BR1", "12", "DT20230101", _at(2023, 1, 1))
    pq.write_table(pa.table([[v] for v in row], schema=bad), folder / "carsales_raw.parquet")
    with pytest.raises(Exception):
        ingest.land_to_staging(spark, str(folder)).collect()


@pytest.mark.parametrize("fault", ["missing", "renamed", "narrower"])
@pytest.mark.parametrize("alone", [True, False])
def test_landing_checks_every_file(spark, tmp_path, fault, alone):
    files = tmp_path / "tables" / "carsales_raw.parquet"
    _write(files, "a.parquet", [_row("BR1", 12, "DT20230101", _at(2023, 1, 1))])
    good = pq.read_table(files / "a.parquet")
    at = good.schema.get_field_index("Revenue" if fault == "narrower" else "DealerName")
    if fault == "missing":
        bad = good.remove_column(at)
    elif fault == "renamed":
        bad = good.rename_columns([c if i != at else "Dealer" for i, c in enumerate(good.column_names)])
    else:
        bad = good.set_column(at, "Revenue", good["Revenue"].cast(pa.int32()))
    pq.write_table(bad, files / ("a.parquet" if alone else "b.parquet"))
    with pytest.raises(SchemaMismatch):
        ingest.land_to_staging(spark, str(tmp_path / "tables"))


def test_landing_keeps_every_value(spark, tmp_path):
    folder = tmp_path / "tables"
    rows = [_row(" br1", 5, "DT2022-11-2", _at(2023, 1, 1)), _row(" br1", 5, "DT2022-11-2", _at(2023, 1, 1)), _row(None, None, None, _at(2023, 1, 2))]
    _write(folder, "carsales_raw.parquet", rows)
    got = sorted((tuple(r) for r in ingest.land_to_staging(spark, str(folder)).collect()), key=str)
    assert [r[:8] for r in got] == sorted([r[:8] for r in rows], key=str)


def test_month_partitions_replace_only_months_present(spark, tmp_path):
    out = str(tmp_path / "silver")
    first, second = tmp_path / "first", tmp_path / "second"
    _write(first, "carsales_raw.parquet", [_row("B", 1, "DT20230105", _at(2023, 1, 5)), _row("B", 2, "DT20230210", _at(2023, 2, 10)), _row("B", 3, "DT", _at(2023, 2, 10))])
    _write(second, "carsales_raw.parquet", [_row("B", 9, "DT20230211", _at(2023, 2, 11))])
    ingest.silver_by_month(spark, str(first), out)
    ingest.silver_by_month(spark, str(second), out)
    silver = spark.read.parquet(out)
    by_month = sorted((r.sale_month, r.Revenue) for r in silver.collect())
    # February is replaced by the second run; January and 'unknown' stay.
    assert by_month == [("DT202301", 1), ("DT202302", 9), ("unknown", 3)]
    assert [r.Revenue for r in spark.read.parquet(out).where("sale_month = 'DT202301'").collect()] == [1]


def test_advance_mark_records_the_increment_top(spark, sf01):
    from tests.conftest import duck_for

    rows = ingest.advance_mark(spark, sf01).collect()
    assert len(rows) == 1
    expected = duck_for(sf01).sql(
        "WITH m AS (SELECT max(last_load) AS m FROM watermarks WHERE source_name = 'carsales_raw' AND status = 'succeeded') "
        "SELECT coalesce(max(Date_ID), (SELECT m FROM m)) FROM carsales_raw WHERE Date_ID > (SELECT m FROM m)"
    ).fetchall()[0][0]
    r = rows[0]
    assert (r.source_name, r.last_load, r.status) == ("carsales_raw", expected, "succeeded")
    assert list(r.asDict()) == ["source_name", "last_load", "status", "updated_at"]
