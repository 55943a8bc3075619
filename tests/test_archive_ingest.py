"""Daily archives: typed rows, malformed lines, damaged archives and reloads. All archives are made up."""

from __future__ import annotations

import datetime
import zipfile

from pyspark.sql import types as T

from quayside.plans.ingest import ArchiveTable

SCHEMA = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("name", T.StringType())])


def write(folder, day, text):
    with zipfile.ZipFile(folder / f"{day}.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("rows.tsv", text)


def test_archives_load_by_day(spark, tmp_path):
    archives = tmp_path / "archives"
    archives.mkdir()
    day = lambda n: datetime.date(2024, 1, n)
    write(archives, "20240101", '1\t "a"\\ \nx\t\r\n\n2\n3\tb\tmore\n1\t "a"\\ \n')
    write(archives, "20240102", "4\tc\n" * 2000)
    write(archives, "20240103", "")
    table = ArchiveTable(spark, str(tmp_path / "table"), SCHEMA)
    outcome = lambda: {r.load_day: (r.rows, r.malformed, r.error and r.error.split(":")[0]) for r in table.load(str(archives)).collect()}
    rows = lambda: sorted(map(tuple, table.read().where("load_day <> '2024-01-02'").collect()), key=repr)
    malformed = lambda: sorted(r.line for r in table.malformed().collect())
    first = [(day(1), 1, ' "a"\\ ')] * 2 + [(day(1), None, "\r")]
    assert outcome() == {day(1): (3, 3, None), day(2): (2000, 0, None), day(3): (0, 0, None)}
    assert rows() == first and malformed() == ["", "2", "3\tb\tmore"]

    # The second day's archive is damaged in its middle, the first day's is corrected, one is no archive.
    whole = (archives / "20240102.zip").read_bytes()
    (archives / "20240102.zip").write_bytes(whole[:45] + bytes([whole[45] ^ 255]) + whole[46:])
    (archives / "20240104.zip").write_bytes(b"not found")
    write(archives, "20240101", "5\td\n")
    got = outcome()
    assert got[day(1)] == (1, 0, None) and got[day(2)][2] and got[day(4)][2] == "BadZipFile"
    assert rows() == [(day(1), 5, "d")] and malformed() == []
    assert table.read().where("load_day = '2024-01-02'").count() == 2000
