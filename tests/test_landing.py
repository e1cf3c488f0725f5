"""Landing of text and CSV files; all deliveries are made up for the tests."""

from __future__ import annotations

import bz2
import random

from wayline.sources.landing import land_csv, land_text, read_landed


def test_lines_keep_their_numbers_and_text(spark, tmp_path):
    lines = {"2007/a b+c%20.csv": ["x", "", "tail\r", "é, |\x0b", ""], "2008/b.csv": [""], "2008/empty.csv": []}
    for name, values in lines.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.bz2").write_bytes(bz2.compress("".join(v + "\n" for v in values).encode()))
    delivery, table = str(tmp_path / "in"), str(tmp_path / "table")
    expected = sorted((name, i, value) for name, values in lines.items() for i, value in enumerate(values, 1))
    for _ in range(2):
        land_text(spark, delivery, table)
        assert sorted(map(tuple, read_landed(spark, table).collect())) == expected
    (tmp_path / "in" / "2008" / "late.csv.bz2").write_bytes(bz2.compress(b"last line without an end"))
    land_text(spark, delivery, table)
    found = sorted(map(tuple, read_landed(spark, table).collect()))
    assert found == sorted([*expected, ("2008/late.csv", 1, "last line without an end")])


def test_one_large_file_is_read_by_several_tasks(spark, tmp_path):
    rng = random.Random(8)
    values = [f"{i},{rng.getrandbits(600)}" for i in range(30_000)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv.bz2").write_bytes(bz2.compress("".join(v + "\n" for v in values).encode(), 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700k")
    try:
        assert spark.read.option("lineSep", "\n").text(str(tmp_path / "in")).rdd.getNumPartitions() > 3
        land_text(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = read_landed(spark, str(tmp_path / "table")).orderBy("line_no").collect()
    assert [(row.line_no, row.value) for row in found] == list(enumerate(values, 1))


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_text('a,b,c\n 1 ,"x, ""y""",\n1,,007\n1,,007\n')
    (tmp_path / "in" / "two.csv").write_text('c,b\r\n3,"back\\slash"\r\n"",é\r\n')
    table = str(tmp_path / "table")
    for _ in range(2):
        land_csv(spark, str(tmp_path / "in"), table, ["a", "b", "c"])
        found = sorted(map(tuple, read_landed(spark, table).collect()), key=str)
        one = [(" 1 ", 'x, "y"', None, "one.csv"), ("1", None, "007", "one.csv"), ("1", None, "007", "one.csv")]
        two = [(None, "back\\slash", "3", "two.csv"), (None, "é", None, "two.csv")]
        assert found == sorted(one + two, key=str)


def test_records_of_one_large_csv_file_land_from_several_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv").write_text("a,b\n" + "".join(f"{i},{i % 7}\n" for i in range(30_000)))
    settings = {"spark.sql.files.maxPartitionBytes": "50k", "spark.sql.shuffle.partitions": "20"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        land_csv(spark, str(tmp_path / "in"), str(tmp_path / "table"), ["b", "a"])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list((tmp_path / "table" / "data").rglob("part-*.parquet"))) > 1
    found = {(int(row.a), int(row.b)) for row in read_landed(spark, str(tmp_path / "table")).collect()}
    assert found == {(i, i % 7) for i in range(30_000)}
