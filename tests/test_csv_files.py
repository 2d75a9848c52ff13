"""Bulk CSV loading by header name, and keyed batch loads."""

from __future__ import annotations

import pytest

from support import rows_of
from listlens.sources.csv_files import create_source_tables, read_catalog_csv, read_list_csv


def write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text)
    return str(path)


def test_binds_by_header_name_and_keeps_text(spark, tmp_path):
    path = write(tmp_path, "titles.csv",
                 'genre,anime_id,studio\n"Action, Adventure,Comedy",10,North\n'
                 '"Comedy",40,"North, South"\n,60,"Studio ""Nine"""\n" A ,B",70,Kaze Works \n')
    got = sorted(rows_of(read_catalog_csv(spark, path)))
    assert got == [(10, "North", "Action, Adventure,Comedy"), (40, "North, South", "Comedy"),
                   (60, 'Studio "Nine"', None), (70, "Kaze Works ", " A ,B")]


def test_list_rows_in_another_column_order(spark, tmp_path):
    path = write(tmp_path, "lists.csv",
                 "id,age,anime_id,gender,my_score,my_status,user_id\n1,20,10,Male,8,2,1\n2,,20,,,1,\n")
    assert sorted(rows_of(read_list_csv(spark, path))) == [
        (1, 10, 8, 2, 1, "Male", 20), (2, 20, None, 1, None, None, None)]


def test_each_file_of_a_folder_binds_by_its_own_header(spark, tmp_path):
    folder = tmp_path / "some exports+more"
    folder.mkdir()
    write(folder, "a.csv", "id,anime_id,my_score,my_status,user_id,gender,age\n1,10,8,2,1,Male,20\n")
    write(folder, "b.csv", "id,my_score,anime_id,my_status,user_id,gender,age,note\n2,7,30,2,1,Male,20,extra\n")
    assert sorted(rows_of(read_list_csv(spark, str(folder)))) == [
        (1, 10, 8, 2, 1, "Male", 20), (2, 30, 7, 2, 1, "Male", 20)]


@pytest.mark.parametrize("body", ["1,10,7.5,2,1,Male,20\n", ",10,7,2,1,Male,20\n", "1,10, 7,2,1,Male,20\n"])
def test_malformed_rows_fail_the_load(spark, tmp_path, body):
    # Made-up broken rows: a decimal score, an empty key, a blank-padded number.
    path = write(tmp_path, "bad.csv", "id,anime_id,my_score,my_status,user_id,gender,age\n" + body)
    with pytest.raises(Exception):
        read_list_csv(spark, path).collect()


def test_source_tables_are_created_once(spark, tmp_path):
    create_source_tables(spark, "listlens_test", str(tmp_path / "tables"))
    create_source_tables(spark, "listlens_test", str(tmp_path / "tables"))
    assert [f.name for f in spark.table("listlens_test.anime_catalog").schema.fields] == ["anime_id", "studio", "genre"]


def test_only_files_with_long_records_are_read_by_one_task(spark, tmp_path):
    lines = "".join(f'{i},"A ""{i}""","Action, Drama"\n' for i in range(1, 2001))
    (tmp_path / "plain").mkdir()
    (tmp_path / "mixed").mkdir()
    write(tmp_path / "plain", "a.csv", "anime_id,studio,genre\n" + lines)
    write(tmp_path / "mixed", "a.csv", "anime_id,studio,genre\n" + lines)
    write(tmp_path / "mixed", "b.csv", 'anime_id,studio,genre\n5000,"North\nSouth",Drama\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        plain, mixed = (read_catalog_csv(spark, str(tmp_path / name)) for name in ("plain", "mixed"))
        assert plain.rdd.getNumPartitions() > 3
        expected = [(i, f'A "{i}"', "Action, Drama") for i in range(1, 2001)]
        assert sorted(rows_of(plain)) == expected
        assert sorted(rows_of(mixed)) == [*expected, (5000, "North\nSouth", "Drama")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
