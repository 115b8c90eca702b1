"""Text files read so that each non-empty line gives one row."""

import datetime

import pytest

from conflux.errors import ConfigError
from conflux.sources.readers import read_source

ABC = "a string, b string, c string"


def written(folder, name, text):
    (folder / name).write_bytes(text.encode())
    return str(folder / name)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_lines_of_white_space_are_rows(spark, tmp_path):
    path = written(tmp_path, "blank.tsv", "a\tb\tc\n\t\t\n  \n\n\r\n\"x\ty\"\t1\r\n")
    got = read_source(spark, {"type": "csv", "preset": "tsv", "every_line": True, "schema": ABC, "options": {"path": path}})
    assert rows(got) == sorted([("a", "b", "c"), (None,) * 3, ("  ", None, None), ("x\ty", "1", None)], key=repr)


def test_only_the_first_line_of_each_file_is_a_header(spark, tmp_path):
    body = "".join(f"{i},x,\n" for i in range(3000))
    paths = [written(tmp_path, f"{n}.csv", "a,b,c\n" + body + "a,b,c\n") for n in range(3)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # several splits per file
    try:
        got = read_source(spark, {"type": "csv", "every_line": True, "options": {"path": paths, "header": "true"}})
        assert got.columns == ["a", "b", "c"]
        assert got.count() == 3 * 3001
        assert got.where("a = 'a'").count() == 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_dates_are_inferred(spark, tmp_path):
    path = written(tmp_path, "dates.csv", "day,not_day\n2026-01-31,2026-01-31\n,2026-02-30\n")
    got = read_source(spark, {"type": "csv", "every_line": True, "infer": "basic", "options": {"path": path, "header": "true"}})
    assert dict(got.dtypes) == {"day": "date", "not_day": "string"}
    assert {r.day for r in got.collect()} == {datetime.date(2026, 1, 31), None}


def test_other_csv_options_are_refused(spark, tmp_path):
    with pytest.raises(ConfigError, match="nullValue"):
        read_source(spark, {"type": "csv", "every_line": True, "schema": ABC, "options": {"path": str(tmp_path), "nullValue": "-"}})


def test_json_lines_that_are_not_one_object_are_kept_whole(spark, tmp_path):
    bad = ['[{"n":1},{"n":2}]', '{"n":1} more', '{"n":1}{"n":2}', "7", '{"n":', '{"n":1,"n":2}']
    good = ['{"n":1,"mixed":1.50,"DATE":"x 7"}', '{"mixed":"t","part":2.5,"o":{"b":true,"a":[ "q" ]}}', '{"n":null,"part":3}']
    path = written(tmp_path, "lines.json", "\n".join([*bad, "", "  ", *good]) + "\n")
    got = read_source(spark, {"type": "json", "every_line": True, "options": {"path": path}})
    assert got.dtypes == [
        ("DATE", "string"), ("mixed", "string"), ("n", "bigint"), ("o", "struct<a:array<string>,b:boolean>"),
        ("part", "double"), ("_corrupt_record", "string"),
    ]
    found = got.collect()
    assert sorted(r._corrupt_record for r in found if r._corrupt_record is not None) == sorted(bad)
    assert all(r[:5] == (None,) * 5 for r in found if r._corrupt_record is not None)
    kept = [tuple(r)[:5] for r in found if r._corrupt_record is None]
    assert sorted(kept, key=repr) == sorted(
        [("x 7", "1.50", 1, None, None), (None, "t", None, (["q"], True), 2.5), (None, None, None, None, 3.0)], key=repr
    )


def test_a_clean_json_feed_has_the_corrupt_column_too(spark, tmp_path):
    path = written(tmp_path, "clean.json", '{"k":1}\n')
    assert read_source(spark, {"type": "json", "every_line": True, "options": {"path": path}}).columns == ["k", "_corrupt_record"]


def test_a_json_feed_without_objects_has_only_the_corrupt_column(spark, tmp_path):
    path = written(tmp_path, "bad.json", "[1]\n")
    assert rows(read_source(spark, {"type": "json", "every_line": True, "options": {"path": path}})) == [("[1]",)]
