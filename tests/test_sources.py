"""Test CSV extracts, exports and landed files. All data, including the malformed input, is synthetic."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from runrate.errors import RefusedError
from runrate.sources import landed_files
from runrate.sources.csv_files import InvalidExtractError, read_extract
from runrate.sources.exports import Exports, get_exports
from runrate.sources.ingest import ingest_files, read_landed_folder
from runrate.sources.queries import export_customers_csv
from tests.support.compare import collect_lines, collect_rows
from tests.support.plans import largest_task_share
from tests.support.records import customer, customers, landed, write_inputs

EDGE_CASE_FIELDS = (
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
        "back\\slash",
        '\\"',
        "\\N",
        "NA",
        "NULL",
        "#hash",
    ),
    *(
        " ",
        "  padded  ",
        "\t",
        "two\nlines",
        "two\r\nlines",
        "return\r",
        "\r",
        "\n",
        "\r\n",
        "\n\n",
        "nul\0byte",
    ),
    *("\0", "﻿mark", "é", " ", "\u0085", "😀", "long" * 50_000, "customer_id"),
)


@pytest.fixture
def difficult_customers(spark):
    return customers(
        spark,
        *(
            dict.fromkeys(customer(), value)
            for value in (*EDGE_CASE_FIELDS, None, None)
        ),
    )


def test_export_round_trips(warehouse, difficult_customers):
    get_exports(warehouse).write("customers", difficult_customers)
    assert collect_rows(
        get_exports(warehouse).read("customers", difficult_customers.schema)
    ) == collect_rows(difficult_customers)


def test_export_is_readable_as_extract(spark, warehouse, difficult_customers):
    export_dir = get_exports(warehouse).write("customers", difficult_customers)
    assert collect_rows(
        read_extract(spark, export_dir, difficult_customers.columns)
    ) == collect_rows(difficult_customers)


def test_export_is_readable_by_standard_csv_reader(warehouse, difficult_customers):
    export_dir = get_exports(warehouse).write("customers", difficult_customers)
    csv.field_size_limit(10**6)
    record_counts = Counter()
    for path in Path(export_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == difficult_customers.columns
        record_counts.update(tuple(field or None for field in row) for row in rows)
    assert record_counts == Counter(collect_rows(difficult_customers))


def test_export_overwrites_previous_export_at_same_path(spark, tmp_path):
    for name, count in (("First", 3), ("Second", 1)):
        records = [customer(customer_name=name, industry="")] * count
        input_dir = write_inputs(
            tmp_path / name, {"raw_customers": records}, files=count
        )
        exported_df = export_customers_csv(
            spark, input_dir, export_root=str(tmp_path / "out")
        )
    lines_per_file = (
        path.read_text().splitlines()
        for path in (tmp_path / "out" / "customers").rglob("*.csv")
    )
    assert [
        record["customer_name"]
        for lines in lines_per_file
        for record in csv.DictReader(lines)
    ] == ["Second"]
    assert collect_lines(exported_df, "customer_name", "industry") == ["Second | null"]


def test_export_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "customers").mkdir()
    (tmp_path / "customers" / "notes.txt").write_text("keep me")
    with pytest.raises(RefusedError, match="earlier exports"):
        Exports(spark, str(tmp_path)).write("customers", customers(spark, customer()))
    assert (tmp_path / "customers" / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("splittable", [False, True])
@pytest.mark.parametrize(
    "records",
    [
        "a,Acme, Inc,US\nb,B,DE",
        "a,A,US,",
        'a,"Acme,US\nb,B,DE',
        'a,A,"US\nb,B,DE',
        'a,"Acme,US\nb,"B,DE',
    ],
)
def test_rejects_records_that_would_drop_or_shift_fields(
    spark, tmp_path, records, splittable
):
    (tmp_path / "extract.csv").write_text(f"id,name,country\nfirst,F,FR\n{records}\n")
    with pytest.raises(InvalidExtractError, match="malformed|quote"):
        read_extract(
            spark, tmp_path / "extract.csv", ["id", "country"], splittable=splittable
        )


def test_reads_short_records_and_quoted_line_breaks(spark, tmp_path):
    long_name = "line\n" * 500_000
    (tmp_path / "extract.csv").write_text(
        f'id,name,country\na,"x\n""y"", z",US\n\nb\nc,"{long_name}"\nd,D'
    )
    expected = [
        ("a", 'x\n"y", z', "US"),
        ("b", None, None),
        ("c", long_name, None),
        ("d", "D", None),
    ]
    assert (
        collect_rows(
            read_extract(spark, tmp_path / "extract.csv", ["id", "name", "country"])
        )
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_extract_columns_by_name_as_strings(spark, tmp_path, line_end):
    path = tmp_path / "extract.csv"
    path.write_bytes(
        line_end.join(["﻿price,memo,id", "007.50,x,a", ',"y,z",b', ""]).encode()
    )
    assert collect_rows(read_extract(spark, path, ["id", "price"])) == [
        ("a", "007.50"),
        ("b", None),
    ]
    assert collect_rows(
        read_extract(spark, path, ["id", "price"], keep_blanks=True)
    ) == [("a", "007.50"), ("b", "")]


def test_splittable_extract_is_read_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    (tmp_path / "extract.csv").write_text("id\n" + "a\n" * 200)
    extract_df = read_extract(
        session, tmp_path / "extract.csv", ["id"], splittable=True
    )
    assert extract_df.count() == 200
    assert largest_task_share(extract_df) < 0.3


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("", "no data"), ("id,price\n", "no data"), ("id\na\n", "price")],
)
def test_rejects_extract_with_no_data_or_missing_columns(
    spark, tmp_path, text, complaint
):
    (tmp_path / "extract.csv").write_text(text)
    with pytest.raises(InvalidExtractError, match=complaint):
        read_extract(spark, tmp_path / "extract.csv", ["id", "price"])


def test_parses_each_landed_file_with_its_own_header(spark):
    files_df = landed(
        spark,
        '﻿"status","id",memo\r\nactive,"a ""1""","x,\\"\r\n\r\n,b',
        "id,status,status\nc,first,last\nd\n",
        'id,status\ne,active,extra\n"f,active\ng"h,active\n',
        '"id,status\ni,active\n',
    )
    assert collect_lines(
        landed_files.read_lines(files_df),
        "file_id",
        "line_no",
        "reject_reason",
        "id",
        "status",
    ) == [
        '1 | 2 | null | a "1" | active',
        "1 | 4 | null | b | ",
        "2 | 2 | null | c | last",
        "2 | 3 | null | d | null",
        "3 | 2 | too_many_cells | null | null",
        "3 | 3 | bad_quote | null | null",
        "3 | 4 | bad_quote | null | null",
        "4 | 2 | bad_quote | null | null",
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a,"' * 200_000
    escaped = field.replace('"', '""')
    lines_df = landed_files.read_lines(
        landed(spark, f'id,status\n"{escaped}",active\n"{escaped},active')
    )
    assert collect_rows(lines_df.select("line_no", "id", "reject_reason")) == [
        (2, field, None),
        (3, None, "bad_quote"),
    ]


def test_ingest_quarantines_bad_lines_and_reports_files_without_records(
    spark, warehouse, tmp_path
):
    shop_dir = tmp_path / "landing" / "shop"
    shop_dir.mkdir(parents=True)
    for name, text in {
        "good.csv": "id\na\nb,c\n",
        "header only.csv": "id\n",
        "nothing.csv": "",
    }.items():
        (shop_dir / name).write_text(text)
    valid_df, rejected_df = ingest_files(
        warehouse, read_landed_folder(spark, shop_dir.parent)
    )
    assert collect_lines(valid_df, "id") == ["a"]
    assert collect_lines(rejected_df, "line_no", "line") == ["3 | b,c"]
    quarantined_df = warehouse.table("quarantine", "billing_files").read()
    assert [Path(name).name for name in collect_lines(quarantined_df, "file_name")] == [
        "header%20only.csv",
        "nothing.csv",
    ]


def test_ingest_reads_each_file_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            read_count.add(len(batch))
            yield batch

    files_df = landed(spark, "id\na\nb,c\n", "id\r\n\r\n\n", '"id', "")
    valid_df, rejected_df = ingest_files(
        warehouse, files_df.mapInArrow(count_reads, files_df.schema)
    )
    assert (collect_lines(valid_df, "id"), collect_lines(rejected_df, "line")) == (
        ["a"],
        ["b,c"],
    )
    assert collect_lines(
        warehouse.table("quarantine", "billing_files").read(), "file_id"
    ) == ["2", "3", "4"]
    assert read_count.value == 4
