"""CSV reader and writer tests. All inputs are synthetic and deliberately exercise edge cases."""

import csv
import gzip
import io
from random import Random

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabulark.plans.imports import csv_file_import
from tabulark.runtime import create_local_df
from tabulark.sources import csv_records
from tabulark.sources.csv_dialect import LineBuffer
from tabulark.sources.csv_files import read_csv, write_csv
from tabulark.sources.csv_records import (
    NO_IN_FILE,
    POSITION_COLUMNS,
    RECORD_NO,
    read_records,
)
from tests.support import get_executed_plan, rows

SYMBOLS = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "é", "\\"]
SPLIT_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def reference_records(text: str) -> list[list[str]] | None:
    """Parse newline-terminated text with the stdlib CSV reader. Return None if a quote is unclosed."""
    *records, last = filter(None, csv.reader(io.StringIO(f"{text}end\n", newline="")))
    return records if last == ["end"] else None


def run_csv_import(spark, tmp_path, text: str, **options):
    (tmp_path / "input.csv").write_text(text, newline="")
    return csv_file_import(
        spark, f"{tmp_path}/input.csv", f"{tmp_path}/output", **options
    )


@search_settings(max_examples=1_000, deadline=None)
@given(
    st.lists(st.sampled_from(SYMBOLS), max_size=25),
    st.lists(st.sampled_from(SYMBOLS), max_size=25),
)
def test_parser_matches_stdlib_reader_at_any_split_boundary(prefix, suffix):
    prefix, suffix = ("".join([*symbols, "\n"]) for symbols in (prefix, suffix))
    combined = LineBuffer((prefix + suffix).encode())
    head = LineBuffer(prefix.encode())
    tail = LineBuffer(suffix.encode(), head.ends_inside)
    expected = reference_records(prefix + suffix)
    assert combined.ends_inside == tail.ends_inside == (expected is None)
    assert combined.record_ends().tolist() == [
        *head.record_ends(),
        *tail.record_ends() + len(head.data),
    ]
    if expected is not None:
        assert [
            [(field or b"").decode() for field in record]
            for record in combined.fields().to_pylist()
        ] == expected
        assert len(combined.record_ends()) == len(expected)


@pytest.mark.parametrize(
    ("split_bytes", "batch_lines"), [(37, 2), (401, 7), (1 << 20, 10_000)]
)
def test_random_files_give_the_same_rows_at_any_split_size(
    spark, tmp_path, settings, split_bytes, batch_lines
):
    rng, expected = Random(split_bytes), []
    for file_index in range(4):
        text = "\n" * 40 * (file_index == 0) + '"a\n",b,c,d,e,f\n'
        while len(text) < 600 * (file_index != 2):
            chunk = "".join(rng.choices(SYMBOLS, k=rng.randrange(60))) + "\n"
            text += (
                chunk
                if (records := reference_records(chunk)) and max(map(len, records)) <= 6
                else ""
            )
        (tmp_path / f"{file_index}.csv").write_text(
            text[:-1] if file_index == 1 else text, newline=""
        )
        expected += [
            (i, *fields, *[""] * (6 - len(fields)))
            for i, fields in enumerate(reference_records(text)[1:], 1)
        ]
    (tmp_path / "1b.csv").write_text("\n\n")
    settings(
        {
            SPLIT_BYTES_SETTING: str(split_bytes),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
        }
    )
    header, records = read_records(spark, str(tmp_path))
    settings({SPLIT_BYTES_SETTING: "999"})
    assert header == ["a\n", *"bcdef"]
    actual = rows(records.fillna(""), RECORD_NO, NO_IN_FILE, *records.columns[:6])
    assert actual == [(record_no, *row) for record_no, row in enumerate(expected, 1)]


def test_csv_round_trip_preserves_edge_case_strings(spark, out):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " x ",
        "",
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        "N/A",
        "\t",
        "a\x00b",
        "é😀",
    ]
    texts.append("long " * 20_000)
    records = ((text, i, 0.1 * i, text) for i, text in enumerate(texts))
    df = create_local_df(spark, records, "a string, i int, x double, b string")
    write_csv(df.repartition(2), out)
    assert rows(read_csv(spark, out, dict(df.dtypes))) == rows(df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
@pytest.mark.parametrize(
    "text",
    ['say ""hi"", then', '\ntwo\r\n\n""lines"",\r', "long\n" * 300],
    ids=range(3),
)
def test_single_file_is_split_across_tasks_even_with_multiline_fields(
    spark, tmp_path, settings, text, line_end
):
    lines = ["\ufeffa,b", *[f'1,"{text}"', '2,""', "3,"] * (3_000 // len(text))]
    (tmp_path / "big.csv").write_text(line_end.join([*lines, "", ""]), newline="")
    settings({SPLIT_BYTES_SETTING: "500"})
    df = read_csv(spark, str(tmp_path), {"a": "int", "b": "string"}, with_place=True)
    actual = rows(
        df.withColumn("task", F.spark_partition_id()),
        *POSITION_COLUMNS,
        "task",
        "a",
        "b",
    )
    assert len({row[3] for row in actual}) > 1
    assert [row[4:] for row in actual] == [
        (1, text.replace('""', '"')),
        (2, ""),
        (3, None),
    ] * (3_000 // len(text))


def test_only_split_boundary_records_are_shuffled_regardless_of_length(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_GUESSED_BYTES", 20)
    texts = ['a 12" pizza', "plain", 'a 9" pie', "many\nlines\n" * 100, "last"]
    (tmp_path / "one.csv").write_text(
        "\n".join(["dish", *(f'"{text}"' if "\n" in text else text for text in texts)])
    )
    settings({SPLIT_BYTES_SETTING: "300"})
    df = read_csv(spark, str(tmp_path), {"dish": "string"}, with_place=True)
    assert rows(df, RECORD_NO, "dish") == list(enumerate(texts, 1))
    (shuffle,) = (
        line
        for line in get_executed_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    )
    assert "no_in_file" in shuffle


def test_reads_gzip_files_and_replaces_invalid_utf8(spark, tmp_path):
    (tmp_path / "one.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n2,caf\xe9'))
    assert rows(read_csv(spark, str(tmp_path), {"a": "int"})) == [
        (1, "x\ny"),
        (2, "caf\ufffd"),
    ]


@pytest.mark.parametrize(
    ("second", "error"),
    [
        ("b,a\n1,2\n", "2.csv has another header"),
        ("a,b\n1,x\noops,x\n", "record 2 of .*2.csv has no int in a: oops"),
        ("a,b\n1,x\n\n2,x,\n", "record 2 of .*2.csv has 3 fields"),
        ('a,b\n1,"x\n2,y\n', "2.csv has an unclosed quote"),
    ],
    ids=["other_header", "wrong_type", "surplus_field", "unclosed_quote"],
)
def test_malformed_csv_raises_error(spark, tmp_path, second, error):
    (tmp_path / "1.csv").write_text('a,b\n1,"two long\nlines"\n')
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "string"}).collect()


def test_types_are_inferred_from_all_records(spark, tmp_path, settings):
    settings({SPLIT_BYTES_SETTING: "20000"})
    typical_row = "1,2,true,3,4,,007,5\n"
    edge_case_row = '-9,2.5e1,FALSE,N/A,12345678901234567890,"",, 5\n'
    df = run_csv_import(
        spark,
        tmp_path,
        f"n,x,flag,N,big,,zip,a.b\n{typical_row * 3_000}{edge_case_row}8",
        schema="zip string",
    )
    assert df.columns == [
        "record_no",
        "n",
        "x",
        "flag",
        "N_4",
        "big",
        "column_6",
        "zip",
        "a.b",
    ]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        *["string"] * 5,
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/output/records").where("record_no >= 3000")
    ) == [
        (3_000, 1, 2.0, True, "3", "4", None, "007", "5"),
        (3_001, -9, 25.0, False, "N/A", "12345678901234567890", None, None, " 5"),
        (3_002, 8, *[None] * 7),
    ]


def test_files_without_records_or_without_a_header(spark, tmp_path):
    df = run_csv_import(spark, tmp_path, "a,b", schema="b date")
    assert (df.dtypes, df.count()) == (
        [("record_no", "bigint"), ("a", "string"), ("b", "date")],
        0,
    )
    with pytest.raises(ValueError, match="has no header"):
        run_csv_import(spark, tmp_path, "")
