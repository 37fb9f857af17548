"""Tests for reading multiline fields across input splits. Files are synthetic, some deliberately malformed."""

import csv
import random

import pytest

from barframe.sources.delimited import FileFormat, parse_records, read_records
from tests.samples import session_settings, collect_sorted_tuples

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}
FRAGMENTS = [
    '"',
    ',"',
    '",',
    '""',
    "\\",
    ",",
    ",,",
    "\n",
    "\n",
    "\r\n",
    "é",
    "some text",
]


@pytest.mark.parametrize(
    "file_format",
    [
        FileFormat(),
        FileFormat(
            delimiter=",,",
            escape='"',
            header=False,
            skip_lines=3,
            skip_blank_lines=False,
        ),
    ],
)
def test_split_and_whole_file_reads_match_for_malformed_files(
    spark, tmp_path, file_format
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 700))) for _ in range(14)]
    texts += [
        '\ufeffa,b\n1,"never closed\n' + '2,""\n' * 150,
        'a\n"' + "long\n\n" * 200 + '"\nlast',
        "a\n1",
        "",
    ]
    texts += [
        "first,second\n1,NULL\r",
        "first,second\r\n\r",
        "a,b\nlone\rreturn\n\ufeffmarked,line\n",
    ]
    for i, text in enumerate(texts):
        (tmp_path / f"{i} +%.csv").write_bytes(text.encode())
    whole_file_records = collect_sorted_tuples(
        read_records(spark, str(tmp_path), file_format)
    )
    with session_settings(spark, SMALL_SPLITS_CONF):
        assert (
            collect_sorted_tuples(
                read_records(spark, str(tmp_path), file_format, whole_file_bytes=10)
            )
            == whole_file_records
        )
    assert sum("\n" in record for *_, record in whole_file_records) > 50


def test_file_exceeding_whole_file_limit_round_trips(spark, tmp_path):
    rows = [(str(i), f'say "{i}",\n' * (i % 4) + "end") for i in range(150)]
    with (tmp_path / "large.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "remark"), *rows])
    with session_settings(
        spark, {**SMALL_SPLITS_CONF, "spark.sql.sources.binaryFile.maxLength": "1000"}
    ):
        accepted_df, rejected_df = parse_records(
            read_records(spark, str(tmp_path), whole_file_bytes=1000), ["id", "remark"]
        )
        assert collect_sorted_tuples(accepted_df, "record_no", "id", "remark") == [
            (record_no, *row) for record_no, row in enumerate(rows, 1)
        ]
        assert rejected_df.isEmpty()


def test_single_line_records_end_only_at_line_feeds(spark, tmp_path):
    (tmp_path / "returns.csv").write_bytes(b"a,b\r\nlone\rreturn,\r\n1,NULL\r")
    records_df = read_records(spark, str(tmp_path), FileFormat(multi_line=False))
    assert collect_sorted_tuples(records_df, "record_no", "record") == [
        (1, "lone\rreturn,"),
        (2, "1,NULL\r"),
    ]
