"""Arriving CSV files against a parser that reads them letter by letter."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from tidewater import schemas
from tidewater.plans import streams
from tidewater.sources.tables import table_path
from tidewater.streaming import csv_files
from tidewater.streaming.sources import run_to_end

LIMITS = {"bigint": 2 ** 63, "int": 2 ** 31}


def _fields(line):
    """Fields of one line, or None where its quotes are broken."""
    fields, at = [], 0
    while True:
        value = ""
        if line[at:at + 1] == '"':
            at += 1
            while True:
                if at >= len(line):
                    return None
                if line[at] != '"':
                    value, at = value + line[at], at + 1
                elif line[at:at + 2] == '""':
                    value, at = value + '"', at + 2
                else:
                    at += 1
                    break
        else:
            while at < len(line) and line[at] != ",":
                if line[at] == '"':
                    return None
                value, at = value + line[at], at + 1
        fields.append(value or None)
        if at == len(line):
            return fields
        if line[at] != ",":
            return None
        at += 1


def _plain(files):
    accepted, rejected = [], []
    for file_id, table, content in files:
        lines = [(i, x) for i, x in enumerate(re.split("\r?\n", content), 1) if x]
        schema = schemas.FACT_RAW_SCHEMAS.get(table)
        if lines and (schema is None or _fields(lines[0][1]) != schema.fieldNames()):
            rejected.append((file_id, table, *lines[0], csv_files.FILE_REJECTED))
            continue
        for number, line in lines[1:]:
            fields, row, reason = _fields(line), {}, None
            if fields is None:
                reason = csv_files.BROKEN_QUOTES
            elif len(fields) != len(schema):
                reason = csv_files.FIELD_COUNT
            else:
                for field, value in zip(schema, fields):
                    kind = field.dataType.simpleString()
                    if value is not None and kind in LIMITS:
                        if not re.fullmatch("-?[0-9]+", value) or not -LIMITS[kind] <= int(value) < LIMITS[kind]:
                            reason = csv_files.NOT_A_NUMBER
                            break
                        value = int(value)
                    row[field.name.lower()] = value
            if reason:
                rejected.append((file_id, table, number, line, reason))
            else:
                accepted.append((file_id, table, *(row.get(c) for c in csv_files.ACCEPTED.fieldNames()[2:])))
    return Counter(accepted), Counter(rejected)


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("scale", ["mid_dir", "odd_dir"])
def test_csv_files_match_a_plain_parser(spark, request, scale):
    base_dir = request.getfixturevalue(scale)
    files = [tuple(r) for r in spark.read.parquet(table_path(base_dir, "csv_files")).collect()]
    found = streams.stream_csv_files(spark, base_dir)
    assert found.columns == csv_files.ACCEPTED.fieldNames()
    assert _rows(found) == _plain(files)[0]


# Made-up files with every kind of fault.
HEADER = "ID_Reservasi,Tanggal_Ulasan,Rating,Komentar,Preferensi"
FILES = [
    (1, "ulasan_preferensi", HEADER + '\r\nR1,x,5,"a ""b"", c", d \r\n\r\nR2,,,,\nR3,x,-0007,"",\n'),
    (2, "ulasan_preferensi", HEADER + '\nR1,x,5,"a\nR1,x,5,a"b,c\nR1,x,5,"a"b,c\nR1,x,5\nR1,x,5,a,b,c\nR1,x,five,a,b\n"R1",x,"5",,'),
    (3, "ulasan_preferensi", HEADER + "\nR1,x,2147483648,a,b\nR1,x,2147483647,a,b\nR1,x, 5,a,b\nR1,x,-,a,b\n ,x,+5,a,b"),
    (4, "ulasan_preferensi", HEADER.lower() + "\nR1,x,5,a,b"), (5, "ulasan_preferensi", HEADER.replace(",", ";") + "\nR1"),
    (6, "aktivitas_wisata", HEADER + "\nR1,x,5,a,b"), (7, "aktivitas_wisata", '\n"ID_Reservasi",ID_Aktivitas,Tanggal_Wisata\nR1,é,07'),
    (8, "other", HEADER + "\nR1"), (9, "ulasan_preferensi", ""), (10, "ulasan_preferensi", "\n\n"), (11, "ulasan_preferensi", HEADER),
    (12, "ulasan_preferensi", HEADER + '\nR1,x,5,"' + '""' * 50_000 + '",b\n' + "," * 50_000),
    (13, "reservasi_wisata", ",".join(schemas.RESERVATIONS_RAW.fieldNames()) + "\nR1,a,b,c,0812,d,9223372036854775807,-1\nR1,,,,,,9223372036854775808,")]


@pytest.mark.parametrize("files_at_once", [1, 5, 100])
def test_batch_sizes_and_restarts_do_not_change_the_result(spark, scratch, files_at_once):
    folder, schema = f"{scratch}/csv-{files_at_once}", "file_id long, table_name string, content string"
    for portion in (FILES[:6], FILES[6:]):  # the second portion arrives after a stop
        spark.createDataFrame(portion, schema).repartition(len(portion)).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{folder}/in")
        run_to_end(csv_files.store_lines(stream, f"{folder}/lines", f"{folder}/checkpoint"))
    lines = spark.read.schema(csv_files.LINES).parquet(f"{folder}/lines")
    accepted, rejected = _plain(FILES)
    assert _rows(csv_files.accepted_rows(lines)) == accepted
    assert _rows(csv_files.rejected_lines(lines)) == rejected
