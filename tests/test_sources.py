"""Id lists, bank statements and the statement stream, against plain-Python parsers."""

from __future__ import annotations

import csv
import datetime as dt
import re
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgermend.sources import bank_statements as bs
from ledgermend.sources.id_lists import parse_id_lists, read_id_list
from ledgermend.sources.tables import TABLE_SCHEMAS, read_table
from ledgermend.streaming import statements as stream
from tests.conftest import assert_same_rows, data_dir


def python_statement_lines(path, mapping, content):
    """A straightforward reading of one statement file, line by line."""
    lines = re.split(r"\r?\n", content)
    if lines and lines[-1] == "":
        lines.pop()
    skip, footer, fmt = (5, 1, "%d/%m/%Y") if mapping == "bank_a" else (0, 0, "%Y-%m-%d")
    header = lines[skip].split(";")
    out = []
    for offset, line in enumerate(lines[skip + 1:len(lines) - footer]):
        fields = next(csv.reader([line], delimiter=";", quotechar='"'))

        def get(name):
            if name not in header or header.index(name) >= len(fields):
                return None
            return fields[header.index(name)] or None

        def amount(text):
            text = re.sub(r"[\s  ]", "", text or "").replace(",", ".")
            return Decimal(text or "0")

        out.append((path, skip + 2 + offset, dt.datetime.strptime(get("Date"), fmt).date(),
                    get("Libellé"), get("Référence"), get("Catégorie"),
                    abs(amount(get("Crédit"))) - abs(amount(get("Débit")))))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_statements_match_plain_python(spark, scale):
    uploads = read_table(spark, data_dir(scale), "import_file")
    files = {(r.path, r.mapping, r.content) for r in uploads.filter("kind = 'bank_statement'").collect()}
    expected = [row for f in files for row in python_statement_lines(*f)]
    got = bs.import_bank_statements(uploads).collect()
    assert_same_rows(got, expected)


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, mapping string, content string")


def test_statement_edge_cases(spark):
    # Made-up statement text for the test: CRLF endings, no final newline,
    # a quoted ';', a doubled quote, a minus sign and a thousands space.
    content = ("Date;Libellé;Catégorie;Débit;Crédit\r\n"
               "2024-01-02;\"A; \"\"B\"\"\";;-1 234,50;\r\n"
               "2024-01-03; padded ;Frais;;7")
    rows = bs.parse_statements(_files(spark, [("p.csv", "bank_b", content)])).orderBy("line_no").collect()
    assert [(r.line_no, r.description, r.notes, r.amount) for r in rows] == [
        (2, 'A; "B"', None, Decimal("-1234.5000")),
        (3, " padded ", "Frais", Decimal("7.0000")),
    ]


@pytest.mark.parametrize("content", [
    "Date;Libellé;Catégorie;Montant\n2024-01-02;x;y;1\n",
    "Date;Libellé;Catégorie;Débit;Crédit\n02/01/2024;x;y;1;\n",
    "Date;Libellé;Catégorie;Débit;Crédit\n2024-01-02;x;y;1.2.3;\n",
])
def test_statement_failures(spark, content):
    # Made-up malformed files: no debit/credit header, a wrong date, a bad amount.
    with pytest.raises(Exception):
        bs.parse_statements(_files(spark, [("bad.csv", "bank_b", content)])).collect()


def test_id_lists(spark):
    # Made-up id list: mixed separators, a repeated id, a signed id, blank lines.
    files = spark.createDataFrame(
        [("a.txt", " 3\n\n4\t3\r\n+5 -2\n"), ("b.txt", "9")], "path string, content string")
    got = parse_id_lists(files).collect()
    assert sorted(map(tuple, got)) == [("a.txt", -2), ("a.txt", 3), ("a.txt", 4), ("a.txt", 5), ("b.txt", 9)]


@pytest.mark.parametrize("token", ["12a", "1.5", "99999999999999999999"])
def test_id_list_bad_token(spark, token):
    files = spark.createDataFrame([("a.txt", f"1\n{token}\n")], "path string, content string")
    with pytest.raises(Exception):
        parse_id_lists(files).collect()


def test_read_id_list_file(spark, tmp_path):
    (tmp_path / "ids.txt").write_text("7 8\n8\n")
    got = sorted(r.id for r in read_id_list(spark, str(tmp_path / "ids.txt")).collect())
    assert got == [7, 8]


def test_stream_restart_gives_batch_result(spark):
    src = data_dir("sf0.01")
    table = pq.read_table(f"{src}/import_file.parquet")
    uploads = tempfile.mkdtemp(prefix="uploads-")
    run = tempfile.mkdtemp(prefix="ingest-")
    # First arrivals, then a stop; the rest (and a re-upload) arrive before the restart.
    pq.write_table(table.slice(0, 3), f"{uploads}/part-0.parquet")
    first = stream.ingest_statements(spark, uploads, f"{run}/lines", f"{run}/cp")
    first_rows = first.count()
    pq.write_table(table.slice(3), f"{uploads}/part-1.parquet")
    pq.write_table(table.slice(2, 1), f"{uploads}/part-2.parquet")
    final = stream.ingest_statements(spark, uploads, f"{run}/lines", f"{run}/cp")
    expected = bs.import_bank_statements(read_table(spark, src, "import_file")).collect()
    assert first_rows <= len(expected)
    assert_same_rows(final.collect(), expected)


def test_wide_and_quoted_statements(spark):
    """Any number of columns, quoted header names, and quotes and separators inside fields."""
    blank = ";" * 18
    content = f'"Date";Libellé{blank};"Débit";"Crédit"\n2024-01-02;"a ""b""; c"{blank};"1,50";\n2024-01-03'
    files = spark.createDataFrame([("wide", "bank_b", content)], "path string, mapping string, content string")
    rows = bs.parse_statements(files).orderBy("line_no").collect()
    assert [(r.description, r.amount) for r in rows] == [('a "b"; c', Decimal("-1.5000")), (None, Decimal("0.0000"))]


def test_first_upload_of_a_path_counts(spark):
    head = "Date;Libellé;Catégorie;Débit;Crédit\n2024-01-02;x;;;"
    rows = [("p", "bank_statement", "bank_b", f"{head}{n}", dt.datetime(2024, 1, n)) for n in (3, 2, 5)]
    uploads = spark.createDataFrame(
        rows, "path string, kind string, mapping string, content string, uploaded_at timestamp")
    assert [r.amount for r in bs.import_bank_statements(uploads).collect()] == [Decimal("2.0000")]


def test_stream_takes_the_earliest_of_uploads_that_arrive_together(spark, tmp_path):
    def upload(path, label, hour):
        return path, "bank_statement", "bank_b", f"Date;Libellé;Catégorie;Débit;Crédit\n2025-01-02;{label};x;1,00;\n", \
            dt.datetime(2025, 1, 1, hour)

    schema = TABLE_SCHEMAS["import_file"]
    folders = [str(tmp_path / name) for name in ("in", "table", "checkpoint")]
    first = [upload("a", "late", 9), upload("a", "early", 3), upload("b", "only", 5)]
    spark.createDataFrame(first, schema).repartition(3).write.parquet(folders[0])
    assert sorted(r.description for r in stream.ingest_statements(spark, *folders).collect()) == ["early", "only"]
    spark.createDataFrame([upload("a", "again", 1), upload("c", "new", 7)], schema).write.mode("append").parquet(folders[0])
    assert sorted(r.description for r in stream.ingest_statements(spark, *folders).collect()) == ["early", "new", "only"]
