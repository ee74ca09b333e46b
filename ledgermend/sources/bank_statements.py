"""Uploaded bank statements: delimited text files of two layouts.

Each upload row holds a whole file.  A file is split into lines (LF or
CRLF; an empty piece after a final newline is dropped), its header line is
parsed for column names and every data line becomes one statement line with
a date, texts and one signed amount.  Files are many and each is small, so
one file is one row and lines are exploded in the same task; nothing goes
through a shuffle but the de-duplication of re-uploaded paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermend.functions.money import MONEY


@dataclass(frozen=True)
class Layout:
    """Where the header is, how many footer lines follow the data, and the date format."""

    skip: int
    footer: int
    date_format: str


# Statement layouts by mapping name.
LAYOUTS: dict[str, Layout] = {
    "bank_a": Layout(skip=5, footer=1, date_format="dd/MM/yyyy"),
    "bank_b": Layout(skip=0, footer=0, date_format="yyyy-MM-dd"),
}

# Header names of the statement columns.
DATE_HEADER = "Date"
DESCRIPTION_HEADER = "Libellé"
REFERENCE_HEADER = "Référence"
NOTES_HEADER = "Catégorie"
DEBIT_HEADER = "Débit"
CREDIT_HEADER = "Crédit"

# Fields are ';'-separated; double-quoted fields may hold ';', and '""' is a quote.
FIELD_PATTERN = r';("[^"]*(?:""[^"]*)*"|[^;]*)'

STATEMENT_COLUMNS = ("path", "line_no", "date", "description", "reference", "notes", "amount")


def split_fields(line: Column) -> Column:
    """The fields of a header or data line, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(FIELD_PATTERN), F.lit(1))
    return F.transform(fields, lambda field: F.when(
        field.rlike('^".*"$'), F.replace(F.regexp_extract(field, '^"(.*)"$', 1), F.lit('""'), F.lit('"')))
        .otherwise(field))


def _layout_value(mapping: Column, attr: str) -> Column:
    expr = None
    for name, layout in LAYOUTS.items():
        value = F.lit(getattr(layout, attr))
        expr = F.when(mapping == name, value) if expr is None else expr.when(mapping == name, value)
    return expr


def _field(fields: Column, position: Column) -> Column:
    return F.when(position > 0, F.get(fields, position - 1))


def _text(value: Column) -> Column:
    return F.when(value != "", value)


def amount_text(text: Column) -> Column:
    """Amount text in plain decimal form: spaces removed, comma as the mark, blank as 0."""
    cleaned = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\s\u00a0\u202f]", "")
    return F.when(cleaned == "", F.lit("0")).otherwise(F.replace(cleaned, F.lit(","), F.lit(".")))


def checked(value: Column, text: Column, what: str, type_name: str) -> Column:
    """``value``, or a failure naming the unparsable ``text``."""
    bad = F.raise_error(F.concat(F.lit(f"unparsable {what} '"), F.coalesce(text, F.lit("")),
                                 F.lit("'"))).cast(type_name)
    return F.when(value.isNotNull(), value).otherwise(bad)


def date_value(text: Column, mapping: Column) -> Column:
    expr = None
    for name, layout in LAYOUTS.items():
        parsed = F.try_to_date(text, layout.date_format)
        expr = F.when(mapping == name, parsed) if expr is None else expr.when(mapping == name, parsed)
    return expr


def parse_statements(files: DataFrame) -> DataFrame:
    """Statement lines of ``(path, mapping, content)`` files, one row per data line.

    Columns are found by header name; a header lacking the debit or credit
    column, an unknown layout, or an unparsable date or amount fails the
    job.  ``amount = abs(credit) - abs(debit)``; empty texts are NULL.
    Each stage is its own projection, so every field is parsed once.
    """
    lines = F.split(F.col("content"), r"\r?\n")
    lines = F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    mapping = F.col("mapping")
    per_file = files.select("path", "mapping", lines.alias("__lines"),
                            _layout_value(mapping, "skip").alias("__skip"),
                            _layout_value(mapping, "footer").alias("__footer"))
    per_file = per_file.withColumn(
        "__header", split_fields(F.get(F.col("__lines"), F.col("__skip"))))
    names = (("date", DATE_HEADER), ("description", DESCRIPTION_HEADER),
             ("reference", REFERENCE_HEADER), ("notes", NOTES_HEADER),
             ("debit", DEBIT_HEADER), ("credit", CREDIT_HEADER))
    per_file = per_file.withColumns({
        f"__{n}": F.array_position(F.col("__header"), F.lit(title)).cast("int") for n, title in names})
    check = (F.when(F.col("__skip").isNull(), F.raise_error(
        F.concat(F.lit("unknown statement layout "), F.coalesce(mapping, F.lit("NULL")))))
        .when((F.col("__debit") == 0) | (F.col("__credit") == 0), F.raise_error(
            F.concat(F.lit("statement header lacks a debit or credit column: "), F.col("path")))))
    per_file = per_file.withColumn("__check", check).filter(F.col("__check").isNull())
    exploded = per_file.select(
        "path", "mapping", "__skip", "__footer", F.size("__lines").alias("__n"),
        *[f"__{n}" for n, _ in names], F.posexplode("__lines").alias("__pos", "__line"))
    data = exploded.filter((F.col("__pos") > F.col("__skip"))
                           & (F.col("__pos") < F.col("__n") - F.col("__footer")))
    data = data.withColumn("__fields", split_fields(F.col("__line")))
    texts = data.select("path", "mapping", "__pos", *[
        _field(F.col("__fields"), F.col(f"__{n}")).alias(f"__t_{n}") for n, _ in names])
    texts = texts.withColumns({
        "__debit_txt": amount_text(F.col("__t_debit")),
        "__credit_txt": amount_text(F.col("__t_credit")),
        "__date_v": date_value(F.col("__t_date"), F.col("mapping")),
    })
    texts = texts.withColumns({
        "__debit_v": F.col("__debit_txt").try_cast(MONEY),
        "__credit_v": F.col("__credit_txt").try_cast(MONEY),
    })
    debit = checked(F.col("__debit_v"), F.col("__t_debit"), "amount", MONEY)
    credit = checked(F.col("__credit_v"), F.col("__t_credit"), "amount", MONEY)
    return texts.select(
        "path",
        (F.col("__pos") + 1).cast("long").alias("line_no"),
        checked(F.col("__date_v"), F.col("__t_date"), "date", "date").alias("date"),
        _text(F.col("__t_description")).alias("description"),
        _text(F.col("__t_reference")).alias("reference"),
        _text(F.col("__t_notes")).alias("notes"),
        (F.abs(credit) - F.abs(debit)).cast(MONEY).alias("amount"),
    )


def statement_files(import_files: DataFrame) -> DataFrame:
    """The first upload of each statement path; later ones, changed or not, are left out."""
    first = F.min_by(F.struct("mapping", "content"), F.struct("uploaded_at", "content"))
    return import_files.filter(F.col("kind") == "bank_statement").groupBy("path") \
        .agg(first.alias("file")).select("path", "file.mapping", "file.content")


def import_bank_statements(import_files: DataFrame) -> DataFrame:
    return parse_statements(statement_files(import_files))


def import_bank_statements_job(spark: SparkSession, source: str) -> DataFrame:
    from ledgermend.sources.tables import read_table
    return import_bank_statements(read_table(spark, source, "import_file"))
