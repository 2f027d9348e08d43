"""Silver: landed records cleaned into typed, readable rows.

Header rows (value 'Valor', wherever they occur) and rows without a value are
dropped, the coded fields are renamed and the value is read as a double.
Nothing else changes: texts are not trimmed and repeated rows stay repeated.
This is one filter and one projection, so it runs without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.values import read_number
from statlake.session import new_run_dir
from statlake.sources.tables import read_input, read_table, write_table

# Marker value of the descriptive header row the API sends first.
HEADER_MARKER = "Valor"

# Silver column names and the landed field each one comes from, in output order.
SILVER_FIELDS = [
    ("Cod_UF", "D1C"),
    ("UF", "D1N"),
    ("Ano", "D2N"),
    ("Cod_Variavel", "D3C"),
    ("Variavel", "D3N"),
    ("Cod_Unidade_Medida", "MC"),
    ("Unidade_Medida", "MN"),
    ("Cod_Nivel_Territorial", "NC"),
    ("Nivel_Territorial", "NN"),
    ("Populacao", "V"),
    ("Cod_Tabela", "table_code"),
    ("Cod_Categoria", "D4C"),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
MEASURE = "Populacao"


class UnreadableValues(ValueError):
    """Some values could not be read as numbers."""

    def __init__(self, count: int, example: str | None):
        super().__init__(f"{count} values cannot be read as numbers, for example {example!r}")
        self.count = count
        self.example = example


def is_header(value: Column | str = "V") -> Column:
    """True for header rows; NULL values give NULL, so filters drop them too."""
    v = F.col(value) if isinstance(value, str) else value
    return v == HEADER_MARKER


def not_header(value: str = "V") -> Column:
    """True for rows that are not header rows, NULL values included."""
    return ~F.col(value).eqNullSafe(F.lit(HEADER_MARKER))


def drop_header_rows(records: DataFrame, value: str = "V") -> DataFrame:
    """Records whose value is neither NULL nor exactly the header marker."""
    return records.filter(F.col(value) != HEADER_MARKER)


def _field(records: DataFrame, name: str) -> Column:
    if name in records.columns:
        return F.col(name)
    return F.lit(None).cast("string")


def silver_rows(records: DataFrame, table_fields: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Typed Silver rows from landed records.

    ``table_fields`` names, by table code, the landed fields of those Silver
    columns that come from another field there, as in ``{"6579": {"Ano": "D3N"}}``.
    """
    cols = []
    for name, source in SILVER_FIELDS:
        expr = _field(records, source)
        for code, fields in (table_fields or {}).items():
            if name in fields:
                expr = F.when(F.col("table_code") == code, _field(records, fields[name])).otherwise(expr)
        cols.append((read_number(expr) if name == MEASURE else expr).alias(name))
    return drop_header_rows(records).select(*cols)


def unreadable_value_report(records: DataFrame) -> tuple[int, str | None]:
    """Number of kept records whose value text cannot be read, and one such text."""
    bad = F.col("V").isNotNull() & read_number("V").isNull()
    row = drop_header_rows(records).agg(
        F.count_if(bad).alias("n"),
        F.min(F.when(bad, F.col("V"))).alias("example"),
    ).first()
    return int(row["n"]), row["example"]


def silver_rows_strict(records: DataFrame) -> DataFrame:
    """Silver rows, or UnreadableValues when any kept value cannot be read as a number."""
    count, example = unreadable_value_report(records)
    if count:
        raise UnreadableValues(count, example)
    return silver_rows(records)


def store(rows: DataFrame, job: str, table: str, mode: str = "strict") -> DataFrame:
    """Write ``rows`` as a layer table in a fresh folder of ``job`` and return what was stored."""
    path = f"{new_run_dir(rows.sparkSession, job)}/{table}"
    write_table(rows, path, mode)
    return read_table(rows.sparkSession, path)


def silver_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the landed records, written by full overwrite and read back."""
    return store(silver_rows(read_input(spark, data_dir, "raw_records")), "silver_refine", "silver")


def silver_refine_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, failing before anything is written when a landed value is not a number."""
    return store(silver_rows_strict(read_input(spark, data_dir, "raw_records")), "silver_refine_strict", "silver")


def header_row_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records without their header rows, all columns unchanged."""
    return drop_header_rows(read_input(spark, data_dir, "raw_records"))


# Silver rows as SQL over the landed records, for checking the job.
SILVER_ROWS_SQL = """
SELECT D1C AS Cod_UF, D1N AS UF, D2N AS Ano, D3C AS Cod_Variavel, D3N AS Variavel,
       MC AS Cod_Unidade_Medida, MN AS Unidade_Medida, NC AS Cod_Nivel_Territorial,
       NN AS Nivel_Territorial,
       CASE WHEN regexp_full_match(trim(V, ' \t\n\r'), '[+-]?[0-9]+(\\.[0-9]+)?')
                 THEN CAST(trim(V, ' \t\n\r') AS DOUBLE)
            WHEN trim(V, ' \t\n\r') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS Populacao,
       table_code AS Cod_Tabela, D4C AS Cod_Categoria
FROM raw_records WHERE V <> 'Valor'
"""

# Records without header rows, as SQL.
HEADER_ROW_REMOVAL_SQL = "SELECT * FROM raw_records WHERE V <> 'Valor'"
