"""The layer refresh: Bronze from API responses, Silver, the quality gate and three Gold tables.

Every layer table is replaced, never appended to, through versioned commits
(see ``sources.tables``), so a rerun after a stop at any layer leaves exactly
the tables one clean run leaves, and a failed write keeps the previous table
readable.  The gate reads the Silver table as written, which lets bad Silver
be inspected, and runs before any Gold write: when it fails, Gold keeps its
previous contents and the run ends in ``QualityGateFailed`` after its report
has been written.

Silver is shuffled once per refresh, after the gate: the rows with the figures that
Gold needs are stored, and each of the three Gold tables is written from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from statlake.operators.grouping import stage
from statlake.operators.indicators import gold_from_figures, with_group_figures
from statlake.operators.quality import QualityGateFailed, gate_rules, require_no_violations
from statlake.operators.refine import silver_rows
from statlake.session import new_run_dir
from statlake.sources.payloads import bronze_records, parsed_responses, rejected_of
from statlake.sources.tables import read_input, read_table, write_and_count, write_table

REPORT_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("table_name", StringType()),
    StructField("written", BooleanType()),
    StructField("row_count", LongType()),
])

# Gold tables and their schema rules (the share table may widen).
GOLD_TABLES = {"ranking": "strict", "share": "merge", "deviation": "strict"}


@dataclass(frozen=True)
class Layout:
    """Where the tables of one refresh live, below a root folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def report(self) -> str:
        return self.table("refresh_report")


def _report(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def land_bronze(responses: DataFrame, layout: Layout) -> int:
    """Write Bronze (every valid response's records, keys as sent) and the rejected responses."""
    classified = parsed_responses(responses)
    write_and_count(rejected_of(classified), layout.table("bronze_rejected"), "replace")
    rows, _ = bronze_records(responses, classified=classified)
    count = write_and_count(rows, layout.table("bronze"), "replace")
    classified.unpersist()
    return count


def refresh_from_bronze(bronze: DataFrame, layout: Layout, rows: list[tuple],
                        table_fields: dict[str, dict[str, str]] | None = None,
                        rules: dict[str, Column] | None = None) -> list[tuple]:
    """Silver, the gate and Gold from Bronze records; appends report rows and returns them.

    Raises QualityGateFailed (after recording Gold as not written) when the gate fails.
    """
    spark, rules = bronze.sparkSession, rules or gate_rules()
    count = write_and_count(silver_rows(bronze, table_fields), layout.table("silver"), "strict")
    rows.append(("silver", "silver", True, count))
    silver = read_table(spark, layout.table("silver"))
    try:
        require_no_violations(silver.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()]).first().asDict())
    except QualityGateFailed:
        rows.extend(("gold", name, False, None) for name in GOLD_TABLES)
        raise
    for name, gold in gold_from_figures(stage(with_group_figures(silver))).items():
        rows.append(("gold", name, True, write_and_count(gold, layout.table(name), GOLD_TABLES[name])))
    return rows


def run_refresh(responses: DataFrame, root: str, table_fields: dict[str, dict[str, str]] | None = None,
                rules: dict[str, Column] | None = None) -> DataFrame:
    """Rebuild every layer below ``root`` from API responses; returns the written report.

    ``table_fields`` sets the source fields of single tables (see ``silver_rows``).
    ``rules`` replaces those of the gate: conditions on Silver rows, by name, that
    no row may meet; one on Cod_Tabela as well holds for a single table.
    Raises QualityGateFailed after writing the report when Silver breaks a rule.
    """
    spark = responses.sparkSession
    layout = Layout(root)
    rows = [("bronze", "bronze", True, land_bronze(responses, layout))]
    bronze = read_table(spark, layout.table("bronze"))
    return _finish(spark, layout, rows, lambda: refresh_from_bronze(bronze, layout, rows, table_fields, rules))


def run_gold_refresh(bronze: DataFrame, root: str, table_fields: dict[str, dict[str, str]] | None = None,
                     rules: dict[str, Column] | None = None) -> DataFrame:
    """Rebuild Silver and Gold below ``root`` from stored Bronze records, without the API."""
    layout = Layout(root)
    rows: list[tuple] = []
    return _finish(bronze.sparkSession, layout, rows,
                   lambda: refresh_from_bronze(bronze, layout, rows, table_fields, rules))


def _finish(spark: SparkSession, layout: Layout, rows: list[tuple], work) -> DataFrame:
    failure = None
    try:
        work()
    except QualityGateFailed as exc:
        failure = exc
    write_and_count(_report(spark, rows), layout.report, "replace")
    if failure is not None:
        raise failure
    return read_table(spark, layout.report)


def report_of_run(spark: SparkSession, root: str, run) -> DataFrame:
    """The report of a refresh; a failed gate is part of the report, not an error here."""
    try:
        return run()
    except QualityGateFailed:
        return read_table(spark, Layout(root).report)


def medallion_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from the stored API responses into a fresh folder; returns its report."""
    root = new_run_dir(spark, "medallion_refresh")
    responses = read_input(spark, data_dir, "api_responses")
    return report_of_run(spark, root, lambda: run_refresh(responses, root))


def gold_refresh_from_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and Gold rebuilt from the landed records into a fresh folder; returns the report."""
    root = new_run_dir(spark, "gold_refresh")
    bronze = read_input(spark, data_dir, "raw_records")
    return report_of_run(spark, root, lambda: run_gold_refresh(bronze, root))


def refine_per_table(records: DataFrame, destination: str,
                     table_fields: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Silver for every aggregate table, each in its own destination folder named after its code.

    All tables are refined and written in one pass, partitioned by table code
    (``<destination>/.../Cod_Tabela=<code>``); a table whose records are all
    headers gets an empty destination.  Returns the stored rows.
    """
    spark = records.sparkSession
    silver = silver_rows(records, table_fields)
    # Gathered by table, so that a table gets few files; Spark splits one that is much larger than others.
    version = write_table(silver.hint("rebalance", "Cod_Tabela"), destination, "replace", partition_by=["Cod_Tabela"])
    landed = {r[0] for r in silver.select("Cod_Tabela").distinct().collect()}
    for code in [r[0] for r in records.select("table_code").distinct().collect()]:
        if code not in landed:
            silver.limit(0).drop("Cod_Tabela").write.parquet(f"{version}/Cod_Tabela={code}")
    return spark.read.schema(silver.schema).parquet(version).select(*silver.columns)


def multi_table_refine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of every aggregate table in its own destination; returns the union of all."""
    destination = new_run_dir(spark, "multi_table_refine") + "/silver_by_table"
    return refine_per_table(read_input(spark, data_dir, "raw_records"), destination)


def overwrite_roundtrip(rows: DataFrame, path: str, times: int = 2) -> DataFrame:
    """Write ``rows`` to ``path`` by full overwrite ``times`` times and read back what is stored."""
    for _ in range(times):
        write_table(rows, path, "strict")
    return read_table(rows.sparkSession, path)


def overwrite_sink_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver written twice to a fresh destination, read back."""
    path = new_run_dir(spark, "overwrite_roundtrip") + "/silver"
    return overwrite_roundtrip(silver_rows(read_input(spark, data_dir, "raw_records")), path)
