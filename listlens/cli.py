"""The command line: ``python -m listlens`` or ``spark-submit``.

    python -m listlens import --store /data/store --lists "/dumps/lists" --catalog "/dumps/titles"
    python -m listlens analyze genre_analysis --studio "Kaze Lab" --store /data/store
    python -m listlens analyze age_analysis --source-format orc --source-option "path=/data/{table}" \\
        --result-format csv --result-option "path=/results/{table}" --result-option header=true

``import`` loads CSV dumps into the keyed tables of a store.  ``analyze`` runs one analysis and replaces its result table.
It reads the keyed tables of a store, or tables in any format that Spark reads; ``{table}`` stands for a table's name.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from listlens.plans.analyses import analysis_plan, resolve_job
from listlens.plans.imports import import_csv_dumps
from listlens.plans.ingest import catalog_table, list_table
from listlens.session import build_session
from listlens.sources.schemas import ANIME_CATALOG, ANIME_LISTS, RESULT_SCHEMAS
from listlens.sources.tables import ExternalTables, TableStore, session_store


def submit_analysis(entries: DataFrame, titles: DataFrame, results: ExternalTables, job: str = "gender_analysis",
                    studio: str | None = None) -> DataFrame:
    """Run the analysis named ``job`` and replace its table in ``results``.

    Returns one row: the analysis that ran, the studio it used, the replaced table and its number of rows.  An unknown job
    raises ``ValueError`` before anything is written.
    """
    analysis, table, used = resolve_job(job, studio)
    results.replace(table, analysis_plan(analysis, entries, titles, used))
    rows = results.read(table, RESULT_SCHEMAS[table]).count()
    return entries.sparkSession.createDataFrame([(analysis, used, table, rows)], "analysis string, studio string, result_table string, rows long")


def _option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"not KEY=VALUE: {text!r}")
    return key, value


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="listlens", description="Analytics over title lists and a title catalog.")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("import", help="load CSV dumps into the keyed tables of a store")
    load.add_argument("--store", required=True)
    load.add_argument("--lists", required=True, help="CSV file or folder with list entries")
    load.add_argument("--catalog", required=True, help="CSV file or folder with titles")
    analyze = commands.add_parser("analyze", help="run one analysis and replace its result table")
    analyze.add_argument("job", nargs="?", default="gender_analysis")
    analyze.add_argument("--studio")
    analyze.add_argument("--store", help="read the keyed tables of this store, and write results there unless told otherwise")
    for side in ("source", "result"):
        analyze.add_argument(f"--{side}-format", default="parquet")
        analyze.add_argument(f"--{side}-option", type=_option, action="append", default=[], metavar="KEY=VALUE")
    return parser


def run(spark: SparkSession, arguments: Sequence[str]) -> DataFrame:
    """Run one command and return its report."""
    parser = _parser()
    given = parser.parse_args(arguments)
    store = TableStore(spark, given.store) if given.store else None
    if given.command == "import":
        return import_csv_dumps(store, given.lists, given.catalog)
    resolve_job(given.job, given.studio)
    if given.source_option:
        source = ExternalTables(spark, given.source_format, dict(given.source_option))
        entries, titles = source.read("anime_lists", ANIME_LISTS), source.read("anime_catalog", ANIME_CATALOG)
    elif store:
        entries, titles = list_table(store).rows(), catalog_table(store).rows()
    else:
        parser.error("analyze needs --store or --source-option")
    if not (given.result_option or store):
        parser.error("analyze needs --store or --result-option")
    results = dict(given.result_option) or {"path": f"{store.root}/{{table}}"}
    return submit_analysis(entries, titles, ExternalTables(spark, given.result_format, results), given.job, given.studio)


def main() -> None:
    run(build_session(), None).show(truncate=False)


def submitted_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gender analysis of the Parquet tables in ``data_dir``, started as from the command line."""
    results = session_store(spark, data_dir).root
    return run(spark, ["analyze", "--source-option", f"path={data_dir}/{{table}}.parquet", "--result-option", f"path={results}/submitted/{{table}}"])


SUBMITTED_ANALYSIS_SQL = """
SELECT 'gender_analysis' AS analysis, CAST(NULL AS VARCHAR) AS studio, 'gender_analysis' AS result_table, count(*) AS rows
FROM (SELECT DISTINCT gender FROM (
  SELECT gender, row_number() OVER (PARTITION BY user_id ORDER BY id) AS place FROM anime_lists) WHERE place = 1)"""
