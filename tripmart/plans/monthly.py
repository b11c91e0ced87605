"""Loading a year month by month from the landing folder.

Each month is committed alone, in raw and then in trusted, and a ledger beside the layers says what became of
it. A bad file costs its own month. Running the load again tries only the months that
aren't loaded yet, and the refined tables are built once every month is.
"""

from __future__ import annotations

import logging
import re
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.config import DEFAULT_RULES, RuleConfig
from tripmart.deploy import ship_package
from tripmart.plans import loads
from tripmart.plans.file_numbers import file_numbers
from tripmart.plans.landing import stage
from tripmart.plans.warehouse import Warehouse, create_layers, exists, partition_dir, read_table, register_tables
from tripmart.sources.landing import staged_name
from tripmart.sources.trips import monthly_file_name, scan_monthly_files

log = logging.getLogger("tripmart")

LEDGER = "loaded boolean, raw_loaded boolean, raw_rows long, trusted_rows long, reason string, finished_at timestamp"
#: Months whose jobs share the cluster.
MONTHS_AT_ONCE = 4


def ledger(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The last attempt of each month: whether and how far it is loaded, its rows, and why it failed."""
    if not exists(spark, wh.ledger):
        return spark.createDataFrame([], f"{LEDGER}, source_file string")
    return read_table(spark, wh.ledger, spark.createDataFrame([], f"{LEDGER}, source_file string").schema)


def _reason(error: Exception) -> str:
    """The error's own message, without the stack around it."""
    named = re.findall(r"\[[A-Z_0-9.]+\] [^\n]*", str(error))
    return (named[-1] if named else str(error).strip().partition("\n")[0])[:500]


def _load_month(spark: SparkSession, staging_folder: str, wh: Warehouse, year: int, month: int, cfg: RuleConfig) -> None:
    """Load one staged month and enter the outcome in the ledger; a failure is an outcome too."""
    name = monthly_file_name(year, month)
    raw_rows = trusted_rows = 0
    raw_loaded, reason = False, None
    try:
        raw_rows = loads.load_raw(spark, scan_monthly_files(spark, staging_folder, year, [month]), wh, [name]).first()["rows"]
        raw_loaded = True
        trusted_rows = loads.load_trusted(spark, wh, [name], cfg).first()["rows"]
    except FileNotFoundError:
        reason = "no usable object of this name in the landing folder"
    except (PySparkException, Py4JError) as error:
        reason = _reason(error)
    if reason:
        log.error("%s is not loaded: %s", name, reason)
    row = spark.createDataFrame([(reason is None, raw_loaded, raw_rows, trusted_rows, reason, None)], LEDGER)
    row = row.withColumn("finished_at", F.current_timestamp())
    row.coalesce(1).write.mode("overwrite").parquet(partition_dir(spark, wh.ledger, "source_file", name))


def load_months(
    spark: SparkSession,
    objects: DataFrame,
    staging_folder: str,
    wh: Warehouse,
    year: int = 2022,
    months=range(1, 13),
    cfg: RuleConfig = DEFAULT_RULES,
) -> DataFrame:
    """Load the months that aren't loaded yet; a ledger row for each of ``months``.

    ``objects`` has the landing folder's path and content. Readable objects are staged as plain Parquet under
    their monthly names. A month without one fails with no rows. One whose trips can't be typed keeps its raw
    rows and has no trusted ones. Once all months are loaded, the layers are checked and the refined
    tables built from them.
    """
    ship_package(spark)
    create_layers(spark, wh, reset=False)
    names = {monthly_file_name(year, month): month for month in months}
    loaded = [r["source_file"] for r in ledger(spark, wh).where("loaded").collect()]
    missing = [name for name in names if name not in loaded]
    if missing:
        wanted = objects.where(staged_name(F.col("path")).isin(missing))
        stage(spark, wanted, spark.createDataFrame([], "file_name string"), staging_folder)
        file_numbers(spark, wh.file_numbers, missing)  # months that load at the same time find theirs
        with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            for done in [pool.submit(_load_month, spark, staging_folder, wh, year, names[name], cfg) for name in missing]:
                done.result()
    outcome: list[Row] = ledger(spark, wh).where(F.col("source_file").isin(list(names))).orderBy("source_file").collect()
    if all(row["loaded"] for row in outcome) and (missing or not exists(spark, wh.refined("daily_series"))):
        loads.check_layers(spark, wh)
        loads.materialize_refined(spark, wh, cfg)
        register_tables(spark, wh)
    return spark.createDataFrame(outcome, f"{LEDGER}, source_file string").select("source_file", *[part.split()[0] for part in LEDGER.split(", ")])
