"""Read CSV exports as input tables, generating ids from row position for exports that have none."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.sources.csv_files import read_csv
from tabulark.sources.csv_records import FILE, NO_IN_FILE, POSITION_COLUMNS, RECORD_NO
from tabulark.sources.schemas import HEADER_ALIASES

# Columns derived from row position when the export contains none of them.
POSITIONAL_COLUMNS = {
    "card_transactions": ("txn_id",),
    "reviews": ("review_id",),
    "census_tracts": ("tract_id",),
    "state_stats": ("state_id",),
    "patients": ("patient_id",),
    "training_history": ("run_id", "model_name", "epoch_no"),
}


def read_export(
    spark: SparkSession, path: str, table: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read the CSV export of `table`, requiring at least the given columns.

    If the id column is missing, rows are numbered from 1 in file name and line order. Training histories without run
    and epoch columns are read as one file per run, named after the model, with one line per epoch.
    """
    id_columns = POSITIONAL_COLUMNS.get(table, ())
    records = read_csv(
        spark,
        path,
        columns,
        HEADER_ALIASES.get(table),
        all_or_none=id_columns,
        with_place=True,
    )
    df = records.drop(*POSITION_COLUMNS)
    if set(id_columns) <= set(df.columns):
        return df
    with_ids = (
        _assign_run_ids(records)
        if table == "training_history"
        else records.withColumnRenamed(RECORD_NO, *id_columns)
    )
    return with_ids.select(*id_columns, *df.columns)


def _assign_run_ids(records: DataFrame) -> DataFrame:
    """Add `run_id`, `model_name` and `epoch_no`. The run id is the record number of the run's first row."""
    epoch_no = F.col(NO_IN_FILE) - 1
    model_name = F.regexp_extract(FILE, r"([^/]*?)(\.csv)?$", 1)
    run_columns = {
        "run_id": F.col(RECORD_NO) - epoch_no,
        "model_name": model_name,
        "epoch_no": epoch_no.cast("int"),
    }
    return records.withColumns(run_columns)
