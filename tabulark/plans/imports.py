"""Job that imports an arbitrary CSV file into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulark.jobs import job
from tabulark.sources.csv_files import import_csv
from tabulark.sources.tables import JobOutput


@job
def csv_file_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Load the CSV file at `data_dir` in parallel, with its records numbered in file order. Writes `records`.

    `schema` is a DDL string, such as 'zip string, day date', that sets the types of the listed columns. Other types
    are inferred from all records. Fields may span lines, a quote within an unquoted field is read literally, and empty
    fields become null. Extra fields, unclosed quotes and type mismatches raise an error.
    """
    dtypes = (
        {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if schema
        else {}
    )
    return JobOutput(spark, output_dir, "csv_file_import").write(
        "records", import_csv(spark, data_dir, dtypes)
    )
