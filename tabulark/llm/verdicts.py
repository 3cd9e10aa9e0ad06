"""Filter full documents using keep/drop decisions computed on a narrow projection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.storage import materialize
from tabulark.llm.wide_joins import wide_join


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return the documents whose id is flagged as `kept` in `decisions`, preserving all columns.

    `decisions` must have one row per document. Rows are deduplicated on id and text. Different texts that share an id
    are kept or dropped together.
    """
    decisions_by_id = decisions.groupBy(id_column).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicated = materialize(
        decisions_by_id.where("NOT kept OR n_rows > 1"), "dropped-ids"
    )
    unique_docs = wide_join(
        docs, dropped_or_duplicated.select(id_column), id_column, "anti"
    )
    if (
        duplicate_ids := dropped_or_duplicated.where("kept").select(id_column)
    ).isEmpty():
        return unique_docs
    return unique_docs.union(
        wide_join(docs, duplicate_ids, id_column, "semi").dropDuplicates(
            [id_column, text_column]
        )
    )
