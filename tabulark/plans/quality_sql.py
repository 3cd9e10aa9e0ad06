"""DuckDB reference queries for the data quality jobs. Tests compare each job with its query."""

from tabulark.plans.quality import PROFILED_TABLES, SUSPECTED_DUPLICATES

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing,
           n_missing / nullif(n_rows, 0) AS missing_share, n_present = 0 AS all_missing
    FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
    UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))
    """ for table in PROFILED_TABLES)

COLUMN_DIFFERENCES = " UNION ALL ".join(f"""
    SELECT '{left}' AS left_column, '{right}' AS right_column, count(*) = 0 AS is_duplicate, count(*) AS n_different,
           min(txn_id) AS first_different_txn_id
    FROM card_transactions WHERE {left} IS DISTINCT FROM {right}
    """ for left, right in SUSPECTED_DUPLICATES)

LABEL_SHARES = """
WITH labelled AS (
    SELECT 'card_transactions' AS table_name, is_fraud::TEXT AS raw FROM card_transactions
    UNION ALL SELECT 'patients', outcome::TEXT FROM patients
    UNION ALL SELECT 'image_records', if(octet_length(payload) = 12296, ('0x' || hex(payload[8:8]))::INT::TEXT, NULL)
    FROM image_records
)
SELECT table_name, coalesce(raw, 'None') AS label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM labelled GROUP BY table_name, label
"""
