"""DuckDB reference queries for the transaction jobs. The tests compare each job's output with its reference query."""

_MONEY_COLUMNS_SQL = (
    "credit_limit, available_money, transaction_amount, current_balance"
)
_CATEGORY_COLUMNS_SQL = "merchant_country, pos_entry_mode, pos_condition_code, merchant_category, transaction_type"
_FRAUD_RATE_SQL = (
    "count(*) FILTER (is_fraud) AS n_fraud, avg(is_fraud::INT) AS fraud_rate"
)

DISTINCT_TRANSACTIONS_CTE = r"""
transactions AS (
    SELECT *, CASE WHEN hour(transaction_ts) > 18 THEN 'evening' WHEN hour(transaction_ts) > 12 THEN 'afternoon'
                   WHEN hour(transaction_ts) > 6 THEN 'morning' WHEN hour(transaction_ts) > 0 THEN 'midnight'
              END AS time_range
    FROM (
        SELECT DISTINCT *,
               CASE WHEN regexp_full_match(transaction_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')
                         AND NOT starts_with(transaction_time, '0000')
                    THEN try_strptime(transaction_time, '%Y-%m-%dT%H:%M:%S') END AS transaction_ts
        FROM card_transactions
    )
)"""

_REPEATS_CTE = f"""{DISTINCT_TRANSACTIONS_CTE},
charges AS (
    SELECT *, lag(txn_id) OVER earlier AS previous_txn_id,
           date_diff('second', lag(transaction_ts) OVER earlier, transaction_ts) AS gap_seconds,
           abs(transaction_amount - lag(transaction_amount) OVER earlier) AS amount_gap
    FROM transactions
    WHERE COLUMNS(['account_number', 'merchant_name', 'transaction_amount', 'transaction_ts']) IS NOT NULL
    WINDOW earlier AS (PARTITION BY account_number, merchant_name ORDER BY transaction_ts, txn_id)
),
repeats AS (SELECT * FROM charges WHERE gap_seconds <= 300 AND amount_gap <= 0.01::DOUBLE)"""

_MONEY_VALUES_CTE = f"""
money AS (
    SELECT txn_id, is_fraud, column_name, amount FROM card_transactions UNPIVOT (amount FOR column_name IN ({_MONEY_COLUMNS_SQL}))
),
summaries AS (
    SELECT column_name, count(*) AS n_values, avg(amount) AS mean_value, stddev_samp(amount) AS std_value,
           min(amount) AS min_value, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS q2,
           quantile_cont(amount, 0.75) AS q3, max(amount) AS max_value
    FROM money GROUP BY column_name
),
judged AS (
    SELECT money.*, CASE WHEN min_value < max_value THEN (amount - mean_value) / std_value END AS z_score,
           round(q1 - 1.5 * (q3 - q1), 6) AS low_fence, round(q3 + 1.5 * (q3 - q1), 6) AS high_fence,
           amount BETWEEN low_fence AND high_fence AS is_inside
    FROM money JOIN summaries USING (column_name)
),
money_columns AS (SELECT unnest(string_split('{_MONEY_COLUMNS_SQL}', ', ')) AS column_name)"""

_DENSITY_CURVES_SQL = """
shapes AS (
    SELECT column_name, is_fraud, stddev_samp(amount) * pow(count(*), -0.2) AS bandwidth,
           min(amount) - 3 * bandwidth AS first_x, max(amount) + 3 * bandwidth AS last_x
    FROM money WHERE is_fraud IS NOT NULL GROUP BY column_name, is_fraud HAVING min(amount) < max(amount)
),
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM shapes),
curves AS (
    SELECT column_name, is_fraud, point_no, bandwidth, x,
           avg(exp(-pow((x - amount) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS density
    FROM (SELECT *, first_x + point_no * (last_x - first_x) / 199 AS x FROM points)
    JOIN money USING (column_name, is_fraud) GROUP BY column_name, is_fraud, point_no, bandwidth, x
)
SELECT * REPLACE (CASE WHEN density < 1e-15 THEN 0 ELSE density END AS density) FROM curves"""

REPEATED_CHARGES = f"""
WITH {_REPEATS_CTE}
SELECT txn_id, account_number, merchant_name, transaction_ts, transaction_amount, is_fraud FROM repeats
"""

PREVIOUS_CHARGE_GAPS = f"WITH {_REPEATS_CTE} SELECT txn_id, previous_txn_id, gap_seconds, amount_gap FROM charges"

REPEAT_FRAUD_RATES = f"""
WITH {_REPEATS_CTE},
labelled AS (
    SELECT *, coalesce(merchant_category, 'None') || '|' || coalesce(transaction_type, 'None') AS category_and_type
    FROM repeats WHERE is_fraud IS NOT NULL
)
SELECT attribute, category, count(*) AS n_repeats, {_FRAUD_RATE_SQL}
FROM labelled UNPIVOT (category FOR attribute IN ({_CATEGORY_COLUMNS_SQL}, category_and_type)) GROUP BY ALL
"""

REPEAT_DENSITIES = f"""
WITH {_REPEATS_CTE},
money AS (SELECT is_fraud, column_name, amount FROM repeats UNPIVOT (amount FOR column_name IN ({_MONEY_COLUMNS_SQL}))),
{_DENSITY_CURVES_SQL}
"""

TIME_OF_DAY_COUNTS = f"""
WITH {_REPEATS_CTE},
scoped AS (
    SELECT 'all' AS scope, is_fraud, time_range, txn_id FROM transactions
    UNION ALL SELECT 'repeats', is_fraud, time_range, txn_id FROM repeats
),
cells AS (
    SELECT *, unnest(['midnight', 'morning', 'afternoon', 'evening']) AS time_range
    FROM (VALUES ('all', false), ('all', true), ('repeats', false), ('repeats', true)) AS groups(scope, is_fraud)
)
SELECT scope, is_fraud, time_range, count(txn_id) AS n_transactions
FROM cells LEFT JOIN scoped USING (scope, is_fraud, time_range) GROUP BY ALL
"""

HEADLINE_FIGURES = f"""
WITH {_REPEATS_CTE},
cells AS (
    FROM (SELECT DISTINCT txn_id AS id, COLUMNS(*) IS NULL FROM card_transactions)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
empty AS (SELECT column_name FROM cells GROUP BY column_name HAVING bool_and(is_missing))
SELECT count(*) AS n_transactions,
       (SELECT coalesce(list(column_name ORDER BY column_name), []) FROM empty) AS empty_columns,
       (SELECT count(DISTINCT id) FROM cells ANTI JOIN empty USING (column_name) WHERE is_missing) / count(*)
           AS incomplete_share,
       count(*) FILTER (transaction_amount = 0) / count(*) AS zero_amount_share,
       count(*) FILTER (is_fraud) / count(*) AS fraud_share,
       count(*) FILTER (NOT is_fraud) / count(*) AS non_fraud_share,
       (SELECT count(*) FROM repeats) AS n_repeats,
       (SELECT count(*) FROM repeats) / count(*) AS repeat_share,
       (SELECT coalesce(sum(transaction_amount), 0) FROM repeats) / nullif(sum(transaction_amount), 0)
           AS repeat_amount_share,
       (SELECT avg(transaction_amount) FROM repeats WHERE NOT is_fraud) AS mean_non_fraud_repeat
FROM transactions
"""

COMPLETE_SHARE = f"""
SELECT n_transactions, (n_transactions * (1 - incomplete_share))::BIGINT AS n_complete, incomplete_share AS lost_share
FROM ({HEADLINE_FIGURES})
"""

TRANSACTION_NUMBERS = """
SELECT txn_id, row_number() OVER (ORDER BY txn_id) AS row_no
FROM card_transactions WHERE transaction_time IS NOT NULL AND transaction_amount IS NOT NULL GROUP BY txn_id
"""

ZSCORE_OUTLIERS = f"""
WITH {_MONEY_VALUES_CTE}
SELECT DISTINCT txn_id, column_name, amount, z_score FROM judged WHERE abs(z_score) > 3
"""

ZSCORE_OUTLIER_COUNTS = f"""
WITH {_MONEY_VALUES_CTE}
SELECT column_name, count(*) FILTER (abs(z_score) > 3) AS n_outliers
FROM money_columns LEFT JOIN judged USING (column_name) GROUP BY ALL
"""

FENCE_OUTLIERS = f"""
WITH {_MONEY_VALUES_CTE}
SELECT DISTINCT txn_id, column_name, amount, if(amount < low_fence, 'low', 'high') AS side,
       if(amount < low_fence, low_fence, high_fence) AS fence
FROM judged WHERE NOT is_inside
"""

BOX_STATISTICS = f"""
WITH {_MONEY_VALUES_CTE}
SELECT column_name, coalesce(n_values, 0) AS n_values, mean_value, std_value, min_value, q1, q2, q3, max_value,
       min(amount) FILTER (is_inside) AS low_whisker, max(amount) FILTER (is_inside) AS high_whisker,
       count(*) FILTER (NOT is_inside) AS n_outliers
FROM money_columns LEFT JOIN summaries USING (column_name) LEFT JOIN judged USING (column_name) GROUP BY ALL
"""


def auto_histograms_sql(source_query: str, series: str) -> str:
    """Build SQL for auto-binned histograms of `amount` in `source_query`, grouped by the column named by `series`."""
    return f"""
    WITH scoped AS ({source_query}),
    spans AS (
        SELECT {series}, count(*) AS n, min(amount) AS low, max(amount) AS high,
               quantile_cont(amount, 0.75) - quantile_cont(amount, 0.25) AS spread,
               if(spread > 0, (high - low) * pow(n, 1 / 3) / (2 * spread), 0) AS by_spread,
               if(low = high, 1, ceil(greatest(log2(n) + 1, by_spread)))::BIGINT AS n_bins
        FROM scoped GROUP BY {series}
    ),
    binned AS (
        SELECT *, if(amount = high, n_bins - 1, floor((amount - low) / (high - low) * n_bins))::BIGINT AS bin_no
        FROM scoped JOIN spans USING ({series})
    )
    SELECT {series}, bin_no, n_bins, low + bin_no * (high - low) / n_bins AS low_edge,
           low + (bin_no + 1) * (high - low) / n_bins AS high_edge, count(*) AS n_values
    FROM binned GROUP BY ALL
    """


AMOUNT_HISTOGRAMS = auto_histograms_sql(
    """SELECT 'all' AS scope, transaction_amount AS amount FROM card_transactions WHERE transaction_amount IS NOT NULL
    UNION ALL SELECT 'over_500', transaction_amount FROM card_transactions WHERE transaction_amount > 500
    UNION ALL SELECT 'over_1200', transaction_amount FROM card_transactions WHERE transaction_amount > 1200""",
    "scope",
)

AMOUNT_DENSITY = f"""
SELECT point_no, bandwidth, x, density FROM (
    WITH money AS (
        SELECT '' AS column_name, false AS is_fraud, transaction_amount AS amount
        FROM card_transactions WHERE transaction_amount IS NOT NULL
    ), {_DENSITY_CURVES_SQL}
)
"""

MONEY_DENSITIES = f"WITH {_MONEY_VALUES_CTE}, {_DENSITY_CURVES_SQL}"

CATEGORY_FRAUD_RATES = f"""
WITH cells AS (
    SELECT unnest(if(category IS NULL, ['kept'], ['kept', 'dropped'])) AS null_mode, attribute,
           coalesce(category, 'None') AS category, is_fraud
    FROM card_transactions UNPIVOT INCLUDE NULLS (category FOR attribute IN ({_CATEGORY_COLUMNS_SQL}))
    WHERE is_fraud IS NOT NULL
)
SELECT null_mode, attribute, category, count(*) AS n_rows, {_FRAUD_RATE_SQL} FROM cells GROUP BY ALL
"""

CATEGORY_PAIR_FRAUD_RATES = f"""
WITH cells AS (
    SELECT unnest(if(merchant_category || transaction_type IS NULL, ['kept'], ['kept', 'dropped'])) AS null_mode,
           coalesce(merchant_category, 'None') AS merchant_category,
           coalesce(transaction_type, 'None') AS transaction_type, is_fraud
    FROM card_transactions WHERE is_fraud IS NOT NULL
)
SELECT null_mode, merchant_category, transaction_type, count(*) AS n_rows, {_FRAUD_RATE_SQL} FROM cells GROUP BY ALL
"""

CARD_CHECK_CROSSTAB = """
WITH checks AS (
    SELECT is_fraud, card_cvv = entered_cvv AS cvv_match, length(card_last4::TEXT) = 4 AS is_four_digits
    FROM card_transactions WHERE is_fraud IS NOT NULL
)
SELECT check_name, coalesce(passed::TEXT, 'Total') AS check_result, count(*) FILTER (NOT is_fraud) AS n_non_fraud,
       count(*) FILTER (is_fraud) AS n_fraud, count(*) AS n_rows, avg(is_fraud::INT) AS fraud_rate
FROM checks UNPIVOT (passed FOR check_name IN (cvv_match, is_four_digits)) GROUP BY check_name, ROLLUP (passed)
"""

CARD_SUFFIX_RANKS = """
SELECT card_last4::TEXT AS last4_text, length(last4_text) <> 4 AS is_irregular, count(*) AS n_rows,
       count(*) FILTER (is_fraud) AS n_fraud, (row_number() OVER (ORDER BY n_fraud DESC, card_last4))::INT AS fraud_rank
FROM card_transactions WHERE card_last4 IS NOT NULL GROUP BY card_last4
"""
