"""DuckDB reference queries for the tract jobs that do not train a model. Tests check each job against its query."""

from tabulark.sources.schemas import TRACT_FEATURES

_STANDARDIZED_FEATURES_SQL = ", ".join(
    f"""({name} - avg({name}) FILTER (NOT is_test) OVER ())
        / coalesce(nullif(stddev_pop({name}) FILTER (NOT is_test) OVER (), 0), 1)"""
    for name in TRACT_FEATURES
)

SCALED_SPLIT = f"""
SELECT tract_id, is_test, [{_STANDARDIZED_FEATURES_SQL}] AS features
FROM (
    SELECT *, ('0x' || md5('1:' || tract_id)[:8])::BIGINT % 5 = 0 AS is_test
    FROM census_tracts WHERE COLUMNS(* EXCLUDE state_name) IS NOT NULL
)
"""


def _tensor_sql(tensor_name: str) -> str:
    return f"(SELECT weights::DOUBLE[] FROM model_weights WHERE tensor_name = 'mlp.{tensor_name}')"


def _dense_layer_sql(layer_name: str, input_table: str, activation_sql: str) -> str:
    pre_activation_sql = "list_dot_product(weight[(unit - 1) * len(x) + 1 : unit * len(x)], x) + bias[unit]"
    return f"""
    SELECT tract_id, [{activation_sql} FOR z IN [{pre_activation_sql} FOR unit IN range(1, len(bias) + 1)]] AS x
    FROM (SELECT *, {_tensor_sql(f"{layer_name}.weight")} AS weight, {_tensor_sql(f"{layer_name}.bias")} AS bias FROM {input_table})"""


SAVED_NETWORK_PREDICTIONS = f"""
WITH inputs AS (
    SELECT tract_id, [(raw[i] - mean[i]) / scale[i] FOR i IN range(1, len(raw) + 1)] AS x
    FROM (
        SELECT tract_id, [{", ".join(TRACT_FEATURES)}] AS raw,
               {_tensor_sql("input.mean")} AS mean, {_tensor_sql("input.scale")} AS scale
        FROM census_tracts WHERE COLUMNS({list(TRACT_FEATURES)}) IS NOT NULL
    )
),
first_layer AS ({_dense_layer_sql("fc1", "inputs", "if(z > 0, z, exp(z) - 1)")}),
second_layer AS ({_dense_layer_sql("fc2", "first_layer", "if(z > 0, z, exp(z) - 1)")}),
outputs AS ({_dense_layer_sql("fc3", "second_layer", "z")})
SELECT tract_id, drunk_driving_pct AS actual, x[1] AS prediction FROM census_tracts LEFT JOIN outputs USING (tract_id)
"""
