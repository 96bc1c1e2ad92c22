"""Shared SQL fragments for the DuckDB reference queries. Tests compare each job with its reference query."""

PAIRS = """
pairs AS (SELECT dataset, context, perturbation, arg_min(split, label_id) AS split FROM split_labels GROUP BY ALL)
"""

LABELLED = f"""
{PAIRS},
labelled AS (SELECT * FROM responses JOIN pairs USING (dataset, context, perturbation))
"""

MODELLING = f"""
{LABELLED},
modelling AS (SELECT * FROM labelled WHERE isfinite(value))
"""

ABS_SUM = "coalesce(sum(abs(value)) FILTER (isfinite(value)), 0) AS abs_sum"

METRICS = """
count(*) AS n_rows,
round(sqrt(avg((value - prediction) ^ 2)) + 1e-10, 4) AS rmse,
round(avg(abs(value - prediction)) + 1e-10, 4) AS mae,
round(CASE WHEN min(value) < max(value) THEN 1 - avg((value - prediction) ^ 2) / var_pop(value)
           ELSE bool_and(value = prediction)::DOUBLE END + 1e-10, 4) AS r2,
round(CASE WHEN min(value) < max(value) AND min(prediction) < max(prediction) THEN corr(value, prediction)
           ELSE 'NaN'::DOUBLE END + 1e-10, 4) AS pearson
"""

IS_INFORMATIVE = """
(contains(symbol, 'CRISPR')
 OR (regexp_matches(symbol, '^[A-Za-z]') AND NOT regexp_matches(left(symbol, length(symbol) - 1), '[A-Z]')))
"""


def vocabulary_of(relation: str) -> str:
    """Return the SQL for a `vocabulary` CTE built from `relation`."""
    return f"""
vocabulary AS (
    SELECT kind, symbol,
           row_number() OVER (PARTITION BY kind ORDER BY NOT (kind = 'perturbation' AND symbol = 'Control'), symbol) - 1
               AS code
    FROM (SELECT 'dataset' AS kind, dataset AS symbol FROM {relation}
          UNION SELECT 'context', context FROM {relation}
          UNION SELECT 'readout', readout FROM {relation}
          UNION SELECT 'perturbation', unnest(string_split(perturbation, '+')) FROM {relation}
          UNION SELECT 'perturbation', 'Control')
)
"""


def to_finite(column: str, inf_replacement: int = 0) -> str:
    """Return SQL that makes a model input finite: +/-infinity becomes +/-`inf_replacement`, NaN and NULL become 0."""
    replacement_expr = f"sign({column}) * {inf_replacement}"
    return f"CASE WHEN isfinite({column}) THEN {column} WHEN isinf({column}) THEN {replacement_expr} ELSE 0 END"
