"""DuckDB SQL batch queries that compute the final output of the streaming jobs from the full tables."""

from respframe.plans.ingest_sql import LONG_ROWS
from respframe.plans.inputs_sql import ABS_SUM, LABELLED
from respframe.plans.scoring_sql import PRODUCTION_NETWORK, forward_pass

FLATTENED_TOTALS = f"""
SELECT dataset, context, readout, count(*) AS n_rows, count(DISTINCT sample_id) AS n_samples, {ABS_SUM}
FROM ({LONG_ROWS}) GROUP BY dataset, context, readout
"""

STORED_TOTALS = f"""
WITH {LABELLED}
SELECT dataset, context, split, count(*) AS n_rows, count(*) AS catalog_rows, {ABS_SUM}
FROM labelled GROUP BY dataset, context, split
"""

SCORING_STATUS = f"""
WITH {forward_pass("responses", PRODUCTION_NETWORK)}
SELECT row_id,
       CASE WHEN dataset NOT IN (SELECT symbol FROM network WHERE layer = 'dataset') THEN 'unknown_dataset'
            WHEN context NOT IN (SELECT symbol FROM network WHERE layer = 'context') THEN 'unknown_context'
            WHEN readout NOT IN (SELECT symbol FROM network WHERE layer = 'readout') THEN 'unknown_readout'
            ELSE 'scored' END AS status,
       prediction
FROM responses LEFT JOIN predictions USING (row_id)
"""

CONTEXT_ERRORS = f"""
WITH {forward_pass("responses", PRODUCTION_NETWORK)}
SELECT context, count(*) AS n_rows, sum((value - prediction) ^ 2) AS sum_sq, sqrt(sum_sq / n_rows) AS rmse
FROM responses JOIN predictions USING (row_id) WHERE isfinite(value) GROUP BY context
"""

DAILY_EVENT_TOTALS = """
SELECT date_trunc('day', ts)::TIMESTAMP AS window_start, event_type, count(*) AS n_rows,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS total
FROM events GROUP BY ALL
"""
