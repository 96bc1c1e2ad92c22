"""DuckDB SQL reference queries for the mean baseline sweeps and the input rows of other sweeps."""

from respframe.plans import ingest_sql
from respframe.plans.inputs_sql import METRICS, MODELLING
from respframe.plans.scoring_sql import forward_pass


def _baseline_scores_sql(train_predicate: str) -> str:
    """Build a query that scores every baseline sweep run, fitted on the training rows matching `train_predicate`."""
    return f"""
WITH {MODELLING},
folded AS (
    SELECT data_config, delivery, context, readout, value,
           CASE WHEN data_config = 'lines' AND NOT contains(context, 'LINE_') THEN 'train'
                WHEN data_config = 'val_only' AND split = 'test' THEN 'train' ELSE split END AS fold
    FROM (SELECT *, unnest(['all', 'lines', 'val_only']) AS data_config FROM modelling)
),
fitted AS (FROM folded WHERE fold = 'train' AND {train_predicate}),
means AS (SELECT data_config, context, readout, avg(value) AS mean FROM fitted GROUP BY ALL),
fallbacks AS (SELECT data_config, avg(mean) AS fallback FROM means GROUP BY ALL),
overall AS (SELECT data_config, avg(value) AS global_mean FROM fitted GROUP BY ALL),
held_out AS (
    SELECT data_config, fold AS split, value, global_mean, coalesce(mean, fallback) AS readout_mean,
           unnest([13, 17])::BIGINT AS trial
    FROM folded JOIN fallbacks USING (data_config) JOIN overall USING (data_config)
    LEFT JOIN means USING (data_config, context, readout)
    WHERE fold <> 'train'
)
SELECT data_config, model_id, trial, split, {METRICS}
FROM held_out UNPIVOT (prediction FOR model_id IN (global_mean, readout_mean))
GROUP BY data_config, model_id, trial, split
"""


BASELINE_SWEEP_SCORES = _baseline_scores_sql("true")

REEVALUATED_SCORES = f"""
({_baseline_scores_sql("delivery = 1")})
UNION ALL
(
    WITH {MODELLING},
    held_out AS (FROM modelling WHERE split <> 'train' AND contains(context, 'LINE_')),
    {forward_pass("held_out", "true")}
    SELECT 'lines', model, trial, split, {METRICS}
    FROM held_out JOIN predictions USING (row_id) GROUP BY model, trial, split
)
"""

ROWS_ACROSS_STUDIES = f"""
WITH assays AS (
    SELECT 'compound' AS study, * FROM ({ingest_sql.COMPOUND_MEANS})
    UNION ALL SELECT 'knockout', * FROM ({ingest_sql.KNOCKOUT_MEANS})
),
studies AS (
    FROM assays SEMI JOIN (FROM ({ingest_sql.ASSAY_CONTEXTS}) WHERE registered) ON study = assay AND context = cell_line
    UNION ALL SELECT 'cell', * FROM ({ingest_sql.CELL_MEANS})
    UNION ALL SELECT 'growth', * FROM ({ingest_sql.GROWTH_VIABILITY})
)
SELECT unnest(CASE WHEN study = 'growth' AND context = 'braq7' THEN ['alone', 'pooled'] ELSE ['pooled'] END)
           AS data_config,
       study, context AS cell_line, perturbation, readout, value
FROM studies WHERE isfinite(value)
"""
