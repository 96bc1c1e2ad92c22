"""DuckDB SQL equivalents of the scoring jobs, including the network forward pass."""

from respframe.plans.encoding_sql import VOCABULARY_DIFFERENCES
from respframe.plans.inputs_sql import IS_INFORMATIVE, METRICS, MODELLING, to_finite

_BASELINES = f"""
{MODELLING},
means AS (
    SELECT context, readout, avg(value) AS mean, count(*) FILTER (perturbation = 'Control') AS n_controls,
           avg(value) FILTER (perturbation = 'Control') AS control_value
    FROM modelling WHERE split = 'train' GROUP BY ALL
),
held_out AS (
    SELECT *, coalesce(mean, (SELECT avg(mean) FROM means)) AS readout_mean,
           (SELECT avg(value) FROM modelling WHERE split = 'train') AS global_mean
    FROM modelling LEFT JOIN means USING (context, readout) WHERE split <> 'train'
)
"""

READOUT_MEAN_PREDICTIONS = f"""
WITH {_BASELINES} SELECT row_id, split, value, readout_mean AS prediction, mean IS NULL AS is_fallback FROM held_out
"""

CONTROL_PREDICTIONS = f"""
WITH {_BASELINES}
SELECT row_id, split, value, coalesce(n_controls, 0) AS n_controls, control_value AS prediction FROM held_out
"""

BASELINE_SCORES = f"""
WITH {_BASELINES}
SELECT model_id, split, {METRICS}, round(max(abs(value - prediction)) + 1e-10, 4) AS max_error
FROM held_out UNPIVOT (prediction FOR model_id IN (global_mean, readout_mean, control_value))
GROUP BY model_id, split
"""

PRODUCTION_NETWORK = "model = 'net_a' AND trial = 13"


def _dense_layer(number: int) -> str:
    """Build the CTE that applies a dense layer to `signal_<number>`, for the networks that have that layer."""
    input_expr = "signal" if number == 0 else "[greatest(unit, 0) FOR unit IN signal]"
    return f"""
signal_{number + 1} AS (
    SELECT model, trial, row_id, list(list_dot_product(weights, taken) + bias ORDER BY row_no) AS signal
    FROM (SELECT model, trial, row_id, {input_expr} AS taken FROM signal_{number})
    JOIN (FROM network WHERE layer = 'dense_{number}') USING (model, trial)
    GROUP BY ALL
)"""


def forward_pass(relation: str, network_filter: str) -> str:
    """Build CTEs that score `relation` with the networks matching `network_filter` (up to three dense layers).

    `signal_0` holds the input vectors and `predictions` holds the outputs, keyed by model, trial and row_id.
    """
    return f"""
network AS (
    SELECT model, trial, layer, row_no, symbol, weights::DOUBLE[] AS weights, bias::DOUBLE AS bias
    FROM model_weights WHERE {network_filter}
),
bag_elements AS (
    SELECT model, trial, perturbation, unnest(coalesce(known.weights, control)) AS element,
           unnest(range(len(control))) AS place
    FROM (SELECT perturbation, 'perturbation' AS layer, unnest(string_split(perturbation, '+')) AS symbol
          FROM (SELECT DISTINCT perturbation FROM {relation}))
    JOIN (SELECT model, trial, layer, weights AS control FROM network WHERE row_no = 0) USING (layer)
    LEFT JOIN network AS known USING (model, trial, layer, symbol)
),
bags AS (
    SELECT model, trial, perturbation, list(mean ORDER BY place) AS pooled
    FROM (SELECT model, trial, perturbation, place, avg(element) AS mean FROM bag_elements GROUP BY ALL) GROUP BY ALL
),
projections AS (
    SELECT model, trial, list([weights[1], bias] ORDER BY row_no) FILTER (layer = 'log_dose') AS of_dose,
           list([weights[1], bias] ORDER BY row_no) FILTER (layer = 'time_h') AS of_time
    FROM network GROUP BY ALL
),
signal_0 AS (
    SELECT model, trial, row_id,
           of_dataset || of_context || pooled || of_readout || [line[1] * dose + line[2] FOR line IN of_dose]
               || [line[1] * duration + line[2] FOR line IN of_time] AS signal
    FROM (SELECT *, {to_finite("log_dose", 5)} AS dose, {to_finite("time_h")} AS duration FROM {relation})
    JOIN bags USING (perturbation) JOIN projections USING (model, trial)
    JOIN (SELECT model, trial, symbol AS dataset, weights AS of_dataset FROM network WHERE layer = 'dataset')
        USING (model, trial, dataset)
    JOIN (SELECT model, trial, symbol AS context, weights AS of_context FROM network WHERE layer = 'context')
        USING (model, trial, context)
    JOIN (SELECT model, trial, symbol AS readout, weights AS of_readout FROM network WHERE layer = 'readout')
        USING (model, trial, readout)
),
{",".join(map(_dense_layer, range(3)))},
predictions AS (
    SELECT model, trial, row_id, arg_max(unit, depth) AS prediction
    FROM (SELECT model, trial, row_id, signal[1] AS unit, 1 AS depth FROM signal_1
          UNION ALL SELECT model, trial, row_id, signal[1], 2 FROM signal_2
          UNION ALL SELECT model, trial, row_id, signal[1], 3 FROM signal_3)
    GROUP BY ALL
)
"""


INPUT_FEATURES = f"""
WITH {forward_pass("responses", "model = 'net_c' AND trial = 13")} SELECT row_id, signal AS features FROM signal_0
"""

NETWORK_PREDICTIONS = f"WITH {forward_pass('responses', PRODUCTION_NETWORK)} SELECT row_id, prediction FROM predictions"

VALIDATION_ERRORS = f"""
WITH {MODELLING}, val AS (FROM modelling WHERE split = 'val'), {forward_pass("val", PRODUCTION_NETWORK)}
SELECT CASE WHEN grouping(context) = 1 THEN 'all' ELSE 'context' END AS scope, coalesce(context, '') AS context,
       count(*) AS n_rows, sum((value - prediction) ^ 2) AS sum_sq, sqrt(sum_sq / n_rows) AS rmse
FROM val JOIN predictions USING (row_id) GROUP BY ROLLUP (val.context) HAVING count(*) > 0
"""

NETWORK_SCORES = f"""
WITH {MODELLING}, held_out AS (FROM modelling WHERE split <> 'train'), {forward_pass("held_out", "true")}
SELECT model, trial, split, {METRICS} FROM held_out JOIN predictions USING (row_id) GROUP BY model, trial, split
"""


def _average_rank(number: str) -> str:
    window_clause = f"OVER (PARTITION BY model, trial, split ORDER BY {number})"
    return f"(rank() {window_clause} + count(*) {window_clause}) / 2"


RANK_AND_PROFILE_SCORES = f"""
WITH {MODELLING}, held_out AS (FROM modelling WHERE split <> 'train'), {forward_pass("held_out", "true")},
scored AS (
    SELECT *, {_average_rank("value")} AS true_rank, {_average_rank("prediction")} AS predicted_rank
    FROM held_out JOIN (SELECT * REPLACE (round(prediction, 11) AS prediction) FROM predictions) USING (row_id)
),
profiles AS (
    SELECT model, trial, split, count(*) AS n_profiles, avg(correlation) AS mean
    FROM (SELECT model, trial, split, corr(value, prediction) AS correlation
          FROM scored GROUP BY model, trial, split, dataset, context, perturbation
          HAVING min(value) < max(value) AND min(prediction) < max(prediction))
    GROUP BY ALL
)
SELECT model, trial, split, n_rows, round(coalesce(correlation, 'NaN') + 1e-10, 4) AS spearman,
       coalesce(n_profiles, 0) AS n_profiles, round(coalesce(mean, 'NaN') + 1e-10, 4) AS profile_pearson
FROM (SELECT model, trial, split, count(*) AS n_rows, corr(true_rank, predicted_rank) AS correlation
      FROM scored GROUP BY ALL)
LEFT JOIN profiles USING (model, trial, split)
"""

_ENSEMBLE_MODEL_FILTER = (
    f"model NOT IN (SELECT model FROM ({VOCABULARY_DIFFERENCES}) WHERE NOT is_equal)"
)

ENSEMBLE_PREDICTIONS = f"""
WITH {forward_pass("responses", _ENSEMBLE_MODEL_FILTER)}
SELECT model, row_id, count(*) AS n_trials, avg(prediction) AS prediction, stddev_samp(prediction) AS std_dev
FROM predictions GROUP BY model, row_id
"""

# Matches the Spark job only up to 10,000 informative perturbations; above that limit the job samples them.
EXPORTED_PREDICTIONS = f"""
WITH symbols AS (FROM model_weights WHERE model = 'net_a' QUALIFY trial = min(trial) OVER ()),
axes AS (
    SELECT list(symbol) FILTER (layer = 'context') AS contexts, list(symbol) FILTER (layer = 'readout') AS readouts,
           list(symbol) FILTER (layer = 'perturbation' AND {IS_INFORMATIVE}) AS perturbations
    FROM symbols
),
grid AS (
    SELECT *, row_number() OVER (ORDER BY context, perturbation, readout) AS row_id, 'atlas_p1' AS dataset,
           1::DOUBLE AS log_dose, 24::DOUBLE AS time_h
    FROM (SELECT context, perturbation, unnest(readouts) AS readout
          FROM (SELECT context, readouts, unnest(perturbations) AS perturbation
                FROM (SELECT *, unnest(contexts) AS context FROM axes)))
),
{forward_pass("grid", "model = 'net_a'")},
measured AS (
    SELECT context, perturbation, readout, avg(value) AS truth FROM responses WHERE isfinite(value) GROUP BY ALL
)
SELECT context, perturbation, readout, avg(prediction) AS prediction, stddev_samp(prediction) AS std_dev, truth
FROM grid JOIN predictions USING (row_id) LEFT JOIN measured USING (context, perturbation, readout)
GROUP BY context, perturbation, readout, truth
"""

LEARNED_VECTORS = f"""
SELECT model, layer AS kind, symbol, weights AS vector FROM model_weights
QUALIFY trial = min(trial) OVER (PARTITION BY model)
    AND (layer = 'context' OR (layer = 'perturbation' AND {IS_INFORMATIVE}))
"""
