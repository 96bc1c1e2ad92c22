"""Copy a small data directory, injecting edge-case names, ids and numbers that still conform to the schemas.

All names and malformed lines here are synthetic test data.
"""

from pathlib import Path

from tests.comparison import connect

EDGE_CASE_CONTEXTS = {
    "TOVX": "Tοvχ αβ/γ",
    "BRAQ7": 'B,R "A" Q\'7',
    "HEPQ-2": "h" * 400,
    "SKW": " [s]{k}*w? ",
    "MYL 58T": "%2F=+\\",
    "GLIQ_X1": "null",
}
EDGE_CASE_DATASETS = {"herb_lib": "Herb Lib/ü", "liver_tox": "007"}
EDGE_CASE_PERTURBATIONS = (
    "",
    "+",
    "A++B",
    "Control+Control",
    "control",
    "x\ny",
    "😀",
    "￮",
    "B+A+B",
    "Q",
)


def _renamed(column: str, mapping: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {_quote_sql_string(old)} THEN {_quote_sql_string(new)}"
        for old, new in mapping.items()
    )
    return f"CASE {column} {cases} ELSE {column} END"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _inject_edge_values(column: str, key: str) -> str:
    edge_values = "['inf'::DOUBLE, '-inf', 'nan', NULL, -0.0]"
    return f"CASE WHEN hash({key}, '{column}') % 100 < 5 THEN {edge_values}[1 + (hash({key}) % 5)::INT] ELSE {column} END"


def write_edge_case_copy(source_dir: str, target_dir: Path) -> None:
    edge_case_names = f"[{', '.join(map(_quote_sql_string, EDGE_CASE_PERTURBATIONS))}]"
    sorted_perturbations = (
        "(SELECT list(DISTINCT perturbation ORDER BY perturbation DESC) FROM responses)"
    )
    pair_key_exprs = f"""
        {_renamed("dataset", EDGE_CASE_DATASETS)} AS dataset, {_renamed("context", EDGE_CASE_CONTEXTS)} AS context,
        coalesce({edge_case_names}[list_position({sorted_perturbations}, perturbation)], perturbation) AS perturbation
    """
    vector_padding = "repeat(' 0.25', 199)"
    table_queries = {
        "responses": f"""
            SELECT * REPLACE ({pair_key_exprs}, (row_id - 3000) * abs(row_id - 3000) * 999983 AS row_id,
                              {_inject_edge_values("value", "row_id")} AS value, {_inject_edge_values("time_h", "row_id")} AS time_h,
                              {_inject_edge_values("log_dose", "row_id")} AS log_dose)
            FROM responses""",
        "split_labels": f"SELECT * REPLACE ({pair_key_exprs}) FROM split_labels",
        "model_weights": f"SELECT * REPLACE ({_renamed('symbol', EDGE_CASE_CONTEXTS | EDGE_CASE_DATASETS)} AS symbol) FROM model_weights",
        "signatures": f"""
            SELECT * REPLACE ({_renamed("cell_type", EDGE_CASE_CONTEXTS)} AS cell_type,
                              source_file || repeat('λ', 200) AS source_file,
                              {_inject_edge_values("dose_um", "sample_id")} AS dose_um,
                              {_inject_edge_values("time_h", "sample_id")} AS time_h)
            FROM signatures""",
        "assay_info": f"SELECT * REPLACE ({_renamed('cell_line', EDGE_CASE_CONTEXTS)} AS cell_line) FROM assay_info",
        "assay_matrix": f"""
            SELECT sig_id, assay,
                   list_transform(zscores, lambda z, no: ({_inject_edge_values("z", "sig_id || no")})::FLOAT) AS zscores
            FROM assay_matrix""",
        "cells": f"""
            SELECT * REPLACE ({_renamed("cell_line", EDGE_CASE_CONTEXTS)} AS cell_line) FROM cells
            UNION ALL (SELECT -1, 'lonely', 'A++non-targeting', NULL, zscores, counts FROM cells ORDER BY 1 LIMIT 1)
            UNION ALL (SELECT -2, 'empty', '', NULL, zscores, [] FROM cells ORDER BY 1 LIMIT 1)
            UNION ALL (SELECT -3, 'unnamed', NULL, NULL, zscores, counts FROM cells ORDER BY 1 LIMIT 1)""",
        "vector_lines": f"""
            FROM vector_lines UNION ALL VALUES
                ('coexpression/only header.txt', 1, '0 200'),
                ('coexpression/z.txt', 1, '5 200'),
                ('coexpression/z.txt', 2, 'SUFFIX 1f' || {vector_padding}),
                ('coexpression/z.txt', 3, 'ENDLESS inf' || {vector_padding}),
                ('coexpression/z.txt', 4, 'Éxtra 1e-3' || {vector_padding} || ' ignored'),
                ('coexpression/z.txt', 5, 'Éxtra 2' || {vector_padding}),
                ('coexpression/z.txt', 6, ' 1' || {vector_padding}),
                ('effect/y.csv', 1, 'line_id,ALONE'),
                ('effect/z.csv', 1, 'line_id,A (1) (22),B (x),A (3)'),
                ('effect/z.csv', 2, ''),
                ('effect/z.csv', 7, 'L1,1,n/a,3,4')""",
        "events": f"""
            SELECT * REPLACE (CASE WHEN event_id % 97 > 0 THEN ts END AS ts, nullif(event_type, 'view') AS event_type,
                              {_inject_edge_values("value", "event_id")} AS value)
            FROM events""",
        "run_files": """
            FROM run_files UNION ALL VALUES
                ('results/trailing/training_log.json', '{"trial": 1} {"trial": 2}'),
                ('results/list/training_log.json', '[{"trial": 1}]'),
                ('results/none/epochs.json', '{"batch_size": 1, "epochs": []}'),
                ('elsewhere/run/epochs.json', '{"batch_size": 1, "epochs": [{"epoch": 0}]}')""",
    }
    connection = connect(source_dir)
    for name in (*table_queries, "growth_screen", "panel_genes", "annotation_lines"):
        connection.execute(
            f"COPY ({table_queries.get(name, f'FROM {name}')}) TO '{target_dir / name}.parquet'"
        )
