"""DuckDB reference queries for the gene name and embedding jobs."""

from respframe.plans.inputs_sql import vocabulary_of

_GENES = """
genes AS (
    SELECT line_no, fields[2] AS gene, fields[4] AS locus_type, fields[5] AS aliases, fields[6] AS previous,
           fields[7] AS stable_id
    FROM (SELECT line_no, string_split(body, chr(9)) AS fields FROM annotation_lines
          WHERE file_name = 'nomenclature.tsv' AND line_no > 1)
)
"""

GENE_RENAMES = f"""
WITH {_GENES},
claims AS (
    SELECT gene AS symbol, 0 AS kind, 0 AS derived, * FROM genes
    UNION ALL SELECT unnest(string_split(previous, '|')), 1, 0, * FROM genes
    UNION ALL SELECT unnest(string_split(aliases, '|')), 2, 0, * FROM genes
    UNION ALL SELECT upper(gene), 2, 1, * FROM genes WHERE regexp_matches(gene, '[a-z]')
)
SELECT symbol, gene AS rename_to, kind > 0 AND count(*) OVER (PARTITION BY symbol, kind) > 1 AS is_ambiguous,
       locus_type = 'gene with protein product' AS is_protein_coding
FROM claims WHERE symbol <> ''
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY kind, derived, line_no) = 1
"""

STABLE_IDS = f"""
WITH {_GENES}
SELECT stable_id, arg_min(gene, line_no) AS rename_to, count(*) > 1 AS is_ambiguous
FROM genes WHERE stable_id <> '' GROUP BY stable_id
"""

_WORD_VECTORS = """
parsed AS (
    SELECT file_name, line_no, fields[1] AS symbol, len(fields) AS n_fields,
           [try_cast(number AS DOUBLE)::FLOAT FOR number IN fields[2:201]] AS numbers,
           len([number FOR number IN numbers IF isfinite(number)]) = 200 AND symbol <> '' AS is_valid
    FROM (SELECT *, string_split(body, ' ') AS fields FROM vector_lines
          WHERE starts_with(file_name, 'coexpression/') AND line_no > 1)
),
winners AS (
    SELECT * FROM parsed WHERE is_valid QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_name, line_no) = 1
),
knockouts AS (
    SELECT CASE WHEN symbol = 'Control' THEN symbol ELSE 'CRISPR-KO_' || symbol END AS symbol,
           CASE WHEN symbol = 'Control' THEN [0::FLOAT FOR number IN numbers] ELSE numbers END AS vector
    FROM winners
)
"""

COEXPRESSION_VECTORS = f"""
WITH {_WORD_VECTORS}
SELECT symbol, row_number() OVER (ORDER BY symbol <> 'Control', symbol) - 1 AS row_no, vector FROM knockouts
"""

ENCODED_VECTORS = f"""
WITH {_WORD_VECTORS}, {vocabulary_of("responses")}
SELECT code, symbol, vector FROM knockouts JOIN vocabulary USING (symbol) WHERE kind = 'perturbation'
"""

RENAMED_VECTORS = f"""
WITH {_WORD_VECTORS},
renamed AS (SELECT *, coalesce(rename_to, symbol) AS new_symbol FROM parsed LEFT JOIN ({GENE_RENAMES}) USING (symbol))
SELECT new_symbol AS symbol, renamed.symbol AS old_symbol, count(*) OVER (PARTITION BY new_symbol) AS n_lines,
       CASE WHEN new_symbol = 'Control' THEN [0::FLOAT FOR number IN numbers] ELSE numbers END AS vector
FROM renamed WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY new_symbol ORDER BY file_name, line_no) = 1
"""

EMBEDDING_FILE_ERRORS = f"""
WITH {_WORD_VECTORS},
files AS (SELECT DISTINCT file_name FROM vector_lines WHERE starts_with(file_name, 'coexpression/'))
SELECT file_name, count(line_no) AS n_lines, count(*) FILTER (symbol = '') AS n_no_symbol,
       count(*) FILTER (symbol <> '' AND n_fields < 201) AS n_short,
       count(*) FILTER (symbol <> '' AND n_fields >= 201 AND NOT is_valid) AS n_bad_number,
       count(*) FILTER (is_valid AND won IS NULL) AS n_repeated, count(won) AS n_good, n_good = n_lines AS passed
FROM files LEFT JOIN parsed USING (file_name)
LEFT JOIN (SELECT file_name, line_no, true AS won FROM winners) USING (file_name, line_no)
GROUP BY file_name
"""

NETWORK_VECTORS = """
WITH matched AS (
    SELECT genes.file_name, genes.line_no, genes.body AS symbol,
           [try_cast(number AS DOUBLE)::FLOAT FOR number IN string_split(vectors.body, chr(9))] AS numbers
    FROM vector_lines AS genes JOIN vector_lines AS vectors
      ON vectors.file_name = left(genes.file_name, -6) || '.vectors' AND vectors.line_no = genes.line_no
    WHERE genes.file_name LIKE 'network/%.genes'
)
SELECT symbol, CASE WHEN symbol = 'Control' THEN [0::FLOAT FOR number IN numbers] ELSE numbers END AS vector
FROM matched
WHERE symbol <> '' AND len(numbers) = 800 AND len([number FOR number IN numbers IF isfinite(number)]) = 800
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY file_name, line_no) = 1
"""

GENE_EFFECT_VECTORS = r"""
WITH lines AS (
    SELECT file_name, line_no, string_split(body, ',')[2:] AS fields FROM vector_lines
    WHERE starts_with(file_name, 'effect/')
),
cells AS (SELECT file_name, line_no, unnest(fields) AS field, unnest(range(len(fields))) AS column_no FROM lines),
numbers AS (
    SELECT file_name, column_no, header, line_no, try_cast(field AS DOUBLE)::FLOAT AS parsed,
           CASE WHEN isfinite(parsed) THEN parsed END AS number
    FROM (SELECT file_name, column_no, field AS header FROM cells WHERE line_no = 1)
    JOIN (SELECT file_name, line_no FROM lines) USING (file_name)
    LEFT JOIN cells USING (file_name, line_no, column_no)
)
SELECT file_name, column_no, regexp_replace(header, ' \(\d+\)', '', 'g') AS symbol,
       list(number ORDER BY line_no)[2:] AS vector, count(*) FILTER (line_no > 1 AND number IS NULL) AS n_missing
FROM numbers GROUP BY ALL
"""

PATHWAY_MEMBERSHIP = r"""
WITH lines AS (
    SELECT line_no, string_split(regexp_replace(body, '\s+$', ''), chr(9)) AS fields FROM annotation_lines
    WHERE file_name = 'pathways.gmt' AND regexp_matches(body, '\S')
),
pathways AS (
    SELECT arg_max([gene FOR gene IN fields[3:] IF gene <> ''], line_no) AS genes, min(line_no) AS first_line
    FROM lines GROUP BY fields[1]
),
members AS (
    SELECT unnest(genes) AS symbol, place
    FROM (SELECT genes, row_number() OVER (ORDER BY len(genes) DESC, first_line) AS place FROM pathways)
),
places AS (
    SELECT symbol, list(place) AS places, (SELECT least(200, count(*)) FROM pathways) AS n FROM members GROUP BY 1
)
SELECT symbol, [list_contains(places, place)::FLOAT FOR place IN range(1, n + 1)] AS vector FROM places
"""

POOLED_VECTORS = """
WITH vectors AS (
    SELECT symbol, weights::DOUBLE[] AS vector FROM model_weights
    WHERE model = 'net_a' AND trial = 13 AND layer = 'perturbation'
),
pieces AS (
    SELECT perturbation, vector IS NULL AS is_unknown,
           coalesce(vector, (SELECT vector FROM vectors WHERE symbol = 'Control')) AS taken
    FROM (SELECT perturbation, unnest(string_split(perturbation, '+')) AS symbol
          FROM (SELECT DISTINCT perturbation FROM responses))
    LEFT JOIN vectors USING (symbol)
),
elements AS (
    SELECT perturbation, place, count(*) AS n_pieces, count(*) FILTER (is_unknown) AS n_unknown,
           sum(element) AS total, avg(element) AS mean, max(element) AS largest
    FROM (SELECT *, unnest(taken) AS element, unnest(range(len(taken))) AS place FROM pieces) GROUP BY ALL
)
SELECT perturbation, n_pieces, n_unknown, list(total ORDER BY place) AS sum_vector,
       list(mean ORDER BY place) AS mean_vector, list(largest ORDER BY place) AS max_vector
FROM elements GROUP BY ALL
"""
