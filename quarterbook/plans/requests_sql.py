"""DuckDB reference queries for the jobs in ``requests``."""

_SEARCH_MATCHES_CTE = """
searches AS (
    SELECT DISTINCT request_id, lower(coalesce(search_term, '')) AS term,
        coalesce(page_no, 1) AS page_no, coalesce(page_size, 10) AS page_size
    FROM api_requests WHERE route = 'list'),
matches AS (
    SELECT term, d.*, count(*) OVER (PARTITION BY term) AS total,
        row_number() OVER (PARTITION BY term ORDER BY razao_social NULLS FIRST, cnpj) AS rank_no
    FROM (SELECT DISTINCT term FROM searches) JOIN dim_operadoras d
        ON contains(lower(razao_social), term) OR contains(lower(cnpj), term))"""

LIST_OPERATORS = f"""WITH {_SEARCH_MATCHES_CTE}
SELECT request_id, rank_no, cnpj, razao_social, uf, modalidade, total
FROM searches JOIN matches USING (term)
WHERE page_no >= 1 AND page_size >= 1 AND (rank_no - 1) // greatest(page_size, 1) + 1 = page_no"""

SEARCH_MATCH_COUNTS = f"""WITH {_SEARCH_MATCHES_CTE}
SELECT request_id, page_no, page_size, page_no >= 1 AND page_size >= 1 AS is_valid,
    CASE WHEN is_valid THEN coalesce(found, 0) END AS total,
    CAST(ceil(total / greatest(page_size, 1)) AS BIGINT) AS total_pages
FROM searches LEFT JOIN (SELECT term, count(*) AS found FROM matches GROUP BY term) USING (term)"""

GET_OPERATORS = """
SELECT DISTINCT request_id, r.cnpj, d.cnpj IS NOT NULL AS is_found, razao_social, uf, modalidade
FROM api_requests r LEFT JOIN dim_operadoras d ON d.cnpj = r.cnpj WHERE route = 'detail'"""

OPERATOR_HISTORY = """
SELECT cnpj,
    row_number() OVER (PARTITION BY cnpj ORDER BY data_referencia DESC NULLS LAST, fact_id)
        AS line_no,
    fact_id, data_referencia, valor_despesa
FROM fact_despesas
WHERE cnpj IN (SELECT cnpj FROM api_requests WHERE route = 'history')
    AND cnpj IN (SELECT cnpj FROM dim_operadoras)"""

REQUEST_OUTCOMES = f"""WITH answered AS ({LIST_OPERATORS}),
judged AS (
    SELECT DISTINCT request_id, CAST(requested_at AS DATE) AS requested_on, route,
        route = 'list' AND least(page_no, page_size, 1) < 1 AS is_invalid,
        CASE WHEN route = 'list'
                THEN NOT is_invalid AND request_id NOT IN (SELECT request_id FROM answered)
            WHEN route IN ('detail', 'history')
                THEN NOT EXISTS (FROM dim_operadoras d WHERE d.cnpj = r.cnpj) END AS is_miss
    FROM api_requests r)
SELECT requested_on, route, count(*) AS request_count,
    count(*) FILTER (is_invalid) AS invalid_count, count(*) FILTER (is_miss) AS miss_count
FROM judged GROUP BY ALL"""

_OPERATOR_STRUCT = "struct_pack(d.cnpj, d.razao_social, d.uf, d.modalidade)"

ANSWER_REQUESTS = f"""WITH counted AS ({SEARCH_MATCH_COUNTS}),
pages AS (
    SELECT request_id, list({_OPERATOR_STRUCT} ORDER BY rank_no) AS page
    FROM ({LIST_OPERATORS}) d GROUP BY request_id)
SELECT request_id, route,
    CASE WHEN NOT is_valid THEN 422
        WHEN route IN ('list', 'statistics') THEN 200
        WHEN route IN ('detail', 'history') AND d.cnpj IS NOT NULL THEN 200 ELSE 404 END AS status,
    CASE WHEN route = 'history' AND d.cnpj IS NOT NULL
        THEN (SELECT count(*) FROM fact_despesas f WHERE f.cnpj = d.cnpj)
        ELSE counted.total END AS total,
    CASE WHEN is_valid THEN page_no END AS page_no,
    CASE WHEN is_valid THEN page_size END AS page_size,
    CASE WHEN is_valid THEN coalesce(page, [])
        WHEN route = 'detail' AND d.cnpj IS NOT NULL THEN [{_OPERATOR_STRUCT}] END AS operators
FROM (SELECT DISTINCT request_id, route, cnpj FROM api_requests) r
LEFT JOIN counted USING (request_id) LEFT JOIN pages USING (request_id)
LEFT JOIN dim_operadoras d ON d.cnpj = r.cnpj"""
