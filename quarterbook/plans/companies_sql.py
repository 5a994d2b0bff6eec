"""DuckDB reference queries for the jobs in ``companies``."""

from quarterbook.plans.common_sql import (
    DEDUPED_REGISTRY,
    LEDGER,
    is_valid_tax_id,
    total,
)

DEDUP_REGISTRY = f"""WITH {DEDUPED_REGISTRY}
SELECT entry_id, cnpj, registro_operadora, razao_social, modalidade, uf, entry_count
FROM first_entries"""

_VERSIONS = r"""
WITH daily AS (
    SELECT *, TRY_CAST(data_registro AS DATE) AS valid_from,
        [cnpj, razao_social, modalidade, uf] AS state
    FROM entries
    WHERE registro_operadora IS NOT NULL AND regexp_full_match(data_registro, '\d{4}-\d\d-\d\d')
        AND valid_from >= DATE '0001-01-01'
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY registro_operadora, data_registro)),
changes AS (
    FROM daily QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY registro_operadora ORDER BY valid_from))
SELECT registro_operadora, CAST(row_number() OVER timeline AS INT) AS version_no, cnpj,
    razao_social, modalidade, uf, valid_from, lead(valid_from) OVER timeline AS valid_to
FROM changes WINDOW timeline AS (PARTITION BY registro_operadora ORDER BY valid_from)"""

REGISTRY_HISTORY = f"WITH entries AS (FROM operator_registry) FROM ({_VERSIONS})"

_ENTRIES_AND_CHANGES = r"""
SELECT * REPLACE ([0, entry_id] AS entry_id) FROM operator_registry
UNION ALL BY NAME
SELECT [1, change_id] AS entry_id, * REPLACE (
    regexp_replace(data_registro, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS data_registro)
FROM registry_changes"""

EXPENSES_AS_REGISTERED = f"""WITH {LEDGER}, entries AS ({_ENTRIES_AND_CHANGES}),
versions AS ({_VERSIONS}),
totals AS (
    SELECT reg_ans, quarter_start, quarter_start + INTERVAL 3 MONTH - INTERVAL 1 DAY AS last_day,
        count(*) AS line_count, {total("amount")} AS total
    FROM ledger WHERE is_expense GROUP BY ALL)
SELECT reg_ans, quarter_start, version_no, cnpj, razao_social, modalidade, uf, line_count, total
FROM totals LEFT JOIN versions ON registro_operadora = reg_ans AND valid_from <= last_day
    AND coalesce(valid_to > last_day, true)"""

OPERATOR_IDENTITY_GROUPS = f"""
WITH RECURSIVE entries AS (
    SELECT entry_id, nullif(registro_operadora, '') AS registration,
        CASE WHEN {is_valid_tax_id("cnpj")} THEN regexp_replace(cnpj, '[^0-9]', '', 'g') END AS tax_id
    FROM operator_registry),
links AS (
    SELECT a.entry_id AS one, b.entry_id AS other FROM entries a JOIN entries b USING (registration)
    UNION SELECT a.entry_id, b.entry_id FROM entries a JOIN entries b USING (tax_id)),
reached AS (
    SELECT entry_id, entry_id AS member FROM entries
    UNION SELECT entry_id, other FROM reached JOIN links ON one = member),
grouped AS (SELECT entry_id, min(member) AS group_id FROM reached GROUP BY entry_id)
SELECT entry_id, group_id, count(*) OVER (PARTITION BY group_id) AS entry_count,
    count(DISTINCT tax_id) OVER (PARTITION BY group_id) AS tax_id_count
FROM grouped JOIN entries USING (entry_id)"""

_NORMALIZED_NAMES = """
SELECT cnpj, regexp_replace(upper(strip_accents(razao_social)), '[^A-Z0-9]', '', 'g') AS name
FROM dim_operadoras WHERE name <> ''"""

SIMILAR_OPERATOR_NAMES = f"""WITH names AS ({_NORMALIZED_NAMES})
SELECT a.cnpj AS cnpj_a, b.cnpj AS cnpj_b, CAST(levenshtein(a.name, b.name) AS INT) AS edit_count
FROM names a JOIN names b ON a.cnpj < b.cnpj AND abs(length(a.name) - length(b.name)) <= 2
WHERE edit_count <= 2"""

NAMESAKE_GROUPS = f"""
WITH RECURSIVE pairs AS ({SIMILAR_OPERATOR_NAMES}),
links AS (SELECT cnpj_a AS one, cnpj_b AS other FROM pairs UNION SELECT cnpj_b, cnpj_a FROM pairs),
reached AS (
    SELECT one AS cnpj, one AS member FROM links
    UNION SELECT cnpj, other FROM reached JOIN links ON one = member),
grouped AS (SELECT cnpj, min(member) AS group_id FROM reached GROUP BY cnpj)
SELECT cnpj, group_id, count(*) OVER (PARTITION BY group_id) AS operator_count,
    count(DISTINCT name) OVER (PARTITION BY group_id) AS spelling_count
FROM grouped JOIN ({_NORMALIZED_NAMES}) USING (cnpj)"""
