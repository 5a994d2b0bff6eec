"""DuckDB reference queries for the jobs in ``warehouse``."""

from quarterbook.plans.common_sql import (
    ENRICHED,
    DEDUPED_REGISTRY,
    VALIDATED_LINES,
    is_valid_tax_id,
    total,
)
from quarterbook.plans.reports_sql import ABOVE_MARKET_BY_NAME, TOP_GROWTH, TOP_REGIONS

_STAR_SCHEMA_CTE = rf"""{VALIDATED_LINES}, {ENRICHED},
fact_despesas AS (
    SELECT CNPJ AS cnpj,
        make_date(
            nullif(TRY_CAST(regexp_extract(Ano, '\A\d{{1,4}}\z') AS INT), 0),
            CASE WHEN contains(Trimestre, '1') THEN 1 WHEN contains(Trimestre, '2') THEN 4
                WHEN contains(Trimestre, '3') THEN 7 WHEN contains(Trimestre, '4') THEN 10
                ELSE 1 END,
            1) AS data_referencia,
        ValorDespesas AS valor_despesa
    FROM enriched),
dim_operadoras AS (
    SELECT CNPJ AS cnpj, RazaoSocial AS razao_social, UF AS uf, Modalidade AS modalidade
    FROM enriched QUALIFY row_number() OVER (PARTITION BY CNPJ ORDER BY record_id) = 1)"""

LOAD_STAR_SCHEMA = f"""WITH {_STAR_SCHEMA_CTE}
SELECT * FROM fact_despesas JOIN dim_operadoras USING (cnpj)"""

LOAD_AND_REPORT = f"""WITH {_STAR_SCHEMA_CTE}
SELECT 'top_growth' AS report, rank_no, razao_social AS label, crescimento_pct AS measure
FROM ({TOP_GROWTH})
UNION ALL SELECT 'top_regions', rank_no, uf, total_despesas_estado FROM ({TOP_REGIONS})
UNION ALL SELECT 'above_market_by_name', rank_no, razao_social, qtd_trimestres_acima
FROM ({ABOVE_MARKET_BY_NAME})"""

UPSERT_OPERATOR_DIMENSION = f"""WITH {DEDUPED_REGISTRY},
changes AS (SELECT * FROM first_entries WHERE {is_valid_tax_id("cnpj")}),
merged AS (
    SELECT d.cnpj, coalesce(c.razao_social, d.razao_social) AS razao_social,
        coalesce(c.registro_operadora, d.registro_ans) AS registro_ans,
        coalesce(c.modalidade, d.modalidade) AS modalidade, coalesce(c.uf, d.uf) AS uf
    FROM dim_operadoras d LEFT JOIN changes c ON c.cnpj = d.cnpj)
SELECT *, 'unchanged' AS change_kind FROM (FROM merged INTERSECT FROM dim_operadoras)
UNION ALL SELECT *, 'updated' FROM (FROM merged EXCEPT FROM dim_operadoras)
UNION ALL SELECT cnpj, razao_social, registro_operadora, coalesce(modalidade, 'Não Informado'),
    coalesce(uf, 'Não Informado'), 'inserted'
FROM changes ANTI JOIN dim_operadoras USING (cnpj)"""

REPLACE_FACT_QUARTERS = rf"""WITH {VALIDATED_LINES},
delivery AS (
    SELECT make_date(CAST(Ano AS INT), CAST(Trimestre AS INT) * 3 - 2, 1) AS data_referencia,
        CNPJ AS cnpj, ValorDespesas AS amount, true AS is_reloaded
    FROM judged
    WHERE motivo_rejeicao IS NULL AND Trimestre IN ('1', '2', '3', '4')
        AND regexp_full_match(Ano, '[1-9]\d{{3}}')),
reloaded AS (
    FROM delivery
    UNION ALL SELECT data_referencia, cnpj, valor_despesa, false
    FROM fact_despesas ANTI JOIN delivery USING (data_referencia))
SELECT data_referencia, cnpj, count(*) AS line_count, {total("amount")} AS total, is_reloaded
FROM reloaded GROUP BY ALL"""
