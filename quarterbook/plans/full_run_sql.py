"""DuckDB reference queries for the jobs in ``full_run``."""

from quarterbook.plans.common_sql import ENRICHED, VALIDATED_LEDGER
from quarterbook.plans.reports_sql import TOP_GROWTH

LEDGER_TO_TOP_GROWTH = f"""WITH {VALIDATED_LEDGER},
fact_despesas AS (
    SELECT CNPJ AS cnpj, quarter_start AS data_referencia, ValorDespesas AS valor_despesa
    FROM judged WHERE motivo_rejeicao IS NULL),
dim_operadoras AS (
    SELECT CNPJ AS cnpj, RazaoSocial AS razao_social FROM judged WHERE motivo_rejeicao IS NULL
    QUALIFY row_number() OVER (PARTITION BY CNPJ ORDER BY line_id, entry_id) = 1)
SELECT * FROM ({TOP_GROWTH})"""

LEDGER_TO_WAREHOUSE = f"""WITH {VALIDATED_LEDGER}, {ENRICHED}
SELECT row_number() OVER (ORDER BY line_id, entry_id) AS fact_id, CNPJ AS cnpj,
    quarter_start AS data_referencia, cd_conta_contabil AS conta_contabil,
    ValorDespesas AS valor_despesa,
    first_value(RazaoSocial) OVER (PARTITION BY CNPJ ORDER BY line_id, entry_id) AS razao_social,
    RegistroANS AS registro_ans, Modalidade AS modalidade, UF AS uf
FROM enriched JOIN ledger_lines USING (line_id)"""
