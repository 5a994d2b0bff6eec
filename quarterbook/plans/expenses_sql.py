"""DuckDB reference queries for the jobs in ``expenses``."""

from quarterbook.plans.common_sql import ENRICHED, VALIDATED_LEDGER, VALIDATED_LINES

CONSOLIDATE_EXPENSES = f"""WITH {VALIDATED_LEDGER}
SELECT line_id, CNPJ, RazaoSocial, Trimestre, Ano, ValorDespesas FROM consolidated"""

VALIDATE_EXPENSES = f"WITH {VALIDATED_LINES} SELECT * FROM judged"

ENRICH_EXPENSES = f"WITH {VALIDATED_LINES}, {ENRICHED} SELECT * FROM enriched"

SUMMARIZE_EXPENSES = f"""WITH {VALIDATED_LINES}, {ENRICHED}
SELECT *, row_number() OVER (ORDER BY Total_Despesas DESC, RazaoSocial, UF) AS rank_no
FROM summary"""
