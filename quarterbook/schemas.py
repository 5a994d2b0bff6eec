"""Explicit schemas for the input tables and the intermediate files passed between stages.

Schemas are never inferred: registration numbers and tax ids are strings to preserve leading
zeros, and monetary amounts are decimals so that totals are exact to the cent.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"

# Output placeholders for a missing operator identity and a missing registry attribute.
NOT_AVAILABLE = "N/A"
NOT_PROVIDED = "Não Informado"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_MONEY = DecimalType(15, 2)
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TABLE_SCHEMAS = {
    "listing_pages": _build_schema(url=_TEXT, is_root=BooleanType(), html=_TEXT),
    "filing_archives": _build_schema(
        archive_name=_TEXT, landed_at=_TIME, zip_bytes=BinaryType()
    ),
    "registry_files": _build_schema(
        file_name=_TEXT, fetched_at=_TIME, file_bytes=BinaryType()
    ),
    "ledger_lines": _build_schema(
        line_id=_LONG,
        archive_name=_TEXT,
        arquivo_origem=_TEXT,
        data_referencia=_TEXT,
        reg_ans=_TEXT,
        cd_conta_contabil=_TEXT,
        descricao=_TEXT,
        vl_saldo_inicial=_TEXT,
        vl_saldo_final=_TEXT,
        received_at=_TIME,
    ),
    "operator_registry": _build_schema(
        entry_id=_LONG,
        registro_operadora=_TEXT,
        cnpj=_TEXT,
        razao_social=_TEXT,
        nome_fantasia=_TEXT,
        modalidade=_TEXT,
        cidade=_TEXT,
        uf=_TEXT,
        data_registro=_TEXT,
    ),
    "registry_changes": _build_schema(
        change_id=_LONG,
        registro_operadora=_TEXT,
        cnpj=_TEXT,
        razao_social=_TEXT,
        modalidade=_TEXT,
        uf=_TEXT,
        data_registro=_TEXT,
    ),
    "consolidated_lines": _build_schema(
        record_id=_LONG,
        cnpj=_TEXT,
        razao_social=_TEXT,
        trimestre=_TEXT,
        ano=_TEXT,
        valor_despesas=_TEXT,
    ),
    "dim_operadoras": _build_schema(
        cnpj=_TEXT, razao_social=_TEXT, registro_ans=_TEXT, modalidade=_TEXT, uf=_TEXT
    ),
    "fact_despesas": _build_schema(
        fact_id=_LONG,
        cnpj=_TEXT,
        data_referencia=DateType(),
        conta_contabil=_TEXT,
        valor_despesa=_MONEY,
    ),
    "api_requests": _build_schema(
        request_id=_LONG,
        requested_at=_TIME,
        route=_TEXT,
        cnpj=_TEXT,
        search_term=_TEXT,
        page_no=_INT,
        page_size=_INT,
    ),
}

# Required columns in each stage's input files. The amount of a consolidated line is still a
# string, because the validation stage is responsible for checking it.
NORMALIZED_SCHEMA = _build_schema(
    reg_ans=_TEXT,
    cd_conta_contabil=_TEXT,
    descricao=_TEXT,
    vl_saldo_final=_MONEY,
    arquivo_origem=_TEXT,
)
CONSOLIDATED_SCHEMA = _build_schema(
    CNPJ=_TEXT, RazaoSocial=_TEXT, Trimestre=_TEXT, Ano=_TEXT, ValorDespesas=_TEXT
)
VALID_SCHEMA = _build_schema(
    CNPJ=_TEXT, RazaoSocial=_TEXT, Trimestre=_TEXT, Ano=_TEXT, ValorDespesas=_MONEY
)
ENRICHED_SCHEMA = _build_schema(
    CNPJ=_TEXT, RazaoSocial=_TEXT, ValorDespesas=_MONEY, UF=_TEXT
)

# Columns that record a row's position in its source. A stage file may include any of them.
POSITION_SCHEMA = _build_schema(
    record_id=_LONG, line_id=_LONG, record_no=_LONG, entry_id=_LONG
)

# Normalized lines with lineage columns. The same table holds one error row per unreadable file.
INGESTED_SCHEMA = StructType(
    [
        *_build_schema(archive_name=_TEXT, member_path=_TEXT, record_no=_LONG),
        *NORMALIZED_SCHEMA,
        *_build_schema(status=_TEXT),
    ]
)
