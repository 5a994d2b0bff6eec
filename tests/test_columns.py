"""Tests for conforming tables with inconsistent column names to a common schema."""

import pytest

from quarterbook.core import columns
from quarterbook.schemas import NORMALIZED_SCHEMA
from tests.support import assert_rows


def test_normalizes_headers_maps_aliases_and_conforms_schema(spark):
    raw_df = spark.createDataFrame(
        [("007", "411", None, "5", "x"), ("008", "412", "1", "2", "y")],
        [' "registro_ans" ', "Conta", "valor", "SALDO", "extra.info"],
    )
    aliases = {
        "reg_ans": ["REGISTRO_ANS"],
        "vl_saldo_final": ["VALOR", "SALDO"],
        "absent": ["D"],
    }
    mapped_df = columns.map_aliases(columns.normalize_headers(raw_df), aliases)
    assert mapped_df.columns == ["reg_ans", "vl_saldo_final", "CONTA", "EXTRA.INFO"]
    conformed_df = columns.conform_schema(mapped_df, NORMALIZED_SCHEMA)
    assert conformed_df.schema == NORMALIZED_SCHEMA
    assert_rows(
        conformed_df, [("007", None, None, 5, None), ("008", None, None, 1, None)]
    )


def test_resolves_first_matching_candidate_column(spark):
    df = spark.createDataFrame([(1, 2)], "b int, a int")
    resolved_df = columns.resolve_columns(
        df, {"x": ["a", "b"], "y": ["c"]}, optional=["y"]
    )
    assert resolved_df.first().asDict() == {"x": 2}
    with pytest.raises(columns.MissingColumnError, match="No column for y"):
        columns.resolve_columns(df, {"y": ["c"]})
