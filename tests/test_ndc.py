"""Drug-code layouts: the published examples and made-up malformed codes."""

from __future__ import annotations

import pytest

from termsync.operators.ndc import normalize_ndc

CASES = [
    ("9999-9999-99", "4-4-2", "09999-9999-99", "09999999999"),
    ("99999-999-99", "5-3-2", "99999-0999-99", "99999099999"),
    ("99999-9999-9", "5-4-1", "99999-9999-09", "99999999909"),
    ("12345-6789-01", "5-4-2", "12345-6789-01", "12345678901"),
    ("12345678901", "11-digit", "12345-6789-01", "12345678901"),
    ("  0002-3227-30\t", "4-4-2", "00002-3227-30", "00002322730"),
    ("1234567890", "invalid", None, None),
    ("123456-789-0", "invalid", None, None),
    ("12345-6789-012", "invalid", None, None),
    ("1234-5678-9", "invalid", None, None),
    ("１２３４５-6789-01", "invalid", None, None),
    ("n/a", "invalid", None, None),
    ("", "invalid", None, None),
    (None, "invalid", None, None),
]


@pytest.mark.parametrize("raw, layout, form, key", CASES)
def test_layouts(spark, raw, layout, form, key):
    df = spark.createDataFrame([(1, raw)], "record_id bigint, drug_source_value string")
    row = normalize_ndc(df).first()
    assert (row["ndc_layout"], row["ndc_542"], row["ndc_key"]) == (layout, form, key)


def test_codes_are_read_without_regular_expressions(spark):
    df = spark.createDataFrame([("0002-3227-30",)], "drug_source_value string")
    plan = normalize_ndc(df)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "translate(" in plan and "rlike" not in plan and "split(" not in plan
