"""Tests for the business settings that queries read from the Spark session configuration."""

from datetime import date

import pytest
from ledgerloom.session import option_name, session_settings
from ledgerloom.settings import DEFAULTS, Calendar

CUSTOM_SETTINGS = {
    "calendar": "2024-01-01/2026-12-31",
    "default_year": "2024",
    "actuals_through": "2024-12-31",
    "closing_days": "3",
    "estimate_name": "Balcão",
    "gateway_channel": "gateway",
    "default_category": "Outras",
}
# Replacements that apply the same overrides to the constants in the SQL statements.
CUSTOM_SQL_CONSTANTS = {
    "2018-01-01": "2024-01-01",
    "20180101": "20240101",
    "year(data) = 2018": "year(data) = 2024",
    "2030-12-31": "2026-12-31",
    "coalesce(ano, 2025)": "coalesce(ano, 2024)",
    "2025-05-31": "2024-12-31",
    "20250531": "20241231",
    "20250501": "20241201",
    "last_day(paid) - 9": "last_day(paid) - 2",
    "'Estimativa'": "'Balcão'",
    "'Gateway'": "'gateway'",
    "Despesas Administrativas": "Outras",
}


def test_reads_settings_from_session(spark, configure):
    assert session_settings(spark) == DEFAULTS
    configure({option_name("calendar"): "2024-01-01/2024-06-30"})
    assert session_settings(spark).calendar == Calendar(
        date(2024, 1, 1), date(2024, 6, 30)
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("2025-01-01/2024-01-01", "after its end"), ("2025", "START/END")],
)
def test_rejects_invalid_calendar(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        Calendar.fromisoformat(text)
