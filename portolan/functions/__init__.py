"""Column functions: text cleaners and never-failing date parsers."""

from portolan.functions.dates import (
    PLACEHOLDER_DATE,
    is_missing_number,
    is_real_date,
    placeholder,
    sas_to_date,
    strict_date,
)
from portolan.functions.text import (
    integer_text,
    region_state,
    strip_leading_zeros,
    title_case,
    upper_code,
)

__all__ = [
    "PLACEHOLDER_DATE",
    "integer_text",
    "is_missing_number",
    "is_real_date",
    "placeholder",
    "region_state",
    "sas_to_date",
    "strict_date",
    "strip_leading_zeros",
    "title_case",
    "upper_code",
]
