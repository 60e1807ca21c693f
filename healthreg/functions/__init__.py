"""Column expressions shared by the jobs. All run inside the JVM."""

from healthreg.functions.codes import (
    flag,
    hours,
    int_code,
    is_int_text,
    state_prefix,
    strip_ws,
)
from healthreg.functions.names import name_key
from healthreg.functions.periods import (
    month_index,
    period_from_index,
    period_key,
    previous_period,
    shift_months,
    stamp,
)

__all__ = [
    "flag",
    "hours",
    "int_code",
    "is_int_text",
    "month_index",
    "name_key",
    "period_from_index",
    "period_key",
    "previous_period",
    "shift_months",
    "stamp",
    "state_prefix",
    "strip_ws",
]
