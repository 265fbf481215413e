"""Column expressions shared by the operators; all run inside the JVM."""

from ratewise.functions.calendar import (day_name, month_name, shifted_quarter,
                                         third_of_month, week_of_year, weekend_flag)
from ratewise.functions.text import match_form
from ratewise.functions.numeric import safe_divide

__all__ = ["day_name", "month_name", "shifted_quarter", "third_of_month", "week_of_year",
           "weekend_flag", "match_form", "safe_divide"]
