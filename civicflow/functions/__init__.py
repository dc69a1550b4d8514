"""Column -> Column building blocks. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from civicflow.functions.keys import surrogate_key
from civicflow.functions.numeric import (
    format_count, format_suffixed, mean_of_rounded, pct, round_half_away,
)
from civicflow.functions.rules import (
    classify_keywords, leading_int, performance_tier, response_bucket,
)
from civicflow.functions.temporal import (
    day_name, month_label, month_name, parse_wall_clock, season, ts_lit,
)
from civicflow.functions.text import collapse_upper, empty_to_null, strip_text

__all__ = [
    "surrogate_key", "format_count", "format_suffixed", "mean_of_rounded", "pct",
    "round_half_away", "classify_keywords", "leading_int",
    "performance_tier", "response_bucket", "day_name", "month_label", "month_name",
    "parse_wall_clock", "season", "ts_lit", "collapse_upper", "empty_to_null", "strip_text",
]
