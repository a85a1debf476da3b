"""Column expressions shared by the jobs.  All run inside the JVM."""

from rowsmith.functions.dates import days_between, parse_iso_date, parse_invoice_ts
from rowsmith.functions.money import exact_cents, to_double
from rowsmith.functions.scoring import priority_rank, score_from_better_count, zero_net_override

__all__ = [
    "days_between",
    "exact_cents",
    "parse_invoice_ts",
    "parse_iso_date",
    "priority_rank",
    "score_from_better_count",
    "to_double",
    "zero_net_override",
]
