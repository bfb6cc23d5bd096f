"""Business calendar parameters of the bank warehouse."""

# Business time covered by the marts (inclusive).
PERIOD_START = "2023-01-01"
PERIOD_END = "2024-12-31"
LAST_MONTH = "2024-12-01"
YEAR_END = "2024-12-31"
