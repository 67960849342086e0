"""Business constants and default dates for jobs."""

from datetime import date

# Accepted transaction types and fund sectors in the extracts.
VALUATION = "Valuation"
COMMITMENT = "Commitment"
DISTRIBUTION = "Distribution"
CALL = "Call"
FUND_EVENT_TYPES = (VALUATION, COMMITMENT, DISTRIBUTION, CALL)
CASH_FLOW_TYPES = (CALL, DISTRIBUTION)
FUND_SECTORS = ("Venture Capital", "Private Equity")

# The line item under which a fund reports everything not attributable to a company.
CATCH_ALL_NAME = "Residual Net Assets"

FIRST_BUSINESS_DATE = date(2020, 1, 1)
REPORT_DATE = date(2025, 12, 31)
RUN_DATE = date(2026, 4, 1)

LATE_AFTER_DAYS = 120
STALE_AFTER_DAYS = 180
