"""Default job parameters, which can be overridden through job arguments."""

from datetime import date

# Default as-of date and source for the named queries.
RUN_DATE = date(2025, 6, 30)
MAIN_SOURCE = "QUORVATH Board"

# Collection start date for sources with no configured window and no stored prices.
FIRST_PRICE_DATE = date(2025, 1, 1)

# Train/test split: forecasts are trained on prices before this date and tested on the rest.
FIRST_TEST_DATE = date(2025, 5, 1)

DOLLAR = "USD"

# Start year and currencies for USD exchange rate collection.
FIRST_RATE_YEAR = 2019
COLLECTED_CURRENCIES = tuple(
    "EUR GBP AUD CAD JPY CHF CNY SEK NZD MXN SGD HKD NOK KRW TRY BRL ZAR INR".split()
)
