"""Default run parameters. Every job takes these as arguments, so a run can override them."""

from datetime import date
from decimal import Decimal

from policymart.functions.months import Period

# A load overwrites history from this month onward. Earlier months are final.
CUT_MONTH = "201011"

# Reference date for calculating recency and days to expiry.
AS_OF = date(2011, 1, 1)

# Soles per US dollar.
USD_RATE = Decimal("3.79")

# The complete months that trend, retention and forecast reports cover.
CLOSED_MONTHS = Period("201001", "201012")

# Models are trained on these months and evaluated on the following quarter.
TRAINING_MONTHS = Period("201001", "201009")

# The range covered by the month dimension.
CALENDAR = Period("201001", "201112")
