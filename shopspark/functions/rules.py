"""Shop business rules shared by the operators: status sets, periods, limits."""

from __future__ import annotations

from datetime import datetime, timezone

# Order statuses that count as realised revenue.
REALIZED = ("delivered", "completed")
# Order statuses that count as booked (accepted by the shop) in the export reports.
BOOKED = ("processing", "shipped", "delivered", "completed")
# Order statuses that count as open on the dashboard.
OPEN = ("pending", "processing")
# Every order status the shop accepts in a status update.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "completed", "refunded")
# Payment methods an order may be placed with.
ORDER_PAYMENT_METHODS = ("credit_card", "debit_card", "paypal", "cash_on_delivery")

# Named reporting periods, in days; anything else means 7 days.
PERIOD_DAYS = {"24h": 1, "7d": 7, "30d": 30, "90d": 90, "1y": 365}
DEFAULT_PERIOD_DAYS = 7

# Stock at or below this is low.
LOW_STOCK_THRESHOLD = 10

# The fixed reporting instant used when a job is not given one.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)


def period_days(period: str | None) -> int:
    """Number of days a named period covers."""
    return PERIOD_DAYS.get(period or "", DEFAULT_PERIOD_DAYS)
