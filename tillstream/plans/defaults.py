"""Default report date, search text and cutoff timestamp for the plans."""

REPORT_DAY = "2024-01-15"
ITEM_TEXT = "Zuvo 手机"
MIDDAY = "2024-01-15T12:00:00Z"
