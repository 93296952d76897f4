"""Default parameters of the pipeline, in one place.

They are keyword defaults of the operators; callers may pass others.
"""

# Trailing window and spacing of the weekly count metrics, in days.
METRIC_WINDOW_DAYS = 28
METRIC_STEP_DAYS = 7
# A "month" in the rate report is 28 days.
DAYS_PER_MONTH = 28
# Accounts count as active with an event this many days before the latest metric time, or later.
ACTIVE_LOOKBACK_DAYS = 90
# Event types whose monthly rate per account exceeds this become metrics.
COMMON_EVENT_THRESHOLD = 0.05
# Outlier fences are the quartiles widened by this many interquartile ranges.
IQR_FACTOR = 1.5
# Length of the top and bottom type lists.
TOP_K = 10
# Prefix of the name of a count metric, followed by the event type name verbatim.
COUNT_METRIC_PREFIX = "count_"
# Quantiles reported by the dataset profile, with their column names.
PROFILE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
PROFILE_QUANTILE_COLUMNS = ("1pct", "25pct", "50pct", "75pct", "99pct")
