"""Monitoring thresholds and time intervals used as default job parameters."""

from datetime import date, timedelta

# Minimum magnitudes for live alerts, alert topic messages and waveform requests.
ALERT_MIN_MAG = 4.0
ALERT_FEED_MIN_MAG = 4.5
WAVEFORM_MIN_MAG = 2.5

# Sliding-window aggregation settings and the watermark delay for late messages.
WINDOW_LENGTH = timedelta(minutes=10)
WINDOW_SLIDE = timedelta(minutes=5)
WATERMARK_DELAY = timedelta(minutes=15)
TRIGGER_INTERVAL = "30 seconds"

WAVEFORM_RETENTION = timedelta(days=180)
# A dataset must have more rows than this to pass the volume check.
MIN_VOLUME = 500

# Logical run date: the fallback for events without a timestamp and the retention reference date.
# It is passed as a parameter instead of read from the system clock so that reruns are reproducible.
RUN_DATE = date(2024, 3, 17)
