"""Default parameters of the review jobs.

All of them can be overridden per call; they live here so that jobs, tests
and the SQL statements of job results agree on one set of values.
"""

from __future__ import annotations

# Cohort used when a job is run without one.
DEFAULT_COHORT = 3

# Seconds added before an event's start and after its end when cutting its trajectory.
PAD_SECONDS = 10

# Base text of the map link; latitude and longitude are appended as "lat,lon".
MAP_BASE = "https://www.google.com/maps/search/?api=1&query="

# Base text of the link to an event's video; "{ticket}?riskEventId={risk_id}" is appended.
VIDEO_BASE = "https://review.example.invalid/risk_check/"

# Object-store prefix removed from media URIs to get object keys.
MEDIA_PREFIX = "s3://fleet-media-example/"

# Folder where maps, resized clips and thumbnails are produced.
OUTPUT_ROOT = "/srv/review_out"

# Rounds that have their own repeat-count column in the risk table.
COUNTED_ROUNDS = (1, 2, 3, 4)

# Rounds a cohort can take part in.
ALL_ROUNDS = (1, 2, 3, 4, 5)

# Name given to drivers without a discussion group ("individual").
NO_GROUP = "個人"

# Load time stamped on inspections when a job is run without one.
DEFAULT_LOAD_TIME = "2025-11-01 09:00:00"

# Number of links kept per cohort and risk name in the top-locations report.
TOP_LOCATIONS = 10

# Title on the cover of every deck.
SERIES_TITLE = "運転振り返り検討会"
