"""Default parameters of the feature store.

These values change results, so they are keyword arguments throughout the
library with the defaults below.
"""

from __future__ import annotations

# Versions of the event schema that producers may send, as a comma list.
SUPPORTED_SCHEMA_VERSIONS = "1.0.0"
# Version assigned to an event whose payload has no schema_version field.
DEFAULT_SCHEMA_VERSION = "1.0.0"
# Event types that the event contract accepts (case matters).
EVENT_TYPES = ("page_view", "click", "add_to_cart", "purchase")

# Label of the feature set computed by this library.
FEATURE_VERSION = "v1"
# Trailing windows of the v1 features.
SHORT_WINDOW = "1 hour"
LONG_WINDOW = "24 hours"
SHORT_WINDOW_MICROS = 3_600_000_000
LONG_WINDOW_MICROS = 86_400_000_000

# Prefix of online keys that hold feature snapshots.
ONLINE_KEY_PREFIX = "features:"

# Freshness grading thresholds, in seconds of event time.
FRESHNESS_WARNING_SECONDS = 300
FRESHNESS_ERROR_SECONDS = 1800

# Number of mismatching entities shown by the reconciliation summary.
RECONCILE_SAMPLE_SIZE = 5

# Message export defaults.
DEFAULT_EXPORT_TOPIC = "feature-events"
EVENT_TOPIC = "raw-events"
EVENT_ROW_SOURCE = "pubsub_dry_run"
FEATURE_ROW_SOURCE = "feature_materialization_dry_run"

# Recommended actions of the schema compatibility report.
ACTION_ALL_SUPPORTED = "All observed schema versions are supported."
ACTION_BLOCK_PRODUCERS = "Block new producers until the unsupported schema versions are remediated."

# Salts of the range join between events and as-of times: how many tasks
# share one busy time bucket.
RANGE_JOIN_SALTS = 32

# A stream folds the raw table's message log into a new stored base every
# this many batches, so each batch resolves a short log, not all of it.
FOLD_LOG_EVERY = 16

# Files of the event topic that one stream batch takes at most; the others
# follow in later batches.
FILES_PER_BATCH = 256
