"""Default parameters for the standard reports. Jobs accept arguments to override them."""

from datetime import date

# The snapshot date of the friend-list and profile files.
SNAPSHOT_DATE = date(2016, 10, 21)

# The first day after the period covered by the change logs.
POST_CHANGES_DATE = date(2016, 11, 18)

# The as-of date for point-in-time reports.
HISTORICAL_DATE = date(2016, 10, 31)

# The users for the two-user reports, and the source user for distance calculations.
USER_A = 0
USER_B = 1
SOURCE_USER = 1

# The user pairs for the listed-pairs report.
DEFAULT_PAIRS = ((0, 1), (20, 28193), (1, 29826), (6222, 19272), (28041, 28056))

TOP_COUNT = 10

# Longer id lists are split across multiple rows, if the job's output format allows it.
MAX_IDS_PER_PART = 10_000

# Models train on the first three weeks of requests, with one in five users held out.
TRAIN_CUTOFF_DATE = date(2016, 11, 11)
HOLDOUT_MODULUS = 5
