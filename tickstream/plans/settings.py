"""Default parameters of the jobs.

The service answers "as of" an instant.  Replaying a captured feed needs a
fixed instant instead of the wall clock; ``REPLAY_AS_OF`` is that instant,
the last half hour of the two captured days.  Every job takes ``as_of`` as a
keyword to override it.
"""

from __future__ import annotations

REPLAY_AS_OF = "2026-03-10T23:30:30+00:00"

# Q1: the recent-trades window, in whole minutes.
RECENT_MINUTES = 90
# Q2: how many symbols to rank; the watchlist variant keeps at most four.
TOP_N = 4
TOP_N_ALL = 10
# Q4/Q5 and Q6: hours before the current one.
REPORT_HOURS = 6
TOTAL_HOURS = 12
# The rollup with a chosen bucket length.
CHOSEN_DURATION = "5 minutes"
# Preview size of a stored table.
PREVIEW_ROWS = 15
