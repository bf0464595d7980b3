"""Default parameters of the facility's standard jobs.

The facility logs run and phase markers and its beam-current measurement under
fixed names; the reporting jobs default to one calendar week. Every job accepts
other values as arguments.
"""

from __future__ import annotations

from chronoframe.functions.time import NS_PER_DAY, NS_PER_HOUR, NS_PER_SECOND

#: Reporting week, 2026-03-07 00:00 to 2026-03-14 00:00 UTC, in ns.
WEEK_T0 = 1772841600000000000
WEEK_T1 = 1773446400000000000

#: Span of the logging period, 2026-03-02 to 2026-03-30 UTC; rows outside are invalid.
SPAN_T0 = 1772409600000000000
SPAN_T1 = 1774828800000000000

#: System holding the facility-wide variables.
MAIN = "MAIN"

#: Facility variable names.
RING_CURRENT = "RING.CURRENT:MEAS"
ENERGY_SET = "OPS:ENERGY_SET"
RUN_MARKER = "OPS:RUN_ID"
PHASE_MARKER = "OPS:PHASE"
MODE = "OPS:MODE"
OPTICS = "OPS:OPTICS"

FIVE_SECONDS = 5 * NS_PER_SECOND
FIVE_MINUTES = 300 * NS_PER_SECOND
ONE_HOUR = NS_PER_HOUR
SIX_HOURS = 6 * NS_PER_HOUR
