"""Default parameters of the registered queries.

Times are UTC. The live span of the landed data is the sessions of
2024-03-04 to 2024-03-15, and the stored history is split-adjusted as of
2024-03-01; a refresh run on the evening of 2024-03-15 therefore looks at
splits since 2024-03-02.
"""

SAVE_DATE = "2024-03-16 00:00:00"
ADJUSTED_ON = "2024-03-01"
AS_OF = "2024-03-15"
SINCE = "2024-03-02"
FIRST_NIGHT = "2024-03-02"
LAST_NIGHT = "2024-03-15"
BACKFILL_START = "2021-01-01"
BACKFILL_END = "2024-03-01"
BACKFILL_SLICES = 3
HISTORY_TARGET = "stockdata_hist"
TOP_SYMBOLS = 10
TOP_CONTRACTS = 20
MAX_DELAY = "4 hours"
