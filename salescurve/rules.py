"""Business constants, used as default values for operator parameters."""

from dataclasses import dataclass
from datetime import date

# The channel through which members receive their tickets. Matched exactly.
MEMBERSHIP_CHANNEL = "Membresias"

# Ledger status codes that mean a paper ticket is sold.
SOLD_STATUSES = (1, 2, 3, 6)

# Product codes that prefix the tag of an online raffle purchase.
RAFFLE_TAG_PREFIXES = ("EPE", "TST", "DXV", "SMS", "SCH", "SOE", "AVT", "SDXVDL")

# The office credited with the online shop's own sales.
ONLINE_OFFICE_ID = 34

# The epoch for spreadsheet serial dates, which the dashboards use to build their keys.
SERIAL_EPOCH = date(1899, 12, 30)

# Grid search settings: the holdout fraction for each round, the highest seed and degree tried,
# and the holdout R-squared threshold for early stopping.
HOLDOUT_FRACTIONS = (0.2, 0.19, 0.18, 0.17, 0.14, 0.21, 0.22)
NUM_SEEDS = 49
MAX_DEGREE = 49
TARGET_R2 = 0.99

# The polynomial degree of the baseline forecast, which skips the grid search.
BASELINE_DEGREE = 3

# The number of closing days to which a planned sales push applies.
FINAL_DAYS = 2

# The sales feeds, and the feeds included in each forecast run.
FEEDS = ("physical", "digital")
RUN_FEEDS = {"national": FEEDS, "digital": ("digital",)}

# Maps each ticket ledger to the source catalog column that holds an edition's draw number.
LEDGER_DRAW_COLUMNS = {"a": "alt_edition", "b": "edition"}

# Default reporting dates: the as-of date that separates finished campaigns from active ones,
# the date on which that day's sales are loaded into the feeds, and the training cutoff.
# Campaigns that close before the cutoff are used to train the final sales model.
DEFAULT_AS_OF = date(2025, 2, 14)
DEFAULT_LOAD_DATE = date(2025, 2, 15)
DEFAULT_TRAINING_CUTOFF = date(2024, 7, 1)


@dataclass(frozen=True)
class Codes:
    """The status, tag, channel and office codes used by a source system."""

    sold_statuses: tuple[int, ...] = SOLD_STATUSES
    tag_prefixes: tuple[str, ...] = RAFFLE_TAG_PREFIXES
    membership_channel: str = MEMBERSHIP_CHANNEL
    online_office_id: int = ONLINE_OFFICE_ID
