"""Fixed code lists of the US consolidated equity feeds."""

# Sale-condition codes whose trades are left out of bars: bunched trades (4, 5),
# sold out of sequence (13), market-centre official open and close (15, 16),
# prior reference price (22), seller's option (29), sold last (30), sold late
# or late out of sequence (32, 33) and corrected consolidated close (38).
EXCLUDED_CONDITIONS = [4, 5, 13, 15, 16, 22, 29, 30, 32, 33, 38]

# Condition codes of the official opening and closing prints.
OFFICIAL_OPEN_CONDITION = 15
OFFICIAL_CLOSE_CONDITION = 16

# Participant (exchange and reporting facility) codes: 0 to 21, and 62 for
# over-the-counter venues.
PARTICIPANT_CODES = list(range(0, 22)) + [62]

# Tape codes: 1 (A), 2 (B) and 3 (C).
TAPE_CODES = [1, 2, 3]

# Largest unsigned 64-bit integer, the upper bound of a numeric trade id.
MAX_UINT64 = "18446744073709551615"

# Share-class suffixes a test symbol may carry when rules must match the whole
# ticker: preferred classes (p, pA), warrants (.WS, w), when-distributed (.WD),
# called (.CL), class letters (.A), escrow (.EC), private placement (.PP),
# convertible (.CV), rights (r), units (.U) and combinations of them.
SHARE_CLASS_SUFFIX = (
    r"(p[A-Z]?|(\.WS)?\.[A-Z]|p?\.WD|\.[A-Z]|p?\.[A-Z]?CL|p[A-Z]w|\.EC|\.PP||\.CV||"
    r"\.[A-Z]CV|p[A-Z]\.(CV|WD)|r|\.U|r?p?w|\.Aw|\.WSw)"
)

# Time zone of market days and of day, month and year bars.
MARKET_TZ = "America/New_York"

# Regular session in New York wall-clock minutes after midnight.
REGULAR_OPEN_MINUTE = 9 * 60 + 30
REGULAR_CLOSE_MINUTE = 16 * 60

# Test-symbol rules used when no rule table is given, partly published by the
# exchanges and partly found in their data:
# (pattern, after_day, before_day), bounds exclusive and None when open.
DEFAULT_TEST_SYMBOL_RULES = [
    ("CBO", "2010-01-01", None),
    ("CBX", None, None),
    ("IBO", None, None),
    ("IGZ", None, None),
    ("ZBZX", None, None),
    ("ZEXIT", None, None),
    ("ZIEXT", None, None),
    ("ZVV", None, None),
    ("ZXIET", None, None),
    ("Z[A-Z]ZZT", None, None),
    ("ZVZZC", None, None),
    ("ZWZZT", None, None),
    ("ZXZZT", None, None),
    ("[A-Z][A-Z]ZST", None, None),
    ("ZTST", None, None),
    ("ZZK", None, None),
    ("ZZV", None, None),
    ("ZZZ", None, "2023-01-01"),
    (".*TEST.*", None, None),
]
