"""Columns, allowed values and marker interactions for the colorectal cancer cohort.

Operators and models take column names as arguments. Only jobs and queries bind them to these constants.
"""

from cohortspark.functions.flags import Flag

KEY_COLUMN = "case_id"
SITE = "site_id"
OUTCOME = "died_within_5_years"
MARKERS = ("msi_status", "kras_status", "ras_status", "nras_status", "braf_status")
NUMERIC_COLUMNS = ("age_years", "node_count")
ATTRIBUTES = (OUTCOME, *MARKERS)

# Attributes encoded as 0/1. The others are strings: M for mutant and WT for wild type.
BINARY_ATTRIBUTES = (OUTCOME, "msi_status")

WIDE_COLUMNS = (KEY_COLUMN, *ATTRIBUTES)
WIDE_SCHEMA = ", ".join(
    f"{name} {'int' if name in BINARY_ATTRIBUTES else 'string'}"
    for name in WIDE_COLUMNS
)

# Marker display names used in reports.
MARKER_TITLES = {name: name.removesuffix("_status").upper() for name in MARKERS}

# The (negative, positive) call values for each marker.
MARKER_CALLS = {
    name: (0, 1) if name in BINARY_ATTRIBUTES else ("WT", "M") for name in MARKERS
}

# Raw values accepted from laboratories for each attribute.
ALLOWED_LABELS = {
    OUTCOME: ("0", "1", "0.0", "1.0"),
    "msi_status": ("0", "1", "0.0", "1.0"),
    "kras_status": ("M", "WT"),
    "ras_status": ("M", "WT"),
    "nras_status": ("M", "WT"),
    "braf_status": ("M", "WT", "FAIL"),
}

# Marker combinations whose joint effect on the outcome is of clinical interest.
INTERACTIONS = (
    Flag.all_of("braf_m_kras_wt", braf_status="M", kras_status="WT"),
    Flag.all_of("braf_m_msi_pos", braf_status="M", msi_status=1),
    Flag.all_of("braf_m_msi_neg", braf_status="M", msi_status=0),
    Flag.all_of("kras_m_nras_m", kras_status="M", nras_status="M"),
    Flag.any_of("any_ras_pathway_m", kras_status="M", nras_status="M", braf_status="M"),
)
INTERACTION_NAMES = tuple(flag.name for flag in INTERACTIONS)
