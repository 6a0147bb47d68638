"""Constants for the categorical values in the billing log and the ledger."""

# Statuses sent by the billing system. Any other status produces no MRR movement.
ACTIVE = "active"
CANCELLED = "cancelled"
REACTIVATED = "reactivation"

# MRR movement types in the ledger.
NEW = "new"
EXPANSION = "expansion"
REACTIVATION = "reactivation"
CONTRACTION = "contraction"
CHURN = "churn"
UNCHANGED = "unchanged"

GAIN_TYPES = (NEW, EXPANSION, REACTIVATION)
LOSS_TYPES = (CONTRACTION, CHURN)

# Values of the ledger's data_source column.
BILLING_SOURCE = "stripe"
SNAPSHOT_SOURCE = "telco"

# Contract types in the customer snapshot, lowercased.
MONTH_TO_MONTH = "month-to-month"
ONE_YEAR = "one year"
TWO_YEAR = "two year"
