"""Recovery jobs for unfetched days and for rejected, unpublished or undelivered records."""

from swelter.plans.recovery.backfill import backfill_requests
from swelter.plans.recovery.redelivery import redelivery_backlog
from swelter.plans.recovery.repair import repair_rejected_records
from swelter.plans.recovery.republish import republish_lost_records

__all__ = [
    "backfill_requests",
    "redelivery_backlog",
    "repair_rejected_records",
    "republish_lost_records",
]
