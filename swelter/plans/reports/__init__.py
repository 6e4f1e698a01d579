"""Heat reports over the station-day history.

Alerts use the production heat index to match what users received. Heat statistics use
``corrected_index`` because the production index reaches the hundreds on humid days.
"""

from swelter.plans.reports.alerts import (
    alert_transitions,
    hottest_stations,
    state_alert_bulletin,
)
from swelter.plans.reports.extremes import (
    heat_anomalies,
    heat_return_levels,
    heat_waves,
    record_highs,
)
from swelter.plans.reports.sketches import (
    approx_heat_percentiles,
    approx_stations_affected,
)
from swelter.plans.reports.trends import (
    monthly_heat_rollup,
    rolling_heat_load,
    year_over_year_heat,
)

__all__ = [
    "alert_transitions",
    "approx_heat_percentiles",
    "approx_stations_affected",
    "heat_anomalies",
    "heat_return_levels",
    "heat_waves",
    "hottest_stations",
    "monthly_heat_rollup",
    "record_highs",
    "rolling_heat_load",
    "state_alert_bulletin",
    "year_over_year_heat",
]
