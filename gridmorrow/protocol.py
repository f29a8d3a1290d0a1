"""Forecasting protocol constants shared by all pipeline stages.

The forecast for local day D is made at noon on D-1 and may only use data available by then.
"""

# Time resolution of the model.
STEP_SECONDS = 30 * 60
SLOTS_PER_DAY = 48
# The day DST starts has 46 half-hours, so no complete day has fewer.
MIN_SLOTS_PER_DAY = 46

# Local hour on D-1 at which the forecast for D is due.
CUTOFF_HOUR = 12
# Load is published with a delay: the 11:00 slot is the last one of D-1 available at the cutoff.
LAST_KNOWN_SLOT = 22
# The latest complete day available at the cutoff is D-2.
KNOWN_LAG_DAYS = 2

# Labels of the grid operator's two load feeds, highest precedence first.
CONSOLIDATED = "consolidated"
REALTIME = "realtime"
FEEDS = (CONSOLIDATED, REALTIME)

# Weather views: observations, and forecasts issued before the cutoff.
OBSERVED = "observed"
FORECAST_D1 = "forecast_d1"
WEATHER_VIEWS = (OBSERVED, FORECAST_D1)

# Maps the weather service's variable names to their short names in the warehouse.
WEATHER_VARIABLES = {
    "temperature_2m": "temp",
    "cloud_cover": "cloud",
    "shortwave_radiation": "radiation",
    "wind_speed_10m": "wind",
}
