"""thermoload: how temperature moves electricity load, computed with Spark.

The package turns raw weather-station report lines and load workbooks into a
typed station-day table, fits mild-weather load baselines along each station's
working days and relates the deviations from them to temperature.  Every
operator is a lazy ``DataFrame -> DataFrame`` function; the ``plans`` package
wires them into the jobs a data team runs.
"""

__version__ = "0.1.0"
