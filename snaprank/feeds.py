"""Feed descriptions.

A feed is one forecast endpoint: which payload block holds the series,
which metric arrays are requested, the horizon and the zone of its time
axis. The raw log of every feed has the same six columns; the payload
schema, the series columns and the request URL all derive from the feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    name: str            # label used in audits: 'weather' or 'air_quality'
    block: str           # payload key holding the parallel arrays
    metrics: tuple       # metric keys, in request order
    time_kind: str       # 'date' (yyyy-MM-dd) or 'hour' (yyyy-MM-ddTHH:mm)
    horizon_days: int
    zone: str = "Europe/Oslo"
    base_url: str = ""

    @property
    def time_column(self) -> str:
        return "date" if self.time_kind == "date" else "ts"

    @property
    def payload_schema(self) -> T.StructType:
        """Only the keys the series needs; from_json skips everything else."""
        fields = [T.StructField("time", T.ArrayType(T.StringType()))]
        fields += [T.StructField(m, T.ArrayType(T.DoubleType())) for m in self.metrics]
        return T.StructType([T.StructField(self.block, T.StructType(fields))])

    def with_base_url(self, base_url: str) -> "Feed":
        return Feed(self.name, self.block, self.metrics, self.time_kind,
                    self.horizon_days, self.zone, base_url)


# The two feeds of the forecast pipeline: daily sunshine over 14 days and
# hourly PM2.5 plus European AQI over 7 days, both on Oslo wall-clock time.
WEATHER = Feed("weather", "daily", ("sunshine_duration",), "date", 14)
AIR = Feed("air_quality", "hourly", ("pm2_5", "european_aqi"), "hour", 7)

FEEDS = {WEATHER.name: WEATHER, AIR.name: AIR}

# Column names in the series tables of metrics that don't go by their key.
SERIES_COLUMNS = {"sunshine_duration": "sunshine_duration_seconds"}
