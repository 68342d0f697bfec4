"""gridform: race-timing analytics on Spark.

Turns lap-level timing feeds, race results and qualifying into per-race driver
features, season form for drivers and teams, and predicted finishing orders for
every upcoming race, either by a track-aware weighted score or by a
gradient-boosted pace model.  Everything is a DataFrame transformation, so one
plan handles any number of championships, seasons and target races at once.
"""

__version__ = "0.1.0"
