import datetime as dt
import random

import pytest
from innsight.plans import requests as R

T0 = dt.datetime(2024, 3, 1)


def test_lighting_persona_of_a_dim_night_room(spark):
    # Two lamps at 20 and 40 at night and one off by day: mean level 30 when lit, all light at night.
    night, day = dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 3, 1, 12)
    lamps = spark.createDataFrame([(1, night, "table", None, 2, 20.0), (1, night, "sink", "Routine", 2, 40.0), (1, day, "table", None, None, 0.0),
                                   (1, night, "none", "Balanced", 0, 0.0)],
                                  "room_number int, timestamp timestamp_ntz, lamp_location string, lighting_persona string, active_actors int, value double")
    asked = spark.createDataFrame([(7, 1, dt.datetime(2024, 3, 2), None), (8, 2, dt.datetime(2024, 3, 2), None)],
                                  "request_id long, room_number int, as_of timestamp_ntz, lookback_hours int")
    found = {r.request_id: r for r in R.lighting_persona_rule(asked, lamps).collect()}
    lit, dark = found[7], found[8]
    assert (lit.mean_on_level, lit.lit_ratio, lit.night_level, lit.day_level, lit.night_share, lit.active_actors_mean) == (30.0, pytest.approx(2 / 3), 30.0, 0.0, 1.0, 1.0)
    # Scores: 0.02 each, Routine 0.35 for its label, Balanced 0.18 + 0.20 and Routine 0.14 for middling levels, NightFocused 0.30.
    total = 7 * 0.02 + 0.35 + 0.38 + 0.14 + 0.30
    assert lit.prediction == "Routine" and lit.confidence == pytest.approx(0.51 / total)
    assert dark.prediction == "Unknown" and dark.confidence == 1.0
