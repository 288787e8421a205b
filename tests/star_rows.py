"""Star schema test data: a small sensor registry, two batches of readings and expected maxima."""

from tests.helpers import timestamp_at

SENSORS = [
    ("s1", "A", "temperature"),
    ("s2", "A", "temperature"),
    ("s3", "A", "humidity"),
    ("s4", "B", "temperature"),
    ("s5", "C", "humidity"),
    ("s6", "D", "temperature"),
    ("s7", "E", "temperature"),
    ("s8", None, "temperature"),
    ("s9", "C", "Temperature"),
    (None, "C", "temperature"),
]
FIRST_BATCH = [
    ("r01", "s1", timestamp_at(0), 4.5, "°C"),
    ("r02", "s2", timestamp_at(0), 9.25, "°C"),
    ("r03", "s3", timestamp_at(0), 65.0, "%RH"),
    ("r04", "s4", timestamp_at(0), -3.5, "°C"),
    ("r05", "s4", timestamp_at(0), -0.75, "°C"),
    ("r06", "s5", timestamp_at(0), 40.0, "%RH"),
    ("r07", "s6", timestamp_at(0), None, "°C"),
    ("r08", "s8", timestamp_at(0), 2.0, "°C"),
    ("r09", "s9", timestamp_at(0), 7.0, "°C"),
    ("r10", "s99", timestamp_at(0), 99.0, "°C"),
    ("r11", None, timestamp_at(0), 88.0, "°C"),
]
SECOND_BATCH = [
    ("r12", "s4", timestamp_at(600), 61.5, "%RH"),
    ("r01", "s1", timestamp_at(0), 4.5, "°C"),
    ("r13", "s7", timestamp_at(600), 1.0, "°C"),
]

FIRST_MAXIMA = [("A", 9.25), ("B", -0.75), ("D", None), (None, 2.0)]
SECOND_MAXIMA = [("A", 4.5), ("B", 61.5), ("E", 1.0)]
OVERALL_MAXIMA = [("A", 9.25), ("B", 61.5), ("D", None), ("E", 1.0), (None, 2.0)]
