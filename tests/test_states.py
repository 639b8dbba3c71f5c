"""Machine states: tasks follow the number of readings, whatever their size."""

from datetime import datetime, timedelta, timezone

from plantpulse.operators.states import state_history


def test_tasks_follow_the_readings(spark):
    start = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = [(f"m{i % 7}", f"s{i % 3}", float(i), start + timedelta(minutes=17 * i)) for i in range(400)]
    readings = spark.createDataFrame(rows, "machine_id string, sensor_type string, value double, ts timestamp")
    few, many = state_history(readings), state_history(readings, readings_per_task=20)
    assert many.rdd.getNumPartitions() == 20
    plain = lambda df: sorted((r.machine_id, r.minute_start, sorted(r.latest_values.items()), sorted(r.latest_times.items())) for r in df.collect())
    assert plain(many) == plain(few) and len(plain(few)) == 400
