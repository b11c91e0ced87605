import os
import subprocess
import sys
import tempfile


def test_rebuild_then_answers(data_root):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    warehouse = tempfile.mkdtemp(prefix="tripmart-cli-")
    trips = os.path.join(data_root, "sf0.001", "trip_records.parquet")
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    conf = ["--warehouse", warehouse]
    run = lambda *a: subprocess.run(
        [sys.executable, "-m", "tripmart", *a], env=env, cwd=root, capture_output=True, text=True, timeout=600
    )
    built = run("rebuild", "--trips", trips, *conf)
    assert built.returncode == 0, built.stderr[-2000:]
    assert "yellow_tripdata_2022-01.parquet" in built.stdout
    answered = run("answers", *conf)
    assert answered.returncode == 0, answered.stderr[-2000:]
    assert "== distance_stats" in answered.stdout and "== day_activity" in answered.stdout
