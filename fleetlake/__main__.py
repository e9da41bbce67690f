"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --py-files fleetlake.zip -m fleetlake <area>.<job> <tables_dir> <out>

``area`` is one of: exploration, feed, spatial, trajectory, prediction. For example
``python -m fleetlake trajectory.trip_segments /data/fleet /reports/trips``.
"""

from __future__ import annotations

import sys

from fleetlake.plans import exploration, feed_jobs, prediction_jobs, spatial_jobs, trajectory_jobs
from fleetlake.session import build_session

AREAS = {
    "exploration": exploration,
    "feed": feed_jobs,
    "spatial": spatial_jobs,
    "trajectory": trajectory_jobs,
    "prediction": prediction_jobs,
}


def main(argv: list[str]) -> int:
    if len(argv) != 3 or "." not in argv[0]:
        print(__doc__)
        return 2
    area, job = argv[0].split(".", 1)
    fn = getattr(AREAS.get(area), job, None)
    if fn is None or job.startswith("_") or job.isupper():
        print(f"unknown job {argv[0]}")
        return 2
    spark = build_session(f"fleetlake-{job}")
    fn(spark, argv[1]).write.mode("overwrite").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
