"""Command line for the streaming jobs over a landing folder of deliveries.

    python -m meteoframe.streaming.run --landing s3a://bucket/landing --output s3a://bucket/feed \
        --jobs ingest,counts,merge --base-observations s3a://bucket/observations.parquet

Each job keeps its checkpoint under <output>/checkpoints/<job>, so the same
command resumes where a stopped run left off.  Without --available-now the jobs
run continuously, one micro-batch a minute; with it they process what has
landed and stop.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteoframe.streaming import feed as streaming
from meteoframe.streaming.tables import table_exists

JOBS = ("ingest", "counts", "merge")


def start_jobs(spark: SparkSession, landing: str, output: str, jobs=JOBS, available_now: bool = False,
               base_observations: str | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the chosen streaming jobs; outputs go under `output`.

    - ingest: readings in <output>/readings, invalid lines in <output>/quarantine
    - counts: running counts per day in <output>/counts, earliest deliveries in <output>/counts_log
    - merge: the observations table in <output>/observations, started from
      `base_observations` (a Parquet table) the first time
    """
    root = output.rstrip("/")
    queries = []
    for job in jobs:
        lines = streaming.delivered_lines(spark, landing, max_files_per_trigger)
        checkpoint = f"{root}/checkpoints/{job}"
        if job == "ingest":
            queries.append(streaming.start_feed_ingestion(
                lines, f"{root}/readings", f"{root}/quarantine", checkpoint, available_now))
        elif job == "counts":
            queries.append(streaming.start_daily_element_counts(
                lines, f"{root}/counts_log", f"{root}/counts", checkpoint, available_now=available_now))
        elif job == "merge":
            table = f"{root}/observations"
            if not table_exists(spark, table):
                if base_observations is None:
                    raise ValueError("the merge job needs --base-observations the first time")
                streaming.initialize_observation_table(spark.read.parquet(base_observations), table)
            queries.append(streaming.start_latest_readings(lines, table, checkpoint, available_now))
        else:
            raise ValueError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    return queries


def main(argv: list[str] | None = None) -> None:
    from meteoframe.session import build_session

    parser = argparse.ArgumentParser(description="Run the streaming jobs over a landing folder.")
    parser.add_argument("--landing", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--jobs", default=",".join(JOBS))
    parser.add_argument("--base-observations", default=None)
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("station-feed", master=args.master)
    queries = start_jobs(spark, args.landing, args.output, args.jobs.split(","), args.available_now,
                         args.base_observations, args.max_files_per_trigger)
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
