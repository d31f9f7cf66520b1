"""Run any job by name and write its result as a table.

    python -m meteoframe.plans.cli climate.hot_spells /data/weather --output /data/reports/hot_spells \
        --param threshold=300 --param min_days=4

The job is `<module>.<function>` inside `meteoframe.plans`; parameters are
keyword arguments given as name=value (numbers, dates as YYYY-MM-DD, lists as
comma-separated text, anything else as text).  Results are written with
Spark's writer (Parquet by default) to a folder that must not exist yet, never
collected to the driver; without --output a sample of rows is shown instead.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import re

from pyspark.sql import DataFrame, SparkSession


def resolve(job: str):
    """The job function named `<module>.<function>` in meteoframe.plans."""
    module_name, _, function_name = job.rpartition(".")
    module = importlib.import_module(f"meteoframe.plans.{module_name}")
    function = getattr(module, function_name, None)
    params = list(inspect.signature(function).parameters) if callable(function) else []
    if params[:2] != ["spark", "tables_dir"]:
        raise ValueError(f"{job!r} is not a job taking (spark, tables_dir)")
    return function


def parse_value(text: str):
    if re.fullmatch(r"[+-]?\d+", text):
        return int(text)
    if re.fullmatch(r"[+-]?(\d+\.\d*|\.\d+)", text):
        return float(text)
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return dt.date.fromisoformat(text)
    if "," in text:
        return [part.strip() for part in text.split(",")]
    return text


def run_job(spark: SparkSession, job: str, tables_dir: str, params: dict) -> DataFrame:
    return resolve(job)(spark, tables_dir, **params)


def main(argv: list[str] | None = None) -> None:
    from meteoframe.session import build_session

    parser = argparse.ArgumentParser(description="Run a meteoframe job and write its result.")
    parser.add_argument("job", help="<module>.<function>, e.g. questions.city_largest_warming")
    parser.add_argument("tables_dir")
    parser.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    parser.add_argument("--output", default=None)
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session("meteoframe-job", master=args.master)
    result = run_job(spark, args.job, args.tables_dir, {k: parse_value(v) for k, v in params.items()})
    if args.output:
        result.write.format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
