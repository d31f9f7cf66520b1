"""Run a chosen set of the thirteen station questions and report each answer.

`run_questions` returns one DataFrame holding every answer row as JSON next to
its question's name, so the whole report is a single Spark plan.  The command
line form prints each answer as a table:

    python -m meteoframe.plans.run /path/to/tables --questions city_largest_warming,highest_temperature \
        --state KO --terms "san orello,sanorello"
"""

from __future__ import annotations

import argparse
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans import questions as q
from meteoframe.plans.params import CITY_TERMS, COUNTRY, FULL_YEAR, PERIOD_END, PERIOD_START, STATE

QUESTIONS = (
    "state_station_count", "state_reporting_count", "highest_temperature", "silent_station_count",
    "state_max_rainfall", "country_max_rainfall", "city_station_count", "city_temperature_station_count",
    "city_largest_warming", "temperature_rain_correlation", "station_temperature_series",
    "correlation_candidates", "complete_temperature_stations",
)


def answer(spark: SparkSession, tables_dir: str, name: str, state: str = STATE,
           terms: Iterable[str] = CITY_TERMS, country: str = COUNTRY, start=PERIOD_START,
           end=PERIOD_END, min_count: int = FULL_YEAR) -> DataFrame:
    """The answer of one question with the given parameters."""
    terms = tuple(terms)
    calls = {
        "state_station_count": lambda: q.state_station_count(spark, tables_dir, state),
        "state_reporting_count": lambda: q.state_reporting_count(spark, tables_dir, state),
        "highest_temperature": lambda: q.highest_temperature(spark, tables_dir),
        "silent_station_count": lambda: q.silent_station_count(spark, tables_dir),
        "state_max_rainfall": lambda: q.state_max_rainfall(spark, tables_dir, state),
        "country_max_rainfall": lambda: q.country_max_rainfall(spark, tables_dir, country),
        "city_station_count": lambda: q.city_station_count(spark, tables_dir, terms, state),
        "city_temperature_station_count": lambda: q.city_temperature_station_count(spark, tables_dir, terms, state),
        "city_largest_warming": lambda: q.city_largest_warming(spark, tables_dir, terms, state, start, end),
        "temperature_rain_correlation": lambda: q.temperature_rain_correlation(
            spark, tables_dir, terms, state, start, end),
        "station_temperature_series": lambda: q.station_temperature_series(spark, tables_dir, terms, state, start, end),
        "correlation_candidates": lambda: q.correlation_candidates(spark, tables_dir, min_count),
        "complete_temperature_stations": lambda: q.complete_temperature_stations(spark, tables_dir, min_count),
    }
    if name not in calls:
        raise ValueError(f"unknown question {name!r}; choose from {', '.join(QUESTIONS)}")
    return calls[name]()


def run_questions(spark: SparkSession, tables_dir: str, names: Iterable[str] = QUESTIONS, **params) -> DataFrame:
    """(question, answer): every answer row of the chosen questions, as JSON text with nulls.

    A question without any answer row has one row with a null answer.
    """
    def reported(name: str) -> DataFrame:
        rows = answer(spark, tables_dir, name, **params).select(
            F.lit(name).alias("question"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("answer"))
        return spark.createDataFrame([(name,)], "question string").join(rows, "question", "left")

    parts = [reported(name) for name in names]
    return reduce(DataFrame.unionByName, parts)


def main(argv: list[str] | None = None) -> None:
    from meteoframe.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables_dir")
    parser.add_argument("--questions", default=",".join(QUESTIONS))
    parser.add_argument("--state", default=STATE)
    parser.add_argument("--terms", default=",".join(CITY_TERMS))
    parser.add_argument("--country", default=COUNTRY)
    parser.add_argument("--start", default=str(PERIOD_START))
    parser.add_argument("--end", default=str(PERIOD_END))
    parser.add_argument("--min-count", type=int, default=FULL_YEAR)
    parser.add_argument("--output", default=None, help="folder for all answers as JSON lines; without it the first 20 rows are shown")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session("station-questions", master=args.master)
    if args.output:
        run_questions(spark, args.tables_dir, args.questions.split(","), state=args.state, terms=args.terms.split(","),
                      country=args.country, start=args.start, end=args.end, min_count=args.min_count).write.json(args.output)
        return
    for name in args.questions.split(","):
        print(f"== {name}")
        answer(spark, args.tables_dir, name, args.state, args.terms.split(","), args.country,
               args.start, args.end, args.min_count).show(20, truncate=False)


if __name__ == "__main__":
    main()
