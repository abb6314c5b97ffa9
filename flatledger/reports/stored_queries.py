"""Run SQL files with typed parameters. Spark binds the parameters as values, which prevents SQL injection."""

from datetime import date
from importlib import resources
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from flatledger.sources.day_folders import DayFolders

# Parameter types for each file in the `sql` directory, in addition to the date range that every query takes.
PARAMETERS = {
    "flat_search": {
        "okrugs": list[str],
        "min_rooms": int,
        "max_rooms": int,
        "max_price": int,
        "max_walk_minutes": int,
    },
}
_DATE_RANGE_PARAMETERS = {"first_day": date, "last_day": date}


def run_stored_query(name: str, flats: DayFolders, **parameters) -> DataFrame:
    """Run the named query, reading only the partitions from `first_day` to `last_day` inclusive."""
    if name not in PARAMETERS:
        raise ValueError(f"no stored query is called {name!r}")
    expected_types = _DATE_RANGE_PARAMETERS | PARAMETERS[name]
    if expected_types.keys() != parameters.keys():
        raise TypeError(
            f"{name} lacks or doesn't take the parameters {sorted(expected_types.keys() ^ parameters.keys())}"
        )
    for parameter, expected_type in expected_types.items():
        if not _is_of_type(parameters[parameter], expected_type):
            raise TypeError(
                f"{parameter} must be of type {expected_type.__name__}, not {parameters[parameter]!r}"
            )

    query = (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    days = [
        day
        for day in flats.days()
        if parameters["first_day"] <= day <= parameters["last_day"]
    ]
    query_args = {parameter: lit(value) for parameter, value in parameters.items()}
    return flats.spark.sql(query, args=query_args, flats=flats.read(days))


def _is_of_type(value: object, expected_type: type) -> bool:
    if get_origin(expected_type) is list:
        return type(value) is list and all(
            _is_of_type(item, *get_args(expected_type)) for item in value
        )
    return type(value) is expected_type
