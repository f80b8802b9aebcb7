"""Dates and names taken from file paths of the daily layouts
``<root>/yyyy/MM/dd/<file>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The folder date must sit right before the file name, whatever the root is.
_PATH_DATE = r"(\d{4}/\d{2}/\d{2})/[^/]*$"

FEATURE_FILE_PREFIX = "energy_features_"
PREDICTION_FILE_NAME = "predictions.csv"


def file_name(path: Column) -> Column:
    """The part after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def path_date(path: Column) -> Column:
    """The date of the ``yyyy/MM/dd`` folder holding the file, with two-digit
    month and day naming a real date; NULL otherwise (``2016/1/2``, ``2016/02/30``)."""
    folder = F.regexp_extract(path, _PATH_DATE, 1)
    return F.replace(folder, F.lit("/"), F.lit("-")).try_cast("date")


def is_feature_file(path: Column) -> Column:
    """File name starts with ``energy_features_`` and ends in ``.csv``."""
    name = file_name(path)
    return name.startswith(FEATURE_FILE_PREFIX) & name.endswith(".csv")


def feature_file_meter(path: Column) -> Column:
    """Meter number of a file named ``energy_features_m<digits>[anything].csv``, else NULL."""
    digits = F.regexp_extract(file_name(path), r"^energy_features_m(\d+).*\.csv$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def is_prediction_file(path: Column) -> Column:
    """File name is exactly ``predictions.csv``."""
    return file_name(path) == PREDICTION_FILE_NAME
