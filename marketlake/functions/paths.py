"""Object keys of daily dataset slices in the two lake layouts.

Dataset-first: ``{dataset}/{yyyy}/{mm}/{dd}/{dataset}.parquet``.
Day-first:     ``{yyyy}/{mm}/{dd}/{dataset}.parquet``, all datasets of a day share a folder.
Keys carry no bucket or scheme prefix.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .dates import padded_date_parts


def dataset_first_path(dataset: Column | str, day: Column | str) -> Column:
    dataset = F.col(dataset) if isinstance(dataset, str) else dataset
    yyyy, mm, dd = padded_date_parts(day)
    return F.concat_ws("/", dataset, yyyy, mm, dd, F.concat(dataset, F.lit(".parquet")))


def day_first_path(dataset: Column | str, day: Column | str) -> Column:
    dataset = F.col(dataset) if isinstance(dataset, str) else dataset
    yyyy, mm, dd = padded_date_parts(day)
    return F.concat_ws("/", yyyy, mm, dd, F.concat(dataset, F.lit(".parquet")))
