"""Text helpers that Spark has no built-in for.

Unicode normalisation and full case folding are not Spark SQL functions, so
the name key is a vectorised pandas UDF: Arrow hands it whole batches and it
runs once per distinct name, after names have been aggregated.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_RUNS_OF_SPACE = re.compile(r"\s+")

# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to evaluate the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_text(name: str | None) -> str | None:
    """NFC form, case-folded, white space runs collapsed to one space, ends trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFC", name).casefold()
    return _RUNS_OF_SPACE.sub(" ", folded).strip()


@F.pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(name: Column) -> Column:
    """Column form of :func:`name_key_text`."""
    return _name_key(name)
