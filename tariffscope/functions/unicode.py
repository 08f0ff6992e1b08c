"""Unicode compatibility normalisation (NFKC) as a vectorised UDF.

Spark has no built-in NFKC; this small helper runs on distinct labels only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfkc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
