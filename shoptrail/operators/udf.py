"""``findCountry``: the country lookup as a SQL function for the session.

SQL users call ``findCountry(ip_address)`` on a column or a literal. It is a
temporary SQL function: its body parses the address text to a number with
built-in expressions, inside generated code, and hands only the numbers to
a vectorised pandas UDF that locates them in the sorted range starts with
``searchsorted``. The ranges come from the same checked index as the
join-based enrichment, so both always agree. The sorted arrays are
collected once and broadcast, which is why their measured size is bounded
first; the join in ``shoptrail.operators.geo`` stays the default for
DataFrame jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from shoptrail.operators.checks import DataCheckError, measure

# Largest range table, in estimated bytes, that the function ships to executors.
MAX_FUNCTION_BYTES = 256 * 1024 * 1024


def _octet(i: int) -> str:
    return f"try_cast(split_part(ip, '.', {i}) AS BIGINT)"


# The address rule of ``shoptrail.functions.address.ip_to_number`` in SQL:
# four dot-separated groups of ASCII digits, each 0-255, else NULL.
ADDRESS_NUMBER_SQL = (
    # The SQL literal escapes its backslash, so the pattern ends in \z (end of text).
    r"CASE WHEN ip RLIKE '^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+\\z'"
    + "".join(f" AND {_octet(i)} <= 255" for i in range(1, 5))
    + f" THEN {_octet(1)} * 16777216 + {_octet(2)} * 65536 + {_octet(3)} * 256 + {_octet(4)} END"
)


def register_find_country(spark: SparkSession, ranges: DataFrame, name: str = "findCountry") -> None:
    """Register ``name(ip STRING) -> STRING`` over ``(ip_start, ip_end, country)`` ranges.

    Ranges must be disjoint; overlaps raise ``DataCheckError``. A helper
    ``<name>_by_number(BIGINT)`` is registered beside it.
    """
    dim = ranges.select("ip_start", "ip_end", "country")
    _, size = measure(dim)
    if size > MAX_FUNCTION_BYTES:
        raise DataCheckError(f"range table of ~{size} bytes is too large for a session function; use the join")
    pdf = dim.orderBy("ip_start").toPandas()
    starts = pdf["ip_start"].to_numpy(dtype=np.int64)
    ends = pdf["ip_end"].to_numpy(dtype=np.int64)
    if len(starts) > 1 and (starts[1:] <= ends[:-1]).any():
        raise DataCheckError("address ranges overlap; an address would match two blocks")
    shared = spark.sparkContext.broadcast((starts, ends, pdf["country"].to_numpy(dtype=object)))

    @pandas_udf("string")
    def by_number(numbers: pd.Series) -> pd.Series:
        s, e, names = shared.value
        known = numbers.notna().to_numpy()
        nums = numbers.fillna(-1).astype(np.int64).to_numpy()
        pos = np.searchsorted(s, nums, side="right") - 1
        hit = known & (pos >= 0)
        hit[hit] = nums[hit] <= e[pos[hit]]
        out = np.full(len(nums), None, dtype=object)
        out[hit] = names[pos[hit]]
        return pd.Series(out, dtype=object)

    helper = f"{name}_by_number"
    spark.udf.register(helper, by_number)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING) RETURNS STRING "
        f"RETURN {helper}({ADDRESS_NUMBER_SQL})"
    )


def apply_find_country(spark: SparkSession, purchases: DataFrame, name: str = "findCountry") -> DataFrame:
    """Distinct non-NULL address texts with ``name(ip_address)``, through SQL."""
    view = "_addresses_for_lookup"
    purchases.select("ip_address").where(F.col("ip_address").isNotNull()).distinct().createOrReplaceTempView(view)
    return spark.sql(f"SELECT ip_address, {name}(ip_address) AS country FROM {view}")
