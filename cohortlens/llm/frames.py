"""Join, column naming and broadcast helpers shared by the corpus operators."""

import pickle
from contextlib import AbstractContextManager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.runtime import settings

MAX_BROADCAST_KEYS = 1_000_000


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package along with its code, which a plain broadcast would not serialize."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the size of Arrow batches sent to Python. Both the JVM and Python hold them off-heap."""
    return settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its source rows, which may have a skewed key.

    Adaptive query execution (AQE) splits a skewed key only if both sides are shuffled for the join. Without
    the hint, the join would reuse the aggregate's partitioning, and one task would get all rows for that key.
    """
    return aggregated.hint("rebalance")


def join_lookup(df: DataFrame, key: Column, lookup: DataFrame) -> tuple[DataFrame, str]:
    """Left join a ``(key, value)`` lookup table. Return the joined DataFrame and the name of its value column.

    Spark broadcasts a materialized lookup that is under the broadcast threshold. Otherwise this is a plain
    left join, in which AQE splits the rows of a skewed key across many tasks.
    """
    key_col = unique_column_name(df, "lookup_key")
    value_col = unique_column_name(df, "lookup_value")
    joined = df.join(lookup.toDF(key_col, value_col), key == F.col(key_col), "left")
    return joined.drop(key_col), value_col


def join_on_id_and_hash(
    docs: DataFrame, id_col: str, content_hash: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Join documents to a materialized table whose first two columns are an id and a content hash.

    The hash distinguishes rows with null or duplicate ids. The table must be narrow: it is counted, and broadcast
    if it has at most ``MAX_BROADCAST_KEYS`` rows, to avoid shuffling the text. Larger tables use a shuffle join.
    """
    key_id_col = unique_column_name(docs, "key_id")
    key_hash_col = unique_column_name(docs, "key_hash")
    keys = keys.toDF(key_id_col, key_hash_col, *keys.columns[2:])
    if keys.count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    join_condition = F.col(id_col).eqNullSafe(F.col(key_id_col)) & (
        content_hash == F.col(key_hash_col)
    )
    return docs.join(keys, join_condition, how).drop(key_id_col, key_hash_col)


def url_host(url: str | Column) -> Column:
    """Extract the lower-case host from a URL, without user info or port. Return null if there is no host."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))
