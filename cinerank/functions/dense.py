"""Dense, deterministic integer indexes for wide keys without a single-task sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SAMPLES_PER_RANGE = 20


def text_cuts(keys: DataFrame, n_buckets: int) -> list[str]:
    """Limits that cut the distinct texts ``id`` into about equal ranges.

    About twenty texts per range, chosen by their hash, reach the driver.
    """
    share = n_buckets * SAMPLES_PER_RANGE / max(1, keys.count())
    chosen = keys.where(F.pmod(F.xxhash64("id"), F.lit(10**12)) < int(10**12 * share)) if share < 1 else keys
    sample = sorted((r.id for r in chosen.collect()), key=str.encode)
    return sorted({sample[i * len(sample) // n_buckets] for i in range(1, n_buckets)} if sample else [], key=str.encode)


def dense_index(df: DataFrame, id_col: str, index_col: str = "idx", n_buckets: int | None = None) -> DataFrame:
    """Map each distinct non-null value of ``id_col`` to its rank 0..n-1 in ascending order.

    A global ``row_number()`` or ``StringIndexer`` funnels every key through one
    task.  Instead the distinct keys are cut into ranges at approximate
    quantiles, each range is counted (one small row per range reaches the
    driver), and a key's index is the number of keys in earlier ranges plus its
    position inside its own range.  The result is each key's exact rank, so it
    is the same on every run whatever the range boundaries turn out to be, and
    a recomputed partition after an executor loss gets identical indexes.

    Text is compared byte by byte: names that differ in case or blanks are
    different, and the order is that of their UTF-8 bytes.
    """
    spark = df.sparkSession
    keys = df.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    if n_buckets is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_buckets = max(1, n_buckets)

    if isinstance(keys.schema["id"].dataType, T.StringType):
        cuts = text_cuts(keys, n_buckets)
    else:
        probabilities = [i / n_buckets for i in range(1, n_buckets)]
        cuts = sorted(set(keys.approxQuantile("id", probabilities, 0.001))) if probabilities else []
    if cuts:
        cut_array = F.array(*[F.lit(c) for c in cuts])
        bucket = F.size(F.filter(cut_array, lambda c: c <= F.col("id")))
    else:
        bucket = F.lit(0)
    keyed = keys.withColumn("bucket", bucket.cast("int"))

    counts = dict(keyed.groupBy("bucket").count().collect())
    sizes = [counts.get(b, 0) for b in range(len(cuts) + 1)]
    offsets = [0, *accumulate(sizes)][:-1]
    offset_map = F.create_map(*[x for b, o in enumerate(offsets) for x in (F.lit(b), F.lit(o))])

    position = F.row_number().over(Window.partitionBy("bucket").orderBy("id")) - 1
    return keyed.select(
        F.col("id").alias(id_col),
        (F.element_at(offset_map, F.col("bucket")) + position).cast("int").alias(index_col),
    )


def rank_in_groups(df: DataFrame, group_cols: list[str], orders: dict[str, list]) -> DataFrame:
    """Append 1-based positions of each row within its group, one column per ordering in ``orders``.

    All orderings share one exchange by the group keys.  A group is sorted in
    one task, which spills to disk if it has to.
    """
    w = Window.partitionBy(*group_cols)
    return df.withColumns({name: F.row_number().over(w.orderBy(*order)) for name, order in orders.items()})
