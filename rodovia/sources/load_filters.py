"""Which loads of a managed table may hold a key, from a Bloom filter kept for each load.

Keys are 64-bit hashes. A filter is a table of the words that have a bit set; it is made by the first lookup after
its load was committed and never changes, as loads don't. A filter may say yes for a key that isn't there, never no
for one that is. So a lookup reads too much at worst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.sources import storage
from rodovia.sources.tables import committed_loads, current_version

HASHES = 4
#: Up to so many keys are sent to every executor.
FEW_KEYS = 1 << 20
#: Bits of a filter: one load of ten million keys is then read in vain for one absent key in about 200.
BITS = 1 << 27


def stored_keys(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys``, stored. If they are few, a join sends them to every executor, so the tables that
    they are looked up in aren't shuffled, however large these are."""
    stored = storage.stage(keys.sparkSession, keys.distinct(), "wanted-keys")
    return F.broadcast(stored) if stored.count() <= FEW_KEYS else stored


def _bits_of(keys: DataFrame) -> DataFrame:
    """``key, word, bit``: the places of each key in a filter."""
    places = F.array(*[F.pmod(F.xxhash64("key", F.lit(i)), F.lit(BITS)) for i in range(HASHES)])
    return keys.select("key", F.explode(places).alias("at")).select(
        "key", F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bit"))


def _filter(spark: SparkSession, path: str, load: str, key: Column) -> str:
    """Folder of a load's filter, written unless it is there."""
    base = f"{path}/filters/{load.rsplit('/', 1)[1]}"
    done = storage.committed_attempt(spark, base)
    if done:
        return done
    keys = spark.read.parquet(load).select(key.alias("key")).distinct()
    bits = _bits_of(keys).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return storage.write_once(spark, bits.select(F.lit(load).alias("load"), "word", "bits"), base)


def loads_that_may_hold(spark: SparkSession, path: str, wanted: DataFrame, key: Column) -> list[str]:
    """Folders of the table's loads that may hold one of the hashes in the column ``key`` of ``wanted``.

    The argument ``key`` is the same hash over the table's rows, always the same for a table."""
    version = current_version(spark, path)
    if version is None:
        return []
    filters = [_filter(spark, path, load, key) for load in committed_loads(spark, version)]
    stored = spark.read.schema("load string, word long, bits long").parquet(*filters)
    asked = storage.stage(spark, wanted.select("key").distinct(), "wanted-keys")
    bits = _bits_of(asked)
    found = (stored.join(F.broadcast(bits) if asked.count() * HASHES <= FEW_KEYS else bits, "word").where(F.col("bits").bitwiseAND(F.col("bit")) != 0)
             .groupBy("key", "load").count().where(F.col("count") == HASHES))
    return sorted(r[0] for r in found.select("load").distinct().collect())
