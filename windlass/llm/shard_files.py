"""Read and write shards as partition directories, with a manifest for integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windlass.llm.sharding import document_bytes
from windlass.storage import Folder, read_folders, store

_MANIFEST = "_manifest/shards"
_COLUMNS = "_manifest/columns.ddl"


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write a new partition directory per ``shard``, with one file per run, sorted by slot.

    Returns the stored manifest: the ``rows``, ``bytes`` and ``checksum`` of each non-empty shard.
    The manifest is written last, so shards from an interrupted write cannot be opened.
    """
    stored = store(sharded.sortWithinPartitions("shard", "slot"), path, ["shard"])
    folder = Folder(sharded.sparkSession, path)
    manifest = store(_compute_shard_totals(stored), folder.child(_MANIFEST))
    folder.publish_text(_COLUMNS, stored.schema.toDDL())
    return manifest


def read_shard(
    spark: SparkSession, path: str, shard: int, first_slot: int = 0
) -> DataFrame:
    """Read one shard starting at ``first_slot``, for example to resume training.

    Other shards are not listed, and earlier runs are skipped using file statistics. The result is
    empty if the shard is empty or ``first_slot`` is past its last slot.
    """
    folder = Folder(spark, path)
    partition_dir = f"shard={shard}"
    schema = StructType([field for field in _columns(folder) if field.name != "shard"])
    df = read_folders(
        spark,
        schema,
        [folder.child(partition_dir)] if folder.exists(partition_dir) else [],
    )
    return df.filter(F.col("slot") >= first_slot).withColumn("shard", F.lit(shard))


def find_corrupt_shards(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``shard`` whose slots, ids or texts no longer match the manifest.

    ``written`` and ``found`` hold the expected and actual totals, or null if that side has no rows.
    """
    folder = Folder(spark, path)
    actual = _compute_shard_totals(read_folders(spark, _columns(folder), [folder.path]))
    expected = spark.read.parquet(folder.child(_MANIFEST))
    totals = F.struct("rows", "bytes", "checksum")
    joined = expected.select("shard", totals.alias("written")).join(
        actual.select("shard", totals.alias("found")), "shard", "full"
    )
    return joined.filter(~F.col("written").eqNullSafe(F.col("found")))


def _compute_shard_totals(df: DataFrame) -> DataFrame:
    """Compute the row count, byte size and checksum of each shard.

    The checksum is a sum of row hashes, so tasks can aggregate their files independently. Each
    hash includes the slot, so it also covers the row's position.
    """
    row_hash = F.xxhash64("slot", "doc_id", "text").cast("decimal(38,0)")
    return df.groupBy("shard").agg(
        F.count("*").alias("rows"),
        F.sum(document_bytes()).alias("bytes"),
        F.sum(row_hash).alias("checksum"),
    )


def _columns(folder: Folder) -> StructType:
    if not folder.exists(_COLUMNS):
        raise FileNotFoundError(f"{folder.path} holds no finished shards")
    return StructType.fromDDL(folder.read_text(_COLUMNS))
