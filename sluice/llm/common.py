"""Helpers that the text and vector jobs share."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"\x20\x09-\x0D"
WORD = f"[^{SPACES}]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def words_of(text: bytes | None) -> list[bytes]:
    """The words of one UTF-8 text, with A-Z in lower case; none for a null or empty text."""
    return text.lower().split() if text else []


def fold(key: str, parts: int):
    """A stable number from 0 to ``parts`` - 1 for each key, used to hold rows out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that all executors see; a temporary one only where none is named."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not named:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        named = spark.sparkContext.getCheckpointDir()
    return named.rstrip("/")


def settled(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder, with no lineage behind them."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def whole_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """``(vec_id, point)`` with each component times 1,024, rounded down to a whole number.

    Leaves out vectors that are null, hold null, non-finite or huge components (131,072 or more), or have
    another number of dimensions than ``width``, which defaults to the most frequent one.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 131_072))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(usable).where(F.size("vector") > 0)
    if width is None:
        width = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    return rows.where(F.size("vector") == width).select("vec_id", F.transform("vector", lambda x: F.floor(1024 * x)).alias("point"))
