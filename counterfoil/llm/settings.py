"""Corpus table access and settings shared by the reports and the pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCORE_THRESHOLD = 0.7
MIN_REPEAT_BYTES = 200

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
MAX_EPOCHS = 2

VOCABULARY_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LabelSplit:
    """A train/holdout split for one column of the `labels` table, holding out one fold of ids."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
        return checksum % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").where(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))


QUALITY_SPLIT = LabelSplit("quality", folds=4, held_out_fold=2)
TOXICITY_SPLIT = LabelSplit("toxic", folds=3, held_out_fold=1)
