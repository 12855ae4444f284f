"""Pipeline that turns raw documents into packed training sequences."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from counterfoil.llm import stages
from counterfoil.llm.packing import assemble_sequences
from counterfoil.llm.settings import read_table
from counterfoil.session import build_session
from counterfoil.sources.files import TableOwner, materialize

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("ngram_jaccard_join", stages.drop_near_copies),
    ("suffix_array_dedup", stages.cut_repeats),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the `documents` table of a corpus folder.

    Each stage's output is materialized as Parquet in the shared work folder for the next stage.
    When a stage finishes or fails, its intermediate tables and the previous stage's output are
    deleted, so the folder never holds more than two outputs and only the final one is kept.
    """
    docs = read_table(spark, sf_dir, "documents")
    owner = TableOwner()
    for name, stage in STAGES:
        with owner as stage_owner:
            stage_df = stage_owner.call(stage, spark, docs, sf_dir)
            owner = TableOwner()
            docs = owner.call(materialize, stage_df, name)
    return docs


def main() -> None:
    """Run the stages and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of the documents and labels"
    )
    parser.add_argument("--out", required=True, help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus-pipeline"), args.data)).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
