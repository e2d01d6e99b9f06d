"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows
and empty or very long texts. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import drop_contaminated
from cohortlens.llm.frames import unique_column_name
from cohortlens.llm.line_dedup import drop_boilerplate_lines
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.quality import drop_low_quality
from cohortlens.llm.queries import pieces_with_checksums
from cohortlens.llm.resuming import run_resumably
from cohortlens.llm.tables import read_corpus_table
from cohortlens.runtime import build_session
from cohortlens.storage import materialize, scratch_folder


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are empty, too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document and update ``n_chars``. No rows are dropped.

    Duplicate documents count once, so a heavily duplicated text reaches the next stage intact, where one copy is kept.
    """
    count_col = unique_column_name(docs, "n_lines_dropped")
    stripped_df = drop_boilerplate_lines(
        docs, "source", count_col=count_col, copies_count_once=True
    ).drop(count_col)
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences and return each chunk with its token IDs and position in a sequence."""
    return pieces_with_checksums(docs)


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("line_dedup", strip_boilerplate),
    ("minhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        # Packing materializes its own output, so the result stays valid after the scratch directory is deleted.
        return last_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a resumable job and print each stage's row count and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--work-dir",
        required=True,
        help="folder for each stage's result; finished stages are skipped",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    for name, output_dir in run_resumably(
        spark, STAGES, args.data, args.work_dir, ["benchmark"]
    ).items():
        print(
            f"{name}: {spark.read.parquet(output_dir).count():,} rows in {output_dir}"
        )


if __name__ == "__main__":
    main()
