"""Standard corpus pipeline: filter, deduplicate and tokenise raw documents for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last is a row filter that preserves all columns and values. Null text is treated as empty, null ids sort last, and
deduplication keeps one copy of identical rows. Text is never truncated, and every stage supports empty input.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linepulse.llm import queries
from linepulse.llm.decontamination import drop_contaminated, find_contamination
from linepulse.llm.exact_dedup import drop_exact_duplicates
from linepulse.llm.quality import QualityModel, filter_by_quality
from linepulse.llm.simhash import drop_near_duplicates
from linepulse.session import start_session
from linepulse.sources.tables import table_path
from linepulse.toolkit import files
from linepulse.toolkit.scratch import materialize, scratch_scope, working_tables

INPUT_TABLES = ("documents", "labels", "benchmark")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents in ``sf_dir`` and drop low-quality documents."""
    model = QualityModel.fit(queries.load_training_examples(spark, sf_dir, "quality"))
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark in ``sf_dir``."""
    return drop_contaminated(
        find_contamination(docs, queries.read_corpus_table(spark, sf_dir, "benchmark"))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document, then decode it and compute a digest for round-trip validation."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_dedup", deduplicate_nearly),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, storing intermediate results as Parquet in shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_corpus_table(spark, sf_dir)
    with working_tables(spark) as materialize_temp:
        for stage_number, (_, stage) in enumerate(filter_stages, 1):
            materialize_stage = (
                materialize if stage_number == len(filter_stages) else materialize_temp
            )
            docs = materialize_stage(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def build_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, str]:
    """Run all stages, write their tables under ``output_dir``, and return the paths keyed by stage name.

    An interrupted build resumes after its last committed stage. If any input file has changed, a new build starts in
    a separate version directory. Each attempt writes to a new directory, so existing output is never overwritten.
    """
    input_files = {
        name: files.list_data_files(spark, table_path(sf_dir, name))
        for name in INPUT_TABLES
    }
    version = files.fingerprint(input_files)
    paths = {}
    source_path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{version}/{name}"
        if not files.list_committed_folders(spark, stage_dir):
            attempt_dir = f"{stage_dir}/{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, spark.read.parquet(source_path), sf_dir).write.parquet(
                    attempt_dir
                )
            files.commit(spark, attempt_dir)
        source_path = paths[name] = (
            f"{stage_dir}/{files.list_committed_folders(spark, stage_dir)[0]}"
        )
    return paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume a build, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input", required=True, help=f"folder of the tables {', '.join(INPUT_TABLES)}"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of every stage"
    )
    args = parser.parse_args(argv)
    spark = start_session("corpus build")
    for name, path in build_corpus(spark, args.input, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


if __name__ == "__main__":
    main()
