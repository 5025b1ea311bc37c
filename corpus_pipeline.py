"""Convert raw documents to token ids: filter toxic text, deduplicate, mix sources, and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``labels.parquet``. Every stage except the last preserves its input
columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from eventpipe.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from eventpipe.llm.corpus import assign_fold, read_documents, read_labels, spread
from eventpipe.llm.queries import ENCODING_TOKENIZER, SOURCE_WEIGHTS
from eventpipe.llm.tokenizer_files import TokenizerFile
from eventpipe.scratch import Workspace, materialize
from eventpipe.session import create_job_session
from eventpipe.sources.files import Location


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. A quarter of the labels is held out for evaluation."""
    train_labels = read_labels(spark, sf_dir).filter(assign_fold(4) != 2)
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the lowest id per cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return mixing.mix_sources(docs, mixing.round_robin_weights(*SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its token ``ids``, token count and decoded text."""
    encoded_df = bpe.encode_documents(
        docs, TokenizerFile.load(ENCODING_TOKENIZER), decode=True
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing intermediate results as Parquet on shared storage."""
    *initial_stages, (penultimate_name, penultimate_stage), (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with Workspace(spark, "pipeline") as workspace:
        for name, stage in initial_stages:
            docs = spread(workspace.store(stage(spark, docs, sf_dir), name))
        docs = spread(
            materialize(penultimate_stage(spark, docs, sf_dir), penultimate_name)
        )
    return final_stage(spark, docs, sf_dir)


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in ``stages_dir`` and skip completed stages.

    After a failure, only the interrupted stage is repeated. Partial output is ignored and left in
    place. The directory is tied to one dataset, which must not change between runs; passing a
    different dataset path raises a ValueError.
    """
    stages_root = Location(spark, stages_dir)
    dataset_uri = Location(spark, sf_dir).uri()
    dataset_marker = stages_root / "_dataset"
    if not dataset_marker.exists():
        dataset_marker.write_text(dataset_uri)
    if dataset_marker.read_text() != dataset_uri:
        raise ValueError(
            f"{stages_dir} holds the stages of {dataset_marker.read_text()}."
        )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        attempts = (
            stages_root / name / attempt for attempt in (stages_root / name).names()
        )
        output_dir = next(filter(Location.holds_finished_write, attempts), None)
        if output_dir is None:
            output_dir = stages_root / name / f"attempt-{uuid.uuid4().hex}"
            writer = stage(spark, spread(docs), sf_dir).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(output_dir.path)
        docs = spark.read.parquet(output_dir.path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the encoded mix")
    parser.add_argument(
        "--stages", help="folder that keeps finished stages for a restart"
    )
    args = parser.parse_args()
    spark = create_job_session("corpus pipeline")
    data_dir = args.data
    encoded_df = (
        resume(spark, data_dir, args.stages) if args.stages else run(spark, data_dir)
    )
    encoded_df.write.parquet(args.out)


if __name__ == "__main__":
    main()
