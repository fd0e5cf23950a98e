"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
preserve the input schema. See each operator's docstring for edge case handling.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from railcast.llm.exact_dedup import drop_exact_duplicates
from railcast.llm.jaccard_join import drop_near_duplicates
from railcast.llm.mixing import mix
from railcast.llm.queries import MIX_RECIPE, tokenise_documents, build_toxicity_model
from railcast.llm.tables import read_corpus_table
from railcast.llm.toxicity import drop_toxic
from railcast.sources.workspace import job_folder, run_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(docs, build_toxicity_model(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id. Identical rows are kept once."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Repeated documents keep their id."""
    return mix(docs, MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row into SentencePiece ids and add a digest of the decoded text.

    Null or empty text yields only the EOS id. Long texts are not truncated, and duplicate rows are each encoded. Other
    columns are preserved unless an output column has the same name. Empty input produces empty output.
    """
    return tokenise_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet, and return the final output.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """

    def write_stage(stage, docs: DataFrame, path: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(path)

    job_dir = job_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(
            run_once(spark, f"{job_dir}/{name}", partial(write_stage, stage, docs))
        )
    return docs
